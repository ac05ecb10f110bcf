"""Read and write the cleaning output tables: Silver, quarantine and the duplicate audit.

Each is a plain Parquet table partitioned as ``year=YYYY/month=MM``. A month is written to a staging
directory and then renamed into place, with the Silver partition published last. A month is loaded
if and only if that partition exists, and the next load replaces any partial output of a failed one.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lag, lit
from pyspark.sql.types import StructType

from motorlake.errors import (
    OutputExistsError,
    IncompleteLakeError,
    IntegrityError,
    SchemaError,
)
from motorlake.functions.periods import format_months, period_key
from motorlake.lake.layout import (
    DUPLICATES,
    GOLD,
    STALE_MARKER,
    QUARANTINE,
    SILVER,
    Lake,
)
from motorlake.operators.checkpoints import create_small_df
from motorlake.operators.grouping import merge_aggregates
from motorlake.schema import PERIOD, SOURCE_COLUMNS, require_columns
from motorlake.session import run_concurrently, finer_scans
from motorlake.sources.storage import StagingArea, Storage

# Maps each store to its row count column in the ledger.
STORE_COUNT_COLUMNS = {
    SILVER: "silver_rows",
    QUARANTINE: "quarantine_rows",
    DUPLICATES: "duplicate_rows",
}
_AUDIT_STORES = (QUARANTINE, DUPLICATES)
# Merged schema across all months; each data file only has the columns delivered for its month.
_SCHEMA_PATH = f"{SILVER}/_schema.json"
# Tasks sort their rows before a shuffle or write; this many rows use a few hundred MB.
_MAX_ROWS_PER_TASK = 1_000_000
_FEWEST_ROWS_PER_FILE = 50_000
# Split large months into chunks of 16 consecutive source indices, as adjacent rows compress well.
_ROW_CHUNK_ID = "shiftright(source_index, 4)"
_MONTH_PARTITION_VALUE = (
    "concat(if(mes_referencia BETWEEN 0 AND 9, '0', ''), mes_referencia)"
)


class SizedRows(NamedTuple):
    """Rows to write, with estimated row counts by month key (None for rows with no valid month).

    The estimates are only used to balance the write across tasks.
    """

    rows: DataFrame
    month_sizes: Mapping[int | None, int]


def list_stored_months(lake: Lake) -> list[int]:
    """Return Silver's month keys in ascending order, using only the partition directory listing."""
    months = []
    for partition in _list_partitions(lake.storage, lake.path(SILVER)):
        if (month := _parse_partition_month(partition)) is None:
            raise IntegrityError(
                f"Silver has a partition that is no month: {partition}"
            )
        months.append(month)
    if duplicate_months := [
        month for month, count in Counter(months).items() if count > 1
    ]:
        raise IntegrityError(
            f"Silver stores months twice: {format_months(duplicate_months)}"
        )
    return sorted(months)


def month_path(lake: Lake, store: str, month: int) -> str:
    """Return the partition path for a month in the given store."""
    return lake.path(f"{store}/year={month // 100}/month={month % 100:02d}")


def require_months_absent(lake: Lake, months: Sequence[int]) -> None:
    """Raise OutputExistsError if any of the months already exists in Silver."""
    if existing_months := set(months) & set(list_stored_months(lake)):
        raise OutputExistsError(
            f"Silver already holds {format_months(existing_months)}; ask for overwrite."
        )


def write_months(
    lake: Lake, stores: Mapping[str, SizedRows], is_history: bool = False
) -> None:
    """Write rows to the given stores, overwriting only the affected month partitions.

    Overwriting a month also removes its previous audit rows. Only history loads contain rows
    without a valid month, so a history load also replaces all such rows. Audit rows from one call
    share the same ``dq_processed_at``. ``file_name`` is null for rows from the history snapshot.
    """
    processed_at = lit(datetime.now(UTC))
    tables = {}
    for store, (df, month_sizes) in stores.items():
        metadata_cols = (
            {} if "file_name" in df.columns else {"file_name": expr("string(NULL)")}
        )
        if store in _AUDIT_STORES:
            metadata_cols["dq_processed_at"] = processed_at
        tables[store] = _repartition_by_month(
            df.withColumns(metadata_cols), month_sizes
        )
    stored_schema = _read_stored_schema(lake)
    schema = (
        _merge_schema(stored_schema, tables[SILVER].drop("year", "month"))
        if SILVER in tables
        else stored_schema
    )
    total_rows = sum(
        sum(sized_rows.month_sizes.values()) for sized_rows in stores.values()
    )
    with lake.staging() as staging:
        writes = (
            partial(
                table.write.partitionBy("year", "month").parquet,
                staging.path(store),
                compression="zstd",
            )
            for store, table in tables.items()
        )
        with finer_scans(lake.spark, ceil(total_rows / _MAX_ROWS_PER_TASK)):
            run_concurrently(lake.spark, *writes)
        if schema != stored_schema:
            staging.write_text(staging.path(_SCHEMA_PATH), schema.json())
        # Mark months stale before publishing, in case the job fails before Gold is rebuilt.
        if lake.has(GOLD):
            for partition in _list_partitions(staging, staging.path(SILVER)):
                lake.mark(STALE_MARKER, _parse_partition_month(partition))
        _publish_months(lake, staging, is_history)


def read_silver(lake: Lake) -> DataFrame:
    """Read the full Silver table, including the ``year`` and ``month`` partition columns.

    Extra columns delivered for only some months are null in the other months.
    """
    if not list_stored_months(lake):
        raise IncompleteLakeError(f"Silver is empty: {lake.path(SILVER)}")
    schema = _read_stored_schema(lake).add("year", "integer").add("month", "integer")
    silver_df = lake.spark.read.schema(schema).parquet(lake.path(SILVER))
    require_columns(
        silver_df, [*SOURCE_COLUMNS, "source_index", "data_referencia"], "Silver"
    )
    return silver_df


def read_store(lake: Lake, store: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns plus ``year`` and ``month``; a missing store reads as empty."""
    schema = f"{schema}, year int, month int"
    if not lake.has(store):
        return create_small_df(lake.spark, [], schema)
    return lake.spark.read.schema(schema).parquet(lake.path(store))


def validate_partitions(lake: Lake) -> list[Row]:
    """Validate Silver partitions and return their ``year``, ``month``, ``rows`` and ``periods``.

    Raises IntegrityError if a partition is empty or contains rows from another month.
    """
    stored_months = set(list_stored_months(lake))
    partition_stats = (
        read_store(lake, SILVER, "ano_referencia int, mes_referencia int")
        .groupBy("year", "month", *PERIOD)
        .count()
        .groupBy("year", "month")
        .agg(
            expr("year * 100 + month AS date_key"),
            expr("sum(count) AS rows"),
            expr("count(*) AS periods"),
            expr(
                "every(year <=> ano_referencia AND month <=> mes_referencia) AS in_place"
            ),
        )
        .collect()
    )
    if empty_months := stored_months - {row.date_key for row in partition_stats}:
        raise IntegrityError(
            f"Silver partitions are empty: {format_months(empty_months)}"
        )
    if mismatched_months := [
        row.date_key for row in partition_stats if not row.in_place
    ]:
        raise IntegrityError(
            f"Silver partitions hold rows of other months: {format_months(mismatched_months)}"
        )
    return partition_stats


def build_inventory(lake: Lake) -> DataFrame:
    """Return one row per stored month, with the preceding gap in months and table-level totals."""
    partitions_df = create_small_df(
        lake.spark,
        (row.asDict() for row in validate_partitions(lake)),
        "year int, month int, rows bigint, periods bigint, date_key int",
    )
    month_index = expr("year * 12 + month")
    gap_months = month_index - lag(month_index).over(Window.orderBy("date_key")) - 1
    return partitions_df.withColumns(
        {
            "missing_before": coalesce(gap_months, lit(0)),
            "total_rows": F.sum("rows").over(Window.partitionBy()),
            "first_period": F.min("date_key").over(Window.partitionBy()),
            "last_period": F.max("date_key").over(Window.partitionBy()),
        }
    ).drop("date_key")


def count_stored_rows(
    lake: Lake,
    stores: Sequence[str] = tuple(STORE_COUNT_COLUMNS),
    month: int | None = None,
) -> DataFrame:
    """Return per-store row counts and ``total_centavos`` for ``month``, or every Silver month."""
    partition_filter = "month BETWEEN 1 AND 12"
    if month:
        partition_filter = f"year = {month // 100} AND month = {month % 100}"
    aggregate_dfs = []
    for store in stores:
        agg_exprs = [F.count("*").alias(STORE_COUNT_COLUMNS[store])]
        if store == SILVER:
            agg_exprs.append(expr("try_sum(valor_centavos) AS total_centavos"))
        df = read_store(lake, store, "valor_centavos bigint").filter(partition_filter)
        aggregate_dfs.append(
            df.groupBy(expr("year * 100 + month AS date_key")).agg(*agg_exprs)
        )
    count_cols = [STORE_COUNT_COLUMNS[store] for store in stores]
    return (
        merge_aggregates(aggregate_dfs, ["date_key"])
        .filter("silver_rows > 0")
        .fillna(0, count_cols)
    )


def _repartition_by_month(
    df: DataFrame, month_sizes: Mapping[int | None, int]
) -> DataFrame:
    """Repartition rows into evenly sized write tasks, assigned in month order.

    Small months share a task and produce one file each; large months are split across tasks.
    """
    spark = df.sparkSession
    sizes = sorted((month or 0, size) for month, size in month_sizes.items() if size)
    total_rows = sum(size for _, size in sizes)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, ceil(total_rows / _MAX_ROWS_PER_TASK)
    )
    row_offsets = accumulate((size for _, size in sizes), initial=0)
    assignments = (
        {
            "_month": month,
            "_first_task": offset * num_tasks // total_rows,
            "_tasks": min(
                ceil(size * num_tasks / total_rows), ceil(size / _FEWEST_ROWS_PER_FILE)
            ),
        }
        for (month, size), offset in zip(sizes, row_offsets, strict=False)
    )
    assignments_df = create_small_df(
        spark, assignments, "_month int, _first_task int, _tasks int"
    )
    return (
        df.withColumn("_month", coalesce(period_key(), lit(0)))
        .join(broadcast(assignments_df), "_month", "left")
        .repartitionById(
            num_tasks, expr(f"_first_task + pmod(hash({_ROW_CHUNK_ID}), _tasks)")
        )
        .drop(*assignments_df.columns)
        .selectExpr("*", "ano_referencia AS year", f"{_MONTH_PARTITION_VALUE} AS month")
    )


def _read_stored_schema(lake: Lake) -> StructType:
    """Read Silver's schema file, falling back to merging the Parquet footers if it is missing."""
    if lake.has(_SCHEMA_PATH):
        return StructType.fromJson(
            json.loads(lake.storage.read_text(lake.path(_SCHEMA_PATH)))
        )
    if not list_stored_months(lake):
        return StructType()
    return (
        lake.spark.read.parquet(lake.path(SILVER), mergeSchema=True)
        .drop("year", "month")
        .schema
    )


def _merge_schema(stored_schema: StructType, df: DataFrame) -> StructType:
    """Add new columns to the schema, rejecting type changes that would make Silver unreadable."""
    fields = {field.name.lower(): field for field in stored_schema}
    for field in df.schema:
        stored_type = fields.setdefault(
            field.name.lower(), field
        ).dataType.simpleString()
        if stored_type != field.dataType.simpleString():
            raise SchemaError(
                f"Silver holds {field.name} as {stored_type}, not as delivered now."
            )
    return StructType(list(fields.values()))


def _publish_months(lake: Lake, staging: StagingArea, is_history: bool) -> None:
    stores = (*_AUDIT_STORES, SILVER)
    if not any(map(lake.has, stores)):
        for store in stores:
            if staging.exists(staging.path(store)):
                staging.publish(store)
        return
    if staging.exists(staging.path(_SCHEMA_PATH)):
        staging.publish(_SCHEMA_PATH, replace=True)
    staged = {store: _list_partitions(staging, staging.path(store)) for store in stores}
    to_replace = set().union(*staged.values())
    if is_history:
        existing = (
            path
            for store in _AUDIT_STORES
            for path in _list_partitions(staging, lake.path(store))
        )
        to_replace.update(
            partition
            for partition in existing
            if _parse_partition_month(partition) is None
        )
    for partition in sorted(to_replace):
        for store in stores:
            if partition in staged[store]:
                staging.publish(f"{store}/{partition}", replace=True)
            elif store in _AUDIT_STORES:
                staging.archive(f"{store}/{partition}")


def _parse_partition_month(partition: str) -> int | None:
    year, month = (part.partition("=")[2] for part in partition.split("/"))
    is_valid = year.isdigit() and month.isdigit() and 1 <= int(month) <= 12
    return int(year) * 100 + int(month) if is_valid else None


def _list_partitions(storage: Storage, table_path: str) -> set[str]:
    return {
        f"{year}/{month}"
        for year in storage.names(table_path)
        if year.startswith("year=")
        for month in storage.names(f"{table_path}/{year}")
        if month.startswith("month=")
    }
