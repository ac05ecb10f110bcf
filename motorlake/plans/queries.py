"""Entry points that run the lake's jobs on the tables in a data directory.

Each call creates an empty lake in the shared directory and returns the job's summary or output.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when
from pyspark.sql.types import StructType

from motorlake.errors import IncompleteLakeError, IntakeError
from motorlake.functions.periods import find_missing_months, period_key
from motorlake.lake import bronze, catalog, gold, registry, silver
from motorlake.lake.layout import FACTS, LAYERS, SILVER, Lake, create_scratch_lake
from motorlake.operators.checkpoints import checkpoint, create_small_df
from motorlake.plans import loads
from motorlake.plans.append import append_months
from motorlake.plans.bootstrap import bootstrap
from motorlake.plans.catch_up import extract_missing_months
from motorlake.plans.corrections import correct_month, reprocess_lake
from motorlake.plans.incremental import Run, run_incremental
from motorlake.quality.triage import trusted_rows
from motorlake.schema import PERIOD
from motorlake.session import run_concurrently, new_work_path
from motorlake.sources.landing import PERIOD_SCHEMA, monthly_file_name
from motorlake.sources.releases import latest_month, release_tag
from motorlake.sources.tables import (
    read_history,
    read_monthly,
    read_releases,
    read_snapshots,
)
from motorlake.star.queries import read_trusted_history_and_files

_log = logging.getLogger(__name__)

# The month of the release that the history table was taken from.
HISTORY_RELEASE = 202512
# Default correction requests, as (month, patch, overwrite).
CORRECTIONS = (
    (202605, 0, False),
    (202605, 0, True),
    (202608, 2, True),
    (202609, 0, True),
    (202609, 2, True),
    (202311, 0, True),
)

_BOOTSTRAP_SCHEMA = (
    "status string, bronze_rows bigint, duplicate_rows bigint, quarantine_rows bigint,"
    " silver_rows bigint, first_period int, last_period int, date_rows bigint,"
    " vehicle_rows bigint, fact_rows bigint"
)
_STORED_COUNTS_SCHEMA = (
    "silver_rows bigint, quarantine_rows bigint, duplicate_rows bigint, fact_rows bigint,"
    " total_centavos bigint"
)
_RUN_SCHEMA = f"date_key int, origin string, {_STORED_COUNTS_SCHEMA}"
_MONTH_REPORT_SCHEMA = (
    "date_key int, file_name string, extracted boolean, release_tag string, asset_name string,"
    " bronze_rows bigint, duplicate_rows bigint, quarantine_rows bigint, silver_rows bigint,"
    " failed_rules string, validation_passed boolean"
)
_CORRECTION_SCHEMA = f"request int, date_key int, release_tag string, status string, bronze_rows bigint, {_STORED_COUNTS_SCHEMA}"
_REPROCESS_SCHEMA = (
    "date_key int, status string, snapshot_rows bigint, trusted_rows bigint, rows_before bigint,"
    f" {_STORED_COUNTS_SCHEMA}"
)
_FACT_SCHEMA = "date_key int, vehicle_key bigint, valor_centavos bigint"
_APPEND_SCHEMA = f"{_FACT_SCHEMA}, appended boolean, codigo string, nome_marca string, nome_modelo string"


def history_bootstrap(
    spark: SparkSession, data_dir: str, release_month: int = HISTORY_RELEASE
) -> DataFrame:
    """Bootstrap a lake from the history; return one row with the status and per-layer counts."""
    result = bootstrap(
        create_scratch_lake(spark), read_history(spark, data_dir), release_month
    )
    return create_small_df(spark, [asdict(result)], _BOOTSTRAP_SCHEMA)


def incremental_run(
    spark: SparkSession, data_dir: str, release_month: int = HISTORY_RELEASE
) -> DataFrame:
    """Bootstrap, land the monthly files and run the incremental load.

    Returns one row per stored month, or an empty DataFrame if either job aborts.
    """
    lake = create_scratch_lake(spark)
    run = _bootstrap_and_run(lake, data_dir, release_month)
    return (
        _count_stored_after_run(run, lake)
        if run
        else create_small_df(spark, [], _RUN_SCHEMA)
    )


def routine_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap and run the incremental load; return the run's summary of each month it loaded."""
    run = _bootstrap_and_run(create_scratch_lake(spark), data_dir)
    return create_small_df(
        spark, map(asdict, run.months if run else ()), _MONTH_REPORT_SCHEMA
    )


def patch_correction(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[int, int, bool]] = CORRECTIONS,
) -> DataFrame:
    """Re-extract months after an incremental run; return status and stored counts per request."""
    lake = create_scratch_lake(spark)
    if not _bootstrap_and_run(lake, data_dir):
        return create_small_df(spark, [], _CORRECTION_SCHEMA)
    releases = read_releases(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    results = []
    for request_number, (month, patch, overwrite) in enumerate(requests, start=1):
        status = correct_month(
            lake, releases, snapshots, month, patch, overwrite
        ).status
        file_path = lake.landing.price_files().get(monthly_file_name(month))
        stored_counts = (
            silver.count_stored_rows(lake, month=month).drop("total_centavos").first()
        )
        results.append(
            {
                "request": request_number,
                "date_key": month,
                "release_tag": release_tag(month, patch),
                "status": status,
                "bronze_rows": file_path
                and spark.read.schema(PERIOD_SCHEMA).parquet(file_path).count(),
                **(stored_counts.asDict() if stored_counts else {}),
            }
        )
    if not gold.star_is_current(lake) and not find_missing_months(
        silver.list_stored_months(lake)
    ):
        catalog.refresh_catalog(lake, gold.build_star(lake, overwrite=True))
    fact_totals = _collect_by_month(_fact_totals(lake))
    rows = (result | fact_totals.get(result["date_key"], {}) for result in results)
    return create_small_df(spark, rows, _CORRECTION_SCHEMA).fillna(0)


def lake_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a lake with a separate path per layer, and reprocess it from the latest snapshot.

    Returns one row per month, with the snapshot's row counts and stored counts before and after.
    """
    lake = replace(
        create_scratch_lake(spark),
        locations={layer: new_work_path(spark, layer) for layer in LAYERS},
    )
    bootstrap(lake, read_history(spark, data_dir), HISTORY_RELEASE)
    counts_by_month = defaultdict(dict)
    for row in silver.count_stored_rows(lake, [SILVER]).collect():
        counts_by_month[row.date_key]["rows_before"] = row.silver_rows
    releases = read_releases(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    result = reprocess_lake(lake, snapshots, releases, overwrite=True)
    if result.status != "ok":
        _log.error("The lake was not reprocessed in full: %s", result.status)
    for row in result.months:
        snapshot_counts = {
            "snapshot_rows": row["bronze_rows"],
            "trusted_rows": row["silver_rows"],
        }
        counts_by_month[row["date_key"]] |= snapshot_counts
    stored_counts = _collect_by_month(
        silver.count_stored_rows(lake).drop("total_centavos")
    )
    fact_totals = _collect_by_month(_fact_totals(lake)) if lake.has(FACTS) else {}
    rows = (
        {"date_key": key, "status": result.status}
        | row
        | stored_counts.get(key, {})
        | fact_totals.get(key, {})
        for key, row in counts_by_month.items()
    )
    return create_small_df(spark, rows, _REPROCESS_SCHEMA).fillna(0)


def star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history's star schema and append landed months; return facts with vehicle data."""
    lake = create_lake_with_star(spark, data_dir)
    if lake is None:
        return create_small_df(spark, [], _APPEND_SCHEMA)
    bronze.write_landing_files(lake, read_monthly(spark, data_dir))
    is_appended = col("date_key").isin(list(append_months(lake).months))
    facts_df = (
        gold.read_star(lake).undated_facts().rows.withColumn("appended", is_appended)
    )
    return facts_df.to(StructType.fromDDL(_APPEND_SCHEMA))


def release_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files and extract the missing months; return one row per missing month."""
    lake = create_scratch_lake(spark)
    watermark, _ = run_concurrently(
        spark,
        lambda: latest_month(read_history(spark, data_dir)),
        lambda: bronze.write_landing_files(lake, read_monthly(spark, data_dir)),
    )
    releases = read_releases(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    return extract_missing_months(lake, releases, snapshots, watermark).account


def snapshot_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the newest release's snapshot to historical Bronze; one verdict per snapshot."""
    releases = read_releases(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    return bronze.promote_snapshot(create_scratch_lake(spark), snapshots, releases)


def history_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver and audit stores from the history; return a summary per year and month."""
    return loads.load_history(
        create_scratch_lake(spark), read_history(spark, data_dir)
    ).account.select(
        *PERIOD,
        "bronze_rows",
        "duplicate_rows",
        "quarantine_rows",
        "silver_rows",
        "silver_centavos",
        "blocks_load",
    )


def monthly_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load each price file separately; return one summary row per file."""
    return loads.load_files(
        create_scratch_lake(spark), read_monthly(spark, data_dir)
    ).account


def month_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload historical months from redelivered files; return one row per stored month."""
    lake = create_lake_with_silver(spark, data_dir)
    counts_before_df = checkpoint(
        silver.count_stored_rows(lake, [SILVER]).selectExpr(
            "date_key", "silver_rows AS rows_before"
        )
    )
    load_result = loads.reprocess_months(
        lake, read_monthly(spark, data_dir), overwrite=True
    )
    is_replaced = col("date_key").isin(list(load_result.months)).alias("replaced")
    return (
        silver.count_stored_rows(lake, [SILVER])
        .join(broadcast(counts_before_df), "date_key")
        .select("date_key", is_replaced, "rows_before", "silver_rows", "total_centavos")
    )


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and build an inventory from its files; return one row per month."""
    return silver.build_inventory(create_lake_with_silver(spark, data_dir))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Silver and publish the star; its facts, or none if Silver is empty or has a gap."""
    lake = create_lake_with_star(spark, data_dir)
    if lake is None:
        return create_small_df(spark, [], _FACT_SCHEMA)
    return gold.read_star(lake).prices.to(StructType.fromDDL(_FACT_SCHEMA))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and the star schema, register their views and return the reconciliation."""
    lake = create_lake_with_star(spark, data_dir)
    if lake is None:
        return create_small_df(spark, [], catalog.RECONCILIATION_SCHEMA)
    return create_small_df(
        spark, [catalog.refresh_catalog(lake)], catalog.RECONCILIATION_SCHEMA
    )


def vehicle_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the vehicle dimension from the history, upsert the landed months and return it."""
    lake = create_scratch_lake(spark)
    history_df, landed_df = read_trusted_history_and_files(spark, data_dir)
    registry.initialize_registry(lake, history_df)
    registry.merge_into_registry(lake, landed_df)
    return registry.read_registry(lake)


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the history's valid rows in Silver."""
    lake = create_scratch_lake(spark)
    history_df = read_history(spark, data_dir)
    month_counts_df = history_df.groupBy(period_key()).count()
    valid_df, month_counts = run_concurrently(
        spark, lambda: trusted_rows(history_df), month_counts_df.collect
    )
    silver.write_months(lake, {SILVER: silver.SizedRows(valid_df, dict(month_counts))})
    return lake


def create_lake_with_star(spark: SparkSession, data_dir: str) -> Lake | None:
    """Create a lake with the history's Silver and star schema; return None if it is incomplete."""
    lake = create_lake_with_silver(spark, data_dir)
    try:
        gold.build_star(lake)
    except IncompleteLakeError as error:
        _log.error("No star was published: %s", error)
        return None
    return lake


def _bootstrap_and_run(
    lake: Lake, data_dir: str, release_month: int = HISTORY_RELEASE
) -> Run | None:
    """Bootstrap, land monthly files and run the incremental load; return None if a job aborts."""
    spark = lake.spark
    bootstrap_result, _ = run_concurrently(
        spark,
        lambda: bootstrap(lake, read_history(spark, data_dir), release_month),
        lambda: bronze.write_landing_files(lake, read_monthly(spark, data_dir)),
    )
    if bootstrap_result.status != "ok":
        return None
    releases = read_releases(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    try:
        return run_incremental(lake, releases, snapshots)
    except (IntakeError, IncompleteLakeError) as error:
        _log.error("The run stopped: %s", error)
        return None


def _fact_totals(lake: Lake) -> DataFrame:
    aggregations = expr("count(*) AS fact_rows"), expr(
        "try_sum(valor_centavos) AS total_centavos"
    )
    return gold.read_star(lake).prices.groupBy("date_key").agg(*aggregations)


def _collect_by_month(df: DataFrame) -> dict[int, dict]:
    return {row.date_key: row.asDict() for row in df.collect()}


def _count_stored_after_run(run: Run, lake: Lake) -> DataFrame:
    origin = (
        when(col("date_key").isin(list(run.extracted)), "extracted")
        .when(col("date_key").isin(list(run.processed)), "landed")
        .otherwise("history")
    )
    return (
        silver.count_stored_rows(lake)
        .select(
            "date_key", origin.alias("origin"), *silver.STORE_COUNT_COLUMNS.values()
        )
        .join(broadcast(_fact_totals(lake)), "date_key")
    )
