"""Streaming jobs that incrementally maintain tables from price rows.

Each job processes all available input, writes to its own ``root`` directory and returns the current
table; the next call resumes from the checkpoint. No job uses a watermark, because a price for any
month can arrive at any time. Every job pre-aggregates or salts before shuffling to avoid skew from
hot keys.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    max_by,
    pmod,
    struct,
)

from motorlake.functions.periods import period_key
from motorlake.functions.text import is_merged_asset
from motorlake.operators.grouping import union_by_name
from motorlake.quality.rules import ROW_RULES, with_row_rule_flags
from motorlake.schema import GRAIN, LABELS, PERIOD, SOURCE_COLUMNS, VEHICLE
from motorlake.star.model import Star
from motorlake.streaming.runtime import run_available_now
from motorlake.streaming.sinks import AppendTable, UpsertTable

_DEDUP_SALT_BUCKETS = 256


def keep_distinct_rows(
    snapshot_rows: DataFrame, root: str, state_partitions: int | None = None
) -> DataFrame:
    """Deduplicate price rows across snapshots, appending each distinct version once.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. A row is new
    if its first and last occurrences are in the same batch.
    """
    new_rows = (
        snapshot_rows.filter(~is_merged_asset(col("asset_name")))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*SOURCE_COLUMNS)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = AppendTable(new_rows.sparkSession, root, new_rows.schema)
    run_available_now(new_rows, table.progress, table.write, state_partitions)
    return table.read()


def keep_latest_vehicles(
    bronze_rows: DataFrame, root: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert each vehicle's row count and the labels and price from its latest month.

    Only complete rows with a valid month and a positive price are included. Ties within a month
    are broken by lowest ``row_id``, and late data for an older month never replaces a newer row.
    """
    record = struct(
        *LABELS,
        "valor_centavos",
        period_key().alias("date_key"),
        expr("row_id AS source_index"),
    )
    vehicles = (
        with_row_rule_flags(bronze_rows)
        .filter("NOT (null_001 OR time_001 OR price_001)")
        .withColumn("ano_modelo", col("ano_modelo").try_cast("bigint"))
        .groupBy(*VEHICLE)
        .agg(
            max_by(record, struct(period_key(), bitwise_not("row_id"))).alias("winner"),
            count("*").alias("observations"),
        )
        .select(*VEHICLE, "winner.*", "observations")
    )
    return _upsert(vehicles, VEHICLE, root, state_partitions)


def keep_quality_counts(
    snapshot_rows: DataFrame, root: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert each snapshot's row count and violation counts for the row-level rules."""
    snapshot_key = ("release_id", "asset_name")
    flags = [rule.column for rule in ROW_RULES]
    counts = (
        with_row_rule_flags(snapshot_rows)
        .groupBy(*snapshot_key)
        .agg(
            expr("count(*) AS rows"),
            *(expr(f"count_if({flag}) AS {flag}") for flag in flags),
            expr(f"count_if({' OR '.join(flags)}) AS faulty_rows"),
        )
    )
    return _upsert(counts, snapshot_key, root, state_partitions)


def keep_collisions(
    bronze_rows: DataFrame, root: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert the grain keys that have two or more distinct rows.

    The state store has one entry per variant and one per grain key, so a batch accesses only its
    own keys regardless of how many batches preceded it. A salted deduplication pass runs first.
    """
    new_variants = (
        bronze_rows.select(
            *SOURCE_COLUMNS, pmod(F.hash("row_id"), _DEDUP_SALT_BUCKETS).alias("salt")
        )
        .dropDuplicates([*SOURCE_COLUMNS, "salt"])
        .dropDuplicates(list(SOURCE_COLUMNS))
        .select(*GRAIN, lit(True).alias("is_variant"))
    )
    collisions = (
        union_by_name([bronze_rows.withColumn("is_variant", lit(False)), new_variants])
        .groupBy(*PERIOD, "codigo", "ano_modelo", "sigla_combustivel")
        .agg(
            expr("count_if(is_variant) AS variants"),
            expr("count_if(NOT is_variant) AS rows"),
            expr("min(row_id) AS first_row_id"),
            expr("min(valor_centavos) AS min_centavos"),
            expr("max(valor_centavos) AS max_centavos"),
        )
        .filter("variants > 1")
    )
    table = _upsert(collisions, GRAIN, root, state_partitions)
    return table.withColumn("ano_modelo", col("ano_modelo").try_cast("bigint"))


def upsert_market_totals(prices: DataFrame, root: str, star: Star) -> DataFrame:
    """Upsert volume and price totals per month and vehicle type.

    The stream is used in place of ``star.prices``. Each micro-batch goes through the standard
    fact-to-dimension join, including its skew handling, and is added to the stored totals.
    """
    key_columns = ("date_key", "tipo_veiculo")
    totals_exprs = (
        *key_columns,
        "1L AS rows",
        "valor_centavos AS total_centavos",
        "valor_centavos AS lowest",
        "valor_centavos AS highest",
    )
    schema = prices.join(star.vehicles, "vehicle_key").selectExpr(*totals_exprs).schema
    totals = UpsertTable(prices.sparkSession, root, schema, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts = replace(star, prices=batch_df).facts().rows
        updated_totals = (
            totals.read(as_of=batch_id - 1)
            .unionByName(facts.selectExpr(*totals_exprs))
            .groupBy(*key_columns)
            .agg(
                expr("sum(rows) AS rows"),
                expr("sum(total_centavos) AS total_centavos"),
                expr("min(lowest) AS lowest"),
                expr("max(highest) AS highest"),
            )
        )
        totals.write(updated_totals, batch_id)

    run_available_now(prices, totals.progress, upsert_batch)
    return totals.read().selectExpr(
        *key_columns,
        "rows",
        "total_centavos",
        "lowest / 100 AS min_price_brl",
        "total_centavos / rows / 100 AS mean_price_brl",
        "highest / 100 AS max_price_brl",
    )


def _upsert(
    changes: DataFrame,
    key_columns: Sequence[str],
    root: str,
    state_partitions: int | None,
) -> DataFrame:
    table = UpsertTable(changes.sparkSession, root, changes.schema, key_columns)
    run_available_now(changes, table.progress, table.write, state_partitions)
    return table.read()
