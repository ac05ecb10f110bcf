"""Run the streaming jobs by replaying the tables in a data directory as micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motorlake.lake.layout import SILVER, create_scratch_lake
from motorlake.lake.silver import read_store
from motorlake.schema import BRONZE_SCHEMA, PRICE_SCHEMA, SILVER_SCHEMA
from motorlake.session import new_work_path
from motorlake.sources.tables import read_monthly, table_path
from motorlake.star.model import read_star
from motorlake.streaming import jobs
from motorlake.streaming.ingest import ingest_new_files
from motorlake.streaming.replay import (
    replay,
    replay_arrivals,
    estimate_state_partitions,
)

_SCHEMAS = {
    "bronze_history": BRONZE_SCHEMA,
    "bronze_monthly": BRONZE_SCHEMA,
    "release_rows": f"release_id bigint, asset_name string, {BRONZE_SCHEMA}",
}


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files in groups, restarting the stream for each, and return Silver."""
    lake = create_scratch_lake(spark)
    for _ in replay_arrivals(lake, read_monthly(spark, data_dir)):
        ingest_new_files(lake)
    return read_store(lake, SILVER, SILVER_SCHEMA).drop("year", "month")


def stream_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the overlapping snapshots and return the deduplicated price rows."""
    return _backfill(jobs.keep_distinct_rows, spark, data_dir, "release_rows")


def stream_latest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history and return each vehicle's latest labels and price."""
    return _backfill(jobs.keep_latest_vehicles, spark, data_dir, "bronze_history")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and count the row-level rule violations in each."""
    return _backfill(jobs.keep_quality_counts, spark, data_dir, "release_rows")


def stream_collision_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rows and return the grain keys that have conflicting rows."""
    return _backfill(jobs.keep_collisions, spark, data_dir, "bronze_monthly")


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prices and return volume and price totals per month and vehicle type."""
    prices = replay(spark, table_path(data_dir, "star_prices"), PRICE_SCHEMA)
    return jobs.upsert_market_totals(
        prices, new_work_path(spark, "totals"), read_star(spark, data_dir)
    )


def _backfill(
    job: Callable, spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Replay a table through a stateful job, with state partitions sized for that table."""
    path = table_path(data_dir, table_name)
    stream = replay(spark, path, _SCHEMAS[table_name])
    return job(
        stream,
        new_work_path(spark, job.__name__),
        estimate_state_partitions(spark, path),
    )
