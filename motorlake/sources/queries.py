"""Ingestion queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from motorlake.operators.grouping import union_by_name
from motorlake.operators.numbering import with_position_in_group
from motorlake.session import new_work_path
from motorlake.sources import inflation, landing, releases, revisions, tables


def release_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published release selected for each month."""
    return releases.select_releases(tables.read_releases(spark, data_dir))


def release_asset_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's original snapshot file, or the reason none was selected."""
    return releases.select_assets(tables.read_releases(spark, data_dir))


def release_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the months that the publisher skipped and flag those that block a backfill."""
    watermark = releases.latest_month(tables.read_history(spark, data_dir))
    return releases.release_calendar(tables.read_releases(spark, data_dir), watermark)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return released months not covered by the historical data or a landed price file."""
    watermark = releases.latest_month(tables.read_history(spark, data_dir))
    landed = tables.read_monthly(spark, data_dir).filter(landing.is_price_file())
    return releases.find_missing_months(
        tables.read_releases(spark, data_dir), watermark, landed
    )


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed file and report whether it is usable, ignored or blocks ingestion."""
    return landing.build_file_inventory(tables.read_monthly(spark, data_dir)).drop(
        "date_key"
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and label changes between consecutive snapshots."""
    return revisions.find_revisions(tables.read_snapshots(spark, data_dir))


def source_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze row's zero-based file position, treating history as one unnamed file."""
    history = tables.read_history(spark, data_dir).withColumn(
        "layer", lit("historical")
    )
    monthly = tables.read_monthly(spark, data_dir).withColumn("layer", lit("monthly"))
    bronze = union_by_name([history, monthly]).select("layer", "row_id", "file_name")
    return with_position_in_group(
        bronze, ["layer", "file_name"], "row_id", "row_position"
    )


def inflation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inflation responses, write the typed table and return it."""
    responses = tables.read_inflation_responses(spark, data_dir)
    return inflation.write_inflation(responses, new_work_path(spark, "inflation"))
