"""Read input tables from a data directory containing one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from motorlake.schema import conform_to_source_schema
from motorlake.sources.landing import with_row_ids

RELEASE_SCHEMA = (
    "release_id bigint, tag_name string, draft boolean, html_url string, url string,"
    " assets array<struct<name: string, browser_download_url: string, size: bigint>>"
)
RESPONSE_SCHEMA = "response_id bigint, body string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_prices(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a price table with the schema inferred from its files, plus a ``row_id``.

    An explicit schema would hide a missing column by filling it with nulls.
    """
    return with_row_ids(spark.read.parquet(table_path(data_dir, name)), lit(name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full-history snapshot with ``row_id`` and the source columns."""
    return _read_prices(spark, data_dir, "bronze_history")


def read_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all files in the landing directory, each with its ``file_name``."""
    return _read_prices(spark, data_dir, "bronze_monthly")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of downloaded snapshots, each with its ``release_id`` and ``asset_name``."""
    return _read_prices(spark, data_dir, "release_rows")


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the publisher's release metadata."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(
        table_path(data_dir, "source_releases")
    )


def read_inflation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored raw responses from the inflation API."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        table_path(data_dir, "inflation_responses")
    )


def _read_prices(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform_to_source_schema(read_raw_prices(spark, data_dir, name), name)
