"""Read, write and validate price files in the landing zone.

A delivery is either a single Parquet file or a directory of part files named like one.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, url_encode, when

from motorlake.errors import IntakeError
from motorlake.functions.periods import month_label, period_key
from motorlake.operators.checkpoints import create_small_df
from motorlake.operators.grouping import union_by_name
from motorlake.operators.joins import lookup_join
from motorlake.schema import PERIOD, conform_to_source_schema, require_columns
from motorlake.session import run_concurrently
from motorlake.sources.storage import Storage, escape_glob_path

_PREFIX, _SUFFIX = "prices_", ".parquet"
# Use bigint to read period columns written as either 32-bit or 64-bit integers.
PERIOD_SCHEMA = "ano_referencia bigint, mes_referencia bigint"
COUNT_SCHEMA = f"file_name string, {PERIOD_SCHEMA}, count bigint"
BLOCKING_STATUSES = ("bad_period", "shared_month")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def monthly_file_name(month: int, qualifier: str = "") -> str:
    """Return the canonical file name for a month, such as 'prices_2026_09.parquet'."""
    return f"{_PREFIX}{month_label(month, '_')}{qualifier}{_SUFFIX}"


def is_price_file() -> Column:
    """Return whether ``file_name`` matches the price file pattern; other files are ignored."""
    return col("file_name").startswith(_PREFIX) & col("file_name").endswith(_SUFFIX)


def source_file_name() -> Column:
    """Return a scanned row's delivery name, taken from its source file or parent directory."""
    segment_index = f"if(startswith(_metadata.file_name, '{_PREFIX}'), -1, -2)"
    uri_name = f"substring_index(substring_index(_metadata.file_path, '/', {segment_index}), '/', 1)"
    # Decode twice: the path is a URI, and names are also percent-encoded on disk.
    disk_name = f"url_decode(replace({uri_name}, '+', '%2B'))"
    decoded_name = (
        f"coalesce(try_url_decode(replace({disk_name}, '+', '%2B')), {disk_name})"
    )
    return expr(f"if(contains(_metadata.file_path, '%'), {decoded_name}, {uri_name})")


def build_file_inventory(df: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` with its row count, periods and validation status.

    ``date_key`` is the month of a price file with exactly one valid month, and null otherwise.
    """
    return build_inventory_from_counts(df.groupBy("file_name", *PERIOD).count())


def build_inventory_from_counts(counts: DataFrame) -> DataFrame:
    """Build the ``build_file_inventory`` result from a row ``count`` per file, year and month."""
    raw_period_key = "try_cast(ano_referencia * 100L + mes_referencia AS int)"
    file_stats = counts.groupBy("file_name").agg(
        expr("sum(count) AS rows"),
        expr("count(*) AS periods"),
        expr(f"min({raw_period_key}) AS first_period"),
        expr(f"max({raw_period_key}) AS last_period"),
        when(is_price_file() & (count("*") == 1), F.max(period_key()))
        .cast("int")
        .alias("date_key"),
    )
    month_window = Window.partitionBy(
        "date_key", expr("if(date_key IS NULL, file_name, NULL)")
    )
    expected_name = expr(
        f"printf('{_PREFIX}%04d_%02d{_SUFFIX}', date_key div 100, date_key % 100)"
    )
    status = (
        when(~is_price_file(), "ignored")
        .when(col("date_key").isNull(), "bad_period")
        .when(count("*").over(month_window) > 1, "shared_month")
        .when(col("file_name") != expected_name, "misnamed")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def with_row_ids(scan: DataFrame, delivery_key: Column) -> DataFrame:
    """Add a ``row_id`` to a Parquet scan, giving each row's position within its ``delivery_key``.

    Part files are ordered by name. Positions come from file metadata, so they do not depend on
    how Spark partitions the scan. An existing ``row_id`` column is preserved.
    """
    if "row_id" in scan.columns:
        return scan
    part_path = col("_metadata.file_path").alias("_part")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_delivery").orderBy("_part")
    )
    offsets = (
        scan.select(delivery_key.alias("_delivery"), part_path)
        .groupBy("_delivery", "_part")
        .count()
        .select("_part", (cumulative_count - col("count")).alias("_start"))
    )
    indexed = scan.select("*", part_path, col("_metadata.row_index").alias("row_id"))
    numbered = lookup_join(indexed, offsets, ["_part"]).withColumn(
        "row_id", expr("_start + row_id")
    )
    return numbered.drop("_part", "_start")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivery as Bronze rows; raise ``SchemaError`` if a source column is missing."""
    return conform_to_source_schema(
        with_row_ids(spark.read.parquet(path), lit(path)), path
    )


def write_by_file_name(df: DataFrame, output_dir: str) -> dict[str, str]:
    """Write to a new directory, partitioned by ``file_name``, and return a name-to-path map."""
    encoded = df.withColumn("file_name", url_encode("file_name"))
    encoded.write.partitionBy("file_name").parquet(output_dir)
    paths = {}
    for entry in Storage(df.sparkSession).names(output_dir):
        column, _, value = entry.partition("=")
        if column == "file_name":
            name = (
                "" if value == _EMPTY_PARTITION_VALUE else unquote_plus(unquote(value))
            )
            paths[name] = f"{output_dir}/{entry}"
    return paths


class LandingZone:
    """A directory of deliveries, each added with a single rename."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._storage = Storage(spark)

    def price_files(self) -> dict[str, str]:
        """Return a mapping of price file names to glob-escaped paths."""
        return {
            unquote(entry): escape_glob_path(f"{self.path}/{entry}")
            for entry in self._storage.names(self.path)
            if entry.startswith(_PREFIX) and entry.endswith(_SUFFIX)
        }

    def add(self, name: str, source_path: str) -> None:
        """Move a completed delivery into the zone, encoding its name to prevent path traversal."""
        encoded_name = quote(name, safe="") if name.strip(".") else f"unnamed{name}"
        self._storage.move(source_path, f"{self.path}/{encoded_name}")

    def periods(self) -> DataFrame:
        """Return the ``file_name``, year and month of every row in the price files."""
        paths = self.price_files().values()
        if not paths:
            return create_small_df(
                self._spark, [], f"{PERIOD_SCHEMA}, file_name string"
            )
        scan = self._spark.read.schema(PERIOD_SCHEMA).parquet(*paths)
        return scan.withColumn("file_name", source_file_name())

    def count_rows(self) -> list[dict]:
        """Collect row counts per price file, year and month as dicts matching ``COUNT_SCHEMA``."""
        counts = self.periods().groupBy("file_name", *PERIOD).count()
        return [row.asDict() for row in counts.collect()]

    def files_by_month(self, counts: list[dict] | None = None) -> dict[int, str]:
        """Map each month to its price file name.

        Raises ``IntakeError`` unless each file has exactly one month, found in no other file.
        Pass ``counts`` from an earlier ``count_rows`` call to avoid rescanning the files.
        """
        counts = create_small_df(self._spark, counts or self.count_rows(), COUNT_SCHEMA)
        inventory = {
            row.file_name: row for row in build_inventory_from_counts(counts).collect()
        }
        for name in self.price_files():
            status = inventory[name].status if name in inventory else "bad_period"
            if status in BLOCKING_STATUSES:
                raise IntakeError(
                    f"{name} must hold one month that no other file has: {status}"
                )
        return {row.date_key: name for name, row in inventory.items()}

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the named price files as Bronze rows with a ``file_name`` column.

        Required columns are validated per file. Files with the same schema share one scan.
        """
        paths = self.price_files()
        if missing := [name for name in names if name not in paths]:
            raise IntakeError(
                f"No such price files in {self.path}: {', '.join(missing)}"
            )
        readers = (partial(self._spark.read.parquet, paths[name]) for name in names)
        paths_by_schema = defaultdict(list)
        for name, df in zip(
            names, run_concurrently(self._spark, *readers), strict=True
        ):
            require_columns(df, table=name)
            paths_by_schema[df.schema].append(paths[name])
        scans = (
            self._spark.read.schema(schema)
            .parquet(*file_paths)
            .withColumn("file_name", source_file_name())
            for schema, file_paths in paths_by_schema.items()
        )
        return union_by_name(
            conform_to_source_schema(with_row_ids(scan, col("file_name")))
            for scan in scans
        )
