"""Replay stored tables as streams, to backfill a streaming job from data at rest."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.lake.layout import MONTHLY, Lake
from motorlake.sources.landing import write_by_file_name
from motorlake.sources.storage import Storage, create_temp_dir
from motorlake.streaming.runtime import BATCH_BYTES, read_parquet_stream

_BYTES_PER_STATE_PARTITION = 16 * 2**20


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet table at ``path`` in at least ``min_batches`` size-limited batches.

    The table is normally read in place. Batches consume whole files, so a table with fewer files
    than required batches is first rewritten as smaller files in a temporary directory.
    """
    table = spark.read.schema(schema).parquet(path)
    table_bytes = Storage(spark).size_bytes(path)
    min_batches = max(min_batches, ceil(table_bytes / batch_bytes))
    if len(table.inputFiles()) < min_batches:
        path = create_temp_dir(spark)
        writer = table.write.option(
            "maxRecordsPerFile", ceil(table.count() / (4 * min_batches))
        )
        writer.mode("append").parquet(path)
        table_bytes = Storage(spark).size_bytes(path)
    return read_parquet_stream(
        spark,
        path,
        schema,
        bytes_per_batch=min(table_bytes // min_batches + 1, batch_bytes),
    )


def estimate_state_partitions(spark: SparkSession, path: str) -> int:
    """Estimate state partitions from the table size, capped at the session's shuffle partitions.

    Spark never coalesces a stream's state partitions, and commits each one in every batch.
    """
    needed = ceil(Storage(spark).size_bytes(path) / _BYTES_PER_STATE_PARTITION)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(configured, max(needed, spark.sparkContext.defaultParallelism))


def replay_arrivals(
    lake: Lake, df: DataFrame, num_groups: int = 2
) -> Iterator[list[str]]:
    """Land the source files of ``df`` in arrival order, yielding file names after each group."""
    files = df.groupBy("file_name").agg(F.min("row_id").alias("first_row_id")).collect()
    file_names = [
        file.file_name for file in sorted(files, key=lambda file: file.first_row_id)
    ]
    group_size = max(ceil(len(file_names) / num_groups), 1)
    with lake.staging() as staging:
        paths = write_by_file_name(df, staging.path(MONTHLY))
        for start in range(0, len(file_names), group_size):
            file_group = file_names[start : start + group_size]
            for name in file_group:
                lake.landing.add(name, paths[name])
            yield file_group
