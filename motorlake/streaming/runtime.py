"""File source and query execution helpers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# State grows with the data, so use the RocksDB state store unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()
BATCH_BYTES = 16 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    nested: bool = False,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream.

    Subdirectories are treated as table partitions unless ``nested`` enables recursive file lookup.
    Each batch is limited by ``files_per_batch`` if given, otherwise by ``bytes_per_batch``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    # By default, Spark ignores files more than a week older than the newest one seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def run_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Resume from ``checkpoint_dir``, process all available data, then stop.

    ``process_batch`` receives the rows added or updated by each micro-batch. After a failure, the
    batch is replayed with the same batch ID. ``state_partitions`` is fixed by the first call and
    defaults to the session's shuffle partitions.
    """
    spark = stream.sparkSession
    settings = {k: v for k, v in _STATE_SETTINGS.items() if not spark.conf.get(k, None)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with _override_startup_conf(spark, settings):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    query.awaitTermination()


@contextmanager
def _override_startup_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, which a query copies at startup."""
    with _QUERY_START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
