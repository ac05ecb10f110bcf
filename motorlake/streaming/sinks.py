"""Exactly-once Parquet sinks for streaming jobs, partitioned by batch ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from motorlake.sources.storage import StagingArea, Storage

SNAPSHOT_EVERY = 24


class AppendTable:
    """An append-only table with data in ``root/rows`` and its checkpoint in ``root/progress``.

    Writes are idempotent: each batch's partition is published once, by a single rename.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.progress = f"{root}/progress"
        self._spark = spark
        self._root = root
        self._schema = schema
        self._storage = Storage(spark)
        self._storage.make_folder(f"{root}/rows")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless an earlier attempt already committed it."""
        partition_path = f"rows/batch={batch_id}"
        with StagingArea(self._spark, self._root) as staging:
            # Evaluate the batch even on a retry, since that is what commits the stream's state.
            rows.write.parquet(staging.path(partition_path))
            if not staging.exists(f"{self._root}/{partition_path}"):
                staging.publish(partition_path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.batches().drop("batch")

    def batches(self) -> DataFrame:
        """Read the rows of all batches, including the ``batch`` partition column."""
        schema = StructType(list(self._schema)).add("batch", "long")
        return self._spark.read.schema(schema).parquet(f"{self._root}/rows")


class UpsertTable(AppendTable):
    """A merge-on-read table in which new rows replace earlier rows with the same ``key``.

    Each batch writes only its own rows, and reads select the latest row per key. To limit read
    amplification, every ``SNAPSHOT_EVERY``-th batch writes a full snapshot instead, so later reads
    can skip all earlier partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema)
        self._key = key

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless an earlier attempt already committed it."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            changes = rows.withColumn("batch", lit(batch_id))
            rows = self._latest(self._batches_up_to(batch_id - 1).unionByName(changes))
        super().write(rows, batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch ``as_of`` (inclusive), defaulting to the latest batch."""
        if as_of is None:
            partitions = (
                name.partition("=")
                for name in self._storage.names(f"{self._root}/rows")
            )
            as_of = max(
                (int(value) for column, _, value in partitions if column == "batch"),
                default=0,
            )
        return self._latest(self._batches_up_to(as_of))

    def _batches_up_to(self, batch_id: int) -> DataFrame:
        return self.batches().filter(
            col("batch").between(batch_id - batch_id % SNAPSHOT_EVERY, batch_id)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in self._schema.names if name not in self._key))
        latest = rows.groupBy(*self._key).agg(max_by(values, "batch").alias("latest"))
        return latest.select(*self._key, "latest.*").select(*self._schema.names)
