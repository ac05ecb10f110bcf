"""Reliable checkpoints, with size measurements for broadcast join decisions."""

from collections.abc import Callable, Iterable, Mapping
from threading import Thread
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.schema import quoted
from motorlake.session import get_shared_dir
from motorlake.sources.storage import create_temp_dir

Materializer = Callable[[DataFrame], DataFrame]

_FIELD_BYTES = 8
_OBSERVATION_WAIT_SECONDS = 2


class SizedCheckpoint(NamedTuple):
    """A checkpointed table with its row count and uncompressed size."""

    table: DataFrame
    rows: int
    size_bytes: int


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written_table(
    rows: DataFrame, compression: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Materialize as Parquet: slower to set up than ``checkpoint``, but cheaper for large tables.

    This also gives the planner the actual table size. A checkpoint inherits the size estimate of
    its source plan, and in iterative joins that estimate grows until planning alone takes hours.
    The table is deleted when the application ends. ``compression`` and ``rows_per_file`` (the
    maximum number of rows per output file) default to the session settings.
    """
    path = create_temp_dir(rows.sparkSession)
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.mode("append").options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_aggregates(
    rows: DataFrame, *aggregates: Column, store: Materializer = checkpoint
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    table = store(rows.observe(observation, *aggregates))
    # Observations are delivered as listener events, which a busy cluster may drop. To avoid
    # blocking forever, time out and fall back to aggregating the checkpoint.
    metrics: dict[str, Any] = {}
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(_OBSERVATION_WAIT_SECONDS)
    return table, metrics or table.agg(*aggregates).first().asDict()


def measure(rows: DataFrame, store: Materializer = checkpoint) -> SizedCheckpoint:
    """Checkpoint ``rows`` and compute its row count and size in the same pass."""
    row_count = expr("count(*) AS rows")
    table, metrics = checkpoint_with_aggregates(
        rows, row_count, total_bytes(rows), store=store
    )
    return SizedCheckpoint(table, **metrics)


def total_bytes(rows: DataFrame) -> Column:
    """Return a ``size_bytes`` aggregate that estimates the uncompressed in-memory size."""
    size_exprs = [f"{_FIELD_BYTES * (len(rows.columns) + 1)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({quoted(name)})), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size_bytes")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a job's summary rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
