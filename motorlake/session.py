"""Spark session setup, the shared working directory and concurrent Spark actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from motorlake.errors import LakeError

_MAX_CONCURRENT_ACTIONS = 8
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# The library is tuned for these settings but does not require them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables have one partition per month, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "motorlake") -> SparkSession:
    """Get or create the CLI session; master, memory and partitions come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can read.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise LakeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="motorlake-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def finer_scans(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the session's suggested minimum scan partitions to ``tasks``, if lower.

    Spark sizes scan partitions by compressed bytes, which are a poor proxy for in-memory size.
    """
    previous_value = spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
    if tasks <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_MIN_PARTITION_NUM_KEY, tasks)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITION_NUM_KEY)
        else:
            spark.conf.set(_MIN_PARTITION_NUM_KEY, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
