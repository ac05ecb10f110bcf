"""Shared test helpers: SparkSession setup, DuckDB reference queries and result assertions."""

import math
import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_spark_session() -> SparkSession:
    """Get or create the SparkSession shared by all tests."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "512")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def force_shuffle_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcasting so that joins are shuffled and salted as on a cluster."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute the plan and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error.

    The physical plan must also contain no cross joins or Python UDFs.
    """
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows equal ``expected``, ignoring row order and float rounding error."""
    unmatched_rows = [tuple(row) for row in result_df.collect()]
    for expected_row in expected:
        matches = [
            row
            for row in unmatched_rows
            if len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        ]
        assert matches, f"{expected_row} is not among {unmatched_rows}"
        unmatched_rows.remove(matches[0])
    assert unmatched_rows == []


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
