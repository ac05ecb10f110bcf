"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from motorlake.operators.checkpoints import create_small_df


def words(seed: object, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def sentences(seed: object, count: int, length: int = 12) -> str:
    """Generate a single line of ``count`` sentences, each with ``length`` random words."""
    return " ".join(" ".join(words((seed, i), length)) + "." for i in range(count))


def table(
    spark: SparkSession, schema: str, rows: Iterable, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most ``partitions`` partitions."""
    column_names = StructType.fromDDL(schema).names
    records = (dict(zip(column_names, row, strict=True)) for row in rows)
    return create_small_df(spark, records, schema).coalesce(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id bigint, text string", rows, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """id key row node content class_id score label lang_pred ids shard slot size host
        blocks cell vector version spans after words hash position a.b"""
    extra_columns = (
        lit("mine").alias(name) for name in names.split() if name not in df.columns
    )
    return df.select("*", *extra_columns)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
