"""Many-to-one joins that broadcast small lookup tables and otherwise salt hot keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from motorlake.operators.checkpoints import (
    checkpoint,
    checkpoint_with_aggregates,
    create_small_df,
    total_bytes,
)

# A key with fewer rows is not worth salting, regardless of its share of the data.
HOT_KEY_ROWS = 1_000
_HOT_KEY_SAMPLE_FRACTION = 0.01
PARTITION_ID_SALT = "spark_partition_id()"
# The Bloom filter has at most 2^20 64-bit words, and each key sets four bits in one word.
_FILTER_ADDRESS_BITS = 20
_BLOOM_BITS_PER_KEY = 4


def can_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Whether a known size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    threshold_bytes = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    return size_bytes is not None and size_bytes <= threshold_bytes


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left side's key columns. Null-safe by default."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys in a sample of ``rows``; return their salt counts, or None if there are none.

    Salt counts only affect how a join is distributed across tasks, never its result.
    """
    sample = rows.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=1)
    return _compute_salt_counts(sample, keys, lit(round(1 / _HOT_KEY_SAMPLE_FRACTION)))


def find_hot_keys_from_counts(
    table: DataFrame, keys: Sequence[str], uses: str
) -> DataFrame | None:
    """Like ``find_hot_keys``, but read each key's row count from the ``uses`` column."""
    return _compute_salt_counts(
        table.filter(col(uses) >= HOT_KEY_ROWS), keys, col(uses)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    nulls_match: bool = True,
    spread_by: str = PARTITION_ID_SALT,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle join ``rows`` to ``table``, salting each hot key in proportion to its row count.

    The salt defaults to the row's input partition ID. Unlike a random number, it is stable across
    task retries, and unlike a row hash, it also spreads exact duplicates.
    ``tasks`` fixes the number of join tasks, provided ``nulls_match`` is False.
    """

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return join_on(left, right, join_keys, how, nulls_match)

    if hot_keys is None:
        return shuffle_join(rows, table, keys)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_hot_key"), "left"
        )
        return joined.withColumn("_salt", expr(salt_expr)).drop(*hot_keys.columns)

    salted_rows = add_salt(rows, f"int(pmod({spread_by}, coalesce(_salts, 1)))")
    replicated_table = add_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return shuffle_join(salted_rows, replicated_table, [*keys, "_salt"]).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size_bytes: int | None = None,
    uses: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, handling any size or key skew.

    ``size_bytes`` is a known upper bound on the table's size. If omitted, the table is
    checkpointed and measured first. ``uses`` names a column of the table that holds each key's
    row count. If omitted, hot keys are detected by sampling. The join is null-safe.
    """
    max_key_rows = math.inf
    if size_bytes is None:
        max_rows_expr = F.max(uses or lit(max_key_rows)).alias("most")
        table, metrics = checkpoint_with_aggregates(
            table, total_bytes(table), max_rows_expr
        )
        size_bytes = metrics["size_bytes"]
        max_key_rows = metrics["most"] or 0
    if can_broadcast(rows.sparkSession, size_bytes):
        return join_on(rows, broadcast(table), keys, how)
    if max_key_rows < HOT_KEY_ROWS:
        return join_on(rows, table, keys, how)
    hot_keys = (
        find_hot_keys_from_counts(table, keys, uses)
        if uses
        else find_hot_keys(rows, keys)
    )
    return salted_join(rows, table, keys, hot_keys, how)


def with_bloom_filter_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag that is true for every row whose key is in ``table``, allowing false positives.

    ``rows`` is not shuffled: the keys are broadcast as a Bloom filter whose size is bounded
    regardless of table size. An exact join then needs only the flagged rows. Matching is null-safe.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _FILTER_ADDRESS_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_filter = table.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return (
        rows.join(broadcast(bloom_filter), expr(f"{word_index} = _word"), "left")
        .withColumn(name, expr(f"(~_bits & ({bitmask})) <=> 0"))
        .drop(*bloom_filter.columns)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    Equivalent to a window aggregate, but safe for unbounded groups: no task holds a whole group.
    """
    rows = checkpoint(rows)
    return lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame | None:
    """Give each key larger than half a shuffle partition one salt per half partition it fills.

    There are at most two such keys per partition, so the result is bounded at any data size.
    The rollup's grand total has the largest weight, so it sorts first.
    """
    spark = rows.sparkSession
    num_half_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted_keys = rows.select(xxhash64(*keys).alias("key"), weight.alias("weight"))
    key_totals = weighted_keys.rollup("key").agg(F.sum("weight").alias("weight"))
    frequent_keys = key_totals.filter(col("weight") >= HOT_KEY_ROWS).orderBy(
        desc("weight"), "key"
    )
    total, *candidates = frequent_keys.take(num_half_partitions + 1) or [None]
    hot_keys = [
        {
            "_hot_key": row.key,
            "_salts": math.ceil(row.weight * num_half_partitions / total.weight),
        }
        for row in candidates
        if row.weight * num_half_partitions > total.weight
    ]
    return (
        create_small_df(spark, hot_keys, "_hot_key bigint, _salts int")
        if hot_keys
        else None
    )
