"""Row numbering and ranking without a global window over the full table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from motorlake.operators.checkpoints import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_BLOCK_BITS = 16
_REGION_BITS = 24


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, which must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_input_order_row_number(sorted_df, output_col, start)


def with_input_order_row_number(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in input order.

    Rows are checkpointed with their position within the partition, so the numbers cannot
    change if an executor is lost. Only one count per partition is collected.
    """
    indexed_df = checkpoint(df.withColumn("_place", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    row_counts = dict(indexed_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed_df.withColumn(
        output_col, expr(f"{offset_expr} + _place % {1 << _ROW_BITS}")
    ).drop("_place")


def with_position_in_group(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add each row's zero-based position in its group, ordered by the unique integer ``id_col``.

    IDs are bucketed into blocks of 2^16, and blocks into regions of 2^24. Rows are sorted only
    within their block, and block offsets are summed from block and region counts. No window
    partition therefore exceeds 2^24 rows, regardless of group size or ID distribution.
    """
    df = df.withColumns(
        {"_group": struct(*keys), "_block": shiftright(id_col, _BLOCK_BITS)}
    )
    block_counts = checkpoint(
        df.groupBy("_group", "_block")
        .agg(count("*").alias("_rows"))
        .withColumn("_region", shiftright("_block", _REGION_BITS))
    )
    region_offsets = (
        block_counts.groupBy("_group", "_region")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            "_group",
            "_region",
            _preceding_row_count(["_group"], "_region").alias("_start"),
        )
    )
    block_start = col("_start") + _preceding_row_count(["_group", "_region"], "_block")
    block_offsets = block_counts.join(region_offsets, ["_group", "_region"]).select(
        "_group", "_block", block_start.alias("_start")
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_group", "_block").orderBy(id_col)
    )
    return (
        df.join(block_offsets, ["_group", "_block"])
        .withColumn(output_col, col("_start") + block_row_number - 1)
        .drop("_group", "_block", "_start")
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, numbered from 1."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``count_col`` descending. As in SQL ``RANK``, ties share a rank and leave gaps.

    Ranks are computed over the distinct counts. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, which bounds both the window and the broadcast.
    """
    df = checkpoint(df)
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .select(
            count_col,
            (_preceding_row_count([], desc(count_col)) + 1)
            .cast("int")
            .alias(output_col),
        )
    )
    return df.join(broadcast(ranks), count_col)


def _preceding_row_count(partition_by: Sequence[str], order_by: Column | str) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("_rows")
