"""Balance shard sizes using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must stay together are assigned, largest first, to the least loaded shard in a
min-heap. Groups of equal size are interchangeable, so the scheduler only needs the number of groups
of each size. Sizes are bucketed by their leading 12 bits, which gives at most 109,000 size classes
for any table. Spark counts the groups per class, ranks the groups by class, and joins the resulting
shard quotas back.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, struct

from motorlake.operators.checkpoints import create_small_df, written_table
from motorlake.operators.joins import lookup_join
from motorlake.operators.numbering import with_row_number

_SIZE_BITS = 12


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_col: Column | str,
    size_col: Column | str,
    order_col: Column | str,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the consecutive zero-based position in the shard.

    Rows with the same ``group_col``, including null, get the same shard and adjacent slots ordered
    by ``order_col``; duplicate rows each get their own slot. Per-shard totals of ``size_col`` differ
    by at most roughly the size of the largest group, and by far less if there are small groups. Null
    or negative sizes count as 0. Ties go to the lower shard, so the result does not depend on the
    input's partitioning or order. Existing ``shard`` and ``slot`` columns are replaced.

    All columns of ``df`` are shuffled, so pass ids and a digest rather than full texts.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = df.sparkSession
    keyed = df.select(group_col, size_col, order_col, struct("*")).toDF(
        "key", "size", "place", "row"
    )
    keyed = written_table(keyed)
    dropped_bits = f"greatest(length(bin(size)) - {_SIZE_BITS}, 0)"
    groups = written_table(
        keyed.groupBy("key")
        .agg(
            expr("sum(greatest(bigint(size), 0)) AS size"), count("*").alias("members")
        )
        .withColumn(
            "class",
            expr(f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})"),
        )
    )
    size_classes = groups.groupBy("class").agg(count("*"), F.sum("size")).collect()
    quotas = create_small_df(
        spark,
        _compute_shard_quotas(sorted(size_classes, reverse=True), num_shards),
        "class bigint, ends array<bigint>, shards array<int>",
    )
    assignments = (
        with_row_number(groups, [desc("class"), "key"], "rank", start=0)
        .join(quotas, "class")
        .selectExpr(
            "key",
            "members",
            "shards[size(filter(ends, stop -> stop <= rank))] AS shard",
        )
    )
    sharded = written_table(lookup_join(keyed, assignments, ["key"], uses="members"))
    numbered = with_row_number(sharded, ["shard", "key", "place"], "number")
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    slot = col("number") - col("first")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        numbered.join(broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Multiple tasks may write one shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_shard_quotas(
    size_classes: Iterable[tuple[int, int, int]], num_shards: int
) -> Iterator[dict]:
    """For each size class, yield the shards assigned its groups and their exclusive end ranks."""
    heap = [(0.0, shard) for shard in range(num_shards)]
    rank = 0
    for size_class, num_groups, total_size in size_classes:
        quotas = _assign_to_least_loaded(heap, num_groups, total_size / num_groups)
        _, *end_ranks = accumulate(quotas.values(), initial=rank)
        rank += num_groups
        yield {"class": size_class, "ends": end_ranks, "shards": list(quotas)}


def _assign_to_least_loaded(
    heap: list[tuple[float, int]], num_groups: int, size: float
) -> Counter[int]:
    """Assign equal-sized groups one by one to the least loaded shard; return the count per shard.

    When there are many groups, those guaranteed to fit below the final balanced load are assigned
    in bulk, which leaves about one heap operation per shard.
    """
    quotas: Counter[int] = Counter()
    if size == 0:
        per_shard, remainder = divmod(num_groups, len(heap))
        return +Counter(
            {
                shard: per_shard + (i < remainder)
                for i, (_, shard) in enumerate(sorted(heap))
            }
        )
    if num_groups > 2 * len(heap):
        heap.sort()
        cumulative_loads = accumulate(load for load, _ in heap)
        target_load = min(
            (total + num_groups * size) / n
            for n, total in enumerate(cumulative_loads, start=1)
        )
        quotas.update(
            {
                shard: max(int((target_load - load) / size) - 1, 0)
                for load, shard in heap
            }
        )
        heap[:] = sorted((load + quotas[shard] * size, shard) for load, shard in heap)
    for _ in range(num_groups - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return +quotas
