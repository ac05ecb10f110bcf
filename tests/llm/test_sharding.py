"""Tests for sharding, checked against sequential longest-processing-time (LPT) scheduling."""

import heapq
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from motorlake.llm.queries import balanced_shards
from motorlake.llm.sharding import assign_shards, write_shards
from tests.llm.texts import documents, table, with_conflicting_columns
from tests.support import force_shuffle_joins, setting

SCHEMA = "number bigint, family string, weight bigint"


def assign(df, num_shards):
    return assign_shards(df, num_shards, "family", "weight", "number")


def assert_valid_assignment(assignments):
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shards_by_group[row.family].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_loads_match_sequential_lpt_regardless_of_partitioning(spark):
    rng = Random(1)
    rows = [(n, f"f{rng.randrange(300)}", rng.randrange(1, 200)) for n in range(900)]
    rows += [(n, f"alone{n}", rng.choice([3, 7])) for n in range(900, 3000)]
    group_sizes, loads = Counter(), [0] * 7
    for _, group_key, weight in rows:
        group_sizes[group_key] += weight
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(loads, loads[0] + size)

    assignments = assign(table(spark, SCHEMA, rows), 7).collect()
    assert_valid_assignment(assignments)
    assert sorted(
        sum(r.weight for r in assignments if r.shard == s) for s in range(7)
    ) == sorted(loads)
    with force_shuffle_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        assert sorted(
            assign(table(spark, SCHEMA, rows[::-1], 5), 7).collect()
        ) == sorted(assignments)


def test_skewed_group_gets_dedicated_shard(spark):
    df = spark.range(9000).selectExpr(
        "id number", "if(id % 3 = 0, -1, id) family", "9 weight"
    )
    assignments = assign(df, 4).collect()
    assert_valid_assignment(assignments)
    assert Counter(row.shard for row in assignments) == {
        0: 3000,
        1: 2000,
        2: 2000,
        3: 2000,
    }


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (None, None, None),
        (2, "a", -4),
        (3, "b", 2**60),
        (3, "b", 2**60),
    ]
    input_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    sharded_df = assign(input_df, 5)
    assert sharded_df.columns == input_df.columns
    assert Counter(
        (row.family, row.shard, row.key) for row in sharded_df.collect()
    ) == {
        ("b", 0, "mine"): 2,
        (None, 1, "mine"): 2,
        ("a", 2, "mine"): 1,
    }
    assert_valid_assignment(sharded_df.collect())


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign(table(spark, SCHEMA, []), 3).isEmpty()
    with pytest.raises(ValueError):
        assign(table(spark, SCHEMA, []), 0)


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    df = spark.range(3000).selectExpr("int(id % 3) AS shard", "999 - id div 3 AS slot")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_shards(df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(1000))


def test_sizes_documents_in_bytes_and_colocates_duplicates(spark, tmp_path):
    texts = [None, "é", "é", "x" * 3_000_000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(balanced_shards(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, "bytes", 2, 0, None),
        (1, 3, zlib.crc32("é".encode()), "bytes", 1, 0, None),
        (2, 3, zlib.crc32("é".encode()), "bytes", 1, 1, None),
        (3, 3_000_001, zlib.crc32(texts[3].encode()), "bytes", 0, 0, None),
    ]
