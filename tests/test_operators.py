"""Test the distributed operators against brute-force results and on skewed keys."""

from collections import defaultdict
from random import Random
from threading import Event

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, spark_partition_id

from motorlake.operators import joins
from motorlake.operators.checkpoints import measure, create_small_df
from motorlake.operators.components import connected_components, build_star_edges
from motorlake.operators.grouping import merge_aggregates
from motorlake.operators.numbering import (
    with_row_number,
    with_position_in_group,
    rank_by_count,
)
from motorlake.operators.quantiles import exact_quantiles
from tests.builders import values
from tests.support import force_shuffle_joins, get_physical_plan, setting

FRACTIONS = {"lowest": 0.0, "tenth": 0.1, "q1": 0.25, "middle": 0.5, "highest": 1.0}


def make_null_skewed_df(spark):
    """Return 60,000 rows in 8 partitions, a third of them with a null key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )


@pytest.mark.parametrize("keys", [["name"], []])
def test_exact_quantiles_match_numpy(spark, keys):
    rng = Random(1)
    groups = {
        None: [rng.randrange(-(2**40), 2**40) for _ in range(500)],
        "one value": [7],
        "ties": [5] * 300 + [rng.randrange(10**6) for _ in range(301)],
        "across a bucket edge": [65_535, 65_536],
        "dense": [rng.randrange(200_000) for _ in range(2000)],
    }
    rows = [{"name": name, "x": x} for name, xs in groups.items() for x in [*xs, None]]
    df = create_small_df(spark, rows, "name string, x bigint")
    actual = exact_quantiles(df, keys, "x", FRACTIONS, {"kinds": "x"}).collect()
    assert len(actual) == (len(groups) if keys else 1)
    for row in actual:
        xs = groups[row.name] if keys else sum(groups.values(), [])
        expected = np.quantile(xs, list(FRACTIONS.values()))
        assert [row[name] for name in FRACTIONS] == pytest.approx(expected, rel=1e-12)
        assert (row.value_count, row.kinds) == (len(xs), len(set(xs)))


def test_exact_quantiles_avoid_in_memory_percentile_aggregate(spark):
    df = spark.range(10).selectExpr("id % 2 AS parity", "id")
    assert "percentile" not in get_physical_plan(
        exact_quantiles(df, ["parity"], "id", FRACTIONS)
    )


def test_hot_key_salt_count_is_proportional_to_row_count(spark):
    counts_df = spark.range(1501).selectExpr(
        "id AS key", "if(id = 0, 500, 1) * 2000 AS uses"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "2000"):
        hot_keys_df = joins.find_hot_keys_from_counts(counts_df, ["key"], "uses")
    assert values(hot_keys_df.groupBy("_salts").count(), "_salts", "count") == [
        (2, 1500),
        (1000, 1),
    ]


@pytest.mark.parametrize("uses", [None, "count"])
def test_salting_reduces_skew_without_changing_results(spark, monkeypatch, uses):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    df = make_null_skewed_df(spark)
    lookup_df = (
        df.groupBy("key").count().selectExpr("*", "coalesce(key, -1) AS payload")
    )
    with force_shuffle_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], uses=uses)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert joined_df.filter("payload <> coalesce(key, -1)").isEmpty()
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 15_000


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df = make_null_skewed_df(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10KB"):
        small_df = df.filter("key < 50")
        large_df = df.filter("key < 5000")
        assert "BroadcastHashJoin [coalesce(key" in get_physical_plan(
            joins.lookup_join(df, small_df, ["key"])
        )
        assert "SortMergeJoin [coalesce(key" in get_physical_plan(
            joins.lookup_join(df, large_df, ["key"])
        )


def test_measure_includes_strings_nested_in_structs(spark):
    wide_df = spark.range(3).selectExpr(
        "repeat('x', 1000) AS a", "struct(repeat('y', 1000)) AS b"
    )
    measured = measure(wide_df)
    assert measured.rows == 3
    assert 6000 < measured.size_bytes < 6300
    assert measure(wide_df.limit(0))[1:] == (0, 0)


def test_measure_does_not_hang_when_observation_never_completes(spark, monkeypatch):
    release_event = Event()
    monkeypatch.setattr(
        Observation, "get", property(lambda _: release_event.wait() and {})
    )
    try:
        assert measure(spark.range(4))[1:] == (4, 64)
    finally:
        release_event.set()


def test_group_aggregates_include_null_key(spark, either_size):
    df = joins.with_group_aggregates(
        make_null_skewed_df(spark), ["key"], count("*").alias("size")
    )
    assert values(df.groupBy("size").count(), "size", "count") == [
        (1, 40_000),
        (20_000, 20_000),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id % 3 = 0 AS hot", "xxhash64(id) AS x")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered_df = with_row_number(df, ["hot", "x"], "number", start=11)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert [row[2] for row in values(numbered_df, "hot", "x", "number")] == list(
        range(11, 5011)
    )


def test_position_in_group_ignores_id_gaps(spark):
    rng = Random(2)
    ids = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(8, 64) for _ in range(30)
    }
    rows = [{"file": rng.choice([None, "a", ""]), "id": row_id} for row_id in ids]
    result_df = with_position_in_group(
        create_small_df(spark, rows, "file string, id long"), ["file"], "id", "at"
    )
    assert dict(values(result_df, "id", "at")) == {
        row["id"]: sum(
            other["file"] == row["file"] and other["id"] < row["id"] for other in rows
        )
        for row in rows
    }


def test_tied_counts_share_a_rank(spark):
    df = create_small_df(spark, ({"n": n} for n in [9, 5, 5, 5, 1]), "n bigint")
    assert values(rank_by_count(df, "n", "rank"), "rank") == [1, 2, 2, 2, 5]


def test_merge_aggregates_matches_null_keys_and_keeps_unmatched_keys(spark):
    left_df = create_small_df(
        spark, [{"k": None, "a": 1}, {"k": "x", "a": 2}], "k string, a int"
    )
    right_df = create_small_df(
        spark, [{"k": None, "b": 3}, {"k": "y", "b": 4}], "k string, b int"
    )
    merged_df = merge_aggregates([left_df, right_df], ["k"])
    assert values(merged_df, "k", "a", "b") == [
        (None, 1, 3),
        ("x", 2, None),
        ("y", None, 4),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    edges_df = create_small_df(
        spark, ({"a": a, "b": b} for a, b in edges * 2), "a int, b int"
    )
    actual = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert values(components_df.groupBy("component").count(), "count") == [100_001]


def test_build_star_edges_creates_one_edge_per_node(spark):
    pairs_df = spark.range(1000).selectExpr("id AS node", "'same' AS shared")
    assert build_star_edges(pairs_df, "node", ["shared"]).count() == 1000
