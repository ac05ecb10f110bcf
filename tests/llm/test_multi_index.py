"""Tests for the inverted multi-index, using brute-force search as the ground truth."""

import math
from dataclasses import replace

import numpy as np
import pytest

from motorlake.llm.multi_index import Codebooks, build_index, search, tune_index
from motorlake.llm.queries import nearest_neighbours, read_table
from tests.llm.texts import table, with_conflicting_columns
from tests.support import force_shuffle_joins, get_data_dir

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_embedding_rows(count, dimensions):
    vectors = (
        np.random.default_rng(1).normal(size=(count, dimensions)).astype(np.float32)
    )
    return list(enumerate(vectors.tolist()))


def brute_force_knn(rows, query_stride, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = np.cumsum(vectors * vectors[query_idx], axis=1)[:, -1]
        nearest = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_idx][:k]
        results += [
            (ids[query_idx], rank, ids[i], scores[i])
            for rank, i in enumerate(nearest, 1)
        ]
    return results


def recall(results, ground_truth):
    return len(
        {(r[0], r[2]) for r in results} & {(r[0], r[2]) for r in ground_truth}
    ) / len(ground_truth)


def test_walk_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    dot_products = np.add.outer(
        codebooks.first @ query[:2], codebooks.second @ query[2:]
    )
    assert list(codebooks.walk(query)) == np.argsort(-dot_products.ravel()).tolist()


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    rows = generate_embedding_rows(600, 7)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    vectors_df = table(spark, SCHEMA, rows)
    with force_shuffle_joins(spark):
        result_df = search(
            build_index(vectors_df),
            vectors_df.filter("vec_id % 5 = 0"),
            4,
            tile_rows=50,
        )
        assert sorted(result_df.collect()) == brute_force_knn(rows, 5, 4)


def test_tuned_index_reaches_target_recall_without_full_scan(spark):
    rows = generate_embedding_rows(8000, 6)
    vectors_df = table(spark, SCHEMA, rows)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    ground_truth = brute_force_knn(rows, 40, 10)
    index = tune_index(build_index(vectors_df, max_examples=2000), 10)
    assert index.cell_sizes.sum() == 8000 and index.candidates < 1600
    assert recall(search(index, queries_df, 10).collect(), ground_truth) > 0.93
    low_budget_results = search(replace(index, candidates=1), queries_df, 10).collect()
    assert (
        len(low_budget_results) == len(ground_truth)
        and recall(low_budget_results, ground_truth) < 0.9
    )


def test_search_ignores_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (3, [-1, 1]),
        (3, [-2, 1]),
        (None, [1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, start=4)])
    )
    result_df = search(tune_index(build_index(vectors_df), 5), vectors_df, 5)
    assert sorted(result_df.collect()) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, -2.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -2.0)],
    ]


@pytest.mark.parametrize("tile_rows", [40, 8192])
def test_search_uses_max_score_across_all_vectors_per_id(spark, tile_rows):
    rows = [(min(i // 3, 30), vector) for i, vector in generate_embedding_rows(150, 4)]
    max_scores = np.full((31, 31), -np.inf)
    for query_id, query in rows:
        for vec_id, vector in rows:
            if vec_id != query_id:
                score = np.cumsum(np.multiply(query, vector))[-1]
                max_scores[query_id, vec_id] = max(max_scores[query_id, vec_id], score)
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in enumerate(max_scores)
        for rank, vec_id in enumerate(np.argsort(-scores)[:5], 1)
    ]
    vectors_df = table(spark, SCHEMA, rows + rows[:20])
    index = build_index(vectors_df)
    assert sorted(search(index, vectors_df, 5, tile_rows).collect()) == expected
    assert index.cell_sizes.sum() == 150


def test_search_returns_k_distinct_neighbours_with_skewed_ids(spark):
    rows = generate_embedding_rows(600, 4)
    rows = [(0, [9 + x for x in vector]) for _, vector in rows[:300]] + rows[300:]
    vectors_df = table(spark, SCHEMA, rows)
    low_budget_index = replace(build_index(vectors_df), candidates=1)
    results = search(
        low_budget_index, vectors_df.filter("vec_id % 50 = 0"), 5
    ).collect()
    assert low_budget_index.cell_sizes.sum() == 600
    assert len(results) == len({(row.query_id, row.vec_id) for row in results}) == 7 * 5


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, SCHEMA, rows)
    assert search(tune_index(build_index(vectors_df), 3), vectors_df, 3).collect() == []


def test_recall_on_sample_data(spark):
    data_dir = get_data_dir("sf0.1")
    ground_truth = brute_force_knn(
        read_table(spark, data_dir, "embeddings").collect(), 20, 20
    )
    results = nearest_neighbours(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in ground_truth)
    assert recall(results, ground_truth) > 0.93
