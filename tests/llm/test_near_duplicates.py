"""Tests for Order MinHash, banded alignment and near-duplicate classes against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorlake.llm import near_duplicates, order_minhash
from motorlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from motorlake.llm.order_minhash import OrderMinHash, banded_lcs_length
from tests.llm.texts import count_rows_by, documents, with_conflicting_columns, words
from tests.support import force_shuffle_joins

METHOD = OrderMinHash()
sequences = st.lists(st.integers(0, 3), max_size=40)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, other in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == other else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def is_similar(left, right):
    left, right = (
        [tuple(text[i : i + 5]) for i in range(len(text) - 4)] for text in (left, right)
    )
    if 2 * len(set(left) & set(right)) < len(left):
        return False
    lcs_len = lcs_length(left, right)
    return 5 * lcs_len >= 4 * (len(left) + len(right) - lcs_len)


def apply_random_edits(text, seed, n_edits):
    edited, rng = list(text), Random(seed)
    for word in words(("edit", seed), n_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def are_near(left, right):
    return METHOD.are_near(
        *METHOD.shingles(pa.array([" ".join(left), " ".join(right)]))
    )


def count_shared_sketches(left, right):
    sketches = METHOD.sketch(pa.array([" ".join(left), " ".join(right)])).field(
        "sketches"
    )
    return len(set.intersection(*map(set, sketches.to_pylist())))


@settings(deadline=None)
@given(sequences, sequences, st.integers(0, 12))
def test_banded_lcs_is_exact_when_alignment_fits_in_band(left, right, band):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_STRIP_ROWS", 3)
        actual = banded_lcs_length(
            np.array(left, np.uint64), np.array(right, np.uint64), band
        )
    exact = lcs_length(left, right)
    assert (
        actual == exact
        if min(len(left), len(right)) - exact <= band
        else actual <= exact
    )


def test_similarity_threshold_is_inclusive():
    text = words(1, 104)
    assert are_near(text, text[:84])
    assert not are_near(text, text[:83])


def test_reordered_passages_reduce_sketch_overlap_and_similarity():
    text = words(2, 1200)
    reordered = text[800:] + text[400:800] + text[:400]
    assert (
        count_shared_sketches(text, reordered)
        < 12
        < count_shared_sketches(text, apply_random_edits(text, 1, 2))
    )
    assert not are_near(text, reordered)


def test_shingle_frequency_affects_similarity():
    phrase = words(3, 10)
    assert are_near(phrase * 20, phrase * 19)
    assert not are_near(phrase * 20, phrase * 10)


def test_long_texts_are_compared_without_truncation():
    text = words(4, 60_000)
    assert are_near(
        text, apply_random_edits(text[:20_000] + text[23_000:] + words(5, 3000), 1, 100)
    )
    assert not are_near(text, text[:50_000] + words(6, 10_000))


def test_rejects_too_few_sketches_for_threshold():
    with pytest.raises(ValueError):
        OrderMinHash(threshold=0.3, sketches=4)


def test_classes_match_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LANE_TEXTS", 4)
    passage = words("passage", 70)
    texts = [
        apply_random_edits(words("family", 110), seed, seed % 5) for seed in range(40)
    ]
    texts += [passage + words(seed, 5 + seed) for seed in range(20)]
    for step in range(12):
        texts.append(
            apply_random_edits(texts[-1] if step else words("chain", 110), step, 2)
        )
    Random(0).shuffle(texts)
    class_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if class_ids[left] != class_ids[right] and is_similar(
            texts[left], texts[right]
        ):
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]

    with force_shuffle_joins(spark):
        result_df = find_near_duplicate_classes(
            documents(spark, enumerate(map(" ".join, texts)))
        )
        assert sorted(result_df.collect()) == [
            (doc_id, class_id, class_ids.count(class_id), doc_id != class_id)
            for doc_id, class_id in enumerate(class_ids)
        ]


def test_candidate_pairs_are_bounded_for_large_groups_outliers_and_common_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = [apply_random_edits(words("crowd", 200), seed, 1) for seed in range(1500)]
    texts += [words("copy", 50)] * 1500
    texts += [words("passage", 40) + words(seed, 100) for seed in range(1500)]
    texts += [
        apply_random_edits(words("crowd", 200), f"outlier {seed}", 12)
        for seed in range(1500)
    ]
    result_df = find_near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert count_rows_by(result_df.filter("class_size > 1"), "class_id") == {
        (0,): 1500,
        (1500,): 1500,
    }
    assert sum(pair_counts) < 10 * 1500


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "Two words"),
    (5, "two, WORDS."),
    (None, "two words"),
    (6, "a repeated row"),
    (6, "a repeated row"),
    (6, "another text under the same id"),
    (None, "a text without an id"),
]


def test_assigns_classes_to_edge_case_rows(spark):
    result_df = find_near_duplicate_classes(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert count_rows_by(result_df, "*") == Counter(
        [
            (1, 1, 2, False),
            (2, 1, 2, True),
            (3, 3, 1, False),
            (4, 4, 3, False),
            (5, 4, 3, True),
        ]
        + [(None, 4, 3, True), (6, 6, 2, False), (6, 6, 2, False), (6, 6, 1, False)]
        + [(None, None, 1, False)]
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter((*EDGE_CASE_ROWS[i], "mine") for i in (0, 2, 3, 6, 8, 9))
    assert count_rows_by(deduplicated_df, "doc_id", "text", "key") == expected


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []
