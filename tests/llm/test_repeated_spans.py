"""Tests for sentence-span deduplication, checked against a brute-force search of all spans."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from motorlake.llm import repeated_spans
from motorlake.llm.repeated_spans import DEFAULT_RULE, SpanRule, remove_repeated_spans
from tests.llm.texts import (
    count_rows_by,
    documents,
    sentences,
    with_conflicting_columns,
    words,
)

PASSAGE = sentences("passage", 5)


def get_cleaned_texts(spark, texts, rule=DEFAULT_RULE, partitions=3):
    docs_df = documents(spark, list(enumerate(texts))[::-1], partitions)
    return [row.text for row in sorted(remove_repeated_spans(docs_df, rule).collect())]


@pytest.mark.parametrize("partitions", [1, 5])
def test_span_removal_matches_brute_force_reference(spark, partitions):
    rng = Random(1)
    sentence_pool = [
        sentences(seed, 1, length) for seed, length in enumerate([1, 1, 2, 3, 5, 6, 12])
    ]
    texts = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        duplicate_indices = set()
        for start, stop in combinations(range(len(text) + 1), 2):
            span = tuple(text[start:stop])
            num_words = len(" ".join(span).split())
            if span in seen and (
                num_words >= 11 or (len(span) >= 3 and num_words >= 6)
            ):
                duplicate_indices.update(range(start, stop))
            seen.add(span)
        expected.append(
            " ".join(
                sentence
                for i, sentence in enumerate(text)
                if i not in duplicate_indices
            )
        )
    rule = SpanRule(sentences=3, min_words=6, long_words=11)
    assert get_cleaned_texts(spark, map(" ".join, texts), rule, partitions) == expected


def test_removes_duplicate_passages_and_preserves_surrounding_layout(spark):
    unpunctuated = " ".join(words("unbroken", 51))
    chinese = "".join(chr(0x4E00 + n) + "。" * (n % 20 == 19) for n in range(60))
    cases = {
        f" {PASSAGE}\n{unpunctuated}\n{chinese} Yes. No. Maybe. ": None,
        f"Première.\n\n{PASSAGE.replace('. ', '.\n')} Last.": "Première.\n\nLast.",
        f"Title\n{unpunctuated}\nEnd": "Title\nEnd",
        f"好。{chinese}": "好。",
        "Yes. No. Maybe. Yes. No. Maybe.": None,
    }
    assert get_cleaned_texts(spark, cases) == [
        after or before for before, after in cases.items()
    ]


def test_removes_long_passages_regardless_of_sentence_boundaries(spark):
    rng = Random(2)
    passages, texts = [], []
    for i in range(80):
        source_words = sentences(
            i, 30, length=rng.choice([4, 9, 16, 24, 45, 200])
        ).split()
        start = rng.randrange(40)
        passages.append(" ".join(source_words[start : start + 50]))
        for copy_index in range(2):
            texts.append(f"before{i}x{copy_index} {passages[-1]} after{i}x{copy_index}")
    result = get_cleaned_texts(spark, texts)
    assert result[::2] == texts[::2]
    for passage, original, cleaned in zip(
        passages, texts[1::2], result[1::2], strict=True
    ):
        unique_words = original.replace(passage, "").split()
        remaining_words = cleaned.split()
        assert [remaining_words[0], remaining_words[-1]] == unique_words
        assert len(remaining_words) - len(unique_words) <= 50 - DEFAULT_RULE.min_words


def test_preserves_short_quotation_inside_sentence(spark):
    quotation = words("quotation", DEFAULT_RULE.bridge_words - 1)
    texts = [
        " ".join(words((n, 0), 60) + quotation + words((n, 1), 60)) for n in range(20)
    ]
    assert get_cleaned_texts(spark, texts) == texts


def test_sentence_aligned_bridge_span_does_not_match_itself(spark):
    rng = Random(3)
    text = " ".join(sentences(seed, 1, rng.randint(4, 24)) for seed in range(5000))
    assert get_cleaned_texts(spark, [text]) == [text]


def test_spans_are_independent_of_other_texts_in_batch():
    texts = [sentences(n, n % 7, length=5 + 3 * n) for n in range(30)]
    batch_spans = DEFAULT_RULE.spans(pa.array(texts))
    for row_index, text in enumerate(texts):
        text_spans = DEFAULT_RULE.spans(pa.array([text]))
        assert sorted(text_spans["hash"]) == sorted(
            batch_spans["hash"][batch_spans["row"] == row_index]
        )


def test_removes_duplicate_at_end_of_very_long_text(spark):
    long_text = sentences("long", 10_000)
    assert get_cleaned_texts(spark, [PASSAGE, f"{long_text} {PASSAGE}"]) == [
        PASSAGE,
        long_text,
    ]


def test_batch_flags_all_but_one_occurrence_of_each_span_as_duplicate():
    columns = {"id": range(500), "version": [0] * 500, "text": [PASSAGE] * 500}
    spans = repeated_spans._extract_batch_spans(
        pa.record_batch(columns), DEFAULT_RULE
    ).to_pydict()
    assert len(set(spans["hash"])) == len(spans["hash"]) == 3 * 500
    assert Counter(spans["again"]) == {False: 3, True: 3 * 499}


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [(1, None), (2, ""), (3, PASSAGE), (3, PASSAGE), (None, PASSAGE)]
    rows += [(4, f"Own. {PASSAGE}"), (4, "Another text under the same id.")]
    docs_df = with_conflicting_columns(documents(spark, rows, partitions=7))
    result_df = remove_repeated_spans(docs_df, removed_col="size")
    assert result_df.columns == docs_df.columns
    assert count_rows_by(result_df, "doc_id", "text", "size") == Counter(
        [(*row, 0) for row in (*rows[:4], rows[6])]
        + [(None, "", len(PASSAGE)), (4, "Own.", len(PASSAGE) + 1)]
    )
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
