"""Tests for benchmark decontamination, using reference SQL and handwritten cases."""

import re
from random import Random

from motorlake.llm import sql
from motorlake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from motorlake.llm.queries import benchmark_leaks
from tests.llm.texts import (
    count_rows_by,
    documents,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import (
    force_shuffle_joins,
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
)

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = words("item", 12)
ITEM_TEXT = " ".join(ITEM_WORDS)


def test_matches_reference_sql_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(benchmark_leaks(spark, data_dir), sql.BENCHMARK_LEAKS, data_dir)


def test_matches_reference_sql_with_small_vocabulary_and_special_characters(
    spark, tmp_path
):
    rng = Random(1)

    def generate_text(n_words):
        vocabulary = ["a", "A", "b", "É", "é"]
        separators = [" ", " ", "_", ".\n", "\0", "\x7f"]
        sampled_words = rng.choices(vocabulary, [9, 9, 9, 1, 1], k=n_words)
        return "".join(word + rng.choice(separators) for word in sampled_words)

    items = [generate_text(n_words) for n_words in (0, 6, 7, 9, 10, 11, 12, 15, 20, 30)]
    items += ["é É", "x\u00a0y", None]
    docs = [generate_text(rng.randrange(40)) for _ in range(150)] + [
        None,
        "X\u00a0Y",
        "x y",
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, [*enumerate(items), (2, items[4])])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, enumerate(docs)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        benchmark_leaks(spark, str(tmp_path)), sql.BENCHMARK_LEAKS, str(tmp_path)
    )


def test_handles_edge_case_rows_when_benchmark_is_too_large_to_broadcast(spark):
    long_text = " ".join(words("long", 50_000))
    rows = [(1, None), (2, ITEM_TEXT), (2, ITEM_TEXT), (2, "same id"), (3, "x y")]
    rows.append((None, f"{long_text} {ITEM_TEXT}"))
    items = [
        (10, ITEM_TEXT),
        (9, ITEM_TEXT.upper()),
        (9, ITEM_TEXT),
        (None, "y"),
        (4, None),
    ]
    with force_shuffle_joins(spark):
        result_df = find_contamination(
            with_conflicting_columns(documents(spark, rows)),
            with_conflicting_columns(table(spark, ITEM_SCHEMA, items)),
            max_broadcast_shingles=0,
        )
        assert not re.search(
            "Python|Arrow|Pandas|Broadcast", get_physical_plan(result_df)
        )
        assert sorted(
            result_df.collect(), key=lambda row: (row.n_words, row.doc_id)
        ) == [
            (1, 0, [], []),
            (2, 2, [], []),
            (3, 2, [1], []),
            *[(2, 12, list(range(12)), [9, 10])] * 2,
            (None, 50_012, list(range(50_000, 50_012)), [9, 10]),
        ]


def test_lower_containment_threshold_tolerates_word_substitutions(spark):
    def replace_words(*positions):
        return " ".join(
            "other" if i in positions else word
            for i, word in enumerate(ITEM_WORDS[:10])
        )

    rows = enumerate(
        [
            replace_words(0, 9),
            replace_words(4, 5),
            replace_words(1, 4, 7),
            " ".join(ITEM_WORDS[1:10]),
        ]
    )
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, ITEM_SCHEMA, [(1, replace_words())]),
        ContaminationRule(shingle_words=1, containment=0.8),
    )
    assert [len(row.hit_words) for row in sorted(result_df.collect())] == [10, 10, 0, 0]


def test_drops_only_rows_matching_a_full_window(spark):
    clean_rows = [
        (1, None),
        (2, " ".join(ITEM_WORDS[:9])),
        (None, " ".join(ITEM_WORDS[::-1])),
        (3, "same id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (3, ITEM_TEXT), (None, f"See {ITEM_TEXT}.")])
    )
    clean_df = drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, [(1, ITEM_TEXT)]))
    assert clean_df.columns == docs_df.columns
    assert count_rows_by(clean_df, "doc_id", "text") == dict.fromkeys(clean_rows, 1)


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), table(spark, ITEM_SCHEMA, [])
    )
    assert result_df.collect() == [(1, 2, [], [])]
    assert find_contamination(
        documents(spark, []), table(spark, ITEM_SCHEMA, [(1, ITEM_TEXT)])
    ).isEmpty()
