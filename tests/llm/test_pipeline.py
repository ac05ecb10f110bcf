"""Tests for the corpus pipeline, using synthetic documents with one case targeting each stage."""

import pytest

import corpus_pipeline
from motorlake.llm.bpe import decode_ids
from motorlake.llm.queries import load_default_vocabulary
from tests.llm.texts import count_rows_by, sentences, table, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = sentences("passage", 5)
QUESTION = sentences("question", 1)


def documents(spark, texts):
    rows = [
        (n, text, "xx" if n != 1 else None, None, text and len(text) or 0)
        for n, text in texts
    ]
    return table(spark, SCHEMA, rows)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    expected_texts = {
        0: sentences(0, 20),
        1: f"{sentences(1, 9)}\n{PASSAGE}",
        2: sentences(2, 9),
    }
    input_texts = expected_texts | {
        2: f"{PASSAGE}\n{expected_texts[2]}",
        3: None,
        4: "12345 !!!",
        5: expected_texts[0],
        6: f"{expected_texts[0]} One more sentence.",
        7: PASSAGE,
        8: f"{sentences(8, 9)} {QUESTION}",
    }
    documents(spark, input_texts.items()).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.filter("NOT round_trips OR n_tokens <> size(ids)").isEmpty()
    decoded_df = decode_ids(result_df, load_default_vocabulary())
    assert count_rows_by(decoded_df, "doc_id", "text") == dict.fromkeys(
        expected_texts.items(), 1
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [3, 3, None]),
        ("near_dedup", [1, 3, None]),
        ("substring_dedup", [3, 3, None]),
        ("decontamination", [1, 2, 3, 3, None]),
        ("bpe_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, stage, kept_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, sentences("long", 5000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept_ids
    assert stage == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
