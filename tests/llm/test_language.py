"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from motorlake.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    iter_segment_features,
)
from motorlake.llm.queries import language_predictions, read_table
from tests.llm.texts import documents, table, with_conflicting_columns, words
from tests.support import get_data_dir, get_physical_plan

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages, each with its own alphabet.
LETTERS = {"aa": "abcdeo", "bb": "defghi", "cc": "αβγδεζ", "rare": "stuvwa"}


def generate_text(language, seed, n_words=60):
    return " ".join(words((language, seed), n_words, LETTERS[language]))


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 600 + ["bb", "cc"] * 100 + ["rare"] * 12
    rows = [
        (doc_id, generate_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "mute"),
        (900, "123", "mute"),
        (901, generate_text("aa", 0), None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, SCHEMA, rows)), 400, landmarks=80
    )


def test_presence_vector_dot_product_matches_blended_spectrum_kernel():
    def get_ngrams(text):
        return {
            f" {text}"[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) + 1)
        }

    left = get_ngrams("the cat sat sat")
    right = get_ngrams("that hat")
    ((_, _, presence),) = iter_segment_features(
        pa.array(["The cat,  sat 42 SAT", "that hat"])
    )
    expected = len(left & right) / np.sqrt(len(left) * len(right))
    assert presence[0] @ presence[1] == pytest.approx(expected, rel=1e-5)


def test_identifies_rare_languages_and_scores_long_texts_in_full(spark, model):
    texts = [generate_text(language, "new") for language in LETTERS]
    texts.append(
        generate_text("aa", "start", 2000) + " " + generate_text("bb", "rest", 60_000)
    )
    result_df = identify_language(documents(spark, enumerate(texts)), model)
    assert model.languages == tuple(LETTERS)
    assert [row.lang_pred for row in result_df.collect()] == [*LETTERS, "bb"]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (1, ""), (None, "12 ½ — 😀")])
    )
    result_df = identify_language(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert [(row.lang_pred, row.score) for row in result_df.collect()] == [
        ("und", 0.0)
    ] * 3


def test_filter_keeps_only_known_languages(spark, model):
    known_text = generate_text("bb", "kept")
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, None),
        (3, "これは日本語の文章です"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[:3]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, SCHEMA, []))
    assert identify_language(documents(spark, [(1, "text")]), empty_model).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(documents(spark, []), empty_model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    docs_df = read_table(spark, get_data_dir("sf0.01"), "documents")
    masked_lang = expr("if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        language_predictions(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    predictions = held_out_df.select("lang", "lang_pred", "score").toPandas()
    assert (predictions.lang == predictions.lang_pred).mean() > 0.98
    assert predictions.score.between(0, 1).all() and "hidden" not in set(
        predictions.lang_pred
    )
