"""Tests for the compression-based quality classifier: calibration, held-out accuracy, edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from motorlake.llm.quality import fit_quality_model, fit_isotonic_curve, score_quality
from motorlake.llm.queries import quality_scores, read_table
from tests.llm.texts import documents, table, with_conflicting_columns, words
from tests.support import get_data_dir, get_physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_clean_text(seed, num_words=80):
    return " ".join(words(seed, num_words, letters="aet"))


def generate_corrupted_text(seed, num_words=80):
    """Generate synthetic, deliberately corrupted text."""
    return "$$$ ".join(words(seed, num_words, letters="XQZ"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id % 4 == 0
                else generate_clean_text(doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    rows += [(400, None), (401, ""), (None, generate_corrupted_text(0)), rows[0]]
    labels += [(400, 0), (401, 0), (402, 1), (1, None), (2, 7), (None, 1), labels[0]]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return fit_quality_model(
        docs_df, with_conflicting_columns(table(spark, LABEL_SCHEMA, labels))
    )


def test_isotonic_curve_pools_adjacent_violators():
    margins, scores = fit_isotonic_curve(
        np.array([1.0, 2, 3, 4]), np.array([0, 1, 0, 1])
    )
    assert (margins, scores) == ((1.0, 2.5, 4.0), (0.25, 0.5, 0.75))


def test_scores_full_text_of_unseen_documents_without_shuffle(spark, model):
    texts = [
        generate_clean_text("new"),
        generate_corrupted_text("new"),
        generate_clean_text("start", 500) + generate_corrupted_text("rest", 50_000),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, texts[0])])
    )
    scored_df = score_quality(docs_df, model)
    clean, corrupted, corrupted_tail, null, empty, duplicate = (
        row.score for row in scored_df.collect()
    )
    assert (
        clean == duplicate > 0.9
        and max(corrupted, corrupted_tail) < 0.1
        and 0 <= null == empty <= 1
    )
    assert scored_df.columns == [*docs_df.columns, "margin"]
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_score_defaults_to_half_without_training_data(spark):
    empty_model = fit_quality_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert (
        score_quality(documents(spark, [(1, "text")]), empty_model).first().score == 0.5
    )
    assert score_quality(documents(spark, []), empty_model).isEmpty()


def test_fits_on_small_single_class_training_set(spark):
    docs_df = documents(
        spark, [(doc_id, generate_clean_text(doc_id, 3)) for doc_id in range(6)]
    )
    single_class_model = fit_quality_model(
        docs_df, table(spark, LABEL_SCHEMA, [(n, 1) for n in range(6)])
    )
    assert all(
        0.5 < row.score < 1
        for row in score_quality(docs_df, single_class_model).collect()
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = quality_scores(spark, data_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.93
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.05

    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
