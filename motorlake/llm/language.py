"""Language identification by kernel ridge regression on a string kernel.

The model uses a blended spectrum kernel over binary presence features: the number of byte n-grams
of length 1 to 4 that two texts share, cosine-normalized. The Nystrom approximation restricts the
solution to the span of a few landmark texts, and a one-vs-rest regression is fitted per language.
Since the kernel is an inner product of presence vectors, the landmarks and their coefficients
reduce to a single weight matrix, and scoring a batch takes one matrix multiplication.

Presence features saturate on long texts, where a few lines in another language would carry as much
weight as the rest. Texts are therefore scored in segments, with the scores weighted by length.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
)

from motorlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    to_utf8_buffers,
)
from motorlake.llm.columns import excerpt, deterministic_random
from motorlake.operators.checkpoints import create_small_df, written_table

UNDETERMINED = "und"

_FEATURE_BITS = 14
_SEGMENT_BYTES = 2048
_SEGMENT_BATCH_SIZE = 16
# Train on excerpts of varying length so that short texts are scored as reliably as long ones.
_EXCERPT_CHARS = (16, 48, 160, 512, 1024, 2048)
_TRAINING_TASKS = 8
# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = 2654435761
_NON_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with sorted language labels and one weight per hashed n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` of each text and its ``score`` from 0 to 1."""
        raw_scores = np.zeros((len(texts), len(self.languages)))
        text_lengths = np.zeros(len(texts))
        for row_indices, segment_lengths, features in iter_segment_features(texts):
            np.add.at(
                raw_scores,
                row_indices,
                features @ self.weights * segment_lengths[:, None],
            )
            np.add.at(text_lengths, row_indices, segment_lengths)
        raw_scores /= np.maximum(text_lengths, 1)[:, None]
        # Spread the residual score mass (e.g. from an unknown script) evenly across languages.
        adjusted = np.maximum(
            raw_scores
            + (1 - raw_scores.sum(axis=1, keepdims=True)) / raw_scores.shape[1],
            0,
        )
        predictions = pa.array(self.languages).take(adjusted.argmax(axis=1))
        scores = adjusted.max(axis=1) / adjusted.sum(axis=1)
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    landmarks: int = 384,
    ridge: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on excerpts from at most ``max_examples`` documents.

    The sample and the ``landmarks`` are balanced across languages so that rare ones are learned
    too; ids are used only for sampling. Rows with a null language or no letters are skipped, and
    excerpts are deduplicated. If no examples remain, the returned model has no languages.
    """
    examples = _sample_training_examples(
        docs.select(col(id_col), col(text_col), col(lang_col)).toDF(
            "id", "text", "lang"
        ),
        max_examples,
    )
    rank_sql = "row_number() OVER (PARTITION BY lang ORDER BY length(text) < 1000, hash(text), text)"
    ranked = examples.withColumn("turn", expr(rank_sql))
    landmark_texts = [
        row.text for row in ranked.orderBy("turn", "lang").take(landmarks)
    ]
    if not landmark_texts:
        return LanguageModel((), np.zeros((1 << _FEATURE_BITS, 0), np.float32))
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's partial sum of K'[K Y], where K is the example-landmark kernel."""
        basis = _extract_landmark_features(landmark_texts)
        sums = np.zeros((len(basis), len(basis) + len(languages)))
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for row_indices, _, features in iter_segment_features(
                batch["text"], at_once=256
            ):
                kernel = (features @ basis.T).astype(float)
                targets = labels[row_indices, None] == np.arange(len(languages))
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = examples.repartition(_TRAINING_TASKS).mapInArrow(
        accumulate_normal_equations, "sums binary"
    )
    basis = _extract_landmark_features(landmark_texts)
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        len(basis), -1
    )
    gram, moments = np.hsplit(sums, [len(basis)])
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(len(basis)))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1 to every row, without a shuffle.

    Texts that are null or have no letters are labeled ``und`` with score 0, as are all texts if
    the model has no languages. Ties resolve to the first language in ascending order. Existing
    columns with these names are overwritten.
    """
    language, score = _prediction_columns(model, text_col)
    return docs.withColumns({"lang_pred": language, "score": score})


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score`` for a known language, unchanged."""
    _, score = _prediction_columns(model, text_col)
    return docs.filter((score > 0) & (score >= min_score))


def iter_segment_features(
    texts: pa.Array, at_once: int = _SEGMENT_BATCH_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of segments as (source row indices, lengths, unit-norm presence vectors).

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    Each n-gram belongs to the segment it starts in, so none are lost at segment boundaries.
    """
    row_offset = 0
    for chunk in iter_text_slices(texts):
        data, offsets = _normalize_texts(chunk)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // _SEGMENT_BYTES)
        rows = np.repeat(np.arange(len(chunk)), segment_counts)
        segment_indices = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        segment_offsets = np.append(
            offsets[rows] + segment_indices * lengths[rows] // segment_counts[rows],
            len(data),
        )
        four_grams = _byte_four_grams(data, offsets)
        for start in range(0, len(rows), at_once):
            bounds = segment_offsets[start : start + at_once + 1]
            segment_lengths = np.diff(bounds)
            features = _build_presence_vectors(
                four_grams[bounds[0] : bounds[-1]], segment_lengths
            )
            yield row_offset + rows[start : start + at_once], segment_lengths, features
        row_offset += len(chunk)


def _prediction_columns(model: LanguageModel, text_col: str) -> tuple[Column, Column]:
    if not model.languages:
        return lit(UNDETERMINED), lit(0.0)

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    prediction = predict(text_col)
    has_letter = _has_letter(text_col)
    return (
        when(has_letter, prediction["language"]).otherwise(UNDETERMINED),
        when(has_letter, prediction["score"]).otherwise(0.0),
    )


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _sample_training_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Materialize a stratified sample of excerpts with ``lang`` and ``text`` columns.

    Only the per-language counts are collected and broadcast.
    """
    docs = docs.filter(col("lang").isNotNull() & _has_letter("text"))
    lang_counts = [row.asDict() for row in docs.groupBy("lang").count().collect()]
    lang_counts_df = create_small_df(
        docs.sparkSession, lang_counts, "lang string, count bigint"
    )
    excerpt_length = lit(list(_EXCERPT_CHARS))[
        pmod(F.hash("text"), len(_EXCERPT_CHARS))
    ]
    return written_table(
        docs.join(broadcast(lang_counts_df), "lang")
        .withColumn(
            "ticket", deterministic_random("id", octet_length("text")) * col("count")
        )
        .filter(col("ticket") < max_examples / max(len(lang_counts), 1))
        .groupBy("lang", excerpt("text", excerpt_length).alias("text"))
        .agg(F.min("ticket").alias("ticket"))
        .orderBy("ticket", "lang", "text")
        .limit(max_examples)
        .drop("ticket")
    )


def _extract_landmark_features(texts: list[str]) -> np.ndarray:
    return np.vstack(
        [features for _, _, features in iter_segment_features(pa.array(texts))]
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized UTF-8 bytes and offsets of the texts, each prefixed with a space."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_LETTERS_TO_SPACES), np.uint8)
    data = np.insert(data, offsets[:-1], ord(" "))
    starts = offsets[:-1] + np.arange(len(texts))
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    return data[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def _byte_four_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the four bytes at each position into a uint32, zero-padded at the end of each text."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    four_grams = np.ndarray(len(data), "<u4", padded, strides=1).copy()
    for remaining in (1, 2, 3):
        four_grams[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= (
            1 << 8 * remaining
        ) - 1
    return four_grams


def _build_presence_vectors(
    four_grams: np.ndarray, segment_lengths: np.ndarray
) -> np.ndarray:
    presence = np.zeros((len(segment_lengths), 1 << _FEATURE_BITS), bool)
    row_offsets = np.repeat(
        np.arange(len(segment_lengths)) << _FEATURE_BITS, segment_lengths
    )
    for n in (1, 2, 3, 4):
        feature_indices = (four_grams & (1 << 8 * n) - 1) * np.uint32(
            _HASH_MULTIPLIER
        ) >> 32 - _FEATURE_BITS
        presence.ravel()[row_offsets + feature_indices] = True
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence * (1 / norms[:, None])
