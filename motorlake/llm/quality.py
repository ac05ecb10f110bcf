"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. Texts are compressed with each in short
chunks, because on long inputs the compressor increasingly references the input itself instead of
the dictionary. The margin, the difference in compressed size per byte of text, is calibrated to a
probability by isotonic regression on labelled texts held out from dictionary training.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length

from motorlake.llm.arrays import iter_text_slices
from motorlake.llm.columns import (
    bounded_sample,
    excerpt,
    deterministic_random,
    null_to_empty,
    with_struct_fields,
)
from motorlake.operators.checkpoints import written_table

_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Very short texts barely compress, so smooth every margin with this many bytes at the prior margin.
_PRIOR_BYTES = 64
# zstandard needs training data several times the size of the dictionary.
_MIN_SAMPLE_TO_DICTIONARY_RATIO = 4


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, the prior margin (``usual``) and a monotonic margin-to-score curve."""

    good: bytes
    bad: bytes
    usual: float = 0.0
    margins: tuple[float, ...] = (0.0,)
    scores: tuple[float, ...] = (0.5,)

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return the total bytes saved per text by the good dictionary relative to the bad one."""
        compressors = [_create_compressor(self.good), _create_compressor(self.bad)]
        bytes_saved = []
        for batch in iter_text_slices(texts):
            for text in batch.cast(pa.large_binary()).to_pylist():
                num_chunks = max(1, round(len(text) / _CHUNK_BYTES))
                bounds = pairwise(
                    len(text) * i // num_chunks for i in range(num_chunks + 1)
                )
                chunks = [text[start:stop] for start, stop in bounds]
                good_size, bad_size = (
                    sum(map(len, map(compressor.compress, chunks)))
                    for compressor in compressors
                )
                bytes_saved.append(bad_size - good_size)
        return np.array(bytes_saved, np.int64)

    def margin(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the smoothed savings per byte of text, or 0 for an empty text."""
        return (
            (sizes > 0) * (savings + self.usual * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    dictionary_bytes: int = 64 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels``, where 1 is good and 0 is bad.

    Rows are sampled by row hash and split in half by text hash, so duplicates stay in the same
    split. One split trains the dictionaries on an excerpt of each text, and the other is used for
    calibration. Other label values, null ids and labels without a matching document are ignored.
    Rows are deduplicated on id and label. With no examples, every text scores 0.5.
    """
    labels = labels.select(col(id_col), col(label_col).try_cast("int")).toDF(
        "id", "label"
    )
    labels = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = bounded_sample(labels, labels.count(), max_examples)
    examples = written_table(
        docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("calibrates", deterministic_random("text", lit("half")) < 0.5)
    )
    training_examples = examples.filter("NOT calibrates AND text <> ''")
    excerpts = sorted(
        set(training_examples.select("label", excerpt("text", _CHUNK_BYTES)).collect())
    )
    good_dict, bad_dict = (
        _train_dictionary(
            [text.encode() for label, text in excerpts if label == target_label],
            dictionary_bytes,
        )
        for target_label in (1, 0)
    )
    model = QualityModel(good_dict, bad_dict)
    bytes_saved = arrow_udf(lambda texts: pa.array(model.savings(texts)), "bigint")(
        "text"
    )
    calibration_rows = (
        examples.filter("calibrates")
        .select(bytes_saved, octet_length("text"), "label")
        .collect()
    )
    if not calibration_rows:
        return model
    savings, sizes, calibration_labels = np.array(calibration_rows).T
    model = replace(model, usual=float(np.median(savings / np.maximum(sizes, 1))))
    margins, scores = fit_isotonic_curve(
        model.margin(savings, sizes), calibration_labels
    )
    return replace(model, margins=margins, scores=scores)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``margin`` and ``score``, the probability that the text is good, to every row.

    Requires no shuffle. Null text is treated as empty, identical texts get the same score, and
    existing columns with these names are replaced.
    """

    @arrow_udf("margin double, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        margins = model.margin(model.savings(texts), sizes)
        scores = np.interp(margins, model.margins, model.scores)
        return pa.StructArray.from_arrays([margins, scores], ["margin", "score"])

    return with_struct_fields(docs, score_texts(text_col))


def fit_isotonic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[tuple, tuple]:
    """Fit an isotonic regression of labels on margins with the pool adjacent violators algorithm.

    Returns each pool's mean margin and positive rate. Labels are first smoothed away from 0 and 1
    as in Platt scaling, so that a small sample never yields a score of exactly 0 or 1.
    """
    num_good = labels.sum()
    targets = np.where(
        labels == 1, (num_good + 1) / (num_good + 2), 1 / (len(labels) - num_good + 2)
    )
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, unique_margins * counts, np.bincount(inverse, targets)]
    ):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0] + 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sizes, margin_sums, target_sums = np.array(pools).T
    return tuple((margin_sums / pool_sizes).tolist()), tuple(
        (target_sums / pool_sizes).tolist()
    )


def _train_dictionary(samples: list[bytes], size_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated samples if there are too few."""
    raw_content = b"\n".join(samples)
    try:
        size_bytes = min(
            size_bytes, len(raw_content) // _MIN_SAMPLE_TO_DICTIONARY_RATIO
        )
        return zstandard.train_dictionary(
            size_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return raw_content


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    )
