"""Remove duplicate passages by hashing sliding spans of sentences.

This implements the span deduplication of the C4 corpus (Raffel et al., 2020), with a minimum word
count to avoid chance matches. For each sentence, the shortest span that starts with it and the
shortest that ends with it are hashed. Together they fully cover every repeated run of sentences
that meets the minimum length.

A long passage that starts or ends mid-sentence may contain no such span. Every long window without
one gets a fallback span, called a bridge: its word n-gram with the minimum hash, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same bridge at any position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    rank,
    struct,
    when,
)

from motorlake.llm.arrays import run_start_mask, iter_text_slices, to_utf8_buffers
from motorlake.llm.words import WHITE_SPACE, Words, hash_runs, mix64, split_words
from motorlake.schema import quoted

# Punctuation that ends a sentence, and closing punctuation that may follow it in the same word.
_SENTENCE_TERMINATORS = b".!?"
_CJK_SENTENCE_TERMINATORS = "。！？"
_CLOSING_PUNCTUATION = b"\"')]"
_MAX_ID = (1 << 63) - 1
_SPAN_SCHEMA = (
    "hash bigint, check int, id bigint, version int, start int, end int, again boolean"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a repeated run of sentences as a duplicate.

    A run needs at least ``sentences`` sentences and ``min_words`` words, or ``long_words`` words
    regardless of sentence count. Sentences end at a terminator or newline, and words are split on
    whitespace. Runs are compared by their words, ignoring whitespace.

    Any window of ``long_words`` words without such a run gets a fallback span of ``bridge_words``
    words, so no verbatim duplicate of that length is missed. Set ``bridge_words`` above
    ``long_words`` to disable the fallback.
    """

    sentences: int = 3
    min_words: int = 30
    long_words: int = 50
    bridge_words: int = 35

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words, self.bridge_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")

    def spans(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each span's ``row`` in ``texts``, ``hash``, checksum (``check``) and byte range."""
        data, offsets = to_utf8_buffers(texts)
        words = split_words(data, offsets, WHITE_SPACE)
        starts, ends = self._sentence_runs(_find_sentence_boundaries(data, words))
        bridge_starts = self._bridges(words, starts, ends)
        starts = np.append(starts, bridge_starts)
        ends = np.append(ends, bridge_starts + self.bridge_words)
        rows = words.offsets.searchsorted(starts, "right") - 1
        within_text = ends <= words.offsets[rows + 1]
        rows = rows[within_text]
        starts = starts[within_text]
        ends = ends[within_text]
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
        return {
            "row": rows,
            "hash": hash_runs(words.hashes, starts, ends).view(np.int64),
            "check": (prefix_sums[ends] - prefix_sums[starts] >> 32).astype(np.int32),
            "start": (words.starts[starts] - offsets[rows]).astype(np.int32),
            "end": (words.ends[ends - 1] - offsets[rows]).astype(np.int32),
        }

    def _sentence_runs(self, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each sentence-aligned span."""
        indices = np.arange(len(boundaries))
        end_idx = np.maximum(
            indices + self.sentences,
            boundaries.searchsorted(boundaries + self.min_words),
        )
        end_idx = np.minimum(
            end_idx, boundaries.searchsorted(boundaries + self.long_words)
        )
        # Add the shortest span that ends at each boundary, unless it is already a forward span.
        start_idx = end_idx.searchsorted(indices, "right") - 1
        is_new_span = (start_idx >= 0) & (end_idx[start_idx] < indices)
        is_complete = end_idx < len(boundaries)
        starts = boundaries[
            np.concatenate([indices[is_complete], start_idx[is_new_span]])
        ]
        return (
            starts,
            boundaries[np.concatenate([end_idx[is_complete], indices[is_new_span]])],
        )

    def _bridges(
        self, words: Words, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        """Return the start word index of each bridge that is not already one of the given spans.

        A span at the edge of a window does not count as covering it, since a sentence boundary
        there depends on text outside the window.
        """
        num_words = len(words.hashes)
        if not self.bridge_words <= self.long_words <= num_words:
            return span_starts[:0]
        next_span_end = np.full(num_words + 1, num_words)
        np.minimum.at(next_span_end, span_starts, span_ends)
        next_span_end = np.minimum.accumulate(next_span_end[:0:-1])[::-1]
        text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
        uncovered_lengths = np.minimum(next_span_end, text_end) - np.arange(num_words)
        window_starts = np.flatnonzero(uncovered_lengths >= self.long_words)
        ngram_starts = np.arange(num_words - self.bridge_words + 1)
        hashes = hash_runs(words.hashes, ngram_starts, ngram_starts + self.bridge_words)
        min_idx = window_starts
        for offset in range(1, self.long_words - self.bridge_words + 1):
            min_idx = np.where(
                hashes[window_starts + offset] < hashes[min_idx],
                window_starts + offset,
                min_idx,
            )
        return np.setdiff1d(
            min_idx[run_start_mask(min_idx)],
            span_starts[span_ends - span_starts == self.bridge_words],
        )


DEFAULT_RULE = SpanRule()


def find_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id``, ``version``, ``start`` and ``end`` for each span occurrence after the first.

    The first occurrence has the lowest integer id, then the lowest offset. ``start`` and ``end``
    are UTF-8 byte offsets, and ``version`` distinguishes texts that share an id.

    Occurrences are grouped in a single shuffle on the span hash. Duplicates within a batch are
    flagged before the shuffle and salted to avoid skew, so even the most frequent passage sends
    only one row per batch to the same task.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_batch_spans(batch, rule) for batch in batches if len(batch))

    keyed = docs.select(*_document_key(id_col, text_col), col(text_col).alias("text"))
    span_window = Window.partitionBy("hash", "check").orderBy("id", "version", "start")
    return (
        keyed.mapInArrow(extract_spans, _SPAN_SCHEMA)
        .withColumn("place", rank().over(span_window))
        .filter("again OR place > 1")
        .select("id", "version", "start", "end")
    )


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
) -> DataFrame:
    """Remove sentences covered by duplicate spans from the text, keeping all rows and columns.

    A bridge removes only its own words, so only text that occurred earlier is removed.
    The first occurrence of a passage is kept, even if it repeats within one document. Texts with no
    duplicates, such as null or short ones, are unchanged; fully duplicated texts become empty.
    Null ids rank last. Rows with the same id and text count as one document and get the same result.
    If set, ``removed_col`` is added or replaced with the number of characters removed.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), spans, strict=True)
        cleaned_texts = (
            (
                _remove_byte_ranges(text.as_py(), bounds.values.to_numpy())
                if bounds.is_valid
                else None
            )
            for text, bounds in pairs
        )
        return pa.array(cleaned_texts, pa.string())

    duplicate_spans = (
        find_repeated_spans(docs, rule, id_col, text_col)
        .groupBy("id", "version")
        .agg(flatten(collect_set(array("start", "end"))).alias("spans"))
    )
    keyed = docs.select(*_document_key(id_col, text_col), struct("*").alias("row"))
    original_text = col("row")[text_col]
    cleaned_text = coalesce(
        remove_spans(when(col("spans").isNotNull(), original_text), "spans"),
        original_text,
    )
    row = col("row").withField(quoted(text_col), col("after"))
    if removed_col:
        removed_chars = when(
            col("spans").isNotNull(), length(original_text) - length("after")
        )
        row = row.withField(
            quoted(removed_col), removed_chars.otherwise(0).cast("bigint")
        )
    joined = keyed.join(duplicate_spans, ["id", "version"], "left").withColumn(
        "after", cleaned_text
    )
    return joined.select(row.alias("row")).select("row.*")


def _document_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    doc_id = coalesce(col(id_col).cast("bigint"), lit(_MAX_ID))
    return doc_id.alias("id"), F.hash(text_col).alias("version")


def _find_sentence_boundaries(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last, second_last, third_last = (
        data[np.maximum(words.ends - offset, words.starts)] for offset in (1, 2, 3)
    )
    is_terminator, is_closing = (
        np.isin(np.arange(256), list(chars))
        for chars in (_SENTENCE_TERMINATORS, _CLOSING_PUNCTUATION)
    )
    ends_sentence = is_terminator[last] | is_closing[last] & is_terminator[second_last]
    for cjk_bytes in map(str.encode, _CJK_SENTENCE_TERMINATORS):
        ends_sentence |= (
            (third_last == cjk_bytes[0])
            & (second_last == cjk_bytes[1])
            & (last == cjk_bytes[2])
        )
    starts_sentence = np.concatenate([[True], ends_sentence])
    starts_sentence[words.starts.searchsorted(np.flatnonzero(data == ord("\n")))] = True
    starts_sentence[words.offsets] = True
    return np.flatnonzero(starts_sentence)


def _extract_batch_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Extract a batch's spans, flagging in-batch duplicates in ``again`` and salting their hashes."""
    parts, row_offset = [], 0
    for text_slice in iter_text_slices(batch["text"]):
        parts.append(rule.spans(text_slice))
        parts[-1]["row"] += row_offset
        row_offset += len(text_slice)
    spans = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

    ids = batch["id"].to_numpy()
    versions = batch["version"].to_numpy()
    id_order = np.lexsort((versions, ids))
    distinct_rows = id_order[run_start_mask(ids[id_order], versions[id_order])]
    doc_ranks = np.full(len(ids), -1)
    doc_ranks[distinct_rows] = np.arange(len(distinct_rows))
    order = np.argsort(doc_ranks[spans["row"]] << 32 | spans["start"], kind="stable")
    order = order[doc_ranks[spans["row"][order]] >= 0]
    rows, hashes, checksums, starts, ends = (column[order] for column in spans.values())

    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    is_duplicate = (first_idx[inverse] != np.arange(len(inverse))) & (
        checksums[first_idx[inverse]] == checksums
    )
    salts = mix64(ids[rows].view(np.uint64) + mix64(starts.astype(np.uint64) + 1)).view(
        np.int64
    )
    columns = [
        np.where(is_duplicate, hashes ^ salts, hashes),
        checksums,
        ids[rows],
        versions[rows],
    ]
    names = ["hash", "check", "id", "version", "start", "end", "again"]
    return pa.record_batch([*columns, starts, ends, is_duplicate], names)


def _remove_byte_ranges(text: bytes, bounds: np.ndarray) -> str:
    """Remove byte ranges, keeping whichever adjacent whitespace has the most newlines."""
    segments, cursor = [], 0
    for start, end in sorted(bounds.reshape(-1, 2).tolist()):
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    output, separators = [], []
    for segment in [*segments, text[cursor:]]:
        if content := segment.strip():
            leading, _, trailing = segment.partition(content)
            separator = max(
                [*separators, leading], key=lambda sep: (sep.count(b"\n"), len(sep))
            )
            output += [separator if output or not separators else b"", content]
            separators = [trailing]
        else:
            separators.append(segment)
    return b"".join(output).decode()
