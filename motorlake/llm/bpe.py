"""Vectorized byte-level BPE encoding and decoding, compatible with the ``tokenizers`` library.

Each task pre-tokenizes a batch of texts into words and concatenates the bytes of the distinct words
into one array. Each iteration merges the lowest-ranked pair in all words at once, looking up ranks
by binary search over the sorted pair keys. Fully merged words are removed from the array.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType
from tokenizers import Regex, normalizers

from motorlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
    to_utf8_buffers,
)
from motorlake.llm.columns import with_struct_fields

# Words are deduplicated per batch, so larger batches avoid more repeated work.
_ENCODE_BATCH_BYTES = 1 << 21
_DECODE_BATCH_TOKENS = 1 << 17
_NO_MERGE = np.iinfo(np.int32).max
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes that are split into separate words after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer stored as flat arrays. Create one with ``load_vocabulary``.

    Token i is ``token_bytes[token_offsets[i]:token_offsets[i + 1]]``. ``pair_keys`` holds the
    sorted mergeable pairs and ``pair_ranks`` their ranks. ``merged`` maps each rank to its output
    token. ``kinds`` maps code points to character classes (letter, number, whitespace or other).
    """

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = [
            self._encode(text_slice)
            for text_slice in iter_text_slices(texts, _ENCODE_BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(counts)[:-1] // _DECODE_BATCH_TOKENS)
        )
        token_lengths = np.append(np.diff(self.token_offsets), 0)
        chunks = []
        for start, stop in pairwise([*batch_starts, len(ids)]):
            tokens = ids[start:stop].flatten().fill_null(-1).to_numpy()
            tokens = np.where(
                (tokens >= 0) & (tokens < len(token_lengths)),
                tokens,
                len(token_lengths) - 1,
            )
            data = self.token_bytes[
                concat_ranges(self.token_offsets[tokens], token_lengths[tokens])
            ].tobytes()
            offsets = lengths_to_offsets(token_lengths[tokens])[
                lengths_to_offsets(counts[start:stop])
            ]
            chunks.append(
                pa.array(
                    [data[a:b].decode(errors="replace") for a, b in pairwise(offsets)]
                )
            )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_starts = char_offsets[self._word_starts(texts.to_pylist())]
        words = to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        tokens, token_starts, counts = self._merge(*to_utf8_buffers(words.dictionary))
        for text, token_id in self.special.items():
            if (word_id := words.dictionary.index(text.encode()).as_py()) >= 0:
                tokens[token_starts[word_id]], counts[word_id] = token_id, 1
        word_ids = words.indices.to_numpy()
        list_offsets = lengths_to_offsets(counts[word_ids])[
            np.searchsorted(word_starts, offsets)
        ]
        return pa.ListArray.from_arrays(
            list_offsets,
            tokens[concat_ranges(token_starts[word_ids], counts[word_ids])],
        )

    def _word_starts(self, texts: list[str]) -> np.ndarray:
        """Return the character offset of each word in the concatenated texts.

        A word is a special token, a contraction, or a run of one character class. The last
        whitespace character before a word joins it if it is a plain space, or else is its own word.
        """
        joined = "".join(texts)
        code_points = np.frombuffer((joined + "\0\0\0").encode("utf-32-le"), np.uint32)
        char_classes = self.kinds.take(code_points)
        offsets = lengths_to_offsets([len(text) for text in texts])
        special_spans = self._special_spans(joined, offsets)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[[*offsets, *(pos for span in special_spans for pos in span)]] = True

        is_word_start = run_start_mask(char_classes) | is_boundary
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_space
        is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_boundary[matches + i]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, stop in special_spans:
            is_word_start[start + 1 : stop] = False
        return np.flatnonzero(is_word_start[: len(joined)])

    def _special_spans(self, joined: str, offsets: np.ndarray) -> list[tuple[int, int]]:
        special_tokens = sorted(
            (text for text in self.special if text in joined), key=len, reverse=True
        )
        if not special_tokens:
            return []
        pattern = re.compile("|".join(map(re.escape, special_tokens)))
        return [
            match.span()
            for bounds in pairwise(offsets)
            for match in pattern.finditer(joined, *bounds)
        ]

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply BPE merges and return the token array with each word's offset and token count."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        tokens = np.zeros(len(data), np.int32)
        symbols = self.byte_tokens[data]
        active_words = np.arange(len(counts))
        lengths = np.diff(offsets)
        # ranks[i] is the merge rank of symbols i and i + 1. The last symbol of a word has no pair.
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        stale_indices = np.flatnonzero(~is_last)
        while len(active_words):
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            word_starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, word_starts)
            is_done = min_ranks == _NO_MERGE
            done_indices = concat_ranges(word_starts[is_done], lengths[is_done])
            tokens[concat_ranges(offsets[active_words[is_done]], lengths[is_done])] = (
                symbols[done_indices]
            )
            counts[active_words[is_done]] = lengths[is_done]

            merge_indices = np.flatnonzero(
                ranks == np.repeat(np.where(is_done, -1, min_ranks), lengths)
            )
            merge_indices = _drop_overlapping_pairs(merge_indices)
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            is_last[merge_indices], ranks[merge_indices] = (
                is_last[merge_indices + 1],
                _NO_MERGE,
            )
            keep = np.ones(len(symbols), bool)
            keep[done_indices] = keep[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            lengths = np.add.reduceat(keep, word_starts, dtype=np.int64)[~is_done]
            active_words = active_words[~is_done]
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            ranks = ranks[keep]
            is_last = is_last[keep]
            stale_indices = np.flatnonzero(is_stale[keep] & ~is_last)
        return tokens, offsets[:-1], counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(_pair_key(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks[pairs.indices.to_numpy()]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format. The file is only needed on the driver.

    Raises ValueError if this module cannot reproduce the tokenizer's ids.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    # The file stores printable bytes as is and maps all others to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    bytes_to_id = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    id_to_bytes = {token_id: token for token, token_id in bytes_to_id.items()}
    id_to_bytes |= {
        token_id: text.encode() for text, token_id in special_tokens.items()
    }
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    rank_by_token = np.full(len(tokens), -1)
    rank_by_token[merged] = ranks = np.arange(len(merged), dtype=np.int32)
    if (np.maximum(rank_by_token[left], rank_by_token[right]) > ranks).any():
        raise ValueError("A merge uses a token that only a later merge yields.")
    keys = np.append(_pair_key(left, right), np.iinfo(np.int64).max)
    return Vocabulary(
        token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
        token_offsets=lengths_to_offsets([len(token) for token in tokens]),
        byte_tokens=np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged=merged,
        special=special_tokens,
        kinds=_build_character_classes(),
    )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add a column of token ids for each row's full text, without a shuffle.

    Null or empty texts produce no tokens. Special tokens are recognized in the text but never
    inserted. The ids are an array or, if ``packed``, a binary value of little-endian unsigned
    32-bit integers. Set ``decoded_col`` to also add the decoded text, which is cheaper than
    calling ``decode_ids`` afterwards. Existing columns with the same names are replaced.
    """
    output_schema = StructType().add(
        ids_col, BinaryType() if packed else ArrayType(IntegerType())
    )
    if decoded_col:
        output_schema.add(decoded_col, "string")

    @arrow_udf(output_schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
                ids = vocabulary.encode(text_slice)
                columns = [_pack_ids(ids) if packed else ids]
                if decoded_col:
                    columns.append(vocabulary.decode(ids))
                yield pa.StructArray.from_arrays(columns, output_schema.names)

    return with_struct_fields(docs_df, encode(text_col))


def decode_ids(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. An existing ``text_col`` column is replaced.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return docs_df.withColumn(text_col, decode(ids_col))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.flatten().to_numpy().astype("<u4")
    return to_binary_array(
        data, 4 * lengths_to_offsets(ids.value_lengths().to_numpy())
    ).cast(pa.binary())


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting from the left."""
    run_starts = np.where(run_start_mask(indices - np.arange(len(indices))), indices, 0)
    return indices[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify code points using ``tokenizers``, since character classes vary by Unicode version."""
    surrogates = range(0xD800, 0xE000)
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), surrogates)
    text = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    text = normalizers.Replace(Regex(r"[^\p{L}\p{N}\s]+"), "").normalize_str(text)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            text
        )
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
