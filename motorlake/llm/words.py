"""Vectorized word tokenization, and hashing of words and n-grams."""

import string
from typing import NamedTuple

import numpy as np

WHITE_SPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# The UTF-8 lead bytes of kana and Chinese characters, which are written without spaces.
_CJK_LEAD_BYTES = slice(0xE3, 0xEA)
_GAP, _LETTER, _OPENER = 0, 1, 2


class Words(NamedTuple):
    """Word hashes and byte ranges. The words of text i are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Split UTF-8 texts on ASCII ``separators``. Each kana or Chinese character starts a word."""
    class_table = np.full(256, _LETTER, np.uint8)
    class_table[list(separators)] = _GAP
    class_table[_CJK_LEAD_BYTES] = _OPENER
    byte_classes = np.frombuffer(
        b"\0" + data.tobytes().translate(class_table.tobytes()) + b"\0", np.uint8
    )
    prev_in_word = byte_classes[:-1] != _GAP
    in_word = byte_classes[1:] != _GAP
    is_boundary = (prev_in_word != in_word) | (byte_classes[1:] == _OPENER)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(
        hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each ``values[start:end]`` using prefix sums."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_HASH_BASE, len(values)) * values, out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(values) + 1)[starts]
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
        ^ mix64((ends - starts).astype(np.uint64))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
