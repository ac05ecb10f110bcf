"""Order MinHash sketches of word shingles, and banded alignment to verify matches.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019). The alignment uses the bit-vector longest common subsequence (LCS) algorithm
of Crochemore, Iliopoulos, Pinzon and Reid (2001), restricted to a band around the diagonal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motorlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    to_utf8_buffers,
)
from motorlake.llm.words import PUNCTUATION, WHITE_SPACE, hash_runs, mix64, split_words

_MATRIX_CELLS = 1 << 20
_STRIP_ROWS = 512
_INITIAL_BAND_WIDTH = 256


@dataclass(frozen=True)
class OrderMinHash:
    """The similarity measure and sketch parameters for near-duplicate detection.

    A text is lowercased, stripped of ASCII punctuation and represented as a sequence of shingles
    of ``shingle_words`` words; a shorter text is a single shingle. If two sequences of lengths n
    and m align on c shingles, their similarity is c / (n + m - c). This equals their Jaccard
    similarity when the shared shingles are in the same order, and is lower if passages are moved.

    Each of the ``sketches`` selects the ``picks`` lowest shingles under its own permutation, in
    text order. Texts with similarity s collide on a sketch with a probability of about s ** picks.
    ``miss_rate`` is the accepted false negative rate for pairs exactly at the ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 32
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.least_agreement() < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], with enough sketches to find it."
            )

    def least_agreement(self) -> int:
        """Return the minimum number of sketches near duplicates share, subject to ``miss_rate``."""
        match_prob = self.threshold**self.picks
        n = self.sketches
        pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n)
        )
        return sum(
            cumulative_prob <= self.miss_rate for cumulative_prob in accumulate(pmf)
        )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text, in text order."""
        for batch in iter_text_slices(texts):
            words = split_words(
                *to_utf8_buffers(pc.utf8_lower(batch)), WHITE_SPACE + PUNCTUATION
            )
            word_counts = np.diff(words.offsets)
            widths = np.clip(word_counts, 1, self.shingle_words)
            shingle_counts = word_counts - widths + 1
            starts = concat_ranges(words.offsets[:-1], shingle_counts)
            hashes = hash_runs(
                words.hashes, starts, starts + np.repeat(widths, shingle_counts)
            )
            yield from (
                hashes[start:stop]
                for start, stop in pairwise(lengths_to_offsets(shingle_counts))
            )

    def labelled_shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set, treating every occurrence as a distinct element."""
        shingle_sets = [
            _hash_with_occurrence_index(shingles).view(np.int64)
            for shingles in self.shingles(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``length`` in shingles and ``sketches`` (empty if it has no words)."""
        multipliers = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        lengths = np.zeros(len(texts), np.int32)
        selected = np.zeros((len(texts), self.sketches, self.picks), np.uint64)
        for row, shingles in enumerate(self.shingles(texts)):
            lengths[row] = len(shingles)
            if len(shingles) <= self.picks:
                selected[row, :, : len(shingles)] = shingles
            else:
                selected[row] = shingles[
                    _min_hash_positions(
                        _hash_with_occurrence_index(shingles), multipliers, self.picks
                    )
                ]
        sketches = multipliers
        for i in range(self.picks):
            sketches = mix64(sketches + selected[lengths > 0, :, i])
        offsets = lengths_to_offsets((lengths > 0) * self.sketches)
        sketch_lists = pa.ListArray.from_arrays(
            offsets, sketches.view(np.int64).ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(lengths), sketch_lists], ["length", "sketches"]
        )

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold. The check is exact.

        The band starts narrow and widens, so long, nearly identical texts take linear time.
        """
        total_length = len(left) + len(right)
        min_overlap = math.ceil(
            total_length * self.threshold / (1 + self.threshold) - 1e-9
        )
        merged = np.sort(
            np.concatenate(
                [_hash_with_occurrence_index(left), _hash_with_occurrence_index(right)]
            )
        )
        if np.count_nonzero(merged[1:] == merged[:-1]) < min_overlap:
            return False
        max_band = min(len(left), len(right)) - min_overlap
        band = _INITIAL_BAND_WIDTH
        while banded_lcs_length(left, right, min(band, max_band)) < min_overlap:
            if band >= max_band:
                return False
            band *= 8
        return True


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return the length of the longest common subsequence within a band around the diagonal.

    The band covers every alignment that skips at most ``band`` items of the shorter sequence. Rows
    are processed in strips. ``bit_vector`` has one bit per column in the strip's part of the band,
    which is zero where the LCS length increases.
    """
    left, right = sorted((left, right), key=len)
    prefix_lcs = bit_vector = low = high = 0
    for row_start in range(0, len(left), _STRIP_ROWS):
        strip = left[row_start : row_start + _STRIP_ROWS]
        cols_dropped = max(row_start - band, 0) - low
        cols_added = (
            min(row_start + len(strip) + len(right) - len(left) + band, len(right))
            - high
        )
        prefix_lcs += cols_dropped - (bit_vector & (1 << cols_dropped) - 1).bit_count()
        bit_vector = (bit_vector | (1 << cols_added) - 1 << high - low) >> cols_dropped
        low, high = low + cols_dropped, high + cols_added
        band_mask = (1 << high - low) - 1
        for match_mask in _match_masks(strip, right[low:high]):
            matched = bit_vector & match_mask
            bit_vector = (bit_vector + matched | bit_vector - matched) & band_mask
    return prefix_lcs + high - low - bit_vector.bit_count()


def _match_masks(rows: np.ndarray, columns: np.ndarray) -> list[int]:
    """Return an integer bitmask for each row, marking the columns with the same value."""
    symbols = np.sort(rows)
    symbol_idx = np.minimum(np.searchsorted(symbols, columns), len(symbols) - 1)
    positions = np.flatnonzero(symbols[symbol_idx] == columns)
    mask_bytes = len(columns) // 8 + 1
    bits = np.zeros((len(symbols), mask_bytes), np.uint8)
    np.add.at(
        bits.ravel(),
        symbol_idx[positions] * mask_bytes + positions // 8,
        (1 << positions % 8).astype(np.uint8),
    )
    masks = bits[np.searchsorted(symbols, rows)].view(f"V{mask_bytes}").ravel().tolist()
    return [int.from_bytes(mask, "little") for mask in masks]


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    order = shingles.argsort(kind="stable")
    occurrence_idx[order] = np.arange(
        len(sorted_shingles)
    ) - sorted_shingles.searchsorted(sorted_shingles)
    return np.where(occurrence_idx > 0, mix64(shingles + occurrence_idx), shingles)


def _min_hash_positions(
    hashes: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return sorted positions of the ``k`` lowest hashes per permutation (an odd multiplier)."""
    positions = np.empty((len(multipliers), k), np.int64)
    batch_size = max(1, _MATRIX_CELLS // len(hashes))
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size, None] * hashes
        rows = np.arange(len(permuted))
        for rank in range(k):
            positions[start : start + batch_size, rank] = min_idx = permuted.argmin(
                axis=1
            )
            permuted[rows, min_idx] = (1 << 64) - 1
    return np.sort(positions, axis=1)
