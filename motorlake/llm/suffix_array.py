"""Find token runs shared by multiple pages, using a suffix array over the concatenated pages."""

from collections.abc import Sequence

import numpy as np

from motorlake.llm.arrays import lengths_to_offsets, run_start_mask


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of non-negative ``tokens``, in lexicographic order.

    Uses prefix doubling as refined by Larsson and Sadakane (2007): each round sorts only the
    suffixes that are still tied, by the rank of the suffix that starts ``depth`` tokens later.
    """
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    ranks = np.zeros(num_tokens + 1, np.int64)
    tied = np.arange(num_tokens)
    keys = tokens
    depth = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_group_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied + 1, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + depth, num_tokens)]
        )
        depth *= 2
    return order


def count_pages_sharing_runs(
    tokens: np.ndarray,
    page_lengths: Sequence[int],
    page_ids: Sequence[int],
    min_tokens: int,
) -> np.ndarray:
    """For each token, return the maximum number of pages that share a run containing it.

    Only runs of at least ``min_tokens`` tokens count. ``tokens`` holds the concatenated pages, and
    ``page_lengths`` gives each page's token count. Pages with the same value in ``page_ids`` are
    counted once. Tokens outside any repeated run get 1.
    """
    # End each page with a unique sentinel so that matches cannot cross page boundaries.
    page_ends = lengths_to_offsets(page_lengths)[1:]
    stream = np.insert(
        tokens.astype(np.int64) + len(page_ends), page_ends, np.arange(len(page_ends))
    )
    token_page_ids = np.repeat(page_ids, np.add(page_lengths, 1))
    order = suffix_array(stream)

    # Adjacent suffixes with a long enough common prefix form intervals, one per repeated run.
    matches = np.arange(1, len(order))
    for offset in range(min_tokens):
        matches = matches[
            stream[order[matches] + offset] == stream[order[matches - 1] + offset]
        ]
    matches_previous = np.zeros(len(order) + 1, bool)
    matches_previous[matches] = True
    members = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    interval_ids = np.cumsum(~matches_previous[members]) - 1
    starts = order[members]
    interval_page_keys = np.sort(interval_ids * len(page_ends) + token_page_ids[starts])
    page_counts = np.bincount(
        interval_page_keys[run_start_mask(interval_page_keys)] // len(page_ends)
    )[interval_ids]

    max_counts = np.ones(len(stream), np.int64)
    for offset in range(min_tokens):
        max_counts[starts + offset] = np.maximum(
            max_counts[starts + offset], page_counts
        )
    return max_counts[stream >= len(page_ends)]
