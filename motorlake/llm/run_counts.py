"""Count the distinct pages containing each token run (n-gram) for hosts too large for one task.

A host's pages are partitioned into cohorts. A run that is frequent across the host must be
proportionally frequent in at least one cohort, so each cohort's suffix array generates candidate
runs that meet that local threshold. The candidates are then matched against every page, and Spark
aggregates the page counts. No frequent run is missed and the counts are exact for any partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from motorlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from motorlake.llm.suffix_array import count_pages_sharing_runs

_SCOPE_COLUMNS = ["host", "scope"]
_KEY_FIELDS = [("host", pa.string()), ("scope", pa.string())]
_MEMBER_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("cohort", pa.int64()), ("identity", pa.binary())]
)
_RUN_COUNT_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("run", pa.string()),
        ("surplus", pa.int64()),
        ("needed", pa.int64()),
    ]
)
_RUN_MATCH_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("identity", pa.binary()), ("numbers", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class Tokens:
    """The flattened tokens of several pages, with token counts per block and block counts per page."""

    words: pa.Array
    block_lengths: np.ndarray
    block_counts: np.ndarray

    @classmethod
    def of(
        cls, tags: pa.Array, texts: pa.Array, block_counts: Sequence[int]
    ) -> "Tokens":
        """Tokenize blocks, wrapping each in tags so short blocks match along with their neighbours."""
        words = pc.split_pattern(
            _concat_strings(["<", tags, "> ", texts, " </>"], ""), " "
        )
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        return cls(words.flatten(), lengths, np.array(block_counts, np.int64))

    @classmethod
    def of_cohort(cls, cohort: pa.Table) -> "Tokens":
        """Tokenize a cohort's ``blocks`` column."""
        page_blocks = cohort["blocks"].combine_chunks()
        blocks = page_blocks.flatten()
        return cls.of(
            blocks.field("tag"),
            blocks.field("text"),
            page_blocks.value_lengths().to_numpy(),
        )

    @property
    def page_lengths(self) -> np.ndarray:
        """The number of tokens in each page."""
        return np.diff(
            lengths_to_offsets(self.block_lengths)[
                lengths_to_offsets(self.block_counts)
            ]
        )

    def take(self, page_indices: Sequence[int]) -> "Tokens":
        """Return the tokens of the pages at ``page_indices``, which must be in ascending order."""
        if len(page_indices) == len(self.block_counts):
            return self
        words = self.words.take(page_item_indices(page_indices, self.page_lengths))
        block_indices = page_item_indices(page_indices, self.block_counts)
        return Tokens(
            words, self.block_lengths[block_indices], self.block_counts[page_indices]
        )

    def sharing(self, page_ids: np.ndarray, min_tokens: int) -> np.ndarray:
        """For each token, return the maximum number of these pages that share a run containing it."""
        token_ids = self.words.dictionary_encode().indices.to_numpy()
        return count_pages_sharing_runs(
            token_ids, self.page_lengths, page_ids, min_tokens
        )

    def counted_sharing(
        self, runs: list[str], counts: list[int], min_tokens: int
    ) -> np.ndarray:
        """Like ``sharing``, but use precomputed page ``counts`` for the given ``runs``."""
        starts, run_ids = self.find(runs, min_tokens)
        page_counts = np.array(counts, np.int64)[run_ids]
        max_counts = np.ones(len(self.words), np.int64)
        for offset in range(min_tokens):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts
            )
        return max_counts

    def runs(self, token_mask: np.ndarray, length: int) -> tuple[np.ndarray, pa.Array]:
        """Return the start and text of each within-page run of ``length`` tokens in ``token_mask``."""
        starts = np.flatnonzero(token_mask)
        starts = starts[
            starts + length
            <= lengths_to_offsets(self.page_lengths)[self.pages_at(starts) + 1]
        ]
        for offset in range(1, length):
            starts = starts[token_mask[starts + offset]]
        return starts, _concat_strings(
            [self.words.take(starts + offset) for offset in range(length)], " "
        )

    def find(self, runs: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and the index of the matched run in ``runs``."""
        target_runs = pa.array(runs, pa.large_string())
        is_target_token = pc.is_in(
            self.words, pc.split_pattern(target_runs, " ").flatten()
        )
        starts, texts = self.runs(
            is_target_token.to_numpy(zero_copy_only=False), length
        )
        run_ids = pc.index_in(texts, target_runs).fill_null(-1).to_numpy()
        return starts[run_ids >= 0], run_ids[run_ids >= 0]

    def pages_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the page index for each token position."""
        return (
            np.searchsorted(
                lengths_to_offsets(self.page_lengths), positions, side="right"
            )
            - 1
        )


def page_item_indices(page_indices: Sequence[int], lengths: np.ndarray) -> np.ndarray:
    """Return the flat item indices of the given pages, where ``lengths`` is the item count per page."""
    return concat_ranges(
        lengths_to_offsets(lengths)[page_indices], lengths[page_indices]
    )


def count_frequent_runs(
    cohorts: GroupedData,
    min_tokens: int,
    get_scope_rows: Callable[[pa.Table], Mapping[str, list[int]]],
    get_min_pages: Callable[[str, int], float],
) -> GroupedData:
    """Return one row per ``scope`` for each cohort of a split host, with counts across all cohorts.

    ``cohorts`` holds pages with ``identity``, ``blocks`` and ``is_split``, grouped by ``host`` and
    ``cohort``. A scope is a set of a host's pages that are counted together; ``get_scope_rows``
    returns a cohort's row indices per scope. In the result, ``pages`` is the scope's number of
    distinct identities, ``runs`` includes every run found in at least
    ``get_min_pages(scope, pages)`` of them, and ``counts`` holds each run's page count.
    """

    def list_members(cohort: pa.Table) -> pa.Table:
        results = [_MEMBER_SCHEMA.empty_table()]
        if cohort["is_split"][0].as_py():
            host = cohort["host"][0].as_py()
            cohort_id = cohort["cohort"][0].as_py()
            for scope, rows in get_scope_rows(cohort).items():
                identities = cohort["identity"].take(rows).unique()
                results.append(
                    _build_table(
                        _MEMBER_SCHEMA,
                        len(identities),
                        host,
                        scope,
                        cohort_id,
                        identities,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    def generate_candidates(cohort: pa.Table, scopes: pa.Table) -> pa.Table:
        results = [_RUN_COUNT_SCHEMA.empty_table()]
        if not len(scopes):
            return results[0]
        tokens = Tokens.of_cohort(cohort)
        rows_by_scope = get_scope_rows(cohort)
        page_ids = (
            cohort["identity"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        page_counts = tokens.sharing(page_ids, min_tokens)
        for scope in scopes.to_pylist():
            host = scope["host"]
            scope_name = scope["scope"]
            num_cohorts = scope["cohorts"]
            rows = rows_by_scope[scope_name]
            min_pages = math.ceil(get_min_pages(scope_name, scope["pages"]))
            if min_pages > scope["pages"]:
                continue
            # Assume every cohort has each run on ``local_threshold`` pages and report only the
            # surplus. Summed over all cohorts, the thresholds are less than half of ``min_pages``.
            local_threshold = (min_pages - 1) // (2 * num_cohorts)
            scope_tokens = tokens.take(rows)
            is_frequent = (
                page_counts[page_item_indices(rows, tokens.page_lengths)]
                > local_threshold
            )
            starts, texts = scope_tokens.runs(is_frequent, min_tokens)
            texts = texts.dictionary_encode()
            _, run_ids = _distinct_pairs(
                page_ids[rows][scope_tokens.pages_at(starts)], texts.indices.to_numpy()
            )
            surplus = np.bincount(run_ids) - local_threshold
            runs = texts.dictionary.filter(surplus > 0)
            surplus = pa.array(surplus[surplus > 0])
            min_surplus = min_pages - num_cohorts * local_threshold
            results.append(
                _build_table(
                    _RUN_COUNT_SCHEMA,
                    len(runs),
                    host,
                    scope_name,
                    runs,
                    surplus,
                    min_surplus,
                )
            )
        return pa.concat_tables(results)

    def match_candidates(cohort: pa.Table, scopes: pa.Table) -> pa.Table:
        results = [_RUN_MATCH_SCHEMA.empty_table()]
        if not len(scopes):
            return results[0]
        tokens = Tokens.of_cohort(cohort)
        rows_by_scope = get_scope_rows(cohort)
        identities = cohort["identity"].combine_chunks().dictionary_encode()
        for scope in scopes.drop_null().to_pylist():
            rows = rows_by_scope[scope["scope"]]
            scope_tokens = tokens.take(rows)
            page_ids = identities.indices.to_numpy()[rows]
            starts, run_ids = scope_tokens.find(scope["runs"], min_tokens)
            page_ids, run_ids = _distinct_pairs(
                page_ids[scope_tokens.pages_at(starts)], run_ids
            )
            group_starts = np.flatnonzero(run_start_mask(page_ids))
            run_id_lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(run_ids)), run_ids
            )
            matched_pages = identities.dictionary.take(page_ids[group_starts])
            results.append(
                _build_table(
                    _RUN_MATCH_SCHEMA,
                    len(group_starts),
                    scope["host"],
                    scope["scope"],
                    matched_pages,
                    run_id_lists,
                )
            )
        return pa.concat_tables(results)

    def replicate_to_cohorts(*tables: DataFrame) -> GroupedData:
        scopes = scope_sizes
        for table in tables:
            scopes = scopes.join(table, _SCOPE_COLUMNS, "left")
        exploded = scopes.withColumn("cohort", explode("cohorts"))
        return exploded.withColumn("cohorts", size("cohorts")).groupBy("host", "cohort")

    # Nothing is persisted between passes: within one plan, they reuse the same shuffle of the pages.
    scope_sizes = (
        cohorts.applyInArrow(list_members, from_arrow_schema(_MEMBER_SCHEMA))
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            count_distinct("identity").alias("pages"),
            collect_set("cohort").alias("cohorts"),
        )
    )
    candidates = (
        cohorts.cogroup(replicate_to_cohorts())
        .applyInArrow(generate_candidates, from_arrow_schema(_RUN_COUNT_SCHEMA))
        .groupBy(*_SCOPE_COLUMNS, "run", "needed")
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus >= needed")
        .groupBy(*_SCOPE_COLUMNS)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )
    counts = (
        cohorts.cogroup(replicate_to_cohorts(candidates))
        .applyInArrow(match_candidates, from_arrow_schema(_RUN_MATCH_SCHEMA))
        .groupBy(*_SCOPE_COLUMNS, "identity")
        .agg(array_distinct(flatten(collect_set("numbers"))).alias("numbers"))
        .select(*_SCOPE_COLUMNS, explode("numbers").alias("number"))
        .groupBy(*_SCOPE_COLUMNS, "number")
        .count()
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("number", "count")))["count"].alias("counts")
        )
    )
    return replicate_to_cohorts(candidates, counts)


def _concat_strings(parts: Sequence[pa.Array | str], separator: str) -> pa.Array:
    texts = (
        pa.scalar(part) if isinstance(part, str) else part
        for part in (*parts, separator)
    )
    return pc.binary_join_element_wise(
        *(text.cast(pa.large_string()) for text in texts)
    )


def _distinct_pairs(
    page_ids: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (page id, run id) pairs, sorted by page id."""
    pairs = np.sort(page_ids.astype(np.int64) << 32 | run_ids)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _build_table(schema: pa.Schema, num_rows: int, *columns: object) -> pa.Table:
    """Build an Arrow table from ``columns``, repeating scalar values ``num_rows`` times."""
    arrays = [
        column if isinstance(column, pa.Array) else pa.repeat(column, num_rows)
        for column in columns
    ]
    return pa.table(arrays, schema.names).cast(schema)
