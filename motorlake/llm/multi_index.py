"""Nearest neighbour search by inner product, using Babenko and Lempitsky's inverted multi-index.

Each half of a vector is quantised with its own codebook, and the two codes identify its cell. A
query scans cells in order of their summed centroid distances, where the distance for each half is
the negated inner product, until it has enough candidates. The candidates are then reranked exactly.

The number of candidates needed depends on the data, so it is tuned: a sample of vectors is searched
by brute force, and the candidate budget is set high enough to reach the target recall.

Entries are ordered by cell and partitioned into equal-sized blocks, so a large cell spans several
blocks. A query is routed only to the blocks it scans, and each task compares one block with a
bounded number of queries.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    size,
)

from motorlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from motorlake.llm.columns import bounded_sample
from motorlake.operators.checkpoints import measure, written_table
from motorlake.operators.joins import lookup_join

_ENTRIES_PER_CELL = 32
# At most 2^20 cells, which bounds the cell size table that is collected and broadcast.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_SCORE_BATCH_SIZE = 1 << 22
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Centroid pair (i, j) is cell i * len(second) + j."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds the frontier of the two sorted lists."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        rows = sorted(
            zip(
                (-self.first @ first_half).tolist(), range(len(self.first)), strict=True
            )
        )
        columns = sorted(
            zip(
                (-self.second @ second_half).tolist(),
                range(len(self.second)),
                strict=True,
            )
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """A materialised table of ``id``, ``vector`` and ``cell``, with the entry count per cell.

    Each query reranks at least ``candidates`` entries.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int
    candidates: int


def build_index(
    vectors: DataFrame,
    max_examples: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Index all valid rows, training the codebooks on at most ``max_examples`` of them.

    A row is valid if it has an integer id and a non-zero vector of the most common length with no
    null or non-finite components. Rows are deduplicated on id and vector. The index searches all
    cells until it is tuned with ``tune_index``.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(size("vector") == dimensions)
    sample = _to_matrix(
        bounded_sample(valid_vectors, num_vectors, max_examples).toArrow()["vector"],
        dimensions,
    )
    num_centroids = min(
        math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
    )
    halves = np.hsplit(sample, [dimensions // 2])
    codebooks = Codebooks(*(_fit_kmeans(half, num_centroids) for half in halves))

    @arrow_udf("int")
    def assign_cells(column: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(column, dimensions)), pa.int32())

    entries = written_table(
        valid_vectors.distinct().withColumn("cell", assign_cells("vector"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dimensions, int(cell_sizes.sum()))


def tune_index(
    index: MultiIndex, k: int, recall: float = 0.97, max_queries: int = 256
) -> MultiIndex:
    """Return the index with the smallest candidate budget that reaches ``recall`` at ``k``.

    Recall is measured on at most ``max_queries`` indexed vectors, using one brute-force pass over
    all rows as the ground truth.
    """
    sample = bounded_sample(
        index.entries, int(index.cell_sizes.sum()), max_queries
    ).toArrow()
    queries, unique_idx = np.unique(
        _to_matrix(sample["vector"], index.dimensions), True, axis=0
    )
    if not len(queries):
        return index
    query_ids = sample["id"].to_numpy()[unique_idx]
    dimensions = index.dimensions

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            scores = queries @ _to_matrix(batch["vector"], dimensions).T
            scores[query_ids[:, None] == ids] = -np.inf
            query_idx, entry_idx = np.nonzero(
                scores >= _kth_score(scores, ids, k)[:, None]
            )
            top_k = _top_k_indices(
                query_idx, ids[entry_idx], scores[query_idx, entry_idx], k
            )
            query_idx = query_idx[top_k]
            entry_idx = entry_idx[top_k]
            columns = {
                "probe": query_idx,
                "id": ids[entry_idx],
                "cell": batch["cell"].take(entry_idx),
            }
            yield pa.record_batch({**columns, "score": scores[query_idx, entry_idx]})

    def select_top_n(df: DataFrame, n: int, *keys: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("score"), "cell")
        )
        return df.withColumn("rank", rank).filter(col("rank") <= n)

    matches = index.entries.mapInArrow(
        find_exact_neighbours, "probe bigint, id bigint, cell int, score double"
    )
    neighbours = select_top_n(select_top_n(matches, 1, "probe", "id"), k, "probe")
    scan_depths = []
    for query_idx, cells in (
        neighbours.groupBy("probe").agg(collect_list("cell")).collect()
    ):
        remaining, num_scanned = Counter(cells), 0
        cell_iter = index.codebooks.walk(queries[query_idx])
        while remaining:
            cell = next(cell_iter)
            scan_depths += [num_scanned + 1] * remaining.pop(cell, 0)
            num_scanned += index.cell_sizes[cell]
    return replace(
        index, candidates=int(np.quantile(scan_depths, recall, method="higher"))
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    tile_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest entries as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1. The score is the double-precision inner product of the original vectors, and
    ties go to the smaller id. Entries with the query's own id are excluded. A query returns all
    candidates if there are fewer than ``k``, and none if it fails the validation applied to index
    entries. Other columns are ignored. Each task compares at most about ``tile_rows`` entries with
    as many queries.

    If several entries or queries share an id, all of their vectors are used, and each pair of ids
    is returned once with its highest score.
    """
    dimensions = index.dimensions
    cell_offsets = lengths_to_offsets(index.cell_sizes)
    codebooks = index.codebooks
    candidate_budget = max(index.candidates, _min_candidates(index, k))
    num_entries = max(int(cell_offsets[-1]), 1)
    block_rows = math.ceil(num_entries / math.ceil(num_entries / tile_rows))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                vectors = _to_matrix(chunk["vector"], dimensions)
                yield _route_queries(
                    chunk,
                    vectors,
                    codebooks,
                    cell_offsets,
                    candidate_budget,
                    block_rows,
                )

    def rerank_block(routed_queries: pa.Table, block: pa.Table) -> pa.Table:
        return _rerank(routed_queries, block, dimensions, k)

    valid_queries = _select_valid_vectors(queries, id_col, vector_col).filter(
        size("vector") == dimensions
    )
    valid_queries = valid_queries.distinct()
    routes = written_table(
        valid_queries.mapInArrow(
            route_batches,
            f"{valid_queries.schema.toDDL()}, block bigint, cells array<int>",
        )
    )
    query_groups, entry_groups = _build_salted_groups(
        routes, _blocks(index, block_rows), tile_rows
    )
    matches = query_groups.cogroup(entry_groups).applyInArrow(
        rerank_block, _MATCH_SCHEMA
    )
    matches = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _min_candidates(index: MultiIndex, k: int) -> int:
    """Return the candidate count that guarantees ``k`` distinct ids besides the query's own."""
    top_id_counts = index.entries.groupBy("id").count().orderBy(desc("count")).take(k)
    return sum(row["count"] for row in top_id_counts) + 1


def _blocks(index: MultiIndex, block_rows: int) -> DataFrame:
    """Assign each entry a ``block`` by hashing it to a position within its cell's range."""
    cell_sizes = index.cell_sizes
    cell_offsets = lengths_to_offsets(index.cell_sizes)[:-1]
    layout = pa.table(
        {"cell": np.arange(len(cell_sizes)), "start": cell_offsets, "size": cell_sizes}
    )
    cells = broadcast(
        index.entries.sparkSession.createDataFrame(layout.filter(cell_sizes > 0))
    )
    block_expr = f"(start + pmod(xxhash64(id, vector), size)) div {block_rows} AS block"
    return index.entries.join(cells, "cell").selectExpr(
        "id", "vector", "cell", block_expr
    )


def _build_salted_groups(
    routes: DataFrame, blocks: DataFrame, rows_per_salt: int
) -> tuple[GroupedData, GroupedData]:
    """Salt each block's queries into groups of about ``rows_per_salt`` rows.

    The block's entries are replicated for every value of the salt column, ``lane``.
    """
    num_salts = ceil(count("*") / rows_per_salt).alias("lanes")
    salt_counts, _, size_bytes = measure(routes.groupBy("block").agg(num_salts))

    def group_by_salted_block(df: DataFrame, salt_expr: str) -> GroupedData:
        with_salt_counts = lookup_join(
            df, salt_counts, ["block"], size_bytes=size_bytes
        )
        return (
            with_salt_counts.withColumn("lane", expr(salt_expr))
            .drop("lanes")
            .groupBy("block", "lane")
        )

    return (
        group_by_salted_block(routes, "pmod(xxhash64(id, vector), lanes)"),
        group_by_salted_block(blocks, "explode(sequence(0, lanes - 1))"),
    )


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(col(id_col).cast("bigint"), col(vector_col)).toDF(
        "id", "vector"
    )
    # NaN sorts above infinity, so the bounds checks exclude it too.
    return df.filter(
        "id IS NOT NULL AND size(array_compact(vector)) = size(vector)"
        " AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"
        " AND (array_min(vector) <> 0 OR array_max(vector) <> 0)"
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(column)
        .to_numpy()
        .astype(float)
        .reshape(len(column), dimensions)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on distinct points, so that duplicates do not bias the centroids."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = points[_distinct_rows(points)[0]]
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        starts = np.flatnonzero(run_start_mask(labels[order]))
        sizes = np.diff(starts, append=len(points))
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and the inverse indices, as in ``np.unique``."""
    rows = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    return np.unique(rows, return_index=True, return_inverse=True)[1:]


def _route_queries(
    queries: pa.RecordBatch,
    vectors: np.ndarray,
    codebooks: Codebooks,
    cell_offsets: np.ndarray,
    candidate_budget: int,
    block_rows: int,
) -> pa.RecordBatch:
    """Return one row per query and block, listing the cells to scan in that block."""
    cell_sizes = np.diff(cell_offsets).tolist()
    query_cell_keys = []
    for row, vector in enumerate(vectors):
        num_scanned = 0
        for cell in codebooks.walk(vector):
            if cell_sizes[cell]:
                query_cell_keys.append(row * len(cell_sizes) + cell)
                if (num_scanned := num_scanned + cell_sizes[cell]) >= candidate_budget:
                    break
    rows, cells = np.divmod(
        np.sort(np.array(query_cell_keys, np.int64)), len(cell_sizes)
    )
    first_blocks = cell_offsets[cells] // block_rows
    spans = (cell_offsets[cells + 1] - 1) // block_rows - first_blocks + 1
    rows = np.repeat(rows, spans)
    cells = np.repeat(cells, spans)
    blocks = concat_ranges(first_blocks, spans)
    run_starts = np.flatnonzero(run_start_mask(rows, blocks))
    cell_lists = pa.ListArray.from_arrays(
        np.append(run_starts, len(cells)), cells.astype(np.int32)
    )
    routes = queries.take(rows[run_starts]).append_column(
        "block", pa.array(blocks[run_starts])
    )
    return routes.append_column("cells", cell_lists)


def _rerank(routes: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return the top ``k`` ids in one block for each query routed to it."""
    empty = np.zeros(0, np.int64)
    results = [pa.table({"query_id": empty, "vec_id": empty, "score": np.zeros(0)})]
    if not len(routes) or not len(entries):
        return results[0]
    ids, cells, vectors = _prune_candidates(entries, dimensions, k)
    batch_size = max(1, _SCORE_BATCH_SIZE // len(ids))
    for start in range(0, len(routes), batch_size):
        batch = routes.slice(start, batch_size)
        query_ids, queries = batch["id"].to_numpy(), _to_matrix(
            batch["vector"], dimensions
        )
        scores = _cell_inner_products(
            queries, batch["cells"].combine_chunks(), vectors, cells
        )
        scores[query_ids[:, None] == ids] = -np.inf
        # Rounding in matrix products varies by position. Rescore every possible top-k candidate
        # with a fixed summation order, so that identical vectors tie exactly.
        tolerance = (
            1e-15 * dimensions * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        )
        cutoff = _kth_score(scores, ids, k) - tolerance
        query_idx, entry_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            queries[query_idx, dim] * vectors[entry_idx, dim]
            for dim in range(dimensions)
        )
        top_k = _top_k_indices(query_idx, ids[entry_idx], exact_scores, k)
        columns = {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[entry_idx[top_k]],
        }
        results.append(pa.table({**columns, "score": exact_scores[top_k]}))
    return pa.concat_tables(results)


def _kth_score(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th highest score, counting only the maximum score per id.

    With fewer than ``k`` distinct ids, return the score of the lowest-ranked id.
    """
    order = np.argsort(ids)
    run_starts = np.flatnonzero(run_start_mask(ids[order]))
    if len(run_starts) < len(ids):
        scores = np.maximum.reduceat(scores[:, order], run_starts, axis=1)
    effective_k = min(k, len(run_starts))
    return np.partition(scores, -effective_k, axis=1)[:, -effective_k]


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each query's top ``k`` ids by maximum score. Smaller ids win ties."""
    order = np.lexsort((-scores, ids, query_idx))
    order = order[run_start_mask(query_idx[order], ids[order])]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _prune_candidates(
    entries: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return the candidate ids, cells and vectors, sorted by cell.

    Among identical vectors, keep only the k + 1 smallest ids, as no others can reach the top k.
    """
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    _, group_ids = _distinct_rows(vectors)
    order = np.lexsort((ids, group_ids))
    order = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]
    order = order[np.argsort(cells[order], kind="stable")]
    return ids[order], cells[order], vectors[order]


def _cell_inner_products(
    queries: np.ndarray,
    query_cells: pa.ListArray,
    vectors: np.ndarray,
    entry_cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with entries in its ``query_cells``; -inf elsewhere."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    cell_ids = query_cells.flatten().to_numpy()
    order = np.argsort(cell_ids, kind="stable")
    query_idx = np.repeat(
        np.arange(len(queries)), query_cells.value_lengths().to_numpy()
    )[order]
    cell_ids = cell_ids[order]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(cell_ids)), len(cell_ids)]
    ):
        entry_slice = slice(
            *np.searchsorted(entry_cells, [cell_ids[start], cell_ids[start] + 1])
        )
        scores[query_idx[start:stop], entry_slice] = (
            queries[query_idx[start:stop]] @ vectors[entry_slice].T
        )
    return scores
