"""Near-duplicate detection with Order MinHash candidates, verified by banded alignment.

A duplicate class is a connected component of the graph of verified matches. Four steps make this
much cheaper than comparing all pairs in a bucket, without capping bucket sizes or losing matches:

1. Identical texts are deduplicated into one node.
2. Near duplicates share at least r sketches, so each text can skip its r - 1 largest buckets and
   still find every match in the smallest bucket they share. This empties buckets that are
   populated only by boilerplate.
3. Each text is aligned with the hub (the most representative text) of each of its buckets. This
   connects most of a group, but misses its outliers.
4. For buckets that still contain multiple groups, an exact prefix filter on shingles selects the
   pairs that could reach the threshold. An outlier's rare shingles rule out nearly all its pairs.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from motorlake.llm.columns import fingerprint, null_to_empty
from motorlake.llm.order_minhash import OrderMinHash
from motorlake.operators.checkpoints import (
    checkpoint_with_aggregates,
    measure,
    written_table,
)
from motorlake.operators.components import connected_components
from motorlake.operators.joins import find_hot_keys, lookup_join, salted_join

DEFAULT_METHOD = OrderMinHash()

# The prefix filter join salts texts that share a shingle into groups of about this size.
_LANE_TEXTS = 4096


class _DuplicateClasses(NamedTuple):
    """The key columns of every input row, and the canonical row of each ``content``'s class."""

    rows: DataFrame
    leaders: DataFrame


def find_near_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    ``class_id`` is the smallest id among the row's exact and near duplicates, including transitive
    matches; every other document in the class is flagged as a duplicate. Null text is treated as
    empty, and a text without words matches only identical texts. Null ids sort last, and rows with
    the same id and text get the same result. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    rows, canonical_rows = _find_classes(docs, method, id_col, text_col)
    return lookup_join(
        rows,
        canonical_rows.filter("class_size > 1"),
        ["content"],
        "left",
        uses="copies",
    ).select(
        col("id").alias(id_col),
        coalesce("leader.id", "id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(col("leader.key") != col("key"), lit(False)).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per class from ``find_near_duplicate_classes``, with all its columns.

    The row with the smallest id is kept. Among rows with the same id and text, the choice is
    arbitrary.
    """
    canonical_rows = _find_classes(docs, method, id_col, text_col).leaders
    canonical_keys = canonical_rows.filter("first = leader").select("leader.key")
    keyed_docs = docs.select(
        _row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a surrogate key that identifies a document even if ids are null or not unique."""
    return fingerprint(
        concat_ws(
            ":", null_to_empty(col(id_col).cast("string")), null_to_empty(text_col)
        )
    )


def _find_classes(
    docs: DataFrame, method: OrderMinHash, id_col: str, text_col: str
) -> _DuplicateClasses:
    @arrow_udf("length int, sketches array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return method.sketch(texts)

    keyed_docs = docs.select(
        col(id_col).alias("id"),
        _row_key(id_col, text_col).alias("key"),
        null_to_empty(text_col).alias("text"),
    )
    # Materialise the node ids so that recomputation after an executor loss cannot change them.
    rows = written_table(
        keyed_docs.select(
            "id", "key", fingerprint("text").alias("content"), sketch("text").alias("s")
        )
        .select("id", "key", "content", "s.*")
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = written_table(
        rows.groupBy("content", "length", "sketches")
        .agg(
            expr("min(struct(id IS NULL AS unnamed, id, key, node)) AS first"),
            count("*"),
        )
        .toDF("content", "length", "sketches", "first", "copies")
        .withColumn("node", col("first.node"))
    )
    entries = written_table(_build_bucket_entries(nodes, method))
    candidate_nodes = nodes.join(entries, "node", "left_semi").select(
        "first.key", "node"
    )
    texts = written_table(
        keyed_docs.join(candidate_nodes, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    node_components = nodes.drop("sketches").join(
        _find_duplicate_components(entries, texts, method), "node", "left"
    )
    node_components = written_table(
        node_components.withColumn("component", coalesce("component", "node"))
    )
    classes = node_components.groupBy("component").agg(
        F.min("first").alias("leader"),
        F.sum("copies").alias("size"),
        count("*").alias("texts"),
    )
    canonical_rows = lookup_join(
        node_components,
        classes.filter("texts > 1"),
        ["component"],
        "left",
        uses="texts",
    )
    return _DuplicateClasses(
        rows.select("id", "key", "content"),
        canonical_rows.select(
            "content",
            "copies",
            "first",
            coalesce("leader", "first").alias("leader"),
            coalesce("size", "copies").alias("class_size"),
        ),
    )


def _build_bucket_entries(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one row per node and shared bucket, for nodes with enough shared buckets to match.

    ``is_needed`` is false for the largest buckets, which the node can skip.
    """
    entries = nodes.select("node", "length", explode("sketches").alias("bucket"))
    node_window = Window.partitionBy("node")
    min_shared_buckets = method.least_agreement()
    size_rank = row_number().over(node_window.orderBy(desc("count"), "bucket"))
    return (
        _drop_singleton_buckets(entries)
        .select(
            "*",
            (size_rank >= min_shared_buckets).alias("is_needed"),
            F.sum("count").over(node_window).alias("typicality"),
            count("*").over(node_window).alias("buckets"),
        )
        .filter(col("buckets") >= min_shared_buckets)
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``bucket`` has multiple entries, adding the bucket size as ``count``."""
    bucket_counts = entries.groupBy("bucket").count().filter("count > 1")
    return lookup_join(entries, bucket_counts, ["bucket"], uses="count")


def _find_duplicate_components(
    entries: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``node`` and ``component`` for every text that has a near duplicate."""
    hubs = entries.groupBy("bucket").agg(
        expr("max(struct(typicality, node)).node AS hub"), expr("count(*) AS members")
    )
    members = lookup_join(entries.filter("is_needed"), hubs, ["bucket"], uses="members")
    members = members.filter("node <> hub").select("bucket", "node", "length", "hub")
    hub_edges = _verified(members.selectExpr("hub AS a", "node AS b"), texts, method)
    components = connected_components(hub_edges)

    members = members.join(components, "node", "left").withColumn(
        "group", expr("nvl(component, node)")
    )
    unresolved = (
        _filter_multi_group_buckets(written_table(members))
        .groupBy("node", "group", "length")
        .min("shortest")
    )
    unresolved = unresolved.toDF("node", "group", "length", "shortest").join(
        texts, "node"
    )
    extra_edges = measure(
        _verified(_find_candidate_pairs(unresolved, method), texts, method)
    )
    return (
        connected_components(extra_edges.table.union(components))
        if extra_edges.rows
        else components
    )


def _filter_multi_group_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket contains multiple groups.

    Adds the bucket's ``size``, its ``largest`` group and its ``shortest`` text length.
    """
    bucket_stats = (
        entries.groupBy("bucket", "group")
        .agg(expr("count(*) AS size"), expr("min(length) AS shortest"))
        .groupBy("bucket")
        .agg(
            expr("sum(size) AS size"),
            expr("max(struct(size, group)).group AS largest"),
            expr("min(shortest) AS shortest"),
            expr("count(*) AS groups"),
        )
    )
    return lookup_join(
        entries, bucket_stats.filter("groups > 1"), ["bucket"], uses="size"
    )


def _find_candidate_pairs(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return pairs of ``texts`` from different groups that pass the shingle prefix filter.

    With shingles sorted by ascending frequency, the overlap of two texts is bounded by the number
    of shingles from their first shared one onwards. A shingle's ``reach`` is the maximum length of
    the other text for which that overlap meets the threshold. Shingles whose reach is too small
    for any match are dropped before the join. One side of the join excludes each shingle's largest
    group, so a large group is never joined with itself.
    """

    @arrow_udf("array<bigint>")
    def extract_shingles(column: pa.Array) -> pa.Array:
        return method.labelled_shingles(column)

    texts, totals = checkpoint_with_aggregates(
        texts.withColumn("shingles", extract_shingles("text")).drop("text"),
        count("*").alias("rows"),
        store=written_table,
    )
    if not totals["rows"]:
        return texts.selectExpr("node AS a", "node AS b")
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    prefixes = written_table(
        _drop_singleton_buckets(
            texts.select("node", explode("shingles").alias("bucket"))
        )
        .withColumn("rest", max_overlap)
        .join(texts.drop("shingles"), "node")
        .withColumn(
            "reach", expr(f"rest * (1 + 1 / {method.threshold}D) - length + 1e-6")
        )
        .filter(f"reach >= greatest(shortest, {method.threshold}D * length)")
    )
    entries = _filter_multi_group_buckets(prefixes).withColumn(
        "lanes", ceil(col("size") / _LANE_TEXTS)
    )
    salted_entries = entries.withColumn("lane", expr("pmod(xxhash64(node), lanes)"))
    replicated_entries = entries.filter("group <> largest").selectExpr(
        "bucket",
        "explode(sequence(0, lanes - 1)) AS lane",
        "struct(node, group, length, reach) AS seeker",
    )
    return (
        salted_entries.join(replicated_entries, ["bucket", "lane"])
        .filter("group = largest OR group < seeker.group")
        .filter("length <= seeker.reach AND seeker.length <= reach")
        .selectExpr("node AS a", "seeker.node AS b")
    )


def _verified(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the distinct node ``pairs`` (``a``, ``b``) that meet the similarity threshold."""

    @arrow_udf("boolean")
    def are_near_duplicates(left: pa.Array, right: pa.Array) -> pa.Array:
        is_match = map(method.are_near, method.shingles(left), method.shingles(right))
        return pa.array(is_match, pa.bool_())

    pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    pairs, num_pairs, _ = measure(pairs, written_table)
    if not num_pairs:
        return pairs
    text_pairs = pairs
    for join_key in "ab":
        node_texts = texts.selectExpr(f"node AS {join_key}", f"text AS {join_key}_text")
        hot_keys = find_hot_keys(pairs, [join_key])
        text_pairs = salted_join(
            text_pairs,
            node_texts,
            [join_key],
            hot_keys,
            nulls_match=False,
            spread_by="xxhash64(a, b)",
        )
    return text_pairs.filter(are_near_duplicates("a_text", "b_text")).select("a", "b")
