"""Connected components by randomized contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each step merges every node into its neighbour with the lowest hash. This removes a
constant fraction of the nodes regardless of graph shape, so a chain of n nodes takes O(log n)
steps, and the edge count never increases. The first steps use the smallest node ID instead,
which immediately resolves the common case: star graphs centred on each group's smallest node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from motorlake.operators.checkpoints import SizedCheckpoint, measure, written_table
from motorlake.operators.joins import lookup_join

_UNHASHED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node`` to ``component`` mapping for the undirected edges (``a``, ``b``).

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    steps: list[SizedCheckpoint] = []
    graph = _normalize_edges(edges)
    while graph.rows:
        steps.append(_choose_leaders(graph.table, seed=len(steps)))
        contracted = _relabel(graph.table, "a", steps[-1], uses="_degree")
        graph = _normalize_edges(_relabel(contracted, "b", steps[-1], uses="_degree"))
    if not steps:
        return graph.table.toDF("node", "component")
    resolved = steps.pop()
    while steps:
        resolved = measure(_relabel(steps.pop().table, "component", resolved))
    return resolved.table.drop("degree")


def build_star_edges(
    pairs: DataFrame, node_col: str, link_keys: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with the same ``link_keys`` values.

    Each node links to the smallest node in its group, so n nodes produce n edges, not all pairs.
    """
    hubs = pairs.groupBy(*link_keys).agg(
        F.min(node_col).alias("b"), count("*").alias("_nodes")
    )
    return lookup_join(pairs, hubs.filter("_nodes > 1"), link_keys).selectExpr(
        f"{node_col} AS a", "b"
    )


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a table with one row per node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    joined = nodes.join(components, node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> SizedCheckpoint:
    ordered = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return measure(ordered.distinct(), written_table)


def _choose_leaders(edges: DataFrame, seed: int) -> SizedCheckpoint:
    priorities = {
        endpoint: "0" if seed < _UNHASHED_STEPS else f"xxhash64('{seed}', {endpoint})"
        for endpoint in "ab"
    }
    endpoint_structs = (
        f"struct({priority} AS lot, {endpoint} AS id)"
        for endpoint, priority in priorities.items()
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoint_structs)}) AS offer"
    )
    leader = expr("min(offer).id AS component")
    degree = expr("count(*) AS degree")
    return measure(candidates.groupBy("node").agg(leader, degree))


def _relabel(
    df: DataFrame, column: str, leaders: SizedCheckpoint, uses: str | None = None
) -> DataFrame:
    leader_lookup = leaders.table.toDF(column, "_leader", "_degree")
    joined = lookup_join(df, leader_lookup, [column], "left", leaders.size_bytes, uses)
    return joined.withColumn(column, coalesce("_leader", column)).drop(
        "_leader", "_degree"
    )
