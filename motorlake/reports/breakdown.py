"""Segments page: the selected month's median price broken down by vehicle attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from motorlake.operators.checkpoints import checkpoint, measure
from motorlake.operators.grouping import union_by_name
from motorlake.operators.joins import lookup_join
from motorlake.schema import FUELS
from motorlake.star.facts import MEDIAN, DISTINCT_VEHICLES, Facts
from motorlake.star.model import Star

TREE_PATH = (
    "tipo_veiculo",
    "nome_combustivel",
    "nome_marca",
    "nome_modelo",
    "zero_km",
    "ano_modelo",
)


def heat_map(star: Star) -> DataFrame:
    """Return median prices by type, brand and model, pivoted to one column per fuel.

    Subtotals and ``all_fuels`` are computed from the fact rows, not as medians of medians.
    """
    hierarchy = ["tipo_veiculo", "nome_marca", "nome_modelo"]
    group_cols = [*hierarchy, "level"]
    pivot_cols = ["nome_combustivel"]
    facts = (
        star.closing_facts()
        .with_subtotals(hierarchy)
        .with_subtotals(pivot_cols, "column_level")
    )
    medians = facts.summarize([*group_cols, *pivot_cols], price=MEDIAN)
    return medians.groupBy(*group_cols).agg(
        *(
            F.max(when(col("nome_combustivel").eqNullSafe(fuel), col("price"))).alias(
                name
            )
            for name, fuel in {**FUELS, "all_fuels": None}.items()
        )
    )


def decomposition_tree(star: Star, hierarchy: Sequence[str] = TREE_PATH) -> DataFrame:
    """Return the vehicle count and median price at every node of ``hierarchy``."""
    facts = star.closing_facts().with_subtotals(hierarchy, "depth")
    return facts.summarize(
        ["depth", *hierarchy], vehicles=DISTINCT_VEHICLES, median_price_brl=MEDIAN
    )


def highest_price_paths(
    star: Star, attributes: Sequence[str] = TREE_PATH[1:]
) -> DataFrame:
    """For each vehicle type, greedily drill down into the segment with the highest median price.

    Each step compares all values of the unused attributes. Ties are broken by attribute order,
    then by lowest value. All types are processed together, and each step filters the facts further.
    """
    segments_sql = ", ".join(
        f"struct({position} AS place, {name} IS NULL AS blank, string({name}) AS value,"
        f" '{name}' AS attribute)"
        for position, name in enumerate(attributes)
    )
    remaining_facts = star.closing_facts().rows.selectExpr(
        "tipo_veiculo",
        "vehicle_key",
        "valor_centavos",
        f"array({segments_sql}) AS unused",
    )
    step_results = []
    for step in range(1, len(attributes) + 1):
        remaining_facts = checkpoint(remaining_facts)
        candidates = Facts(remaining_facts.withColumn("segment", explode("unused")))
        top_segments = measure(_highest_price_segments(candidates))
        step_results.append(top_segments.table.withColumn("step", lit(step)))
        segment_lookup = top_segments.table.select("tipo_veiculo", "segment")
        remaining_facts = (
            lookup_join(
                remaining_facts,
                segment_lookup,
                ["tipo_veiculo"],
                size_bytes=top_segments.size_bytes,
            )
            .filter("array_contains(unused, segment)")
            .withColumn("unused", expr("array_remove(unused, segment)"))
            .drop("segment")
        )
    return union_by_name(step_results).select(
        "tipo_veiculo",
        "step",
        "segment.attribute",
        "segment.value",
        "vehicles",
        "median_price_brl",
    )


def _highest_price_segments(candidates: Facts) -> DataFrame:
    segment_stats = candidates.summarize(
        ["tipo_veiculo", "segment"], vehicles=DISTINCT_VEHICLES, median_price_brl=MEDIAN
    )
    top_segment_sql = "min_by(struct(segment, vehicles, median_price_brl), struct(-median_price_brl, segment))"
    top_segments = segment_stats.groupBy("tipo_veiculo").agg(
        expr(f"{top_segment_sql} AS best")
    )
    return top_segments.select("tipo_veiculo", "best.*")
