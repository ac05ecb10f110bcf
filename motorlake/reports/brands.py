"""Brands page: vehicle counts and prices by brand and model for the selected month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motorlake.operators.grouping import expand_hierarchy_levels, merge_aggregates
from motorlake.operators.numbering import rank_by_count
from motorlake.star.facts import (
    DISTINCT_CODES,
    PRICE_RANGE,
    QUARTILES,
    DISTINCT_VEHICLES,
    Statistic,
)
from motorlake.star.model import Star


def rank_brands(star: Star, **statistics: Statistic) -> DataFrame:
    """Rank brands by distinct vehicle count and compute any additional ``statistics``."""
    brands = star.closing_facts().summarize(
        ["nome_marca"], vehicles=DISTINCT_VEHICLES, **statistics
    )
    return rank_by_count(brands, "vehicles", "brand_rank")


def top_brands(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` brands by vehicle count, including ties at the cutoff."""
    top_ranked = rank_brands(star).filter(col("brand_rank") <= count)
    return top_ranked.select("nome_marca", "vehicles", "brand_rank")


def price_ranges_for_top_brands(star: Star, count: int = 15) -> DataFrame:
    """Return the min, max, quartile and median prices of the top brands by vehicle count."""
    top_ranked = rank_brands(star, **PRICE_RANGE).filter(col("brand_rank") <= count)
    return top_ranked.select("nome_marca", "brand_rank", "vehicles", *PRICE_RANGE)


def summarize_brands(star: Star) -> DataFrame:
    """Return vehicle and code counts, rank and price quartiles for each brand."""
    brands = rank_brands(star, codes=DISTINCT_CODES, **QUARTILES)
    return brands.select("nome_marca", "vehicles", "codes", "brand_rank", *QUARTILES)


def summarize_models(star: Star) -> DataFrame:
    """Return distinct counts and price quartiles per brand (level 1) and model (level 2)."""
    hierarchy = ["nome_marca", "nome_modelo"]
    facts = star.closing_facts().with_subtotals(hierarchy, top=1)
    return facts.summarize(
        [*hierarchy, "level"],
        vehicles=DISTINCT_VEHICLES,
        codes=DISTINCT_CODES,
        **QUARTILES
    )


def build_drilldown_table(star: Star) -> DataFrame:
    """Aggregate counts, model years and prices by brand, model and fuel, with all subtotals.

    The model year range covers all vehicles in a group, even those with no price in the month.
    """
    hierarchy = ["nome_marca", "nome_modelo", "nome_combustivel"]
    group_cols = [*hierarchy, "level"]
    facts = star.closing_facts().with_subtotals(hierarchy)
    price_stats = facts.summarize(
        group_cols, vehicles=DISTINCT_VEHICLES, codes=DISTINCT_CODES, **PRICE_RANGE
    )
    year_ranges = (
        expand_hierarchy_levels(
            star.vehicles.filter("ano_modelo IS NOT NULL"), hierarchy
        )
        .groupBy(*group_cols)
        .agg(
            F.min("ano_modelo").alias("first_model_year"),
            F.max("ano_modelo").alias("last_model_year"),
        )
    )
    return merge_aggregates([price_stats, year_ranges], group_cols).select(
        *group_cols,
        "vehicles",
        "codes",
        "first_model_year",
        "last_model_year",
        *PRICE_RANGE
    )
