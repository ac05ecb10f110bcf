"""Overview page: market size and composition for the selected month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from motorlake.functions.money import price_band
from motorlake.operators.grouping import expand_hierarchy_levels, merge_aggregates
from motorlake.star.facts import MEDIAN, DISTINCT_VEHICLES
from motorlake.star.model import Star
from motorlake.star.presence import (
    DISTINCT_COUNT_COLUMNS,
    count_present,
    build_presence_bitmaps,
)


def headline_cards(star: Star) -> DataFrame:
    """Return the four headline KPIs per month and type; a null type represents all types."""
    month_keys = ["date_key"]
    group_cols = ["tipo_veiculo"]
    distinct_counts = count_present(
        expand_hierarchy_levels(build_presence_bitmaps(star), group_cols),
        star.dates,
        month_keys,
        group_cols,
        **DISTINCT_COUNT_COLUMNS
    )
    medians = (
        star.facts()
        .with_subtotals(group_cols)
        .summarize(month_keys + group_cols, median_price_brl=MEDIAN)
    )
    return merge_aggregates([distinct_counts, medians], month_keys + group_cols)


def type_mix(star: Star) -> DataFrame:
    """Return each vehicle type's share of the month's vehicles and its median price."""
    type_stats = star.closing_facts().summarize(
        ["tipo_veiculo"], vehicles=DISTINCT_VEHICLES, median_price_brl=MEDIAN
    )
    return type_stats.select(
        "tipo_veiculo", "vehicles", share_of_vehicles(), "median_price_brl"
    )


def fuel_mix(star: Star) -> DataFrame:
    """Return each fuel's share of the month's vehicles within each vehicle type."""
    fuel_counts = star.closing_facts().summarize(
        ["tipo_veiculo", "nome_combustivel"], vehicles=DISTINCT_VEHICLES
    )
    return fuel_counts.select("*", share_of_vehicles("tipo_veiculo"))


def band_shares(star: Star) -> DataFrame:
    """Return the share of the month's vehicles in each price band.

    A vehicle with prices in two bands counts in both but only once in the total, so the total is
    a distinct count over the facts rather than a sum of the band counts.
    """
    band_cols = price_band()
    facts = star.closing_facts().rows.withColumns(band_cols)
    total_vehicles = F.max("vehicles").over(Window.partitionBy())
    return (
        facts.groupingSets([list(band_cols), []], *band_cols)
        .agg(count_distinct("vehicle_key").alias("vehicles"))
        .withColumn("share", col("vehicles") / total_vehicles)
        .filter("faixa_preco_ordem IS NOT NULL")
    )


def model_year_medians(star: Star) -> DataFrame:
    """Return the vehicle count and median price per model year; new vehicles have a null year."""
    return star.closing_facts().summarize(
        ["ano_modelo"], vehicles=DISTINCT_VEHICLES, median_price_brl=MEDIAN
    )


def share_of_vehicles(*partition_cols: str) -> Column:
    """Return ``vehicles`` as a share of the partition total, given one row per type or fuel."""
    return (
        col("vehicles") / F.sum("vehicles").over(Window.partitionBy(*partition_cols))
    ).alias("share")
