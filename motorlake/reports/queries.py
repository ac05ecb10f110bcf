"""Report queries over a data directory's star schema, with the latest month selected by default."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from motorlake.reports import (
    brands,
    breakdown,
    coverage,
    evolution,
    export,
    overview,
    sketches,
)
from motorlake.reports.measures import MEASURES, evaluate_measures
from motorlake.session import new_work_path
from motorlake.sources.inflation import monthly_rates, parse_responses
from motorlake.sources.tables import read_inflation_responses
from motorlake.star.model import read_star


def market_overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle, code and brand counts and the median price by month and vehicle type."""
    return overview.headline_cards(read_star(spark, data_dir))


def vehicle_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle type's share and median price in the selected month."""
    return overview.type_mix(read_star(spark, data_dir))


def fuel_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's share within each vehicle type in the selected month."""
    return overview.fuel_mix(read_star(spark, data_dir))


def price_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle counts and shares by price band in the selected month."""
    return overview.band_shares(read_star(spark, data_dir))


def median_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle count and median price per model year in the selected month."""
    return overview.model_year_medians(read_star(spark, data_dir))


def top_brands_by_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by vehicle count in the selected month, including ties."""
    return brands.top_brands(read_star(spark, data_dir))


def top_brand_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price ranges for the top 15 brands by vehicle count, including ties."""
    return brands.price_ranges_for_top_brands(read_star(spark, data_dir))


def brand_model_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage counts and price quartiles by brand and model in the selected month."""
    return brands.summarize_models(read_star(spark, data_dir))


def brand_model_fuel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down table by brand, model and fuel, with subtotals."""
    return brands.build_drilldown_table(read_star(spark, data_dir))


def sliced_brand_positioning(
    spark: SparkSession,
    data_dir: str,
    month: int = 202406,
    vehicle_type: str = "carro",
    fuels: Sequence[str] = ("Gasolina", "Flex"),
) -> DataFrame:
    """Return each brand's coverage, rank and quartiles for the given month, type and fuels."""
    star = read_star(spark, data_dir).sliced(
        month, month, tipo_veiculo=vehicle_type, nome_combustivel=fuels
    )
    return brands.summarize_brands(star)


def price_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median prices by type, brand and model, pivoted on fuel, with subtotals."""
    return breakdown.heat_map(read_star(spark, data_dir))


def price_decomposition(
    spark: SparkSession, data_dir: str, path: Sequence[str] = breakdown.TREE_PATH
) -> DataFrame:
    """Return the selected month's median price at each node of the ``path`` hierarchy."""
    return breakdown.decomposition_tree(read_star(spark, data_dir), path)


def highest_price_drill_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle type's drill-down path, taking the highest median price at each step."""
    return breakdown.highest_price_paths(read_star(spark, data_dir))


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth in vehicle and code counts against the previous year, quarter and month."""
    return coverage.period_over_period_growth(read_star(spark, data_dir))


def type_composition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle type's share by year, quarter and month."""
    return coverage.type_composition(read_star(spark, data_dir))


def catalogue_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that entered, returned to and left the catalogue each month."""
    return coverage.entries_and_exits(read_star(spark, data_dir))


def median_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price by year, quarter and month."""
    return evolution.median_trend(read_star(spark, data_dir))


def period_end_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market snapshot at the end of each year, quarter and month."""
    return evolution.period_end_snapshots(read_star(spark, data_dir))


def accumulated_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compounded inflation by year, quarter and month, and over the full date range."""
    return evolution.compound_inflation(
        read_star(spark, data_dir).dates, _rates(spark, data_dir)
    )


def real_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's monthly median price, inflation-adjusted to the latest month."""
    return evolution.inflation_adjusted_medians(
        read_star(spark, data_dir), _rates(spark, data_dir)
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chained price index per type, matching vehicles across consecutive months."""
    return evolution.matched_index(read_star(spark, data_dir))


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that changed by a factor of 1.5 or more month over month."""
    return evolution.find_price_jumps(read_star(spark, data_dir))


def sliced_market_evolution(
    spark: SparkSession,
    data_dir: str,
    first_month: int = 201902,
    last_month: int = 202608,
    vehicle_type: str = "carro",
    brand: str = "Zarvelo",
    time_axis: str = "ano_trimestre",
) -> DataFrame:
    """Return coverage, coverage growth and the median price over time for one type and brand."""
    star = read_star(spark, data_dir).sliced(
        first_month, last_month, tipo_veiculo=vehicle_type, nome_marca=brand
    )
    base_measures = ["vehicles", "codes", "median_price_brl"]
    growth_measures = ["vehicles_change", "vehicles_growth", "codes_growth"]
    return evaluate_measures(
        star, [*base_measures, *growth_measures], by=[time_axis]
    ).filter("vehicles > 0")


def measures_on_demand(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("ano_referencia", "tipo_veiculo"),
    **slicers: Any,
) -> DataFrame:
    """Evaluate measures for any grouping and slicers; defaults to all 23 by year and type."""
    star = read_star(spark, data_dir).sliced(**slicers)
    return evaluate_measures(star, measures, by, _rates(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles by type and year, with subtotals."""
    return sketches.estimate_quartiles(read_star(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct vehicles and codes per period."""
    output_dir = new_work_path(spark, "sketches")
    return sketches.estimate_coverage(
        sketches.write_coverage_sketches(read_star(spark, data_dir), output_dir)
    )


def report_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting model and return its facts with their display columns."""
    output_dir = new_work_path(spark, "reporting")
    inflation = parse_responses(read_inflation_responses(spark, data_dir))
    export.refresh_report_model(read_star(spark, data_dir), inflation, output_dir)
    return export.read_report_facts(spark, output_dir)


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rates(parse_responses(read_inflation_responses(spark, data_dir)))
