"""Analytical views over the star schema, exposed through the catalog."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from motorlake.functions.periods import month_labels, period_start
from motorlake.operators.grouping import merge_aggregates, union_by_name
from motorlake.operators.joins import with_group_aggregates
from motorlake.operators.numbering import top_n_rows, with_input_order_row_number
from motorlake.schema import PERIOD, VEHICLE_COLUMNS
from motorlake.session import run_concurrently
from motorlake.star.facts import (
    DISTINCT_CODES,
    MAXIMUM,
    MINIMUM,
    MEDIAN,
    ROW_COUNT,
    DISTINCT_VEHICLES,
)
from motorlake.star.model import Star
from motorlake.star.presence import count_present, build_presence_bitmaps

_MARKET_STATISTICS = {
    "rows": ROW_COUNT,
    "distinct_vehicles": DISTINCT_VEHICLES,
    "distinct_codes": DISTINCT_CODES,
    "median_price_brl": MEDIAN,
}


def enriched_prices(star: Star) -> DataFrame:
    """Join the price facts to the date and vehicle dimensions."""
    labels = month_labels()
    months = star.dates.withColumns({"data_referencia": period_start(), **labels})
    # Unlike the default salt, this one allows predicate pushdown to the scan.
    return star.facts(
        months, spread_by="xxhash64(date_key, valor_centavos)"
    ).rows.select(
        "date_key",
        "vehicle_key",
        "data_referencia",
        *PERIOD,
        *labels,
        *VEHICLE_COLUMNS[1:],
        "valor_centavos",
    )


def market_by_month(star: Star) -> DataFrame:
    """Return volume, coverage and median price for each month that has facts."""
    group_keys = ["date_key"]
    price_stats = star.facts().summarize(
        group_keys, rows=ROW_COUNT, median_price_brl=MEDIAN
    )
    coverage = count_present(
        build_presence_bitmaps(star),
        star.dates,
        group_keys,
        distinct_vehicles="vehicle_key",
        distinct_codes="codigo",
    )
    return (
        merge_aggregates([price_stats, coverage], group_keys)
        .join(broadcast(star.dates), "date_key")
        .select(
            "date_key",
            period_start().alias("data_referencia"),
            *PERIOD,
            *_MARKET_STATISTICS,
        )
    )


def latest_brands(star: Star) -> DataFrame:
    """Return coverage and price range by brand for the latest month that has prices."""
    return star.latest_facts().summarize(
        ["nome_marca"],
        **_MARKET_STATISTICS,
        min_price_brl=MINIMUM,
        max_price_brl=MAXIMUM,
    )


def latest_fuels(star: Star) -> DataFrame:
    """Return row share and median price by fuel type for the latest month that has prices."""
    group_keys = ["nome_combustivel", "sigla_combustivel"]
    fuel_stats = star.latest_facts().summarize(
        group_keys,
        rows=ROW_COUNT,
        distinct_vehicles=DISTINCT_VEHICLES,
        median_price_brl=MEDIAN,
    )
    return fuel_stats.select(
        *group_keys, "rows", "distinct_vehicles", _percent_of_rows(), "median_price_brl"
    )


def market_by_type(star: Star) -> DataFrame:
    """Return row share, coverage and median price by vehicle type across all prices."""
    type_stats = star.undated_facts().summarize(["tipo_veiculo"], **_MARKET_STATISTICS)
    return type_stats.select(
        "tipo_veiculo",
        "rows",
        "distinct_vehicles",
        _percent_of_rows(),
        "distinct_codes",
        "median_price_brl",
    )


def get_top_brands_by_price(star: Star, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` brands by median price for the latest month that has prices."""
    brand_stats = star.latest_facts().summarize(["nome_marca"], **_MARKET_STATISTICS)
    top_brands = top_n_rows(
        brand_stats, [desc("median_price_brl"), "nome_marca"], limit, "place"
    )
    return top_brands.select("nome_marca", "place", *_MARKET_STATISTICS)


TABLE_VIEWS = {
    "dim_date": lambda star: star.dates.withColumns(month_labels()),
    "dim_vehicle": lambda star: star.vehicles,
    "fct_prices": lambda star: star.prices,
}
ANALYTICAL_VIEWS = {
    "vw_prices_enriched": enriched_prices,
    "vw_monthly_market_summary": market_by_month,
    "vw_latest_brand_summary": latest_brands,
    "vw_latest_fuel_mix": latest_fuels,
    "vw_vehicle_type_summary": market_by_type,
}
VIEWS = TABLE_VIEWS | ANALYTICAL_VIEWS


class ViewOrder(NamedTuple):
    """Default sort order of a summary view: by ``column``, with ties broken by the row ``label``."""

    label: str
    column: str
    ascending: bool = False


VIEW_ORDERS = {
    "vw_monthly_market_summary": ViewOrder("date_key", "date_key", ascending=True),
    "vw_latest_brand_summary": ViewOrder("nome_marca", "median_price_brl"),
    "vw_latest_fuel_mix": ViewOrder("nome_combustivel", "rows"),
    "vw_vehicle_type_summary": ViewOrder("tipo_veiculo", "rows"),
}


def register_views(star: Star, view_names: Iterable[str] = tuple(VIEWS)) -> None:
    """Create or replace temporary views over the star schema.

    A summary view keeps its default sort order when read in full or with a limit. Spark drops
    that sort from queries that join or aggregate the view.
    """

    def register(name: str) -> None:
        view = VIEWS[name](star)
        if order := VIEW_ORDERS.get(name):
            view = view.orderBy(
                [order.column, order.label], ascending=[order.ascending, True]
            )
        view.createOrReplaceTempView(name)

    run_concurrently(
        star.prices.sparkSession, *(partial(register, name) for name in view_names)
    )


def rank_view_rows(spark: SparkSession) -> DataFrame:
    """Rank each registered summary view's rows by output order, giving ties the minimum rank."""

    def read_with_position(name: str, order: ViewOrder) -> DataFrame:
        view = with_input_order_row_number(spark.table(name), "position")
        return view.selectExpr(
            f"'{name.removeprefix('vw_')}' AS view_name",
            f"string({order.label}) AS label",
            *(column for column in view.columns if column == "sigla_combustivel"),
            f"double({order.column}) AS sort_value",
            "position",
        )

    views = run_concurrently(
        spark, *(partial(read_with_position, *item) for item in VIEW_ORDERS.items())
    )
    rank = expr("int(min(position)) AS place")
    return with_group_aggregates(
        union_by_name(views), ["view_name", "sort_value"], rank
    ).select("view_name", "label", "sigla_combustivel", "sort_value", "place")


def _percent_of_rows() -> Column:
    """Return each group's percentage of the total row count.

    The unpartitioned window is safe because the summary has one row per fuel or vehicle type.
    """
    return F.round(
        100 * col("rows") / F.sum("rows").over(Window.partitionBy()), 2
    ).alias("pct")
