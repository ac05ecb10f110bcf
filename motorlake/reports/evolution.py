"""Evolution page: nominal and inflation-adjusted prices over time.

Unpartitioned windows only process one row per calendar month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    first,
    greatest,
    lag,
    lit,
    product,
    try_divide,
    when,
)

from motorlake.functions.periods import explode_time_buckets
from motorlake.operators.grouping import merge_aggregates, union_by_name
from motorlake.star.facts import MEDIAN, PRICE_RANGE
from motorlake.star.model import Star
from motorlake.star.presence import (
    DISTINCT_COUNT_COLUMNS,
    count_present,
    build_presence_bitmaps,
)

_BUCKET_KEYS = ("grain", "bucket_start")


def median_trend(star: Star) -> DataFrame:
    """Return the median price of all facts per year, quarter and month, plus a log-scaled value."""
    medians = star.facts(explode_time_buckets(star.dates)).summarize(
        _BUCKET_KEYS, median_price_brl=MEDIAN
    )
    return medians.withColumn("median_price_log", expr("log10(median_price_brl + 1)"))


def period_end_snapshots(star: Star) -> DataFrame:
    """Return period-end statistics per year, quarter and month, alongside the latest month's."""
    month_keys = ["date_key"]
    distinct_counts = count_present(
        build_presence_bitmaps(star), star.dates, month_keys, **DISTINCT_COUNT_COLUMNS
    )
    monthly_stats = merge_aggregates(
        [distinct_counts, star.facts().summarize(month_keys, **PRICE_RANGE)], month_keys
    )
    latest_first_window = Window.orderBy(desc("date_key"))
    snapshot_cols = {
        "snapshot_vehicles": first("vehicles").over(latest_first_window),
        "snapshot_median_brl": first("median_brl").over(latest_first_window),
    }
    months = star.dates.join(broadcast(monthly_stats), "date_key", "left").withColumns(
        snapshot_cols
    )
    return (
        explode_time_buckets(months)
        .withColumn(
            "as_of_key", F.max("date_key").over(Window.partitionBy(*_BUCKET_KEYS))
        )
        .filter("date_key = as_of_key")
        .select(
            *_BUCKET_KEYS,
            "as_of_key",
            *DISTINCT_COUNT_COLUMNS,
            *PRICE_RANGE,
            *snapshot_cols
        )
    )


def compound_inflation(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """Return compounded inflation per year, quarter and month, plus a total over all ``dates``."""
    months = with_inflation_rates(dates, rates)
    agg_exprs = (
        count("*").alias("months"),
        count("ipca_mensal_pct").alias("months_with_rate"),
        compounded_rate().alias("accumulated"),
    )
    total = months.agg(*agg_exprs).withColumn("grain", lit("Total"))
    return union_by_name(
        [explode_time_buckets(months).groupBy(*_BUCKET_KEYS).agg(*agg_exprs), total]
    )


def inflation_adjusted_medians(star: Star, rates: DataFrame) -> DataFrame:
    """Return monthly median prices per type, inflation-adjusted to the last selected month."""
    later_months_window = Window.orderBy(desc("date_key")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rate = col("ipca_mensal_pct")
    factors = with_inflation_rates(star.dates, rates).select(
        "date_key",
        coalesce(product(1 + rate).over(later_months_window), lit(1.0)).alias(
            "inflation_factor"
        ),
        count_if(rate.isNull()).over(later_months_window).alias("months_without_rate"),
    )
    return (
        star.facts()
        .summarize(["date_key", "tipo_veiculo"], median_price_brl=MEDIAN)
        .join(broadcast(factors), "date_key")
        .withColumn("real_median_brl", expr("median_price_brl * inflation_factor"))
    )


def monthly_price_changes(star: Star) -> DataFrame:
    """Return each vehicle's lowest monthly price and its ``ratio`` to the previous calendar month.

    Prices are aggregated first, so each vehicle's window partition has one row per month.
    """
    months = star.dates.selectExpr(
        "date_key", "ano_referencia * 12 + mes_referencia AS month"
    )
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("month")
    is_consecutive = lag("month").over(vehicle_window) == col("month") - 1
    return (
        star.prices.groupBy("vehicle_key", "date_key")
        .agg(F.min("valor_centavos").alias("centavos"))
        .join(broadcast(months), "date_key")
        .withColumn(
            "previous_centavos",
            when(is_consecutive, lag("centavos").over(vehicle_window)),
        )
        .withColumn("ratio", try_divide("centavos", "previous_centavos"))
        .drop("month")
        .join(star.vehicles, "vehicle_key")
    )


def matched_index(star: Star) -> DataFrame:
    """Compute a chained price index per type from vehicles priced in two consecutive months.

    Unlike the median, it is unaffected by cheap or expensive vehicles being listed or delisted.
    """
    cumulative_window = Window.partitionBy("tipo_veiculo").orderBy("date_key")
    log_index = coalesce(F.sum("log_link").over(cumulative_window), lit(0.0))
    return (
        monthly_price_changes(star)
        .groupBy("tipo_veiculo", "date_key")
        .agg(
            expr("count(ratio) AS matched"),
            expr("count_if(centavos > previous_centavos) AS risen"),
            expr("count_if(centavos < previous_centavos) AS fallen"),
            expr("avg(ln(ratio)) AS log_link"),
        )
        .withColumns({"link": exp("log_link"), "price_index": 100 * exp(log_index)})
        .drop("log_link")
    )


def find_price_jumps(star: Star, factor: float = 1.5) -> DataFrame:
    """Return vehicle prices that rose or fell by at least ``factor`` month over month.

    These outliers pass every quality rule but are the catalogue's most likely data entry errors.
    """
    change_factor = greatest("ratio", try_divide("previous_centavos", "centavos"))
    return (
        monthly_price_changes(star)
        .filter(change_factor >= factor)
        .select(
            "date_key",
            "vehicle_key",
            "codigo",
            "nome_marca",
            "nome_modelo",
            "previous_centavos",
            "centavos",
            "ratio",
        )
    )


def compounded_rate() -> Column:
    """Return an aggregate expression that compounds monthly rates; null if all rates are null."""
    return product(1 + col("ipca_mensal_pct")) - 1


def with_inflation_rates(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``ipca_mensal_pct`` from ``rates`` (one row per month); null for missing months."""
    return dates.join(broadcast(rates), "date_key", "left")
