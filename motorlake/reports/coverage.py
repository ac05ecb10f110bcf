"""Catalogue coverage of vehicles and codes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    month,
    struct,
    year,
)

from motorlake.functions.periods import explode_time_buckets, period_start
from motorlake.reports.overview import share_of_vehicles
from motorlake.star.model import Star
from motorlake.star.presence import MONTH_BIT, count_present, build_presence_bitmaps

_BUCKET_KEYS = ("grain", "bucket_start")


def period_over_period_growth(star: Star) -> DataFrame:
    """Compare vehicle and code counts for each year, quarter and month with the previous period.

    The previous period is the bucket's months shifted back, so January to September is compared
    with the prior January to September, even if that falls before the selected dates.
    """
    shifted_date = add_months(period_start(), -col("bucket_months") * col("steps_back"))
    period_months = (
        explode_time_buckets(star.dates)
        .withColumn("steps_back", expr("explode(array(0, 1))"))
        .withColumns(
            {
                "ano_referencia": year(shifted_date),
                "mes_referencia": month(shifted_date),
            }
        )
    )
    counts = count_present(
        build_presence_bitmaps(star, star.calendar),
        period_months,
        [*_BUCKET_KEYS, "steps_back"],
        vehicles="vehicle_key",
        codes="codigo",
    )
    return (
        counts.groupBy(*_BUCKET_KEYS)
        .agg(
            expr("max(vehicles) FILTER (WHERE steps_back = 0) AS vehicles"),
            expr("max(codes) FILTER (WHERE steps_back = 0) AS codes"),
            expr("max(vehicles) FILTER (WHERE steps_back = 1) AS previous_vehicles"),
            expr("max(codes) FILTER (WHERE steps_back = 1) AS previous_codes"),
        )
        .filter("vehicles > 0")
        .selectExpr(
            "*",
            "vehicles - coalesce(previous_vehicles, 0) AS vehicles_change",
            "(vehicles - previous_vehicles) / previous_vehicles AS vehicles_growth",
            "(codes - previous_codes) / previous_codes AS codes_growth",
        )
    )


def type_composition(star: Star) -> DataFrame:
    """Return each vehicle type's share of vehicles per year, quarter and month."""
    buckets = explode_time_buckets(star.dates)
    group_cols = ["tipo_veiculo"]
    type_counts = count_present(
        build_presence_bitmaps(star),
        buckets,
        _BUCKET_KEYS,
        group_cols,
        vehicles="vehicle_key",
    )
    return type_counts.select("*", share_of_vehicles(*_BUCKET_KEYS))


def entries_and_exits(star: Star) -> DataFrame:
    """Count listed, new, returning and delisted vehicles per month."""
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("ano_referencia")
    bitmap_counts = (
        build_presence_bitmaps(star)
        .withColumn(
            "before", lag(struct("ano_referencia", "listed")).over(vehicle_window)
        )
        .selectExpr(
            "ano_referencia",
            "before IS NULL AS first_year",
            # Store the previous December in bit 0, which is otherwise unused.
            "listed | if(before.ano_referencia = ano_referencia - 1, before.listed >> 12, 0)"
            " AS listed",
        )
        .groupBy("ano_referencia", "first_year", "listed")
        .count()
    )
    is_listed = "getbit(listed, mes_referencia) = 1"
    conditions = {
        "vehicles": is_listed,
        "entered": f"{is_listed} AND first_year AND listed % {MONTH_BIT} = 0",
        "stayed": f"{is_listed} AND getbit(listed, mes_referencia - 1) = 1",
    }
    previous_month_window = Window.orderBy("month_number").rangeBetween(-1, -1)
    monthly_counts = (
        bitmap_counts.join(broadcast(star.dates), "ano_referencia")
        .groupBy("date_key")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        star.dates.join(broadcast(monthly_counts), "date_key", "left")
        .fillna(0, list(conditions))
        .withColumn("month_number", expr("ano_referencia * 12 + mes_referencia"))
        .withColumn(
            "previous", coalesce(F.sum("vehicles").over(previous_month_window), lit(0))
        )
        .selectExpr(
            "date_key",
            "vehicles",
            "entered",
            "vehicles - entered - stayed AS returned",
            "previous - stayed AS exited",
            "vehicles - previous AS net_change",
        )
    )
