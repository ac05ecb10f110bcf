"""Integrity checks, summaries and previews of a stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from motorlake.functions.periods import period_start
from motorlake.operators.grouping import union_by_name
from motorlake.operators.numbering import top_n_rows
from motorlake.schema import PERIOD, VEHICLE_COLUMNS
from motorlake.star.model import Star

KEY_VIOLATION_COLUMNS = (
    "orphan_date_keys",
    "orphan_vehicle_keys",
    "duplicate_fact_keys",
    "duplicate_date_keys",
    "duplicate_vehicle_keys",
)


def audit_keys(star: Star) -> DataFrame:
    """Return a single row with counts of table rows, orphan facts and duplicate keys.

    The facts are scanned once and counted per key pair. Those counts are matched to the dimensions
    by union and aggregation instead of a join, so duplicates cause neither fan-out nor skew.
    """
    fact_key_counts = (
        star.prices.groupBy("date_key", "vehicle_key")
        .agg(F.expr("count(*) AS facts"), F.expr("int(count(*) > 1) AS repeats"))
        .selectExpr(
            "stack(2, 'date', date_key, 'vehicle', vehicle_key) AS (kind, key)", "*"
        )
    )
    dimensions = {"date": star.calendar, "vehicle": star.vehicles}
    dimension_keys = (
        table.selectExpr(
            f"'{dimension}' AS kind", f"{dimension}_key AS key", "1 AS members"
        )
        for dimension, table in dimensions.items()
    )
    metrics = {
        "fact_rows": ("date", "facts"),
        "duplicate_fact_keys": ("date", "repeats"),
    }
    for dimension in dimensions:
        metrics[f"{dimension}_rows"] = (dimension, "members")
        metrics[f"orphan_{dimension}_keys"] = (
            dimension,
            "if(members IS NULL, facts, 0)",
        )
        metrics[f"duplicate_{dimension}_keys"] = (dimension, "int(members > 1)")
    metric_exprs = (
        f"coalesce(sum({expr}) FILTER (WHERE kind = '{dimension}'), 0) AS {name}"
        for name, (dimension, expr) in metrics.items()
    )
    return (
        union_by_name([fact_key_counts, *dimension_keys])
        .groupBy("kind", "key")
        .agg(*(F.sum(name).alias(name) for name in ("facts", "repeats", "members")))
        .selectExpr(*metric_exprs)
        .selectExpr(
            "fact_rows",
            "date_rows",
            "vehicle_rows",
            *KEY_VIOLATION_COLUMNS,
            f"{' + '.join(KEY_VIOLATION_COLUMNS)} = 0 AS referential_integrity_passed",
        )
    )


def summarize_star(star: Star) -> DataFrame:
    """Return a single row with the fact count, the priced vehicle count and the month range."""
    return (
        star.prices_in()
        .groupBy("vehicle_key")
        .agg(
            count("*").alias("facts"),
            F.min(period_start()).alias("first_period"),
            F.max(period_start()).alias("last_period"),
        )
        .join(star.vehicles, "vehicle_key", "left_semi")
        .selectExpr(
            "coalesce(sum(facts), 0) AS fact_rows",
            "count(*) AS distinct_vehicle_keys",
            "min(first_period) AS first_period",
            "max(last_period) AS last_period",
        )
    )


def preview_star(star: Star, num_rows: int = 5) -> DataFrame:
    """Preview the latest months, the first vehicles and the latest prices, as stored."""
    date_desc = desc("date_key")
    tables = {
        "star_dates": (star.dates, [date_desc]),
        "star_vehicles": (star.vehicles, ["vehicle_key"]),
        "star_prices": (star.prices, [date_desc, "vehicle_key", "valor_centavos"]),
    }
    return union_by_name(
        top_n_rows(table, order, num_rows, "row_order").withColumn(
            "table_name", lit(name)
        )
        for name, (table, order) in tables.items()
    ).select(
        "table_name",
        "row_order",
        "date_key",
        *PERIOD,
        *VEHICLE_COLUMNS,
        "valor_centavos",
    )
