"""Monitors that flag data that passes the quality rules but deviates from historical patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, when

from motorlake.functions.periods import period_key
from motorlake.operators.grouping import merge_aggregates
from motorlake.operators.joins import with_group_aggregates
from motorlake.schema import VEHICLE_TYPES


def monitor_vehicle_types(bronze: DataFrame) -> DataFrame:
    """Count rows, codes and codes with multiple types per vehicle type, flagging unknown types."""
    code_type_counts = bronze.groupBy("codigo", "tipo_veiculo").agg(
        count("*").alias("rows")
    )
    is_known_type = coalesce(col("tipo_veiculo").isin(*VEHICLE_TYPES), lit(False))
    return (
        with_group_aggregates(
            code_type_counts, ["codigo"], count("tipo_veiculo").alias("types")
        )
        .groupBy("tipo_veiculo")
        .agg(
            F.sum("rows").alias("rows"),
            is_known_type.alias("known"),
            count("codigo").alias("codes"),
            expr("count(codigo) FILTER (WHERE types > 1) AS unstable_codes"),
        )
    )


def detect_volume_anomalies(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Flag months after the history watermark whose volume change is outside the historical range.

    The unpartitioned windows are safe because they process only one row per month.
    """
    month_window = Window.orderBy("date_key")
    global_window = Window.partitionBy()
    volumes = [
        _rows_per_month(history, "history_rows"),
        _rows_per_month(landed, "landed_rows"),
    ]
    in_history = col("history_rows").isNotNull()
    baseline_change = when(in_history, col("change_pct"))
    return (
        merge_aggregates(volumes, ["date_key"])
        .withColumn(
            "watermark", F.max(when(in_history, col("date_key"))).over(global_window)
        )
        .filter("history_rows IS NOT NULL OR watermark IS NULL OR date_key > watermark")
        .withColumn("rows", coalesce("history_rows", "landed_rows"))
        .withColumn("previous_rows", lag("rows").over(month_window))
        .withColumn("change_pct", expr("100 * (rows / previous_rows - 1)"))
        .withColumns(
            {
                "baseline_min_pct": F.min(baseline_change).over(global_window),
                "baseline_max_pct": F.max(baseline_change).over(global_window),
            }
        )
        .filter(~in_history)
        .selectExpr(
            "date_key",
            "rows",
            "previous_rows",
            "change_pct",
            "baseline_min_pct",
            "baseline_max_pct",
            "change_pct NOT BETWEEN baseline_min_pct AND baseline_max_pct AS anomalous",
        )
    )


def _rows_per_month(bronze: DataFrame, count_column: str) -> DataFrame:
    counts = bronze.groupBy(period_key().alias("date_key")).agg(
        count("*").alias(count_column)
    )
    return counts.filter("date_key IS NOT NULL")
