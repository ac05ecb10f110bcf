"""Column-level and monthly volume profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lag

from motorlake.functions.periods import explode_month_range, period_start
from motorlake.functions.text import IS_VALID_CODE
from motorlake.operators.grouping import merge_aggregates, union_by_name
from motorlake.operators.quantiles import exact_quantiles
from motorlake.schema import PERIOD, SOURCE_COLUMNS

_QUANTILES = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}


def summary_stats_exprs(column: str) -> list[str]:
    """Return SQL expressions for a column's count, mean, stddev, min, quartiles and max.

    ``percentile`` keeps one counter per distinct value, so use this only for low-cardinality
    columns, such as row counts per month or label counts per code.
    """
    quantiles = (
        f"percentile({column}, array({', '.join(map(str, _QUANTILES.values()))}))"
    )
    moments = [
        f"count({column}) AS n",
        f"avg({column}) AS mean",
        f"stddev_samp({column}) AS std",
    ]
    return moments + [
        f"{quantiles}[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]


def count_nulls(bronze: DataFrame) -> DataFrame:
    """Return the null count and percentage for each source column."""
    counts = ", ".join(
        f"('{name}', count(*) - count({name}))" for name in SOURCE_COLUMNS
    )
    return (
        bronze.selectExpr("count(*) AS rows", f"array({counts}) AS counts")
        .selectExpr("rows", "inline(counts) AS (column_name, null_count)")
        .selectExpr(
            "column_name",
            "null_count",
            "try_divide(100 * null_count, rows) AS null_pct",
        )
    )


def crosstab_zero_km_by_missing_year(bronze: DataFrame) -> DataFrame:
    """Cross-tabulate ``zero_km`` against missing model year, including empty cells and totals."""
    zero_km_filters = {
        "true": "zero_km",
        "false": "NOT zero_km",
        "All": "zero_km IS NOT NULL",
    }
    year_filters = {
        "true": "ano_modelo IS NULL",
        "false": "ano_modelo IS NOT NULL",
        "All": "true",
    }
    cells = ", ".join(
        f"('{zero_km}', '{year_missing}', count_if({zero_km_filters[zero_km]} AND {year_filters[year_missing]}))"
        for zero_km in zero_km_filters
        for year_missing in year_filters
    )
    return bronze.selectExpr(f"array({cells}) AS cells").selectExpr(
        "inline(cells) AS (zero_km, year_missing, rows)"
    )


def profile_codes(bronze: DataFrame) -> DataFrame:
    """Return a single-row summary of malformed codes, validating each distinct code once."""
    checks = {
        "nulls": "codigo IS NULL",
        "invalid_length": "NOT length(codigo) <=> 8",
        "invalid_regex": f"NOT {IS_VALID_CODE}",
        "leading_or_trailing_spaces": r"codigo RLIKE r'\A\p{IsWhite_Space}|\p{IsWhite_Space}\z'",
    }
    counts = (
        f"coalesce(sum(if({expr}, count, 0)), 0) AS {name}"
        for name, expr in checks.items()
    )
    return (
        bronze.groupBy("codigo")
        .count()
        .selectExpr(*counts, "count(codigo) AS distinct_codes")
    )


def volume_by_month(bronze: DataFrame) -> DataFrame:
    """Return monthly row counts and month-over-month change, filling gaps with a zero count."""
    range_start = coalesce(add_months("previous_month", 1), col("month"))
    return (
        _observed_monthly_volume(bronze)
        .withColumn("data_referencia", explode_month_range(range_start, col("month")))
        .withColumn("missing", F.expr("data_referencia <> month"))
        .selectExpr(
            "data_referencia",
            "if(missing, 0, rows) AS rows",
            "missing",
            "if(missing, NULL, mom_pct_change) AS mom_pct_change",
        )
    )


def compute_baselines(bronze: DataFrame) -> DataFrame:
    """Summarize monthly row counts, their percentage change and model year minus reference year."""
    monthly_stats = _observed_monthly_volume(bronze).selectExpr(
        f"struct('monthly_rows' AS metric, {', '.join(summary_stats_exprs('rows'))}) AS volume",
        f"struct('mom_pct_change' AS metric, {', '.join(summary_stats_exprs('mom_pct_change'))}) AS change",
    )
    return union_by_name(
        [
            monthly_stats.selectExpr("inline(array(volume, change))"),
            _model_year_gap_stats(bronze),
        ]
    )


def _model_year_gap_stats(bronze: DataFrame) -> DataFrame:
    gaps = bronze.selectExpr("ano_modelo - ano_referencia AS gap")
    moments = gaps.selectExpr(
        "count(gap) AS n", "avg(gap) AS mean", "stddev_samp(gap) AS std"
    )
    stats = merge_aggregates([moments, exact_quantiles(gaps, [], "gap", _QUANTILES)])
    return stats.selectExpr("'model_year_gap' AS metric", *moments.columns, *_QUANTILES)


def _observed_monthly_volume(bronze: DataFrame) -> DataFrame:
    """Return the row count of each observed month and its change from the previous one.

    The unpartitioned window is safe because it processes only one row per month.
    """
    month_window = Window.orderBy("month")
    previous_count = lag("rows").over(month_window)
    return (
        bronze.groupBy(*PERIOD)
        .agg(count("*").alias("rows"), period_start().alias("month"))
        .filter("month IS NOT NULL")
        .withColumns(
            {
                "previous_month": lag("month").over(month_window),
                "mom_pct_change": 100 * (col("rows") - previous_count) / previous_count,
            }
        )
    )
