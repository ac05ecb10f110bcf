"""Exact quantiles and distinct counts for groups of any size, in a single pass over the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

_BUCKET_WIDTH = 2**20


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    distinct_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute per-group quantiles of an integer column, interpolated at position (n - 1) * p.

    ``probabilities`` maps each output column to its p. ``distinct_columns`` maps each output column
    to the column whose distinct values it counts. Rows with a null value are ignored, and
    ``value_count`` counts the remaining rows.

    Spark's ``percentile`` would hold all values of a group in one task. Instead, rows are reduced
    to a count per value, and that shuffle is read twice: once for a histogram that locates the
    buckets containing the target ranks, and once to sort them. A bucket has at most 2^20 values.
    """
    distinct_columns = distinct_columns or {}
    positions = {name: f"((_total - 1) * {p}D)" for name, p in probabilities.items()}
    df = df.filter(col(value_col).isNotNull())
    counts = _value_counts(df, keys, {"_value": value_col, **distinct_columns})
    target_buckets = _find_quantile_buckets(
        counts, keys, list(positions.values()), list(distinct_columns)
    )
    # A struct key makes the join null-safe and lets the window reuse the join's partitioning.
    bucket_keys = ["_bucket", "_group"]
    group_expr = f"struct({', '.join(keys) or 0}) AS _group"
    running_count = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY _value)"
    )
    ranked = (
        counts.filter("_rows > 0")
        .selectExpr("_bucket", group_expr, "_value", "_rows")
        .join(
            target_buckets.selectExpr("*", group_expr).hint("shuffle_hash"), bucket_keys
        )
        .selectExpr("*", f"_before + {running_count} AS _through")
    )
    return ranked.groupBy(*(expr(f"_group.{key} AS {key}") for key in keys)).agg(
        expr("coalesce(max(_total), 0) AS value_count"),
        *(
            expr(f"{_interpolation_sql(position)} AS {name}")
            for name, position in positions.items()
        ),
        *(expr(f"coalesce(max({name}), 0) AS {name}") for name in distinct_columns),
    )


def _value_counts(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per group and distinct value of each column, with the other columns null."""
    stack_args = (
        columns[active] if name == active else "NULL"
        for active in columns
        for name in columns
    )
    stacked = expr(f"stack({len(columns)}, {', '.join(stack_args)})").alias(*columns)
    return (
        df.select(*keys, stacked)
        .groupBy(*keys, *columns)
        .agg(expr("count(_value) AS _rows"))
        .selectExpr("*", f"coalesce(floor(_value / {_BUCKET_WIDTH}), 0) AS _bucket")
    )


def _find_quantile_buckets(
    counts: DataFrame,
    keys: Sequence[str],
    positions: list[str],
    distinct_columns: list[str],
) -> DataFrame:
    """Return the buckets containing a target rank, with preceding row counts and group totals."""
    window_prefix = f"OVER (PARTITION BY {', '.join(keys) or 0} ORDER BY _bucket ROWS BETWEEN UNBOUNDED"
    running_window = f"{window_prefix} PRECEDING AND CURRENT ROW)"
    group_window = f"{window_prefix} PRECEDING AND UNBOUNDED FOLLOWING)"
    rank_conditions = (
        f"(_before <= ceil({pos}) AND _before + _rows > floor({pos}))"
        for pos in positions
    )
    return (
        counts.groupBy(*keys, "_bucket")
        .agg(
            expr("sum(_rows) AS _rows"),
            *(expr(f"count({name}) AS {name}") for name in distinct_columns),
        )
        .selectExpr(
            *keys,
            "_bucket",
            "_rows",
            f"sum(_rows) {running_window} - _rows AS _before",
            f"sum(_rows) {group_window} AS _total",
            *(f"sum({name}) {group_window} AS {name}" for name in distinct_columns),
        )
        .filter(" OR ".join(rank_conditions))
        .drop("_rows")
    )


def _interpolation_sql(position: str) -> str:
    lower = f"double(min(_value) FILTER (WHERE _through > floor({position})))"
    upper = f"double(min(_value) FILTER (WHERE _through > ceil({position})))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
