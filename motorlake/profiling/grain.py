"""Grain uniqueness profiling. Only rows with a duplicate grain key are compared on all columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.grouping import merge_aggregates
from motorlake.quality.triage import find_duplicate_grain_rows
from motorlake.schema import GRAIN, SOURCE_COLUMNS


def profile_uniqueness(bronze: DataFrame) -> DataFrame:
    """Return a single-row summary that separates exact duplicates from conflicting rows."""
    metrics = {
        "grain_excess_rows": "rows - 1",
        "grain_collision_rows": "if(rows > 1, rows, 0)",
        "duplicate_member_rows": "copied_rows",
        "duplicate_excess_rows": "rows - variants",
        "non_exact_collision_rows": "if(variants > 1, variants, 0)",
    }
    duplicate_stats = (
        find_duplicate_grain_rows(bronze)
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*GRAIN)
        .agg(
            F.expr("sum(copies) AS rows"),
            F.expr("count(*) AS variants"),
            F.expr("sum(if(copies > 1, copies, 0)) AS copied_rows"),
        )
        .selectExpr(
            *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
        )
    )
    return merge_aggregates(
        [bronze.selectExpr("count(*) AS total_rows"), duplicate_stats]
    ).selectExpr(
        "total_rows", "total_rows - grain_excess_rows AS distinct_grain", *metrics
    )


def group_size_histogram(bronze: DataFrame) -> DataFrame:
    """Return a histogram of the number of rows per duplicate grain key."""
    return (
        bronze.groupBy(*GRAIN)
        .agg(F.expr("count(*) AS group_size"))
        .filter("group_size > 1")
        .groupBy("group_size")
        .agg(F.expr("count(*) AS grains"), F.expr("sum(group_size) AS rows"))
    )


def count_varying_columns(bronze: DataFrame) -> DataFrame:
    """For each non-key column, count the grain keys with conflicting values."""
    non_key_columns = [name for name in SOURCE_COLUMNS if name not in GRAIN]
    # Wrap values in a struct so that null is ordered and compared like any other value.
    conflict_flags = (
        F.expr(f"min(struct({name})) <> max(struct({name})) AS {name}")
        for name in non_key_columns
    )
    return (
        find_duplicate_grain_rows(bronze)
        .groupBy(*GRAIN)
        .agg(*conflict_flags)
        .selectExpr(*(f"count_if({name}) AS {name}" for name in non_key_columns))
        .unpivot([], non_key_columns, "column_name", "varying_groups")
    )
