"""Helpers for computing subtotals and merging aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates that have one row per key and different value columns.

    Equivalent to a null-safe full outer join, but needs no cross join when ``keys`` is empty.
    """
    if len(dfs) == 1:
        return dfs[0]
    combined = union_by_name(dfs)
    value_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}") for name in value_columns)
    )


def expand_hierarchy_levels(
    df: DataFrame, hierarchy: Sequence[str], level_col: str = "level"
) -> DataFrame:
    """Repeat each row for every hierarchy level, setting the attributes below that level to null.

    Grouping the result by ``level_col`` and ``hierarchy`` gives a rollup that also supports
    multi-stage aggregations and distinguishes subtotals from null attributes.
    """
    levels = ", ".join(str(depth) for depth in range(len(hierarchy) + 1))
    masked_columns = {
        name: expr(f"if({level_col} > {i}, {name}, NULL)")
        for i, name in enumerate(hierarchy)
    }
    return df.selectExpr("*", f"explode(array({levels})) AS {level_col}").withColumns(
        masked_columns
    )
