"""Price facts and the exact aggregations used by views and reports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from motorlake.operators.grouping import expand_hierarchy_levels
from motorlake.operators.quantiles import exact_quantiles


class Statistic(NamedTuple):
    """An aggregate to compute over a group of facts.

    Set ``distinct`` for the distinct count of a column, or ``fraction`` for a price quantile in
    reais. With neither set, it is the row count.
    """

    distinct: str | None = None
    fraction: float | None = None


ROW_COUNT = Statistic()
DISTINCT_VEHICLES = Statistic(distinct="vehicle_key")
DISTINCT_CODES = Statistic(distinct="codigo")
DISTINCT_BRANDS = Statistic(distinct="nome_marca")
MINIMUM = Statistic(fraction=0.0)
Q1 = Statistic(fraction=0.25)
MEDIAN = Statistic(fraction=0.5)
Q3 = Statistic(fraction=0.75)
MAXIMUM = Statistic(fraction=1.0)

QUARTILES = {"q1_brl": Q1, "median_brl": MEDIAN, "q3_brl": Q3}
PRICE_RANGE = {"min_brl": MINIMUM, **QUARTILES, "max_brl": MAXIMUM}


@dataclass(frozen=True)
class Facts:
    """Price facts joined with their dimension attributes."""

    rows: DataFrame

    def with_subtotals(
        self, hierarchy: Sequence[str], level_col: str = "level", top: int = 0
    ) -> Self:
        """Replicate the facts for each level of ``hierarchy``, from level ``top`` down."""
        return replace(
            self,
            rows=expand_hierarchy_levels(self.rows, hierarchy, level_col).filter(
                f"{level_col} >= {top}"
            ),
        )

    def summarize(self, by: Sequence[str], **metrics: Statistic) -> DataFrame:
        """Aggregate to one row per group, using each metric's keyword as its column name."""
        quantiles = {
            name: s.fraction for name, s in metrics.items() if s.fraction is not None
        }
        distinct = {name: s.distinct for name, s in metrics.items() if s.distinct}
        if quantiles:
            summary = exact_quantiles(
                self.rows, by, "valor_centavos", quantiles, distinct
            )
        else:
            counts = (
                count_distinct(column).alias(name) for name, column in distinct.items()
            )
            summary = self.rows.groupBy(*by).agg(
                F.expr("count(*) AS value_count"), *counts
            )
        metric_exprs = {
            **{
                name: "value_count" if s == ROW_COUNT else name
                for name, s in metrics.items()
            },
            **{name: f"{name} / 100" for name in quantiles},
        }
        return summary.selectExpr(
            *by, *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
        )
