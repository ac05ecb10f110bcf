"""Compute exact distinct counts for multiple periods at once using bitmaps.

Distinct counts are not additive across months, and computing them directly shuffles the facts once
per period and counted column. Instead, the facts are aggregated once to a row per vehicle and year,
with a bit set for each month that has a price. A month, a quarter or any part of a year is then a
bitmask, and a vehicle, code or brand is present if its bitmap overlaps that mask.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from motorlake.star.model import Star

MONTH_BIT = "shiftleft(1, mes_referencia)"
DISTINCT_COUNT_COLUMNS = {
    "vehicles": "vehicle_key",
    "codes": "codigo",
    "brands": "nome_marca",
}


def build_presence_bitmaps(star: Star, months: DataFrame | None = None) -> DataFrame:
    """Build a presence bitmap per vehicle and year, joined with the vehicle's attributes.

    Bit m of ``listed`` is set if the vehicle has a price in month m.
    """
    return (
        star.prices_in(months)
        .groupBy("vehicle_key", "ano_referencia")
        .agg(expr(f"bit_or({MONTH_BIT}) AS listed"))
        .join(star.vehicles, "vehicle_key")
    )


def count_present(
    bitmaps: DataFrame,
    months: DataFrame,
    span: Sequence[str],
    by: Sequence[str] = (),
    **count_cols: str,
) -> DataFrame:
    """Count distinct values of each vehicle column in ``count_cols``, per period and ``by`` group.

    A period consists of the rows of ``months`` with the same values in the ``span`` columns, and
    must fall within one calendar year. The keywords name the output columns.
    """
    group_cols = ["ano_referencia", *by]
    bitmap_counts = (
        bitmaps.groupingSets(
            [[*group_cols, c] for c in count_cols.values()],
            *group_cols,
            *count_cols.values(),
        )
        .agg(expr("bit_or(listed) AS listed"))
        .groupBy(*group_cols, "listed")
        .agg(
            *(expr(f"count({column}) AS {name}") for name, column in count_cols.items())
        )
    )
    masks = months.groupBy(*span, "ano_referencia").agg(
        expr(f"bit_or({MONTH_BIT}) AS mask")
    )
    return (
        bitmap_counts.join(broadcast(masks), "ano_referencia")
        .filter("listed & mask <> 0")
        .groupBy(*span, *by)
        .agg(*(expr(f"sum({name}) AS {name}") for name in count_cols))
    )
