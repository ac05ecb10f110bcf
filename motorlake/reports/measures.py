"""Evaluate the reporting model's 23 measures for any grouping and combination of slicers.

Each report cell covers a subset of the selected months. A measure is either a statistic over one
of four time frames, or a formula derived from those statistics:

* span: all months in the cell;
* closing: the last month in the cell;
* snapshot: the last selected month, regardless of the cell;
* previous: the cell's months shifted back by its finest time grain, ignoring the date slicer.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    collect_set,
    expr,
    inline,
    lit,
    struct,
    when,
)

from motorlake.functions.money import price_band
from motorlake.functions.periods import date_to_key, month_axis_labels, month_labels
from motorlake.operators.grouping import union_by_name
from motorlake.reports.evolution import compounded_rate, with_inflation_rates
from motorlake.schema import VEHICLE_COLUMNS
from motorlake.star.facts import (
    DISTINCT_BRANDS,
    DISTINCT_CODES,
    MEDIAN,
    PRICE_RANGE,
    ROW_COUNT,
    DISTINCT_VEHICLES,
    Facts,
    Statistic,
)
from motorlake.star.model import Star

# Date attributes available for grouping, mapped to their period length in months.
# Attributes mapped to None repeat every year, so they have no previous period.
DATE_ATTRIBUTES = {
    "ano_referencia": 12,
    "ano_trimestre": 3,
    "data": 1,
    "ano_mes": 1,
    "mes_ano": 1,
    "trimestre": None,
    "mes_referencia": None,
    "nome_mes": None,
}


class _Formula(NamedTuple):
    template: str
    inputs: list[str]

    def column(self) -> Column:
        return expr(self.template.format(*self.inputs))


_COUNTS = {
    "vehicles": DISTINCT_VEHICLES,
    "codes": DISTINCT_CODES,
    "brands": DISTINCT_BRANDS,
}
_FRAMES = {
    "span": {**_COUNTS, "median_price_brl": MEDIAN},
    "closing": {
        f"closing_{name}": stat for name, stat in {**_COUNTS, **PRICE_RANGE}.items()
    },
    "snapshot": {
        f"snapshot_{name}": stat
        for name, stat in {"vehicles": DISTINCT_VEHICLES, **PRICE_RANGE}.items()
    },
    "previous": {
        "previous_vehicles": DISTINCT_VEHICLES,
        "previous_codes": DISTINCT_CODES,
    },
}
# Treat a null count as 0, unless both counts are null.
_CHANGE_TEMPLATE = "coalesce({0} - {1}, {0}, -{1})"
_GROWTH_TEMPLATE = "try_divide(coalesce({0}, 0) - {1}, {1})"
_FORMULAS = {
    "median_price_log": _Formula("log10({0} + 1)", ["median_price_brl"]),
    "vehicles_change": _Formula(_CHANGE_TEMPLATE, ["vehicles", "previous_vehicles"]),
    "vehicles_growth": _Formula(_GROWTH_TEMPLATE, ["vehicles", "previous_vehicles"]),
    "codes_growth": _Formula(_GROWTH_TEMPLATE, ["codes", "previous_codes"]),
}
_INFLATION_MEASURE = "accumulated_inflation"
MEASURES = (
    *_FRAMES["span"],
    _INFLATION_MEASURE,
    *_FORMULAS,
    *_FRAMES["closing"],
    *_FRAMES["snapshot"],
)


def evaluate_measures(
    star: Star,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    rates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cell that has facts in its own months or in a frame used by ``measures``.

    A brand whose vehicles were all delisted thus still shows a drop, and changes sum to the total.
    ``by`` accepts date attributes, vehicle columns and the price band. Apply slicers and
    cross-filters to ``star`` beforehand. A measure is null if its frame has no facts.
    ``rates`` (one row per month) is only required for ``accumulated_inflation``. Frames that no
    requested measure uses are not read.
    """
    band_cols = price_band()
    _validate_names("measures", measures, MEASURES)
    _validate_names("attributes", by, [*DATE_ATTRIBUTES, *VEHICLE_COLUMNS, *band_cols])
    if _INFLATION_MEASURE in measures and rates is None:
        raise ValueError(f"{_INFLATION_MEASURE} needs the monthly rates.")
    time_axis = [name for name in by if name in DATE_ATTRIBUTES]
    months = star.dates.withColumns({**month_labels(), **month_axis_labels()})

    stats_by_frame = _statistics_by_frame(measures)
    frame_months = union_by_name(
        _get_frame_months(frame, months, time_axis, star.calendar).withColumn(
            "_frame", lit(frame)
        )
        for frame in stats_by_frame
    )
    # Aggregate all frames in a single pass over the facts, using one alias per distinct statistic.
    aliases = {
        stat: name for stats in stats_by_frame.values() for name, stat in stats.items()
    }
    facts = Facts(star.facts(frame_months).rows.withColumns(band_cols))
    summary = facts.summarize(
        ["_frame", *by],
        _facts=ROW_COUNT,
        **{name: stat for stat, name in aliases.items()},
    )
    pivot_exprs = (
        expr(f"max({aliases[stat]}) FILTER (WHERE _frame = '{frame}') AS {name}")
        for frame, stats in stats_by_frame.items()
        for name, stat in stats.items()
    )
    if time_axis and "snapshot" in stats_by_frame:
        summary = _expand_snapshot_over_time_axis(summary, months, time_axis)
    cells = (
        summary.groupBy(*by)
        .agg(expr("sum(_facts) AS _facts"), *pivot_exprs)
        .filter("_facts > 0")
        .withColumns(
            {name: _FORMULAS[name].column() for name in measures if name in _FORMULAS}
        )
    )
    if _INFLATION_MEASURE in measures:
        cells = _with_inflation(cells, with_inflation_rates(months, rates), time_axis)
    return cells.select(*by, *measures)


def _expand_snapshot_over_time_axis(
    summary: DataFrame, months: DataFrame, time_axis: list[str]
) -> DataFrame:
    """Replicate snapshot rows from the last cell of the time axis to all of its cells."""
    all_cells = months.agg(collect_set(struct(*time_axis))).scalar()
    target_cells = when(col("_frame") == "snapshot", all_cells).otherwise(
        array(struct(*time_axis))
    )
    return (
        summary.withColumn("_cells", target_cells)
        .drop(*time_axis)
        .select("*", inline("_cells"))
    )


def _with_inflation(
    cells: DataFrame, months: DataFrame, time_axis: Sequence[str]
) -> DataFrame:
    inflation = months.groupBy(*time_axis).agg(
        compounded_rate().alias(_INFLATION_MEASURE)
    )
    if time_axis:
        return cells.join(broadcast(inflation), list(time_axis))
    return cells.withColumn(_INFLATION_MEASURE, inflation.scalar())


def _statistics_by_frame(measures: Sequence[str]) -> dict[str, dict[str, Statistic]]:
    """Return required statistics per frame, always including span so cells with facts appear."""
    required_names = set(measures).union(
        *(_FORMULAS[name].inputs for name in measures if name in _FORMULAS)
    )
    return {
        frame: {name: stat for name, stat in stats.items() if name in required_names}
        for frame, stats in _FRAMES.items()
        if frame == "span" or required_names & stats.keys()
    }


def _get_frame_months(
    frame: str, months: DataFrame, time_axis: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Map each cell of the time axis to the ``date_key`` of every month in its frame."""
    if frame == "span":
        return months
    if frame == "previous":
        offset_months = min(
            filter(None, map(DATE_ATTRIBUTES.get, time_axis)), default=None
        )
        previous_key = date_to_key(add_months("data", -lit(offset_months).cast("int")))
        shifted_months = months.withColumn("date_key", previous_key.cast("bigint"))
        return shifted_months.join(broadcast(calendar), "date_key", "left_semi")
    window = Window.partitionBy(*(time_axis if frame == "closing" else ()))
    return months.withColumn("last", F.max("date_key").over(window)).filter(
        "date_key = last"
    )


def _validate_names(kind: str, names: Sequence[str], allowed: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown)}. Choose from {', '.join(allowed)}."
        )
