"""Helpers for month keys (year * 100 + month), dates and labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format, explode, expr, month, sequence, year

# Portuguese month names used in the date dimension.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
# Report time grains and their length in months.
TIME_GRAINS = {"Ano": 12, "Trimestre": 3, "Mês": 1}

_VALID_MONTH = "CASE WHEN mes_referencia BETWEEN 1 AND 12 THEN mes_referencia END"


def period_key() -> Column:
    """Return the row's month key; null unless it has a year and a month in 1..12."""
    return expr(f"ano_referencia * 100 + {_VALID_MONTH}")


def period_start() -> Column:
    """Return the first day of the row's month; null unless it has a year and a month in 1..12."""
    return expr(f"make_date(ano_referencia, {_VALID_MONTH}, 1)")


def key_to_date(key_col: str) -> Column:
    """Convert the month key in ``key_col`` to the first day of that month."""
    return expr(f"make_date(int({key_col} div 100), int({key_col} % 100), 1)")


def date_to_key(date_col: Column | str) -> Column:
    """Convert the date in ``date_col`` to its month key."""
    return year(date_col) * 100 + month(date_col)


def explode_month_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per month between two month starts, inclusive; none if either is null."""
    return explode(sequence(start_date, end_date, expr("INTERVAL 1 MONTH")))


def month_labels() -> dict[str, Column]:
    """Return the date dimension's label columns, such as '2026-09', 'Q3' and 'Setembro'."""
    names = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    return {
        "ano_mes": expr("concat(ano_referencia, '-', lpad(mes_referencia, 2, '0'))"),
        "trimestre": expr("concat('Q', (mes_referencia + 2) div 3)"),
        "nome_mes": expr(f"elt(mes_referencia, {names})"),
    }


def month_axis_labels() -> dict[str, Column]:
    """Return the report axis labels: the month's first day, '2026 Q3' and '2026/Sep'."""
    return {
        "data": period_start(),
        "ano_trimestre": expr(
            "concat(ano_referencia, ' Q', (mes_referencia + 2) div 3)"
        ),
        "mes_ano": date_format(period_start(), "yyyy/MMM"),
    }


def explode_time_buckets(months: DataFrame, with_total: bool = False) -> DataFrame:
    """Explode each month into one row per time grain: year, quarter and month.

    Adds ``grain``, ``bucket_start`` and ``bucket_months``; the optional 'Total' grain has
    a null start and length.
    """
    buckets = [
        f"('{grain}', make_date(ano_referencia, mes_referencia - (mes_referencia - 1) % {length},"
        f" 1), {length})"
        for grain, length in TIME_GRAINS.items()
    ]
    if with_total:
        buckets.append("('Total', date(NULL), int(NULL))")
    return months.selectExpr(
        "*",
        f"inline(array({', '.join(buckets)})) AS (grain, bucket_start, bucket_months)",
    )


def month_label(key: int, separator: str = "-") -> str:
    """Format a month key, e.g. 202609 as '2026-09'."""
    return f"{key // 100:04d}{separator}{key % 100:02d}"


def format_months(keys: Iterable[int]) -> str:
    """Format month keys as a comma-separated list for messages, oldest first."""
    return ", ".join(month_label(key) for key in sorted(keys))


def next_month(key: int) -> int:
    """Return the key of the calendar month after ``key``."""
    return key + 1 if key % 100 < 12 else key + 89


def find_missing_months(keys: Iterable[int]) -> list[int]:
    """Return the month keys missing between the earliest and latest of ``keys``."""
    present = set(keys)
    if not present:
        return []
    key_range = range(min(present), max(present))
    return [key for key in key_range if 1 <= key % 100 <= 12 and key not in present]
