"""Apply the publisher's corrections to a lake, for one month or every month in a snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from motorlake.functions.periods import find_missing_months
from motorlake.lake.bronze import (
    promote_snapshot,
    read_history_snapshot,
    record_watermark,
)
from motorlake.lake.catalog import refresh_catalog
from motorlake.lake.gold import build_star
from motorlake.lake.layout import Lake
from motorlake.lake.silver import list_stored_months
from motorlake.plans.catch_up import extract_month
from motorlake.plans.loads import ValidatedHistory, load_files
from motorlake.sources.landing import monthly_file_name


@dataclass(frozen=True)
class CorrectionResult:
    """The ``status`` from ``extract_month``, and whether the month was reloaded into Silver."""

    status: str
    reloaded: bool = False


@dataclass(frozen=True)
class ReprocessResult:
    """The result of ``reprocess_lake``, with row counts for each valid month in the snapshot.

    'no_snapshot' and 'empty_month' (a month has rows, but none are valid) leave Silver unchanged.
    With 'month_gap' the months are overwritten, but the star schema is not rebuilt.
    """

    status: str
    months: tuple[dict, ...] = ()


def correct_month(
    lake: Lake,
    releases: DataFrame,
    snapshots: DataFrame,
    month: int,
    patch: int = 0,
    overwrite: bool = False,
) -> CorrectionResult:
    """Extract a month from the given patch and overwrite its Silver and audit partitions.

    A file with no valid rows is not loaded. The next incremental run rebuilds the star schema.
    """
    status = extract_month(lake, releases, snapshots, month, patch, overwrite)
    if status != "extracted":
        return CorrectionResult(status)
    load_result = load_files(
        lake, lake.landing.read([monthly_file_name(month)]), overwrite=True
    )
    return CorrectionResult(status, reloaded=bool(load_result.months))


def reprocess_lake(
    lake: Lake, snapshots: DataFrame, releases: DataFrame, overwrite: bool = False
) -> ReprocessResult:
    """Replace every month that the newest release's snapshot holds, and rebuild the star.

    Other months stay. Unless ``overwrite`` is set, a stored month stops the job before any is
    written.
    """
    promoted = promote_snapshot(lake, snapshots, releases).filter("promoted").first()
    if promoted is None:
        return ReprocessResult("no_snapshot")
    validated = ValidatedHistory(read_history_snapshot(lake, promoted.release_period))
    month_counts = tuple(row.asDict() for row in validated.months)
    if validated.load(lake, overwrite).failure:
        return ReprocessResult("empty_month", month_counts)
    if find_missing_months(list_stored_months(lake)):
        return ReprocessResult("month_gap", month_counts)
    record_watermark(lake, promoted.release_period)
    refresh_catalog(lake, build_star(lake, overwrite=True))
    return ReprocessResult("ok", month_counts)
