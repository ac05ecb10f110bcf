"""Bootstrap all layers of a lake from a single history snapshot."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from motorlake.errors import IntakeError
from motorlake.functions.periods import find_missing_months
from motorlake.lake.bronze import (
    promote_snapshot,
    read_history_snapshot,
    record_watermark,
)
from motorlake.lake.catalog import refresh_catalog
from motorlake.lake.gold import build_star, require_no_existing_star
from motorlake.lake.layout import Lake
from motorlake.plans.loads import ValidatedHistory


@dataclass(frozen=True)
class BootstrapResult:
    """The result of a bootstrap. Unless ``status`` is 'ok', nothing was written.

    The other statuses are 'wrong_release' (the snapshot does not end at its release month),
    'empty_month' (a month has rows, but none are valid) and 'month_gap' (a month has no rows).
    """

    status: str
    bronze_rows: int
    duplicate_rows: int
    quarantine_rows: int
    silver_rows: int
    first_period: int | None
    last_period: int | None
    failed_rules: str
    date_rows: int | None = None
    vehicle_rows: int | None = None
    fact_rows: int | None = None


def bootstrap(
    lake: Lake, history_df: DataFrame, release_month: int, overwrite: bool = False
) -> BootstrapResult:
    """Validate and clean the history, load Silver, build the star schema and verify the catalog.

    Fails before writing if the months or the star schema already exist, unless ``overwrite`` is set.
    """
    if not overwrite:
        require_no_existing_star(lake)
    validated = ValidatedHistory(history_df)
    loadable_months = [row.date_key for row in validated.months if row.silver_rows]
    result = BootstrapResult(
        status=_get_bootstrap_status(
            [row.date_key for row in validated.months], loadable_months, release_month
        ),
        bronze_rows=validated.totals["bronze_rows"],
        duplicate_rows=validated.totals["duplicate_rows"],
        quarantine_rows=validated.totals["quarantine_rows"],
        silver_rows=validated.totals["silver_rows"],
        first_period=min(loadable_months, default=None),
        last_period=max(loadable_months, default=None),
        failed_rules=validated.failed_rules,
    )
    if result.status != "ok":
        return result
    validated.load(lake, overwrite)
    record_watermark(lake, release_month)
    star = build_star(lake, overwrite)
    refresh_catalog(lake, star)
    return replace(
        result,
        date_rows=star.date_rows,
        vehicle_rows=star.vehicle_rows,
        fact_rows=star.fact_rows,
    )


def bootstrap_from_release(
    lake: Lake, snapshots: DataFrame, releases: DataFrame, overwrite: bool = False
) -> BootstrapResult:
    """Promote the newest release's snapshot to historical Bronze, and bootstrap from it."""
    if not overwrite:
        require_no_existing_star(lake)
    promoted = (
        promote_snapshot(lake, snapshots, releases, overwrite)
        .filter("promoted")
        .first()
    )
    if promoted is None:
        raise IntakeError(
            "The newest release has no snapshot that ends at the release's month."
        )
    month = promoted.release_period
    return bootstrap(lake, read_history_snapshot(lake, month), month, overwrite)


def _get_bootstrap_status(
    source_months: list[int], loadable_months: list[int], release_month: int
) -> str:
    if max(source_months, default=None) != release_month:
        return "wrong_release"
    if loadable_months != source_months:
        return "empty_month"
    return "month_gap" if find_missing_months(loadable_months) else "ok"
