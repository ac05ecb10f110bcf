"""The incremental run. Pending work is derived from the stored state, so runs are idempotent."""

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from motorlake.errors import IntakeError
from motorlake.lake.bronze import get_history_watermark
from motorlake.lake.catalog import refresh_catalog
from motorlake.lake.gold import StarBuildResult, build_star, star_is_current
from motorlake.lake.layout import CATALOG, Lake
from motorlake.lake.silver import STORE_COUNT_COLUMNS, month_path
from motorlake.plans.catch_up import extract_missing_months
from motorlake.plans.loads import LoadResult, load_pending
from motorlake.schema import PERIOD

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedMonth:
    """The source, validation results and output locations of a loaded month.

    ``locations`` maps each store that received rows to the month's partition path. The release tag
    and asset name are set only if this run ``extracted`` the file.
    """

    date_key: int
    file_name: str
    bronze_rows: int
    duplicate_rows: int
    quarantine_rows: int
    silver_rows: int
    failed_rules: str
    validation_passed: bool
    locations: dict[str, str]
    extracted: bool = False
    release_tag: str | None = None
    asset_name: str | None = None


@dataclass(frozen=True)
class Run:
    """The result of a run: the keys of the months it extracted and processed, and what it rebuilt.

    ``months`` has a summary of each processed month. ``star`` and ``catalog`` hold row counts if
    the star schema was rebuilt or the catalog was refreshed, respectively.
    """

    extracted: tuple[int, ...] = ()
    processed: tuple[int, ...] = ()
    gold_rebuilt: bool = False
    catalog_refreshed: bool = False
    months: tuple[LoadedMonth, ...] = ()
    star: StarBuildResult | None = field(default=None, compare=False)
    catalog: dict | None = field(default=None, compare=False)


def run_incremental(
    lake: Lake,
    releases: DataFrame,
    snapshots: DataFrame,
    watermark: int | None = None,
    with_gold: bool = True,
    with_catalog: bool = True,
) -> Run:
    """Extract the missing months, then update the lake. Landing row counts are computed only once.

    ``watermark`` is the last month of the history; by default it is read from historical Bronze.
    """
    landing_counts = lake.landing.count_rows()
    extract_result = extract_missing_months(
        lake,
        releases,
        snapshots,
        watermark or get_history_watermark(lake),
        landing_counts,
    )
    lineage_by_month = {}
    for file in _get_files_or_raise(extract_result):
        period = dict(zip(PERIOD, divmod(file["date_key"], 100), strict=True))
        landing_counts.append(
            {"file_name": file["file_name"], **period, "count": file["rows"]}
        )
        lineage = {name: file[name] for name in ("release_tag", "asset_name")}
        lineage_by_month[file["date_key"]] = lineage | {"extracted": True}
    run = update_lake(lake, with_gold, with_catalog, landing_counts)
    months = tuple(
        replace(month, **lineage_by_month.get(month.date_key, {}))
        for month in run.months
    )
    return replace(run, extracted=extract_result.months, months=months)


def update_lake(
    lake: Lake,
    with_gold: bool = True,
    with_catalog: bool = True,
    landing_counts: list[dict] | None = None,
) -> Run:
    """Load the pending months, and rebuild the star schema and the catalog if they are stale.

    Pass ``landing_counts`` to reuse precomputed row counts for the landing folder.
    """
    load_result = load_pending(lake, landing_counts)
    months = (
        tuple(_to_loaded_month(lake, file) for file in _get_files_or_raise(load_result))
        if load_result
        else ()
    )
    star = (
        build_star(lake, overwrite=True)
        if with_gold and not star_is_current(lake)
        else None
    )
    needs_refresh = with_catalog and star_is_current(lake) and not lake.has(CATALOG)
    run = Run(
        processed=tuple(month.date_key for month in months),
        gold_rebuilt=star is not None,
        catalog_refreshed=needs_refresh,
        months=months,
        star=star,
        catalog=refresh_catalog(lake, star) if needs_refresh else None,
    )
    _log.info("The run is complete: %s", run)
    return run


def _to_loaded_month(lake: Lake, file_summary: dict) -> LoadedMonth:
    written_stores = (
        store
        for store, count_column in STORE_COUNT_COLUMNS.items()
        if file_summary[count_column]
    )
    locations = {
        store: month_path(lake, store, file_summary["date_key"])
        for store in written_stores
    }
    fields = {name: value for name, value in file_summary.items() if name != "status"}
    return LoadedMonth(**fields, locations=locations)


def _get_files_or_raise(result: LoadResult) -> tuple[dict, ...]:
    if result.failure:
        raise IntakeError(result.failure)
    return result.files
