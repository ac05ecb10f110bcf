"""Incrementally load new months into the star schema without rebuilding it or reassigning keys."""

import logging
from dataclasses import dataclass

from motorlake.functions.periods import month_label, next_month
from motorlake.lake.catalog import refresh_catalog
from motorlake.lake.gold import extend_star, get_last_complete_month
from motorlake.lake.layout import CATALOG, Lake
from motorlake.lake.silver import list_stored_months
from motorlake.plans.loads import ValidatedFiles

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendResult:
    """Date keys of the appended months and of the missing month, if any, that blocks later ones."""

    months: tuple[int, ...] = ()
    waiting_for: int | None = None


def append_months(lake: Lake) -> AppendResult:
    """Append consecutive months to the star schema, stopping at the first without its own valid file.

    Existing facts and vehicle keys are unchanged. The job is idempotent and can be rerun after
    an interruption.
    """
    last_complete_month, stored_months = get_last_complete_month(
        lake
    ), list_stored_months(lake)
    latest_month = max([last_complete_month, *stored_months])
    new_file_names = {
        row["file_name"]
        for row in lake.landing.count_rows()
        if (row["ano_referencia"] or 0) * 100 + (row["mes_referencia"] or 0)
        > latest_month
    }
    files_to_load, missing_month = [], None
    if new_file_names:
        validated = ValidatedFiles(lake.landing.read(sorted(new_file_names)))
        valid_files = {
            file.date_key: file for file in validated.files if file.status == "ok"
        }
        month = next_month(latest_month)
        while month in valid_files:
            files_to_load.append(valid_files.pop(month))
            month = next_month(month)
        stored_months += validated.write(lake, files_to_load)
        if valid_files:
            missing_month = month
            _log.warning("Later months wait for %s.", month_label(month))
    build = extend_star(lake)
    if not lake.has(CATALOG):
        refresh_catalog(lake, build)
    return AppendResult(
        tuple(month for month in stored_months if month > last_complete_month),
        missing_month,
    )
