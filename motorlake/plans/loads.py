"""Clean Bronze rows and load them into Silver, from the full history or from monthly files.

Each load first builds a validation summary covering all rows and uses it to decide what to write.
The summary has one row per month or per file, and is returned even if validation blocks the load.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from motorlake.functions.periods import format_months, period_key
from motorlake.lake.layout import DUPLICATES, QUARANTINE, SILVER, Lake
from motorlake.lake.silver import (
    STORE_COUNT_COLUMNS,
    SizedRows,
    require_months_absent,
    list_stored_months,
    write_months,
)
from motorlake.operators.checkpoints import checkpoint
from motorlake.quality.rules import RULES
from motorlake.quality.triage import ValidationResult, failed_rules
from motorlake.schema import PERIOD
from motorlake.sources.landing import (
    BLOCKING_STATUSES,
    is_price_file,
    build_inventory_from_counts,
    build_file_inventory,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's summary (``account``), the keys of the months written and any failure reason.

    ``files`` has the summary of each file that was written or loaded.
    """

    account: DataFrame
    months: tuple[int, ...] = ()
    failure: str | None = None
    files: tuple[dict, ...] = ()


class ValidatedHistory:
    """A history snapshot validated as a single batch, with a summary per year and month.

    ``months`` holds row counts per valid month, oldest first. ``totals`` covers all rows.
    """

    def __init__(self, bronze_df: DataFrame) -> None:
        self.triage = ValidationResult(bronze_df)
        self.account = (
            self.triage.ledger(PERIOD)
            .withColumn("date_key", period_key())
            .withColumn("blocks_load", expr("date_key IS NOT NULL AND silver_rows = 0"))
        )
        count_columns = [
            "bronze_rows",
            *STORE_COUNT_COLUMNS.values(),
            *(rule.column for rule in RULES),
        ]
        month_counts_df = self.account.groupBy("date_key").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        self._by_key = month_counts_df.collect()
        self.months = sorted(
            (row for row in self._by_key if row.date_key), key=_month_sort_key
        )
        self.totals = {
            name: sum(row[name] for row in self._by_key) for name in count_columns
        }
        self.failed_rules = "|".join(
            rule.id for rule in RULES if self.totals[rule.column]
        )

    def load(self, lake: Lake, overwrite: bool = False) -> LoadResult:
        """Write all months, or none if any valid month has no rows that pass validation."""
        if empty_months := [row.date_key for row in self.months if not row.silver_rows]:
            return LoadResult(
                self.account,
                failure=f"No trusted rows in {format_months(empty_months)}.",
            )
        if not self.months:
            return LoadResult(self.account, failure="The history has no trusted rows.")
        months = tuple(row.date_key for row in self.months)
        if not overwrite:
            require_months_absent(lake, months)
        _write_outputs(lake, self.triage, self._by_key, lit(True), is_history=True)
        _log.info("Loaded %d months; failed rules: %s", len(months), self.failed_rules)
        return LoadResult(self.account, months)


class ValidatedFiles:
    """Price files validated independently, with one summary row per file.

    ``files`` holds the summary rows, oldest month first. All files share one pass over the data.
    """

    def __init__(self, landing_df: DataFrame) -> None:
        prices_df = landing_df.filter(is_price_file())
        self.triage = ValidationResult(prices_df, scope=["file_name"])
        status = (
            when(col("status").isin(*BLOCKING_STATUSES), col("status"))
            .when(col("silver_rows") == 0, "empty_silver")
            .otherwise("ok")
        )
        self.account = checkpoint(
            self.triage.ledger(["file_name"])
            .join(
                build_inventory_from_counts(
                    self.triage.delivered(["file_name", *PERIOD])
                ),
                "file_name",
            )
            .select(
                "file_name",
                "date_key",
                "bronze_rows",
                "duplicate_rows",
                "quarantine_rows",
                "silver_rows",
                failed_rules().alias("failed_rules"),
                (failed_rules() == "").alias("validation_passed"),
                status.alias("status"),
            )
        )
        self.files = sorted(self.account.collect(), key=_month_sort_key)

    def load(self, lake: Lake, overwrite: bool = False) -> LoadResult:
        """Write the months oldest first, stopping at the first file with no valid rows.

        Nothing is written unless every file contains exactly one month that no other file shares.
        """
        blocking_files = [row for row in self.files if row.status in BLOCKING_STATUSES]
        loadable_files = (
            []
            if blocking_files
            else list(takewhile(lambda row: row.status == "ok", self.files))
        )
        skipped_files = blocking_files or self.files[len(loadable_files) :]
        failure = (
            f"{skipped_files[0].file_name} cannot be loaded: {skipped_files[0].status}"
            if skipped_files
            else None
        )
        months = self.write(lake, loadable_files, overwrite)
        return LoadResult(
            self.account, months, failure, tuple(row.asDict() for row in loadable_files)
        )

    def write(
        self, lake: Lake, files: Sequence[Row], overwrite: bool = False
    ) -> tuple[int, ...]:
        """Write the given files, one month each, and return the month keys."""
        months = tuple(row.date_key for row in files)
        if not overwrite:
            require_months_absent(lake, months)
        if files:
            file_names = [row.file_name for row in files]
            _write_outputs(lake, self.triage, files, col("file_name").isin(file_names))
        for row in files:
            _log.info("Loaded %s", row)
        return months


def load_history(
    lake: Lake, bronze_df: DataFrame, overwrite: bool = False
) -> LoadResult:
    """Backfill Silver and the audit stores from a history snapshot."""
    return ValidatedHistory(bronze_df).load(lake, overwrite)


def load_files(
    lake: Lake, landing_df: DataFrame, overwrite: bool = False
) -> LoadResult:
    """Load monthly files, given as rows with a ``file_name``; non-price files are ignored."""
    return ValidatedFiles(landing_df).load(lake, overwrite)


def load_pending(
    lake: Lake, landing_counts: list[dict] | None = None
) -> LoadResult | None:
    """Load the landed months that are missing from Silver, or return None if there are none.

    Pending months are derived only from the stored files, so this also resumes an interrupted load.
    Pass ``landing_counts`` to reuse precomputed row counts for the landing folder.
    """
    files_by_month = lake.landing.files_by_month(landing_counts)
    pending_months = sorted(files_by_month.keys() - set(list_stored_months(lake)))
    if not pending_months:
        return None
    _log.info("Pending months: %s", format_months(pending_months))
    return load_files(
        lake, lake.landing.read([files_by_month[month] for month in pending_months])
    )


def reprocess_months(
    lake: Lake, landing_df: DataFrame, overwrite: bool = False
) -> LoadResult:
    """Reload existing months from redelivered files; requires ``overwrite``.

    A month is left unchanged if it has multiple files, or if its file has no valid rows.
    """
    stored_months = list_stored_months(lake)
    inventory_df = build_file_inventory(landing_df).filter(
        "date_key IS NOT NULL AND status <> 'shared_month'"
    )
    redelivered_files = [
        row.file_name for row in inventory_df.collect() if row.date_key in stored_months
    ]
    validated = ValidatedFiles(
        landing_df.filter(col("file_name").isin(redelivered_files))
    )
    loadable_files = [row for row in validated.files if row.status == "ok"]
    return LoadResult(
        validated.account, validated.write(lake, loadable_files, overwrite)
    )


def _write_outputs(
    lake: Lake,
    validation: ValidationResult,
    summary: Sequence[Row],
    row_filter: Column,
    is_history: bool = False,
) -> None:
    """Write the rows matching ``row_filter`` to each store with a nonzero count in ``summary``."""
    outputs = {
        SILVER: validation.silver,
        QUARANTINE: validation.quarantine,
        DUPLICATES: validation.duplicates,
    }
    rows_by_store = {}
    for store, count_column in STORE_COUNT_COLUMNS.items():
        if month_counts := {
            row.date_key: row[count_column] for row in summary if row[count_column]
        }:
            rows_by_store[store] = SizedRows(
                outputs[store].filter(row_filter), month_counts
            )
    write_months(lake, rows_by_store, is_history)


def _month_sort_key(row: Row) -> int:
    return row.date_key or 0
