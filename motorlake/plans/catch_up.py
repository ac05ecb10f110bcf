"""Backfill monthly Bronze from the publisher's release snapshots.

Every release contains the full history, and later releases revise earlier months. Each month is
therefore extracted only from its own release's snapshot. All missing months share one scan.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, desc, lit, try_sum

from motorlake.errors import IntegrityError
from motorlake.functions.periods import format_months, month_label, period_key
from motorlake.lake.layout import MONTHLY, Lake
from motorlake.operators.checkpoints import create_small_df
from motorlake.plans.loads import LoadResult
from motorlake.schema import SOURCE_COLUMNS
from motorlake.session import run_concurrently
from motorlake.sources.landing import (
    COUNT_SCHEMA,
    PERIOD_SCHEMA,
    monthly_file_name,
    build_file_inventory,
    write_by_file_name,
)
from motorlake.sources.releases import (
    select_assets,
    find_missing_months,
    release_calendar,
    release_tag,
)

_log = logging.getLogger(__name__)

_SOURCE_KEYS = ("release_id", "asset_name", "date_key")
_SUMMARY_SCHEMA = (
    "date_key int, release_tag string, asset_name string, file_name string, rows bigint,"
    " total_centavos bigint, status string"
)


def extract_missing_months(
    lake: Lake,
    releases: DataFrame,
    snapshots: DataFrame,
    watermark: int | None,
    landing_counts: list[dict] | None = None,
) -> LoadResult:
    """Extract a file for each released month after ``watermark`` missing from the landing folder.

    Months are extracted oldest first, stopping at the first unavailable one. If the publisher
    skipped a month after the watermark, nothing is extracted. The summary has one row per missing
    month. Pass ``landing_counts`` to reuse precomputed row counts for the landing folder.
    """
    landed_df = (
        create_small_df(lake.spark, landing_counts, COUNT_SCHEMA)
        if landing_counts
        else lake.landing.periods()
    )
    missing_df = find_missing_months(releases, watermark, landed_df)
    target_months, skipped = run_concurrently(
        lake.spark,
        missing_df.join(select_assets(releases), "release_id").collect,
        release_calendar(releases, watermark).filter("blocking").collect,
    )
    target_months.sort(key=lambda month: month.date_key)
    extracted_df = _content(snapshots, target_months)
    month_stats = (
        extracted_df.groupBy("date_key")
        .agg(count("*"), try_sum("valor_centavos"))
        .collect()
    )
    stats_by_month = {
        date_key: (row_count, total) for date_key, row_count, total in month_stats
    }
    summary = [
        _build_summary_row(
            month, *stats_by_month.get(month.date_key, (0, None)), skipped
        )
        for month in target_months
    ]

    first_failure = next((entry for entry in summary if entry["status"] != "ok"), None)
    extractable = summary[: summary.index(first_failure)] if first_failure else summary
    existing_files = lake.landing.price_files()
    # An existing file named after a missing month contains another month, so don't overwrite it.
    files = tuple(
        (
            {
                **entry,
                "file_name": monthly_file_name(
                    entry["date_key"], f".{entry['release_tag']}"
                ),
            }
            if entry["file_name"] in existing_files
            else entry
        )
        for entry in extractable
    )
    if files:
        _write_landing_files(lake, extracted_df, files)
    failure = None
    if skipped:
        failure = (
            f"The publisher skipped {format_months(row.date_key for row in skipped)}."
        )
    elif first_failure:
        failure = f"{month_label(first_failure['date_key'])} cannot be extracted: {first_failure['status']}"
    months = tuple(entry["date_key"] for entry in extractable)
    return LoadResult(
        create_small_df(lake.spark, summary, _SUMMARY_SCHEMA), months, failure, files
    )


def extract_month(
    lake: Lake,
    releases: DataFrame,
    snapshots: DataFrame,
    month: int,
    patch: int = 0,
    overwrite: bool = False,
) -> str:
    """Extract one month from the given patch of its release into its canonical landing file.

    Returns 'extracted', or why nothing was changed: 'no_release', 'no_asset' or 'no_rows'. Without
    ``overwrite`` an existing file is validated and kept: 'already_exists' or 'wrong_month'.
    """
    file_name = monthly_file_name(month)
    if file_name in lake.landing.price_files() and not overwrite:
        existing_df = lake.spark.read.schema(PERIOD_SCHEMA).parquet(
            lake.landing.price_files()[file_name]
        )
        months = [
            key for (key,) in existing_df.select(period_key()).distinct().collect()
        ]
        return "already_exists" if months == [month] else "wrong_month"
    tagged_df = releases.filter(col("tag_name") == release_tag(month, patch))
    assets_df = select_assets(tagged_df.filter("draft IS NOT TRUE")).orderBy(
        desc("release_id")
    )
    release = assets_df.withColumn("date_key", lit(month)).first()
    if release is None:
        return "no_release"
    extracted_df = _content(snapshots, [release])
    entry = _build_summary_row(release, extracted_df.count(), None, skipped=[])
    if entry["status"] != "ok":
        return entry["status"]
    _write_landing_files(
        lake,
        extracted_df,
        [entry | {"release_tag": release_tag(month, patch)}],
        overwrite,
    )
    return "extracted"


def _content(snapshots: DataFrame, target_months: list[Row]) -> DataFrame:
    """Return each target month's rows from its own release snapshot, with ``date_key`` added."""
    source_keys_df = create_small_df(
        snapshots.sparkSession,
        (month.asDict() for month in target_months),
        "release_id bigint, asset_name string, date_key int",
    )
    # The semi join determines the result; these looser filters enable Parquet predicate pushdown.
    pushdown_filter = (
        col("release_id").isin([month.release_id for month in target_months])
        & col("ano_referencia").isin({month.date_key // 100 for month in target_months})
        & col("mes_referencia").isin({month.date_key % 100 for month in target_months})
    )
    candidates_df = snapshots.filter(pushdown_filter).withColumn(
        "date_key", period_key()
    )
    return candidates_df.join(
        broadcast(source_keys_df), list(_SOURCE_KEYS), "left_semi"
    )


def _build_summary_row(
    month: Row, row_count: int, total_centavos: int | None, skipped: list[Row]
) -> dict:
    if skipped:
        status = "release_gap"
    elif month.asset_name is None:
        status = "no_asset"
    else:
        status = "ok" if row_count else "no_rows"
    return {
        **month.asDict(),
        "file_name": monthly_file_name(month.date_key),
        "rows": row_count,
        "total_centavos": total_centavos,
        "status": status,
    }


def _write_landing_files(
    lake: Lake, extracted_df: DataFrame, files: Sequence[dict], overwrite: bool = False
) -> None:
    file_names_df = create_small_df(lake.spark, files, "date_key int, file_name string")
    output_df = extracted_df.join(broadcast(file_names_df), "date_key")
    with lake.staging() as staging:
        staging_dir = staging.path(MONTHLY)
        paths = write_by_file_name(
            output_df.select("row_id", *SOURCE_COLUMNS, "file_name"), staging_dir
        )
        inventory_df = build_file_inventory(
            lake.spark.read.schema(PERIOD_SCHEMA).parquet(staging_dir)
        )
        written_counts = set(
            map(tuple, inventory_df.select("file_name", "date_key", "rows").collect())
        )
        if written_counts != {
            (file["file_name"], file["date_key"], file["rows"]) for file in files
        }:
            raise IntegrityError(
                "The extracted files do not hold exactly their months' rows."
            )
        for file in files:
            if overwrite:
                staging.archive(f"{MONTHLY}/{file['file_name']}")
            lake.landing.add(file["file_name"], paths[file["file_name"]])
            _log.info(
                "Extracted %(file_name)s from %(release_tag)s: %(rows)d rows", file
            )
