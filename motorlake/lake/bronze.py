"""Bronze layer: raw records as delivered by the publisher."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motorlake.errors import IncompleteLakeError, IntakeError
from motorlake.functions.periods import month_label
from motorlake.lake.layout import HISTORY, MONTHLY, Lake
from motorlake.operators.checkpoints import checkpoint
from motorlake.sources.landing import PERIOD_SCHEMA, read_snapshot, write_by_file_name
from motorlake.sources.releases import validate_snapshots, latest_month
from motorlake.sources.storage import escape_glob_path

_HISTORY_NAME_PATTERN = re.compile(r"history_([0-9]{4})_([0-9]{2})\.parquet")
_WATERMARKS = f"{HISTORY}/_loaded_until"


def write_landing_files(lake: Lake, df: DataFrame) -> None:
    """Write the rows for each ``file_name`` to a file of that name in the landing zone."""
    with lake.staging() as staging:
        for name, path in write_by_file_name(df, staging.path(MONTHLY)).items():
            lake.landing.add(name, path)


def promote_snapshot(
    lake: Lake, snapshots: DataFrame, releases: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Make the newest release's snapshot the lake's history, if it ends at that release's month.

    A copy that is already there is checked again and kept, unless ``overwrite`` is set. Returns
    the verdict on every snapshot.
    """
    validation_results = checkpoint(validate_snapshots(snapshots, releases))
    promoted = validation_results.filter("promoted").first()
    if promoted is None:
        return validation_results
    rel_path = _history_path(promoted.release_period)
    if lake.has(rel_path) and not overwrite:
        if _read_latest_month(lake, [rel_path]) != promoted.release_period:
            raise IntakeError(
                f"{lake.path(rel_path)} does not end at the month of its release."
            )
        return validation_results
    snapshot = snapshots.filter(
        (col("release_id") == promoted.release_id)
        & (col("asset_name") == promoted.asset_name)
    )
    with lake.staging() as staging:
        snapshot.drop("release_id", "asset_name").write.parquet(staging.path(rel_path))
        staging.publish(rel_path, replace=overwrite)
    return validation_results


def get_latest_history_month(lake: Lake) -> int:
    """Return the latest release month among the snapshots named ``history_YYYY_MM.parquet``."""
    matches = (
        _HISTORY_NAME_PATTERN.fullmatch(name)
        for name in lake.storage.names(lake.path(HISTORY))
    )
    if months := [int(match[1] + match[2]) for match in matches if match]:
        return max(months)
    raise IncompleteLakeError(f"There is no history snapshot in {lake.path(HISTORY)}.")


def read_history_snapshot(lake: Lake, release_month: int) -> DataFrame:
    """Read the history snapshot for a release month."""
    return read_snapshot(lake.spark, lake.path(_history_path(release_month)))


def record_watermark(lake: Lake, month: int) -> None:
    """Record that history has been loaded through ``month``."""
    lake.mark(_WATERMARKS, month)


def get_history_watermark(lake: Lake) -> int | None:
    """Return the recorded history watermark, falling back to the stored snapshots' last month."""
    if watermarks := lake.marked(_WATERMARKS):
        return max(watermarks)
    entries = lake.storage.names(lake.path(HISTORY))
    return _read_latest_month(
        lake, [f"{HISTORY}/{e}" for e in entries if e.endswith(".parquet")]
    )


def _history_path(month: int) -> str:
    return f"{HISTORY}/history_{month_label(month, '_')}.parquet"


def _read_latest_month(lake: Lake, rel_paths: list[str]) -> int | None:
    paths = [escape_glob_path(lake.path(rel_path)) for rel_path in rel_paths]
    return (
        latest_month(lake.spark.read.schema(PERIOD_SCHEMA).parquet(*paths))
        if paths
        else None
    )
