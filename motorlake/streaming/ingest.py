"""Ingest new files from a lake's landing directory into Silver."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from motorlake.functions.periods import period_key
from motorlake.lake.layout import Lake
from motorlake.lake.silver import list_stored_months
from motorlake.plans.loads import ValidatedFiles
from motorlake.sources.landing import PERIOD_SCHEMA, source_file_name, is_price_file
from motorlake.streaming.runtime import run_available_now, read_parquet_stream

_log = logging.getLogger(__name__)

_CHECKPOINT_DIR = "_progress/silver_ingest"
_SCHEMA = f"row_id bigint, {PERIOD_SCHEMA}"


def ingest_new_files(lake: Lake, files_per_batch: int | None = None) -> list[int]:
    """Load each price file that has arrived since the last call exactly once.

    A file is skipped if it does not contain exactly one valid month, has no trusted rows, or
    follows another file for the same month. All landed files for a month are ranked by minimum
    ``row_id``, regardless of micro-batch. A retried batch skips months that are already loaded, so
    a restart neither loses nor duplicates a file. Returns the keys of the newly loaded months.
    """
    existing_months = set(list_stored_months(lake))
    lake.storage.make_folder(lake.landing.path)
    stream = read_parquet_stream(
        lake.spark, lake.landing.path, _SCHEMA, files_per_batch, nested=True
    )
    price_stream = stream.withColumn("file_name", source_file_name()).filter(
        is_price_file()
    )
    run_available_now(
        price_stream,
        lake.path(_CHECKPOINT_DIR),
        lambda batch_df, _: _ingest_batch(lake, batch_df),
    )
    return [month for month in list_stored_months(lake) if month not in existing_months]


def _ingest_batch(lake: Lake, batch_df: DataFrame) -> None:
    batch_months = {
        month
        for (month,) in batch_df.select(period_key()).distinct().collect()
        if month
    }
    new_months = batch_months - set(list_stored_months(lake))
    file_names = _list_files_for_months(lake, new_months) if new_months else []
    if not file_names:
        return
    # Validation rules compare rows across a whole file, but a batch may contain only some of its
    # parts. Re-read each file in full, with its actual schema.
    validated = ValidatedFiles(lake.landing.read(file_names))
    file_by_month = {}
    for file in sorted(
        validated.files, key=lambda row: file_names.index(row.file_name)
    ):
        if (
            file.date_key is None
            or not file.silver_rows
            or file.date_key in file_by_month
        ):
            _log.warning("Skipped %s", file)
        else:
            file_by_month[file.date_key] = file
    validated.write(lake, list(file_by_month.values()))


def _list_files_for_months(lake: Lake, months: set[int]) -> list[str]:
    """List the landed price files that contain rows for ``months``, in arrival order."""
    landed = lake.spark.read.schema(_SCHEMA).parquet(
        *lake.landing.price_files().values()
    )
    # The redundant year and month filters are pushed down so the Parquet reader can skip files.
    files = (
        landed.filter(col("ano_referencia").isin({month // 100 for month in months}))
        .filter(col("mes_referencia").isin({month % 100 for month in months}))
        .filter(period_key().isin(months))
        .select(
            source_file_name().alias("file_name"),
            "row_id",
            "_metadata.file_modification_time",
        )
        .groupBy("file_name")
        .agg(expr("coalesce(min(row_id), 0)"), F.min("file_modification_time"))
    )
    return [
        file.file_name for file in sorted(files.collect(), key=lambda f: (*f[1:], f[0]))
    ]
