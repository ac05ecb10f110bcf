"""Detect revisions to previously published rows between consecutive snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, min_by, struct

from motorlake.functions.periods import period_key
from motorlake.functions.text import is_merged_asset
from motorlake.operators.joins import lookup_join

_SNAPSHOT_KEYS = ("release_id", "asset_name")
_PRICE_KEYS = ("codigo", "date_key", "ano_modelo", "sigla_combustivel")


def find_revisions(snapshots: DataFrame) -> DataFrame:
    """Return the records whose price, brand or model changed between consecutive snapshots.

    Merged snapshots are excluded because they intentionally rewrite labels. Each snapshot is
    deduplicated to the first row per price key, so partitions of both windows hold at most one
    row per snapshot.
    """
    originals = snapshots.filter(~is_merged_asset(col("asset_name")))
    snapshot = struct(*_SNAPSHOT_KEYS)
    snapshot_pairs = (
        originals.select(*_SNAPSHOT_KEYS)
        .distinct()
        .withColumn("previous", lag(snapshot).over(Window.orderBy(*_SNAPSHOT_KEYS)))
    )
    key_window = Window.partitionBy(*_PRICE_KEYS).orderBy(*_SNAPSHOT_KEYS)
    tracked_values = struct(
        "valor_centavos", struct("nome_marca", "nome_modelo").alias("labels")
    )
    changes = (
        originals.withColumn("date_key", period_key())
        .filter("date_key IS NOT NULL AND codigo IS NOT NULL")
        .groupBy(*_PRICE_KEYS, *_SNAPSHOT_KEYS)
        .agg(min_by(tracked_values, "row_id").alias("new"))
        .withColumns(
            {
                "old": lag("new").over(key_window),
                "previous": lag(snapshot).over(key_window),
            }
        )
        .filter("old <> new")
    )
    return lookup_join(
        changes, snapshot_pairs, [*_SNAPSHOT_KEYS, "previous"], "left_semi"
    ).selectExpr(
        *_SNAPSHOT_KEYS,
        "date_key",
        "codigo",
        "try_cast(ano_modelo AS bigint) AS ano_modelo",
        "sigla_combustivel",
        "previous.release_id AS previous_release_id",
        "old.valor_centavos AS old_centavos",
        "new.valor_centavos AS new_centavos",
        "old.labels <> new.labels AS labels_changed",
    )
