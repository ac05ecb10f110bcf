"""Select the publisher's releases and assets, detect missing months and validate snapshots.

Selected releases have one row per calendar month, which bounds the size of every broadcast here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    least,
    length,
    lit,
    ltrim,
    max_by,
    regexp_extract,
    struct,
)

from motorlake.functions.periods import (
    date_to_key,
    explode_month_range,
    key_to_date,
    period_key,
)
from motorlake.functions.text import is_merged_asset

# Default asset name of the original snapshot, and the tag format: v<year>.<month>.<patch>.
SNAPSHOT_ASSET = "prices-latest.parquet"
_TAG_PATTERN = r"\Av([2-9][0-9]{3})\.(0[1-9]|1[0-2])\.([0-9]+)\z"


def release_month() -> Column:
    """Parse the month key from ``tag_name``, returning null for a malformed tag."""
    return _extract_tag_group(1).try_cast("int") * 100 + _extract_tag_group(2).try_cast(
        "int"
    )


def release_tag(month: int, patch: int) -> str:
    """Format a month key and patch number as a release tag, such as 'v2026.08.2'."""
    return f"v{month // 100}.{month % 100:02d}.{patch}"


def latest_month(bronze: DataFrame) -> int | None:
    """Return the latest valid month key (the watermark), or None if there is none."""
    return bronze.agg(F.max(period_key())).first()[0]


def select_releases(releases: DataFrame) -> DataFrame:
    """Select each month's published release with the highest patch, breaking ties by highest ID."""
    # Comparing by length, then as text, also orders patches that overflow an integer.
    digits = ltrim(_extract_tag_group(3), lit("0"))
    release = struct(
        _extract_tag_group(3).try_cast("bigint").alias("patch"),
        "release_id",
        "tag_name",
        "html_url",
        "url",
    )
    return (
        releases.withColumn("date_key", release_month())
        .filter("date_key IS NOT NULL AND draft IS NOT TRUE")
        .groupBy("date_key")
        .agg(
            max_by(release, struct(length(digits), digits, "release_id")).alias(
                "release"
            )
        )
        .select("date_key", "release.*")
    )


def select_assets(
    releases: DataFrame, preferred_name: str = SNAPSHOT_ASSET
) -> DataFrame:
    """Select each release's original snapshot asset, or report why none was selected.

    Prefers an exact match on ``preferred_name``, then falls back to a non-merged Parquet asset if
    there is exactly one.
    """

    def is_candidate(asset: Column) -> Column:
        return asset["name"].rlike(r"(?i)\.parquet\z") & ~is_merged_asset(asset["name"])

    assets = coalesce("assets", array())
    outcome = """CASE
        WHEN size(assets) = 0 THEN 'no_assets'
        WHEN size(usual) > 0 THEN 'exact'
        WHEN size(possible) = 1 THEN 'only_candidate'
        WHEN size(possible) > 1 THEN 'ambiguous'
        ELSE 'no_candidate'
    END"""
    selected_asset = (
        "coalesce(get(usual, 0), if(size(possible) = 1, get(possible, 0), NULL))"
    )
    return releases.select(
        "release_id",
        assets.alias("assets"),
        F.filter(assets, lambda asset: asset["name"] == preferred_name).alias("usual"),
        F.filter(assets, is_candidate).alias("possible"),
    ).selectExpr(
        "release_id",
        f"{outcome} AS outcome",
        "size(possible) AS candidates",
        f"{selected_asset}.name AS asset_name",
        f"{selected_asset}.browser_download_url AS download_url",
        f"{selected_asset}.size AS size_bytes",
    )


def release_calendar(releases: DataFrame, watermark: int | None) -> DataFrame:
    """Every month up to the newest release; one after the watermark blocks if it has none."""
    watermark_col = lit(watermark).cast("int").alias("watermark")
    release_range = select_releases(releases).agg(
        F.min("date_key").alias("oldest"),
        F.max("date_key").alias("newest"),
        collect_set("date_key").alias("months"),
        watermark_col,
    )
    start = least(key_to_date("oldest"), add_months(key_to_date("watermark"), 1))
    return (
        release_range.withColumn(
            "first_day", explode_month_range(start, key_to_date("newest"))
        )
        .withColumn("date_key", date_to_key("first_day"))
        .selectExpr(
            "date_key", "array_contains(months, date_key) AS released", "watermark"
        )
        .withColumn("blocking", expr("NOT released AND (date_key > watermark) IS TRUE"))
    )


def find_missing_months(
    releases: DataFrame, watermark: int | None, landed: DataFrame
) -> DataFrame:
    """Return the released months after the watermark that have no rows in ``landed``."""
    landed_months = landed.select(period_key().alias("date_key")).distinct()
    return (
        select_releases(releases)
        .withColumn("watermark", lit(watermark).cast("int"))
        .filter("watermark IS NULL OR date_key > watermark")
        .join(broadcast(landed_months), "date_key", "left_anti")
        .selectExpr("date_key", "release_id", "tag_name AS release_tag", "watermark")
    )


def validate_snapshots(snapshots: DataFrame, releases: DataFrame) -> DataFrame:
    """Accept snapshots whose latest month matches their release, and flag the one to promote.

    Only the selected asset of the latest month's release can be promoted to the history table.
    """
    snapshot_keys = ["release_id", "asset_name"]
    selected_assets = (
        select_releases(releases)
        .withColumn(
            "is_newest", col("date_key") == F.max("date_key").over(Window.partitionBy())
        )
        .join(select_assets(releases), "release_id")
        .select(*snapshot_keys, "is_newest")
    )
    return (
        snapshots.groupBy(*snapshot_keys)
        .agg(count("*").alias("rows"), F.max(period_key()).alias("latest_period"))
        .join(
            releases.withColumn("release_period", release_month()), "release_id", "left"
        )
        .join(broadcast(selected_assets), snapshot_keys, "left")
        .withColumn("accepted", expr("(latest_period = release_period) IS TRUE"))
        .withColumn("promoted", expr("accepted AND is_newest IS TRUE"))
        .select(
            *snapshot_keys,
            "rows",
            "latest_period",
            "release_period",
            "accepted",
            "promoted",
        )
    )


def _extract_tag_group(group_index: int) -> Column:
    return regexp_extract("tag_name", _TAG_PATTERN, group_index)
