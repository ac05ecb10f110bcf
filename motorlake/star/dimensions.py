"""Build the star schema's dimension and fact tables from validated Silver rows."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    struct,
)

from motorlake.functions.periods import month_labels, period_key
from motorlake.operators.checkpoints import checkpoint, written_table
from motorlake.operators.joins import with_bloom_filter_flag, join_on
from motorlake.operators.numbering import with_row_number
from motorlake.schema import LABELS, PERIOD, VEHICLE, VEHICLE_COLUMNS

_MAX_FACTS_PER_TASK = 3_000_000
_MIN_FACTS_PER_TASK = 500_000


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """Build the date dimension, with one labelled row per month in ``silver``."""
    months = silver.select(*PERIOD).distinct()
    return months.select(period_key().alias("date_key"), *PERIOD).withColumns(
        month_labels()
    )


def vehicle_dimension(silver: DataFrame) -> DataFrame:
    """Build the vehicle dimension with each vehicle's latest labels and ``last_seen`` month.

    Surrogate keys run from 1 to n in natural key order.
    """
    # Labels rarely change, so this hash aggregate greatly reduces the rows that max_by must sort.
    label_variants = silver.groupBy(*VEHICLE, *LABELS).agg(
        F.max(period_key()).alias("last_seen")
    )
    return _assign_surrogate_keys(_latest_labels(label_variants, "last_seen")).select(
        *VEHICLE_COLUMNS, "last_seen"
    )


def get_latest_row_candidates(silver: DataFrame) -> DataFrame:
    """Return the rows of each vehicle's latest month, plus a few Bloom filter false positives.

    These yield the same vehicle dimension as the full table. Silver is laid out by month, so every
    scan task sees most vehicles and would shuffle all their labels. Finding the latest months
    first avoids that, at the cost of scanning ``silver`` twice.
    """
    latest_months = (
        _select_vehicle_months(silver)
        .groupBy(*VEHICLE)
        .agg(F.max("_month").alias("_month"))
    )
    return _prefilter_by_vehicle_month(silver, latest_months)


def build_vehicles_and_months(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vehicle dimension and the ``date_key`` of every month.

    As in ``get_latest_row_candidates``, the first scan of ``silver`` shuffles no labels. The same
    scan also finds the distinct months.
    """
    latest_months = checkpoint(
        _select_vehicle_months(silver)
        .withColumn("date_key", col("_month"))
        .groupingSets([list(VEHICLE), ["date_key"]], *VEHICLE, "date_key")
        .agg(F.max("_month").alias("_month"))
    )
    candidates = _prefilter_by_vehicle_month(
        silver, latest_months.filter("date_key IS NULL")
    )
    return vehicle_dimension(candidates), latest_months.select("date_key").dropna()


def exclude_months(silver: DataFrame, months: DataFrame) -> DataFrame:
    """Drop Silver rows whose month is a ``date_key`` in ``months``, which has one row per month."""
    return silver.join(broadcast(months), period_key() == col("date_key"), "left_anti")


def build_price_facts(
    silver: DataFrame, vehicles: DataFrame, rows_per_year: Mapping[int, int]
) -> DataFrame:
    """Build one fact per Silver row; ``rows_per_year`` must cover every year in ``silver``.

    Each partition holds one hash bucket of codes for one year, along with their vehicle keys, so
    a single shuffle serves both the join and the write by month. A vehicle has at most one row
    per month, so there are no hot keys.
    """
    rows_per_core = (
        sum(rows_per_year.values())
        / silver.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_partition = min(
        max(rows_per_core, _MIN_FACTS_PER_TASK), _MAX_FACTS_PER_TASK
    )
    partition_exprs, num_partitions = {}, 0
    for year, row_count in sorted(rows_per_year.items()):
        num_buckets = ceil(row_count / rows_per_partition)
        partition_exprs[year] = f"{num_partitions} + pmod(hash(codigo), {num_buckets})"
        num_partitions += num_buckets
    cases = " ".join(
        f"WHEN {year} THEN {expr}" for year, expr in partition_exprs.items()
    )
    partition_id = F.expr(f"CASE ano_referencia {cases} END AS _task")
    exploded_partition_id = F.expr(
        f"explode(array({', '.join(partition_exprs.values())})) AS _task"
    )
    prices = silver.select(
        *VEHICLE, "valor_centavos", period_key().alias("date_key"), partition_id
    )
    keys = vehicles.select(*VEHICLE, "vehicle_key", exploded_partition_id)
    prices, keys = (
        df.repartitionById(num_partitions, "_task") for df in (prices, keys)
    )
    join_condition = " AND ".join(
        ["p._task = k._task", *(f"p.{name} <=> k.{name}" for name in VEHICLE)]
    )
    joined = prices.alias("p").join(
        keys.alias("k").hint("shuffle_hash"), F.expr(join_condition), "left"
    )
    return joined.select("date_key", "vehicle_key", "valor_centavos")


def merge_vehicles(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert Silver rows from unprocessed months into the vehicle dimension.

    Existing vehicles keep their surrogate keys, and new keys continue from the current maximum.
    Labels are overwritten only by those of a later month. ``change`` marks each row as inserted,
    updated or unchanged.
    """
    labels = struct(*LABELS)
    recency = struct("last_seen", "source_index")
    # Materialize the incoming vehicles: both branches read them, and they are far smaller than Silver.
    incoming = written_table(
        _latest_labels(silver.withColumn("last_seen", period_key()), recency)
    )
    joined = join_on(
        stored.select(*VEHICLE, "vehicle_key", "last_seen", labels.alias("old")),
        incoming.select(
            *VEHICLE,
            struct(*VEHICLE).alias("arrived"),
            col("last_seen").alias("arrived_in"),
            labels.alias("new"),
        ),
        VEHICLE,
        "full",
    )
    existing_vehicles = (
        joined.filter("vehicle_key IS NOT NULL")
        .withColumn("labels", F.expr("if(arrived_in > last_seen, new, old)"))
        .selectExpr(
            "vehicle_key",
            *VEHICLE,
            "labels.*",
            "greatest(last_seen, arrived_in) AS last_seen",
            "if(labels = old, 'unchanged', 'updated') AS change",
        )
    )
    new_vehicles = joined.filter("vehicle_key IS NULL").selectExpr(
        "arrived.*", "new.*", "arrived_in AS last_seen", "'inserted' AS change"
    )
    max_key = stored.selectExpr("coalesce(max(vehicle_key), 0)").first()[0]
    inserted = _assign_surrogate_keys(new_vehicles, start=max_key + 1)
    return existing_vehicles.unionByName(inserted).select(
        *VEHICLE_COLUMNS, "last_seen", "change"
    )


def remap_keys(old_vehicles: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Map each vehicle's old surrogate key to its key after a rebuild that adds ``new_silver``."""
    incoming = new_silver.selectExpr(*VEHICLE, "bigint(NULL) AS vehicle_key")
    vehicles = (
        old_vehicles.select(*VEHICLE, "vehicle_key")
        .unionByName(incoming)
        .groupBy(*VEHICLE)
        .agg(F.max("vehicle_key").alias("old_key"))
    )
    return _assign_surrogate_keys(vehicles).selectExpr(
        "vehicle_key AS new_key", "old_key", *VEHICLE
    )


def build_label_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per vehicle, starting a new version whenever its labels change.

    A vehicle has at most one Silver row per month, which bounds the window partitions. All steps
    reuse a single shuffle by vehicle.
    """
    vehicle_window = Window.partitionBy(*VEHICLE).orderBy("date_key")
    labels = struct(*LABELS)
    return (
        silver.select(*VEHICLE, *LABELS, period_key().alias("date_key"))
        .withColumns(
            {
                "relabelled": ~labels.eqNullSafe(lag(labels).over(vehicle_window)),
                "is_last": lead("date_key").over(vehicle_window).isNull(),
            }
        )
        .withColumn("version", count_if("relabelled").over(vehicle_window).cast("int"))
        .groupBy(*VEHICLE, "version", *LABELS)
        .agg(
            F.min("date_key").alias("first_period"),
            F.max("date_key").alias("last_period"),
            count("*").alias("months"),
            bool_or("is_last").alias("is_current"),
        )
    )


def _select_vehicle_months(silver: DataFrame) -> DataFrame:
    """Select the vehicle's natural key and ``_month`` from every row, repartitioned by code.

    On a large table each task reads at most one month, so partial aggregation would not reduce the
    row count. It would only scatter vehicles that share a code, which compress well when adjacent.
    """
    return silver.select(*VEHICLE, period_key().alias("_month")).repartition("codigo")


def _prefilter_by_vehicle_month(silver: DataFrame, ends: DataFrame) -> DataFrame:
    """Keep rows whose vehicle and ``_month`` are in ``ends``, plus Bloom filter false positives."""
    with_month = silver.withColumn("_month", period_key())
    flagged = with_bloom_filter_flag(
        with_month, ends, [*VEHICLE, "_month"], "_may_be_last"
    )
    return flagged.filter("_may_be_last").drop("_month", "_may_be_last")


def _latest_labels(rows: DataFrame, recency: Column | str) -> DataFrame:
    latest = max_by(struct(*LABELS, "last_seen"), recency).alias("latest")
    return rows.groupBy(*VEHICLE).agg(latest).select(*VEHICLE, "latest.*")


def _assign_surrogate_keys(vehicles: DataFrame, start: int = 1) -> DataFrame:
    """Assign surrogate keys in natural key order, with null model years (new vehicles) last."""
    return with_row_number(
        vehicles, [asc_nulls_last(name) for name in VEHICLE], "vehicle_key", start
    )
