"""Gold layer: the star schema, fully rebuilt from Silver or extended incrementally by month."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from motorlake.errors import OutputExistsError, IncompleteLakeError, IntegrityError
from motorlake.functions.periods import format_months, find_missing_months
from motorlake.lake.layout import (
    CATALOG,
    DATES,
    FACTS,
    GOLD,
    STALE_MARKER,
    STAR_TABLES,
    VEHICLES,
    Lake,
)
from motorlake.lake.silver import read_silver, validate_partitions
from motorlake.operators.checkpoints import create_small_df
from motorlake.schema import VEHICLE_COLUMNS, VEHICLE_SCHEMA
from motorlake.session import run_concurrently
from motorlake.sources.storage import StagingArea
from motorlake.star.dimensions import (
    build_date_dimension,
    get_latest_row_candidates,
    merge_vehicles,
    build_price_facts,
    vehicle_dimension,
)
from motorlake.star.integrity import KEY_VIOLATION_COLUMNS, audit_keys
from motorlake.star.model import Star

_log = logging.getLogger(__name__)

_EXTENDED_FROM = f"{STALE_MARKER}/extended_from"
# Each audit task aggregates its fact rows in memory; this many rows take a few hundred MB.
_MOST_AUDITED_PER_TASK = 1_000_000


@dataclass(frozen=True)
class StarBuildResult:
    """Row counts and first and last month keys of a published star schema.

    ``checks`` holds all Silver and Gold metrics collected before publishing.
    """

    date_rows: int
    vehicle_rows: int
    fact_rows: int
    first_period: int
    last_period: int
    checks: dict = field(default_factory=dict, compare=False, repr=False)


def star_is_current(lake: Lake) -> bool:
    """Return whether all three tables exist and Silver has not changed since they were built."""
    return all(map(lake.has, STAR_TABLES)) and not lake.has(STALE_MARKER)


def require_no_existing_star(lake: Lake) -> None:
    """Raise if any star schema table already exists."""
    if any(map(lake.has, STAR_TABLES)):
        raise OutputExistsError(
            f"{lake.path(GOLD)} already holds a star; ask for overwrite."
        )


def require_current_star(lake: Lake) -> None:
    """Raise if the star schema is stale because Silver has changed since it was built."""
    if changed_months := lake.marked(STALE_MARKER):
        raise IncompleteLakeError(
            f"The star is out of date for {format_months(changed_months)}; run the lake first."
        )


def read_star(lake: Lake) -> Star:
    """Read the published star schema, raising if any of its tables is missing."""
    if missing := [table for table in STAR_TABLES if not lake.has(table)]:
        raise IncompleteLakeError(f"The star lacks tables: {', '.join(missing)}")
    return Star.read(lake.spark, *map(lake.path, STAR_TABLES))


def build_star(lake: Lake, overwrite: bool = False) -> StarBuildResult:
    """Build the three tables from Silver using the write-audit-publish pattern.

    Surrogate keys are regenerated, so they are comparable only within one build.
    """
    if not overwrite:
        require_no_existing_star(lake)
    silver, partitions = _read_contiguous_silver(lake)
    with lake.staging() as staging:
        _write_star(
            staging,
            silver,
            partitions,
            lambda: vehicle_dimension(get_latest_row_candidates(silver)),
        )
        result = _validate_star(
            Star.read(lake.spark, *map(staging.path, STAR_TABLES)), partitions
        )
        _invalidate_catalog(lake)
        staging.publish(GOLD, replace=True)
    _log.info("Published the star: %s", result)
    return result


def extend_star(lake: Lake) -> StarBuildResult | None:
    """Append newer Silver months to the star schema, preserving existing facts and vehicle keys.

    Returns None if there are no new months, and raises if an earlier month has changed. The stale
    marker is cleared last, so readers see the three tables change together and an interrupted
    job can be rerun.
    """
    star = read_star(lake)
    changed_months = lake.marked(STALE_MARKER)
    if not changed_months:
        return None
    last_month = get_last_complete_month(lake)
    if min(changed_months) <= last_month:
        raise IncompleteLakeError(
            f"{format_months(changed_months)} changed; the star needs a rebuild."
        )
    silver, partitions = _read_contiguous_silver(lake)
    new_rows = silver.filter(expr("year * 100 + month") > last_month)
    existing_vehicles = star.vehicles.withColumn("last_seen", lit(last_month))
    with lake.staging() as staging:
        _write_star(
            staging,
            new_rows,
            partitions,
            lambda: merge_vehicles(existing_vehicles, new_rows),
            after=last_month,
        )
        staged = Star.read(lake.spark, *map(staging.path, STAR_TABLES))
        prices = star.prices.filter(col("date_key") <= last_month).union(staged.prices)
        result = _validate_star(replace(staged, prices=prices), partitions)
        _invalidate_catalog(lake)
        lake.mark(_EXTENDED_FROM, last_month)
        for entry in staging.names(staging.path(FACTS)):
            if entry.startswith("date_key="):
                staging.publish(f"{FACTS}/{entry}", replace=True)
        for table in (VEHICLES, DATES):
            staging.publish(table, replace=True)
        staging.archive(STALE_MARKER)
    _log.info("Extended the star: %s", result)
    return result


def get_last_complete_month(lake: Lake) -> int:
    """Return the key of the last month fully loaded into the star schema."""
    if resume_months := lake.marked(_EXTENDED_FROM):
        return resume_months[0]
    return max(row.date_key for row in read_star(lake).calendar.collect())


def repartition_by_vehicle(star: Star, fact_count: int) -> Star:
    """Repartition a fact table of about ``fact_count`` rows by vehicle for the key audit.

    A vehicle appears at most once per month, so there is no key skew and map-side aggregation
    would only waste memory. Aggregating after the shuffle produces one count per vehicle.
    """
    parallelism = star.prices.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(fact_count / _MOST_AUDITED_PER_TASK))
    return replace(star, prices=star.prices.repartition(num_partitions, "vehicle_key"))


def _read_contiguous_silver(lake: Lake) -> tuple[DataFrame, list[Row]]:
    silver, partitions = run_concurrently(
        lake.spark, lambda: read_silver(lake), lambda: validate_partitions(lake)
    )
    if missing_months := find_missing_months([row.date_key for row in partitions]):
        raise IncompleteLakeError(
            f"Silver lacks months: {format_months(missing_months)}"
        )
    return silver, partitions


def _write_star(
    staging: StagingArea,
    silver: DataFrame,
    partitions: Sequence[Row],
    build_vehicles: Callable[[], DataFrame],
    after: int = 0,
) -> None:
    """Stage the date dimension for all ``partitions``, the vehicle dimension and the facts.

    Facts are built from ``silver``, which holds only the months later than ``after``.
    """
    spark = silver.sparkSession
    periods = (
        {"ano_referencia": row.year, "mes_referencia": row.month} for row in partitions
    )
    dates = build_date_dimension(
        create_small_df(spark, periods, "ano_referencia int, mes_referencia int")
    )
    rows_per_year = Counter()
    for row in partitions:
        if row.date_key > after:
            rows_per_year[row.year] += row.rows

    def write_vehicles_and_facts() -> None:
        build_vehicles().select(*VEHICLE_COLUMNS).write.parquet(staging.path(VEHICLES))
        vehicles = spark.read.schema(VEHICLE_SCHEMA).parquet(staging.path(VEHICLES))
        facts = build_price_facts(silver, vehicles, rows_per_year)
        facts.write.partitionBy("date_key").parquet(
            staging.path(FACTS), compression="zstd"
        )

    run_concurrently(
        spark,
        lambda: dates.write.parquet(staging.path(DATES)),
        write_vehicles_and_facts,
    )


def _validate_star(star: Star, partitions: Sequence[Row]) -> StarBuildResult:
    spark = star.prices.sparkSession
    silver_count = sum(row.rows for row in partitions)
    repartitioned = repartition_by_vehicle(star, silver_count)
    audit, dates = run_concurrently(
        spark, audit_keys(repartitioned).first, star.dates.collect
    )
    metrics = {"silver_rows": silver_count, **audit.asDict()}
    _require_audit_passed(audit, silver_count)
    for layer, months in (("silver", partitions), ("gold", dates)):
        metrics[f"{layer}_first_period"] = min(row.date_key for row in months)
        metrics[f"{layer}_last_period"] = max(row.date_key for row in months)
    row_counts = audit.date_rows, audit.vehicle_rows, audit.fact_rows
    return StarBuildResult(
        *row_counts, metrics["gold_first_period"], metrics["gold_last_period"], metrics
    )


def _invalidate_catalog(lake: Lake) -> None:
    """Archive the catalog record, which is valid only for the build that it verified."""
    with lake.staging() as staging:
        staging.archive(CATALOG)


def _require_audit_passed(audit: Row, silver_count: int) -> None:
    if audit.duplicate_fact_keys:
        raise IntegrityError(
            f"Silver holds a vehicle twice in one month, in {audit.duplicate_fact_keys} cases."
        )
    if violations := [
        f"{name}={audit[name]}" for name in KEY_VIOLATION_COLUMNS if audit[name]
    ]:
        raise IntegrityError(f"The new star has faulty keys: {', '.join(violations)}")
    if audit.fact_rows != silver_count:
        raise IntegrityError(
            f"{silver_count} Silver rows gave {audit.fact_rows} facts."
        )
