"""SQL catalog: views over Silver and the star schema, and their reconciliation record.

Views are session-scoped and copy no data. Only the latest reconciliation result is persisted, so
any session can open a verified lake without verifying it again.
"""

import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from motorlake.errors import IncompleteLakeError, IntegrityError
from motorlake.functions.periods import period_key
from motorlake.lake.gold import (
    StarBuildResult,
    repartition_by_vehicle,
    read_star,
    require_current_star,
)
from motorlake.lake.layout import CATALOG, Lake
from motorlake.lake.silver import read_silver
from motorlake.operators.grouping import merge_aggregates
from motorlake.session import run_concurrently
from motorlake.star.integrity import KEY_VIOLATION_COLUMNS, audit_keys
from motorlake.star.model import Star
from motorlake.star.views import ANALYTICAL_VIEWS, TABLE_VIEWS, VIEWS, register_views

_log = logging.getLogger(__name__)

SILVER_VIEW = "silver_prices"
RECONCILIATION_SCHEMA = (
    "silver_rows bigint, fact_rows bigint, row_counts_match boolean, date_rows bigint,"
    " vehicle_rows bigint, silver_first_period int, silver_last_period int, gold_first_period int,"
    " gold_last_period int, periods_match boolean, "
    + "".join(f"{column} bigint, " for column in KEY_VIOLATION_COLUMNS)
    + "referential_integrity_passed boolean"
)


def refresh_catalog(lake: Lake, build_result: StarBuildResult | None = None) -> dict:
    """Register all views, reconcile Silver with the star schema, and persist the result.

    Metrics come from this job's ``build_result`` if given, and are otherwise computed from the
    views. Returns the fields of ``RECONCILIATION_SCHEMA``. A failed check removes the catalog.
    """
    star = _register_tables(lake)
    metrics, _ = run_concurrently(
        lake.spark,
        lambda: (
            build_result.checks if build_result else _collect_layer_metrics(lake.spark)
        ),
        lambda: register_views(star, ANALYTICAL_VIEWS),
    )
    bounds = ("first_period", "last_period")
    result = metrics | {
        "row_counts_match": metrics["silver_rows"] == metrics["fact_rows"],
        "periods_match": all(
            metrics[f"silver_{bound}"] == metrics[f"gold_{bound}"] for bound in bounds
        ),
    }
    with lake.staging() as staging:
        if failures := _get_failure_messages(result):
            staging.archive(CATALOG)
            raise IntegrityError(" ".join(failures))
        record = {"views": [SILVER_VIEW, *VIEWS], "reconciliation": result}
        staging.write_text(staging.path(CATALOG), json.dumps(record, indent=2))
        staging.publish(CATALOG, replace=True)
    _log.info("Verified the catalog: %s", result)
    return result


def open_catalog(lake: Lake) -> list[str]:
    """Register the views of a verified, up-to-date lake in the session and return their names."""
    if not lake.has(CATALOG):
        raise IncompleteLakeError(
            f"{lake.root} has no verified catalog; run the lake first."
        )
    require_current_star(lake)
    register_views(_register_tables(lake), ANALYTICAL_VIEWS)
    return [SILVER_VIEW, *VIEWS]


def _collect_layer_metrics(spark: SparkSession) -> dict:
    dates = spark.table("dim_date")
    star = Star(dates, dates, spark.table("dim_vehicle"), spark.table("fct_prices"))
    silver_metrics = spark.table(SILVER_VIEW).agg(
        count("*").alias("silver_rows"),
        F.min(period_key()).alias("silver_first_period"),
        F.max(period_key()).alias("silver_last_period"),
    )
    gold_metrics = dates.agg(
        F.min(period_key()).alias("gold_first_period"),
        F.max(period_key()).alias("gold_last_period"),
    )
    audit = audit_keys(repartition_by_vehicle(star, star.prices.count()))
    return merge_aggregates([silver_metrics, gold_metrics, audit]).first().asDict()


def _register_tables(lake: Lake) -> Star:
    star = read_star(lake)
    read_silver(lake).createOrReplaceTempView(SILVER_VIEW)
    register_views(star, TABLE_VIEWS)
    return star


def _get_failure_messages(result: dict) -> list[str]:
    violations = ", ".join(
        f"{name}={result[name]}" for name in KEY_VIOLATION_COLUMNS if result[name]
    )
    messages = {
        "row_counts_match": "Silver has {silver_rows} rows, the star {fact_rows}.",
        "periods_match": "Silver and the star cover different months.",
        "referential_integrity_passed": f"The star has faulty keys: {violations}.",
    }
    return [
        template.format(**result)
        for check, template in messages.items()
        if not result[check]
    ]
