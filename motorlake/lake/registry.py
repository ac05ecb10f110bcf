"""A vehicle dimension with stable surrogate keys, for consumers that store them.

The star schema regenerates its vehicle keys on every build. The registry is upserted instead and
tracks processed months, so it needs only the new rows and ignores replayed ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from motorlake.errors import OutputExistsError
from motorlake.functions.periods import period_key
from motorlake.lake.layout import Lake
from motorlake.operators.checkpoints import measure
from motorlake.schema import LABELS, PERIOD, VEHICLE, VEHICLE_SCHEMA
from motorlake.session import run_concurrently
from motorlake.star.dimensions import (
    get_latest_row_candidates,
    merge_vehicles,
    exclude_months,
    build_vehicles_and_months,
)

_REGISTRY = "vehicle_registry"
_VEHICLES = f"{_REGISTRY}/vehicles"
_MONTHS = f"{_REGISTRY}/months"


def initialize_registry(lake: Lake, silver: DataFrame) -> None:
    """Initialize the registry with the vehicle dimension built from the given Silver rows."""
    if lake.has(_REGISTRY):
        raise OutputExistsError(
            f"{lake.path(_REGISTRY)} exists; merge into it instead."
        )
    vehicles, months = build_vehicles_and_months(silver)
    _write_registry(lake, vehicles.withColumn("change", lit("unchanged")), months)


def merge_into_registry(lake: Lake, silver: DataFrame) -> bool:
    """Upsert vehicles from unprocessed Silver months; return False if there are no new rows."""
    processed_months = lake.spark.read.schema("date_key int").parquet(
        lake.path(_MONTHS)
    )
    batch = measure(
        exclude_months(silver, processed_months).select(
            "source_index", *VEHICLE, *LABELS, *PERIOD
        )
    )
    if batch.rows:
        months = processed_months.union(batch.table.select(period_key())).distinct()
        _write_registry(
            lake,
            merge_vehicles(read_registry(lake), get_latest_row_candidates(batch.table)),
            months,
        )
    return batch.rows > 0


def read_registry(lake: Lake) -> DataFrame:
    """Read the vehicles, with ``last_seen`` and the ``change`` type from the latest merge."""
    schema = f"{VEHICLE_SCHEMA}, last_seen int, change string"
    return lake.spark.read.schema(schema).parquet(lake.path(_VEHICLES))


def _write_registry(lake: Lake, vehicles: DataFrame, months: DataFrame) -> None:
    with lake.staging() as staging:
        run_concurrently(
            lake.spark,
            lambda: vehicles.write.parquet(staging.path(_VEHICLES)),
            lambda: months.write.parquet(staging.path(_MONTHS)),
        )
        staging.publish(_REGISTRY, replace=True)
