"""Directory layout of a lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

from motorlake.errors import LakeError
from motorlake.session import new_work_path
from motorlake.sources.landing import LandingZone
from motorlake.sources.storage import StagingArea, Storage

HISTORY = "bronze/historical"
MONTHLY = "bronze/monthly"
SILVER = "silver"
QUARANTINE = "quarantine"
DUPLICATES = "duplicates"
GOLD = "gold"
DATES = f"{GOLD}/dim_date"
VEHICLES = f"{GOLD}/dim_vehicle"
FACTS = f"{GOLD}/fct_prices"
STAR_TABLES = (DATES, VEHICLES, FACTS)
CATALOG = f"{GOLD}/catalog.json"
# One marker per month changed since the last build. Stored under Gold, so a rebuild clears it.
STALE_MARKER = f"{GOLD}/outdated"
# Layers whose root can be overridden, keyed by the name used in ``Lake.locations``.
LAYERS = {
    "history": HISTORY,
    "monthly": MONTHLY,
    "silver": SILVER,
    "quarantine": QUARANTINE,
    "duplicates": DUPLICATES,
    "catalog": CATALOG,
    "gold": GOLD,
}


@dataclass(frozen=True)
class Lake:
    """A Spark session and a lake's root directory. Concurrent writers are not supported.

    ``locations`` overrides the root of individual ``LAYERS``, on any file system.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_layers := sorted(self.locations.keys() - LAYERS.keys()):
            raise LakeError(
                f"{unknown_layers[0]} is no layer. Choose from {', '.join(LAYERS)}."
            )

    @cached_property
    def storage(self) -> Storage:
        """The client for the lake's file systems."""
        return Storage(self.spark)

    @cached_property
    def landing(self) -> LandingZone:
        """The landing zone for monthly Bronze files."""
        return LandingZone(self.spark, self.path(MONTHLY))

    def root_of(self, rel_path: str) -> str:
        """Return the root for a lake-relative path, applying any layer override."""
        for layer, layer_path in LAYERS.items():
            if layer in self.locations and f"{rel_path}/".startswith(f"{layer_path}/"):
                return self.locations[layer]
        return self.root

    def path(self, rel_path: str) -> str:
        """Resolve a lake-relative path to a full path."""
        return f"{self.root_of(rel_path)}/{rel_path}"

    def mark(self, marker_dir: str, month: int) -> None:
        """Create a marker file for a month key in ``marker_dir``, unless it already exists."""
        if not self.has(f"{marker_dir}/{month}"):
            self.storage.write_text(self.path(f"{marker_dir}/{month}"), "")

    def marked(self, marker_dir: str) -> list[int]:
        """Return the month keys that have a marker file in ``marker_dir``."""
        return [
            int(name)
            for name in self.storage.names(self.path(marker_dir))
            if name.isdigit()
        ]

    def has(self, rel_path: str) -> bool:
        """Return whether a lake-relative path exists."""
        return self.storage.exists(self.path(rel_path))

    def staging(self) -> StagingArea:
        """Create a staging area for publishing output to the lake."""
        return StagingArea(self.spark, self.root_of)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create a lake in the shared directory, for trial runs that must not modify a real one."""
    return Lake(spark, new_work_path(spark, "lake"))
