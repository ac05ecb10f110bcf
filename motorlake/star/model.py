"""Read, filter and join the tables of a stored star schema."""

from dataclasses import dataclass, field, replace
from functools import cached_property
from math import ceil
from threading import RLock
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from motorlake.functions.money import price_band
from motorlake.operators.checkpoints import total_bytes
from motorlake.operators.joins import (
    PARTITION_ID_SALT,
    find_hot_keys,
    can_broadcast,
    salted_join,
)
from motorlake.schema import DATE_SCHEMA, PRICE_SCHEMA, VEHICLE_COLUMNS, VEHICLE_SCHEMA
from motorlake.sources.tables import table_path
from motorlake.star.facts import Facts

_MOST_PRICES_PER_TASK = 500_000


@dataclass(frozen=True)
class Star:
    """The date, vehicle and price tables, with any slicer filters applied.

    ``calendar`` is the unfiltered date dimension, used for prior-period comparisons; ``dates``
    holds the selected months. Both have one row per month and can be broadcast. Prices with no
    matching month or vehicle are excluded from the facts, and duplicate prices are kept.

    Each instance lazily computes and caches four statistics: the latest month, the vehicle
    dimension's size and, if that is too large to broadcast, the hot keys and the price row count.
    """

    calendar: DataFrame
    dates: DataFrame
    vehicles: DataFrame
    prices: DataFrame
    _looking: RLock = field(
        default_factory=RLock, init=False, repr=False, compare=False
    )

    @classmethod
    def read(cls, spark: SparkSession, dates: str, vehicles: str, prices: str) -> Self:
        """Read the three tables from the given paths."""
        calendar = spark.read.schema(DATE_SCHEMA).parquet(dates)
        facts = spark.read.schema(PRICE_SCHEMA).parquet(prices)
        return cls(
            calendar=calendar,
            dates=calendar,
            vehicles=spark.read.schema(VEHICLE_SCHEMA).parquet(vehicles),
            prices=facts.select("date_key", "vehicle_key", "valor_centavos"),
        )

    def sliced(
        self,
        first_month: int | None = None,
        last_month: int | None = None,
        **choices: Any,
    ) -> Self:
        """Filter the star schema by an inclusive range of month keys and by attribute values.

        Each keyword names a vehicle or price band column and takes one value or a list of values:
        ``star.sliced(202401, 202406, tipo_veiculo="carro", nome_combustivel=["Flex", "GNV"])``.
        """
        dates = self.dates
        vehicles = self.vehicles
        prices = self.prices
        if first_month is not None:
            dates = dates.filter(col("date_key") >= first_month)
        if last_month is not None:
            dates = dates.filter(col("date_key") <= last_month)
        bands = price_band()
        for name, selection in choices.items():
            if name in VEHICLE_COLUMNS:
                vehicles = vehicles.filter(_is_one_of(col(name), selection))
            elif name in bands:
                prices = prices.filter(_is_one_of(bands[name], selection))
            else:
                raise ValueError(f"Cannot slice by {name}.")
        return replace(self, dates=dates, vehicles=vehicles, prices=prices)

    def prices_in(self, months: DataFrame | None = None) -> DataFrame:
        """Join prices to the matching rows of ``months``.

        ``months`` is derived from the calendar and defaults to the selected dates. Its keys are
        also pushed down to the scan to prune the other months.
        """
        months = self.dates if months is None else months
        return self._pruned_to(months).join(broadcast(months), "date_key")

    def facts(
        self, months: DataFrame | None = None, spread_by: str = PARTITION_ID_SALT
    ) -> Facts:
        """Join prices to the vehicle dimension and, as in ``prices_in``, to ``months``.

        Each price is joined to its vehicle once, however many rows of ``months`` it then matches.
        ``spread_by`` is the salt expression that distributes a hot key's prices across partitions.
        """
        months = self.dates if months is None else months
        vehicle_prices = self._with_vehicles(self._pruned_to(months), spread_by)
        return Facts(vehicle_prices.join(broadcast(months), "date_key"))

    def undated_facts(self) -> Facts:
        """Return all prices with a matching vehicle, without joining the date dimension."""
        return Facts(self._with_vehicles(self.prices))

    def closing_facts(self) -> Facts:
        """Return the facts for the last selected month."""
        with self._looking:
            return self._closing_month.undated_facts()

    def latest_facts(self) -> Facts:
        """Return the facts for the latest month with prices, even if the date dimension lacks it."""
        with self._looking:
            return self._latest_month.undated_facts()

    @cached_property
    def _has_few_vehicles(self) -> bool:
        """Whether the uncompressed vehicle dimension is small enough to broadcast."""
        (size_bytes,) = self.vehicles.agg(total_bytes(self.vehicles)).first()
        return can_broadcast(self.vehicles.sparkSession, size_bytes)

    @cached_property
    def _closing_month(self) -> Self:
        return self._only(
            max((row.date_key for row in self.dates.collect()), default=None)
        )

    @cached_property
    def _latest_month(self) -> Self:
        """A copy with prices filtered to their latest month.

        Earlier months are scanned only if there are no prices in or after the calendar's last month.
        """
        max_date_key = max((row.date_key for row in self.calendar.collect()), default=0)
        for prices in (
            self.prices.filter(col("date_key") >= max_date_key),
            self.prices,
        ):
            if (month := prices.agg(F.max("date_key")).first()[0]) is not None:
                break
        return self._only(month)

    @cached_property
    def _hot_vehicles(self) -> DataFrame | None:
        return find_hot_keys(self.prices, ["vehicle_key"])

    @cached_property
    def _join_tasks(self) -> int:
        """The number of partitions for the vehicle join, based on the price row count.

        Spark would size partitions by shuffle bytes, only about a dozen per price. But the same
        task then replicates each price for every period, subtotal and statistic, and aggregates
        the result in memory.
        """
        cores = self.prices.sparkSession.sparkContext.defaultParallelism
        return max(cores, ceil(self.prices.count() / _MOST_PRICES_PER_TASK))

    def _pruned_to(self, months: DataFrame) -> DataFrame:
        if months is self.calendar:
            return self.prices
        keys = {row.date_key for row in months.select("date_key").collect()} - {None}
        return self.prices.filter(
            f"date_key IN ({', '.join(map(str, sorted(keys))) or 'NULL'})"
        )

    def _only(self, month: int | None) -> Self:
        return replace(self, prices=self.prices.filter(col("date_key") == lit(month)))

    def _with_vehicles(
        self, prices: DataFrame, spread_by: str = PARTITION_ID_SALT
    ) -> DataFrame:
        join_keys = ["vehicle_key"]
        with self._looking:
            if self._has_few_vehicles:
                return prices.join(broadcast(self.vehicles), join_keys)
            hot_keys = self._hot_vehicles
            num_partitions = self._join_tasks
        # Without the hint, Spark would broadcast a dimension that is small only when compressed.
        vehicles = self.vehicles.hint("merge")
        return salted_join(
            prices,
            vehicles,
            join_keys,
            hot_keys,
            nulls_match=False,
            spread_by=spread_by,
            tasks=num_partitions,
        )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read ``star_dates``, ``star_vehicles`` and ``star_prices`` from a data directory."""
    tables = ("star_dates", "star_vehicles", "star_prices")
    return Star.read(spark, *(table_path(data_dir, name) for name in tables))


def _is_one_of(column: Column, selection: Any) -> Column:
    values = (
        list(selection) if isinstance(selection, list | tuple | set) else [selection]
    )
    condition = column.isin([value for value in values if value is not None])
    return condition | column.isNull() if None in values else condition
