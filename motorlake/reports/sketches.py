"""Single-pass, fixed-memory approximate aggregations, for when exact ones are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from motorlake.functions.periods import explode_time_buckets
from motorlake.schema import PERIOD
from motorlake.sources.storage import StagingArea
from motorlake.star.facts import QUARTILES
from motorlake.star.model import Star

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def estimate_quartiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quartiles by type and year, by type, and overall, within ``rank_error``."""
    fractions = [statistic.fraction for statistic in QUARTILES.values()]
    quartiles = percentile_approx("valor_centavos", fractions, round(1 / rank_error))
    return (
        star.facts()
        .rows.rollup("tipo_veiculo", "ano_referencia")
        .agg(
            count("*").alias("rows"),
            *((quartiles[i] / 100).alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def write_coverage_sketches(star: Star, root: str) -> DataFrame:
    """Write and return monthly fact counts and HyperLogLog sketches of vehicles and codes."""
    spark = star.prices.sparkSession
    sketches = (
        star.facts()
        .rows.groupBy(*PERIOD)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("vehicle_key", _HLL_LG_CONFIG_K).alias("vehicles"),
            # Hash the code first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("codigo"), _HLL_LG_CONFIG_K).alias("codes"),
        )
    )
    with StagingArea(spark, root) as staging:
        sketches.write.parquet(staging.path("coverage_sketches"))
        staging.publish("coverage_sketches", replace=True)
    return spark.read.schema(sketches.schema).parquet(f"{root}/coverage_sketches")


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct vehicles and codes per period and overall."""
    return (
        explode_time_buckets(sketches, with_total=True)
        .groupBy("grain", "bucket_start")
        .agg(
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
            hll_sketch_estimate(hll_union_agg("codes")).alias("approx_codes"),
        )
    )
