"""Query entry points that run the models on the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.learning.depreciation import fit_depreciation
from motorlake.learning.prices import predict_held_out
from motorlake.learning.segments import segment_brands
from motorlake.star.model import read_star


def price_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for the vehicles in the price model's holdout set."""
    return predict_held_out(read_star(spark, data_dir))


def depreciation_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depreciation by vehicle type and brand for the selected month."""
    return fit_depreciation(read_star(spark, data_dir))


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the selected month's brands into four segments by vehicle count and median price."""
    return segment_brands(read_star(spark, data_dir))
