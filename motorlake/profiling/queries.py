"""Profiling queries over the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.profiling import columns, grain, labels
from motorlake.sources.tables import read_history


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each source column."""
    return columns.count_nulls(read_history(spark, data_dir))


def zero_km_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ``zero_km`` against missing model year to check that they always agree."""
    return columns.crosstab_zero_km_by_missing_year(read_history(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and month-over-month change, flagging missing months."""
    return columns.volume_by_month(read_history(spark, data_dir))


def history_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline statistics for monthly volume, its change and the model-year gap."""
    return columns.compute_baselines(read_history(spark, data_dir))


def code_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct codes and each type of code format violation."""
    return columns.profile_codes(read_history(spark, data_dir))


def grain_uniqueness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grain uniqueness violations, split into exact duplicates and conflicting rows."""
    return grain.profile_uniqueness(read_history(spark, data_dir))


def grain_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the number of rows per duplicate grain key."""
    return grain.group_size_histogram(read_history(spark, data_dir))


def collision_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-key column, count the grain keys with conflicting values."""
    return grain.count_varying_columns(read_history(spark, data_dir))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of distinct labels per code for each descriptive column."""
    return labels.profile_label_cardinality(read_history(spark, data_dir))


def brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand spellings of codes that have more than one."""
    return labels.find_brand_conflicts(read_history(spark, data_dir))


def model_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 model names of codes that have more than one."""
    return labels.find_model_conflicts(read_history(spark, data_dir))


def fuel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel types of vehicle codes that have more than one."""
    return labels.find_fuel_conflicts(read_history(spark, data_dir))
