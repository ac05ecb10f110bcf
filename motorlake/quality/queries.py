"""Cleaning and data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.quality import monitors, report
from motorlake.quality.triage import ValidationResult, duplicate_rows, trusted_rows
from motorlake.sources.landing import is_price_file
from motorlake.sources.tables import read_raw_prices, read_history, read_monthly


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted history rows, with types cast but values otherwise unchanged."""
    return trusted_rows(read_history(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid and conflicting history rows, each with all the rules it violates."""
    return ValidationResult(read_history(spark, data_dir), stored=False).quarantine


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact duplicates removed from the history, each linked to the retained row."""
    return duplicate_rows(read_history(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each quality rule over the full history."""
    return report.build_quality_report(
        read_raw_prices(spark, data_dir, "bronze_history")
    )


def dq_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each quality rule separately for every price file."""
    price_files = read_raw_prices(spark, data_dir, "bronze_monthly").filter(
        is_price_file()
    )
    return report.build_quality_report(price_files, ["file_name"]).select(
        "file_name", "rule", "passed", "invalid_rows", "effective_action"
    )


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each formatted price in the history and compare it with the numeric price."""
    return report.audit_formatted_prices(read_history(spark, data_dir))


def fuel_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of each fuel code, flagging codes that have more than one."""
    return report.audit_fuel_names(read_history(spark, data_dir))


def vehicle_type_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per vehicle type, reporting unknown types and codes whose type changes."""
    return monitors.monitor_vehicle_types(read_history(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly landed months, flagging volume changes outside the historical range."""
    price_files = read_monthly(spark, data_dir).filter(is_price_file())
    return monitors.detect_volume_anomalies(read_history(spark, data_dir), price_files)
