"""Brand and model name queries over the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.naming import controlled, lineage
from motorlake.operators.checkpoints import written_table
from motorlake.quality.triage import ValidationResult
from motorlake.session import run_concurrently
from motorlake.sources.tables import read_history


def brand_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling to the most frequent spelling linked to it by shared codes."""
    return lineage.group_brand_spellings(read_history(spark, data_dir))


def model_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each code to its lineage: the group of codes linked by shared model names."""
    return lineage.build_code_lineages(read_history(spark, data_dir))


def label_canonicalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published brand and model with its canonical names and resolved row count."""
    return controlled.names_with_effect(
        *_build_quarantine_and_canonical_names(spark, data_dir)
    )


def spelling_collision_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that can be released from quarantine after name canonicalization."""
    return controlled.get_releasable_rows(
        *_build_quarantine_and_canonical_names(spark, data_dir)
    )


def _build_quarantine_and_canonical_names(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    history = read_history(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: written_table(ValidationResult(history, stored=False).quarantine),
        lambda: controlled.build_controlled_names(history),
    )
