"""Profiling of how each vehicle code's labels change over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from motorlake.operators.checkpoints import checkpoint
from motorlake.operators.joins import lookup_join
from motorlake.operators.numbering import top_n_rows
from motorlake.profiling.columns import summary_stats_exprs
from motorlake.schema import LABELS

_DESCRIPTIVE_COLUMNS = (*LABELS, "sigla_combustivel")


def profile_label_cardinality(bronze: DataFrame) -> DataFrame:
    """Summarize the number of distinct labels per code for each descriptive column."""
    profiles = ", ".join(
        f"struct('{name}' AS column_name, {', '.join(summary_stats_exprs(name))},"
        f" count_if({name} > 1) AS codes_with_several)"
        for name in _DESCRIPTIVE_COLUMNS
    )
    return (
        bronze.filter("codigo IS NOT NULL")
        .select("codigo", *_DESCRIPTIVE_COLUMNS)
        .distinct()
        .groupBy("codigo")
        .agg(
            *(
                expr(f"count(DISTINCT {name}) AS {name}")
                for name in _DESCRIPTIVE_COLUMNS
            )
        )
        .selectExpr(f"array({profiles}) AS profiles")
        .selectExpr("inline(profiles)")
    )


def find_brand_conflicts(bronze: DataFrame) -> DataFrame:
    """For codes with multiple brand spellings, return each spelling's count and year range."""
    return _count_conflicting_labels(bronze, "nome_marca")


def find_model_conflicts(bronze: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` conflicting model names, by code and then descending frequency."""
    name_counts = _count_conflicting_labels(bronze, "nome_modelo").drop(
        "first_year", "last_year"
    )
    return top_n_rows(
        name_counts, ["codigo", desc("occurrences"), "nome_modelo"], limit, "place"
    )


def find_fuel_conflicts(bronze: DataFrame) -> DataFrame:
    """For vehicle codes with multiple fuel codes, return each fuel's count and year range."""
    fuel_counts = _count_conflicting_labels(
        bronze, "sigla_combustivel", "nome_combustivel"
    )
    return fuel_counts.filter("nome_combustivel IS NOT NULL")


def _count_conflicting_labels(
    bronze: DataFrame, label: str, *extra_columns: str
) -> DataFrame:
    label_counts = checkpoint(
        bronze.filter(f"codigo IS NOT NULL AND {label} IS NOT NULL")
        .groupBy("codigo", label, *extra_columns)
        .agg(
            expr("count(*) AS occurrences"),
            expr("min(ano_referencia) AS first_year"),
            expr("max(ano_referencia) AS last_year"),
        )
    )
    codes = label_counts.groupBy("codigo").agg(
        expr(f"min({label}) <> max({label}) AS several")
    )
    return lookup_join(label_counts, codes.filter("several"), ["codigo"], "left_semi")
