"""Group brand spellings by shared codes, and codes by shared names, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from motorlake.functions.text import IS_VALID_CODE
from motorlake.operators.checkpoints import checkpoint
from motorlake.operators.components import build_star_edges, with_component
from motorlake.operators.grouping import union_by_name
from motorlake.operators.joins import with_group_aggregates

_BRAND_MODEL_COLUMNS = ("nome_marca", "nome_modelo")


def group_brand_spellings(bronze: DataFrame) -> DataFrame:
    """Group brand spellings that share a code, and propose the most frequent one in each group.

    Returns one row per spelling. Grouping is transitive: A and C are the same brand if each
    shares a code with B.
    """
    code_brand_counts = checkpoint(
        bronze.filter(f"nome_marca IS NOT NULL AND {IS_VALID_CODE}")
        .groupBy("codigo", "nome_marca")
        .count()
    )
    spellings = code_brand_counts.groupBy("nome_marca").agg(expr("sum(count) AS rows"))
    return with_group_aggregates(
        with_component(
            spellings,
            "nome_marca",
            build_star_edges(code_brand_counts, "nome_marca", ["codigo"]),
        ),
        ["component"],
        expr("min_by(nome_marca, struct(-rows, nome_marca)) AS proposed_brand"),
        expr("count(*) AS group_spellings"),
        expr("sum(rows) AS group_rows"),
    ).drop("component")


def build_code_lineages(bronze: DataFrame) -> DataFrame:
    """Group codes that have had the same brand and model name at any time.

    Returns one row per code. Each lineage is identified by its smallest code.
    """
    code_names = checkpoint(
        bronze.filter(
            f"nome_marca IS NOT NULL AND nome_modelo IS NOT NULL AND {IS_VALID_CODE}"
        )
        .select("codigo", *_BRAND_MODEL_COLUMNS)
        .distinct()
    )
    # Assign each name to just one of its codes, so a lineage's distinct name count is a plain sum.
    name_assignments = code_names.groupBy(*_BRAND_MODEL_COLUMNS).agg(
        expr("min(codigo) AS codigo"), expr("1 AS credit")
    )
    codes = (
        union_by_name([code_names, name_assignments])
        .groupBy("codigo")
        .agg(expr("count(credit) AS names"))
    )
    return with_group_aggregates(
        with_component(
            codes,
            "codigo",
            build_star_edges(code_names, "codigo", _BRAND_MODEL_COLUMNS),
        ),
        ["component"],
        expr("min(codigo) AS lineage"),
        expr("count(*) AS lineage_codes"),
        expr("sum(names) AS lineage_names"),
    ).drop("component", "names")
