"""Canonicalize brand and model names, and resolve the grain collisions caused by name variants.

Four rules match a published name to another, and the mapping records which one applied:

* spelling: the names differ only in case, accents or punctuation.
* slip: a typo. The names share a code, contain the same numbers and are within edit distance two.
  Similarity alone is not enough, since different brands can have similar names. Neither is a
  shared code, since a model can be legitimately renamed.
* word_order: a model name has the same words as its code's most frequent model name, reordered.
* rewording: a model name has one word more or fewer than its code's most frequent model name, and
  both were published with the same grain key and price. Without that evidence, the word may
  distinguish two different models.

The canonical name is the most frequent one. The last two rules apply only within a single code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from motorlake.functions.text import (
    IS_VALID_CODE,
    normalize_label,
    normalize_whitespace,
)
from motorlake.operators.checkpoints import checkpoint
from motorlake.operators.components import connected_components
from motorlake.operators.joins import join_on, lookup_join, with_group_aggregates
from motorlake.quality.rules import GRAIN_RULE
from motorlake.quality.triage import find_duplicate_grain_rows
from motorlake.schema import GRAIN, SOURCE_COLUMNS

_NAME_COLUMNS = ("nome_marca", "nome_modelo")
_ENTRY_KEY = ("codigo", *_NAME_COLUMNS)
_MAX_EDIT_DISTANCE = 2
# Short words such as trim levels ('GL', 'GLS') differ by an edit or two without being typos.
_MIN_MISSPELT_LETTERS = 6
# Spaces that a typo may drop or insert: any space except one between two numbers.
_IGNORABLE_SPACE_PATTERN = r"r'(?<!\p{N}) | (?!\p{N})'"


def build_controlled_names(bronze: DataFrame) -> DataFrame:
    """Return one row per published code, brand and model, with its row count and canonical names.

    Models are only merged within a canonical brand. ``brand_rule`` and ``model_rule`` identify
    the rule that changed a name, and are null for unchanged names.
    """
    name_counts = checkpoint(
        bronze.filter("nome_marca IS NOT NULL AND nome_modelo IS NOT NULL")
        .groupBy(*_ENTRY_KEY)
        .agg(expr("count(*) AS rows"))
    )
    with_brands = checkpoint(
        _add_controlled_label(name_counts, "nome_marca", "brand", within=[])
    )
    name_mapping = _add_controlled_label(
        with_brands, "nome_modelo", "model", within=["controlled_brand"]
    )
    return _revert_rewordings(name_mapping, bronze).select(
        *_ENTRY_KEY,
        "controlled_brand",
        "controlled_model",
        "rows",
        "brand_rule",
        "model_rule",
    )


def find_spelling_collisions(
    quarantine: DataFrame, name_mapping: DataFrame
) -> DataFrame:
    """Return quarantined duplicates that differ only in spelling and fail no other rule.

    Adds the canonical names and ``kept_index``, the lowest source index for the grain key.
    """
    name_lookup = name_mapping.select(
        *_ENTRY_KEY, "controlled_brand", "controlled_model"
    )
    duplicates = quarantine.filter(col("dq_reasons").contains(GRAIN_RULE.id))
    other_columns = [
        name for name in SOURCE_COLUMNS if name not in (*GRAIN, *_NAME_COLUMNS)
    ]
    comparison_struct = f"struct(controlled_brand, controlled_model, dq_reasons, {', '.join(other_columns)})"
    return (
        with_group_aggregates(
            lookup_join(duplicates, name_lookup, _ENTRY_KEY, "left"),
            GRAIN,
            expr(f"min({comparison_struct}) = max({comparison_struct}) AS agree"),
            expr("min(source_index) AS kept_index"),
        )
        .filter(f"agree AND dq_reasons = '{GRAIN_RULE.id}'")
        .drop("agree")
    )


def get_releasable_rows(quarantine: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Return one row with canonical names per grain key that can be released from quarantine."""
    return (
        find_spelling_collisions(quarantine, name_mapping)
        .filter("source_index = kept_index")
        .withColumns(
            {
                "nome_marca": col("controlled_brand"),
                "nome_modelo": col("controlled_model"),
            }
        )
        .select("source_index", *SOURCE_COLUMNS)
    )


def names_with_effect(quarantine: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Return the name mapping with the number of quarantined rows each entry helps resolve."""
    name_mapping = checkpoint(name_mapping)
    resolved_counts = (
        find_spelling_collisions(quarantine, name_mapping).groupBy(*_ENTRY_KEY).count()
    )
    return join_on(name_mapping, resolved_counts, _ENTRY_KEY, "left").selectExpr(
        *name_mapping.columns,
        "nome_marca <> controlled_brand OR nome_modelo <> controlled_model AS changed",
        "coalesce(count, 0) AS resolved_rows",
    )


def _add_controlled_label(
    name_counts: DataFrame, label_col: str, entity: str, within: Sequence[str]
) -> DataFrame:
    """Add ``controlled_<entity>`` and ``<entity>_rule`` to the per-code name counts."""
    canonical_col = f"controlled_{entity}"
    normalized = name_counts.withColumn(
        "form", struct(*within, normalize_label(label_col).alias("text"))
    )
    components = connected_components(
        _find_typo_edges(normalized, within)
    ).withColumnRenamed("node", "form")
    clustered = lookup_join(normalized, components, ["form"], "left").withColumn(
        "component", coalesce("component", "form")
    )
    canonical_labels = (
        clustered.groupBy("component", label_col)
        .agg(expr("sum(rows) AS rows"))
        .groupBy("component")
        .agg(
            normalize_whitespace(
                expr(f"min_by({label_col}, struct(-rows, {label_col}))")
            ).alias(canonical_col)
        )
    )
    rule = when(col("form.text") != normalize_label(canonical_col), "slip").when(
        col(label_col) != col(canonical_col), "spelling"
    )
    name_mapping = lookup_join(clustered, canonical_labels, ["component"]).withColumn(
        f"{entity}_rule", rule
    )
    return name_mapping.drop("form", "component")


def _find_typo_edges(normalized: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return edges from typos to their code's most frequent form, using one comparison per form."""
    code_keys = ["codigo", *within]
    form_counts = (
        normalized.filter(IS_VALID_CODE)
        .groupBy(*code_keys, "form")
        .agg(expr("sum(rows) AS rows"))
    )
    most_frequent_form = expr("min_by(form, struct(-rows, form)) AS usual")
    return (
        with_group_aggregates(form_counts, code_keys, most_frequent_form)
        .selectExpr(
            "form AS a",
            "usual AS b",
            f"{_word_difference_sql('form.text', 'usual.text')} AS written",
            f"{_word_difference_sql('usual.text', 'form.text')} AS meant",
        )
        .filter(
            f"length(meant) >= {_MIN_MISSPELT_LETTERS}"
            r" AND NOT concat(written, meant) RLIKE r'\p{N}'"
            f" AND levenshtein(a.text, b.text, {_MAX_EDIT_DISTANCE}) >= 0"
            f" OR regexp_replace(a.text, {_IGNORABLE_SPACE_PATTERN}, '') = regexp_replace(b.text, {_IGNORABLE_SPACE_PATTERN}, '')"
        )
        .select("a", "b")
    )


def _revert_rewordings(name_mapping: DataFrame, bronze: DataFrame) -> DataFrame:
    code_keys = ["codigo", "controlled_brand"]
    normalized = name_mapping.withColumn("text", normalize_label("controlled_model"))
    most_frequent_model = "min_by(struct(controlled_model, text), struct(-rows, controlled_model)) AS usual"
    entries = checkpoint(
        with_group_aggregates(normalized, code_keys, expr(most_frequent_model))
    )

    models = entries.selectExpr(
        *_ENTRY_KEY,
        "controlled_brand",
        "controlled_model",
        "text = usual.text AS is_usual",
    )
    duplicates = lookup_join(
        find_duplicate_grain_rows(bronze).select(
            *GRAIN, *_NAME_COLUMNS, "valor_centavos"
        ),
        models,
        _ENTRY_KEY,
    )
    match_keys = [*GRAIN, "valor_centavos", "controlled_brand"]
    confirmed_aliases = (
        with_group_aggregates(
            duplicates, match_keys, expr("bool_or(is_usual) AS is_proven")
        )
        .filter("is_proven AND NOT is_usual")
        .select(*code_keys, "controlled_model", "is_proven")
        .distinct()
    )

    added_words = _word_difference_sql("text", "usual.text")
    dropped_words = _word_difference_sql("usual.text", "text")
    rule = rf"""CASE WHEN text = usual.text OR NOT {IS_VALID_CODE} THEN NULL
        WHEN sort_array(split(text, ' ')) = sort_array(split(usual.text, ' ')) THEN 'word_order'
        WHEN is_proven AND trim(concat({added_words}, ' ', {dropped_words})) RLIKE r'\A\p{{L}}+\z'
        THEN 'rewording' END"""
    column_updates = {
        "controlled_model": expr(
            "if(rule IS NULL, controlled_model, usual.controlled_model)"
        ),
        "model_rule": coalesce("rule", "model_rule"),
    }
    flagged_entries = lookup_join(
        entries, confirmed_aliases, [*code_keys, "controlled_model"], "left"
    )
    return flagged_entries.withColumn("rule", expr(rule)).withColumns(column_updates)


def _word_difference_sql(left_col: str, right_col: str) -> str:
    return f"array_join(array_except(split({left_col}, ' '), split({right_col}, ' ')), ' ')"
