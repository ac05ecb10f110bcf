"""Tests for name canonicalization and code lineages. All names and misspellings are fictional."""

import pytest

from motorlake.naming.controlled import (
    build_controlled_names,
    names_with_effect,
    get_releasable_rows,
)
from motorlake.naming.lineage import group_brand_spellings, build_code_lineages
from motorlake.naming.queries import label_canonicalization
from motorlake.operators.checkpoints import checkpoint
from motorlake.quality.triage import ValidationResult
from tests.builders import make_bronze_df, price, values

DEFAULT_NAME = ("Marévia", "Estrada GL 1.6")
# Maps each code to (a name that conflicts with DEFAULT_NAME, whether the two are equivalent).
NAME_VARIANTS = {
    1: (("mARÉVIA.", "Estrada GL 1.6"), True),
    2: (("Mare\N{COMBINING ACUTE ACCENT}via ", "Estrada-GL 1,6"), True),
    3: (("Mraévia", "GL Estrada 1.6"), True),
    4: (("Marévia", "Esrtada GL 1.6"), True),
    5: (("Marévia", "Estrada GL 1.8"), False),
    6: (("Marévia", "Estrada GLS 1.6"), False),
    7: (("Marévia", "Estrada GL 1.6 II"), True),
    8: (("Horizonte", "Estrada GL 1.6"), False),
    9: ((None, "Estrada GL 1.6"), False),
}
# Names similar to DEFAULT_NAME, under codes that never used it.
UNRELATED_NAMES = {30: ("Marévio", ""), 31: ("Marévia", "Estrada GL 1.6 II")}


def make_named_price(month, code, name, **overrides):
    return price(month, code, nome_marca=name[0], nome_modelo=name[1], **overrides)


@pytest.fixture(scope="module")
def quarantine_and_names(spark):
    rows = [
        make_named_price(month, code, DEFAULT_NAME)
        for code in [*NAME_VARIANTS, 20, 21]
        for month in (202601, 202602)
    ]
    rows += [
        make_named_price(202601, code, name)
        for code, (name, _) in NAME_VARIANTS.items()
    ]
    rows += [
        make_named_price(202601, 20, NAME_VARIANTS[1][0], centavos=1),
        make_named_price(202601, 21, NAME_VARIANTS[1][0]),
        make_named_price(202601, 21, DEFAULT_NAME, centavos=0),
        *(
            make_named_price(202601, code, name)
            for code, name in UNRELATED_NAMES.items()
        ),
    ]
    history = make_bronze_df(spark, rows)
    return checkpoint(ValidationResult(history).quarantine), checkpoint(
        build_controlled_names(history)
    )


def test_canonicalization_materializes_only_quarantined_rows(
    spark, tmp_path, monkeypatch
):
    materialized_counts = []

    def spy_names_with_effect(quarantine, names):
        materialized_counts.append(spark.read.parquet(*quarantine.inputFiles()).count())
        return names_with_effect(quarantine, names)

    monkeypatch.setattr(
        "motorlake.naming.controlled.names_with_effect", spy_names_with_effect
    )
    rows = [make_named_price(202601, code, DEFAULT_NAME) for code in range(50)] + [
        make_named_price(202601, 1, NAME_VARIANTS[1][0])
    ]
    make_bronze_df(spark, rows).write.parquet(str(tmp_path / "bronze_history.parquet"))
    assert (
        sum(values(label_canonicalization(spark, str(tmp_path)), "resolved_rows")) == 2
    )
    assert materialized_counts == [2]


def test_merges_spelling_variants_but_not_distinct_names(quarantine_and_names):
    _, names = quarantine_and_names
    mapping = {(int(row.codigo[:6]), row[1:3]): row[3:5] for row in names.collect()}
    assert mapping == {
        **{(code, DEFAULT_NAME): DEFAULT_NAME for code in [*NAME_VARIANTS, 20, 21]},
        **{
            (c, name): DEFAULT_NAME if is_equivalent else name
            for c, (name, is_equivalent) in NAME_VARIANTS.items()
            if name[0]
        },
        **{(code, NAME_VARIANTS[1][0]): DEFAULT_NAME for code in (20, 21)},
        **{(code, name): name for code, name in UNRELATED_NAMES.items()},
    }


def test_only_spelling_conflicts_are_released_from_quarantine(quarantine_and_names):
    released_df = get_releasable_rows(*quarantine_and_names)
    expected = [
        (f"{code:06d}-1", *DEFAULT_NAME)
        for code, (_, is_equivalent) in NAME_VARIANTS.items()
        if is_equivalent
    ]
    assert values(released_df, "codigo", "nome_marca", "nome_modelo") == expected


def test_mapping_counts_resolved_rows(quarantine_and_names):
    resolved_df = names_with_effect(*quarantine_and_names).filter("resolved_rows > 0")
    assert (
        values(resolved_df, "changed", "resolved_rows")
        == [(False, 1)] * 5 + [(True, 1)] * 5
    )


def test_mapping_records_rule_for_each_change(quarantine_and_names):
    changed_df = quarantine_and_names[1].filter(
        "coalesce(brand_rule, model_rule) IS NOT NULL"
    )
    assert values(
        changed_df.filter("codigo < '000010'"), "codigo", "brand_rule", "model_rule"
    ) == [
        ("000001-1", "spelling", None),
        ("000002-1", "spelling", "spelling"),
        ("000003-1", "slip", "word_order"),
        ("000004-1", None, "slip"),
        ("000007-1", None, "rewording"),
    ]


def test_different_models_keep_their_names(spark):
    models = [
        "Serra 4x4 2p",
        "Serra 4x2 4p",
        "C4 1.6 3p",
        "C3 1.6 4p",
        "Alto Rio",
        "Rio Alto",
    ]
    rows = [price(code=code, nome_modelo=model) for code, model in enumerate(models)]
    rows += [
        price(202602, 0, nome_modelo=models[1]),
        price(202602, 2, nome_modelo=models[3]),
    ]
    rows += [price(month, code) for month in (202601, 202602) for code in (8, 9)]
    rows.append(price(202603, 8, nome_modelo="Vento 1.0 Turbo"))
    rows.append(price(202602, 9, centavos=6_000_000, nome_modelo="Vento 1.0 Turbo"))
    names = build_controlled_names(
        make_bronze_df(spark, [*rows, price(202603, 9, nome_modelo="Vento1.0")])
    )
    assert values(names.filter("controlled_model <> nome_modelo"), "nome_modelo") == [
        "Vento1.0"
    ]


def test_brand_spellings_are_grouped_transitively_through_valid_codes_only(spark):
    code_brand_pairs = [(1, "A"), (1, "B"), (2, "B"), (2, "C"), (3, "a")]
    rows = [price(code=code, nome_marca=brand) for code, brand in code_brand_pairs]
    rows += [price(codigo="", nome_marca=brand) for brand in ("A", "a")]
    groups = group_brand_spellings(make_bronze_df(spark, rows))
    assert values(groups, "nome_marca", "proposed_brand", "group_rows") == [
        ("A", "B", 4),
        ("B", "B", 4),
        ("C", "B", 4),
        ("a", "a", 1),
    ]


def test_lineage_follows_long_rename_chain(spark):
    rows = [
        price(code=n, nome_modelo=f"Mark {n + step}")
        for n in range(40)
        for step in (0, 1)
    ]
    lineages = build_code_lineages(make_bronze_df(spark, rows))
    expected = [("000000-1", 40, 41)] * 40
    assert values(lineages, "lineage", "lineage_codes", "lineage_names") == expected
