"""Tests for column expressions. The malformed prices and codes are synthetic."""

from datetime import date
from random import Random

from pyspark.sql.functions import expr

from motorlake.functions import periods
from motorlake.functions.money import PARSED_CENTAVOS, PRICE_TEXT_MATCHES, price_band
from motorlake.functions.text import IS_VALID_CODE, normalize_label
from motorlake.operators.checkpoints import create_small_df
from motorlake.schema import DATE_SCHEMA
from tests.builders import make_bronze_df, month_row, price, values


def apply(spark, expression, column, inputs, data_type="string"):
    df = create_small_df(
        spark, ({column: value} for value in inputs), f"{column} {data_type}"
    )
    return dict(df.select(column, expression).collect())


def test_parses_all_published_price_formats(spark):
    expected = {
        "R$ 12.345,00": 1_234_500,
        "R$\N{NO-BREAK SPACE}12.345,00": 1_234_500,
        "\t12345\N{IDEOGRAPHIC SPACE}": 1_234_500,
        "R$ -1,5": -150,
        ",5": 50,
        "1e3": 100_000,
        "R$ 1.234,125": 123_412,
        "R$ 1.234,375": 123_438,
    }
    assert apply(spark, expr(PARSED_CENTAVOS), "valor_formatado", expected) == expected


def test_invalid_price_text_parses_to_null(spark):
    texts = [
        None,
        "",
        "R$",
        "r$ 1,00",
        "1 000,00",
        "NaN",
        "inf",
        "1,0d",
        "1,2,3",
        "١٢",
        "1e400",
    ]
    texts.append("92.233.720.368.547.758,08")
    assert apply(
        spark, expr(PARSED_CENTAVOS), "valor_formatado", texts
    ) == dict.fromkeys(texts)


def test_price_text_fast_path_matches_full_parsing(spark):
    rng = Random(1)
    amounts = [rng.randrange(-99, 10 ** rng.randrange(1, 19)) for _ in range(3000)]
    rows = [
        price(centavos=amount, valor_centavos=amount + rng.choice([0, 1]))
        for amount in amounts
    ]
    parsed_price_matches = f"{PARSED_CENTAVOS} <=> valor_centavos"
    assert (
        make_bronze_df(spark, rows)
        .filter(f"({PRICE_TEXT_MATCHES}) <> ({parsed_price_matches})")
        .isEmpty()
    )


def test_code_validation_requires_full_match(spark):
    invalid_codes = [
        None,
        "",
        "123456-7\n",
        " 123456-7",
        "123456\N{EN DASH}7",
        "12345-7",
        "١٢٣٤٥٦-٧",
    ]
    results = apply(spark, expr(IS_VALID_CODE), "codigo", ["123456-7", *invalid_codes])
    assert results == {"123456-7": True, **dict.fromkeys(invalid_codes, False)}


def test_boundary_price_falls_in_higher_band(spark):
    expected = {
        2_499_999: "Até R$ 25 mil",
        2_500_000: "R$ 25–50 mil",
        99_999_999: "R$ 500 mil–1 mi",
        100_000_000: "Acima de R$ 1 mi",
    }
    band = price_band()["faixa_preco"]
    assert apply(spark, band, "valor_centavos", expected, "bigint") == expected


def test_label_normalization_merges_only_spelling_variants(spark):
    variants = [
        "Ipê Sul 1.6",
        "IPE-SUL 1,6.",
        " ipe\N{COMBINING CIRCUMFLEX ACCENT} sul/1.6",
    ]
    distinct_labels = [
        "Ipê Sul 16",
        "Ipê Sul 6.1",
        "Ipê Sul 1.6+",
        "???",
        "!!!",
        "Sul Ipê 1.6",
    ]
    distinct_labels += ["Serra 4x4 2p", "Serra 4x2 4p", "C4 1.6 3p", "C3 1.6 4p"]
    normalized = apply(
        spark, normalize_label("name"), "name", variants + distinct_labels
    )
    assert len({normalized[name] for name in variants}) == 1
    assert len(set(normalized.values())) == 1 + len(distinct_labels)


def test_month_labels_and_axis_labels(spark):
    months_df = create_small_df(spark, [month_row(202603)], DATE_SCHEMA)
    row = months_df.withColumns(
        {**periods.month_labels(), **periods.month_axis_labels()}
    ).first()
    assert row[3:] == (
        "2026-03",
        "Q1",
        "Março",
        date(2026, 3, 1),
        "2026 Q1",
        "2026/Mar",
    )


def test_month_explodes_into_year_quarter_month_and_total_buckets(spark):
    months_df = create_small_df(spark, [month_row(202609)], DATE_SCHEMA)
    assert values(
        periods.explode_time_buckets(months_df, with_total=True),
        "grain",
        "bucket_start",
    ) == [
        ("Ano", date(2026, 1, 1)),
        ("Mês", date(2026, 9, 1)),
        ("Total", None),
        ("Trimestre", date(2026, 7, 1)),
    ]


def test_finds_missing_months_across_year_boundary():
    assert periods.find_missing_months([202511, 202602]) == [202512, 202601]
    assert (
        periods.find_missing_months([202512, 202601])
        == periods.find_missing_months([])
        == []
    )
