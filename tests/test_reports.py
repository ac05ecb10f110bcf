"""Test measures, slicers and estimates on star schemas small enough to verify by hand."""

from datetime import date
from math import log10
from random import Random

import pytest

from motorlake.operators.checkpoints import create_small_df
from motorlake.reports import brands, coverage, evolution, sketches
from motorlake.reports.export import read_report_facts, refresh_report_model
from motorlake.reports.measures import MEASURES, evaluate_measures
from motorlake.sources.inflation import INFLATION_SCHEMA
from motorlake.star import model
from tests.builders import star, values, vehicle
from tests.support import force_shuffle_joins

MONTHS = [202401, 202402, 202412, 202501, 202502]
VEHICLES = [
    vehicle(1, codigo="a"),
    vehicle(2, codigo="a", ano_modelo=None, zero_km=True),
    vehicle(3, codigo="b", tipo_veiculo="moto", nome_marca="Brisa"),
    vehicle(4, codigo="c", nome_marca="Cume"),
]
FACTS = [
    (202401, 1, 10),
    (202412, 1, 20),
    (202412, 3, 5),
    (202412, 4, 30_000),
    (202501, 1, 30),
    (202501, 3, 6),
    (202502, 1, 40),
    (202502, 2, 80),
    (202503, 1, 999),
    (202502, 99, 999),
]


@pytest.fixture(scope="module")
def market(spark):
    return star(spark, MONTHS, VEHICLES, FACTS)


@pytest.fixture(scope="module")
def rates(spark):
    rows = [
        {"date_key": month, "ipca_mensal_pct": 0.1}
        for month in (202501, 202502, 202503)
    ]
    return create_small_df(spark, rows, "date_key bigint, ipca_mensal_pct double")


@pytest.fixture(scope="module")
def many_facts():
    rng = Random(1)
    return [
        (month, key, 77 if rng.random() < 0.33 else round(rng.lognormvariate(10, 2)))
        for month in MONTHS
        for key in rng.choices(range(30_000), k=12_000)
    ]


@pytest.fixture(scope="module")
def large_market(spark, many_facts):
    types = ("carro", "moto")
    vehicles = (
        vehicle(k, codigo=str(k // 3 or ""), tipo_veiculo=types[k % 2])
        for k in range(30_000)
    )
    return star(spark, MONTHS, vehicles, many_facts)


def test_grand_total_evaluates_all_23_measures(market, rates):
    last_month_stats = {
        "min_brl": 40,
        "q1_brl": 50,
        "median_brl": 60,
        "q3_brl": 70,
        "max_brl": 80,
    }
    assert len(MEASURES) == 23
    assert evaluate_measures(market, rates=rates).first().asDict() == pytest.approx(
        {
            "vehicles": 4,
            "codes": 3,
            "brands": 3,
            "median_price_brl": 25,
            "median_price_log": log10(26),
            "accumulated_inflation": 0.21,
            "vehicles_change": 4,
            "vehicles_growth": None,
            "codes_growth": None,
            "closing_vehicles": 2,
            "closing_codes": 1,
            "closing_brands": 1,
            "snapshot_vehicles": 2,
            **{f"closing_{name}": value for name, value in last_month_stats.items()},
            **{f"snapshot_{name}": value for name, value in last_month_stats.items()},
        }
    )


def test_closing_uses_last_month_of_group_and_snapshot_uses_last_selected_month(market):
    columns = [
        "ano_referencia",
        "tipo_veiculo",
        "closing_median_brl",
        "snapshot_median_brl",
    ]
    assert values(evaluate_measures(market, columns[2:], by=columns[:2]), *columns) == [
        (2024, "carro", 15_010, 60),
        (2024, "moto", 5, None),
        (2025, "carro", 60, 60),
        (2025, "moto", None, None),
    ]


def test_partial_year_growth_uses_same_prior_year_months_outside_slicer(market):
    this_year = market.sliced(first_month=202501)
    measures_df = evaluate_measures(
        this_year, ["vehicles", "vehicles_growth"], by=["ano_referencia"]
    )
    assert measures_df.collect() == [(2025, 3, 2.0)]
    report_df = coverage.period_over_period_growth(this_year).filter("grain = 'Ano'")
    assert values(report_df, "bucket_start", "vehicles_growth") == [
        (date(2025, 1, 1), 2.0)
    ]


def test_finest_time_grain_determines_previous_period(market):
    measures_df = evaluate_measures(
        market, ["vehicles_change", "codes_growth"], by=["ano_referencia", "ano_mes"]
    )
    assert values(measures_df, "ano_mes", "vehicles_change", "codes_growth") == [
        ("2024-01", 1, None),
        ("2024-02", -1, -1.0),
        ("2024-12", 3, None),
        ("2025-01", -1, -1 / 3),
        ("2025-02", 0, -1 / 2),
    ]


def test_brand_with_no_remaining_vehicles_reports_negative_growth(market):
    january = market.sliced(202501, 202501)
    measures_df = evaluate_measures(
        january, ["vehicles_change", "vehicles_growth"], by=["ano_mes", "nome_marca"]
    )
    assert values(measures_df, "nome_marca", "vehicles_change", "vehicles_growth") == [
        ("Aurora", 0, 0.0),
        ("Brisa", 0, 0.0),
        ("Cume", -1, -1.0),
    ]
    assert values(
        evaluate_measures(january, ["vehicles_change"], by=["ano_mes"]),
        "vehicles_change",
    ) == [-1]


def test_snapshot_is_reported_for_groups_without_facts(market):
    zero_km_market = market.sliced(zero_km=True)
    measures_df = evaluate_measures(
        zero_km_market, ["vehicles", "snapshot_vehicles"], by=["ano_referencia"]
    )
    assert sorted(measures_df.collect()) == [(2024, None, 1), (2025, 1, 1)]


def test_price_bands_and_null_model_years_support_filtering_and_grouping(market):
    by_band_df = evaluate_measures(
        market.sliced(ano_modelo=[None, 2020]), ["vehicles"], by=["faixa_preco"]
    )
    assert values(by_band_df, "faixa_preco", "vehicles") == [
        ("Até R$ 25 mil", 3),
        ("R$ 25–50 mil", 1),
    ]
    lowest_band_df = evaluate_measures(
        market.sliced(faixa_preco_ordem=1), ["brands"], by=["ano_modelo"]
    )
    assert values(lowest_band_df, "ano_modelo", "brands") == [(None, 1), (2020, 2)]


def test_selected_month_without_facts_returns_nulls_without_fallback(market):
    until_february = market.sliced(last_month=202402)
    assert evaluate_measures(
        until_february, ["vehicles", "closing_vehicles"]
    ).collect() == [(1, None)]
    assert brands.summarize_brands(until_february).isEmpty()
    assert evaluate_measures(market.sliced(nome_marca="Nobody"), ["vehicles"]).isEmpty()


def test_invalid_arguments_raise_value_error(market):
    with pytest.raises(ValueError, match="Unknown measures: profit"):
        evaluate_measures(market, ["profit"])
    with pytest.raises(ValueError, match="Unknown attributes: colour"):
        evaluate_measures(market, ["vehicles"], by=["colour"])
    with pytest.raises(ValueError, match="needs the monthly rates"):
        evaluate_measures(market)
    with pytest.raises(ValueError, match="colour"):
        market.sliced(colour="red")


def test_top_brands_includes_ties_at_cutoff(market):
    top_brands_df = brands.top_brands(market.sliced(last_month=202412), count=1)
    assert values(top_brands_df, "nome_marca", "brand_rank") == [
        ("Aurora", 1),
        ("Brisa", 1),
        ("Cume", 1),
    ]


def test_refresh_overwrites_report_model(spark, market, tmp_path):
    duplicate_month_rows = [
        {"date_key": 202412, "ipca_mensal_pct": rate} for rate in (0.01, 0.02)
    ]
    inflation_df = create_small_df(spark, duplicate_month_rows, INFLATION_SCHEMA)
    for source in (market, market.sliced(nome_marca="Cume")):
        refresh_report_model(source, inflation_df, str(tmp_path))
    facts_df = read_report_facts(spark, str(tmp_path))
    actual = values(
        facts_df, "mes_ano", "tipo_veiculo", "marca_modelo", "ipca_mensal_pct"
    )
    assert actual == [("2024/Dec", "Carro", "Cume | Vento 1.0", 0.02)]


def test_estimated_quartile_rank_error_is_within_half_a_percent(
    large_market, many_facts
):
    estimates = sketches.estimate_quartiles(large_market).collect()
    assert len(estimates) == 2 * 2 + 2 + 1
    for row in estimates:
        prices = [
            reais
            for month, key, reais in many_facts
            if row.tipo_veiculo in (None, ("carro", "moto")[key % 2])
            and row.ano_referencia in (None, month // 100)
        ]
        assert row.rows == len(prices)
        for fraction, estimate in zip((0.25, 0.5, 0.75), row[3:], strict=True):
            assert (
                sum(price < estimate for price in prices)
                <= (fraction + 0.005) * row.rows
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (fraction - 0.005) * row.rows
            )


def test_coverage_is_estimated_from_small_stored_sketches(
    large_market, many_facts, tmp_path
):
    sketches_df = sketches.write_coverage_sketches(large_market, str(tmp_path))
    assert all(len(sketch) < 17_000 for sketch in values(sketches_df, "vehicles"))
    estimates = sketches.estimate_coverage(sketches_df).collect()
    assert len(estimates) == 5 + 3 + 2 + 1
    for row in estimates:
        start = (
            row.bucket_start.year * 100 + row.bucket_start.month
            if row.bucket_start
            else 0
        )
        end = start + {"Mês": 1, "Trimestre": 3, "Ano": 12, "Total": 10**6}[row.grain]
        keys = [key for month, key, _ in many_facts if start <= month < end]
        assert row.rows == len(keys)
        assert row.approx_vehicles == pytest.approx(len(set(keys)), rel=0.03)
        assert row.approx_codes == pytest.approx(
            len({key // 3 for key in keys}), rel=0.03
        )


def test_partition_count_scales_with_fact_count(spark, monkeypatch):
    monkeypatch.setattr(model, "_MOST_PRICES_PER_TASK", 100)
    keys = range(1, 2_001)
    star_schema = star(
        spark, [202601], map(vehicle, keys), ((202601, key, key) for key in keys)
    )
    with force_shuffle_joins(spark):
        by_partition = (
            star_schema.facts()
            .rows.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        partition_sizes = values(by_partition.count(), "count")
        assert (
            values(evolution.median_trend(star_schema), "median_price_brl")
            == [1000.5] * 3
        )
    assert (len(partition_sizes), sum(partition_sizes)) == (20, 2_000)
    assert max(partition_sizes) < 150
