"""Test views and report pages on a small star schema against hand-computed values.

February 2024 is missing from the date dimension and vehicle 99 from the vehicle dimension. In
March, vehicle 1 has two prices, and the two brands have the same median price.
"""

from dataclasses import replace
from datetime import date
from math import log10

import pytest
from pyspark.sql.functions import spark_partition_id

from motorlake.reports import queries as reports
from motorlake.star import queries as views
from motorlake.star.views import register_views
from tests.awkward import write_data_dir
from tests.builders import fact_row, month_row, star, values, vehicle
from tests.support import force_shuffle_joins, assert_rows, setting

FLEX = {"nome_combustivel": "Flex", "sigla_combustivel": "f"}
VEHICLES = [
    vehicle(1, codigo="a", nome_modelo="Vento"),
    vehicle(2, codigo="a", nome_modelo="Vento", ano_modelo=None, zero_km=True, **FLEX),
    vehicle(3, codigo="b", nome_modelo="Raio", tipo_veiculo="moto"),
    vehicle(4, codigo="c", nome_modelo="Mar", nome_marca="Brisa", ano_modelo=2022),
    vehicle(5, codigo="d", nome_modelo="Pico", nome_marca="Cume", ano_modelo=2010),
]
PRICES = {
    202312: [(1, 10), (3, 4), (5, 70)],
    202401: [(1, 20), (3, 2), (4, 30)],
    202402: [(1, 1000)],
    202403: [(1, 40), (1, 25_000), (2, 60), (3, 8), (4, 50), (99, 7)],
}
RATES = [("01/01/2024", 10), ("01/01/2024", 5), ("01/02/2024", 50), ("01/03/2024", 20)]

DECEMBER = [
    ("Ano", date(2023, 1, 1)),
    ("Trimestre", date(2023, 10, 1)),
    ("Mês", date(2023, 12, 1)),
]
JANUARY = [("Mês", date(2024, 1, 1))]
MARCH = [("Mês", date(2024, 3, 1))]
THIS_YEAR = [("Ano", date(2024, 1, 1)), ("Trimestre", date(2024, 1, 1))]
_ = None


def make_bucket_rows(buckets, *measures):
    return [(*bucket, *measures) for bucket in buckets]


def make_branch_rows(path, start_depth, *measures):
    """Return a row per node on a hierarchy path from `start_depth` down; all cover the same facts."""
    depths = range(start_depth, len(path) + 1)
    return [(depth, *path[:depth], *[_] * (6 - depth), *measures) for depth in depths]


EXPECTED = {
    views.latest_brand_summary: [
        ("Aurora", 4, 3, 2, 50, 8, 25_000),
        ("Brisa", 1, 1, 1, 50, 50, 50),
    ],
    views.latest_fuel_mix: [
        ("Gasolina", "g", 4, 3, 80, 45),
        ("Flex", "f", 1, 1, 20, 60),
    ],
    views.vehicle_type_summary: [("carro", 9, 4, 75, 3, 50), ("moto", 3, 1, 25, 1, 4)],
    views.top_brands_by_price: [("Aurora", 1, 4, 3, 2, 50), ("Brisa", 2, 1, 1, 1, 50)],
    views.star_overview: [(11, 5, date(2023, 12, 1), date(2024, 3, 1))],
    views.summary_view_order: [
        ("monthly_market_summary", "202312", _, 202312, 1),
        ("monthly_market_summary", "202401", _, 202401, 2),
        ("monthly_market_summary", "202403", _, 202403, 3),
        ("latest_brand_summary", "Aurora", _, 50, 1),
        ("latest_brand_summary", "Brisa", _, 50, 1),
        ("latest_fuel_mix", "Gasolina", "g", 4, 1),
        ("latest_fuel_mix", "Flex", "f", 1, 2),
        ("vehicle_type_summary", "carro", _, 9, 1),
        ("vehicle_type_summary", "moto", _, 3, 2),
    ],
    reports.market_overview_cards: [
        *[
            (202312, "carro", 2, 2, 2, 40),
            (202312, "moto", 1, 1, 1, 4),
            (202312, _, 3, 3, 2, 10),
        ],
        *[
            (202401, "carro", 2, 2, 2, 25),
            (202401, "moto", 1, 1, 1, 2),
            (202401, _, 3, 3, 2, 20),
        ],
        *[
            (202403, "carro", 3, 2, 2, 55),
            (202403, "moto", 1, 1, 1, 8),
            (202403, _, 4, 3, 2, 50),
        ],
    ],
    reports.vehicle_type_mix: [("carro", 3, 0.75, 55), ("moto", 1, 0.25, 8)],
    reports.fuel_mix_by_type: [
        ("carro", "Gasolina", 2, 2 / 3),
        ("carro", "Flex", 1, 1 / 3),
        ("moto", "Gasolina", 1, 1),
    ],
    reports.price_band_shares: [
        (1, "Até R$ 25 mil", 4, 1),
        (2, "R$ 25–50 mil", 1, 0.25),
    ],
    reports.median_by_model_year: [(_, 1, 60), (2020, 2, 40), (2022, 1, 50)],
    reports.top_brand_price_ranges: [
        ("Aurora", 1, 3, 8, 32, 50, 6295, 25_000),
        ("Brisa", 2, 1, 50, 50, 50, 50, 50),
    ],
    reports.brand_model_positioning: [
        ("Aurora", _, 1, 3, 2, 32, 50, 6295),
        ("Aurora", "Vento", 2, 2, 1, 50, 60, 12_530),
        ("Aurora", "Raio", 2, 1, 1, 8, 8, 8),
        ("Brisa", _, 1, 1, 1, 50, 50, 50),
        ("Brisa", "Mar", 2, 1, 1, 50, 50, 50),
    ],
    reports.brand_model_fuel_table: [
        (_, _, _, 0, 4, 3, 2010, 2022, 8, 40, 50, 60, 25_000),
        ("Aurora", _, _, 1, 3, 2, 2020, 2020, 8, 32, 50, 6295, 25_000),
        ("Aurora", "Vento", _, 2, 2, 1, 2020, 2020, 40, 50, 60, 12_530, 25_000),
        (
            "Aurora",
            "Vento",
            "Gasolina",
            3,
            1,
            1,
            2020,
            2020,
            40,
            6280,
            12_520,
            18_760,
            25_000,
        ),
        ("Aurora", "Vento", "Flex", 3, 1, 1, _, _, *[60] * 5),
        *make_bucket_rows(
            [("Aurora", "Raio", _, 2), ("Aurora", "Raio", "Gasolina", 3)],
            *(1, 1, 2020, 2020, 8, 8, 8, 8, 8),
        ),
        *make_bucket_rows(
            [
                ("Brisa", _, _, 1),
                ("Brisa", "Mar", _, 2),
                ("Brisa", "Mar", "Gasolina", 3),
            ],
            *(1, 1, 2022, 2022, 50, 50, 50, 50, 50),
        ),
        *make_bucket_rows(
            [
                ("Cume", _, _, 1),
                ("Cume", "Pico", _, 2),
                ("Cume", "Pico", "Gasolina", 3),
            ],
            *(_, _, 2010, 2010, _, _, _, _, _),
        ),
    ],
    reports.price_heat_map: [
        (*row, _, _, flex, gasoline, _, _, _, all_fuels)
        for *row, flex, gasoline, all_fuels in [
            (_, _, _, 0, 60, 45, 50),
            ("carro", _, _, 1, 60, 50, 55),
            *make_bucket_rows(
                [("carro", "Aurora", _, 2), ("carro", "Aurora", "Vento", 3)],
                60,
                12_520,
                60,
            ),
            *make_bucket_rows(
                [("carro", "Brisa", _, 2), ("carro", "Brisa", "Mar", 3)], _, 50, 50
            ),
            *make_bucket_rows([("moto", _, _, 1), ("moto", "Aurora", _, 2)], _, 8, 8),
            ("moto", "Aurora", "Raio", 3, _, 8, 8),
        ]
    ],
    reports.price_decomposition: [
        *make_branch_rows((), 0, 4, 50),
        *make_branch_rows(("carro",), 1, 3, 55),
        *make_branch_rows(("carro", "Gasolina"), 2, 2, 50),
        *make_branch_rows(
            ("carro", "Gasolina", "Aurora", "Vento", False, 2020), 3, 1, 12_520
        ),
        *make_branch_rows(("carro", "Gasolina", "Brisa", "Mar", False, 2022), 3, 1, 50),
        *make_branch_rows(("carro", "Flex", "Aurora", "Vento", True, None), 2, 1, 60),
        *make_branch_rows(("moto", "Gasolina", "Aurora", "Raio", False, 2020), 1, 1, 8),
    ],
    reports.highest_price_drill_path: [
        ("carro", 1, "ano_modelo", "2020", 1, 12_520),
        ("carro", 2, "nome_combustivel", "Gasolina", 1, 12_520),
        ("carro", 3, "nome_marca", "Aurora", 1, 12_520),
        ("carro", 4, "nome_modelo", "Vento", 1, 12_520),
        ("carro", 5, "zero_km", "false", 1, 12_520),
        ("moto", 1, "nome_combustivel", "Gasolina", 1, 8),
        ("moto", 2, "nome_marca", "Aurora", 1, 8),
        ("moto", 3, "nome_modelo", "Raio", 1, 8),
        ("moto", 4, "zero_km", "false", 1, 8),
        ("moto", 5, "ano_modelo", "2020", 1, 8),
    ],
    reports.median_price_trend: [
        *make_bucket_rows(DECEMBER, 10, log10(11)),
        *make_bucket_rows(JANUARY, 20, log10(21)),
        *make_bucket_rows(MARCH, 50, log10(51)),
        *make_bucket_rows(THIS_YEAR, 35, log10(36)),
    ],
    reports.type_composition_trend: [
        *make_bucket_rows(DECEMBER + JANUARY, "carro", 2, 2 / 3),
        *make_bucket_rows(DECEMBER + JANUARY, "moto", 1, 1 / 3),
        *make_bucket_rows(MARCH + THIS_YEAR, "carro", 3, 0.75),
        *make_bucket_rows(MARCH + THIS_YEAR, "moto", 1, 0.25),
    ],
    reports.period_end_drilldown: [
        *make_bucket_rows(DECEMBER, 202312, 3, 3, 2, 4, 7, 10, 40, 70, 4, 50),
        *make_bucket_rows(JANUARY, 202401, 3, 3, 2, 2, 11, 20, 25, 30, 4, 50),
        *make_bucket_rows(
            MARCH + THIS_YEAR, 202403, 4, 3, 2, 8, 40, 50, 60, 25_000, 4, 50
        ),
    ],
    reports.accumulated_inflation: [
        *make_bucket_rows(DECEMBER, 1, 0, _),
        *make_bucket_rows(JANUARY, 1, 1, 0.1),
        *make_bucket_rows(MARCH, 1, 1, 0.2),
        *make_bucket_rows(THIS_YEAR, 2, 2, 0.32),
        ("Total", _, 3, 2, 0.32),
    ],
    reports.real_median_prices: [
        *[(202312, "carro", 40, 1.32, 0, 52.8), (202312, "moto", 4, 1.32, 0, 5.28)],
        *[(202401, "carro", 25, 1.2, 0, 30), (202401, "moto", 2, 1.2, 0, 2.4)],
        *[(202403, "carro", 55, 1, 0, 55), (202403, "moto", 8, 1, 0, 8)],
    ],
    reports.matched_price_index: [
        *[("carro", 202312, 0, 0, 0, _, 100), ("moto", 202312, 0, 0, 0, _, 100)],
        *[("carro", 202401, 1, 1, 0, 2, 200), ("moto", 202401, 1, 0, 1, 0.5, 50)],
        *[("carro", 202403, 0, 0, 0, _, 200), ("moto", 202403, 0, 0, 0, _, 50)],
    ],
    reports.price_jump_alerts: [
        (202401, 1, "a", "Aurora", "Vento", 1000, 2000, 2),
        (202401, 3, "b", "Aurora", "Raio", 400, 200, 0.5),
    ],
    reports.catalogue_entries_exits: [
        (202312, 3, 3, 0, 0, 3),
        (202401, 3, 1, 0, 1, 0),
        (202403, 4, 1, 3, 0, 4),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records = ", ".join(f'{{"data": "{day}", "valor": {rate}}}' for day, rate in RATES)
    tables = {
        "star_dates": [month_row(key) for key in (202312, 202401, 202403)],
        "star_vehicles": VEHICLES,
        "star_prices": [
            fact_row(month, *fact) for month, facts in PRICES.items() for fact in facts
        ],
        "inflation_responses": [{"response_id": 1, "body": f"[{records}]"}],
    }
    return write_data_dir(spark, tmp_path_factory.mktemp("star"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_slicer_selects_earlier_month_without_fallback(spark, folder):
    january_df = reports.sliced_brand_positioning(spark, folder, month=202401)
    assert_rows(
        january_df, [("Aurora", 1, 1, 1, 20, 20, 20), ("Brisa", 1, 1, 1, 30, 30, 30)]
    )
    assert_rows(reports.sliced_brand_positioning(spark, folder, month=202402), [])


def test_star_preview_returns_latest_rows_as_stored(spark, folder):
    columns = ("table_name", "row_order", "date_key", "vehicle_key", "valor_centavos")
    latest_prices = enumerate(PRICES[202403][:5], start=1)
    assert values(views.star_preview(spark, folder), *columns) == [
        *(
            ("star_dates", n, key, _, _)
            for n, key in enumerate((202403, 202401, 202312), start=1)
        ),
        *(
            ("star_prices", n, 202403, key, 100 * reais)
            for n, (key, reais) in latest_prices
        ),
        *(("star_vehicles", n, _, n, _) for n in range(1, 6)),
    ]


def test_sql_views_spread_skewed_vehicle_key_across_partitions(spark):
    prices_df = spark.range(60_000, numPartitions=8).selectExpr(
        "202401L AS date_key",
        "if(id % 3 = 0, 0, id % 500) AS vehicle_key",
        "id AS valor_centavos",
    )
    skewed_star = replace(
        star(spark, [202401], map(vehicle, range(500)), []), prices=prices_df
    )
    with force_shuffle_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        register_views(skewed_star)
        partition_counts_df = (
            spark.table("vw_prices_enriched").groupBy(spark_partition_id()).count()
        )
        assert max(values(partition_counts_df, "count")) < 20_000
        summary_df = spark.sql(
            "SELECT rows, median_price_brl FROM vw_latest_brand_summary"
        )
        assert_rows(summary_df, [(60_000, 299.995)])
