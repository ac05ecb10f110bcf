"""Test profiles and audits on eight deliberately invalid rows against hand-computed values."""

from datetime import date
from math import sqrt

import pytest

from motorlake.profiling import queries as profiling
from motorlake.quality import queries as quality
from motorlake.schema import SOURCE_COLUMNS
from motorlake.star.queries import vehicle_key_remap
from tests.awkward import write_data_dir
from tests.builders import price
from tests.support import assert_rows

NEW_VEHICLE = {"ano_modelo": None, "zero_km": True}
MOTO = {"ano_modelo": 2024, "tipo_veiculo": "moto", "nome_modelo": "Raio"}
NULL_FIELDS = {"tipo_veiculo": None, "zero_km": None, "valor_centavos": None}
HISTORY = [
    price(202601, 1),
    price(202601, 1),
    price(202601, 1, nome_marca="AURORA"),
    price(202601, 2, sigla_combustivel="f", nome_combustivel="Flex", **NEW_VEHICLE),
    price(202603, 2, valor_formatado="R$ 1.234,125", **MOTO),
    price(202603, 2, centavos=0, **MOTO),
    price(
        202604,
        codigo="000003-1\n",
        sigla_combustivel="f",
        nome_combustivel="FLEX",
        **NULL_FIELDS,
    ),
    price(202613, codigo=None, ano_modelo=None, valor_formatado="NaN"),
]
NULL_COUNTS = {
    "tipo_veiculo": 1,
    "codigo": 1,
    "ano_modelo": 2,
    "zero_km": 1,
    "valor_centavos": 1,
}

EXPECTED = {
    profiling.null_profile: [
        (n, NULL_COUNTS.get(n, 0), 12.5 * NULL_COUNTS.get(n, 0)) for n in SOURCE_COLUMNS
    ],
    profiling.zero_km_crosstab: [
        *[("true", "true", 1), ("true", "false", 0), ("true", "All", 1)],
        *[("false", "true", 1), ("false", "false", 5), ("false", "All", 6)],
        *[("All", "true", 2), ("All", "false", 5), ("All", "All", 7)],
    ],
    profiling.monthly_volume: [
        (date(2026, 1, 1), 4, False, None),
        (date(2026, 2, 1), 0, True, None),
        (date(2026, 3, 1), 2, False, -50),
        (date(2026, 4, 1), 1, False, -50),
    ],
    profiling.history_baselines: [
        ("monthly_rows", 3, 7 / 3, sqrt(7 / 3), 1, 1.5, 2, 3, 4),
        ("mom_pct_change", 2, -50, 0, -50, -50, -50, -50, -50),
        ("model_year_gap", 6, -14 / 3, sqrt(64 / 15), -6, -6, -6, -3, -2),
    ],
    profiling.code_format_profile: [(1, 2, 2, 1, 3)],
    profiling.grain_group_sizes: [(2, 1, 2), (3, 1, 3)],
    profiling.grain_uniqueness_profile: [(8, 5, 3, 5, 2, 1, 4)],
    profiling.collision_causes: [
        *((name, 1) for name in ("nome_marca", "valor_centavos", "valor_formatado")),
        *(
            (name, 0)
            for name in ("tipo_veiculo", "nome_modelo", "nome_combustivel", "zero_km")
        ),
    ],
    profiling.label_cardinality: [
        ("tipo_veiculo", 3, 1, 1, 0, 0.5, 1, 1.5, 2, 1),
        *(
            (name, 3, 4 / 3, sqrt(1 / 3), 1, 1, 1, 1.5, 2, 1)
            for name in (
                "nome_marca",
                "nome_modelo",
                "nome_combustivel",
                "sigla_combustivel",
            )
        ),
    ],
    profiling.brand_conflicts: [
        ("000001-1", "Aurora", 2, 2026, 2026),
        ("000001-1", "AURORA", 1, 2026, 2026),
    ],
    profiling.model_name_conflicts: [
        ("000002-1", "Raio", 2, 1),
        ("000002-1", "Vento 1.0", 1, 2),
    ],
    profiling.fuel_history: [
        ("000002-1", "f", "Flex", 1, 2026, 2026),
        ("000002-1", "g", "Gasolina", 2, 2026, 2026),
    ],
    quality.vehicle_type_monitor: [
        ("carro", 5, True, 2, 1),
        ("moto", 2, True, 1, 1),
        (None, 1, False, 1, 0),
    ],
    quality.fuel_mapping_audit: [
        ("g", "Gasolina", 6, 1, 6, False, 202601, 202603),
        ("f", "Flex", 1, 2, 2, True, 202601, 202601),
        ("f", "FLEX", 1, 2, 2, True, 202604, 202604),
    ],
    quality.price_text_audit: [
        *((row_id, "R$ 50.000,00", 5_000_000, 5_000_000, "ok") for row_id in range(4)),
        (4, "R$ 1.234,125", 5_000_000, 123_412, "mismatch"),
        (5, "R$ 0,00", 0, 0, "not_positive"),
        (6, "R$ 50.000,00", None, 5_000_000, "no_number"),
        (7, "NaN", 5_000_000, None, "unreadable"),
    ],
}


def with_row_ids(rows):
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {"bronze_history": with_row_ids(HISTORY)}
    return write_data_dir(spark, tmp_path_factory.mktemp("raw"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_only_valid_vehicles_in_new_months_shift_surrogate_keys(spark, tmp_path):
    history_rows = [price(202601, 2, **NEW_VEHICLE), price(202601, 4)]
    monthly_rows = [
        price(202601, 1),
        price(202602, 2),
        price(202602, 3, centavos=0),
        price(202602, 4),
    ]
    tables = {
        "bronze_history": with_row_ids(history_rows),
        "bronze_monthly": with_row_ids(monthly_rows),
    }
    assert_rows(
        vehicle_key_remap(spark, write_data_dir(spark, tmp_path, tables)),
        [
            (1, None, "000002-1", 2020, False, "g"),
            (2, 1, "000002-1", None, True, "g"),
            (3, 2, "000004-1", 2020, False, "g"),
        ],
    )
