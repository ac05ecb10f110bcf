"""Generate a data directory of edge-case rows. All corrupted text is synthetic test data."""

import json
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from motorlake.operators.checkpoints import create_small_df
from motorlake.schema import (
    BRONZE_SCHEMA,
    DATE_SCHEMA,
    PRICE_SCHEMA,
    SOURCE_COLUMNS,
    VEHICLE_SCHEMA,
)
from motorlake.sources.tables import RELEASE_SCHEMA, RESPONSE_SCHEMA
from tests import builders
from tests.builders import price, release

# Includes one name in both NFC and NFD, and two characters whose sort order is reversed in UTF-16.
BRANDS = [
    "Zarvelo",
    "zarvelo",
    "Zarvelo ",
    "Ipê",
    "Ipe\u0302",
    "",
    "\uff5e",
    "\U0001f697",
    "D'Or",
]
MODELS = ["Vento 1.0", "Vento-1.0", "Duna", "", "x" * 1500, "a|b", "Serra II"]
FUELS = [
    ("g", "Gasolina"),
    ("f", "Flex"),
    ("e", "Álcool"),
    ("", "Vapor"),
    ("G", "Gasolina"),
]
TYPES = ["carro", "carro", "moto", "caminhão", "CARRO de mão", ""]
INVALID_VALUES = {
    "codigo": [
        "",
        " 000001-1",
        "000001-1\n",
        "000001\u20131",
        "٠٠٠٠٠١-١",
        "0000011\u00a0",
    ],
    "valor_formatado": [
        "",
        "NaN",
        "inf",
        "1,0d",
        "R$\u00a050.000",
        "5e4",
        "1e400",
        "50.000,005",
    ],
    "valor_centavos": [0, -5, 2**62],
    "ano_modelo": [9999, -1, 10**15],
    "zero_km": [True, False],
    "nome_marca": BRANDS,
    "nome_modelo": MODELS,
    "tipo_veiculo": TYPES,
}
HISTORY_MONTHS = [202509, 202510, 202511, 202512]
STAR_MONTHS = [
    201811,
    201812,
    201901,
    201902,
    201904,
    201912,
    202001,
    202002,
    202406,
    202505,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all eight tables that still allow the lake jobs to complete."""
    rng = Random(seed)
    history = _generate_prices(rng, HISTORY_MONTHS)
    history += [price(mes_referencia=month) for month in (0, 13, -1, 123, None, None)]
    history += [price(ano_referencia=None), price(202510, sigla_combustivel=None)]
    history += [
        price(202511, 70, sigla_combustivel="n", nome_combustivel=n)
        for n in ("GNV", None)
    ]
    monthly = [
        *_generate_prices(rng, [202603], file_name="prices_março [1]+50%/..?.parquet"),
        *_generate_prices(rng, [202601], file_name="prices_2026_02.parquet"),
        *_generate_prices(rng, [202512]),
        *_generate_prices(rng, [202602, 202613], file_name="Prices_2026_02.parquet"),
        *(
            price(202604, file_name=name)
            for name in ("", "..", "_tmp", "prices_.parquet ")
        ),
    ]
    snapshots = [
        *_generate_prices(rng, [202601, 202602], release_id=3),
        *_generate_prices(
            rng, [202601, 202602], release_id=4, asset_name="Full.PARQUET"
        ),
        *_generate_prices(rng, [202602], release_id=4, asset_name="x-MERGED.parquet"),
        price(202600, release_id=5),
        *_generate_prices(rng, [202602, 202604], release_id=6),
        *_generate_prices(rng, [202604], release_id=99),
    ]
    return {
        "bronze_history": _assign_row_ids(rng, history),
        "bronze_monthly": _assign_row_ids(rng, monthly),
        "release_rows": _assign_row_ids(rng, snapshots),
        "source_releases": _generate_releases(),
        "inflation_responses": _generate_responses(rng),
        **_generate_star_tables(rng),
    }


def write_data_dir(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[dict]]
) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    schemas = {
        "bronze_history": BRONZE_SCHEMA,
        "bronze_monthly": builders.MONTHLY_SCHEMA,
        "release_rows": builders.SNAPSHOT_SCHEMA,
        "source_releases": RELEASE_SCHEMA,
        "inflation_responses": RESPONSE_SCHEMA,
        "star_dates": DATE_SCHEMA,
        "star_vehicles": VEHICLE_SCHEMA,
        "star_prices": PRICE_SCHEMA,
    }
    for name, rows in tables.items():
        df = create_small_df(spark, rows, schemas[name])
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def _generate_prices(rng: Random, months: list[int], **overrides: object) -> list[dict]:
    rows = []
    nullable_cols = [
        c for c in SOURCE_COLUMNS if not c.endswith(("referencia", "combustivel"))
    ]
    for month in months:
        for index in rng.sample(range(30 + month % 100), 24):
            fuel_code, fuel_name = FUELS[index % len(FUELS)]
            row = price(
                month,
                index // 3 + (month > 202512) * (index % 4 == 0) * 5,
                rng.choice([5_000_000, 5_000_000, 123_456_789, 1]),
                sigla_combustivel=fuel_code,
                nome_combustivel=fuel_name,
                nome_marca=BRANDS[index // 6],
                nome_modelo=MODELS[index // 3 % len(MODELS)],
                ano_modelo=2020 + index % 3 if index % 3 else None,
                zero_km=not index % 3,
                **overrides,
            )
            column = rng.choice(list(INVALID_VALUES))
            corrupted = {**row, column: rng.choice(INVALID_VALUES[column])}
            with_null = {**row, rng.choice(nullable_cols): None}
            edge_cases = [
                [corrupted],
                [with_null],
                [row] * 3,
                [corrupted] * 2,
                [row, corrupted, row],
            ]
            edge_cases.append([with_null, row])
            rows += rng.choice(edge_cases) if rng.random() < 0.5 else [row]
    rng.shuffle(rows)
    return rows


def _assign_row_ids(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign increasing row IDs with varying gaps, starting below zero, then shuffle the rows."""
    rows_with_ids, row_id = [], -(2**45)
    for row in rows:
        row_id += rng.choice([1, 1, 1, 7, 2**17, 2**41])
        rows_with_ids.append({**row, "row_id": row_id})
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_releases() -> list[dict]:
    return [
        release(0, "v2025.10.0", None),
        release(1, "v2025.12.0", []),
        release(2, "v2026.01.0", ["a.parquet", "a.parquet"], draft=None),
        release(3, "v2026.02.2"),
        release(4, "v2026.02.010", ["x-MERGED.parquet", None, "Full.PARQUET"]),
        release(5, "v2026.03.0", ["prices-latest.parquet ", "notes.csv"]),
        release(
            6,
            "v2026.04.01",
            ["b.parquet", builders.DEFAULT_ASSET, builders.DEFAULT_ASSET],
        ),
        release(-6, "v2026.04.1"),
        release(7, "v2026.05.0", draft=True),
        *(
            release(10 + i, tag)
            for i, tag in enumerate(
                [None, "v1999.01.0", "v2026.13.0", "v2026.06.0\n", "v"]
            )
        ),
    ]


def _generate_responses(rng: Random) -> list[dict]:
    def make_record(month: int) -> dict:
        date_str = f"{rng.choice(['01', '15'])}/{month % 100:02d}/{month // 100}"
        return {
            "data": date_str,
            "valor": rng.choice(["0.41", "-0.2", "+1", 0.5, 0, "0,3", None]),
        }

    valid_json = json.dumps([make_record(month) for month in STAR_MONTHS])
    bodies = [
        valid_json,
        json.dumps(
            [7, None, [], *map(make_record, [200012, *STAR_MONTHS[:5]])], indent=1
        ),
    ]
    bodies += [
        None,
        "",
        valid_json[:-1],
        valid_json + " x",
        json.dumps(make_record(202001)),
        valid_json.replace('"', "'"),
    ]
    return [{"response_id": i, "body": body} for i, body in enumerate(bodies)]


def _generate_star_tables(rng: Random) -> dict[str, list[dict]]:
    vehicles = []
    for key in range(-5, 70):
        fuel_code, fuel_name = rng.choice(FUELS)
        model_year = rng.choice([None, 2015, 2020, 2026, 999])
        vehicles.append(
            builders.vehicle(
                key,
                codigo=rng.choice(["", *map(str, range(20))]),
                nome_marca=rng.choice(["Zarvelo"] * 5 + BRANDS),
                nome_modelo=rng.choice(MODELS),
                tipo_veiculo=rng.choice(TYPES),
                sigla_combustivel=fuel_code,
                nome_combustivel=fuel_name,
                ano_modelo=model_year,
                zero_km=model_year is None,
            )
        )
    amounts = [
        0.01,
        655.35,
        655.36,
        24_999.99,
        25_000,
        25_000,
        80_000.5,
        500_000,
        1e6,
        9e11,
    ]
    facts = [
        builders.fact_row(month, key, rng.choice(amounts))
        for month in [201810, 201903, *STAR_MONTHS]
        for key in rng.choices([*range(-5, 65), 900], k=70)
        if month != 201912
    ]
    return {
        "star_dates": [builders.month_row(month) for month in STAR_MONTHS],
        "star_vehicles": vehicles,
        "star_prices": facts,
    }
