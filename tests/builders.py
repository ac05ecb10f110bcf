"""Builders for small test tables. All vehicles, prices, releases and URLs are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators.checkpoints import create_small_df
from motorlake.schema import BRONZE_SCHEMA, DATE_SCHEMA, PRICE_SCHEMA, VEHICLE_SCHEMA
from motorlake.sources.landing import monthly_file_name
from motorlake.sources.tables import RELEASE_SCHEMA
from motorlake.star.model import Star

MONTHLY_SCHEMA = f"file_name string, {BRONZE_SCHEMA}"
SNAPSHOT_SCHEMA = f"release_id bigint, asset_name string, {BRONZE_SCHEMA}"
DEFAULT_ASSET = "prices-latest.parquet"

_DEFAULT_CAR = {
    "tipo_veiculo": "carro",
    "nome_modelo": "Vento 1.0",
    "nome_marca": "Aurora",
    "nome_combustivel": "Gasolina",
    "sigla_combustivel": "g",
    "ano_modelo": 2020,
    "zero_km": False,
}


def format_price(centavos: int) -> str:
    return f"R$ {centavos / 100:_.2f}".replace(".", ",").replace("_", ".")


def price(
    month: int = 202601, code: int = 1, centavos: int = 5_000_000, **changes: Any
) -> dict:
    """Build a price row with valid defaults, overridden by ``changes``."""
    return {
        **_DEFAULT_CAR,
        "codigo": f"{code:06d}-1",
        "valor_centavos": centavos,
        "valor_formatado": format_price(centavos),
        "mes_referencia": month % 100,
        "ano_referencia": month // 100,
        "file_name": monthly_file_name(month),
        "asset_name": DEFAULT_ASSET,
        **changes,
    }


def make_bronze_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = BRONZE_SCHEMA
) -> DataFrame:
    """Build a bronze DataFrame with sequential ``row_id`` values starting at 0."""
    return create_small_df(
        spark, ({"row_id": i, **row} for i, row in enumerate(rows)), schema
    )


def files(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_bronze_df(spark, rows, MONTHLY_SCHEMA)


def make_snapshots_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_bronze_df(spark, rows, SNAPSHOT_SCHEMA)


def release(
    release_id: int,
    tag: str | None,
    assets: Iterable | None = (DEFAULT_ASSET,),
    draft: Any = False,
) -> dict:
    base_url = f"https://example.invalid/{release_id}"
    asset_records = assets and [
        {"name": name, "browser_download_url": f"{base_url}/{i}", "size": i}
        for i, name in enumerate(assets)
    ]
    return {
        "release_id": release_id,
        "tag_name": tag,
        "draft": draft,
        "html_url": base_url,
        "url": f"{base_url}/api",
        "assets": asset_records,
    }


def make_releases_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, rows, RELEASE_SCHEMA)


def month_row(key: int) -> dict:
    return {"date_key": key, "ano_referencia": key // 100, "mes_referencia": key % 100}


def vehicle(key: int, **changes: Any) -> dict:
    return {"vehicle_key": key, "codigo": f"{key:06d}-1", **_DEFAULT_CAR, **changes}


def fact_row(month: int, key: int, reais: float) -> dict:
    return {"date_key": month, "vehicle_key": key, "valor_centavos": round(reais * 100)}


def star(
    spark: SparkSession,
    months: Iterable[int],
    vehicles: Iterable[dict],
    facts: Iterable[tuple],
) -> Star:
    """Build a star schema from month keys, vehicle rows and (month, vehicle key, reais) tuples."""
    dates_df = create_small_df(spark, map(month_row, months), DATE_SCHEMA)
    prices_df = create_small_df(
        spark, (fact_row(*fact) for fact in facts), PRICE_SCHEMA
    )
    return Star(
        dates_df, dates_df, create_small_df(spark, vehicles, VEHICLE_SCHEMA), prices_df
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for multiple columns. Nulls sort first."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the mtime of every file under ``directory``, to check that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
