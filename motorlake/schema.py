"""Schemas and keys for the price catalogue. Amounts are in centavos (100 centavos = 1 BRL)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from motorlake.errors import SchemaError


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


# The twelve source columns of a price record, with the types used to read Bronze.
SOURCE_TYPES = {
    "tipo_veiculo": "string",
    "codigo": "string",
    "nome_modelo": "string",
    "nome_marca": "string",
    "nome_combustivel": "string",
    "sigla_combustivel": "string",
    "ano_modelo": "double",
    "zero_km": "boolean",
    "valor_centavos": "bigint",
    "valor_formatado": "string",
    "mes_referencia": "int",
    "ano_referencia": "int",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
BRONZE_SCHEMA = _to_ddl({"row_id": "bigint", **SOURCE_TYPES})
_SILVER_TYPES = {
    "source_index": "bigint",
    "file_name": "string",
    **SOURCE_TYPES,
    "ano_modelo": "bigint",
    "data_referencia": "date",
}
SILVER_SCHEMA = _to_ddl(_SILVER_TYPES)

PERIOD = ("ano_referencia", "mes_referencia")
# Expected unique key of a price record. Labels are excluded because they change over time.
GRAIN = ("codigo", "ano_modelo", "sigla_combustivel", *PERIOD)
# Natural key of a vehicle. New vehicles have no model year, so comparisons must be null-safe.
VEHICLE = ("codigo", "ano_modelo", "zero_km", "sigla_combustivel")
LABELS = ("nome_marca", "nome_modelo", "tipo_veiculo", "nome_combustivel")

# The vehicle types and fuel names that the catalogue publishes.
VEHICLE_TYPES = ("carro", "moto", "caminhão")
FUELS = {
    "diesel": "Diesel",
    "alcool": "Álcool",
    "flex": "Flex",
    "gasolina": "Gasolina",
    "hibrido": "Híbrido",
    "eletrico": "Elétrico",
    "gnv": "GNV",
}

_DIMENSION_TYPES = {
    "vehicle_key": "bigint",
    "codigo": "string",
    "nome_marca": "string",
    "nome_modelo": "string",
    "tipo_veiculo": "string",
    "ano_modelo": "bigint",
    "zero_km": "boolean",
    "sigla_combustivel": "string",
    "nome_combustivel": "string",
}
VEHICLE_COLUMNS = tuple(_DIMENSION_TYPES)
VEHICLE_SCHEMA = _to_ddl(_DIMENSION_TYPES)
DATE_SCHEMA = "date_key bigint, ano_referencia int, mes_referencia int"
PRICE_SCHEMA = "date_key bigint, vehicle_key bigint, valor_centavos bigint"


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def missing_columns(
    df: DataFrame, required: Iterable[str] = SOURCE_COLUMNS
) -> list[str]:
    """Return the required columns missing from ``df``, sorted by name."""
    return sorted(set(required) - set(df.columns))


def require_columns(
    df: DataFrame, required: Iterable[str] = SOURCE_COLUMNS, table: str = "Bronze"
) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any required column."""
    if missing := missing_columns(df, required):
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")


def conform_to_source_schema(df: DataFrame, table: str = "Bronze") -> DataFrame:
    """Validate that the source columns are present and cast them to their declared types.

    The publisher guarantees column names but not types: a model year may arrive as an integer,
    or as a float with NaN for missing values. Extra columns pass through unchanged.
    """
    require_columns(df, table=table)
    actual_types = dict(df.dtypes)
    casts = {
        name: col(name).try_cast(dtype)
        for name, dtype in SOURCE_TYPES.items()
        if actual_types[name] != dtype
    }
    casts["ano_modelo"] = expr("nanvl(try_cast(ano_modelo AS double), NULL)")
    return df.withColumns(casts)
