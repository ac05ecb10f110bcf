"""Export the star schema and inflation tables, with display columns, for BI tools."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, initcap, lit

from motorlake.functions.money import price_band
from motorlake.functions.periods import month_axis_labels, month_labels
from motorlake.reports.evolution import with_inflation_rates
from motorlake.session import run_concurrently
from motorlake.sources.inflation import monthly_rates
from motorlake.sources.storage import StagingArea
from motorlake.star.model import Star

_FOLDER = "report_model"
_TABLES = ("dates", "vehicles", "prices", "inflation")


def refresh_report_model(star: Star, inflation: DataFrame, root: str) -> str:
    """Overwrite the reporting model's four tables and return the output directory."""
    vehicle_labels = {
        "tipo_veiculo": initcap("tipo_veiculo"),
        "marca_modelo": concat("nome_marca", lit(" | "), "nome_modelo"),
    }
    tables = (
        star.dates.withColumns({**month_labels(), **month_axis_labels()}),
        star.vehicles.withColumns(vehicle_labels),
        star.prices.withColumns(price_band()),
        inflation,
    )
    spark = inflation.sparkSession
    with StagingArea(spark, root) as staging:
        paths = (staging.path(f"{_FOLDER}/{name}") for name in _TABLES)
        write_tasks = (
            partial(df.write.parquet, path)
            for df, path in zip(tables, paths, strict=True)
        )
        run_concurrently(spark, *write_tasks)
        staging.publish(_FOLDER, replace=True)
    return f"{root}/{_FOLDER}"


def read_report_facts(spark: SparkSession, root: str) -> DataFrame:
    """Read all facts from an exported model, including the columns it adds to the star schema."""
    paths = [f"{root}/{_FOLDER}/{name}" for name in _TABLES]
    read_tasks = (partial(spark.read.parquet, path) for path in paths)
    dates, vehicles, prices, inflation = run_concurrently(spark, *read_tasks)
    model = replace(Star.read(spark, *paths[:3]), vehicles=vehicles, prices=prices)
    return model.facts(
        with_inflation_rates(dates, monthly_rates(inflation))
    ).rows.select(
        "date_key",
        "vehicle_key",
        "valor_centavos",
        "data",
        "ano_trimestre",
        "mes_ano",
        "tipo_veiculo",
        "marca_modelo",
        "faixa_preco_ordem",
        "faixa_preco",
        "ipca_mensal_pct",
    )
