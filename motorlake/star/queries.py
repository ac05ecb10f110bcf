"""Dimension, audit and view queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.quality.triage import trusted_rows
from motorlake.session import run_concurrently
from motorlake.sources.landing import is_price_file
from motorlake.sources.tables import read_history, read_monthly
from motorlake.star import dimensions, integrity, views
from motorlake.star.model import read_star

# Example ad hoc query: count prices above the monthly market median, by year and vehicle type.
ABOVE_MARKET_SQL = """
    SELECT prices.ano_referencia, tipo_veiculo,
           count(*) AS prices,
           count(*) FILTER (WHERE valor_centavos / 100 > median_price_brl) AS above_market,
           avg(valor_centavos) / 100 AS mean_price_brl
    FROM vw_prices_enriched AS prices
    JOIN vw_monthly_market_summary USING (date_key)
    GROUP BY prices.ano_referencia, tipo_veiculo
"""


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from trusted history rows."""
    return dimensions.build_date_dimension(trusted_rows(read_history(spark, data_dir)))


def gold_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension from trusted history rows."""
    silver = trusted_rows(read_history(spark, data_dir))
    return dimensions.vehicle_dimension(
        dimensions.get_latest_row_candidates(silver)
    ).drop("last_seen")


def vehicle_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of vehicle labels, which the dimension overwrites."""
    return dimensions.build_label_history(trusted_rows(read_history(spark, data_dir)))


def vehicle_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old to new vehicle surrogate keys for a rebuild that includes the landed months."""
    history, landed = read_trusted_history_and_files(spark, data_dir)
    old_vehicles, old_months = dimensions.build_vehicles_and_months(history)
    return dimensions.remap_keys(
        old_vehicles, dimensions.exclude_months(landed, old_months)
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, orphan keys and duplicate keys in the stored star schema."""
    return integrity.audit_keys(read_star(spark, data_dir))


def star_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, vehicle count and date range of the star schema."""
    return integrity.summarize_star(read_star(spark, data_dir))


def star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each table in the star schema."""
    return integrity.preview_star(read_star(spark, data_dir))


def prices_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices enriched with date and vehicle attributes."""
    return views.enriched_prices(read_star(spark, data_dir))


def monthly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, coverage and median price by month."""
    return views.market_by_month(read_star(spark, data_dir))


def latest_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and price range by brand for the latest month."""
    return views.latest_brands(read_star(spark, data_dir))


def latest_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row share and median price by fuel type for the latest month."""
    return views.latest_fuels(read_star(spark, data_dir))


def vehicle_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row share, coverage and median price by vehicle type across all months."""
    return views.market_by_type(read_star(spark, data_dir))


def top_brands_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 brands by median price for the latest month."""
    return views.get_top_brands_by_price(read_star(spark, data_dir))


def summary_view_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four summary views and rank each view's rows by output order."""
    views.register_views(read_star(spark, data_dir), views.VIEW_ORDERS)
    return views.rank_view_rows(spark)


def ad_hoc_catalog_sql(
    spark: SparkSession, data_dir: str, sql: str = ABOVE_MARKET_SQL
) -> DataFrame:
    """Register the star schema's tables and views, and run ``sql`` against them."""
    views.register_views(read_star(spark, data_dir))
    return spark.sql(sql)


def read_trusted_history_and_files(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Read trusted rows from the history and the price files, validating each independently."""
    return run_concurrently(
        spark,
        lambda: trusted_rows(read_history(spark, data_dir)),
        lambda: trusted_rows(
            read_monthly(spark, data_dir).filter(is_price_file()), ["file_name"]
        ),
    )
