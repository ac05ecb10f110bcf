"""DuckDB reference SQL for the star schema queries, used by tests to verify the Spark jobs."""

from motorlake.quality.sql import CLASSIFIED_FILES, CLASSIFIED_HISTORY
from motorlake.star.queries import ABOVE_MARKET_SQL

VEHICLE_NATURAL_KEY = "codigo, ano_modelo, zero_km, sigla_combustivel"
LABELS = "nome_marca, nome_modelo, tipo_veiculo, nome_combustivel"
ATTRIBUTES = """codigo, nome_marca, nome_modelo, tipo_veiculo, ano_modelo, zero_km,
    sigla_combustivel, nome_combustivel"""
FIRST_DAY = "make_date(ano_referencia, mes_referencia, 1)"
MEDIAN = "median(valor_centavos) / 100"
FACTS = "star_prices JOIN star_dates USING (date_key) JOIN star_vehicles USING (vehicle_key)"

_TRUSTED = "SELECT * REPLACE (ano_modelo::BIGINT AS ano_modelo) FROM ({}) WHERE kind = 'trusted'"
TRUSTED_HISTORY = _TRUSTED.format(CLASSIFIED_HISTORY)
TRUSTED_FILES = _TRUSTED.format(CLASSIFIED_FILES)
OLD_AND_NEW_ROWS = f"""
WITH old AS ({TRUSTED_HISTORY})
SELECT *, true AS is_old FROM old UNION ALL BY NAME
SELECT *, false AS is_old FROM ({TRUSTED_FILES}) ANTI JOIN old USING (date_key)
"""

_MONTH_LABELS = f"""strftime({FIRST_DAY}, '%Y-%m') AS ano_mes,
    'Q' || quarter({FIRST_DAY}) AS trimestre,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][mes_referencia] AS nome_mes"""
_LATEST_FACTS = """star_prices JOIN star_vehicles USING (vehicle_key)
    WHERE date_key = (SELECT max(date_key) FROM star_prices)"""
_ROW_AND_VEHICLE_COUNTS = (
    "count(*) AS rows, count(DISTINCT vehicle_key) AS distinct_vehicles"
)
_CODES_AND_MEDIAN = (
    f"count(DISTINCT codigo) AS distinct_codes, {MEDIAN} AS median_price_brl"
)
_PERCENT = """(20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100
    AS pct"""

GOLD_DIM_DATE = f"""
SELECT DISTINCT date_key, ano_referencia, mes_referencia, {_MONTH_LABELS} FROM ({TRUSTED_HISTORY})
"""

GOLD_DIM_VEHICLE = f"""
SELECT row_number() OVER (ORDER BY {VEHICLE_NATURAL_KEY}) AS vehicle_key, {ATTRIBUTES}
FROM (FROM ({TRUSTED_HISTORY})
      QUALIFY row_number() OVER (PARTITION BY {VEHICLE_NATURAL_KEY} ORDER BY date_key DESC) = 1)
"""

VEHICLE_KEY_REMAP = f"""
SELECT row_number() OVER (ORDER BY {VEHICLE_NATURAL_KEY}) AS new_key,
    if(is_old, row_number() OVER (PARTITION BY is_old ORDER BY {VEHICLE_NATURAL_KEY}), NULL) AS old_key,
    {VEHICLE_NATURAL_KEY}
FROM (SELECT {VEHICLE_NATURAL_KEY}, bool_or(is_old) AS is_old FROM ({OLD_AND_NEW_ROWS}) GROUP BY ALL)
"""

VEHICLE_LABEL_HISTORY = f"""
SELECT {VEHICLE_NATURAL_KEY}, (row_number() OVER (vehicle ORDER BY min(date_key)))::INT AS version, {LABELS},
    min(date_key) AS first_period, max(date_key) AS last_period, count(*) AS months,
    max(date_key) = max(max(date_key)) OVER vehicle AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY {VEHICLE_NATURAL_KEY} ORDER BY date_key)
                - row_number() OVER (PARTITION BY {VEHICLE_NATURAL_KEY}, {LABELS} ORDER BY date_key) AS run
      FROM ({TRUSTED_HISTORY}))
GROUP BY {VEHICLE_NATURAL_KEY}, {LABELS}, run WINDOW vehicle AS (PARTITION BY {VEHICLE_NATURAL_KEY})
"""

STAR_INTEGRITY_AUDIT = """
SELECT *, orphan_date_keys + orphan_vehicle_keys + duplicate_fact_keys + duplicate_date_keys
    + duplicate_vehicle_keys = 0 AS referential_integrity_passed
FROM (SELECT
    (SELECT count(*) FROM star_prices) AS fact_rows,
    (SELECT count(*) FROM star_dates) AS date_rows,
    (SELECT count(*) FROM star_vehicles) AS vehicle_rows,
    (SELECT count(*) FROM star_prices ANTI JOIN star_dates USING (date_key)) AS orphan_date_keys,
    (SELECT count(*) FROM star_prices ANTI JOIN star_vehicles USING (vehicle_key))
        AS orphan_vehicle_keys,
    (SELECT count(*)
     FROM (SELECT 1 FROM star_prices GROUP BY date_key, vehicle_key HAVING count(*) > 1))
        AS duplicate_fact_keys,
    (SELECT count(*) FROM (SELECT 1 FROM star_dates GROUP BY date_key HAVING count(*) > 1))
        AS duplicate_date_keys,
    (SELECT count(*) FROM (SELECT 1 FROM star_vehicles GROUP BY vehicle_key HAVING count(*) > 1))
        AS duplicate_vehicle_keys)
"""

STAR_OVERVIEW = f"""
SELECT count(*) AS fact_rows, count(DISTINCT vehicle_key) AS distinct_vehicle_keys,
    min({FIRST_DAY}) AS first_period, max({FIRST_DAY}) AS last_period
FROM {FACTS}
"""

STAR_PREVIEW = f"""
SELECT table_name, place::INT AS row_order, date_key, ano_referencia, mes_referencia, vehicle_key,
    {ATTRIBUTES}, valor_centavos
FROM (
    SELECT 'star_dates' AS table_name, row_number() OVER (ORDER BY date_key DESC) AS place, *
    FROM star_dates
    UNION ALL BY NAME
    SELECT 'star_vehicles' AS table_name, row_number() OVER (ORDER BY vehicle_key) AS place, *
    FROM star_vehicles
    UNION ALL BY NAME
    SELECT 'star_prices' AS table_name,
        row_number() OVER (ORDER BY date_key DESC, vehicle_key, valor_centavos) AS place, *
    FROM star_prices)
WHERE place <= 5
"""

PRICES_ENRICHED = f"""
SELECT date_key, vehicle_key, {FIRST_DAY} AS data_referencia, ano_referencia, mes_referencia,
    {_MONTH_LABELS}, {ATTRIBUTES}, valor_centavos
FROM {FACTS}
"""

MONTHLY_MARKET_SUMMARY = f"""
SELECT date_key, {FIRST_DAY} AS data_referencia, ano_referencia, mes_referencia, {_ROW_AND_VEHICLE_COUNTS},
    {_CODES_AND_MEDIAN}
FROM {FACTS} GROUP BY ALL
"""

LATEST_BRAND_SUMMARY = f"""
SELECT nome_marca, {_ROW_AND_VEHICLE_COUNTS}, {_CODES_AND_MEDIAN}, min(valor_centavos) / 100 AS min_price_brl,
    max(valor_centavos) / 100 AS max_price_brl
FROM {_LATEST_FACTS} GROUP BY 1
"""

LATEST_FUEL_MIX = f"""
SELECT nome_combustivel, sigla_combustivel, {_ROW_AND_VEHICLE_COUNTS}, {_PERCENT}, {MEDIAN} AS median_price_brl
FROM {_LATEST_FACTS} GROUP BY 1, 2
"""

VEHICLE_TYPE_SUMMARY = f"""
SELECT tipo_veiculo, {_ROW_AND_VEHICLE_COUNTS}, {_PERCENT}, {_CODES_AND_MEDIAN}
FROM star_prices JOIN star_vehicles USING (vehicle_key) GROUP BY 1
"""

TOP_BRANDS_BY_PRICE = f"""
SELECT nome_marca, (row_number() OVER (ORDER BY {MEDIAN} DESC, nome_marca))::INT AS place, {_ROW_AND_VEHICLE_COUNTS},
    {_CODES_AND_MEDIAN}
FROM {_LATEST_FACTS} GROUP BY 1 QUALIFY place <= 20
"""

AD_HOC_CATALOG_SQL = f"""
WITH vw_prices_enriched AS ({PRICES_ENRICHED}),
    vw_monthly_market_summary AS ({MONTHLY_MARKET_SUMMARY})
{ABOVE_MARKET_SQL}
"""

SUMMARY_VIEW_ORDER = f"""
SELECT * EXCLUDE (sign),
    (rank() OVER (PARTITION BY view_name ORDER BY sign * sort_value))::INT AS place
FROM (
    SELECT 'monthly_market_summary' AS view_name, date_key::VARCHAR AS label,
        NULL::VARCHAR AS sigla_combustivel, date_key::DOUBLE AS sort_value, 1 AS sign
    FROM ({MONTHLY_MARKET_SUMMARY})
    UNION ALL SELECT 'latest_brand_summary', nome_marca, NULL, median_price_brl, -1
    FROM ({LATEST_BRAND_SUMMARY})
    UNION ALL SELECT 'latest_fuel_mix', nome_combustivel, sigla_combustivel, rows, -1
    FROM ({LATEST_FUEL_MIX})
    UNION ALL SELECT 'vehicle_type_summary', tipo_veiculo, NULL, rows, -1
    FROM ({VEHICLE_TYPE_SUMMARY}))
"""
