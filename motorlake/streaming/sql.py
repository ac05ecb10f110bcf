"""DuckDB reference SQL: batch queries that tests use to verify the streaming jobs' results."""

from motorlake.plans.sql import FILE_SUMMARIES
from motorlake.quality.sql import GRAIN, CLASSIFIED_HISTORY, SOURCE, classify_rows_sql
from motorlake.star.sql import (
    FACTS,
    FIRST_DAY,
    LABELS,
    TRUSTED_FILES,
    VEHICLE_NATURAL_KEY,
)

STREAM_SILVER_INGEST = f"""
SELECT row_id AS source_index, file_name, {SOURCE}, {FIRST_DAY} AS data_referencia
FROM ({TRUSTED_FILES})
WHERE file_name IN (SELECT arg_min(file_name, first_row_id) FROM ({FILE_SUMMARIES})
                    WHERE date_key IS NOT NULL AND silver_rows > 0 GROUP BY date_key)
"""

STREAM_DISTINCT_ROWS = f"""
SELECT DISTINCT {SOURCE} FROM release_rows WHERE lower(asset_name) NOT LIKE '%merged%'
"""

STREAM_LATEST_VEHICLE = f"""
SELECT codigo, ano_modelo::BIGINT AS ano_modelo, zero_km, sigla_combustivel, {LABELS},
    valor_centavos, date_key, row_id AS source_index, count(*) OVER vehicle AS observations
FROM ({CLASSIFIED_HISTORY}) WHERE NOT null_001 AND date_key IS NOT NULL AND valor_centavos > 0
WINDOW vehicle AS (PARTITION BY {VEHICLE_NATURAL_KEY})
QUALIFY row_number() OVER (vehicle ORDER BY date_key DESC, row_id) = 1
"""

STREAM_QUALITY_COUNTS = f"""
SELECT release_id, asset_name, count(*) AS rows,
    count(*) FILTER (null_001) AS null_001, count(*) FILTER (null_002) AS null_002,
    count(*) FILTER (time_001) AS time_001, count(*) FILTER (time_002) AS time_002,
    count(*) FILTER (code_001) AS code_001, count(*) FILTER (price_001) AS price_001,
    count(*) FILTER (price_002) AS price_002,
    count(*) FILTER (null_001 OR null_002 OR time_001 OR time_002 OR code_001 OR price_001
                     OR price_002) AS faulty_rows
FROM ({classify_rows_sql("SELECT *, asset_name AS file_name FROM release_rows")}) GROUP BY 1, 2
"""

STREAM_COLLISION_WATCH = f"""
SELECT * REPLACE (ano_modelo::BIGINT AS ano_modelo)
FROM (SELECT {GRAIN}, count(DISTINCT ({SOURCE})) AS variants, count(*) AS rows,
             min(row_id) AS first_row_id, min(valor_centavos) AS min_centavos,
             max(valor_centavos) AS max_centavos
      FROM bronze_monthly GROUP BY ALL)
WHERE variants > 1
"""

STREAM_MARKET_TOTALS = f"""
SELECT date_key, tipo_veiculo, count(*) AS rows, sum(valor_centavos)::BIGINT AS total_centavos,
    min(valor_centavos) / 100 AS min_price_brl, avg(valor_centavos) / 100 AS mean_price_brl,
    max(valor_centavos) / 100 AS max_price_brl
FROM {FACTS} GROUP BY ALL
"""
