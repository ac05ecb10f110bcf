"""Reference DuckDB SQL for the data quality queries, used in tests to verify the Spark jobs."""

from motorlake.quality.rules import RULES

SOURCE = """tipo_veiculo, codigo, nome_modelo, nome_marca, nome_combustivel, sigla_combustivel,
    ano_modelo, zero_km, valor_centavos, valor_formatado, mes_referencia, ano_referencia"""
GRAIN = "ano_referencia, mes_referencia, codigo, ano_modelo, sigla_combustivel"
MONTH_KEY = (
    "if(mes_referencia BETWEEN 1 AND 12, ano_referencia * 100 + mes_referencia, NULL)"
)
IS_VALID_CODE = "coalesce(regexp_full_match(codigo, '[0-9]{6}-[0-9]'), false)"
IS_PRICE_FILE = (
    "(starts_with(file_name, 'prices_') AND ends_with(file_name, '.parquet'))"
)
PRICE_FILES = f"SELECT * FROM bronze_monthly WHERE {IS_PRICE_FILE}"
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

_STRIPPED_PRICE = f"""regexp_replace(
    replace(replace(replace(valor_formatado, 'R$', ''), '.', ''), ',', '.'),
    '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"""
_PARSED_CENTAVOS = rf"""CASE
    WHEN regexp_full_match({_STRIPPED_PRICE}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast(try_cast({_STRIPPED_PRICE} AS DOUBLE) * 100 AS BIGINT) END"""


def classify_rows_sql(source_sql: str) -> str:
    """Build SQL that evaluates every rule per ``file_name`` and classifies each source row."""
    return f"""
    WITH flagged AS (
        SELECT *, {MONTH_KEY} AS date_key,
            min(row_id) OVER copies AS kept_index,
            count(*) OVER copies > 1 AS dup_001,
            tipo_veiculo IS NULL OR codigo IS NULL OR nome_modelo IS NULL OR nome_marca IS NULL
                OR nome_combustivel IS NULL OR sigla_combustivel IS NULL OR zero_km IS NULL
                OR valor_centavos IS NULL OR valor_formatado IS NULL OR mes_referencia IS NULL
                OR ano_referencia IS NULL AS null_001,
            coalesce(if(zero_km, ano_modelo IS NOT NULL, NOT zero_km AND ano_modelo IS NULL), false)
                AS null_002,
            mes_referencia IS NULL OR mes_referencia NOT BETWEEN 1 AND 12 AS time_001,
            coalesce(ano_modelo > ano_referencia + 1, false) AS time_002,
            NOT {IS_VALID_CODE} AS code_001,
            valor_centavos IS NULL OR valor_centavos <= 0 AS price_001,
            coalesce({_PARSED_CENTAVOS} <> valor_centavos, true) AS price_002,
            count(DISTINCT [nome_combustivel]) OVER (PARTITION BY file_name, sigla_combustivel) > 1
                AS fuel_001
        FROM ({source_sql})
        WINDOW copies AS (PARTITION BY file_name, {SOURCE})
    ), collided AS (
        SELECT *, row_id = kept_index
            AND count_if(row_id = kept_index) OVER (PARTITION BY file_name, {GRAIN}) > 1
            AS grain_001
        FROM flagged
    )
    SELECT *,
        concat_ws('|', if(null_001, 'DQ-NULL-001', NULL), if(null_002, 'DQ-NULL-002', NULL),
            if(time_001, 'DQ-TIME-001', NULL), if(time_002, 'DQ-TIME-002', NULL),
            if(code_001, 'DQ-CODE-001', NULL), if(price_001, 'DQ-PRICE-001', NULL),
            if(price_002, 'DQ-PRICE-002', NULL), if(fuel_001, 'DQ-FUEL-001', NULL),
            if(grain_001, 'DQ-GRAIN-001', NULL)) AS dq_reasons,
        CASE WHEN row_id <> kept_index THEN 'duplicate'
             WHEN dq_reasons <> '' THEN 'quarantined' ELSE 'trusted' END AS kind
    FROM collided"""


def _rule_report_sql(classified_sql: str, group_cols_sql: str) -> str:
    return f"""
    SELECT *, invalid_rows = 0 AS passed,
        if(rule = 'DQ-DUP-001', 'WARNING', 'ERROR') AS severity,
        CASE rule WHEN 'DQ-SCHEMA-001' THEN 'FAIL_PIPELINE' WHEN 'DQ-DUP-001' THEN 'DEDUPLICATE'
            ELSE 'QUARANTINE' END AS action,
        if(passed, 'NONE', action) AS effective_action
    FROM (
        SELECT *, unnest(counts) AS invalid_rows, unnest(range(1, 12))::INT AS rule_order,
            unnest(['DQ-SCHEMA-001', 'DQ-NULL-001', 'DQ-NULL-002', 'DQ-TIME-001', 'DQ-TIME-002',
                'DQ-CODE-001', 'DQ-PRICE-001', 'DQ-PRICE-002', 'DQ-DUP-001', 'DQ-GRAIN-001',
                'DQ-FUEL-001']) AS rule
        FROM (
            SELECT {group_cols_sql} [0, count(*) FILTER (null_001), count(*) FILTER (null_002),
                count(*) FILTER (time_001), count(*) FILTER (time_002), count(*) FILTER (code_001),
                count(*) FILTER (price_001), count(*) FILTER (price_002), count(*) FILTER (dup_001),
                count(*) FILTER (grain_001), count(*) FILTER (fuel_001)] AS counts
            FROM ({classified_sql}) GROUP BY ALL))"""


CLASSIFIED_HISTORY = classify_rows_sql(
    "SELECT *, NULL::VARCHAR AS file_name FROM bronze_history"
)
CLASSIFIED_FILES = classify_rows_sql(PRICE_FILES)

SILVER_ROWS = f"""
SELECT * REPLACE (ano_modelo::BIGINT AS ano_modelo),
    make_date(ano_referencia, mes_referencia, 1) AS data_referencia
FROM (SELECT row_id AS source_index, {SOURCE} FROM ({CLASSIFIED_HISTORY}) WHERE kind = 'trusted')
"""

QUARANTINE_ROWS = f"""
SELECT row_id AS source_index, {SOURCE}, dq_reasons, 'ERROR' AS dq_severity,
    'QUARANTINE' AS dq_action
FROM ({CLASSIFIED_HISTORY}) WHERE kind = 'quarantined'
"""

DUPLICATE_AUDIT = f"""
SELECT row_id AS source_index, kept_index, {SOURCE}, 'DQ-DUP-001' AS dq_reasons,
    'WARNING' AS dq_severity, 'DEDUPLICATE' AS dq_action
FROM ({CLASSIFIED_HISTORY}) WHERE kind = 'duplicate'
"""

DQ_REPORT = f"""
SELECT rule, rule_order, passed, invalid_rows, severity, action, effective_action,
    {[rule.message for rule in RULES]}[rule_order] AS message
FROM ({_rule_report_sql(CLASSIFIED_HISTORY, "")})
"""

RULES_BY_FILE = _rule_report_sql(CLASSIFIED_FILES, "file_name,")
DQ_REPORT_BY_FILE = f"""
SELECT file_name, rule, passed, invalid_rows, effective_action FROM ({RULES_BY_FILE})
"""

PRICE_TEXT_AUDIT = f"""
SELECT row_id, valor_formatado, valor_centavos, {_PARSED_CENTAVOS} AS parsed_centavos,
    CASE WHEN parsed_centavos IS NULL THEN 'unreadable'
         WHEN valor_centavos IS NULL THEN 'no_number'
         WHEN parsed_centavos <> valor_centavos THEN 'mismatch'
         WHEN valor_centavos <= 0 THEN 'not_positive' ELSE 'ok' END AS verdict
FROM bronze_history
"""

FUEL_MAPPING_AUDIT = f"""
SELECT sigla_combustivel, nome_combustivel, count(*) AS rows,
    count(*) OVER code AS names_of_code, (sum(count(*)) OVER code)::BIGINT AS code_rows,
    count(*) OVER code > 1 AS conflict,
    min({MONTH_KEY}) AS first_period, max({MONTH_KEY}) AS last_period
FROM bronze_history GROUP BY 1, 2 WINDOW code AS (PARTITION BY sigla_combustivel)
"""

VEHICLE_TYPE_MONITOR = """
SELECT tipo_veiculo, count(*) AS rows,
    coalesce(tipo_veiculo IN ('carro', 'moto', 'caminhão'), false) AS known,
    count(DISTINCT codigo) AS codes, count(DISTINCT codigo) FILTER (types > 1) AS unstable_codes
FROM (SELECT *, count(DISTINCT tipo_veiculo) OVER (PARTITION BY codigo) AS types
      FROM bronze_history)
GROUP BY 1
"""

VOLUME_ANOMALIES = f"""
WITH history AS (
    SELECT {MONTH_KEY} AS date_key, count(*) AS rows, false AS is_new
    FROM bronze_history WHERE date_key IS NOT NULL GROUP BY 1
), changes AS (
    SELECT *, lag(rows) OVER (ORDER BY date_key) AS previous_rows,
        100 * (rows / previous_rows - 1) AS change_pct
    FROM (FROM history UNION ALL
          SELECT {MONTH_KEY} AS date_key, count(*), true FROM ({PRICE_FILES})
          WHERE date_key > (SELECT coalesce(max(date_key), 0) FROM history) GROUP BY 1)
), bounded AS (
    SELECT * EXCLUDE (is_new),
        (SELECT min(change_pct) FROM changes WHERE NOT is_new) AS baseline_min_pct,
        (SELECT max(change_pct) FROM changes WHERE NOT is_new) AS baseline_max_pct
    FROM changes WHERE is_new
)
SELECT *, change_pct < baseline_min_pct OR change_pct > baseline_max_pct AS anomalous FROM bounded
"""
