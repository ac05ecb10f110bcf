"""DuckDB reference queries that define the expected output of the Spark profiling jobs in tests."""

from motorlake.quality.sql import IS_VALID_CODE, GRAIN, SOURCE, WHITE_SPACE

_SUMMARY_STATS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS max"""
_MONTHS = """
SELECT *, 100 * (rows - lag(rows) OVER earlier) / lag(rows) OVER earlier AS mom_pct_change
FROM (SELECT make_date(ano_referencia, mes_referencia, 1) AS data_referencia, count(*) AS rows
      FROM bronze_history WHERE ano_referencia IS NOT NULL AND mes_referencia BETWEEN 1 AND 12
      GROUP BY 1)
WINDOW earlier AS (ORDER BY data_referencia)
"""
_OCCURRENCE_STATS = """count(*) AS occurrences, min(ano_referencia) AS first_year,
    max(ano_referencia) AS last_year"""


def _union_per_column(columns: str, template: str) -> str:
    return " UNION ALL ".join(
        template.format(column=name.strip()) for name in columns.split(",")
    )


def _conflicting_codes_predicate(label: str) -> str:
    return f"""{label} IS NOT NULL AND codigo IN (
        SELECT codigo FROM bronze_history GROUP BY 1 HAVING count(DISTINCT {label}) > 1)"""


NULL_PROFILE = _union_per_column(
    SOURCE,
    """SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count,
        100 * null_count / nullif(count(*), 0) AS null_pct
    FROM bronze_history""",
)

ZERO_KM_CROSSTAB = """
WITH cells AS (
    SELECT zero_km, unnest(['true', 'false', 'All']) AS year_missing
    FROM (SELECT unnest(['true', 'false', 'All']) AS zero_km)
), counted AS (
    SELECT coalesce(a, 'All') AS zero_km, coalesce(b, 'All') AS year_missing, count(*) AS found
    FROM (SELECT zero_km::VARCHAR AS a, (ano_modelo IS NULL)::VARCHAR AS b
          FROM bronze_history WHERE zero_km IS NOT NULL)
    GROUP BY CUBE (a, b)
)
SELECT zero_km, year_missing, coalesce(found, 0) AS rows
FROM cells LEFT JOIN counted USING (zero_km, year_missing)
"""

MONTHLY_VOLUME = f"""
WITH months AS ({_MONTHS}), calendar AS (
    SELECT unnest(generate_series(min(data_referencia), max(data_referencia), INTERVAL 1 MONTH))
        ::DATE AS data_referencia
    FROM months
)
SELECT data_referencia, coalesce(months.rows, 0) AS rows, months.rows IS NULL AS missing,
    mom_pct_change
FROM calendar LEFT JOIN months USING (data_referencia)
"""

HISTORY_BASELINES = f"""
SELECT 'monthly_rows' AS metric, {_SUMMARY_STATS} FROM (SELECT rows AS x FROM ({_MONTHS}))
UNION ALL SELECT 'mom_pct_change', {_SUMMARY_STATS} FROM (SELECT mom_pct_change AS x FROM ({_MONTHS}))
UNION ALL SELECT 'model_year_gap', {_SUMMARY_STATS}
FROM (SELECT ano_modelo - ano_referencia AS x FROM bronze_history)
"""

CODE_FORMAT_PROFILE = f"""
SELECT count(*) FILTER (codigo IS NULL) AS nulls,
    count(*) FILTER (codigo IS NULL OR length(codigo) <> 8) AS invalid_length,
    count(*) FILTER (NOT {IS_VALID_CODE}) AS invalid_regex,
    count(*) FILTER (regexp_matches(codigo, '^{WHITE_SPACE}|{WHITE_SPACE}$'))
        AS leading_or_trailing_spaces,
    count(DISTINCT codigo) AS distinct_codes
FROM bronze_history
"""

GRAIN_UNIQUENESS_PROFILE = f"""
SELECT count(*) AS total_rows, count(DISTINCT ({GRAIN})) AS distinct_grain,
    total_rows - distinct_grain AS grain_excess_rows,
    count(*) FILTER (on_grain > 1) AS grain_collision_rows,
    count(*) FILTER (copies > 1) AS duplicate_member_rows,
    count(*) FILTER (copy > 1) AS duplicate_excess_rows,
    count(*) FILTER (copy = 1 AND on_grain > copies) AS non_exact_collision_rows
FROM (SELECT *, count(*) OVER (PARTITION BY {GRAIN}) AS on_grain,
             count(*) OVER same AS copies, row_number() OVER same AS copy
      FROM bronze_history WINDOW same AS (PARTITION BY {SOURCE}))
"""

GRAIN_GROUP_SIZES = f"""
SELECT group_size, count(*) AS grains, group_size * count(*) AS rows
FROM (SELECT count(*) AS group_size FROM bronze_history GROUP BY {GRAIN})
WHERE group_size > 1 GROUP BY 1
"""

COLLISION_CAUSES = _union_per_column(
    "tipo_veiculo, nome_modelo, nome_marca, nome_combustivel, zero_km, valor_centavos,"
    " valor_formatado",
    f"""SELECT '{{column}}' AS column_name, count(*) AS varying_groups
    FROM (SELECT 1 FROM bronze_history GROUP BY {GRAIN} HAVING count(DISTINCT [{{column}}]) > 1)""",
)

LABEL_CARDINALITY = _union_per_column(
    "tipo_veiculo, nome_marca, nome_modelo, nome_combustivel, sigla_combustivel",
    f"""SELECT '{{column}}' AS column_name, {_SUMMARY_STATS},
        count(*) FILTER (x > 1) AS codes_with_several
    FROM (SELECT count(DISTINCT {{column}}) AS x FROM bronze_history WHERE codigo IS NOT NULL
          GROUP BY codigo)""",
)

BRAND_CONFLICTS = f"""
SELECT codigo, nome_marca, {_OCCURRENCE_STATS}
FROM bronze_history WHERE {_conflicting_codes_predicate("nome_marca")} GROUP BY ALL
"""

MODEL_NAME_CONFLICTS = f"""
SELECT codigo, nome_modelo, count(*) AS occurrences,
    (row_number() OVER (ORDER BY codigo, count(*) DESC, nome_modelo))::INT AS place
FROM bronze_history WHERE {_conflicting_codes_predicate("nome_modelo")} GROUP BY 1, 2 QUALIFY place <= 50
"""

FUEL_HISTORY = f"""
SELECT codigo, sigla_combustivel, nome_combustivel, {_OCCURRENCE_STATS}
FROM bronze_history
WHERE nome_combustivel IS NOT NULL AND {_conflicting_codes_predicate("sigla_combustivel")} GROUP BY ALL
"""
