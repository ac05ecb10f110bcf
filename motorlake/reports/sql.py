"""DuckDB reference queries for the reports, used by the tests to validate the Spark jobs."""

from motorlake.sources.sql import INFLATION_LOAD
from motorlake.star.sql import FACTS, FIRST_DAY, MEDIAN

MONTH_FACTS = f"{FACTS} WHERE date_key = (SELECT max(date_key) FROM star_dates)"

_VEHICLE_COUNT = "count(DISTINCT vehicle_key) AS vehicles"
_COUNTS = f"{_VEHICLE_COUNT}, count(DISTINCT codigo) AS codes"
_BRAND_COUNT = "count(DISTINCT nome_marca) AS brands"
_MEDIAN = f"{MEDIAN} AS median_price_brl"
_QUARTILES = f"""quantile_cont(valor_centavos, 0.25) / 100 AS q1_brl, {MEDIAN} AS median_brl,
    quantile_cont(valor_centavos, 0.75) / 100 AS q3_brl"""
_RANGE = f"min(valor_centavos) / 100 AS min_brl, {_QUARTILES}, max(valor_centavos) / 100 AS max_brl"
_RANK = "(rank() OVER (ORDER BY count(DISTINCT vehicle_key) DESC))::INT AS brand_rank"
_QUARTER = f"ano_referencia || ' Q' || quarter({FIRST_DAY})"
_BAND = """(1 + len(list_filter([25000, 50000, 100000, 200000, 500000, 1000000],
        lambda bound: valor_centavos / 100 >= bound)))::INT AS faixa_preco_ordem,
    ['Até R$ 25 mil', 'R$ 25–50 mil', 'R$ 50–100 mil', 'R$ 100–200 mil', 'R$ 200–500 mil',
        'R$ 500 mil–1 mi', 'Acima de R$ 1 mi'][faixa_preco_ordem] AS faixa_preco"""
_RATES = f"(SELECT date_key, max(ipca_mensal_pct) AS rate FROM ({INFLATION_LOAD}) GROUP BY 1)"
_BUCKETS = f"""(
    SELECT date_key, grain, date_trunc(unit, day)::DATE AS bucket_start,
        strftime(day - to_months(months), '%Y%m')::BIGINT AS earlier_key
    FROM (SELECT date_key, {FIRST_DAY} AS day, unnest(['Ano', 'Trimestre', 'Mês']) AS grain,
                 unnest(['year', 'quarter', 'month']) AS unit, unnest([12, 3, 1]) AS months
          FROM star_dates))"""
_GROWTH = """CASE WHEN coalesce(vehicles, previous_vehicles) IS NOT NULL
        THEN coalesce(vehicles, 0) - coalesce(previous_vehicles, 0) END AS vehicles_change,
    (coalesce(vehicles, 0) - previous_vehicles) / previous_vehicles AS vehicles_growth,
    (coalesce(codes, 0) - previous_codes) / previous_codes AS codes_growth"""
_PREVIOUS = """count(DISTINCT vehicle_key) AS previous_vehicles,
    count(DISTINCT codigo) AS previous_codes"""


def _rollup_level_sql(path: str) -> str:
    return f"({path.count(',') + 1} - bit_count(grouping({path})))::INT"


def _drill_step_sql(step: int) -> str:
    return f"""
    best{step} AS (
        SELECT tipo_veiculo, {step} AS step, attribute, value, {_VEHICLE_COUNT}, {_MEDIAN}
        FROM held{step - 1} GROUP BY tipo_veiculo, place, attribute, value
        QUALIFY row_number() OVER (
            PARTITION BY tipo_veiculo ORDER BY median_price_brl DESC, place, value NULLS LAST) = 1
    ), held{step} AS (
        FROM held{step - 1} ANTI JOIN best{step} USING (tipo_veiculo, attribute)
        WHERE vehicle_key IN (
            SELECT vehicle_key
            FROM held{step - 1} h JOIN best{step} b USING (tipo_veiculo, attribute)
            WHERE h.value IS NOT DISTINCT FROM b.value))"""


MARKET_OVERVIEW_CARDS = f"""
SELECT date_key, tipo_veiculo, {_COUNTS}, {_BRAND_COUNT}, {_MEDIAN}
FROM {FACTS} GROUP BY date_key, ROLLUP (tipo_veiculo)
"""

VEHICLE_TYPE_MIX = f"""
SELECT tipo_veiculo, {_VEHICLE_COUNT}, vehicles / sum(vehicles) OVER () AS share, {_MEDIAN}
FROM {MONTH_FACTS} GROUP BY 1
"""

FUEL_MIX_BY_TYPE = f"""
SELECT tipo_veiculo, nome_combustivel, {_VEHICLE_COUNT},
    vehicles / sum(vehicles) OVER (PARTITION BY tipo_veiculo) AS share
FROM {MONTH_FACTS} GROUP BY 1, 2
"""

PRICE_BAND_SHARES = f"""
SELECT faixa_preco_ordem, faixa_preco, {_VEHICLE_COUNT},
    vehicles / (SELECT count(DISTINCT vehicle_key) FROM {MONTH_FACTS}) AS share
FROM (SELECT *, {_BAND} FROM {MONTH_FACTS}) GROUP BY 1, 2
"""

MEDIAN_BY_MODEL_YEAR = (
    f"SELECT ano_modelo, {_VEHICLE_COUNT}, {_MEDIAN} FROM {MONTH_FACTS} GROUP BY 1"
)

TOP_BRANDS_BY_VEHICLES = f"""
SELECT nome_marca, {_VEHICLE_COUNT}, {_RANK} FROM {MONTH_FACTS} GROUP BY 1 QUALIFY brand_rank <= 10
"""

TOP_BRAND_PRICE_RANGES = f"""
SELECT nome_marca, {_RANK}, {_VEHICLE_COUNT}, {_RANGE}
FROM {MONTH_FACTS} GROUP BY 1 QUALIFY brand_rank <= 15
"""

BRAND_MODEL_POSITIONING = f"""
SELECT nome_marca, nome_modelo, {_rollup_level_sql("nome_marca, nome_modelo")} AS level, {_COUNTS},
    {_QUARTILES}
FROM {MONTH_FACTS} GROUP BY nome_marca, ROLLUP (nome_modelo)
"""

_TABLE_PATH = "nome_marca, nome_modelo, nome_combustivel"
BRAND_MODEL_FUEL_TABLE = f"""
SELECT {_TABLE_PATH}, {_rollup_level_sql(_TABLE_PATH)} AS level,
    nullif(count(DISTINCT vehicle_key) FILTER (valor_centavos IS NOT NULL), 0) AS vehicles,
    nullif(count(DISTINCT codigo) FILTER (valor_centavos IS NOT NULL), 0) AS codes,
    min(ano_modelo) AS first_model_year, max(ano_modelo) AS last_model_year, {_RANGE}
FROM star_vehicles
LEFT JOIN (SELECT vehicle_key, valor_centavos FROM {MONTH_FACTS}) USING (vehicle_key)
GROUP BY ROLLUP ({_TABLE_PATH}) HAVING vehicles IS NOT NULL OR first_model_year IS NOT NULL
"""

SLICED_BRAND_POSITIONING = f"""
SELECT nome_marca, {_COUNTS}, {_RANK}, {_QUARTILES}
FROM {FACTS}
WHERE date_key = 202406 AND tipo_veiculo = 'carro' AND nome_combustivel IN ('Gasolina', 'Flex')
GROUP BY 1
"""

_HEAT_MAP_PATH = "tipo_veiculo, nome_marca, nome_modelo"
PRICE_HEAT_MAP = f"""
SELECT {_HEAT_MAP_PATH}, {_rollup_level_sql(_HEAT_MAP_PATH)} AS level,
    median(valor_centavos) FILTER (nome_combustivel = 'Diesel') / 100 AS diesel,
    median(valor_centavos) FILTER (nome_combustivel = 'Álcool') / 100 AS alcool,
    median(valor_centavos) FILTER (nome_combustivel = 'Flex') / 100 AS flex,
    median(valor_centavos) FILTER (nome_combustivel = 'Gasolina') / 100 AS gasolina,
    median(valor_centavos) FILTER (nome_combustivel = 'Híbrido') / 100 AS hibrido,
    median(valor_centavos) FILTER (nome_combustivel = 'Elétrico') / 100 AS eletrico,
    median(valor_centavos) FILTER (nome_combustivel = 'GNV') / 100 AS gnv, {MEDIAN} AS all_fuels
FROM {MONTH_FACTS} GROUP BY ROLLUP ({_HEAT_MAP_PATH}) HAVING count(*) > 0
"""

_TREE_PATH = (
    "tipo_veiculo, nome_combustivel, nome_marca, nome_modelo, zero_km, ano_modelo"
)
PRICE_DECOMPOSITION = f"""
SELECT {_rollup_level_sql(_TREE_PATH)} AS depth, {_TREE_PATH}, {_VEHICLE_COUNT}, {_MEDIAN}
FROM {MONTH_FACTS} GROUP BY ROLLUP ({_TREE_PATH}) HAVING count(*) > 0
"""

HIGHEST_PRICE_DRILL_PATH = f"""
WITH held0 AS (
    SELECT tipo_veiculo, vehicle_key, valor_centavos, unnest(range(5)) AS place,
        unnest(['nome_combustivel', 'nome_marca', 'nome_modelo', 'zero_km', 'ano_modelo'])
            AS attribute,
        unnest([nome_combustivel, nome_marca, nome_modelo, zero_km::VARCHAR, ano_modelo::VARCHAR])
            AS value
    FROM {MONTH_FACTS}
), {", ".join(map(_drill_step_sql, range(1, 6)))}
{" UNION ALL ".join(f"FROM best{step}" for step in range(1, 6))}
"""

COVERAGE_GROWTH = f"""
SELECT *, {_GROWTH}
FROM (SELECT grain, bucket_start, {_COUNTS}
      FROM {FACTS} JOIN {_BUCKETS} USING (date_key) GROUP BY ALL)
LEFT JOIN (SELECT grain, bucket_start, {_PREVIOUS}
           FROM {FACTS} JOIN {_BUCKETS} ON star_prices.date_key = earlier_key GROUP BY ALL)
    USING (grain, bucket_start)
"""

TYPE_COMPOSITION_TREND = f"""
SELECT grain, bucket_start, tipo_veiculo, {_VEHICLE_COUNT},
    vehicles / sum(vehicles) OVER (PARTITION BY grain, bucket_start) AS share
FROM {FACTS} JOIN {_BUCKETS} USING (date_key) GROUP BY 1, 2, 3
"""

CATALOGUE_ENTRIES_EXITS = f"""
WITH listed AS (
    SELECT month, lag(month) OVER vehicle AS before, lead(month) OVER vehicle AS after
    FROM (SELECT DISTINCT vehicle_key, ano_referencia * 12 + mes_referencia AS month FROM {FACTS})
    WINDOW vehicle AS (PARTITION BY vehicle_key ORDER BY month)
)
SELECT date_key, count(*) FILTER (month = now) AS vehicles,
    count(*) FILTER (month = now AND before IS NULL) AS entered,
    count(*) FILTER (month = now AND before < now - 1) AS returned,
    count(*) FILTER (month = now - 1 AND after IS DISTINCT FROM now) AS exited,
    entered + returned - exited AS net_change
FROM (SELECT date_key, ano_referencia * 12 + mes_referencia AS now FROM star_dates)
LEFT JOIN listed ON month BETWEEN now - 1 AND now GROUP BY 1
"""

MEDIAN_PRICE_TREND = f"""
SELECT grain, bucket_start, {_MEDIAN}, log10(median_price_brl + 1) AS median_price_log
FROM {FACTS} JOIN {_BUCKETS} USING (date_key) GROUP BY 1, 2
"""

PERIOD_END_DRILLDOWN = f"""
WITH monthly AS (
    SELECT date_key AS as_of_key, {_COUNTS}, {_BRAND_COUNT}, {_RANGE} FROM {FACTS} GROUP BY 1
), latest AS (FROM monthly WHERE as_of_key = (SELECT max(date_key) FROM star_dates))
SELECT *, (SELECT vehicles FROM latest) AS snapshot_vehicles,
    (SELECT median_brl FROM latest) AS snapshot_median_brl
FROM (SELECT grain, bucket_start, max(date_key) AS as_of_key FROM {_BUCKETS} GROUP BY ALL)
LEFT JOIN monthly USING (as_of_key)
"""

ACCUMULATED_INFLATION = f"""
SELECT grain, bucket_start, count(*) AS months, count(rate) AS months_with_rate,
    product(1 + rate) - 1 AS accumulated
FROM {_BUCKETS} LEFT JOIN {_RATES} USING (date_key) GROUP BY ALL
UNION ALL
SELECT 'Total', NULL, count(*), count(rate), product(1 + rate) - 1
FROM star_dates LEFT JOIN {_RATES} USING (date_key)
"""

REAL_MEDIAN_PRICES = f"""
WITH rated AS (FROM star_dates LEFT JOIN {_RATES} USING (date_key)), factors AS (
    SELECT now.date_key, coalesce(product(1 + later.rate), 1) AS inflation_factor,
        count(later.date_key) - count(later.rate) AS months_without_rate
    FROM rated now LEFT JOIN rated later ON later.date_key > now.date_key GROUP BY 1
)
SELECT *, median_price_brl * inflation_factor AS real_median_brl
FROM (SELECT date_key, tipo_veiculo, {_MEDIAN} FROM {FACTS} GROUP BY ALL)
JOIN factors USING (date_key)
"""

_PRICE_CHANGES = f"""(
    WITH lowest AS (
        SELECT vehicle_key, date_key, ano_referencia * 12 + mes_referencia AS month,
            min(valor_centavos) AS centavos
        FROM {FACTS} GROUP BY ALL)
    SELECT now.*, earlier.centavos AS previous_centavos, now.centavos / earlier.centavos AS ratio
    FROM lowest now LEFT JOIN lowest earlier
        ON earlier.vehicle_key = now.vehicle_key AND earlier.month = now.month - 1
) JOIN star_vehicles USING (vehicle_key)"""

MATCHED_PRICE_INDEX = f"""
SELECT *, 100 * coalesce(product(link) OVER (PARTITION BY tipo_veiculo ORDER BY date_key), 1)
    AS price_index
FROM (SELECT tipo_veiculo, date_key, count(ratio) AS matched, count(*) FILTER (ratio > 1) AS risen,
             count(*) FILTER (ratio < 1) AS fallen, geomean(ratio) AS link
      FROM {_PRICE_CHANGES} GROUP BY 1, 2)
"""

PRICE_JUMP_ALERTS = f"""
SELECT date_key, vehicle_key, codigo, nome_marca, nome_modelo, previous_centavos, centavos, ratio
FROM {_PRICE_CHANGES} WHERE 2 * centavos >= 3 * previous_centavos OR 2 * previous_centavos >= 3 * centavos
"""

SLICED_MARKET_EVOLUTION = f"""
WITH sliced AS (FROM {FACTS} WHERE tipo_veiculo = 'carro' AND nome_marca = 'Zarvelo'), visible AS (
    SELECT date_key, earlier_key, {_QUARTER} AS ano_trimestre
    FROM star_dates JOIN {_BUCKETS} USING (date_key)
    WHERE grain = 'Trimestre' AND date_key BETWEEN 201902 AND 202608
)
SELECT ano_trimestre, vehicles, codes, median_price_brl, {_GROWTH}
FROM (SELECT ano_trimestre, {_COUNTS}, {_MEDIAN}
      FROM sliced JOIN visible USING (date_key) GROUP BY 1)
LEFT JOIN (SELECT ano_trimestre, {_PREVIOUS}
           FROM sliced JOIN visible ON sliced.date_key = earlier_key GROUP BY 1)
    USING (ano_trimestre)
"""

MEASURES_ON_DEMAND = f"""
WITH yearly AS (
    SELECT ano_referencia, tipo_veiculo, {_COUNTS}, {_BRAND_COUNT}, {_MEDIAN} FROM {FACTS} GROUP BY ALL
), earlier AS (
    SELECT ano_referencia + 1 AS ano_referencia, tipo_veiculo, {_PREVIOUS}
    FROM {FACTS} WHERE date_key + 100 IN (SELECT date_key FROM star_dates) GROUP BY ALL
), years AS (
    SELECT ano_referencia, max(date_key) AS last_key, product(1 + rate) - 1 AS accumulated_inflation
    FROM star_dates LEFT JOIN {_RATES} USING (date_key) GROUP BY 1
), shown AS (
    SELECT ano_referencia, tipo_veiculo FROM yearly
    UNION SELECT ano_referencia, tipo_veiculo FROM earlier
    UNION SELECT ano_referencia, tipo_veiculo FROM years, (SELECT tipo_veiculo FROM {MONTH_FACTS})
), cells AS (
    SELECT shown.*, vehicles, codes, brands, median_price_brl, accumulated_inflation,
        log10(median_price_brl + 1) AS median_price_log, {_GROWTH}, last_key
    FROM shown JOIN years USING (ano_referencia)
    LEFT JOIN yearly USING (ano_referencia, tipo_veiculo)
    LEFT JOIN earlier USING (ano_referencia, tipo_veiculo)
), monthly AS (
    SELECT date_key, tipo_veiculo, {_COUNTS}, {_BRAND_COUNT}, {_RANGE} FROM {FACTS} GROUP BY ALL
)
SELECT cells.* EXCLUDE (last_key),
    c.vehicles AS closing_vehicles, c.codes AS closing_codes, c.brands AS closing_brands,
    c.min_brl AS closing_min_brl, c.q1_brl AS closing_q1_brl, c.median_brl AS closing_median_brl,
    c.q3_brl AS closing_q3_brl, c.max_brl AS closing_max_brl,
    s.vehicles AS snapshot_vehicles, s.min_brl AS snapshot_min_brl, s.q1_brl AS snapshot_q1_brl,
    s.median_brl AS snapshot_median_brl, s.q3_brl AS snapshot_q3_brl, s.max_brl AS snapshot_max_brl
FROM cells
LEFT JOIN monthly c ON c.tipo_veiculo = cells.tipo_veiculo AND c.date_key = last_key
LEFT JOIN (FROM monthly WHERE date_key = (SELECT max(date_key) FROM star_dates)) s
    ON s.tipo_veiculo = cells.tipo_veiculo
"""

REPORT_MODEL_REFRESH = f"""
SELECT date_key, vehicle_key, valor_centavos, {FIRST_DAY} AS data, {_QUARTER} AS ano_trimestre,
    strftime(data, '%Y/%b') AS mes_ano,
    array_to_string(list_transform(string_split(tipo_veiculo, ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS tipo_veiculo,
    nome_marca || ' | ' || nome_modelo AS marca_modelo, {_BAND}, rate AS ipca_mensal_pct
FROM {FACTS} LEFT JOIN {_RATES} USING (date_key)
"""
