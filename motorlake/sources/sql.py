"""Reference ingestion queries in DuckDB SQL, used by the tests to verify the Spark jobs."""

from motorlake.quality.sql import IS_PRICE_FILE, MONTH_KEY, PRICE_FILES

_WATERMARK = f"(SELECT max({MONTH_KEY}) FROM bronze_history)"

TAGGED_RELEASES = r"""
SELECT *, year * 100 + month AS date_key
FROM (SELECT *, try_cast(tag_name[2:5] AS INT) AS year, try_cast(tag_name[7:8] AS INT) AS month,
             try_cast(tag_name[10:] AS BIGINT) AS patch
      FROM source_releases WHERE regexp_full_match(tag_name, 'v[0-9]{4}\.[0-9]{2}\.[0-9]+'))
WHERE year >= 2000 AND month BETWEEN 1 AND 12
"""

RELEASE_SELECTION = f"""
SELECT date_key, patch, release_id, tag_name, html_url, url
FROM ({TAGGED_RELEASES}) WHERE draft IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY patch DESC, release_id DESC) = 1
"""

RELEASE_ASSET_CHOICE = """
WITH sorted AS (
    SELECT *, list_filter(assets, lambda a: a.name = 'prices-latest.parquet') AS usual,
        list_filter(assets, lambda a: lower(a.name) LIKE '%.parquet'
                                      AND lower(a.name) NOT LIKE '%merged%') AS possible
    FROM source_releases
), decided AS (
    SELECT *, CASE WHEN coalesce(len(assets), 0) = 0 THEN 'no_assets'
                   WHEN len(usual) > 0 THEN 'exact' WHEN len(possible) = 1 THEN 'only_candidate'
                   WHEN len(possible) > 1 THEN 'ambiguous' ELSE 'no_candidate' END AS outcome,
        CASE outcome WHEN 'exact' THEN usual[1] WHEN 'only_candidate' THEN possible[1] END AS asset
    FROM sorted
)
SELECT release_id, outcome, coalesce(len(possible), 0)::INT AS candidates, asset.name AS asset_name,
    asset.browser_download_url AS download_url, asset.size AS size_bytes
FROM decided
"""

RELEASE_GAP_CHECK = f"""
WITH selected AS ({RELEASE_SELECTION}), keys AS (
    SELECT unnest(generate_series(least(min(date_key), {_WATERMARK} + 1), max(date_key)))::INT
        AS date_key
    FROM selected
), months AS (
    SELECT date_key, date_key IN (SELECT date_key FROM selected) AS released,
        {_WATERMARK} AS watermark
    FROM keys WHERE date_key % 100 BETWEEN 1 AND 12
)
SELECT *, coalesce(NOT released AND date_key > watermark, false) AS blocking FROM months
"""

MISSING_MONTHS = f"""
SELECT date_key, release_id, tag_name AS release_tag, {_WATERMARK} AS watermark
FROM ({RELEASE_SELECTION})
ANTI JOIN (SELECT {MONTH_KEY} AS date_key FROM ({PRICE_FILES})) USING (date_key)
WHERE date_key > coalesce({_WATERMARK}, 0)
"""

BRONZE_FILE_INVENTORY = f"""
WITH files AS (
    SELECT file_name, count(*) AS rows, count(DISTINCT (ano_referencia, mes_referencia)) AS periods,
        min(ano_referencia * 100 + mes_referencia) AS first_period,
        max(ano_referencia * 100 + mes_referencia) AS last_period,
        {IS_PRICE_FILE} AND periods = 1 AND min(mes_referencia) BETWEEN 1 AND 12 AS usable
    FROM bronze_monthly GROUP BY 1
)
SELECT * EXCLUDE (usable),
    CASE WHEN NOT {IS_PRICE_FILE} THEN 'ignored' WHEN NOT usable THEN 'bad_period'
         WHEN count_if(usable) OVER (PARTITION BY first_period) > 1 THEN 'shared_month'
         WHEN file_name <> printf('prices_%d_%02d.parquet', first_period // 100, first_period % 100)
         THEN 'misnamed' ELSE 'ok' END AS status
FROM files
"""

SNAPSHOT_REVISIONS = f"""
WITH numbered AS (
    SELECT *, {MONTH_KEY} AS date_key, dense_rank() OVER (ORDER BY release_id, asset_name) AS place
    FROM release_rows WHERE lower(asset_name) NOT LIKE '%merged%'
), firsts AS (
    FROM numbered WHERE date_key IS NOT NULL AND codigo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place, date_key, codigo, ano_modelo, sigla_combustivel ORDER BY row_id) = 1
)
SELECT b.release_id, b.asset_name, b.date_key, b.codigo, b.ano_modelo::BIGINT AS ano_modelo,
    b.sigla_combustivel, a.release_id AS previous_release_id, a.valor_centavos AS old_centavos,
    b.valor_centavos AS new_centavos,
    a.nome_marca IS DISTINCT FROM b.nome_marca OR a.nome_modelo IS DISTINCT FROM b.nome_modelo
        AS labels_changed
FROM firsts a JOIN firsts b
    ON a.place + 1 = b.place AND a.date_key = b.date_key AND a.codigo = b.codigo
    AND a.ano_modelo IS NOT DISTINCT FROM b.ano_modelo
    AND a.sigla_combustivel IS NOT DISTINCT FROM b.sigla_combustivel
WHERE labels_changed OR old_centavos IS DISTINCT FROM new_centavos
"""

SOURCE_POSITIONS = """
SELECT *, row_number() OVER (PARTITION BY layer, file_name ORDER BY row_id) - 1 AS row_position
FROM (SELECT 'historical' AS layer, row_id, NULL AS file_name FROM bronze_history
      UNION ALL SELECT 'monthly', row_id, file_name FROM bronze_monthly)
"""

INFLATION_LOAD = r"""
WITH records AS (
    SELECT response_id,
        unnest(json_extract(if(json_valid(body), body, '[]'), '$[*]')) AS record
    FROM inflation_responses
), fields AS (
    SELECT response_id, record ->> 'data' AS day, record ->> 'valor' AS valor,
        try_strptime(day, '%d/%m/%Y')::DATE AS data
    FROM records
)
SELECT response_id, year(data) * 100 + month(data) AS date_key, data,
    valor::DOUBLE / 100 AS ipca_mensal_pct
FROM fields
WHERE regexp_full_match(day, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND data >= DATE '2001-01-01'
    AND regexp_full_match(valor, '[+-]?[0-9]+(\.[0-9]+)?')
"""
