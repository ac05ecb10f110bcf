"""DuckDB reference queries that define the expected output of the jobs in tests."""

from motorlake.plans.queries import CORRECTIONS
from motorlake.quality.rules import RULES
from motorlake.quality.sql import (
    MONTH_KEY,
    PRICE_FILES,
    RULES_BY_FILE,
    CLASSIFIED_FILES,
    CLASSIFIED_HISTORY,
    SOURCE,
    classify_rows_sql,
)
from motorlake.sources.sql import (
    BRONZE_FILE_INVENTORY,
    MISSING_MONTHS,
    RELEASE_ASSET_CHOICE,
    RELEASE_GAP_CHECK,
    RELEASE_SELECTION,
    TAGGED_RELEASES,
)
from motorlake.star.sql import (
    ATTRIBUTES,
    LABELS,
    OLD_AND_NEW_ROWS,
    TRUSTED_FILES,
    TRUSTED_HISTORY,
    VEHICLE_NATURAL_KEY,
)

_ROW_COUNTS_BY_KIND = """count(*) AS bronze_rows, count(*) FILTER (kind = 'duplicate') AS duplicate_rows,
    count(*) FILTER (kind = 'quarantined') AS quarantine_rows,
    count(*) FILTER (kind = 'trusted') AS silver_rows"""
_TRUSTED_CENTAVOS = "(sum(valor_centavos) FILTER (kind = 'trusted'))::BIGINT"
_MONTH_NUMBER = "(date_key // 100 * 12 + date_key % 100)"
_NO_GAP = f"count(DISTINCT date_key) = max({_MONTH_NUMBER}) - min({_MONTH_NUMBER}) + 1"

FILE_SUMMARIES = f"""
SELECT file_name,
    if(count(DISTINCT (ano_referencia, mes_referencia)) = 1, min(date_key), NULL) AS date_key,
    {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS} AS total_centavos, min(row_id) AS first_row_id
FROM ({CLASSIFIED_FILES}) GROUP BY 1
"""

HISTORY_SILVER_LOAD = f"""
SELECT ano_referencia, mes_referencia, {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS} AS silver_centavos,
    min(date_key) IS NOT NULL AND silver_rows = 0 AS blocks_load
FROM ({CLASSIFIED_HISTORY}) GROUP BY 1, 2
"""

HISTORY_BOOTSTRAP = f"""
SELECT * EXCLUDE (months, vehicles), if(status = 'ok', months, NULL) AS date_rows,
    if(status = 'ok', vehicles, NULL) AS vehicle_rows,
    if(status = 'ok', silver_rows, NULL) AS fact_rows
FROM (
    SELECT CASE WHEN max(date_key) IS DISTINCT FROM 202512 THEN 'wrong_release'
                WHEN count(DISTINCT date_key) > count(DISTINCT date_key) FILTER (kind = 'trusted')
                THEN 'empty_month' WHEN {_NO_GAP} THEN 'ok' ELSE 'month_gap' END AS status,
        {_ROW_COUNTS_BY_KIND}, min(date_key) FILTER (kind = 'trusted') AS first_period,
        max(date_key) FILTER (kind = 'trusted') AS last_period,
        count(DISTINCT date_key) FILTER (kind = 'trusted') AS months,
        count(DISTINCT ({VEHICLE_NATURAL_KEY})) FILTER (kind = 'trusted') AS vehicles
    FROM ({CLASSIFIED_HISTORY}))
"""

MONTHLY_SILVER_LOAD = f"""
SELECT * EXCLUDE (total_centavos, first_row_id), failed_rules = '' AS validation_passed,
    CASE WHEN date_key IS NULL THEN 'bad_period'
         WHEN count(*) OVER (PARTITION BY date_key) > 1 THEN 'shared_month'
         WHEN silver_rows = 0 THEN 'empty_silver' ELSE 'ok' END AS status
FROM ({FILE_SUMMARIES})
JOIN (SELECT file_name,
          coalesce(string_agg(rule, '|' ORDER BY rule_order) FILTER (NOT passed), '')
              AS failed_rules
      FROM ({RULES_BY_FILE}) GROUP BY 1) USING (file_name)
"""

MONTH_REPROCESS = f"""
WITH before AS (
    SELECT date_key, count(*) AS silver_rows, {_TRUSTED_CENTAVOS} AS total_centavos
    FROM ({TRUSTED_HISTORY}) GROUP BY 1
), again AS (
    FROM ({FILE_SUMMARIES}) QUALIFY count(*) OVER (PARTITION BY date_key) = 1 AND silver_rows > 0
)
SELECT date_key, file_name IS NOT NULL AS replaced, before.silver_rows AS rows_before,
    coalesce(again.silver_rows, before.silver_rows) AS silver_rows,
    coalesce(again.total_centavos, before.total_centavos) AS total_centavos
FROM before LEFT JOIN again USING (date_key)
"""

SILVER_INVENTORY = f"""
SELECT date_key // 100 AS year, date_key % 100 AS month, count(*) AS rows, 1::BIGINT AS periods,
    coalesce({_MONTH_NUMBER} - lag({_MONTH_NUMBER}) OVER (ORDER BY date_key) - 1, 0)
        AS missing_before,
    (sum(count(*)) OVER ())::BIGINT AS total_rows, min(date_key) OVER () AS first_period,
    max(date_key) OVER () AS last_period
FROM ({TRUSTED_HISTORY}) GROUP BY date_key
"""

GOLD_BUILD = f"""
WITH trusted AS ({TRUSTED_HISTORY})
SELECT date_key, dense_rank() OVER (ORDER BY {VEHICLE_NATURAL_KEY}) AS vehicle_key, valor_centavos
FROM trusted WHERE (SELECT {_NO_GAP} FROM trusted)
"""

CATALOG_REFRESH = f"""
SELECT count(*) AS silver_rows, count(*) AS fact_rows, true AS row_counts_match,
    count(DISTINCT date_key) AS date_rows, count(DISTINCT vehicle_key) AS vehicle_rows,
    min(date_key) AS silver_first_period, max(date_key) AS silver_last_period,
    min(date_key) AS gold_first_period, max(date_key) AS gold_last_period, true AS periods_match,
    0::BIGINT AS orphan_date_keys, 0::BIGINT AS orphan_vehicle_keys,
    0::BIGINT AS duplicate_fact_keys, 0::BIGINT AS duplicate_date_keys,
    0::BIGINT AS duplicate_vehicle_keys, true AS referential_integrity_passed
FROM ({GOLD_BUILD}) HAVING count(*) > 0
"""

SNAPSHOT_ACCEPTANCE = f"""
WITH newest AS (
    SELECT release_id, asset_name, true AS is_newest
    FROM ({RELEASE_SELECTION}) JOIN ({RELEASE_ASSET_CHOICE}) USING (release_id)
    ORDER BY date_key DESC LIMIT 1
)
SELECT release_id, asset_name, rows, latest_period, date_key AS release_period,
    coalesce(latest_period = date_key, false) AS accepted,
    accepted AND coalesce(is_newest, false) AS promoted
FROM (SELECT release_id, asset_name, count(*) AS rows, max({MONTH_KEY}) AS latest_period
      FROM release_rows GROUP BY ALL)
LEFT JOIN ({TAGGED_RELEASES}) USING (release_id)
LEFT JOIN newest USING (release_id, asset_name)
"""

_MISSING_MONTH_ASSETS = (
    f"({MISSING_MONTHS}) JOIN ({RELEASE_ASSET_CHOICE}) USING (release_id)"
)
_RELEASE_ROWS_JOIN = f"""(SELECT *, {MONTH_KEY} AS date_key FROM release_rows)
    USING (release_id, asset_name, date_key)"""

RELEASE_CATCH_UP = f"""
SELECT *, CASE WHEN (SELECT bool_or(blocking) FROM ({RELEASE_GAP_CHECK})) THEN 'release_gap'
               WHEN asset_name IS NULL THEN 'no_asset'
               WHEN rows = 0 THEN 'no_rows' ELSE 'ok' END AS status
FROM (SELECT date_key, release_tag, asset_name,
          printf('prices_%d_%02d.parquet', date_key // 100, date_key % 100) AS file_name,
          count(row_id) AS rows, sum(valor_centavos)::BIGINT AS total_centavos
      FROM {_MISSING_MONTH_ASSETS} LEFT JOIN {_RELEASE_ROWS_JOIN} GROUP BY ALL)
"""

_ALL_FILES = f"""
SELECT row_id, file_name, 'landed' AS origin, {SOURCE} FROM ({PRICE_FILES})
UNION ALL SELECT row_id, release_tag, 'extracted', {SOURCE} FROM {_MISSING_MONTH_ASSETS} JOIN {_RELEASE_ROWS_JOIN}
"""

INCREMENTAL_RUN = f"""
WITH history AS (
    SELECT date_key, 'history' AS origin, {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS} AS total_centavos
    FROM ({CLASSIFIED_HISTORY}) WHERE date_key IS NOT NULL GROUP BY 1
), months AS (
    FROM history UNION ALL
    SELECT date_key, origin, {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS}
    FROM ({classify_rows_sql(_ALL_FILES)}) ANTI JOIN (SELECT date_key FROM history) USING (date_key)
    GROUP BY 1, 2
)
SELECT date_key, origin, silver_rows, quarantine_rows, duplicate_rows, silver_rows AS fact_rows,
    total_centavos
FROM months
WHERE (SELECT status = 'ok' FROM ({HISTORY_BOOTSTRAP}))
    AND NOT EXISTS (FROM ({RELEASE_GAP_CHECK}) WHERE blocking)
    AND NOT EXISTS (FROM ({RELEASE_CATCH_UP}) WHERE status <> 'ok')
    AND NOT EXISTS (FROM ({BRONZE_FILE_INVENTORY}) WHERE status IN ('bad_period', 'shared_month'))
    AND (SELECT min(silver_rows) > 0 AND {_NO_GAP} FROM months)
"""

_FAILED_RULES = ", ".join(
    f"if(bool_or({rule.column}), '{rule.id}', NULL)" for rule in RULES[1:]
)

ROUTINE_RUN_REPORT = f"""
SELECT date_key,
    CASE WHEN fetched.file_name IN (SELECT file_name FROM bronze_monthly)
         THEN replace(fetched.file_name, '.parquet', '.' || release_tag || '.parquet')
         ELSE coalesce(fetched.file_name, loaded.file_name) END AS file_name,
    release_tag IS NOT NULL AS extracted, release_tag, asset_name, bronze_rows, duplicate_rows,
    quarantine_rows, silver_rows, failed_rules, failed_rules = '' AS validation_passed
FROM (SELECT date_key, file_name, {_ROW_COUNTS_BY_KIND}, concat_ws('|', {_FAILED_RULES}) AS failed_rules
      FROM ({classify_rows_sql(_ALL_FILES)}) GROUP BY 1, 2) AS loaded
SEMI JOIN (SELECT date_key FROM ({INCREMENTAL_RUN}) WHERE origin <> 'history') USING (date_key)
LEFT JOIN ({RELEASE_CATCH_UP}) AS fetched USING (date_key)
"""

PATCH_CORRECTION = f"""
WITH started AS ({INCREMENTAL_RUN}), requests AS (
    SELECT *, printf('v%d.%02d.%d', date_key // 100, date_key % 100, patch) AS release_tag,
        printf('prices_%d_%02d.parquet', date_key // 100, date_key % 100) AS file_name
    FROM (VALUES {", ".join(str((n, *correction)) for n, correction in enumerate(CORRECTIONS, start=1))})
        AS asked(request, date_key, patch, overwrite)
), landed AS (
    SELECT file_name, count(*) AS file_rows, list(DISTINCT {MONTH_KEY}) AS held
    FROM ({PRICE_FILES}) GROUP BY 1
    UNION ALL SELECT file_name, rows, [date_key] FROM ({RELEASE_CATCH_UP})
    WHERE file_name NOT IN (SELECT file_name FROM bronze_monthly)
), sourced AS (
    FROM requests LEFT JOIN landed USING (file_name)
    LEFT JOIN (SELECT tag_name AS release_tag, max(release_id) AS release_id
               FROM source_releases WHERE draft IS NOT TRUE GROUP BY 1) USING (release_tag)
    LEFT JOIN ({RELEASE_ASSET_CHOICE}) USING (release_id)
), offered AS (
    SELECT row_id, request AS file_name, {SOURCE} FROM sourced JOIN {_RELEASE_ROWS_JOIN}
), tried AS (
    SELECT *, CASE WHEN file_rows > 0 AND NOT overwrite
                   THEN if(held = [date_key], 'already_exists', 'wrong_month')
                   WHEN release_id IS NULL THEN 'no_release' WHEN asset_name IS NULL THEN 'no_asset'
                   WHEN bronze_rows IS NULL THEN 'no_rows' ELSE 'extracted' END AS status
    FROM sourced LEFT JOIN (SELECT file_name AS request, {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS} AS total_centavos
                            FROM ({classify_rows_sql("FROM offered")}) GROUP BY 1) USING (request)
), states AS (
    SELECT 0 AS request, * FROM started
    UNION ALL BY NAME FROM tried WHERE status = 'extracted' AND silver_rows > 0
), facts AS (
    SELECT date_key, arg_max(silver_rows, request) AS rows,
        arg_max(total_centavos, request) AS total
    FROM states WHERE request = 0 OR (SELECT {_NO_GAP} FROM states) GROUP BY 1
)
SELECT t.request, t.date_key, t.release_tag, t.status,
    coalesce(file.bronze_rows, t.file_rows, 0) AS bronze_rows,
    coalesce(state.silver_rows, 0) AS silver_rows,
    coalesce(state.quarantine_rows, 0) AS quarantine_rows,
    coalesce(state.duplicate_rows, 0) AS duplicate_rows,
    coalesce(facts.rows, 0) AS fact_rows, coalesce(facts.total, 0) AS total_centavos
FROM tried AS t
ASOF LEFT JOIN (FROM tried WHERE status = 'extracted') AS file USING (date_key, request)
ASOF LEFT JOIN states AS state USING (date_key, request)
LEFT JOIN facts USING (date_key)
WHERE EXISTS (FROM started)
"""

_PROMOTED_ROWS = f"""
SELECT row_id, asset_name AS file_name, {SOURCE} FROM release_rows
SEMI JOIN (FROM ({SNAPSHOT_ACCEPTANCE}) WHERE promoted) USING (release_id, asset_name)
"""
_MONTHLY_TOTALS_SELECT = (
    f"SELECT date_key, {_ROW_COUNTS_BY_KIND}, {_TRUSTED_CENTAVOS} AS total_centavos"
)

LAKE_REPROCESS = f"""
WITH old AS (
    {_MONTHLY_TOTALS_SELECT} FROM ({CLASSIFIED_HISTORY})
    WHERE date_key IS NOT NULL AND (SELECT status = 'ok' FROM ({HISTORY_BOOTSTRAP})) GROUP BY 1
), new AS (
    {_MONTHLY_TOTALS_SELECT} FROM ({classify_rows_sql(_PROMOTED_ROWS)}) WHERE date_key IS NOT NULL GROUP BY 1
), merged AS (
    FROM new UNION ALL FROM old ANTI JOIN new USING (date_key)
), outcome AS (
    SELECT CASE WHEN NOT EXISTS (FROM new) THEN 'no_snapshot'
                WHEN min(silver_rows) = 0 THEN 'empty_month'
                WHEN {_NO_GAP} THEN 'ok' ELSE 'month_gap' END AS status
    FROM merged
)
SELECT date_key, status, coalesce(snapshot_rows, 0) AS snapshot_rows,
    coalesce(trusted_rows, 0) AS trusted_rows, coalesce(rows_before, 0) AS rows_before,
    coalesce(kept.silver_rows, 0) AS silver_rows,
    coalesce(kept.quarantine_rows, 0) AS quarantine_rows,
    coalesce(kept.duplicate_rows, 0) AS duplicate_rows, coalesce(star.silver_rows, 0) AS fact_rows,
    coalesce(star.total_centavos, 0) AS total_centavos
FROM (SELECT date_key, status, new.bronze_rows AS snapshot_rows, new.silver_rows AS trusted_rows,
          old.silver_rows AS rows_before, if(status IN ('ok', 'month_gap'), merged, old) AS kept,
          if(status = 'ok', merged, old) AS star
      FROM outcome, merged LEFT JOIN old USING (date_key) LEFT JOIN new USING (date_key))
"""

STAR_APPEND = f"""
WITH old AS ({TRUSTED_HISTORY}), following AS (
    SELECT file_name, {_MONTH_NUMBER} - (SELECT max({_MONTH_NUMBER}) FROM old) AS months_later
    FROM ({MONTHLY_SILVER_LOAD}) WHERE status = 'ok' AND months_later > 0
    QUALIFY months_later = row_number() OVER (ORDER BY date_key)
), facts AS (
    SELECT *, bool_and(appended) OVER vehicle AS is_new,
        arg_max([nome_marca, nome_modelo], date_key) OVER vehicle AS latest
    FROM (SELECT *, false AS appended FROM old UNION ALL BY NAME
          SELECT *, true AS appended FROM ({TRUSTED_FILES}) SEMI JOIN following USING (file_name))
    WINDOW vehicle AS (PARTITION BY {VEHICLE_NATURAL_KEY})
)
SELECT date_key, dense_rank() OVER (ORDER BY is_new, {VEHICLE_NATURAL_KEY}) AS vehicle_key, valor_centavos,
    appended, codigo, latest[1] AS nome_marca, latest[2] AS nome_modelo
FROM facts WHERE (SELECT {_NO_GAP} FROM old)
"""

VEHICLE_DIMENSION_UPSERT = f"""
SELECT row_number() OVER (ORDER BY old_labels IS NULL, {VEHICLE_NATURAL_KEY}) AS vehicle_key, {ATTRIBUTES},
    date_key AS last_seen,
    CASE WHEN old_labels IS NULL THEN 'inserted'
         WHEN old_labels = [{LABELS}] THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT *, arg_max([{LABELS}], date_key) FILTER (is_old) OVER vehicle AS old_labels
      FROM ({OLD_AND_NEW_ROWS}) WINDOW vehicle AS (PARTITION BY {VEHICLE_NATURAL_KEY})
      QUALIFY row_number() OVER (vehicle ORDER BY date_key DESC, row_id DESC) = 1)
"""
