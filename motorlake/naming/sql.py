"""DuckDB reference queries for name grouping, used in tests to verify the Spark jobs."""

from motorlake.quality.sql import IS_VALID_CODE

# Given uses(node, link), label each node with the smallest node reachable through shared links.
_COMPONENTS_CTE = """
edges AS (SELECT DISTINCT a.node AS a, b.node AS b FROM uses a JOIN uses b USING (link)),
reach AS (
    SELECT a AS node, b FROM edges
    UNION SELECT node, edges.b FROM reach JOIN edges ON reach.b = edges.a
),
components AS (SELECT node, min(b) AS component FROM reach GROUP BY 1)
"""

BRAND_ALIAS_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT nome_marca AS node, codigo AS link, count(*) AS rows
    FROM bronze_history WHERE nome_marca IS NOT NULL AND {IS_VALID_CODE} GROUP BY ALL
), {_COMPONENTS_CTE}
SELECT node AS nome_marca, rows,
    first(node) OVER (PARTITION BY component ORDER BY rows DESC, node) AS proposed_brand,
    count(*) OVER (PARTITION BY component) AS group_spellings,
    (sum(rows) OVER (PARTITION BY component))::BIGINT AS group_rows
FROM (SELECT node, sum(rows)::BIGINT AS rows FROM uses GROUP BY 1) JOIN components USING (node)
"""

MODEL_LINEAGES = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT codigo AS node, [nome_marca, nome_modelo] AS link
    FROM bronze_history WHERE nome_marca IS NOT NULL AND nome_modelo IS NOT NULL AND {IS_VALID_CODE}
), {_COMPONENTS_CTE}
SELECT node AS codigo, component AS lineage, lineage_codes, lineage_names
FROM components JOIN (
    SELECT component, count(DISTINCT node) AS lineage_codes, count(DISTINCT link) AS lineage_names
    FROM uses JOIN components USING (node) GROUP BY 1
) USING (component)
"""
