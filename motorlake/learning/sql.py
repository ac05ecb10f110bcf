"""Reference DuckDB SQL for the least-squares fit, used by the tests to validate the Spark job."""

from motorlake.reports.sql import MONTH_FACTS

DEPRECIATION_BY_BRAND = f"""
SELECT tipo_veiculo, nome_marca, count(*) AS observations,
    exp(regr_intercept(price, age)) AS base_price_brl,
    exp(regr_slope(price, age)) AS yearly_retention
FROM (SELECT *, ano_referencia - ano_modelo AS age, ln(valor_centavos / 100) AS price
      FROM {MONTH_FACTS} AND ano_modelo IS NOT NULL)
GROUP BY 1, 2 HAVING count(DISTINCT age) > 1 AND count(DISTINCT valor_centavos) > 1
"""
