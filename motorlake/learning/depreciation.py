"""Estimate price depreciation by vehicle model age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from motorlake.star.model import Star


def fit_depreciation(star: Star) -> DataFrame:
    """Fit ln(price) = a + b * age by least squares, per type and brand, in the selected month.

    ``base_price_brl`` is the fitted price at age 0 and ``yearly_retention`` is the fraction of
    value retained per year. Groups with a single age or price have no slope to fit and are dropped.
    """
    return (
        star.closing_facts()
        .rows.filter("ano_modelo IS NOT NULL")
        .selectExpr(
            "*",
            "date_key div 100 - double(ano_modelo) AS age",
            "ln(valor_centavos / 100) AS price",
        )
        .groupBy("tipo_veiculo", "nome_marca")
        .agg(
            expr("count(*) AS observations"),
            expr("exp(regr_intercept(price, age)) AS base_price_brl"),
            expr("exp(regr_slope(price, age)) AS yearly_retention"),
            expr(
                "min(age) < max(age) AND min(valor_centavos) < max(valor_centavos) AS varies"
            ),
        )
        .filter("varies")
        .drop("varies")
    )
