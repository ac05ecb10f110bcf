"""Predict log price from vehicle attributes and the reference month.

Month, age and fuel have linear effects, estimated from within-code variation so that a code's
baseline price cannot bias them. The residual is decomposed into hierarchical effects for vehicle
type, brand and code. Each level is shrunk towards its parent, and unseen categories fall back to
the parent level.

Brands and codes are never encoded as feature columns. Their effects are lookup tables, fitted by
aggregation and applied with joins, so the model scales to any cardinality.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit

from motorlake.operators.checkpoints import SizedCheckpoint, measure
from motorlake.operators.joins import lookup_join
from motorlake.schema import FUELS
from motorlake.star.model import Star

HOLDOUT_MODULUS = 5

_TIME = "ano_referencia + (mes_referencia - 1) / 12"
# Clamp age so that an outlier model year cannot dominate the fit.
_AGE = "greatest(least(coalesce(time - ano_modelo, 0), 60), -2)"
_FEATURES = {
    "years_since_2020": "time - 2020",
    "age": _AGE,
    "age_squared": f"pow({_AGE}, 2)",
    "is_new": "double(zero_km)",
    **{name: f"double(nome_combustivel = '{fuel}')" for name, fuel in FUELS.items()},
}
# Hierarchy levels from coarsest to finest, with shrinkage strength as a pseudo-count of codes.
_LEVELS = {"tipo_veiculo": 0.0, "nome_marca": 0.5, "codigo": 0.01}
_RIDGE = 1e-7
# Log-price bounds: one centavo and the largest price that fits in 64 bits.
_LOG_PRICE_LIMITS = (-4.61, 39.1)


@dataclass(frozen=True)
class PriceModel:
    """Fitted coefficients and group effects for the natural log of the price in BRL."""

    intercept: float
    slopes: dict[str, float]
    levels: dict[str, SizedCheckpoint]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_brl`` to rows with vehicle attributes and a reference year and month."""
        features = {name: expr(sql) for name, sql in _FEATURES.items()}
        scored_df = df.withColumn("time", expr(_TIME)).withColumns(features)
        scored_df = scored_df.withColumn(
            "score", _linear_predictor(self.slopes) + self.intercept
        )
        for level_col, effects in self.levels.items():
            scored_df = _add_effect(scored_df, "score", level_col, effects, sign=1)
        lower_bound, upper_bound = _LOG_PRICE_LIMITS
        price_expr = f"exp(least(greatest(score, {lower_bound}D), {upper_bound}D)) AS predicted_brl"
        return scored_df.selectExpr(*df.columns, price_expr)


def fit_price_model(star: Star, prices_df: DataFrame) -> PriceModel | None:
    """Fit the model to the fact rows in ``prices_df``, or return None if there are none.

    Facts are first averaged per vehicle and year, so duplicates do not add training rows.
    """
    numeric_cols = [*_FEATURES, "log_price"]
    vehicle_years = measure(
        prices_df.join(broadcast(star.dates), "date_key")
        .groupBy("vehicle_key", "ano_referencia")
        .agg(
            expr(f"avg({_TIME}) AS time"),
            expr("avg(ln(valor_centavos / 100)) AS log_price"),
        )
        .filter("log_price IS NOT NULL")
        .join(star.vehicles, "vehicle_key")
        .selectExpr(
            *_LEVELS,
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
            "log_price",
        )
    )
    if not vehicle_years.rows:
        return None
    mean_exprs = (expr(f"avg({name}) AS mean_{name}") for name in numeric_cols)
    code_means = measure(vehicle_years.table.groupBy(*_LEVELS).agg(*mean_exprs))
    with_means_df = lookup_join(
        vehicle_years.table,
        code_means.table,
        list(_LEVELS),
        size_bytes=code_means.size_bytes,
    )
    slopes = _fit_slopes(
        with_means_df.selectExpr(*(f"{n} - mean_{n} AS {n}" for n in numeric_cols))
    )

    residuals_df = code_means.table.selectExpr(
        *_LEVELS, *(f"mean_{name} AS {name}" for name in numeric_cols)
    )
    residuals_df = residuals_df.select(
        *_LEVELS, (col("log_price") - _linear_predictor(slopes)).alias("rest")
    )
    intercept = residuals_df.selectExpr("avg(rest)").first()[0]
    residuals_df = residuals_df.withColumn("rest", col("rest") - intercept)
    levels = {}
    for level_col, shrinkage in _LEVELS.items():
        effect = expr(f"sum(rest) / (count(*) + {shrinkage}D) AS effect")
        levels[level_col] = measure(residuals_df.groupBy(level_col).agg(effect))
        residuals_df = _add_effect(
            residuals_df, "rest", level_col, levels[level_col], sign=-1
        )
    return PriceModel(intercept, slopes, levels)


def predict_held_out(star: Star) -> DataFrame:
    """Train on 80% of vehicles and return actual and predicted prices for the holdout set."""
    is_holdout = col("vehicle_key") % HOLDOUT_MODULUS == 0
    model = fit_price_model(star, star.prices.filter(~is_holdout))
    holdout_df = (
        star.prices.filter(is_holdout & lit(model is not None))
        .groupBy("date_key", "vehicle_key")
        .agg(expr("min(valor_centavos) / 100 AS actual_brl"))
        .join(broadcast(star.dates), "date_key")
        .join(star.vehicles, "vehicle_key")
    )
    predictions_df = (model or PriceModel(0.0, {}, {})).predict(holdout_df)
    return predictions_df.select(
        "date_key", "vehicle_key", "actual_brl", "predicted_brl"
    )


def _fit_slopes(demeaned_df: DataFrame) -> dict[str, float]:
    regression = LinearRegression(
        labelCol="log_price",
        fitIntercept=False,
        regParam=_RIDGE,
        standardization=False,
        solver="normal",
    )
    model = regression.fit(
        demeaned_df.withColumn("features", array_to_vector(array(*_FEATURES)))
    )
    return dict(zip(_FEATURES, map(float, model.coefficients), strict=True))


def _linear_predictor(slopes: dict[str, float]) -> Column:
    return sum((col(name) * slope for name, slope in slopes.items()), lit(0.0))


def _add_effect(
    df: DataFrame, column: str, join_key: str, effects: SizedCheckpoint, sign: int
) -> DataFrame:
    joined_df = lookup_join(df, effects.table, [join_key], "left", effects.size_bytes)
    adjusted_value = expr(f"{column} + {sign} * coalesce(effect, 0)")
    return joined_df.withColumn(column, adjusted_value).drop("effect")
