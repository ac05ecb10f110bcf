"""Tests for the held-out accuracy and output properties of the fitted models."""

from dataclasses import replace
from math import exp, isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from motorlake.learning.depreciation import fit_depreciation
from motorlake.learning.prices import fit_price_model, predict_held_out
from motorlake.learning.segments import segment_brands
from motorlake.star.model import read_star
from tests.builders import star, values, vehicle
from tests.support import get_data_dir

MONTHS = [202301, 202307, 202401, 202501]


@pytest.fixture(scope="module")
def market(spark):
    """Build synthetic prices from a base level per code, a diesel premium and 10% annual decay."""
    rng = Random(1)
    vehicles = [
        vehicle(
            key,
            codigo=str(key // 4),
            nome_marca=str(key // 12),
            ano_modelo=rng.randrange(2000, 2023),
            nome_combustivel=rng.choice(["Diesel", "Flex"]),
        )
        for key in range(120)
    ]
    facts = []
    for row in vehicles:
        base_log_price = (
            10
            + int(row["codigo"]) % 7 / 3
            + 0.2 * (row["nome_combustivel"] == "Diesel")
        )
        for month in MONTHS:
            age = month // 100 + (month % 100 - 1) / 12 - row["ano_modelo"]
            facts.append((month, row["vehicle_key"], exp(base_log_price - 0.1 * age)))
    unseen_categories = dict.fromkeys(
        ["codigo", "nome_marca", "tipo_veiculo", "nome_combustivel"], "unseen"
    )
    vehicles += [
        vehicle(500, ano_modelo=-(2**62), **unseen_categories),
        vehicle(-5, ano_modelo=None),
    ]
    return star(
        spark,
        MONTHS,
        vehicles,
        [*facts, (202501, 500, 1), (202501, 500, 2), (202501, -5, 1)],
    )


def test_price_model_recovers_true_coefficients(market):
    slopes = fit_price_model(market, market.prices).slopes
    assert slopes["age"] == pytest.approx(-0.1, abs=0.001)
    assert slopes["diesel"] - slopes["flex"] == pytest.approx(0.2, abs=0.001)


def test_price_model_avoids_leakage_and_handles_unseen_categories(market):
    perturbed_price = expr("if(vehicle_key % 5 = 0, 1, valor_centavos)")
    perturbed_market = replace(
        market, prices=market.prices.withColumn("valor_centavos", perturbed_price)
    )
    columns = ("vehicle_key", "date_key", "predicted_brl", "actual_brl")
    original_rows, perturbed_rows = (
        values(predict_held_out(dataset), *columns)
        for dataset in (market, perturbed_market)
    )
    assert len(original_rows) == 24 * len(MONTHS) + 2
    assert [row[2] for row in original_rows] == pytest.approx(
        [row[2] for row in perturbed_rows]
    )
    assert all(row[2] > 0 and isfinite(row[2]) for row in original_rows)
    assert all(row[2] == pytest.approx(row[3], rel=0.03) for row in original_rows[1:-1])


def test_prediction_requires_at_least_one_training_row(spark):
    vehicles = [vehicle(1), vehicle(5)]
    held_out = (202301, 5, 99)
    assert predict_held_out(star(spark, MONTHS, vehicles, [held_out])).isEmpty()
    predictions = predict_held_out(
        star(spark, MONTHS, vehicles, [held_out, (202301, 1, 70)])
    )
    assert values(predictions, "predicted_brl") == [pytest.approx(70)]


def test_price_model_beats_type_mean_baseline_on_held_out_vehicles(spark):
    dataset = read_star(spark, get_data_dir("sf0.01"))
    train_df = dataset.facts().rows.where("vehicle_key % 5 <> 0")
    type_means = train_df.groupBy("tipo_veiculo").agg(
        expr("avg(ln(valor_centavos / 100)) AS mean")
    )
    model_rmse, baseline_rmse = (
        predict_held_out(dataset)
        .join(dataset.vehicles, "vehicle_key")
        .join(type_means, "tipo_veiculo")
        .selectExpr(
            "sqrt(avg(pow(ln(predicted_brl / actual_brl), 2)))",
            "sqrt(avg(pow(mean - ln(actual_brl), 2)))",
        )
        .first()
    )
    assert model_rmse < 0.3 * baseline_rmse


def test_depreciation_requires_two_ages_and_two_prices(spark):
    vehicles = [
        vehicle(1, ano_modelo=2024),
        vehicle(2, ano_modelo=2023),
        vehicle(3, ano_modelo=None),
    ]
    vehicles += [vehicle(4, nome_marca="One Age"), vehicle(5, nome_marca="One Age")]
    facts = [
        (202501, key, price_brl)
        for key, price_brl in enumerate([80, 64, 1, 5, 6], start=1)
    ]
    (fit,) = fit_depreciation(star(spark, MONTHS, vehicles, facts)).collect()
    assert fit[2:] == pytest.approx((2, 100, 0.8))


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 60])
def test_k_means_segments_converge_with_low_inertia(spark, distinct_points):
    rng = Random(distinct_points)
    brand_profiles = [
        (rng.randrange(1, 30), 10 ** rng.uniform(3, 6)) for _ in range(distinct_points)
    ]
    vehicles, facts = [], []
    for brand, (vehicle_count, price_brl) in enumerate(
        brand_profiles + brand_profiles[:1] * 20
    ):
        for key in range(len(vehicles), len(vehicles) + vehicle_count):
            vehicles.append(vehicle(key, nome_marca=str(brand)))
            facts.append((202501, key, price_brl))
    result = segment_brands(star(spark, MONTHS, vehicles, facts)).toArrow().to_pandas()

    points = result[["log_price", "log_vehicles"]]
    centers = points.groupby(result.segment).mean()
    assert len(result) == distinct_points + 20
    assert list(centers.index) == list(range(1, min(4, distinct_points) + 1))
    assert centers.log_price.is_monotonic_increasing
    assert np.allclose(
        centers.loc[result.segment], result[["center_price", "center_vehicles"]]
    )
    distances = np.linalg.norm(points.to_numpy()[:, None] - centers.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
    assert (assigned_distances**2).sum() <= 0.5 * len(result) * points.var(
        ddof=0
    ).sum() + 1e-12


def test_segmentation_is_empty_without_prices(spark):
    assert segment_brands(star(spark, MONTHS, [vehicle(1)], [])).isEmpty()
