"""Cluster brands into market segments by distinct vehicle count and median price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, broadcast, expr, lit

from motorlake.operators.checkpoints import checkpoint, measure, create_small_df
from motorlake.star.facts import MEDIAN, DISTINCT_VEHICLES
from motorlake.star.model import Star

_FEATURE_COLUMNS = ("log_vehicles", "log_price")
_SEGMENT_SCHEMA = (
    "prediction int, segment int, center_vehicles double, center_price double"
)
_MAX_INITIALIZATIONS = 8
# Must be nonzero: floating-point error in sums across partitions prevents exact convergence.
_CONVERGENCE_TOLERANCE = 1e-7


def segment_brands(star: Star, num_segments: int = 4) -> DataFrame:
    """Cluster the selected month's brands with k-means; segment 1 has the lowest centroid price.

    Returns fewer than ``num_segments`` segments only if there are too few distinct feature vectors.
    """
    brand_stats_df = star.closing_facts().summarize(
        ["nome_marca"], size=DISTINCT_VEHICLES, price=MEDIAN
    )
    feature_exprs = "log10(size) AS log_vehicles", "log10(price + 1) AS log_price"
    brands_df = checkpoint(brand_stats_df.selectExpr("nome_marca", *feature_exprs))
    points = measure(
        brands_df.groupBy(*_FEATURE_COLUMNS).agg(expr("double(count(*)) AS brands"))
    )
    if points.rows <= 1:
        clustered_df = brands_df.withColumn("prediction", lit(0))
        centers = _collect_centers(clustered_df)
    else:
        clustered_df, centers = _fit_kmeans(
            brands_df, points.table, min(num_segments, points.rows)
        )
    segment_rows = (
        {**row.asDict(), "segment": segment_id}
        for segment_id, row in enumerate(centers, start=1)
    )
    segments_df = create_small_df(brands_df.sparkSession, segment_rows, _SEGMENT_SCHEMA)
    return clustered_df.join(broadcast(segments_df), "prediction").select(
        "nome_marca", *_FEATURE_COLUMNS, "segment", "center_vehicles", "center_price"
    )


def _fit_kmeans(
    brands_df: DataFrame, points_df: DataFrame, k: int
) -> tuple[DataFrame, list[Row]]:
    """Run k-means to convergence, restarting with a new seed after a poor local optimum."""
    features = array_to_vector(array(*_FEATURE_COLUMNS))
    attempts = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=1000,
            weightCol="brands",
        ).fit(points_df.withColumn("features", features))
        clustered_df = model.transform(brands_df.withColumn("features", features))
        centers = _collect_centers(clustered_df)
        attempts.append((clustered_df, centers))
        if len(centers) == k and _explained_variance_ratio(centers) >= 0.5:
            break
    return max(
        attempts,
        key=lambda attempt: (len(attempt[1]), _explained_variance_ratio(attempt[1])),
    )


def _collect_centers(clustered_df: DataFrame) -> list[Row]:
    """Collect one row per cluster, sorted by centroid price and then vehicle count."""
    clusters_df = clustered_df.groupBy("prediction").agg(
        expr("avg(log_vehicles) AS center_vehicles"),
        expr("avg(log_price) AS center_price"),
        expr("count(*) AS brands"),
        expr("count(*) * (var_pop(log_vehicles) + var_pop(log_price)) AS scatter"),
    )
    return sorted(
        clusters_df.collect(), key=lambda row: (row.center_price, row.center_vehicles)
    )


def _explained_variance_ratio(centers: list[Row]) -> float:
    """Return the ratio of the between-cluster sum of squares to the total sum of squares."""
    num_brands = sum(row.brands for row in centers)
    between_ss = 0.0
    for center_col in ("center_vehicles", "center_price"):
        mean = sum(row[center_col] * row.brands for row in centers) / num_brands
        between_ss += sum(row.brands * (row[center_col] - mean) ** 2 for row in centers)
    return between_ss / (between_ss + sum(row.scatter for row in centers))
