"""Market segmentation: cluster postal codes by price per square foot, living area and days on market."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import safe_divide
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import Stored, materialise
from rooftally.plans.quantiles import median, summarise
from rooftally.schema import KEY_FIELDS
from rooftally.sources.datasets import Output

_CLUSTER_FEATURES = {
    "median_ppsf": "ppsf",
    "median_living_area": "living_area",
    "median_days_on_market": "days_on_market",
}


def cluster_postal_markets(
    sales: DataFrame,
    output: Output,
    clusters: int = 5,
    min_sales: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Return the feature medians and k-means ``cluster_id`` of each postal code with at least ``min_sales`` sales.

    The medians are log-transformed and standardised for clustering, and cluster IDs are in ascending
    order of price per square foot. Writes a report of each cluster's size and centroid.
    """
    typed_df = select_typed(
        sales.dropna(subset="postal_code"), "postal_code", *KEY_FIELDS
    )
    features_df = typed_df.filter(
        "close_price > 0 AND living_area > 0 AND days_on_market >= 0"
    ).select(
        "postal_code",
        safe_divide("close_price", "living_area").alias("ppsf"),
        "living_area",
        "days_on_market",
    )
    aggregations = {
        "sale_count": F.count("*"),
        **{name: median(column) for name, column in _CLUSTER_FEATURES.items()},
    }
    postal_stats = materialise(
        summarise(features_df, ["postal_code"], aggregations).filter(
            F.col("sale_count") >= min_sales
        ),
        **{f"mean_{name}": F.expr(f"avg(log1p({name}))") for name in _CLUSTER_FEATURES},
        **{f"spread_{name}": _log_stddev(name) for name in _CLUSTER_FEATURES},
    )
    scaled_features = [
        _standardize_feature(name, postal_stats) for name in _CLUSTER_FEATURES
    ]
    centroids = [[0.0] * len(scaled_features)]
    if postal_stats.rows:
        vectors_df = postal_stats.frame.select(
            array_to_vector(F.array(*scaled_features)).alias("features")
        )
        model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    clustered_df = postal_stats.frame.withColumn(
        "point", F.array(*scaled_features)
    ).withColumn("cluster_id", _nearest(centroids))
    summary_df = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("postal_codes"),
        F.sum("sale_count").alias("sale_count"),
        *(
            F.expr(f"expm1(avg(log1p({name}))) AS centre_{column}")
            for name, column in _CLUSTER_FEATURES.items()
        ),
    )
    output.write_report("clusters", summary_df.orderBy("cluster_id"))
    return clustered_df.drop("point")


def _log_stddev(feature: str) -> Column:
    """Return the standard deviation of ``log1p(feature)``, forced to zero for a constant to avoid rounding error."""
    return F.expr(
        f"IF(min({feature}) < max({feature}), stddev_pop(log1p({feature})), 0)"
    )


def _standardize_feature(feature: str, postal_stats: Stored) -> Column:
    mean = postal_stats.figures[f"mean_{feature}"]
    stddev = postal_stats.figures[f"spread_{feature}"]
    return (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to the ``point`` column."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates_sql = ", ".join(
        f"struct({distance}, {index} AS number)"
        for index, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates_sql})).number")
