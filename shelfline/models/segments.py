"""K-means product segmentation by price level, discounting, availability and review volume."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import checkpoint_dataframe, run_concurrently

FEATURES = ("log_price", "discount_share", "soldout_share", "log_reviews")
MAX_ITERATIONS = 40
TOLERANCE = 0.01

Centroid = Sequence[float]


def build_product_features(products_df: DataFrame) -> DataFrame:
    """Compute the four features for each product name from its rows with a positive sale price."""
    is_discounted = F.coalesce(
        F.col("originalprice") > F.col("saleprice"), F.lit(False)
    )
    return (
        products_df.filter(F.col("saleprice") > 0)
        .groupBy("goodsname")
        .agg(
            F.log(F.avg("saleprice")).alias("log_price"),
            F.avg(is_discounted.cast("int")).alias("discount_share"),
            F.avg((F.col("issoldout") != 0).cast("int")).alias("soldout_share"),
            F.log1p(F.greatest(F.max("numofreviews"), F.lit(0))).alias("log_reviews"),
        )
    )


def segment_products(
    products_df: DataFrame, segments: int = 8, num_runs: int = 4
) -> DataFrame:
    """Return each product name's features and `segment`, numbered in ascending order of price.

    Features are scaled to unit variance. Of `num_runs` k-means runs, the lowest-cost one is kept.
    """
    features_df = checkpoint_dataframe(build_product_features(products_df))
    scaled_features = _standardize_features(features_df)
    points_df = features_df.select(F.array(*scaled_features).alias("point"))
    centroids = [
        row.point for row in points_df.distinct().limit(segments + 1).collect()
    ]
    if len(centroids) > segments:
        vectors_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
        fit_tasks = (
            partial(_fit_kmeans, vectors_df, segments, seed) for seed in range(num_runs)
        )
        _, centroids = min(run_concurrently(features_df.sparkSession, fit_tasks))
        centroids = _fill_empty_segments(
            features_df, scaled_features, centroids, segments
        )
    return features_df.withColumn(
        "segment", _find_nearest_centroid(scaled_features, sorted(centroids))["index"]
    )


def _standardize_features(features_df: DataFrame) -> list[Column]:
    def mean_and_stddev(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        return F.struct(F.avg(name), F.when(has_variance, F.stddev_pop(name)))

    stats = features_df.agg(*map(mean_and_stddev, FEATURES)).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[Centroid]]:
    model = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
        points
    )
    return model.summary.trainingCost, [
        centroid.tolist() for centroid in model.clusterCenters()
    ]


def _find_nearest_centroid(
    scaled_features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `index`."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        distance = sum(
            F.pow(value - centroid[axis], 2)
            for axis, value in enumerate(scaled_features)
        )
        return F.struct(distance.alias("distance"), index.alias("index"))

    centroid_array = F.array(*(F.lit(list(centroid)) for centroid in centroids)).cast(
        "array<array<double>>"
    )
    return F.array_min(F.transform(centroid_array, distance_with_index))


def _fill_empty_segments(
    features_df: DataFrame,
    scaled_features: Sequence[Column],
    centroids: list[Centroid],
    segments: int,
) -> list[Centroid]:
    """Reinitialize each empty cluster's centroid at the point farthest from its nearest centroid."""
    while True:
        assignments_df = features_df.select(
            _find_nearest_centroid(scaled_features, centroids).alias("near"),
            F.array(*scaled_features).alias("point"),
        )
        used_indices, farthest_point = assignments_df.agg(
            F.collect_set("near.index"), F.max_by("point", "near.distance")
        ).first()
        if len(used_indices) == segments:
            return centroids
        centroids = [
            *(centroids[index] for index in sorted(used_indices)),
            farthest_point,
        ]
