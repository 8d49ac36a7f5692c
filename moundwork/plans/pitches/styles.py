"""Pitcher similarity search and clustering on the speed and spin features of rollup profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwork.functions.numbers import is_finite
from moundwork.operators.frames import alias_columns
from moundwork.operators.neighbours import euclidean_distance, nearest_neighbours
from moundwork.operators.sampling import repartition_deterministically
from moundwork.sources.scratch import materialise

# Maps each standardised feature to its source column in the profile.
STYLE_FEATURES = {
    "z_speed": "mean_speed",
    "z_max_speed": "max_speed",
    "z_spin": "mean_spin",
}

# Means of equal values can differ by rounding error, so a relative standard deviation below this is treated as zero.
_EPSILON = 1e-12


def standardise_features(profiles_df: DataFrame) -> DataFrame:
    """Return z-scores for pitchers whose features are all finite. Constant features are set to 0."""
    input_cols = list(STYLE_FEATURES.values())
    valid_df = materialise(
        profiles_df.select("pitcher_id", *input_cols).filter(
            F.forall(F.array(*input_cols), is_finite)
        )
    )
    moments = valid_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in input_cols)
    ).first()
    z_scores = {}
    for (feature, input_col), (mean, stddev) in zip(STYLE_FEATURES.items(), moments):
        has_variance = stddev is not None and stddev > _EPSILON * abs(mean)
        z_scores[feature] = (
            (F.col(input_col) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return valid_df.select("pitcher_id", *alias_columns(**z_scores))


def find_similar_pitchers(profiles_df: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each pitcher's exact `num_neighbours` nearest neighbours and their distances, excluding self-matches."""
    neighbours_df = nearest_neighbours(
        standardise_features(profiles_df),
        "pitcher_id",
        list(STYLE_FEATURES),
        num_neighbours,
    )
    return neighbours_df.withColumnRenamed("neighbour", "peer_id")


def cluster_pitcher_styles(
    profiles_df: DataFrame, num_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Return each pitcher's k-means cluster, numbered by ascending centroid speed, and distance to its centroid."""
    features_df = standardise_features(profiles_df)
    feature_array = F.array(*STYLE_FEATURES)
    centroids = [[0.0] * len(STYLE_FEATURES)]
    if pitcher_count := features_df.count():
        vectors_df = repartition_deterministically(
            features_df, "pitcher_id", pitcher_count
        ).select(array_to_vector(feature_array).alias("features"))
        model = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01).fit(vectors_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    candidates = [
        F.struct(
            *alias_columns(
                distance=euclidean_distance(
                    feature_array, F.lit(centroid), len(STYLE_FEATURES)
                ),
                style=F.lit(cluster_id),
            )
        )
        for cluster_id, centroid in enumerate(centroids, start=1)
    ]
    nearest = F.array_min(F.array(*candidates))
    return features_df.withColumns(
        {"style": nearest["style"], "distance": nearest["distance"]}
    )
