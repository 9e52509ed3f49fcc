"""Deterministic k-means clustering.

MLlib initializes centroids by sampling, so its result depends on how the data is partitioned. This
implementation refines a given cluster assignment instead, and never produces a worse one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

# Round statistics so that floating-point summation order across tasks cannot affect the result.
_DIGITS = 10
_MARGIN = 1e-8

Centroids = dict[int, list[float]]


def standardize_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features become 0."""
    moments = [
        array(avg(feature), stddev_pop(feature)) for feature in features.values()
    ]
    scaled = {}
    for (name, feature), stats in zip(features.items(), df.agg(*moments).first()):
        mean, stddev = (round(moment or 0.0, _DIGITS) for moment in stats)
        scaled[name] = (feature - mean) / stddev if stddev else lit(0.0)
    return df.withColumns(scaled)


def k_means(
    df: DataFrame,
    features: Sequence[str],
    initial_labels: Column,
    tolerance: float = 0.02,
) -> Column:
    """Run Lloyd's algorithm from `initial_labels` and return a cluster label expression.

    Converges when the fraction of rows closer to another centroid than to their own is at most
    `tolerance`. Each iteration makes one pass over the data and collects one row per cluster.
    """
    labels = initial_labels
    centroids, _ = _compute_centroids(df, features, labels, lit(False))
    while centroids:
        distances = {
            label: _squared_distance(features, centroid)
            for label, centroid in centroids.items()
        }
        candidates = [
            struct(distance.alias("distance"), lit(label).alias("label"))
            for label, distance in distances.items()
        ]
        nearest = array_min(array(*candidates))
        current_distance = coalesce(
            *[when(labels == label, distance) for label, distance in distances.items()]
        )
        centroids, reassigned_fraction = _compute_centroids(
            df,
            features,
            nearest["label"],
            current_distance > nearest["distance"] + _MARGIN,
        )
        if reassigned_fraction <= tolerance:
            break
        labels = nearest["label"]
    return labels


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"power(`{name}` - ({coord!r}D), 2)"
            for name, coord in zip(features, centroid)
        )
    )


def _compute_centroids(
    df: DataFrame, features: Sequence[str], labels: Column, flag: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of all rows where `flag` is true."""
    clusters = (
        df.select(labels.alias("label"), flag.alias("flag"), *features)
        .groupBy("label")
        .agg(
            array(*map(avg, features)).alias("centre"),
            count("*").alias("size"),
            count_if("flag").alias("flagged"),
        )
        .collect()
    )
    centroids = {
        row.label: [round(coord, _DIGITS) for coord in row.centre] for row in clusters
    }
    return centroids, sum(row.flagged for row in clusters) / max(
        sum(row.size for row in clusters), 1
    )
