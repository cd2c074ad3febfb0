"""Deterministic k-means clustering of stations.

MLlib's k-means initializes from a sample that depends on the partitioning and may produce an empty
cluster. This implementation uses farthest-first initialization, reseeds empty clusters, and iterates
until the assignments converge. Only the centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import NEGLIGIBLE, round_off_noise, zero_if_negligible
from hazeline.sources.scratch import materialize

Centre = tuple[float, ...]


def _assign_clusters(
    profiles: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centre]
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the ``distance`` to it."""
    # A single array literal keeps the centroids out of the generated code, so all iterations can reuse that code.
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance_sql = " + ".join(
        f"pow(`{column}` - centre[{axis}], 2)"
        for axis, column in enumerate(feature_cols)
    )
    distances = F.expr(
        f"transform(array({centroids_sql}), centre -> sqrt({squared_distance_sql}))"
    )
    min_distance = F.array_min("distances")
    return (
        profiles.withColumn("distances", distances)
        .withColumns(
            {
                "cluster": F.array_position("distances", min_distance).cast("int") - 1,
                "distance": min_distance,
            }
        )
        .drop("distances")
    )


def cluster_profiles(
    profiles: DataFrame, feature_cols: Sequence[str], k: int = 4
) -> DataFrame:
    """Add ``cluster`` and ``distance`` to a table with one row per ``station``.

    Produces ``k`` clusters, capped at the number of distinct profiles. Each centroid is the mean of its
    stations and the nearest centroid to all of them. Clusters are numbered in order of their minimum ``station``.
    """
    profiles = materialize(profiles)
    centroids = [
        tuple(row) for row in profiles.orderBy("station").select(*feature_cols).take(1)
    ]
    while centroids:
        while len(centroids) < k:
            candidates_df = _assign_clusters(profiles, feature_cols, centroids).filter(
                F.col("distance") > NEGLIGIBLE
            )
            farthest = (
                candidates_df.orderBy(
                    round_off_noise(F.col("distance")).desc(), "station"
                )
                .select(*feature_cols)
                .take(1)
            )
            if not farthest:
                break
            centroids.append(tuple(farthest[0]))
        clusters = _assign_clusters(profiles, feature_cols, centroids).groupBy(
            "cluster"
        )
        means = (
            clusters.agg(F.min("station"), *map(F.avg, feature_cols))
            .drop("cluster")
            .collect()
        )
        new_centroids = [row[1:] for row in sorted(means)]
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) < NEGLIGIBLE
        ):
            break
        centroids = new_centroids
    clustered_df = _assign_clusters(
        profiles, feature_cols, centroids or [(0.0,) * len(feature_cols)]
    )
    return clustered_df.withColumn("distance", zero_if_negligible(F.col("distance")))
