"""Detect unhealthy air quality episodes per station and group them into regional events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import epoch_hour
from hazeline.operators.components import connected_components
from hazeline.operators.ordering import number_rows
from hazeline.operators.spatial import (
    NEAR_PLACE,
    NEIGHBOURHOOD_KM,
    PLACE,
    nearby_places,
    with_coordinates,
)
from hazeline.operators.windows import find_consecutive_runs
from hazeline.standards import HOUR_KEY, UNHEALTHY_THRESHOLD

# Edges within a block of this many consecutive episodes go to one task, which resolves them without joins.
_EPISODES_PER_BLOCK = 50_000


def find_episodes(
    aqi_df: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each station's runs of consecutive rows with an unhealthy ``aqi``.

    An episode ends at a row whose AQI is null or not above the threshold, or at a gap longer than ``max_gap``.
    """
    aqi = F.col("aqi")
    is_unhealthy = F.coalesce(aqi > UNHEALTHY_THRESHOLD, F.lit(False))
    flagged = aqi_df.select(
        *HOUR_KEY,
        is_unhealthy.alias("unhealthy"),
        aqi.alias("peak_aqi"),
        aqi.alias("total"),
    )
    runs = find_consecutive_runs(
        flagged,
        ["station"],
        "unhealthy",
        F.col("unhealthy"),
        max_gap,
        {"peak_aqi": F.max, "total": F.sum},
    )
    n = F.col("n")
    return runs.select(
        "station",
        "start_ts",
        "end_ts",
        n.alias("n_rows"),
        "peak_aqi",
        (F.col("total") / n).alias("mean_aqi"),
    )


def link_into_events(
    episodes: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Return one event per connected component of episodes that overlap in time within ``radius_km``."""
    numbered = number_rows(
        with_coordinates(episodes, stations), ["start_ts", "station"]
    )
    edges = _overlap_links(numbered, radius_km).repartition(
        F.floor(F.col("b") / _EPISODES_PER_BLOCK)
    )
    components = connected_components(edges).withColumnRenamed("node", "position")
    return (
        numbered.join(components, "position", "left")
        .groupBy(F.coalesce("component", "position").alias("event"))
        .agg(
            F.min_by("station", "position").alias("first_station"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.count("*").alias("n_episodes"),
            F.count_distinct("station").alias("n_stations"),
            F.max("peak_aqi").alias("peak_aqi"),
        )
        .drop("event")
    )


def _overlap_links(episodes: DataFrame, radius_km: float) -> DataFrame:
    """Return enough edges between episode positions to connect nearby overlaps, without enumerating all pairs.

    When two episodes overlap, one starts during the other, so it is enough to look up the episodes
    active at each nearby location at every episode's start time. The episodes active at one location
    all overlap each other, so a single edge to the one that ends last connects to all of them.
    """
    start_hour = epoch_hour(F.col("start_ts"))
    active_episodes = episodes.select(
        *PLACE,
        F.explode(F.sequence(start_hour, epoch_hour(F.col("end_ts")))).alias("hour"),
        "position",
        F.struct("end_ts", "position").alias("running"),
    )
    probes = episodes.join(nearby_places(episodes, radius_km), list(PLACE)).select(
        *(
            F.col(near_column).alias(column)
            for column, near_column in zip(PLACE, NEAR_PLACE)
        ),
        start_hour.alias("hour"),
        "position",
        "start_ts",
    )
    preceding_window = (
        Window.partitionBy(*PLACE, "hour")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        active_episodes.unionByName(probes, allowMissingColumns=True)
        .withColumn("longest", F.max("running").over(preceding_window))
        .filter(F.col("longest.end_ts") >= F.col("start_ts"))
        .select(F.col("position").alias("a"), F.col("longest.position").alias("b"))
    )
