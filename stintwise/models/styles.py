"""Cluster lineups into four styles by their offensive and defensive ratings.

Uses k-means, initialized from the four quadrants around the league mean. Iterations can only
improve on that initialization, and summing in integer hundredths makes the result independent of
partitioning. Each iteration is a single aggregation that collects four rows to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    expr,
    lit,
    struct,
)

from stintwise.defaults import QUALIFYING_MINUTES
from stintwise.functions.ratios import exact_mean
from stintwise.plans.views import LINEUP_KEY
from stintwise.sources.scratch import checkpointed

Point = tuple[float, float]

FEATURE_COLUMNS = ("avg_offensive_rating", "avg_defensive_rating")
NUM_CLUSTERS = 4

# Stop iterating once every centroid is within this many rating points of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.25


def lineup_style_clusters(
    lineup_stats: DataFrame, min_minutes: float = QUALIFYING_MINUTES
) -> DataFrame:
    """Assign a cluster number and centroid to each rated lineup with at least ``min_minutes``."""
    qualified = lineup_stats.where(col("total_minutes") >= min_minutes)
    lineups = checkpointed(qualified.select(*LINEUP_KEY, *FEATURE_COLUMNS).dropna())
    centroids = _fit_centroids(lineups) or [(0.0, 0.0)]
    centroid = element_at(lit([list(point) for point in centroids]), col("cluster_no"))
    return lineups.withColumn("cluster_no", _nearest_centroid(centroids)).withColumns(
        {"center_offense": centroid[0], "center_defense": centroid[1]}
    )


def _fit_centroids(points: DataFrame) -> list[Point]:
    """Return the sorted, converged centroids of non-empty clusters, or ``[]`` for empty input."""
    global_means = _compute_cluster_means(points, lit("all"))
    if not global_means:
        return []
    above_mean = [
        col(name) > mean
        for name, mean in zip(FEATURE_COLUMNS, global_means[0], strict=True)
    ]
    centroids = _compute_cluster_means(points, struct(*above_mean))
    while True:
        centroids = sorted(_fill_missing_centroids(points, centroids))
        means = _compute_cluster_means(points, _nearest_centroid(centroids))
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def _compute_cluster_means(points: DataFrame, cluster: Column) -> list[Point]:
    """Return the means of the non-empty clusters, in cluster order."""
    rows = points.groupBy(cluster).agg(*map(exact_mean, FEATURE_COLUMNS)).collect()
    return [(offense, defense) for _, offense, defense in sorted(rows)]


def _fill_missing_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Add the farthest points as centroids until there are ``NUM_CLUSTERS`` or no points remain."""
    while len(centroids) < NUM_CLUSTERS:
        distance = array_min(_centroid_distances(centroids))
        max_distance, *farthest = points.agg(
            F.max(struct(distance, *FEATURE_COLUMNS))
        ).first()[0]
        if max_distance == 0:
            break
        centroids = [*centroids, tuple(farthest)]
    return centroids


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _centroid_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _centroid_distances(centroids: list[Point]) -> Column:
    offense, defense = FEATURE_COLUMNS
    return array(
        *(expr(f"hypot({offense} - {x}D, {defense} - {y}D)") for x, y in centroids)
    )
