"""Connected components of an edge list, using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from stintwise.llm.groups import with_group_aggregates
from stintwise.llm.stages import StagingWorkspace


def connected_components(
    raw_edges_df: DataFrame, stages: StagingWorkspace
) -> DataFrame:
    """Label each ``node`` with a ``component`` id, the smallest node in its connected component.

    Edges are (``node``, ``other``) pairs, and self-loops are ignored. The number of iterations
    grows with the logarithm of the largest component's size, not with its diameter.
    """
    edges_df = stages.keep(_canonicalize_edges(raw_edges_df))
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        large_star_df = _with_min_neighbour(symmetric_df).where(
            col("other") > col("node")
        )
        small_star_df = _with_min_neighbour(
            large_star_df.select("other", "smallest").toDF("node", "other")
        )
        endpoints = explode(array("node", "other")).alias("node")
        edges_df = stages.keep(
            _canonicalize_edges(
                small_star_df.select(endpoints, col("smallest").alias("other"))
            )
        )
    roots_df = edges_df.select("other", "other").distinct()
    return stages.keep(edges_df.union(roots_df).toDF("node", "component"))


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    filtered_df = edges_df.where(col("node") != col("other"))
    oriented_df = filtered_df.select(greatest("node", "other"), least("node", "other"))
    return oriented_df.toDF("node", "other").distinct()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.min(least("node", "other"))
    return with_group_aggregates(
        edges_df, ["node"], {"smallest": min_neighbour}, spread_by=["other"]
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "other")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees_df.where((col("side") == 0) & (col("degree") > 1)).count() == 0
