"""Approximate aggregates using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from stintwise.plans.rotations import filter_full_lineup_segments

# 2 ** 15 HyperLogLog registers give a standard error of 0.6 percent.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_tenths": 0.5, "p90_tenths": 0.9, "p99_tenths": 0.99}


def approx_lineup_counts(segments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Estimate the number of distinct lineups per team and season, per season and overall.

    HyperLogLog sketches are built once per team and season, then merged for each rollup level.
    """
    scope = (
        when(grouping("season") == 1, "all")
        .when(grouping("team_id") == 1, "season")
        .otherwise("team")
    )
    return (
        filter_full_lineup_segments(segments)
        .join(schedule, "game_id")
        .groupBy("season", "team_id")
        .agg(
            count("*").alias("segments"),
            hll_sketch_agg("lineup_hash", SKETCH_BITS).alias("sketch"),
        )
        .rollup("season", "team_id")
        .agg(
            scope.alias("scope"),
            F.sum("segments").alias("segments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_lineups"),
        )
        .select("scope", "season", "team_id", "segments", "distinct_lineups")
    )


def approx_stint_quantiles(segments: DataFrame) -> DataFrame:
    """Estimate stint duration quantiles per team. The count and the maximum are exact."""
    quantiles = percentile_approx(
        "length_tenths", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_full_lineup_segments(segments)
        .groupBy("team_id")
        .agg(
            count("*").alias("segments"),
            F.max("length_tenths").alias("max_tenths"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
