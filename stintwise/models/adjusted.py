"""Ratings adjusted for teammates and opponents on court, in points per 48 minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from stintwise import rules
from stintwise.functions.aggregates import sum_columns
from stintwise.operators.ridge import fit_ridge
from stintwise.plans.views import LINEUP_KEY
from stintwise.sources.scratch import checkpointed

PLAYER_PENALTY = 20
ADJUSTMENT_PASSES = 20
PASSES_PER_CHECKPOINT = 5


def tenths_to_games(tenths: Column) -> Column:
    """Convert playing time from tenths of a second to regulation games."""
    return tenths / rules.REGULATION_TENTHS


def mirror_matchups(matchups: DataFrame) -> DataFrame:
    """Return two rows per matchup, one from each lineup's perspective with its own ``margin``."""

    def build_side(own: str, opponent: str) -> Column:
        return struct(
            col(f"team_{own}_id").alias("team_id"),
            col(f"lineup_{own}").alias("lineup_hash"),
            col(f"players_{own}").alias("players"),
            col(f"team_{opponent}_id").alias("opponent_id"),
            col(f"lineup_{opponent}").alias("opponent_lineup"),
            (col(f"points_{own}") - col(f"points_{opponent}")).alias("margin"),
        )

    return matchups.select(
        "game_id",
        "length_tenths",
        inline(array(build_side("a", "b"), build_side("b", "a"))),
    )


def opponent_adjusted_lineups(
    matchups: DataFrame, passes: int = ADJUSTMENT_PASSES
) -> DataFrame:
    """Iteratively adjust each lineup's margin for the ratings of the lineups it faced.

    All ratings start at zero, and every pass shrinks a rating as if the lineup had also played
    one game with zero margin. ``raw_rating`` is the result of the first pass.

    The passes run on the matchup graph, aggregated to one edge per pair of lineups, with numeric
    node ids in place of the lineup keys.
    """
    pair_totals = checkpointed(
        mirror_matchups(matchups)
        .groupBy(*LINEUP_KEY, "opponent_lineup", "opponent_id")
        .agg(count("*").alias("matchups"), *sum_columns("margin", "length_tenths"))
    )
    lineups = checkpointed(
        pair_totals.groupBy(*LINEUP_KEY)
        .agg(*sum_columns("matchups"), _next_rating(lit(0.0)).alias("raw_rating"))
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = lineups.select(*LINEUP_KEY, "node")
    opposing_key = ["opponent_lineup", "opponent_id"]
    edges = checkpointed(
        pair_totals.join(nodes, list(LINEUP_KEY))
        .join(nodes.toDF(*opposing_key, "opposing_node"), opposing_key)
        .select("node", "opposing_node", "margin", "length_tenths")
    )

    ratings = lineups.select("node", col("raw_rating").alias("adjusted_rating"))
    for pass_no in range(2, passes + 1):
        ratings = (
            edges.join(
                ratings.toDF("opposing_node", "opposing_rating"), "opposing_node"
            )
            .groupBy("node")
            .agg(_next_rating(col("opposing_rating")).alias("adjusted_rating"))
        )
        if pass_no % PASSES_PER_CHECKPOINT == 0:
            ratings = checkpointed(ratings)
    return lineups.join(ratings, "node").drop("node")


def _next_rating(opposing_rating: Column) -> Column:
    opponent_strength = F.sum(tenths_to_games(col("length_tenths")) * opposing_rating)
    return (F.sum("margin") + opponent_strength) / (
        1 + tenths_to_games(F.sum("length_tenths"))
    )


def fit_player_ratings(
    matchups: DataFrame, penalty: float = PLAYER_PENALTY
) -> DataFrame:
    """Fit a ``rating`` for each ``player_id`` by ridge regression on matchup margins.

    A matchup's expected margin is the sum of one side's ratings minus the other's. The penalty
    shrinks the ratings of players with little playing time towards zero.
    """
    weight = tenths_to_games(col("length_tenths"))
    observations = matchups.select(
        weight.alias("weight"),
        ((col("points_a") - col("points_b")) / weight).alias("target"),
        col("players_a").alias("plus"),
        col("players_b").alias("minus"),
    )
    return fit_ridge(observations, penalty).toDF("player_id", "rating")


def adjusted_plus_minus(
    matchups: DataFrame, penalty: float = PLAYER_PENALTY
) -> DataFrame:
    """Return ``fit_player_ratings`` joined to each player's matchup count and playing time."""
    matchups = checkpointed(
        matchups.select(
            "length_tenths", "points_a", "points_b", "players_a", "players_b"
        )
    )
    return (
        matchups.withColumn("player_id", explode(array_union("players_a", "players_b")))
        .groupBy("player_id")
        .agg(count("*").alias("matchups"), F.sum("length_tenths").alias("total_tenths"))
        .join(fit_player_ratings(matchups, penalty), "player_id")
    )
