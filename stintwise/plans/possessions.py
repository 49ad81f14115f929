"""Derive actual possessions from a team's consecutive shots, free throws and turnovers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ids import is_team
from stintwise.functions.ratios import exact_difference, rating
from stintwise.operators.ranges import join_ranges, point_bucket_sql
from stintwise.operators.running import with_preceding_aggregate
from stintwise.plans.actions import ACTION_KEY
from stintwise.plans.matchups import to_half_open_stints
from stintwise.plans.views import LINEUP_KEY
from stintwise.sources.scratch import checkpointed

POSSESSION_KEY = ("game_id", "possession_no")


def extract_plays(actions: DataFrame, stints: DataFrame) -> DataFrame:
    """Return the shots, free throws and turnovers of the two teams with stints in each game.

    Team-level plays, such as shot clock violations, store the team id in ``player_id``.
    """
    lower_id = col("lower_team_id")
    higher_id = col("higher_team_id")
    teams = stints.groupBy("game_id").agg(
        F.min("team_id").alias("lower_team_id"),
        F.max("team_id").alias("higher_team_id"),
    )
    offense_id = when(is_team(col("team_id")), col("team_id")).otherwise(
        col("player_id")
    )
    return (
        actions.where("is_field_goal OR is_free_throw OR is_turnover")
        .join(teams, "game_id")
        .where(offense_id.isin(lower_id, higher_id))
        .select(
            *ACTION_KEY,
            "period",
            "points",
            offense_id.alias("offense_team_id"),
            when(offense_id == lower_id, higher_id)
            .otherwise(lower_id)
            .alias("defense_team_id"),
        )
    )


def build_possessions(
    actions: DataFrame,
    stints: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Build one row per possession, with its points and both lineups, for games with stints.

    A possession is a run of consecutive plays, in action order, with the same team and period, so
    second-chance shots and bonus free throws extend it. Each lineup comes from the latest-starting
    stint whose half-open range contains the first play, or is null if there is none.
    ``materialize`` persists intermediate results that are read twice; a workspace needs far less
    storage for this than the default.
    """
    stints = materialize(stints)
    possessions = _number_play_runs(extract_plays(actions, stints), materialize)
    stint_ranges = to_half_open_stints(stints).select(
        "game_id", "team_id", "start_tenths", "start_num", "end_num", "lineup_hash"
    )
    range_cols = {"first": "start_num", "last": "end_num", "point": "first_action_id"}
    joined_df = join_ranges(
        stint_ranges, possessions, ["game_id"], **range_cols, how="right"
    )

    def latest_lineup(side: str) -> Column:
        start = when(col("team_id") == col(f"{side}_team_id"), col("start_tenths"))
        return max_by("lineup_hash", start).alias(f"{side}_lineup")

    return (
        joined_df.withColumn("lane", expr(point_bucket_sql("first_action_id")))
        .groupBy(*possessions.columns, "lane")
        .agg(latest_lineup("offense"), latest_lineup("defense"))
        .drop("lane")
    )


def lineup_ratings(possessions: DataFrame) -> DataFrame:
    """Compute each lineup's points scored and allowed per 100 actual possessions.

    Unlike in the views, the defensive rating uses the opponents' possessions as its denominator.
    """

    def side_struct(side: str, is_offense: int) -> Column:
        return struct(
            col(f"{side}_lineup").alias("lineup_hash"),
            col(f"{side}_team_id").alias("team_id"),
            lit(is_offense).alias("offensive_possessions"),
            lit(1 - is_offense).alias("defensive_possessions"),
            (col("points") * is_offense).alias("points_scored"),
            (col("points") * (1 - is_offense)).alias("points_allowed"),
        )

    sides_df = possessions.select(
        inline(array(side_struct("offense", 1), side_struct("defense", 0)))
    )
    return (
        sides_df.dropna(subset="lineup_hash")
        .groupBy(*LINEUP_KEY)
        .agg(*sum_columns(*sides_df.drop(*LINEUP_KEY).columns))
        .withColumn(
            "offensive_rating", rating("points_scored", "offensive_possessions")
        )
        .withColumn(
            "defensive_rating", rating("points_allowed", "defensive_possessions")
        )
        .withColumn(
            "net_rating", exact_difference("offensive_rating", "defensive_rating")
        )
    )


def _number_play_runs(
    plays: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sessionize plays into numbered possessions, in blocks so no task must hold a whole game."""
    window_args = {"key": "game_id", "order": "action_id"}
    play = struct("action_id", "offense_team_id", "period")
    is_start = ~expr(
        "previous.offense_team_id <=> offense_team_id AND previous.period <=> period"
    )
    lagged_df = with_preceding_aggregate(
        materialize(plays), "previous", F.max, play, **window_args
    )
    flagged_df = materialize(
        lagged_df.withColumn("begins", is_start.cast("int")).drop("previous")
    )
    possession_no = expr("int(coalesce(earlier, 0) + begins) AS possession_no")
    return (
        with_preceding_aggregate(
            flagged_df, "earlier", F.sum, col("begins"), **window_args
        )
        .groupBy(
            "game_id", possession_no, "period", "offense_team_id", "defense_team_id"
        )
        .agg(
            F.min("action_id").alias("first_action_id"),
            F.max("action_id").alias("last_action_id"),
            count("*").alias("plays"),
            *sum_columns("points"),
        )
    )
