"""Lineup matchups and half-open scoring, which attributes each boundary action to one lineup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, greatest, last, lead, least, struct, when

from stintwise.functions.aggregates import sum_where
from stintwise.functions.ids import (
    SLOT_COLUMNS,
    concat_sorted_ids,
    lineup_key,
    slot_array,
)
from stintwise.operators.ranges import UNBOUNDED
from stintwise.plans.rotations import TEAM_GAME
from stintwise.plans.stints import STINT_KEY, join_actions, is_on_offense, with_opponent


def to_half_open_stints(stints: DataFrame) -> DataFrame:
    """Adjust ``end_num`` so that a boundary action belongs only to the next stint.

    A team's last stint of a game is unbounded and includes all remaining actions.
    """
    team_window = Window.partitionBy(*TEAM_GAME).orderBy("start_tenths")
    is_last = lead("start_tenths").over(team_window).isNull()
    return stints.withColumn(
        "end_num", when(is_last, UNBOUNDED).otherwise(col("end_num") - 1)
    )


def half_open_stint_scoring(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Aggregate action counts and points per stint so that a team's stints sum to its score."""
    return (
        join_actions(to_half_open_stints(stints), actions, "left")
        .groupBy(*STINT_KEY, *SLOT_COLUMNS)
        .agg(
            count("action_id").alias("actions"),
            sum_where(is_on_offense(), "points").alias("points_scored"),
            sum_where(~is_on_offense(), "points").alias("points_allowed"),
        )
        .select(*STINT_KEY, lineup_key(), "actions", "points_scored", "points_allowed")
    )


def lineup_matchups(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each lineup-versus-lineup interval with its duration and half-open score.

    Team A is the team with the lower id. Each lineup is returned as both a key and an array of ids.
    """

    def sum_points(team_col: str) -> Column:
        return sum_where(col("event_team_id") == col(team_col), "points")

    intervals = _intersect_stints(to_half_open_stints(stints))
    return (
        join_actions(intervals, actions.where(col("points") != 0), "left")
        .groupBy(*intervals.drop("start_num", "end_num").columns)
        .agg(
            sum_points("team_a_id").alias("points_a"),
            sum_points("team_b_id").alias("points_b"),
        )
        .select(
            "game_id",
            "start_tenths",
            "length_tenths",
            "team_a_id",
            concat_sorted_ids(col("players_a")).alias("lineup_a"),
            "team_b_id",
            concat_sorted_ids(col("players_b")).alias("lineup_b"),
            "points_a",
            "points_b",
            "players_a",
            "players_b",
        )
    )


def _intersect_stints(stints: DataFrame) -> DataFrame:
    """Intersect the two teams' stints in one pass over start times, avoiding an all-pairs join.

    Each start time is matched to the latest stint of each team. When both teams change at once, the
    first of the two rows matches a stint that has just ended and is filtered out as zero-length.
    """
    game_window = (
        Window.partitionBy("game_id")
        .orderBy("start_tenths", "team_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stint = struct(
        "team_id", slot_array().alias("players"), "end_tenths", "start_num", "end_num"
    )
    is_team_a = col("team_id") < col("opponent_id")
    end_tenths = least("a.end_tenths", "b.end_tenths")
    return (
        with_opponent(stints)
        .select(
            "game_id",
            "start_tenths",
            last(when(is_team_a, stint), ignorenulls=True).over(game_window).alias("a"),
            last(when(~is_team_a, stint), ignorenulls=True)
            .over(game_window)
            .alias("b"),
        )
        .dropna(subset=["a", "b"])
        .where(end_tenths > col("start_tenths"))
        .select(
            "game_id",
            "start_tenths",
            (end_tenths - col("start_tenths")).alias("length_tenths"),
            col("a.team_id").alias("team_a_id"),
            col("a.players").alias("players_a"),
            col("b.team_id").alias("team_b_id"),
            col("b.players").alias("players_b"),
            greatest("a.start_num", "b.start_num").alias("start_num"),
            least("a.end_num", "b.end_num").alias("end_num"),
        )
    )
