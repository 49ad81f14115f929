"""Reports on individual players and teammate pairs. Player profiles are not required."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from stintwise import rules
from stintwise.functions.aggregates import pooled_net_rating, sum_where, sum_columns
from stintwise.functions.ids import SLOT_COLUMNS
from stintwise.functions.ratios import exact_difference, rating
from stintwise.operators.ranges import join_ranges, merge_ranges
from stintwise.plans.actions import untyped_actions
from stintwise.plans.matchups import to_half_open_stints
from stintwise.plans.rotations import TEAM_GAME
from stintwise.plans.stints import explode_lineup_players
from stintwise.plans.views import repartition_by_team_game, player_game_totals

# True shooting and usage weight a free throw attempt as 0.44 of a field goal attempt.
FREE_THROW_HUNDREDTHS = 44


def player_game_trend(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute each player's plus-minus by game date, with a running total per season."""
    season_to_date_window = Window.partitionBy("player_id", "season").orderBy(
        "game_date"
    )
    return (
        player_game_totals(stint_stats)
        .join(schedule.dropna(subset="game_date"), "game_id")
        .groupBy("player_id", "season", "game_date")
        .agg(
            count_distinct("game_id").alias("games"),
            F.sum("duration_secs").alias("seconds_played"),
            *sum_columns("plus_minus"),
        )
        .withColumn(
            "running_plus_minus", F.sum("plus_minus").over(season_to_date_window)
        )
    )


def player_on_off(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute on/off splits per player, team and season. Off-court totals include missed games."""
    team_season_window = Window.partitionBy("season", "team_id")
    measures = {
        "seconds": "duration_secs",
        "plus_minus": "plus_minus",
        "shots": "possessions",
    }

    def get_off_court_total(measure: str) -> Column:
        # Each stint is counted once per player, so divide by the lineup size for the team total.
        team_total = F.sum(f"on_{measure}").over(team_season_window) / rules.LINEUP_SIZE
        return team_total.cast("long") - col(f"on_{measure}")

    return (
        player_game_totals(stint_stats)
        .join(schedule, "game_id")
        .groupBy("season", "team_id", "player_id")
        .agg(
            *(
                F.sum(column).alias(f"on_{measure}")
                for measure, column in measures.items()
            )
        )
        .withColumns(
            {f"off_{measure}": get_off_court_total(measure) for measure in measures}
        )
        .select(
            "season",
            "team_id",
            "player_id",
            "on_seconds",
            "off_seconds",
            "on_plus_minus",
            "off_plus_minus",
            rating("on_plus_minus", "on_shots").alias("on_net_rating"),
            rating("off_plus_minus", "off_shots").alias("off_net_rating"),
        )
        .withColumn(
            "on_off_difference", exact_difference("on_net_rating", "off_net_rating")
        )
    )


def player_pair_stats(stint_stats: DataFrame) -> DataFrame:
    """Compute shared playing time, plus-minus and net rating for each pair of teammates."""
    pair_key = ("team_id", "player_a_id", "player_b_id")
    # Each stint has exactly ten pairs, so the row count scales with stints, not roster size.
    pairs_on_court = array(
        *(
            struct(col(slot_a).alias("player_a_id"), col(slot_b).alias("player_b_id"))
            for slot_a, slot_b in combinations(SLOT_COLUMNS, 2)
        )
    )
    return (
        repartition_by_team_game(stint_stats)
        .select("*", inline(pairs_on_court))
        .groupBy("game_id", *pair_key)
        .agg(
            count("*").alias("stints"),
            *sum_columns("duration_secs", "plus_minus", "possessions"),
        )
        .groupBy(*pair_key)
        .agg(
            count("*").alias("games"),
            *sum_columns("stints"),
            F.sum("duration_secs").alias("total_seconds"),
            *sum_columns("plus_minus"),
            pooled_net_rating().alias("net_rating"),
        )
    )


def shooting_and_usage(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each player's true shooting percentage and usage rate.

    Usage rate is the player's share of team plays while on court. Shots are field goal attempts
    plus weighted free throws; plays are shots plus turnovers. Each player's stint ranges are merged
    first to avoid double-counting actions when clock errors make them overlap.
    """
    shot_weight = (
        when(col("is_field_goal"), 100)
        .when(col("is_free_throw"), FREE_THROW_HUNDREDTHS)
        .otherwise(0)
    )
    play_weight = when(col("is_turnover"), 100).otherwise(shot_weight)
    team_plays = (
        actions.withColumnRenamed("player_id", "actor_id")
        .withColumns({"shot_hundredths": shot_weight, "play_hundredths": play_weight})
        .where((col("play_hundredths") > 0) | (col("points") != 0))
    )
    bounds = {"first": "start_num", "last": "end_num"}
    on_court_ranges = merge_ranges(
        explode_lineup_players(to_half_open_stints(stints)),
        (*TEAM_GAME, "player_id"),
        **bounds,
    )
    is_actor = col("actor_id") == col("player_id")
    player_points = sum_where(is_actor, "points")
    true_shooting = try_divide(
        50 * 100 * player_points, sum_where(is_actor, "shot_hundredths")
    )
    usage = try_divide(
        100 * sum_where(is_actor, "play_hundredths"), F.sum("play_hundredths")
    )
    return (
        join_ranges(
            on_court_ranges,
            team_plays,
            TEAM_GAME,
            **bounds,
            point="action_id",
            how="left",
        )
        .groupBy("player_id", "team_id")
        .agg(
            player_points.alias("points"),
            count_if(is_actor & col("is_field_goal")).alias("field_goal_attempts"),
            count_if(is_actor & col("is_free_throw")).alias("free_throw_attempts"),
            count_if(is_actor & col("is_turnover")).alias("turnovers"),
            true_shooting.alias("true_shooting_pct"),
            usage.alias("usage_pct"),
        )
    )


def blocks_and_steals(actions: DataFrame) -> DataFrame:
    """Count each player's blocks and steals.

    The feed records these only in the descriptions of untyped actions.
    """
    description = coalesce("description", lit(""))
    is_steal = description.contains("STEAL")
    is_block = description.contains("BLOCK")
    return (
        untyped_actions(actions)
        .dropna(subset=["player_id", "team_id"])
        .groupBy("player_id", "team_id")
        .agg(
            count("*").alias("untyped_actions"),
            count_if(is_steal).alias("steals"),
            count_if(is_block).alias("blocks"),
            count_if(~is_steal & ~is_block).alias("other_actions"),
        )
    )
