"""Stints: five-player segments mapped to the range of actions that occurred during them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    lead,
    size,
    when,
)

from stintwise import rules
from stintwise.functions.clock import tenths_to_seconds
from stintwise.functions.ids import (
    SLOT_COLUMNS,
    concat_sorted_ids,
    slot_array,
    array_to_slots,
)
from stintwise.operators.nearest import join_nearest
from stintwise.operators.parts import get_partitioner_columns
from stintwise.operators.ranges import join_ranges
from stintwise.plans.rotations import TEAM_GAME

STINT_KEY = (*TEAM_GAME, "start_tenths")
STINT_COLUMNS = (
    *STINT_KEY,
    "end_tenths",
    "start_num",
    "end_num",
    "duration_secs",
    *SLOT_COLUMNS,
    "lineup_hash",
)


def nearest_actions(changes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the nearest action in game time for each distinct lineup change time in a game."""
    boundaries = changes.select("game_id", "start_tenths").distinct()
    return with_nearest_action(boundaries, actions).withColumnsRenamed(
        {
            "start_tenths": "boundary_tenths",
            "nearest_id": "action_id",
            "nearest_offset": "offset_tenths",
        }
    )


def with_nearest_action(
    changes: DataFrame, actions: DataFrame, pre_aggregated: bool = False
) -> DataFrame:
    """Add the ``nearest_id`` and ``nearest_offset`` of the action nearest to ``start_tenths``.

    Set ``pre_aggregated`` to skip regrouping actions that come from
    ``get_action_times_and_players``.
    """
    return join_nearest(
        changes,
        actions,
        key="game_id",
        probe_time="start_tenths",
        target_time="tenths_into_game",
        target_id="action_id",
        dealt_by=get_partitioner_columns(actions),
        shrunk=pre_aggregated,
    )


def lineup_stints(
    changes: DataFrame, actions: DataFrame, pre_aggregated: bool = False
) -> DataFrame:
    """Build one stint per lineup segment of each valid game.

    A game is valid if it has a timed action and two teams with five players on court throughout.

    ``start_num`` and ``end_num`` are the actions nearest to the segment's boundaries; clock errors
    can reverse their order. The duration comes from the rotation, not from those actions.

    All windows here reuse the partitioning by game from the nearest-action join.
    """
    team_game_window = Window.partitionBy(*TEAM_GAME).orderBy("start_tenths")
    game_window = Window.partitionBy("game_id")
    is_final_exit = col("end_tenths").isNull()
    has_two_teams = count_if(is_final_exit).over(game_window) == 2
    all_lineups_full = bool_and(is_final_exit | (size("players") == rules.LINEUP_SIZE))
    return (
        with_nearest_action(changes, actions, pre_aggregated)
        .withColumns(
            {
                "end_tenths": lead("start_tenths").over(team_game_window),
                "end_num": lead("nearest_id").over(team_game_window),
            }
        )
        .withColumn("qualifies", has_two_teams & all_lineups_full.over(game_window))
        .where(col("qualifies") & col("end_num").isNotNull())
        .select(
            *STINT_KEY,
            "end_tenths",
            col("nearest_id").alias("start_num"),
            "end_num",
            tenths_to_seconds("end_tenths - start_tenths").alias("duration_secs"),
            *array_to_slots(col("players")),
            concat_sorted_ids(col("players")).alias("lineup_hash"),
        )
    )


def with_opponent(stints: DataFrame) -> DataFrame:
    """Add ``opponent_id``, the other team with stints in the same game."""
    game_window = Window.partitionBy("game_id")
    min_id = F.min("team_id").over(game_window)
    max_id = F.max("team_id").over(game_window)
    return stints.withColumn(
        "opponent_id", when(col("team_id") == min_id, max_id).otherwise(min_id)
    )


def explode_lineup_players(lineups: DataFrame) -> DataFrame:
    """Explode each row into one row per player, replacing the slot columns with ``player_id``."""
    return lineups.withColumn("player_id", explode(slot_array())).drop(*SLOT_COLUMNS)


def missing_players(stints: DataFrame, players: DataFrame) -> DataFrame:
    """Return the lineup members missing from ``players``, with their stint counts."""
    members = (
        explode_lineup_players(stints)
        .groupBy("player_id")
        .agg(count("*").alias("stints"))
    )
    return members.join(players, "player_id", "left_anti")


def join_actions(
    stints: DataFrame, actions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range-join each stint to its game's actions from ``start_num`` to ``end_num`` inclusive.

    The action's ``team_id`` is renamed to ``event_team_id``. See ``join_ranges`` for
    ``how="left"``.
    """
    return join_ranges(
        stints,
        actions.withColumnRenamed("team_id", "event_team_id"),
        ["game_id"],
        first="start_num",
        last="end_num",
        point="action_id",
        how=how,
    )


def is_on_offense() -> Column:
    """Return whether the action is by the stint's team. Use after ``join_actions``; never null."""
    return col("event_team_id").eqNullSafe(col("team_id"))


def stint_events(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each stint's actions. A boundary action appears in every stint sharing that boundary.

    Any action not attributed to the stint's team counts as defense, including neutral actions.
    """
    return join_actions(stints, actions).select(
        *STINT_KEY,
        "action_id",
        "lineup_hash",
        "period",
        "seconds_into_game",
        "event_team_id",
        "action_type",
        "shot_value",
        "shot_result",
        when(is_on_offense(), "offense").otherwise("defense").alias("event_context"),
    )
