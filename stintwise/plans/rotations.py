"""Derive lineup changes and segments from players' spells (on-court intervals)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from stintwise import rules
from stintwise.functions.ids import parse_game_id, concat_sorted_ids
from stintwise.operators.ranges import sweep_active_members

TEAM_GAME = ("game_id", "team_id")


def spells(rotation_feed: DataFrame) -> DataFrame:
    """Return all reported spells, including duplicate, zero-length and negative-length ones."""
    return rotation_feed.select(
        parse_game_id(),
        "team_id",
        col("person_id").alias("player_id"),
        col("in_time_real").cast("long").alias("in_tenths"),
        col("out_time_real").cast("long").alias("out_tenths"),
    )


def filter_played_spells(rotation_feed: DataFrame) -> DataFrame:
    """Return the spells with a positive duration."""
    return spells(rotation_feed).where(col("out_tenths") > col("in_tenths"))


def lineup_changes(rotation_feed: DataFrame) -> DataFrame:
    """Return one row per team and game time at which a player enters or leaves.

    ``players`` holds the sorted ids of the players on court as of ``start_tenths``. A team's last
    change of a game is its final exit, where ``players`` is empty.
    """
    return sweep_active_members(
        filter_played_spells(rotation_feed),
        TEAM_GAME,
        member="player_id",
        start="in_tenths",
        end="out_tenths",
    ).withColumnsRenamed({"instant": "start_tenths", "members": "players"})


def lineup_segments(changes: DataFrame) -> DataFrame:
    """Return the intervals between a team's consecutive changes, regardless of player count."""
    team_window = Window.partitionBy(*TEAM_GAME).orderBy("start_tenths")
    return changes.select(
        *TEAM_GAME,
        "start_tenths",
        lead("start_tenths").over(team_window).alias("end_tenths"),
        size("players").alias("player_count"),
        concat_sorted_ids(col("players")).alias("lineup_hash"),
    ).where(col("end_tenths").isNotNull())


def filter_full_lineup_segments(segments: DataFrame) -> DataFrame:
    """Filter to segments with exactly five players and add ``length_tenths``."""
    return segments.where(col("player_count") == rules.LINEUP_SIZE).withColumn(
        "length_tenths", col("end_tenths") - col("start_tenths")
    )


def rotation_starters(rotation_feed: DataFrame) -> DataFrame:
    """Collect ``starters`` per game and team: the distinct players on court at tip-off, if any."""
    is_starter = (col("in_tenths") == 0) & (col("out_tenths") > 0)
    return (
        spells(rotation_feed)
        .groupBy(*TEAM_GAME)
        .agg(collect_set(when(is_starter, col("player_id"))).alias("starters"))
    )


def ordered_rotations(rotation_feed: DataFrame) -> DataFrame:
    """Return each team's distinct spells, numbered in order of entry, with times in seconds.

    ``entry_no`` is the count of earlier spells plus the row number among spells with the same start
    time, so no task has to sort all spells of a game.
    """
    distinct_spells = spells(rotation_feed).distinct()
    entry_key = [*TEAM_GAME, "in_tenths"]
    running_count = F.sum("count").over(
        Window.partitionBy(*TEAM_GAME).orderBy("in_tenths")
    )
    counts_df = (
        distinct_spells.groupBy(entry_key)
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    row_num = row_number().over(
        Window.partitionBy(entry_key).orderBy("player_id", "out_tenths")
    )
    return distinct_spells.join(counts_df.hint("merge"), entry_key).select(
        *TEAM_GAME,
        (col("earlier") + row_num).cast("int").alias("entry_no"),
        "player_id",
        (col("in_tenths") / rules.TENTHS_PER_SECOND).alias("in_secs"),
        (col("out_tenths") / rules.TENTHS_PER_SECOND).alias("out_secs"),
    )


def pair_rotation_changes(rotation_feed: DataFrame) -> DataFrame:
    """Pair each player who enters after tip-off with a teammate who leaves at the same time.

    Both groups are sorted by id and paired by row number. ``out_player_id`` is null for incoming
    players with no matching outgoing player.
    """
    events = array(
        struct(col("in_tenths").alias("change_tenths"), lit(True).alias("enters")),
        struct(col("out_tenths").alias("change_tenths"), lit(False).alias("enters")),
    )
    change_key = (*TEAM_GAME, "change_tenths")
    change_window = Window.partitionBy(*change_key, "enters").orderBy("player_id")
    return (
        filter_played_spells(rotation_feed)
        .select(*TEAM_GAME, "player_id", inline(events))
        .where(col("change_tenths") > 0)
        .distinct()
        .withColumn("place", row_number().over(change_window))
        .groupBy(*change_key, "place")
        .agg(
            F.max(when(col("enters"), col("player_id"))).alias("in_player_id"),
            F.max(when(~col("enters"), col("player_id"))).alias("out_player_id"),
        )
        .where(col("in_player_id").isNotNull())
        .drop("place")
    )
