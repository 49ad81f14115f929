"""Predefined queries that build the core DataFrames from a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from stintwise.plans import (
    actions,
    matchups,
    players,
    rotations,
    stints,
    validation,
    views,
)
from stintwise.plans.league import League
from stintwise.rules import REGULATION_PERIODS
from stintwise.sources.feeds import Feeds


def current_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest version of each action, with normalized columns."""
    return League.from_folder(spark, feed_dir).actions.select(*actions.ACTION_COLUMNS)


def game_clock(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each action's elapsed and remaining game time, including overtime."""
    league = League.from_folder(spark, feed_dir)
    return league.actions.select(*actions.ACTION_KEY, *actions.CLOCK_COLUMNS)


def untyped_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return untyped actions, whose descriptions are the only record of blocks and steals."""
    action_feed = Feeds.from_folder(spark, feed_dir)["action_feed"]
    latest_df = actions.current_actions(action_feed, where=actions.is_untyped())
    return actions.untyped_actions(latest_df).select(*actions.ACTION_COLUMNS)


def scheduled_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one row per scheduled game, with its season and date."""
    return League.from_folder(spark, feed_dir).schedule


def games_from_box_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one row per game with its home and away teams and scores."""
    return League.from_folder(spark, feed_dir).games


def validate_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check whether each scheduled or played game can be loaded, and report rejection reasons."""
    league = League.from_folder(spark, feed_dir)
    return validation.validate_games(
        league.schedule, league.action_facts, league.segments, league.games
    )


def clean_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one cleaned, typed profile per player."""
    return League.from_folder(spark, feed_dir).players


def active_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return active players with a ``has_profile`` flag and their count of games with actions."""
    league = League.from_folder(spark, feed_dir)
    return players.active_players(
        league.feeds["player_list"], league.players, league.action_facts
    )


def find_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find candidates in the player list for each abbreviated name in the play-by-play."""
    league = League.from_folder(spark, feed_dir)
    return players.find_players(league.actions, league.feeds["player_list"])


def ordered_rotations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's on-court spells, numbered in order of entry."""
    return rotations.ordered_rotations(
        Feeds.from_folder(spark, feed_dir)["rotation_feed"]
    )


def pair_rotation_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pair each incoming player with a teammate who leaves at the same time."""
    return rotations.pair_rotation_changes(
        Feeds.from_folder(spark, feed_dir)["rotation_feed"]
    )


def lineup_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's lineup for every interval between lineup changes."""
    return League.from_folder(spark, feed_dir).segments


def nearest_actions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the action nearest in game time to each lineup change."""
    league = League.from_folder(spark, feed_dir)
    return stints.nearest_actions(league.changes, league.action_facts)


def lineup_stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each five-player segment with its action range, duration, slots and lineup key."""
    return League.from_folder(spark, feed_dir).stints


def stint_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the actions of each stint, labeled as offense or defense."""
    league = League.from_folder(spark, feed_dir)
    return stints.stint_events(league.stints, league.actions)


def lineup_stint_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return points, possessions, per-minute rates and ratings for each stint."""
    return League.from_folder(spark, feed_dir).stint_stats


def player_stints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each stint's duration, points and possessions, exploded to one row per player."""
    scores = League.from_folder(spark, feed_dir).stint_scores
    return stints.explode_lineup_players(scores).select(
        *stints.STINT_KEY, "player_id", *views.ADDITIVE_COLUMNS
    )


def lineup_aggregated_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return totals, averages and ratings for each lineup across all its games."""
    return League.from_folder(spark, feed_dir).lineup_stats


def player_impact_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team performance stats for each player's time on court."""
    return League.from_folder(spark, feed_dir).player_stats


def game_lineup_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup's totals per game, with the game's score and result."""
    return League.from_folder(spark, feed_dir).game_summary


def half_open_stint_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return stint scores with each boundary action attributed to only one lineup."""
    league = League.from_folder(spark, feed_dir)
    return matchups.half_open_stint_scoring(league.stints, league.action_facts)


def lineup_matchups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup-versus-lineup interval with its duration and score."""
    return League.from_folder(spark, feed_dir).matchups.drop("players_a", "players_b")
