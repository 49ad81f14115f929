"""Entry points for running the substitution tracking queries on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.plans.actions import ACTION_KEY
from stintwise.plans.league import League
from stintwise.plans.views import lineup_stint_stats
from stintwise.sources.feeds import Feeds
from stintwise.substitutions import inference, names, replay, starters


def parse_substitutions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse the entering and leaving players' names from each substitution's text."""
    league = League.from_folder(spark, feed_dir)
    return names.parse_substitutions(league.actions).drop("tenths_into_game")


def resolve_substitutes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Resolve each entering player's id from the game's actions, falling back to the roster."""
    return _load_resolved_substitutions(League.from_folder(spark, feed_dir)).select(
        *ACTION_KEY, "team_id", "next_name", "next_id", "resolved_by"
    )


def substitution_name_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Classify each name in a team's substitutions as subbed in, subbed out, or both."""
    league = League.from_folder(spark, feed_dir)
    return names.substitution_name_sets(names.parse_substitutions(league.actions))


def starting_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's starters in the box score with those in the rotation feed."""
    feeds = Feeds.from_folder(spark, feed_dir)
    return starters.compare_starting_lineups(
        feeds["player_box_feed"], feeds["rotation_feed"]
    )


def period_starters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer each period's starters from the actions before the first substitution."""
    return starters.infer_period_starters(
        League.from_folder(spark, feed_dir).action_facts
    )


def replay_substitutions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the lineup after each substitution, replayed from the box score starters."""
    return _replay_league_substitutions(League.from_folder(spark, feed_dir)).drop(
        "period", "tenths_into_game"
    )


def replay_accuracy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the match rate of replayed lineups against the rotation feed per team and period."""
    league = League.from_folder(spark, feed_dir)
    return replay.replay_accuracy(_replay_league_substitutions(league), league.segments)


def completed_stint_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return stint stats for all games, inferring lineups where the rotation feed yields none."""
    league = League.from_folder(spark, feed_dir)
    return lineup_stint_stats(
        inference.fill_missing_stints(league), league.action_facts
    )


def _load_resolved_substitutions(league: League) -> DataFrame:
    substitutions = names.parse_substitutions(league.actions)
    return names.resolve_substitutes(
        substitutions, league.actions, league.schedule, league.feeds["roster_feed"]
    )


def _replay_league_substitutions(league: League) -> DataFrame:
    box_score_starters = starters.get_box_score_starters(
        league.feeds["player_box_feed"]
    )
    return replay.replay_substitutions(
        _load_resolved_substitutions(league), box_score_starters
    )
