"""Entry points for running the streaming jobs on a feed directory.

Each job processes the available files, stops, and returns its output table. Calling it again
with the same ``store_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from stintwise.jobs.publish import register_table_aliases
from stintwise.reports.labels import with_team_names
from stintwise.sources.feeds import Feeds
from stintwise.sources.store import Store
from stintwise.streaming import actions, ingest, lineups, monitoring
from stintwise.streaming.runner import read_feed_streams


def stream_action_upserts(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each action into a table."""
    action_stream = read_feed_streams(spark, feed_dir)["action_feed"]
    return actions.merge_actions(action_stream, Store(spark, store_dir))


def stream_game_scores(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update each team's points and shots per game, retracting values superseded by corrections."""
    action_stream = read_feed_streams(spark, feed_dir)["action_feed"]
    return actions.track_game_scores(action_stream, Store(spark, store_dir))


def stream_lineup_minutes(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update each lineup's playing time from the rotation stream."""
    rotation_stream = read_feed_streams(spark, feed_dir)["rotation_feed"]
    return lineups.track_lineup_minutes(rotation_stream, Store(spark, store_dir))


def stream_game_readiness(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Report when each game became ready to load and which feeds are still pending."""
    return monitoring.track_game_readiness(
        read_feed_streams(spark, feed_dir), Store(spark, store_dir)
    )


def stream_daily_volume(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count delivered actions, games and duplicates per fetch date."""
    action_stream = read_feed_streams(spark, feed_dir)["action_feed"]
    return monitoring.track_daily_volume(action_stream, Store(spark, store_dir))
