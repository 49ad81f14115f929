"""Job entry points that read a feed directory. Each returns a report of what it wrote.

If no output path is given, a job writes to a new path under the cluster's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from stintwise.jobs import derived, imports, publish
from stintwise.plans.league import League
from stintwise.sources.feeds import Feeds
from stintwise.sources.scratch import new_scratch_path
from stintwise.sources.store import Store


def publish_views(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the base tables, recreate the four analysis views over them, and return row counts."""
    store = Store(spark, store_dir)
    publish.store_unvalidated(Feeds.from_folder(spark, feed_dir), store)
    return publish.publish_views(store)


def possession_stats(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the possessions of every valid game, with points and the ten players on court."""
    return derived.store_possessions(
        Feeds.from_folder(spark, feed_dir), Store(spark, store_dir)
    )


def stints_from_actions(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write stints inferred only from play-by-play, box scores and rosters."""
    feeds = Feeds.from_folder(spark, feed_dir)
    return derived.store_inferred_stints(feeds, Store(spark, store_dir))


def import_stint_csv(
    spark: SparkSession, feed_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import stint CSV files and report the import status of each line."""
    lines_df = Feeds.from_folder(spark, feed_dir)["stint_csv_lines"]
    return imports.import_stint_lines(lines_df, Store(spark, store_dir))


def export_lineup_names(
    spark: SparkSession, feed_dir: str, *, file_path: str | None = None
) -> DataFrame:
    """Export the 15 most used lineups with player names, and return the exported rows."""
    file_path = file_path or f"{new_scratch_path(spark, 'export')}/lineup_names.csv"
    return publish.export_lineup_names(League.from_folder(spark, feed_dir), file_path)
