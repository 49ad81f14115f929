"""Access to a league's raw feeds by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintwise import rules
from stintwise.session import tune_shuffle_partitions, limit_task_input
from stintwise.sources import filesystem
from stintwise.sources.files import read_files, write_files
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import FEED_SCHEMAS, create_empty_df


def feed_path(directory: str, name: str, file_format: str) -> str:
    """Where a feed lies: a file, or a folder of files, such as ``action_feed.parquet``."""
    return f"{directory}/{name}.{file_format}"


class Feeds:
    """Maps feed names to DataFrames, loading each feed lazily on first access."""

    def __init__(self, open_feed: Callable[[str], DataFrame]):
        self._open_feed = cache(open_feed)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, directory: str, file_format: str = "parquet"
    ) -> Feeds:
        """Read feeds from a directory using their declared schemas, limiting input per task."""
        limit_task_input(spark)

        def open_feed(name: str) -> DataFrame:
            path = feed_path(directory, name, file_format)
            tune_shuffle_partitions(spark, filesystem.get_size_bytes(spark, path))
            return read_files(spark, path, FEED_SCHEMAS[name], file_format)

        return cls(open_feed)

    @classmethod
    def arrived_in(
        cls, spark: SparkSession, directory: str, file_format: str = "parquet"
    ) -> Feeds:
        """Like ``from_folder``, but treat missing feeds as empty DataFrames."""
        feeds = cls.from_folder(spark, directory, file_format)

        def open_feed(name: str) -> DataFrame:
            matching_paths = filesystem.find(
                spark, feed_path(directory, name, file_format)
            )
            return (
                feeds[name]
                if matching_paths
                else create_empty_df(spark, FEED_SCHEMAS[name])
            )

        return cls(open_feed)

    @classmethod
    def of(cls, **feeds: DataFrame) -> Feeds:
        """Create feeds from existing DataFrames, such as catalog tables."""
        return cls(feeds.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_feed(name)

    def write(self, name: str, directory: str, file_format: str) -> None:
        """Append a feed's rows to a directory in the layout that ``from_folder`` expects."""
        write_files(self[name], feed_path(directory, name, file_format), file_format)

    def fetched_before(self, timestamp: datetime) -> Feeds:
        """Filter the feeds to rows fetched strictly before the timestamp."""
        return self._narrow(
            "fetched_at", lambda df: df.where(col("fetched_at") < timestamp)
        )

    def fetched_since(self, timestamp: datetime) -> Feeds:
        """Filter the feeds to rows fetched at or after the timestamp."""
        return self._narrow(
            "fetched_at", lambda df: df.where(col("fetched_at") >= timestamp)
        )

    def for_game(self, game_id: int) -> Feeds:
        """Filter the feeds to a single game."""
        matches_game = col("game_id") == str(game_id).zfill(rules.GAME_ID_DIGITS)
        return self._narrow("game_id", lambda df: df.where(matches_game))

    def for_games(self, games: GameSet) -> Feeds:
        """Filter the feeds to exactly the given games."""
        return self._narrow("game_id", games.restrict)

    def around_games(self, games: GameSet) -> Feeds:
        """Filter the feeds to the given games without shuffling them, allowing false positives."""
        return self._narrow("game_id", games.sieve)

    def _narrow(
        self, column: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Feeds:
        """Apply ``filter_fn`` to feeds that have the column, leaving the others unchanged."""
        return Feeds(
            lambda name: (
                filter_fn(self[name]) if column in self[name].columns else self[name]
            )
        )
