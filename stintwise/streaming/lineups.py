"""Incrementally aggregate playing time per lineup from the rotation stream."""

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stintwise.jobs.rollup import Rollup
from stintwise.plans.rotations import (
    filter_full_lineup_segments,
    lineup_changes,
    lineup_segments,
)
from stintwise.plans.views import LINEUP_KEY
from stintwise.sources.schemas import FEED_SCHEMAS, LONG, TEXT, build_schema
from stintwise.sources.store import GAMES_OF_STINTS, Store
from stintwise.sources.table import TableSpec
from stintwise.streaming.runner import process_available_batches, accumulate_batch

_METRIC_FIELDS = dict.fromkeys(("games", "segments", "total_tenths"), LONG)

ARRIVED_ROTATIONS = TableSpec(
    "arrived_spells",
    FEED_SCHEMAS["rotation_feed"],
    ("game_id",),
    games_per_bucket=GAMES_OF_STINTS,
)
GAME_LINEUP_MINUTES = TableSpec(
    "game_lineup_minutes",
    build_schema(game_id=LONG, lineup_hash=TEXT, team_id=LONG, **_METRIC_FIELDS),
    key=("game_id", *LINEUP_KEY),
    games_per_bucket=GAMES_OF_STINTS,
)
LINEUP_MINUTES = TableSpec(
    "lineup_minutes",
    build_schema(lineup_hash=TEXT, team_id=LONG, **_METRIC_FIELDS),
    key=LINEUP_KEY,
    bucket_by="team_id",
)


def track_lineup_minutes(rotation_stream: DataFrame, store: Store) -> DataFrame:
    """Update and return ``lineup_minutes``: games, segments and playing time per lineup.

    A game's segments are recomputed whenever it receives new rotation records, which removes any
    spurious lineups derived from incomplete data.
    """
    staging_table = store.table(ARRIVED_ROTATIONS)
    rollup = Rollup(
        GAME_LINEUP_MINUTES, LINEUP_MINUTES, additive=("segments", "total_tenths")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_games, accumulated_df = accumulate_batch(batch_df, staging_table)
        rollup.refresh(
            store, affected_games, _aggregate_game_lineup_minutes(accumulated_df)
        )

    streams = {"rotation_feed": rotation_stream}
    process_available_batches(
        streams, itemgetter("rotation_feed"), store, LINEUP_MINUTES.name, process_batch
    )
    return store.table(LINEUP_MINUTES).read()


def _aggregate_game_lineup_minutes(rotation_feed: DataFrame) -> DataFrame:
    return (
        filter_full_lineup_segments(lineup_segments(lineup_changes(rotation_feed)))
        .groupBy("game_id", *LINEUP_KEY)
        .agg(count("*").alias("segments"), F.sum("length_tenths").alias("total_tenths"))
    )
