"""Monitor game readiness and daily ingestion volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from stintwise.functions.aggregates import sum_columns
from stintwise.functions.bitsets import bit_mask, word_index
from stintwise.functions.clock import seconds_between, utc_date
from stintwise.functions.ids import parse_game_id
from stintwise.jobs.rollup import Rollup
from stintwise.operators.stacking import union_by_name
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import DATE, LONG, TIMESTAMP, build_schema
from stintwise.sources.store import GAMES_OF_ACTIONS, GAMES_OF_TOTALS, Store
from stintwise.sources.table import TableSpec
from stintwise.streaming.runner import (
    FeedRows,
    process_available_batches,
    accumulate_batch,
)

FIRST_SEEN_COLUMNS = {
    "action_feed": "actions_at",
    "rotation_feed": "rotations_at",
    "team_box_feed": "box_at",
}
GAME_READINESS = TableSpec(
    "game_readiness",
    build_schema(
        game_id=LONG,
        **dict.fromkeys(FIRST_SEEN_COLUMNS.values(), TIMESTAMP),
        ready_at=TIMESTAMP,
        wait_seconds=LONG,
    ),
    key=("game_id",),
    games_per_bucket=GAMES_OF_TOTALS,
)
# ``action_bits`` is the bitset word containing ``action_id``. If null, the row covers only that id.
ARRIVED_DELIVERIES = TableSpec(
    "arrived_deliveries",
    build_schema(
        batch_id=LONG,
        game_id=LONG,
        action_id=LONG,
        fetched_at=TIMESTAMP,
        copies=LONG,
        action_bits=LONG,
    ),
    key=("game_id", "action_id"),
    games_per_bucket=GAMES_OF_ACTIONS,
)
GAME_DAILY_VOLUME = TableSpec(
    "game_daily_volume",
    build_schema(
        game_id=LONG, fetch_date=DATE, games=LONG, raw_rows=LONG, deliveries=LONG
    ),
    key=("game_id", "fetch_date"),
    games_per_bucket=GAMES_OF_TOTALS,
)
DAILY_VOLUME = TableSpec(
    "daily_volume",
    build_schema(
        fetch_date=DATE, raw_rows=LONG, deliveries=LONG, repeats=LONG, games=LONG
    ),
    key=("fetch_date",),
    bucket_by="year(fetch_date)",
)


def track_game_readiness(streams: Feeds, store: Store) -> DataFrame:
    """Update and return ``game_readiness``: each game's first-seen timestamp in each feed.

    A null timestamp marks a pending feed. The streams are combined with an aggregation instead of
    stream-stream joins, so the only state is the table's three timestamps per game.
    """
    columns = list(FIRST_SEEN_COLUMNS.values())
    readiness_table = store.table(GAME_READINESS)
    has_all_feeds = forall(array(*columns), isnotnull)

    def select_fetch_times(feeds: FeedRows) -> DataFrame:
        return union_by_name(
            *(
                feeds[feed].select(parse_game_id(), col("fetched_at").alias(column))
                for feed, column in FIRST_SEEN_COLUMNS.items()
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_games = GameSet.pinned(batch_df)
        readiness_df = (
            union_by_name(readiness_table.read(affected_games), batch_df)
            .groupBy("game_id")
            .agg(*(F.min(column).alias(column) for column in columns))
            .withColumn("first_seen_at", least(*columns))
            .withColumn("ready_at", when(has_all_feeds, greatest(*columns)))
            .withColumn("wait_seconds", seconds_between("first_seen_at", "ready_at"))
        )
        readiness_table.replace(affected_games, readiness_df)

    feeds = {feed: streams[feed] for feed in FIRST_SEEN_COLUMNS}
    process_available_batches(
        feeds, select_fetch_times, store, GAME_READINESS.name, process_batch
    )
    return readiness_table.read()


def track_daily_volume(action_stream: DataFrame, store: Store) -> DataFrame:
    """Update and return ``daily_volume``: row, delivery, duplicate and game counts per UTC day.

    Rows are counted by fetch date, regardless of arrival time. Adjacent action ids from the same
    fetch are packed into a bitset before any shuffle.
    """
    staging_table = store.table(ARRIVED_DELIVERIES)
    rollup = Rollup(
        GAME_DAILY_VOLUME,
        DAILY_VOLUME,
        ("raw_rows", "deliveries"),
        _with_duplicate_count,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("game_id", "fetched_at", word_index("action_id")).agg(
            F.min("action_id").alias("action_id"),
            count("*").alias("copies"),
            bit_or(bit_mask("action_id")).alias("action_bits"),
        )
        # A replayed batch reuses its batch id, which distinguishes it from a duplicate delivery.
        batch_counts = counts.withColumn("batch_id", lit(batch_id))
        affected_games, accumulated_df = accumulate_batch(batch_counts, staging_table)
        rollup.refresh(
            store,
            affected_games,
            _aggregate_game_daily_volume(accumulated_df.distinct()),
        )

    def select_deliveries(feeds: FeedRows) -> DataFrame:
        return feeds["action_feed"].select(parse_game_id(), "action_id", "fetched_at")

    process_available_batches(
        {"action_feed": action_stream},
        select_deliveries,
        store,
        DAILY_VOLUME.name,
        process_batch,
    )
    return store.table(DAILY_VOLUME).read()


def _aggregate_game_daily_volume(deliveries: DataFrame) -> DataFrame:
    bits = when(
        col("fetched_at").isNotNull(), coalesce("action_bits", bit_mask("action_id"))
    )
    return (
        deliveries.groupBy("game_id", "fetched_at", word_index("action_id"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            coalesce(bit_count(bit_or(bits)), lit(0)).alias("deliveries"),
        )
        .groupBy("game_id", utc_date("fetched_at").alias("fetch_date"))
        .agg(*sum_columns("raw_rows", "deliveries"))
    )


def _with_duplicate_count(per_day: DataFrame) -> DataFrame:
    return per_day.withColumn("repeats", col("raw_rows") - col("deliveries"))
