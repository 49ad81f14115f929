"""Incrementally update the five stored tables and their four views from streaming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stintwise.concurrency import run_together
from stintwise.jobs.ingest import Batch
from stintwise.jobs.publish import define_views
from stintwise.plans.league import League
from stintwise.sources.feeds import Feeds
from stintwise.sources.schemas import FEED_SCHEMAS, TEXT, build_schema
from stintwise.sources.scratch import Workspace
from stintwise.sources.store import GAMES_OF_ACTIONS, GAMES_OF_TOTALS, LOAD_LOG, Store
from stintwise.sources.table import TableSpec
from stintwise.streaming.runner import (
    process_available_batches,
    tagged,
    accumulate_batch,
)

GAME_FEEDS = ("action_feed", "rotation_feed", "team_box_feed")
ARRIVED_ROWS = TableSpec(
    "arrived_rows",
    build_schema(
        feed=TEXT,
        **{
            field.name: field.dataType
            for name in GAME_FEEDS
            for field in FEED_SCHEMAS[name]
        },
    ),
    key=("feed", "game_id"),
    games_per_bucket=GAMES_OF_ACTIONS,
)
GAME_STATUS = TableSpec(
    "game_status", LOAD_LOG.schema, key=("game_id",), games_per_bucket=GAMES_OF_TOTALS
)


def ingest_arrivals(
    streams: Feeds, store: Store, reference_feeds: Feeds | None = None
) -> DataFrame:
    """Ingest all available data and return the load status of every game that has actions.

    Raw rows are staged in ``arrived_rows``, and every game in a micro-batch is revalidated against
    all its accumulated rows. A game is therefore deferred until its feeds are complete, replaced
    when they are corrected, and deleted if later rows invalidate it. Replaying a batch is safe: it
    only appends duplicate raw rows, which do not affect the result.

    If ``reference_feeds`` (the team, profile and schedule batch feeds) is given, the teams, acting
    players, lineup members, season and date of accepted games are also stored. The views are
    defined before the first batch and expose a batch's games once their actions are written.
    """
    staging_table = store.table(ARRIVED_ROWS)
    status_table = store.table(GAME_STATUS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_games, accumulated_df = accumulate_batch(batch_df, staging_table)
        league = League(
            _split_by_feed(accumulated_df, reference_feeds),
            parts=store.play_by_play.parts,
        )
        with Workspace(store.spark) as workspace:
            batch = Batch(league, affected_games.ids.limit(0), workspace)
            if reference_feeds is not None:
                run_together(
                    store.spark,
                    lambda: store.teams.insert_absent(league.teams),
                    lambda: store.players.insert_absent(batch.players_and_members),
                    lambda: store.game_schedule.replace(affected_games, batch.schedule),
                )
            run_together(
                store.spark,
                lambda: store.games.replace(affected_games, batch.games),
                lambda: store.lineup_stints.replace(affected_games, batch.stints),
            )
            store.play_by_play.replace(affected_games, batch.actions)
            status_table.replace(affected_games, batch.outcomes)

    define_views(store)
    feeds = {name: streams[name] for name in GAME_FEEDS}
    process_available_batches(
        feeds, tagged, store, GAME_STATUS.name, process_batch, size_store=False
    )
    return status_table.read()


def _split_by_feed(tagged_df: DataFrame, reference_feeds: Feeds | None) -> Feeds:
    def open_feed(name: str) -> DataFrame:
        if name not in GAME_FEEDS:
            return reference_feeds[name]
        return tagged_df.where(col("feed") == name).select(FEED_SCHEMAS[name].names)

    return Feeds(open_feed)
