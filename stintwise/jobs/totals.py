"""A materialized lineup view for dashboards, refreshed incrementally by game."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stintwise.functions.ids import lineup_key
from stintwise.jobs.rollup import Rollup
from stintwise.operators.stacking import union_by_name
from stintwise.plans.games import get_distinct_game_ids
from stintwise.plans.league import League
from stintwise.plans.views import ADDITIVE_COLUMNS, LINEUP_KEY, lineup_metric_columns
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from stintwise.sources.scratch import Workspace, checkpointed
from stintwise.sources.store import GAMES_OF_STINTS, SLOT_FIELDS, Store
from stintwise.sources.table import TableSpec

# Additive measures that a refresh applies its deltas to.
_SUMS = dict.fromkeys(("games", "stints", *ADDITIVE_COLUMNS), LONG)

LINEUP_GAME_TOTALS = TableSpec(
    "lineup_game_totals",
    build_schema(game_id=LONG, team_id=LONG, **SLOT_FIELDS, **_SUMS),
    key=("game_id", "team_id", *SLOT_FIELDS),
    games_per_bucket=GAMES_OF_STINTS,
)
LINEUP_TOTALS = TableSpec(
    "lineup_totals",
    build_schema(
        lineup_hash=TEXT,
        team_id=LONG,
        **SLOT_FIELDS,
        games_played=LONG,
        total_stints=LONG,
        total_seconds=LONG,
        total_minutes=DOUBLE,
        total_points_scored=LONG,
        total_points_allowed=LONG,
        total_plus_minus=LONG,
        avg_points_per_stint=DOUBLE,
        avg_points_allowed_per_stint=DOUBLE,
        avg_plus_minus_per_stint=DOUBLE,
        avg_offensive_rating=DOUBLE,
        avg_defensive_rating=DOUBLE,
        avg_net_rating=DOUBLE,
        overall_points_per_minute=DOUBLE,
        overall_points_allowed_per_minute=DOUBLE,
        **_SUMS,
    ),
    key=("team_id", *SLOT_FIELDS),
    bucket_by="team_id",
)
_ROLLUP = Rollup(
    LINEUP_GAME_TOTALS,
    LINEUP_TOTALS,
    additive=("stints", *ADDITIVE_COLUMNS),
    derive=lambda totals_df: totals_df.select(
        "*", lineup_key(), *lineup_metric_columns()
    ),
)


def lineup_totals(store: Store) -> DataFrame:
    """Return the materialized totals with the columns of the lineup view."""
    return store.table(LINEUP_TOTALS).read().drop(*_SUMS)


def build_lineup_totals(feeds: Feeds, store: Store) -> None:
    """Run a full refresh of the lineup totals, replacing any existing values."""
    _ROLLUP.refresh(store, None, League(feeds).game_totals)


def refresh_lineup_totals(feeds: Feeds, store: Store, since: datetime) -> DataFrame:
    """Incrementally refresh the totals from feed data fetched at or after ``since``.

    New data may add, correct, complete or invalidate games; only those are recomputed. Returns
    every lineup present before or after the refresh, with its ``change_kind`` and new values.
    """
    before_df = checkpointed(lineup_totals(store))
    recent_feeds = feeds.fetched_since(since)
    with Workspace(store.spark) as workspace:
        affected_games = GameSet(
            workspace.keep(
                get_distinct_game_ids(
                    union_by_name(
                        recent_feeds["action_feed"], recent_feeds["rotation_feed"]
                    )
                )
            )
        )
        _ROLLUP.refresh(
            store, affected_games, League(feeds.for_games(affected_games)).game_totals
        )
    return _diff_totals(before_df, lineup_totals(store))


def _diff_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    values = struct(*after.drop(*LINEUP_KEY).columns)
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select(*LINEUP_KEY, values.alias("old"))
        .join(after.select(*LINEUP_KEY, values.alias("new")), list(LINEUP_KEY), "full")
        .select(*LINEUP_KEY, change_kind.alias("change_kind"), "new.*")
    )
