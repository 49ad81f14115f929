"""Streaming jobs that maintain the latest version of each action and the derived live scores."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ids import is_team
from stintwise.operators.latest import latest_rows
from stintwise.operators.stacking import union_by_name
from stintwise.plans.actions import ACTION_COLUMNS, ACTION_KEY, normalize_action_feed
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import BOOLEAN, LONG, TIMESTAMP, build_schema
from stintwise.sources.store import (
    GAMES_OF_ACTIONS,
    GAMES_OF_TOTALS,
    PLAY_BY_PLAY,
    Store,
)
from stintwise.sources.table import Table, TableSpec
from stintwise.streaming.runner import FeedRows, process_available_batches

LATEST_ACTIONS = TableSpec(
    "newest_actions",
    StructType([PLAY_BY_PLAY.schema[name] for name in ACTION_COLUMNS]).add(
        "fetched_at", TIMESTAMP
    ),
    key=ACTION_KEY,
    games_per_bucket=GAMES_OF_ACTIONS,
)
ACTION_POINTS = TableSpec(
    "action_points",
    build_schema(
        game_id=LONG,
        action_id=LONG,
        team_id=LONG,
        is_field_goal=BOOLEAN,
        points=LONG,
        fetched_at=TIMESTAMP,
    ),
    key=ACTION_KEY,
    games_per_bucket=GAMES_OF_ACTIONS,
)
GAME_SCORES = TableSpec(
    "game_scores",
    build_schema(
        game_id=LONG,
        team_id=LONG,
        actions=LONG,
        shot_attempts=LONG,
        points=LONG,
        last_action_id=LONG,
    ),
    key=("game_id", "team_id"),
    games_per_bucket=GAMES_OF_TOTALS,
)


def merge_actions(action_stream: DataFrame, store: Store) -> DataFrame:
    """Upsert incoming actions into ``newest_actions`` and return that table."""
    actions_table = store.table(LATEST_ACTIONS)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_latest_actions(actions_table, GameSet.pinned(batch_df), batch_df)

    transform = partial(_select_deliveries, LATEST_ACTIONS)
    process_available_batches(
        {"action_feed": action_stream},
        transform,
        store,
        LATEST_ACTIONS.name,
        upsert_batch,
    )
    return actions_table.read()


def track_game_scores(action_stream: DataFrame, store: Store) -> DataFrame:
    """Maintain each team's points and shots per game in ``game_scores`` and return that table.

    Affected games are re-aggregated from their latest actions, so a correction replaces the
    previous version's contribution.
    """
    points_table = store.table(ACTION_POINTS)
    scores_table = store.table(GAME_SCORES)

    def update_scores(batch_df: DataFrame, _: int) -> None:
        games = GameSet.pinned(batch_df)
        scores_table.replace(
            games,
            aggregate_team_scores(
                _upsert_latest_actions(points_table, games, batch_df)
            ),
        )

    transform = partial(_select_deliveries, ACTION_POINTS)
    process_available_batches(
        {"action_feed": action_stream},
        transform,
        store,
        GAME_SCORES.name,
        update_scores,
    )
    return scores_table.read()


def aggregate_team_scores(actions: DataFrame) -> DataFrame:
    """Aggregate action counts, shot attempts and points by game and team."""
    return (
        actions.where(is_team(col("team_id")))
        .groupBy("game_id", "team_id")
        .agg(
            count("*").alias("actions"),
            count_if("is_field_goal").alias("shot_attempts"),
            *sum_columns("points"),
            F.max("action_id").alias("last_action_id"),
        )
    )


def _select_deliveries(spec: TableSpec, feeds: FeedRows) -> DataFrame:
    return normalize_action_feed(feeds["action_feed"]).select(spec.schema.names)


def _upsert_latest_actions(
    table: Table, games: GameSet, deliveries: DataFrame
) -> DataFrame:
    """Upsert the most recently fetched version of each action and return the games' actions."""
    versions_df = table.parts.deal(union_by_name(table.read(games), deliveries))
    return table.replace(
        games, latest_rows(versions_df, (table.parts.column, *ACTION_KEY))
    )
