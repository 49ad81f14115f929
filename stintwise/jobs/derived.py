"""Derived tables computed from the full feeds and materialised for SQL users."""

from pyspark.sql import DataFrame

from stintwise.jobs.publish import register_table_aliases
from stintwise.operators.parts import GamePartitioner
from stintwise.plans.league import League
from stintwise.plans.possessions import POSSESSION_KEY, build_possessions
from stintwise.plans.stints import STINT_KEY
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.schemas import INT, LONG, TEXT, build_schema
from stintwise.sources.scratch import Workspace
from stintwise.sources.store import GAMES_OF_STINTS, SLOT_FIELDS, Store
from stintwise.sources.table import TableSpec
from stintwise.substitutions.inference import infer_stints

POSSESSIONS = TableSpec(
    "possession_stats",
    build_schema(
        game_id=LONG,
        possession_no=INT,
        period=INT,
        first_action_id=LONG,
        last_action_id=LONG,
        offense_team_id=LONG,
        defense_team_id=LONG,
        offense_lineup=TEXT,
        defense_lineup=TEXT,
        plays=LONG,
        points=LONG,
    ),
    key=POSSESSION_KEY,
    games_per_bucket=GAMES_OF_STINTS,
    dated=True,
)
INFERRED_STINTS = TableSpec(
    "inferred_stints",
    build_schema(
        game_id=LONG,
        team_id=LONG,
        period=INT,
        start_tenths=LONG,
        end_tenths=LONG,
        start_num=LONG,
        end_num=LONG,
        duration_secs=LONG,
        **SLOT_FIELDS,
        lineup_hash=TEXT,
    ),
    key=STINT_KEY,
    games_per_bucket=GAMES_OF_STINTS,
    dated=True,
)


def store_possessions(
    feeds: Feeds, store: Store, games: GameSet | None = None
) -> DataFrame:
    """Overwrite stored possessions for ``games`` (default: all) and return the full table.

    Only games that pass load validation produce possessions, whether or not they are scheduled.
    """
    league = _build_league(feeds, games)
    with Workspace(store.spark) as workspace:
        possessions = build_possessions(
            league.action_facts, league.accepted_stints, workspace.keep
        )
        return _write_table(store, POSSESSIONS, possessions, games)


def store_inferred_stints(
    feeds: Feeds, store: Store, games: GameSet | None = None
) -> DataFrame:
    """Overwrite inferred stints for ``games`` (default: all) and return the full table.

    Stints are inferred from the play-by-play, without using the rotation feed.
    """
    with Workspace(store.spark) as workspace:
        stints = infer_stints(_build_league(feeds, games), workspace.keep)
        return _write_table(store, INFERRED_STINTS, stints, games)


def _build_league(feeds: Feeds, games: GameSet | None) -> League:
    return League(
        feeds if games is None else feeds.for_games(games), parts=GamePartitioner()
    )


def _write_table(
    store: Store, spec: TableSpec, df: DataFrame, games: GameSet | None
) -> DataFrame:
    table = store.table(spec)
    if games is None:
        table.overwrite(df)
    else:
        table.replace(games, df)
    register_table_aliases(store, spec.name)
    return table.read()
