"""Storage for a league's five base tables, game schedule and load metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stintwise.functions.ids import SLOT_COLUMNS
from stintwise.sources.game_set import GameSet
from stintwise.sources.namespace import Namespace
from stintwise.sources.schemas import INT, LONG, TEXT, build_schema
from stintwise.sources.scratch import new_scratch_path
from stintwise.sources.table import CALENDAR, GameListingTable, Table, TableSpec

SLOT_FIELDS = dict.fromkeys(SLOT_COLUMNS, LONG)

# Games per bucket, based on each table's rows per game, targeting about 8,000 rows per bucket.
GAMES_OF_ACTIONS = 16
GAMES_OF_STINTS = 128
GAMES_OF_TOTALS = 4096

TEAMS = TableSpec(
    "teams",
    build_schema(team_id=LONG, team_name=TEXT, abbreviation=TEXT),
    key=("team_id",),
)
PLAYERS = TableSpec(
    "players",
    build_schema(
        player_id=LONG, player_name=TEXT, position=TEXT, height=TEXT, weight=INT
    ),
    key=("player_id",),
)
GAMES = TableSpec(
    "games",
    build_schema(
        game_id=LONG,
        home_team_id=LONG,
        away_team_id=LONG,
        home_score=INT,
        away_score=INT,
    ),
    key=("game_id",),
    games_per_bucket=GAMES_OF_TOTALS,
    dated=True,
)
LINEUP_STINTS = TableSpec(
    "lineup_stints",
    build_schema(
        stint_id=LONG,
        game_id=LONG,
        team_id=LONG,
        start_tenths=LONG,
        end_tenths=LONG,
        start_num=LONG,
        end_num=LONG,
        duration_secs=LONG,
        **SLOT_FIELDS,
        lineup_hash=TEXT,
    ),
    key=("game_id", "team_id", "start_tenths"),
    serial="stint_id",
    replaced_by=("game_id",),
    games_per_bucket=GAMES_OF_STINTS,
    dated=True,
)
PLAY_BY_PLAY = TableSpec(
    "play_by_play",
    build_schema(
        event_id=LONG,
        game_id=LONG,
        action_id=LONG,
        period=INT,
        clock=TEXT,
        seconds_left_in_game=LONG,
        seconds_into_game=LONG,
        player_id=LONG,
        player_name=TEXT,
        team_id=LONG,
        description=TEXT,
        action_type=TEXT,
        action_subtype=TEXT,
        shot_value=INT,
        shot_result=TEXT,
    ),
    key=("game_id", "action_id"),
    serial="event_id",
    replaced_by=("game_id",),
    games_per_bucket=GAMES_OF_ACTIONS,
    dated=True,
)
GAME_SCHEDULE = TableSpec(
    "game_schedule",
    StructType([*build_schema(game_id=LONG), *CALENDAR]),
    key=("game_id",),
    games_per_bucket=GAMES_OF_TOTALS,
)
UNFINISHED = TableSpec(
    "unfinished", build_schema(game_id=LONG, table_name=TEXT), key=("game_id",)
)
LOAD_LOG = TableSpec(
    "load_log", build_schema(game_id=LONG, status=TEXT, reason=TEXT), key=("game_id",)
)


class Store:
    """A folder of tables on shared storage, registered as one Spark catalog ``database``.

    ``folder`` defaults to a new scratch path, and ``database`` to a name derived from the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "store")
        self.namespace = Namespace(spark, self.folder, database)
        self.game_schedule = Table(self.namespace, GAME_SCHEDULE)
        self.play_by_play = GameListingTable(
            self.namespace, PLAY_BY_PLAY, self.game_schedule
        )
        self._tables = {
            table.spec: table for table in (self.game_schedule, self.play_by_play)
        }
        self.teams = self.table(TEAMS)
        self.players = self.table(PLAYERS)
        self.games = self.table(GAMES)
        self.lineup_stints = self.table(LINEUP_STINTS)
        self.unfinished = self.table(UNFINISHED)
        self.load_log = self.table(LOAD_LOG)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec. Jobs can add their own tables alongside the base tables."""
        return self._tables.setdefault(
            spec, Table(self.namespace, spec, self.game_schedule)
        )

    def size_for(self, games: GameSet) -> None:
        """Size a new store's buckets for its initial load. Subsequent calls read no data."""
        self.namespace.fit_layout(games.ids)

    def relation(self, name: str) -> DataFrame:
        """Return a table or view from the catalog, including calendar and partition columns."""
        return self.spark.table(self.namespace.qualified(name))

    @property
    def base_tables(self) -> tuple[Table, ...]:
        """The five base tables in write order: referenced tables first, actions last."""
        return (
            self.teams,
            self.players,
            self.games,
            self.lineup_stints,
            self.play_by_play,
        )

    def loaded_games(self) -> DataFrame:
        """Return the ids of loaded games. A game is considered loaded once it has stored actions."""
        return self.play_by_play.games()

    def has_game(self, game_id: int) -> bool:
        """Return whether the game is loaded."""
        return not self.loaded_games().where(col("game_id") == game_id).isEmpty()

    def compact(self, min_writes: int = 2) -> None:
        """Compact buckets that span at least ``min_writes`` writes in every table in use."""
        for table in self._tables.values():
            table.compact(min_writes)

    def reset(self) -> None:
        """Truncate the base, schedule and ``unfinished`` tables.

        Actions are truncated first so that a partially deleted game never appears loaded.
        """
        for table in (*reversed(self.base_tables), self.game_schedule, self.unfinished):
            table.clear()
