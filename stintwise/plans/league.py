"""Entry point that wires together a league's core DataFrames."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.filters import where_equal
from stintwise.operators.parts import GamePartitioner
from stintwise.plans import (
    actions,
    games,
    matchups,
    players,
    rotations,
    stints,
    validation,
    views,
)
from stintwise.sources.feeds import Feeds
from stintwise.sources.game_set import GameSet
from stintwise.sources.store import Store


class League:
    """The DataFrames derived from a set of feeds.

    Every property is a lazy plan. No data is read or cached until a caller triggers a Spark action,
    so each query is optimized end to end.
    """

    def __init__(
        self,
        feeds: Feeds,
        *,
        season: str | None = None,
        game_id: int | None = None,
        parts: GamePartitioner | None = None,
    ):
        """Filter the raw feeds by ``season`` or ``game_id``, if given, so scans skip other games.

        ``parts`` partitions the actions for downstream jobs that process them per game.
        """
        if game_id is not None:
            feeds = feeds.for_game(game_id)
        if season is not None:
            schedule = games.scheduled_games(feeds["schedule_feed"])
            feeds = feeds.for_games(GameSet(where_equal(schedule, season=season)))
        self.feeds, self.parts = feeds, parts

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        feed_dir: str,
        file_format: str = "parquet",
        *,
        season: str | None = None,
        game_id: int | None = None,
    ) -> Self:
        """Create a league from a feed directory, optionally filtered to one season or game."""
        return cls(
            Feeds.from_folder(spark, feed_dir, file_format),
            season=season,
            game_id=game_id,
        )

    @staticmethod
    def from_store(
        store: Store, feeds: Feeds | None = None, season: str | None = None
    ) -> "League":
        """Create a league from a store, optionally for one season, without rebuilding stints.

        The store has no rosters or rotations, and its schedule only covers stored games. Pass
        ``feeds`` for plans that need more.
        """
        return _StoredLeague(store, feeds).in_season(season)

    def in_season(self, season: str | None) -> "League":
        """Return this league filtered to ``season``, or unfiltered if it is ``None``."""
        return (
            self
            if season is None
            else League(self.feeds, season=season, parts=self.parts)
        )

    @cached_property
    def teams(self) -> DataFrame:
        """One row per listed team."""
        return games.teams(self.feeds["team_list"])

    @cached_property
    def players(self) -> DataFrame:
        """One row per player with a profile."""
        return players.clean_profiles(self.feeds["profile_feed"])

    @cached_property
    def schedule(self) -> DataFrame:
        """One row per scheduled game, with its season and date."""
        return games.scheduled_games(self.feeds["schedule_feed"])

    @cached_property
    def games(self) -> DataFrame:
        """One row per game with a box score for both sides."""
        return games.games_from_box_scores(self.feeds["team_box_feed"])

    @cached_property
    def actions(self) -> DataFrame:
        """The latest version of each action."""
        return actions.current_actions(self.feeds["action_feed"], self.parts)

    @cached_property
    def action_facts(self) -> DataFrame:
        """The numeric and boolean facts of ``actions``, which are cheaper to compute separately."""
        return actions.action_facts(self.feeds["action_feed"], self.parts)

    @cached_property
    def changes(self) -> DataFrame:
        """One row per game time at which a team's lineup changes."""
        return rotations.lineup_changes(self.feeds["rotation_feed"])

    @cached_property
    def segments(self) -> DataFrame:
        """One row per interval between a team's consecutive lineup changes."""
        return rotations.lineup_segments(self.changes)

    @cached_property
    def stints(self) -> DataFrame:
        """One row per segment of a valid game, with its action range."""
        return stints.lineup_stints(self.changes, self.action_facts)

    @cached_property
    def accepted_stints(self) -> DataFrame:
        """The ``stints`` of games that pass load validation, whether scheduled or not."""
        games_df = self.games
        validation_df = validation.validate_games(
            games_df, self.action_facts, self.segments, games_df
        )
        return self.stints.join(validation_df.where("accepted"), "game_id", "left_semi")

    @cached_property
    def stint_stats(self) -> DataFrame:
        """The ``lineup_stint_stats`` view."""
        return views.lineup_stint_stats(*self._stints_and_shots)

    @cached_property
    def stint_scores(self) -> DataFrame:
        """``stint_stats`` without the event counts, which higher-level aggregates do not need."""
        return views.stint_scores(*self._stints_and_shots)

    @cached_property
    def game_totals(self) -> DataFrame:
        """One row of totals per game and lineup."""
        return views.lineup_game_totals(self.stint_scores)

    @cached_property
    def lineup_stats(self) -> DataFrame:
        """The view ``lineup_aggregated_stats``."""
        return views.lineup_aggregated_stats(self.game_totals)

    @cached_property
    def player_stats(self) -> DataFrame:
        """The ``player_impact_stats`` view."""
        return views.player_impact_stats(self.stint_scores, self.players)

    @cached_property
    def game_summary(self) -> DataFrame:
        """The ``game_lineup_summary`` view."""
        return views.game_lineup_summary(self.game_totals, self.games)

    @cached_property
    def matchups(self) -> DataFrame:
        """One row per interval in which two lineups faced each other."""
        return matchups.lineup_matchups(*self._stints_and_shots)

    @cached_property
    def _stints_and_shots(self) -> tuple[DataFrame, DataFrame]:
        """The stints and their scoring facts, computed from a single scan of the action feed."""
        facts = actions.select_scoring_facts(self.action_facts)
        return stints.lineup_stints(self.changes, facts), facts


class _StoredLeague(League):
    """A league backed by a store, optionally filtered to ``game_set``."""

    def __init__(
        self, store: Store, feeds: Feeds | None, game_set: GameSet | None = None
    ):
        base_feeds = feeds or Feeds.of()
        super().__init__(
            base_feeds if game_set is None else base_feeds.for_games(game_set)
        )
        self._store, self._given_feeds = store, feeds
        if feeds is None:
            self.schedule = store.game_schedule.read(game_set)
        self.teams = store.teams.read()
        self.players = store.players.read()
        self.games = store.games.read(game_set)
        self.actions = actions.with_derived_columns(store.play_by_play.read(game_set))
        self.action_facts = self.actions
        # An interrupted load may have written a game's stints but not its actions.
        self.stints = (
            store.lineup_stints.read(game_set)
            .join(store.loaded_games(), "game_id", "left_semi")
            .select(*stints.STINT_COLUMNS)
        )
        self._stints_and_shots = self.stints, self.actions

    def in_season(self, season: str | None) -> League:
        if season is None:
            return self
        game_set = GameSet(where_equal(self.schedule, season=season))
        return _StoredLeague(self._store, self._given_feeds, game_set)

    @cached_property
    def stint_scores(self) -> DataFrame:
        """The full ``stint_stats``.

        The fast path is unsafe here because stored stints may be newer than the stored actions.
        """
        return self.stint_stats
