"""Dashboard filters (slicers) shared by all lineup lists."""

from typing import TypedDict

from pyspark.sql import DataFrame

from stintwise.operators.filters import where_at_least, where_equal
from stintwise.plans.league import League
from stintwise.reports.leaderboards import (
    LEADERBOARD_MIN_GAMES,
    build_sliced_leaderboards,
)


class Slicers(TypedDict, total=False):
    """Lineup filters. Only ``season`` applies before aggregation. ``None`` disables a filter."""

    season: str | None
    team_id: int | None
    min_minutes: float | None
    min_games: int | None


def sliced_lineups(
    league: League,
    *,
    season: str | None = None,
    team_id: int | None = None,
    min_minutes: float | None = None,
    min_games: int | None = None,
) -> DataFrame:
    """Apply the ``Slicers`` filters to the lineup view of a league backed by feeds or a store."""
    lineups = where_equal(league.in_season(season).lineup_stats, team_id=team_id)
    return where_at_least(lineups, total_minutes=min_minutes, games_played=min_games)


def filtered_leaderboards(
    league: League,
    *,
    season: str | None = None,
    team_id: int | None = None,
    min_minutes: float | None = None,
    min_games: int | None = LEADERBOARD_MIN_GAMES,
) -> DataFrame:
    """Return lineup leaderboards for every slice, optionally filtered by season or team."""
    filtered_league = league.in_season(season)
    totals = where_equal(filtered_league.game_totals, team_id=team_id)
    leaderboards = build_sliced_leaderboards(
        totals, filtered_league.schedule, min_games=min_games, min_minutes=min_minutes
    )
    return where_equal(leaderboards, filter_season=season, filter_team_id=team_id)
