"""Lineup and player rankings. Nulls sort last, and key columns break ties deterministically."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc_nulls_last,
    expr,
    grouping,
    inline,
    lit,
    row_number,
    struct,
)

from stintwise.defaults import QUALIFYING_MINUTES
from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ids import SLOT_COLUMNS, lineup_key
from stintwise.operators.filters import where_at_least, where_equal
from stintwise.operators.ranking import get_top_n, with_global_rank
from stintwise.plans.views import ADDITIVE_COLUMNS, LINEUP_KEY, lineup_metric_columns
from stintwise.reports.labels import NAME_COLUMNS, with_player_names, with_team_names

PLAYER_KEY = ("player_id", "team_id")
BEST_LINEUP_MINUTES = 20
USED_LINEUP_MINUTES = 5
LEADERBOARD_MIN_GAMES = 2


class LeaderboardSpec(NamedTuple):
    """A leaderboard of the top ``length`` lineups by ``measure`` that match a SQL ``condition``."""

    measure: str
    length: int
    condition: str = "true"


LEADERBOARDS = {
    "best_lineups": LeaderboardSpec(
        "avg_net_rating", 10, f"total_minutes >= {BEST_LINEUP_MINUTES}"
    ),
    "most_used_lineups": LeaderboardSpec(
        "total_minutes", 10, f"total_minutes > {USED_LINEUP_MINUTES}"
    ),
    "top_plus_minus": LeaderboardSpec("total_plus_minus", 15),
}


def _descending_order(measure: str, tiebreakers: tuple[str, ...]) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc, tiebreakers)]


def best_lineups(
    lineup_stats: DataFrame, min_minutes: float = BEST_LINEUP_MINUTES, limit: int = 10
) -> DataFrame:
    """Return the top lineups by net rating among those with at least ``min_minutes``."""
    qualified = where_at_least(lineup_stats, total_minutes=min_minutes)
    return get_top_n(
        qualified, _descending_order("avg_net_rating", LINEUP_KEY), limit
    ).select(
        "rank_no", *LINEUP_KEY, "total_minutes", "total_plus_minus", "avg_net_rating"
    )


def best_lineups_by_team(
    lineup_stats: DataFrame,
    players: DataFrame,
    min_minutes: float = QUALIFYING_MINUTES,
    limit: int = 10,
) -> DataFrame:
    """Return each team's top lineups by net rating, with player names and league-wide rank."""
    order = _descending_order("avg_net_rating", LINEUP_KEY)
    qualified = where_at_least(lineup_stats, total_minutes=min_minutes)
    # Spark also applies this limit before the shuffle, avoiding skew from teams with many lineups.
    top_lineups = (
        with_global_rank(qualified, order, "overall_rank")
        .withColumn(
            "rank_no", row_number().over(Window.partitionBy("team_id").orderBy(*order))
        )
        .where(col("rank_no") <= limit)
    )
    return with_player_names(top_lineups, players).select(
        "team_id",
        "rank_no",
        "overall_rank",
        "lineup_hash",
        *NAME_COLUMNS,
        "total_minutes",
        "games_played",
        "avg_net_rating",
        "total_plus_minus",
    )


def most_used_lineups(
    lineup_stats: DataFrame,
    minutes_threshold: float = USED_LINEUP_MINUTES,
    limit: int = 10,
) -> DataFrame:
    """Return the top lineups by minutes played, with ratings. The threshold is exclusive."""
    qualified = lineup_stats.where(col("total_minutes") > minutes_threshold)
    return get_top_n(
        qualified, _descending_order("total_minutes", LINEUP_KEY), limit
    ).select(
        "rank_no",
        *LINEUP_KEY,
        "total_minutes",
        "total_plus_minus",
        "avg_offensive_rating",
        "avg_defensive_rating",
        "avg_net_rating",
    )


def most_used_lineup_names(
    lineup_stats: DataFrame, players: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top lineups by minutes played, with player names."""
    top_lineups = get_top_n(
        lineup_stats, _descending_order("total_minutes", LINEUP_KEY), limit
    )
    return with_player_names(top_lineups, players).select(
        "rank_no", *LINEUP_KEY, "total_minutes", *NAME_COLUMNS
    )


def top_plus_minus(
    lineup_stats: DataFrame, teams: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top lineups by total plus-minus, with team names."""
    top_lineups = get_top_n(
        lineup_stats, _descending_order("total_plus_minus", LINEUP_KEY), limit
    )
    return with_team_names(top_lineups, teams).select(
        "rank_no", *LINEUP_KEY, "team_name", "total_minutes", "total_plus_minus"
    )


def build_sliced_leaderboards(
    game_totals: DataFrame,
    schedule: DataFrame,
    *,
    min_games: int | None = LEADERBOARD_MIN_GAMES,
    min_minutes: float | None = None,
) -> DataFrame:
    """Build all ``LEADERBOARDS`` for every combination of season and team filter.

    A null ``filter_season`` means all games, and a null ``filter_team_id`` means all teams. Games
    missing from the schedule count only toward the all-games totals. Season and team filters apply
    before aggregation, minimum thresholds after it, and the top-N limit last. If set,
    ``min_minutes`` overrides each leaderboard's own condition.
    """
    lineup_columns = ["team_id", *SLOT_COLUMNS]
    # A lineup belongs to one team, so only season needs a separate grouping set.
    totals = (
        game_totals.join(schedule.select("game_id", "season"), "game_id", "left")
        .groupingSets(
            [[*lineup_columns, "season"], lineup_columns], *lineup_columns, "season"
        )
        .agg(
            grouping("season").alias("all_games"),
            count("*").alias("games"),
            *sum_columns("stints", *ADDITIVE_COLUMNS),
        )
        .where("all_games = 1 OR season IS NOT NULL")
        .select(
            col("season").alias("filter_season"),
            lineup_key(),
            "team_id",
            *lineup_metric_columns(),
        )
    )
    entries = [
        struct(
            lit(name).alias("board"),
            team_filter.cast("long").alias("filter_team_id"),
            col(spec.measure).cast("double").alias("measure"),
            lit(spec.length).alias("length"),
            (expr(spec.condition) if min_minutes is None else lit(True)).alias(
                "qualifies"
            ),
        )
        for name, spec in LEADERBOARDS.items()
        for team_filter in (col("team_id"), lit(None))
    ]
    leaderboard_key = ("board", "filter_season", "filter_team_id")
    window = Window.partitionBy(*leaderboard_key).orderBy(
        *_descending_order("measure", LINEUP_KEY)
    )
    # Spark also applies a constant limit before the shuffle, avoiding skew in league-wide rankings.
    max_length = max(spec.length for spec in LEADERBOARDS.values())
    return (
        where_at_least(totals, games_played=min_games, total_minutes=min_minutes)
        .select("*", inline(array(*entries)))
        .where("qualifies")
        .withColumn("rank_no", row_number().over(window))
        .where(f"rank_no <= {max_length} AND rank_no <= length")
        .select(
            *leaderboard_key,
            "rank_no",
            *LINEUP_KEY,
            "games_played",
            "total_minutes",
            "total_plus_minus",
            "avg_net_rating",
        )
    )


def player_rankings(
    player_stats: DataFrame,
    *,
    team_id: int | None = None,
    position: str | None = None,
    min_minutes: float | None = None,
) -> DataFrame:
    """Rank all players matching the filters by plus-minus per 48 minutes."""
    filtered = where_equal(player_stats, team_id=team_id, position=position)
    qualified = where_at_least(filtered, total_minutes=min_minutes)
    order = _descending_order("plus_minus_per_48min", PLAYER_KEY)
    return with_global_rank(qualified, order, "rank_no").select(
        *PLAYER_KEY,
        "rank_no",
        "player_name",
        "position",
        "total_minutes",
        "on_court_plus_minus",
        "avg_net_rating",
        "plus_minus_per_48min",
    )


def top_players(player_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top players by on-court net rating."""
    return get_top_n(
        player_stats, _descending_order("avg_net_rating", PLAYER_KEY), limit
    ).select("rank_no", *PLAYER_KEY, "player_name", "total_minutes", "avg_net_rating")
