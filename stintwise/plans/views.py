"""The four analysis views: efficiency by stint, by lineup, by player and by game.

Possessions are counted as the lineup's own field goal attempts, even for the defensive rating.
Ratings above the stint level are computed from summed points and possessions. Each is rounded
once, so a net rating can differ by 0.01 from the offensive rating minus the defensive rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from stintwise import rules
from stintwise.functions.aggregates import sum_where, sum_columns
from stintwise.functions.ids import SLOT_COLUMNS, lineup_key
from stintwise.functions.ratios import (
    to_hundredths,
    seconds_to_minutes,
    per_minute,
    rating,
    ratio,
    rounded_quotient,
)
from stintwise.plans.games import game_result
from stintwise.plans.rotations import TEAM_GAME
from stintwise.plans.stints import (
    STINT_COLUMNS,
    STINT_KEY,
    join_actions,
    is_on_offense,
    explode_lineup_players,
)

LINEUP_KEY = ("lineup_hash", "team_id")
ADDITIVE_COLUMNS = (
    "duration_secs",
    "points_scored",
    "points_allowed",
    "plus_minus",
    "possessions",
)

_POINTS_BY_RATING = {
    "offensive_rating": "points_scored",
    "defensive_rating": "points_allowed",
    "net_rating": "plus_minus",
}


def lineup_stint_stats(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute points, possessions, event counts, rates and ratings for each stint with actions.

    Ratings are null unless the stint has at least one possession per shot clock of playing time;
    with fewer, a single basket would distort them. Extra columns on ``stints`` are passed
    through.
    """
    return _aggregate_stint_stats(stints, join_actions(stints, actions))


def stint_scores(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute ``lineup_stint_stats`` without event counts, so only shots need to be joined.

    ``stints`` must be derived from ``actions``. Their bounds are then existing action IDs, so a
    stint contains an action if and only if ``start_num <= end_num``.
    """
    shots = actions.where("is_field_goal OR points != 0")
    events = join_actions(stints.where("start_num <= end_num"), shots, "left")
    return _aggregate_stint_stats(stints, events).drop(
        "offensive_events", "defensive_events"
    )


def _aggregate_stint_stats(stints: DataFrame, events: DataFrame) -> DataFrame:
    passthrough_columns = [name for name in stints.columns if name not in STINT_COLUMNS]
    has_min_possessions = expr(
        f"possessions * {rules.SHOT_CLOCK_SECONDS} >= duration_secs"
    )
    is_offense = is_on_offense()
    is_defense = ~is_offense
    scored = sum_where(is_offense, "points")
    allowed = sum_where(is_defense, "points")
    return (
        events.groupBy(*STINT_KEY, *SLOT_COLUMNS, "duration_secs", *passthrough_columns)
        .agg(
            scored.alias("points_scored"),
            allowed.alias("points_allowed"),
            (scored - allowed).alias("plus_minus"),
            count_if(is_offense & col("is_field_goal")).alias("possessions"),
            count_if(is_offense).alias("offensive_events"),
            count_if(is_defense).alias("defensive_events"),
        )
        .select(
            *STINT_KEY,
            lineup_key(),
            *SLOT_COLUMNS,
            *ADDITIVE_COLUMNS,
            "offensive_events",
            "defensive_events",
            *_scoring_rates(),
            *(
                when(has_min_possessions, rating(points_column, "possessions")).alias(
                    name
                )
                for name, points_column in _POINTS_BY_RATING.items()
            ),
            *passthrough_columns,
        )
    )


def lineup_game_totals(stint_stats: DataFrame) -> DataFrame:
    """Aggregate stints by lineup and game into additive totals for the lineup and game views."""
    return (
        stint_stats.groupBy(*TEAM_GAME, *SLOT_COLUMNS)
        .agg(
            count("*").alias("stints"),
            *sum_columns(*ADDITIVE_COLUMNS),
            count("net_rating").alias("rated_stints"),
            F.sum(to_hundredths("net_rating")).alias("net_rating_hundredths"),
        )
        .select("*", lineup_key())
    )


def lineup_aggregated_stats(game_totals: DataFrame) -> DataFrame:
    """Aggregate ``lineup_game_totals`` into totals, means and ratings per lineup."""
    return (
        game_totals.groupBy("team_id", *SLOT_COLUMNS)
        .agg(count("*").alias("games"), *sum_columns("stints", *ADDITIVE_COLUMNS))
        .select(lineup_key(), "team_id", *SLOT_COLUMNS, *lineup_metric_columns())
    )


def lineup_metric_columns() -> list[Column]:
    """Build the lineup view's metric columns from ``games``, ``stints`` and the additive totals."""
    return [
        col("games").alias("games_played"),
        col("stints").alias("total_stints"),
        col("duration_secs").alias("total_seconds"),
        seconds_to_minutes("duration_secs").alias("total_minutes"),
        col("points_scored").alias("total_points_scored"),
        col("points_allowed").alias("total_points_allowed"),
        col("plus_minus").alias("total_plus_minus"),
        ratio("points_scored", "stints").alias("avg_points_per_stint"),
        ratio("points_allowed", "stints").alias("avg_points_allowed_per_stint"),
        ratio("plus_minus", "stints").alias("avg_plus_minus_per_stint"),
        *_average_ratings(),
        *_scoring_rates("overall_"),
    ]


def repartition_by_team_game(stint_stats: DataFrame) -> DataFrame:
    """Repartition stints by team and game. Game length bounds the number of rows per key.

    Call this before exploding stints into players or pairs, so the exploded rows are aggregated
    per game within each partition instead of being shuffled.
    """
    return stint_stats.repartition(*TEAM_GAME)


def player_game_totals(stint_stats: DataFrame) -> DataFrame:
    """Compute the team's totals per game while each player was on court."""
    return (
        explode_lineup_players(repartition_by_team_game(stint_stats))
        .groupBy(*TEAM_GAME, "player_id")
        .agg(count("*").alias("stints"), *sum_columns(*ADDITIVE_COLUMNS))
    )


def player_impact_stats(stint_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Compute on-court team stats per player and team. Players not in ``players`` are dropped."""
    plus_minus_per_48 = ratio(
        "plus_minus", "duration_secs", per=rules.REGULATION_SECONDS
    )
    return (
        player_game_totals(stint_stats)
        .groupBy("player_id", "team_id")
        .agg(
            count("*").alias("games_played"), *sum_columns("stints", *ADDITIVE_COLUMNS)
        )
        .join(players, "player_id")
        .select(
            "player_id",
            "team_id",
            "player_name",
            "position",
            "games_played",
            col("stints").alias("stints_played"),
            col("duration_secs").alias("total_seconds"),
            seconds_to_minutes("duration_secs").alias("total_minutes"),
            col("points_scored").alias("on_court_points_scored"),
            col("points_allowed").alias("on_court_points_allowed"),
            col("plus_minus").alias("on_court_plus_minus"),
            ratio("plus_minus", "stints").alias("avg_plus_minus_per_stint"),
            *_average_ratings(),
            plus_minus_per_48.alias("plus_minus_per_48min"),
        )
    )


def _scoring_rates(prefix: str = "") -> list[Column]:
    return [
        per_minute("points_scored", "duration_secs").alias(
            f"{prefix}points_per_minute"
        ),
        per_minute("points_allowed", "duration_secs").alias(
            f"{prefix}points_allowed_per_minute"
        ),
    ]


def _average_ratings() -> list[Column]:
    return [
        rating(points_column, "possessions").alias(f"avg_{name}")
        for name, points_column in _POINTS_BY_RATING.items()
    ]


def game_lineup_summary(game_totals: DataFrame, games: DataFrame) -> DataFrame:
    """Return each lineup's per-game totals and the game result, for games with a box score.

    ``minutes_played_in_game`` holds seconds; the name is kept for dashboard compatibility.
    ``avg_net_rating_in_game`` is the unweighted mean over the lineup's rated stints.
    """
    mean_hundredths = rounded_quotient("net_rating_hundredths", "rated_stints")
    return game_totals.join(games, "game_id").select(
        *TEAM_GAME,
        "lineup_hash",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
        game_result().alias("game_result"),
        col("duration_secs").alias("minutes_played_in_game"),
        col("points_scored").alias("points_scored_in_game"),
        col("points_allowed").alias("points_allowed_in_game"),
        col("plus_minus").alias("plus_minus_in_game"),
        (mean_hundredths / 100).alias("avg_net_rating_in_game"),
    )
