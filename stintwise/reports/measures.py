"""Dashboard measures: named aggregates over the views that work under any grouping.

Means are unweighted: every lineup counts equally, regardless of minutes played.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from stintwise.defaults import QUALIFYING_MINUTES
from stintwise.functions.aggregates import sum_columns, team_scope
from stintwise.functions.ratios import exact_mean, exact_sum
from stintwise.operators.stacking import union_by_name
from stintwise.plans.games import WIN
from stintwise.plans.views import lineup_aggregated_stats
from stintwise.sources.scratch import checkpointed


def lineup_measures(qualifying_minutes: float = QUALIFYING_MINUTES) -> list[Column]:
    """Return lineup view measures. ``games_played`` counts lineup appearances, not games."""
    rating_columns = ("avg_offensive_rating", "avg_defensive_rating", "avg_net_rating")
    sign = when(exact_mean("avg_net_rating") > 0, "Positive").otherwise("Negative")
    return [
        count("*").alias("lineups"),
        count_if(col("total_minutes") >= qualifying_minutes).alias("qualified_lineups"),
        exact_sum("total_minutes").alias("total_minutes"),
        *sum_columns("total_plus_minus", "games_played"),
        *(exact_mean(name).alias(name) for name in rating_columns),
        sign.alias("net_rating_sign"),
    ]


def player_measures() -> list[Column]:
    """Return player view measures. A traded player has one row per team in that view."""
    return [
        count("*").alias("player_rows"),
        exact_mean("plus_minus_per_48min").alias("impact_per_48"),
        exact_mean("avg_net_rating").alias("net_rating"),
        exact_sum("total_minutes").alias("total_minutes"),
    ]


def win_percentage() -> Column:
    """Return the game view's win percentage, weighting each game by the number of lineups used."""
    win_pct = try_divide(100 * count_if(col("game_result") == WIN), count("*"))
    return coalesce(win_pct, lit(0.0)).alias("win_percentage")


def team_lineup_measures(lineup_stats: DataFrame) -> DataFrame:
    """Compute the lineup measures per team and league-wide."""
    rolled_up = lineup_stats.rollup("team_id").agg(
        team_scope().alias("scope"), *lineup_measures()
    )
    return rolled_up.select("scope", *rolled_up.drop("scope").columns)


def position_measures(player_stats: DataFrame) -> DataFrame:
    """Compute the player measures per position, using the raw values from player profiles."""
    return player_stats.groupBy("position").agg(*player_measures())


def summary_cards(game_totals: DataFrame, games: DataFrame) -> DataFrame:
    """Return a single row with the lineup count, mean lineup net rating and game count.

    The game count includes only games with both stints and a box score.
    """
    totals = checkpointed(game_totals.drop("lineup_hash"))
    lineups = lineup_aggregated_stats(totals).select("team_id", "avg_net_rating")
    analyzed_games = (
        totals.select("game_id").distinct().join(games.select("game_id"), "game_id")
    )
    return union_by_name(lineups, analyzed_games).agg(
        count("team_id").alias("lineups_used"),
        exact_mean("avg_net_rating").alias("avg_net_rating"),
        count("game_id").alias("games_analyzed"),
    )
