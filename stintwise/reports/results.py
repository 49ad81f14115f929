"""Lineup reports for wins, losses and close games, based on the ``game_lineup_summary`` view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from stintwise.plans.games import LOSS, WIN
from stintwise.plans.views import LINEUP_KEY
from stintwise.reports.measures import win_percentage

CLOSE_MARGIN = 5


def _value_if_result(result: str, column: str) -> Column:
    return when(col("game_result") == result, col(column))


def win_loss_record(game_summary: DataFrame) -> DataFrame:
    """Return each team's wins, losses and win percentage across its lineup appearances."""
    return game_summary.groupBy("team_id").agg(
        count_distinct(_value_if_result(WIN, "game_id")).alias("wins"),
        count_distinct(_value_if_result(LOSS, "game_id")).alias("losses"),
        count("*").alias("lineup_games"),
        win_percentage(),
    )


def wins_vs_losses(game_summary: DataFrame) -> DataFrame:
    """Return each lineup's game count and average per-game plus-minus in wins and in losses."""
    return game_summary.groupBy(*LINEUP_KEY).agg(
        count(_value_if_result(WIN, "game_id")).alias("games_won"),
        count(_value_if_result(LOSS, "game_id")).alias("games_lost"),
        avg(_value_if_result(WIN, "plus_minus_in_game")).alias(
            "avg_plus_minus_in_wins"
        ),
        avg(_value_if_result(LOSS, "plus_minus_in_game")).alias(
            "avg_plus_minus_in_losses"
        ),
    )


def close_game_lineups(
    game_summary: DataFrame, max_margin: int = CLOSE_MARGIN
) -> DataFrame:
    """Return the lineups used at any point in games decided by at most ``max_margin`` points."""
    margin = F.abs(col("home_score").cast("long") - col("away_score"))
    return game_summary.where(margin <= max_margin).select(
        "game_id",
        "team_id",
        "lineup_hash",
        margin.cast("int").alias("final_margin"),
        "game_result",
        "minutes_played_in_game",
        "plus_minus_in_game",
        "avg_net_rating_in_game",
    )
