"""Query entry points that run the models on a feed directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stintwise.models import adjusted, recommend, styles, uncertainty, wins
from stintwise.operators.filters import where_equal
from stintwise.plans.league import League
from stintwise.plans.rotations import rotation_starters

logger = logging.getLogger(__name__)


def opponent_adjusted_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each lineup's margin per 48 minutes, adjusted for opposing lineup strength."""
    return adjusted.opponent_adjusted_lineups(
        League.from_folder(spark, feed_dir).matchups
    )


def adjusted_plus_minus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's plus-minus, adjusted for teammates and opponents on court."""
    return adjusted.adjusted_plus_minus(League.from_folder(spark, feed_dir).matchups)


def lineup_style_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster lineups into four styles by offense and defense, without fixed thresholds."""
    return styles.lineup_style_clusters(
        League.from_folder(spark, feed_dir).lineup_stats
    )


def lineup_margin_uncertainty(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return a 90 percent confidence interval for each lineup's mean plus-minus per game."""
    return uncertainty.lineup_margin_uncertainty(
        League.from_folder(spark, feed_dir).game_totals
    )


def _forecast(league: League, season: str) -> wins.Forecast:
    starters = rotation_starters(league.feeds["rotation_feed"])
    return wins.forecast_season(
        wins.decided_games(league.games, league.schedule, starters), season
    )
