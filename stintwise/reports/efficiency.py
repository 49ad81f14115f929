"""Lineup efficiency compared with usage, the league average and the rest of the team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ratios import exact_difference, seconds_to_minutes, rating
from stintwise.operators.filters import where_at_least
from stintwise.plans.views import LINEUP_KEY
from stintwise.reports.labels import with_team_names
from stintwise.sources.scratch import checkpointed

LEAGUE_AVERAGE_RATING = 110


def efficiency_vs_usage(lineup_stats: DataFrame) -> DataFrame:
    """Return games, minutes and net rating per lineup."""
    return lineup_stats.select(
        *LINEUP_KEY, "games_played", "total_minutes", "avg_net_rating"
    )


def rating_quadrants(
    lineup_stats: DataFrame,
    teams: DataFrame,
    league_average: float = LEAGUE_AVERAGE_RATING,
) -> DataFrame:
    """Classify each lineup by which of its ratings are strictly better than the league average.

    A lower defensive rating is better.
    """
    has_better_offense = col("avg_offensive_rating") > league_average
    has_better_defense = col("avg_defensive_rating") < league_average
    quadrant = (
        when(has_better_offense & has_better_defense, "both")
        .when(has_better_offense, "offense")
        .when(has_better_defense, "defense")
        .when(~has_better_offense & ~has_better_defense, "neither")
    )
    return with_team_names(lineup_stats, teams).select(
        *LINEUP_KEY,
        "team_name",
        "total_minutes",
        "avg_offensive_rating",
        "avg_defensive_rating",
        quadrant.alias("quadrant"),
    )


def lineup_defense_gain(
    stint_stats: DataFrame, min_minutes: float | None = None
) -> DataFrame:
    """Compare each lineup's defensive rating with that of its team's other lineups.

    ``defense_gain`` is how many fewer points the lineup allows per 100 possessions.
    """
    lineup_totals = checkpointed(
        stint_stats.groupBy(*LINEUP_KEY).agg(
            seconds_to_minutes("sum(duration_secs)").alias("total_minutes"),
            *sum_columns("points_allowed", "possessions"),
        )
    )
    team_totals = lineup_totals.groupBy("team_id").agg(
        F.sum("points_allowed").alias("team_allowed"),
        F.sum("possessions").alias("team_shots"),
    )
    other_lineups_rating = rating(
        "team_allowed - points_allowed", "team_shots - possessions"
    )
    return (
        where_at_least(lineup_totals, total_minutes=min_minutes)
        .join(team_totals, "team_id")
        .select(
            *LINEUP_KEY,
            "total_minutes",
            rating("points_allowed", "possessions").alias("defensive_rating"),
            other_lineups_rating.alias("other_lineups_rating"),
        )
        .withColumn(
            "defense_gain", exact_difference("other_lineups_rating", "defensive_rating")
        )
    )
