"""Performance split by season, season type, rest, opponent and the number of starters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    size,
    when,
)

from stintwise import rules
from stintwise.functions.aggregates import pooled_net_rating, sum_where, sum_columns
from stintwise.functions.ids import slot_array
from stintwise.functions.ratios import exact_difference, rating
from stintwise.plans.rotations import TEAM_GAME
from stintwise.plans.stints import with_opponent
from stintwise.plans.views import LINEUP_KEY, stint_scores
from stintwise.sources.scratch import checkpointed

LONG_REST_DAYS = 3


def season_comparison(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compare each team's lineup usage and net rating to its previous season with stint data."""
    team_season_key = ["team_id", "season"]
    stints = checkpointed(
        stint_stats.join(schedule, "game_id").select(
            *team_season_key, "game_id", "lineup_hash", "plus_minus", "possessions"
        )
    )
    team_window = Window.partitionBy("team_id").orderBy("season")
    season_stats = (
        stints.groupBy(team_season_key)
        .agg(
            count_distinct("game_id").alias("games"),
            pooled_net_rating().alias("net_rating"),
        )
        .withColumn("previous_season", lag("season").over(team_window))
        .withColumn("previous_rating", lag("net_rating").over(team_window))
    )
    lineup_window = Window.partitionBy(*LINEUP_KEY).orderBy("season")
    lineups_by_last_use = (
        stints.select(*team_season_key, "lineup_hash")
        .distinct()
        .withColumn("last_used", lag("season").over(lineup_window))
        .groupBy(*team_season_key, "last_used")
        .agg(count("*").alias("lineups"))
    )
    returning_count = sum_where(col("last_used") == col("previous_season"), "lineups")
    return (
        season_stats.join(lineups_by_last_use, team_season_key)
        .groupBy(season_stats.columns)
        .agg(*sum_columns("lineups"), returning_count.alias("returning_lineups"))
        .select(
            *team_season_key,
            "games",
            "lineups",
            "net_rating",
            "previous_season",
            "returning_lineups",
            exact_difference("net_rating", "previous_rating").alias(
                "net_rating_change"
            ),
        )
    )


def playoff_splits(stint_stats: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compare each lineup's playoff and regular-season performance across all seasons."""
    season_type = col("season_type")
    phase = when(season_type == rules.REGULAR_SEASON, "regular").when(
        season_type == rules.PLAYOFFS, "playoff"
    )
    phase_sums = (
        sum_where(col("phase") == name, column).alias(f"{name}_{column}")
        for name in ("regular", "playoff")
        for column in ("seconds", "plus_minus", "possessions")
    )
    rating_difference = exact_difference("playoff_net_rating", "regular_net_rating")
    return (
        stint_stats.withColumnRenamed("duration_secs", "seconds")
        .join(schedule.select("game_id", phase.alias("phase")).dropna(), "game_id")
        .groupBy(*LINEUP_KEY)
        .agg(*phase_sums)
        .select(
            *LINEUP_KEY,
            "regular_seconds",
            "playoff_seconds",
            rating("regular_plus_minus", "regular_possessions").alias(
                "regular_net_rating"
            ),
            rating("playoff_plus_minus", "playoff_possessions").alias(
                "playoff_net_rating"
            ),
        )
        .withColumn("playoff_difference", rating_difference)
    )


def rest_days(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Label each team's game dates with the rest days since its previous game date that season."""
    team_season_window = Window.partitionBy("team_id", "season").orderBy("game_date")
    days_off = datediff("game_date", lag("game_date").over(team_season_window)) - 1
    label = when(days_off >= LONG_REST_DAYS, f"{LONG_REST_DAYS}+").otherwise(
        days_off.cast("string")
    )
    team_id = explode(array("home_team_id", "away_team_id"))
    return (
        games.join(schedule.dropna(subset="game_date"), "game_id")
        .select(team_id.alias("team_id"), "season", "game_date")
        .distinct()
        .withColumn("rest_days", coalesce(label, lit("first")))
    )


def rest_day_splits(
    stint_stats: DataFrame, games: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Compute each team's net rating by rest days. '0' is the second night of a back-to-back."""
    return (
        stint_stats.groupBy(*TEAM_GAME)
        .agg(*sum_columns("plus_minus", "possessions"))
        .join(schedule, "game_id")
        .join(rest_days(games, schedule), ["team_id", "season", "game_date"])
        .groupBy("team_id", "rest_days")
        .agg(
            count("*").alias("games"),
            *sum_columns("plus_minus"),
            pooled_net_rating().alias("net_rating"),
        )
    )


def lineup_vs_opponent(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Aggregate each lineup's performance by opposing team."""
    return (
        stint_scores(with_opponent(stints), actions)
        .groupBy(*LINEUP_KEY, "opponent_id")
        .agg(
            count_distinct("game_id").alias("games"),
            F.sum("duration_secs").alias("total_seconds"),
            *sum_columns("points_scored", "points_allowed", "possessions"),
            pooled_net_rating().alias("net_rating"),
        )
    )


def starters_vs_bench(stint_stats: DataFrame, starters: DataFrame) -> DataFrame:
    """Aggregate each team's stints by the number of that game's starters on court."""
    starter_count = size(array_intersect(slot_array(), "starters"))
    return (
        stint_stats.join(starters, list(TEAM_GAME))
        .groupBy("team_id", starter_count.alias("starters_on_court"))
        .agg(
            count("*").alias("stints"),
            F.sum("duration_secs").alias("total_seconds"),
            *sum_columns("plus_minus"),
            pooled_net_rating().alias("net_rating"),
        )
    )
