"""Data quality checks for stints and lineups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    md5,
    size,
    try_divide,
    when,
)

from stintwise import rules
from stintwise.functions.aggregates import sum_columns, team_scope
from stintwise.functions.ids import concat_sorted_ids
from stintwise.plans.stints import STINT_KEY, explode_lineup_players


def _team_summary_columns() -> list[Column]:
    team_ids = collect_set("team_id")
    return [
        size(team_ids).cast("long").alias("num_teams"),
        concat_sorted_ids(team_ids, ",").alias("team_ids"),
    ]


def find_shared_lineups_by_game(stints: DataFrame) -> DataFrame:
    """Find lineups used by multiple teams in the same game.

    This suggests that one team's spells were recorded under both teams.
    """
    return (
        stints.groupBy("game_id", "lineup_hash")
        .agg(*_team_summary_columns())
        .where("num_teams > 1")
    )


def find_shared_lineups(stints: DataFrame) -> DataFrame:
    """Find lineups used by multiple teams across all games."""
    return (
        stints.groupBy("lineup_hash")
        .agg(
            *_team_summary_columns(),
            count_distinct("game_id").alias("games"),
            count("*").alias("stints"),
        )
        .where("num_teams > 1")
    )


def summarize_stint_health(stints: DataFrame) -> DataFrame:
    """Return one row counting stints, games and (game, lineup) keys shared between teams."""
    return (
        stints.groupBy("game_id", "lineup_hash")
        .agg(
            count("*").alias("stints"),
            (F.min("team_id") < F.max("team_id")).alias("shared"),
        )
        .agg(
            coalesce(F.sum("stints"), lit(0)).alias("stint_rows"),
            count_distinct("game_id").alias("games"),
            count_if("shared").alias("shared_keys"),
        )
    )


def profile_stints(stints: DataFrame) -> DataFrame:
    """Compute summary counts for stints, per team and overall.

    A reversed stint has ``start_num > end_num``, so it is missing from the views.
    """
    profile = (
        stints.groupBy("game_id", "team_id", "lineup_hash")
        .agg(
            count("*").alias("stints"),
            count_if(col("duration_secs") == 0).alias("zero_second_stints"),
            count_if(col("start_num") > col("end_num")).alias("reversed_stints"),
        )
        .rollup("team_id")
        .agg(
            team_scope().alias("scope"),
            *sum_columns("stints"),
            count_distinct("team_id").alias("teams"),
            count_distinct("game_id").alias("games"),
            count_distinct("lineup_hash").alias("lineups"),
            *sum_columns("zero_second_stints", "reversed_stints"),
        )
    )
    return profile.select("scope", *profile.drop("scope").columns)


def compute_rating_coverage(stint_stats: DataFrame) -> DataFrame:
    """Return one row counting stints with possessions that are rated or have too few to rate."""
    has_possessions = col("possessions") > 0
    is_rated = col("offensive_rating").isNotNull()
    return stint_stats.agg(
        count("*").alias("stints"),
        count_if(has_possessions).alias("stints_with_possessions"),
        count_if(has_possessions & is_rated).alias("rated"),
        count_if(has_possessions & ~is_rated).alias("unrated"),
    ).withColumn("rated_share", try_divide("rated", "stints_with_possessions"))


def sample_stints(stint_stats: DataFrame, sample_size: int = 10) -> DataFrame:
    """Return a deterministic, uniform sample of stints with possessions across all games."""
    sort_keys = [md5(concat_ws("/", *STINT_KEY)), *STINT_KEY]
    return stint_stats.where("possessions > 0").orderBy(*sort_keys).limit(sample_size)


def find_lineups_missing_players(
    lineup_stats: DataFrame, players: DataFrame
) -> DataFrame:
    """Count lineups per team that would show a blank name due to a missing player profile."""
    known_players = players.select("player_id", lit(True).alias("is_known"))
    is_unknown = col("is_known").isNull()
    return (
        explode_lineup_players(lineup_stats)
        .join(known_players, "player_id", "left")
        .groupBy("team_id")
        .agg(
            expr(f"count(*) div {rules.LINEUP_SIZE}").alias("lineups"),
            count_distinct(when(is_unknown, col("lineup_hash"))).alias(
                "lineups_missing"
            ),
            count_distinct(when(is_unknown, col("player_id"))).alias("unknown_players"),
        )
    )
