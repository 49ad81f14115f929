"""Build games and teams from the schedule, box scores and team list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stintwise.functions.ids import parse_game_id
from stintwise.operators.latest import latest_rows

HOME_SIDE, AWAY_SIDE = 0, 1
WIN, LOSS = "W", "L"


def teams(team_list: DataFrame) -> DataFrame:
    """Map the team list to the stored column names."""
    return team_list.select(
        col("id").alias("team_id"), col("full_name").alias("team_name"), "abbreviation"
    )


def get_distinct_game_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``game_id`` values of a feed or table, parsed as numbers."""
    return df.select(parse_game_id()).distinct()


def scheduled_games(schedule_feed: DataFrame) -> DataFrame:
    """Deduplicate games by taking each column's maximum, so postponed games get the later date."""
    return schedule_feed.groupBy(parse_game_id()).agg(
        F.max("game_id").alias("feed_game_id"),
        *(
            F.max(column).alias(column)
            for column in ("season", "season_type", "game_date")
        ),
    )


def in_season(df: DataFrame, schedule: DataFrame, season: str | None) -> DataFrame:
    """Filter to rows whose game is scheduled in ``season``, or keep all rows if it is ``None``."""
    if season is None:
        return df
    return df.join(schedule.where(col("season") == season), "game_id", "left_semi")


def pending_games(
    schedule: DataFrame, loaded_ids: DataFrame, feed_ids: DataFrame
) -> DataFrame:
    """Return the scheduled games that are not loaded yet, for the next load to process.

    ``loaded_ids`` and ``feed_ids`` hold distinct game ids; ``has_actions_now`` flags the latter.
    """
    flagged_df = feed_ids.select("game_id", lit(True).alias("has_actions_now"))
    return (
        schedule.join(loaded_ids, "game_id", "left_anti")
        .join(flagged_df, "game_id", "left")
        .fillna(False, "has_actions_now")
        .select("game_id", "feed_game_id", "season", "game_date", "has_actions_now")
    )


def games_from_box_scores(team_box_feed: DataFrame) -> DataFrame:
    """Return one row per game with both sides, using each side's latest score even if null."""

    def value_for_side(side: int, column: str) -> Column:
        return F.max(when(col("side") == side, col(column)))

    box_scores = team_box_feed.select(
        parse_game_id(), "side", "team_id", "points", "fetched_at"
    )
    return (
        latest_rows(box_scores, ["game_id", "side"])
        .groupBy("game_id")
        .agg(
            value_for_side(HOME_SIDE, "team_id").alias("home_team_id"),
            value_for_side(AWAY_SIDE, "team_id").alias("away_team_id"),
            value_for_side(HOME_SIDE, "points").alias("home_score"),
            value_for_side(AWAY_SIDE, "points").alias("away_score"),
        )
        .dropna(subset=["home_team_id", "away_team_id"])
    )


def game_result() -> Column:
    """Return the win/loss result for ``team_id``, using the game columns in the same row.

    A tied or unknown score counts as a loss. The result is null if the team is on neither side.
    """

    def outcome(team_score: str, opponent_score: str) -> Column:
        return when(col(team_score) > col(opponent_score), WIN).otherwise(LOSS)

    team_id = col("team_id")
    return when(
        team_id == col("home_team_id"), outcome("home_score", "away_score")
    ).when(team_id == col("away_team_id"), outcome("away_score", "home_score"))
