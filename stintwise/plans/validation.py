"""Validate that a game's feeds are complete and consistent enough to load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from stintwise import rules
from stintwise.functions.ids import is_team
from stintwise.operators.stacking import union_by_name

_GAME_CHECK_COLUMNS = ("timed", "misfilled", "boxed")
_TEAM_CHECK_COLUMNS = ("acts", "rotates")


def validate_games(
    expected_games: DataFrame, actions: DataFrame, segments: DataFrame, games: DataFrame
) -> DataFrame:
    """Return a validation result for each game that is in ``expected_games`` or has actions.

    ``reason`` is null for an accepted game. Otherwise it is the first check that fails:

    - ``no_actions``: no action has a parseable clock.
    - ``team_count``: the actions do not contain exactly two teams.
    - ``no_rotation``: the teams in the rotations do not match the teams in the actions.
    - ``lineup_size``: at some point a team does not have five players on court.
    - ``no_box_score``: either team's score is missing.

    Check flags from all feeds are unioned, then aggregated by team and by game. This avoids joins
    and does not require a list of each game's teams.
    """
    true_lit, team_id = lit(True), col("team_id")
    check_flags = union_by_name(
        expected_games.select("game_id", true_lit.alias("known")),
        actions.select(
            "game_id",
            when(is_team(team_id), team_id).alias("team_id"),
            true_lit.alias("known"),
            is_team(team_id).alias("acts"),
            col("tenths_into_game").isNotNull().alias("timed"),
        ),
        segments.select(
            "game_id",
            "team_id",
            true_lit.alias("rotates"),
            (col("player_count") != rules.LINEUP_SIZE).alias("misfilled"),
        ),
        games.select("game_id", true_lit.alias("boxed")),
    ).fillna(False)
    reason = (
        when(~col("timed"), "no_actions")
        .when(col("team_count") != 2, "team_count")
        .when(col("teams_differ"), "no_rotation")
        .when(col("misfilled"), "lineup_size")
        .when(~col("boxed"), "no_box_score")
    )
    return (
        check_flags.groupBy("game_id", "team_id")
        .agg(*_bool_or_aggs("known", *_GAME_CHECK_COLUMNS, *_TEAM_CHECK_COLUMNS))
        .groupBy("game_id")
        .agg(
            *_bool_or_aggs("known", *_GAME_CHECK_COLUMNS),
            count_if("acts").cast("int").alias("team_count"),
            bool_or(col("acts") != col("rotates")).alias("teams_differ"),
        )
        .where("known")
        .select(
            "game_id",
            "team_count",
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
        )
    )


def _bool_or_aggs(*column_names: str) -> list[Column]:
    return [bool_or(name).alias(name) for name in column_names]
