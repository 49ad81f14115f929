"""Situational lineup reports that classify each action based on the preceding actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from stintwise import rules
from stintwise.functions.aggregates import sum_where
from stintwise.functions.ratios import rating
from stintwise.operators.running import with_preceding_aggregate
from stintwise.operators.salting import salted_join
from stintwise.plans.actions import ACTION_KEY
from stintwise.plans.matchups import to_half_open_stints
from stintwise.plans.stints import join_actions, is_on_offense, with_opponent
from stintwise.plans.views import LINEUP_KEY
from stintwise.reports.results import CLOSE_MARGIN
from stintwise.sources.scratch import checkpointed

CLUTCH_SECONDS = 300

# In the possession estimate, a free throw counts as four tenths of a possession.
FREE_THROW_TENTHS = 4


def clutch_time_lineups(
    stints: DataFrame,
    actions: DataFrame,
    max_margin: int = CLOSE_MARGIN,
    last_seconds: float = CLUTCH_SECONDS,
) -> DataFrame:
    """Aggregate lineup scoring late in regulation and each overtime while the score is close.

    The margin is evaluated just before each action. Each action counts for one lineup per team.
    """
    team_id = col("team_id")
    points = col("points")
    stint_intervals = checkpointed(
        with_opponent(to_half_open_stints(stints)).select(
            "game_id", *LINEUP_KEY, "opponent_id", "start_num", "end_num"
        )
    )
    game_teams = stint_intervals.groupBy("game_id").agg(
        F.min(team_id).alias("a"), F.max(team_id).alias("b")
    )
    is_late = (col("period") >= rules.REGULATION_PERIODS) & (
        col("tenths_left_in_period") <= last_seconds * rules.TENTHS_PER_SECOND
    )
    late_or_scoring = actions.where(is_late | (points != 0)).select(
        *ACTION_KEY, team_id, points, is_late.alias("is_late")
    )
    actions_with_teams = salted_join(
        late_or_scoring, game_teams, "game_id", spread_by="action_id"
    )
    lead_delta = when(team_id == col("a"), points).when(team_id == col("b"), -points)
    clutch_actions = with_preceding_aggregate(
        actions_with_teams, "lead", F.sum, lead_delta, key="game_id", order="action_id"
    ).where(col("is_late") & (F.abs(coalesce("lead", lit(0))) <= max_margin))
    is_opponent_action = col("event_team_id") == col("opponent_id")
    return (
        join_actions(stint_intervals, clutch_actions)
        .groupBy(*LINEUP_KEY)
        .agg(
            count_distinct("game_id").alias("games"),
            count("*").alias("clutch_actions"),
            sum_where(is_on_offense(), "points").alias("points_scored"),
            sum_where(is_opponent_action, "points").alias("points_allowed"),
        )
        .withColumn("plus_minus", col("points_scored") - col("points_allowed"))
    )


def possession_ratings(stints: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each lineup's points per 100 possessions, estimated from more than shots alone.

    Possessions are field goal attempts plus weighted free throws and turnovers, minus offensive
    rebounds. A rebound is offensive if the same team took the preceding shot in that game.
    """
    flag_columns = ("is_field_goal", "is_free_throw", "is_rebound", "is_turnover")
    shot = when(
        col("is_field_goal") | col("is_free_throw"), struct("action_id", "team_id")
    )
    actions_with_last_shot = with_preceding_aggregate(
        actions.select(*ACTION_KEY, "team_id", "points", *flag_columns),
        "last_shot",
        F.max,
        shot,
        key="game_id",
        order="action_id",
    )
    on_offense = is_on_offense()
    after_own_shot = col("last_shot.team_id") == col("team_id")
    whole_possessions = (
        col("field_goal_attempts") + col("turnovers") - col("offensive_rebounds")
    )
    possession_tenths = 10 * whole_possessions + FREE_THROW_TENTHS * col(
        "free_throw_attempts"
    )
    count_conditions = {
        "field_goal_attempts": col("is_field_goal"),
        "free_throw_attempts": col("is_free_throw"),
        "offensive_rebounds": col("is_rebound") & after_own_shot,
        "turnovers": col("is_turnover"),
    }
    return (
        join_actions(stints, actions_with_last_shot)
        .groupBy(*LINEUP_KEY)
        .agg(
            *(
                count_if(on_offense & condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            sum_where(on_offense, "points").alias("points_scored"),
        )
        .withColumn("tenths", possession_tenths)
        .select(
            *LINEUP_KEY,
            *count_conditions,
            (col("tenths") / 10).alias("possessions"),
            "points_scored",
            rating("10 * points_scored", "greatest(tenths, 0)").alias(
                "offensive_rating"
            ),
        )
    )
