"""Determine the starting lineups of each game and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    min_by,
    size,
    when,
)

from stintwise import rules
from stintwise.functions.ids import parse_game_id, is_player, is_team, concat_sorted_ids
from stintwise.plans.rotations import TEAM_GAME, rotation_starters


def get_box_score_starters(player_box_feed: DataFrame) -> DataFrame:
    """Return ``starters`` per game and team: the distinct players with a start position, if any."""
    starter_id = when(col("start_position") != "", col("person_id"))
    return player_box_feed.groupBy(parse_game_id(), "team_id").agg(
        collect_set(starter_id).alias("starters")
    )


def compare_starting_lineups(
    player_box_feed: DataFrame, rotation_feed: DataFrame
) -> DataFrame:
    """Compare each team's starters in the box score with those in the rotation feed."""

    def summarize_starters(starters: DataFrame, source: str) -> DataFrame:
        return starters.select(
            *TEAM_GAME,
            concat_sorted_ids(col("starters")).alias(f"{source}_starters"),
            size("starters").alias(f"{source}_count"),
        )

    starters_match = (col("box_starters") == col("rotation_starters")) & (
        col("box_count") > 0
    )
    return (
        summarize_starters(get_box_score_starters(player_box_feed), "box")
        .join(
            summarize_starters(rotation_starters(rotation_feed), "rotation"),
            list(TEAM_GAME),
            "full",
        )
        .fillna("", ["box_starters", "rotation_starters"])
        .fillna(0, ["box_count", "rotation_count"])
        .withColumn("agree", starters_match)
    )


def infer_period_starters(actions: DataFrame) -> DataFrame:
    """Infer each period's starters, since lineup changes between periods are not logged.

    Any player with an action before the team's first substitution is a starter. If there are fewer
    than five, at most one more is added: the first other player to be subbed out.
    """
    team_period_key = (*TEAM_GAME, "period")
    player_id = col("player_id")
    first_substitution = F.min("first_exit").over(Window.partitionBy(*team_period_key))
    acts_before_first_sub = coalesce(
        col("first_action") < first_substitution, lit(True)
    )
    fallback_exit = when(~col("acts_early") & player_id.isNotNull(), col("first_exit"))
    use_fallback = (size("early_actors") < rules.LINEUP_SIZE) & col(
        "spare_id"
    ).isNotNull()
    starters = when(
        use_fallback, array_append("early_actors", col("spare_id"))
    ).otherwise(col("early_actors"))
    return (
        actions.where(is_team(col("team_id")) & col("period").isNotNull())
        .groupBy(
            *team_period_key, when(is_player(player_id), player_id).alias("player_id")
        )
        .agg(
            F.min("action_id").alias("first_action"),
            F.min(when(col("is_substitution"), col("action_id"))).alias("first_exit"),
        )
        .withColumn("acts_early", acts_before_first_sub)
        .groupBy(*team_period_key)
        .agg(
            collect_list(when(col("acts_early"), player_id)).alias("early_actors"),
            min_by(player_id, fallback_exit).alias("spare_id"),
        )
        .select(
            *team_period_key,
            concat_sorted_ids(starters).alias("starters"),
            size(starters).alias("starter_count"),
            use_fallback.alias("topped_up"),
        )
    )
