"""Parse and resolve player names in substitutions. The feed gives only the leaving player's id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    get,
    inline,
    lit,
    ltrim,
    min_by,
    split,
    struct,
    when,
)

from stintwise.operators.stacking import union_by_name
from stintwise.operators.substrings import join_on_substring
from stintwise.plans.actions import ACTION_KEY
from stintwise.plans.rotations import TEAM_GAME
from stintwise.sources.scratch import checkpointed

# Matches the delimiters in "SUB: <enters> FOR <leaves>".
SEPARATOR_PATTERN = ": | FOR"


def parse_substitutions(actions: DataFrame) -> DataFrame:
    """Return one row per substitution with the names parsed from its text, or null if missing."""
    tokens = split("substitution_text", SEPARATOR_PATTERN)
    return actions.where("is_substitution").select(
        *ACTION_KEY,
        "team_id",
        "period",
        "tenths_into_game",
        ltrim(get(tokens, 1)).alias("next_name"),
        ltrim(get(tokens, 2)).alias("prev_name"),
        col("player_id").alias("prev_id"),
    )


def resolve_substitutes(
    substitutions: DataFrame,
    actions: DataFrame,
    schedule: DataFrame,
    roster_feed: DataFrame,
) -> DataFrame:
    """Add ``next_id``, the entering player's id, and ``resolved_by``, the source of the match.

    ``actions``: the first player with exactly that surname in the team's actions for that game.
    ``roster``: as a fallback, the lowest id on the season's roster whose name contains it.
    ``none``: no match, so the id is null. All matching is literal.
    """
    surname_lookup = (
        actions.where(col("player_id").isNotNull() & (col("surname") != ""))
        .groupBy(*TEAM_GAME, col("surname").alias("next_name"))
        .agg(min_by("player_id", "action_id").alias("actor_id"))
    )
    enriched_df = checkpointed(
        substitutions.join(surname_lookup, [*TEAM_GAME, "next_name"], "left").join(
            schedule.select("game_id", "season"), "game_id", "left"
        )
    )
    roster_key = ["team_id", "season"]
    unmatched_df = enriched_df.where(col("actor_id").isNull())
    roster = roster_feed.groupBy(*roster_key, "player").agg(
        F.min("player_id").alias("roster_id")
    )
    unmatched_names = unmatched_df.select(*roster_key, "next_name").distinct()
    roster_matches = (
        join_on_substring(
            unmatched_names, roster, roster_key, needle="next_name", haystack="player"
        )
        .groupBy(unmatched_names.columns)
        .agg(F.min("roster_id").alias("roster_id"))
    )
    matched_df = enriched_df.where(col("actor_id").isNotNull())
    return union_by_name(
        matched_df, unmatched_df.join(roster_matches, unmatched_names.columns, "left")
    ).select(
        *substitutions.columns,
        coalesce("actor_id", "roster_id").alias("next_id"),
        when(col("actor_id").isNotNull(), "actions")
        .when(col("roster_id").isNotNull(), "roster")
        .otherwise("none")
        .alias("resolved_by"),
    )


def substitution_name_sets(substitutions: DataFrame) -> DataFrame:
    """Classify each name in a team's substitutions as subbed in, subbed out, or both."""
    mentions = array(
        struct(col("next_name").alias("player_name"), lit(True).alias("enters")),
        struct(col("prev_name").alias("player_name"), lit(False).alias("enters")),
    )
    movement = (
        when(bool_and("enters"), "in_only")
        .when(bool_or("enters"), "in_and_out")
        .otherwise("out_only")
    )
    return (
        substitutions.select(*TEAM_GAME, inline(mentions))
        .where(col("team_id").isNotNull() & (col("player_name") != ""))
        .groupBy(*TEAM_GAME, "player_name")
        .agg(movement.alias("movement"))
    )
