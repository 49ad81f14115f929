"""Player profiles, play-by-play appearances and name lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    substr,
    substring,
    trim,
    when,
)

from stintwise.functions.ids import is_player, concat_sorted_ids
from stintwise.operators.latest import latest_rows
from stintwise.operators.substrings import join_on_substring

# Integer weight in pounds, with optional leading and trailing spaces.
WEIGHT_PATTERN = r"\A *[0-9]{1,4} *\z"


def clean_profiles(profile_feed: DataFrame) -> DataFrame:
    """Clean and cast each player's latest profile. Bad values become null; no player is dropped."""
    weight = col("weight")
    return latest_rows(profile_feed, ["person_id"]).select(
        col("person_id").alias("player_id"),
        coalesce(
            _null_if_blank("player_slug"), _null_if_blank("display_first_last")
        ).alias("player_name"),
        col("player_position").alias("position"),
        _null_if_blank("height").alias("height"),
        when(weight.rlike(WEIGHT_PATTERN), weight.try_cast("int")).alias("weight"),
    )


def _null_if_blank(column: str) -> Column:
    return when(trim(column) != "", col(column))


def get_action_player_ids(actions: DataFrame) -> DataFrame:
    """Return the distinct ``player_id`` values of players who appear in ``actions``."""
    return actions.where(is_player(col("player_id"))).select("player_id").distinct()


def get_action_player_profiles(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Return the profiles of players in ``actions``. Players without a profile are excluded."""
    return players.join(get_action_player_ids(actions), "player_id", "left_semi")


def active_players(
    player_list: DataFrame, players: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return active players with a ``has_profile`` flag and their count of games with actions."""
    profile_flags = players.select("player_id", lit(True).alias("has_profile"))
    appearances = actions.groupBy("player_id").agg(
        count_distinct("game_id").alias("games_with_actions")
    )
    return (
        player_list.where("is_active")
        .select(col("id").alias("player_id"), "first_name", "last_name")
        .join(profile_flags, "player_id", "left")
        .join(appearances, "player_id", "left")
        .fillna({"has_profile": False, "games_with_actions": 0})
    )


def find_players(short_names: DataFrame, player_list: DataFrame) -> DataFrame:
    """Look up each distinct ``player_name`` of the form ``K. Surname`` in the player list.

    A player matches if their last name contains the surname and their first name starts with the
    initial. Unmatched names are kept in the output.
    """
    name = col("search_name")
    search_terms = (
        short_names.select(col("player_name").alias("search_name"))
        .distinct()
        .where((substring(name, 2, 2) == ". ") & (length(name) > 3))
    )
    name_parts = {"initial": substring(name, 1, 1), "surname": substr(name, lit(4))}
    matches = join_on_substring(
        search_terms.withColumns(name_parts),
        player_list.select(
            "id", "last_name", substring("first_name", 1, 1).alias("initial")
        ),
        ["initial"],
        needle="surname",
        haystack="last_name",
    )
    return (
        search_terms.unionByName(
            matches.select("search_name", "id"), allowMissingColumns=True
        )
        .groupBy("search_name")
        .agg(
            count("id").alias("candidates"),
            concat_sorted_ids(collect_list("id")).alias("player_ids"),
        )
    )
