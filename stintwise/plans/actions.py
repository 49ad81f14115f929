"""Normalize and deduplicate the play-by-play into one row per action, with game clock columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from stintwise import rules
from stintwise.functions import clock
from stintwise.functions.ids import parse_game_id, is_team
from stintwise.operators.filters import where_at_least, where_equal
from stintwise.operators.latest import latest_numbers, latest_rows
from stintwise.operators.parts import GamePartitioner, get_partitioner_columns

ACTION_KEY = ("game_id", "action_id")
ACTION_COLUMNS = (
    *ACTION_KEY,
    "period",
    "clock",
    "player_id",
    "player_name",
    "team_id",
    "description",
    "action_type",
    "action_subtype",
    "shot_value",
    "shot_result",
)
CLOCK_COLUMNS = (
    "seconds_left_in_period",
    "tenths_into_game",
    "seconds_into_game",
    "seconds_left_in_game",
)
FACT_COLUMNS = (
    "period",
    "tenths_left_in_period",
    "tenths_into_game",
    "team_id",
    "player_id",
    "points",
    "is_field_goal",
    "is_free_throw",
    "is_rebound",
    "is_turnover",
    "is_substitution",
)

_LEFT_IN_PERIOD = "tenths_left_in_period"


def normalize_action_feed(action_feed: DataFrame) -> DataFrame:
    """Map every feed record to the stored column names. Also supports streaming DataFrames."""
    normalized_df = action_feed.select(
        parse_game_id(),
        "action_id",
        col("period_num").alias("period"),
        "clock",
        col("person_id").alias("player_id"),
        col("player_name").alias("surname"),
        col("player_name_i").alias("player_name"),
        "team_id",
        "description",
        "action_type",
        col("sub_type").alias("action_subtype"),
        "shot_value",
        "shot_result",
        "fetched_at",
    )
    return _with_facts(normalized_df)


def current_actions(
    action_feed: DataFrame,
    partitioner: GamePartitioner | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return the latest version of each action, with its values unchanged.

    The output has ``ACTION_COLUMNS``, ``surname``, ``fetched_at`` and the columns added by
    ``with_derived_columns``. Spark prunes unused columns. With ``partitioner``, a single shuffle
    both deduplicates and partitions the rows. ``where`` keeps only the actions whose latest version
    matches, and keeps the text of non-matching records out of the sorts.
    """
    versions_df = normalize_action_feed(action_feed)
    if partitioner is None:
        return _with_seconds(latest_rows(versions_df, ACTION_KEY, where=where))
    latest_df = latest_rows(
        partitioner.deal(versions_df), (partitioner.column, *ACTION_KEY), where=where
    )
    return with_derived_columns(latest_df)


def action_facts(
    action_feed: DataFrame, partitioner: GamePartitioner | None = None
) -> DataFrame:
    """Return the key and ``FACT_COLUMNS`` of ``current_actions``, enough for most plans.

    Strings are reduced to numbers and flags before deduplication, so no text is shuffled.
    """
    versions_df = normalize_action_feed(action_feed).select(
        *ACTION_KEY, *FACT_COLUMNS, "fetched_at"
    )
    if partitioner is None:
        return latest_numbers(versions_df, ACTION_KEY)
    return latest_numbers(
        partitioner.deal(versions_df), (partitioner.column, *ACTION_KEY)
    )


def get_action_times_and_players(facts: DataFrame) -> DataFrame:
    """Reduce action facts to what game validation, player lookup and stint building need.

    Each row has either a ``tenths_into_game``, or a ``team_id`` and ``player_id``, plus the first
    ``action_id`` with those values. Pre-partitioned facts are aggregated without a shuffle.
    """
    null = lit(None).cast("long")
    time_struct = struct(
        "tenths_into_game", null.alias("team_id"), null.alias("player_id")
    )
    player_struct = struct(null.alias("tenths_into_game"), "team_id", "player_id")
    partition_cols = get_partitioner_columns(facts)
    return (
        facts.select(
            *partition_cols, *ACTION_KEY, inline(array(time_struct, player_struct))
        )
        .groupBy(*partition_cols, "game_id", "tenths_into_game", "team_id", "player_id")
        .agg(F.min("action_id").alias("action_id"))
        .drop(*partition_cols)
    )


def select_scoring_facts(facts: DataFrame) -> DataFrame:
    """Select the time and shot columns of ``action_facts`` so that consumers share one shuffle.

    Spark only reuses an exchange between identical plans. These filters drop no rows, but they stop
    the optimizer from pruning columns and null keys differently for each consumer.
    """
    scoring_cols = ["tenths_into_game", "team_id", "points", "is_field_goal"]
    keyed_df = facts.where("game_id IS NOT NULL AND action_id IS NOT NULL")
    return keyed_df.select(*ACTION_KEY, *scoring_cols).dropna(
        how="all", subset=scoring_cols
    )


def with_derived_columns(actions: DataFrame) -> DataFrame:
    """Add the ``CLOCK_COLUMNS``, ``FACT_COLUMNS`` and ``substitution_text`` to stored actions.

    Time columns are null for actions with a malformed clock or period.
    """
    return _with_seconds(_with_facts(actions))


def _with_facts(actions: DataFrame) -> DataFrame:
    action_type = col("action_type")
    made_shot_value = when(col("shot_result") == rules.MADE_RESULT, col("shot_value"))
    is_substitution = action_type == rules.SUBSTITUTION_TYPE
    timed_df = actions.withColumn(
        _LEFT_IN_PERIOD, clock.tenths_left_in_period("period", "clock")
    )
    return timed_df.withColumns(
        {
            "tenths_into_game": clock.tenths_into_game("period", _LEFT_IN_PERIOD),
            "points": coalesce(made_shot_value, lit(0)).cast("long"),
            "is_field_goal": action_type.isin(*rules.FIELD_GOAL_TYPES),
            "is_free_throw": action_type == rules.FREE_THROW_TYPE,
            "is_rebound": action_type == rules.REBOUND_TYPE,
            "is_turnover": action_type == rules.TURNOVER_TYPE,
            "is_substitution": is_substitution,
            "substitution_text": when(is_substitution, col("description")),
        }
    )


def _with_seconds(actions: DataFrame) -> DataFrame:
    tenths_left_in_game = clock.tenths_left_in_game("period", _LEFT_IN_PERIOD)
    return actions.withColumn("tenths_left_in_game", tenths_left_in_game).withColumns(
        {
            "seconds_left_in_period": col(_LEFT_IN_PERIOD) / rules.TENTHS_PER_SECOND,
            "seconds_into_game": clock.tenths_to_seconds("tenths_into_game"),
            "seconds_left_in_game": clock.tenths_to_seconds("tenths_left_in_game"),
        }
    )


def is_untyped() -> Column:
    """Return a predicate that is true when ``action_type`` is an empty string."""
    return col("action_type") == ""


def untyped_actions(actions: DataFrame) -> DataFrame:
    """Return actions with an empty ``action_type``, which is how blocks and steals are logged."""
    return actions.where(is_untyped())


def get_most_active_team(actions: DataFrame) -> DataFrame:
    """Return at most one row: the ``team_id`` with the most actions, ties broken by lowest id."""
    counts_df = actions.where(is_team(col("team_id"))).groupBy("team_id").count()
    return counts_df.orderBy(desc("count"), "team_id").limit(1).select("team_id")


def filter_actions(
    actions: DataFrame,
    *,
    period: int | None = None,
    min_period: int | None = None,
    team_id: int | Column | None = None,
    action_id: int | None = None,
) -> DataFrame:
    """Return the actions whose latest version matches all given filters.

    Season and game filters are applied when the ``League`` is created, before any action is read.
    """
    filtered_df = where_equal(
        actions, period=period, team_id=team_id, action_id=action_id
    )
    return where_at_least(filtered_df, period=min_period)
