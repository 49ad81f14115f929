"""Data quality and cross-feed consistency checks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from stintwise import rules
from stintwise.functions.ids import parse_game_id, is_player, is_team, concat_sorted_ids
from stintwise.operators.running import with_last_non_null
from stintwise.operators.stacking import union_by_name
from stintwise.plans.actions import ACTION_KEY
from stintwise.plans.rotations import TEAM_GAME, spells

# Maximum string column lengths in a strictly typed copy of the store.
TEXT_LIMITS = {"action_clock": 15, "action_description": 200, "player_name": 80}

# The entity that each foreign key check references.
LOOKUPS = {
    "action_game": "game",
    "action_team": "team",
    "action_player": "player",
    "game_home_team": "team",
    "game_away_team": "team",
}


def compute_table_metrics(df: DataFrame) -> DataFrame:
    """Return one row of counts for validating a copy: rows, nulls, empty strings, code points."""
    string_cols = [
        F.col(name) for name, data_type in df.dtypes if data_type == "string"
    ]

    def sum_across_columns(exprs: Iterable[Column]) -> Column:
        row_total = sum((coalesce(expr.cast("long"), lit(0)) for expr in exprs), lit(0))
        return coalesce(F.sum(row_total), lit(0))

    return df.agg(
        count("*").alias("row_count"),
        sum_across_columns(map(isnull, df.columns)).alias("null_cells"),
        sum_across_columns(col == "" for col in string_cols).alias("empty_cells"),
        sum_across_columns(map(length, string_cols)).alias("text_chars"),
    )


def count_feed_values(action_feed: DataFrame, rotation_feed: DataFrame) -> DataFrame:
    """Count rows per action type and spells per team, before and after deduplication."""

    def count_by_value(feed_name: str, df: DataFrame, column: str) -> DataFrame:
        return (
            df.groupBy(df.columns)
            .count()
            .groupBy(
                lit(feed_name).alias("feed"),
                F.col(column).cast("string").alias("feed_value"),
            )
            .agg(F.sum("count").alias("raw_rows"), count("*").alias("distinct_rows"))
        )

    actions = action_feed.select(parse_game_id(), "action_id", "action_type")
    return union_by_name(
        count_by_value("actions", actions, "action_type"),
        count_by_value("rotations", spells(rotation_feed), "team_id"),
    )


def get_game_teams(actions: DataFrame) -> DataFrame:
    """Return the teams that appear in each game's actions. A valid game has exactly two."""
    team_ids = collect_set(when(is_team(F.col("team_id")), F.col("team_id")))
    return (
        actions.select(*TEAM_GAME)
        .distinct()
        .groupBy("game_id")
        .agg(
            size(team_ids).alias("team_count"),
            concat_sorted_ids(team_ids, ",").alias("team_ids"),
        )
    )


def rotation_faults(segments: DataFrame) -> DataFrame:
    """Report, per game and team, when and for how long the on-court player count is not five."""
    return (
        segments.where(F.col("player_count") != rules.LINEUP_SIZE)
        .groupBy(*TEAM_GAME)
        .agg(
            F.min("start_tenths").alias("first_fault_tenths"),
            F.sum(F.col("end_tenths") - F.col("start_tenths")).alias("faulty_tenths"),
            F.min("player_count").alias("fewest_players"),
            F.max("player_count").alias("most_players"),
        )
    )


def clock_faults(actions: DataFrame) -> DataFrame:
    """Find actions whose game time is null (``untimed``) or out of order (``backwards``).

    Each action is compared with the previous timed one. An incorrect clock can match a lineup
    change to the wrong action, which reverses or extends a stint.
    """
    time = F.col("tenths_into_game")
    previous_time = F.col("previous_tenths")
    error_type = when(time.isNull(), "untimed").when(time < previous_time, "backwards")
    return (
        with_last_non_null(
            actions, "previous_tenths", time, key="game_id", order="action_id"
        )
        .select(*ACTION_KEY, error_type.alias("fault"), time, previous_time)
        .dropna(subset="fault")
    )


def score_reconciliation(
    games: DataFrame, actions: DataFrame, stint_stats: DataFrame
) -> DataFrame:
    """Reconcile each team's box score with the point totals from its actions and stints.

    ``feed_gap`` is play-by-play points minus box score points. ``boundary_gap`` is the net points
    double-counted or dropped at stint boundaries.
    """
    sides = array(
        *(
            struct(
                lit(side).alias("side"),
                F.col(f"{side}_team_id").alias("team_id"),
                F.col(f"{side}_score").alias("box_points"),
            )
            for side in ("home", "away")
        )
    )
    action_totals = actions.groupBy(*TEAM_GAME).agg(
        F.sum("points").alias("action_points")
    )
    stint_totals = stint_stats.groupBy(*TEAM_GAME).agg(
        F.sum("points_scored").alias("stint_points")
    )
    return (
        games.select("game_id", inline(sides))
        .join(action_totals, list(TEAM_GAME), "left")
        .join(stint_totals, list(TEAM_GAME), "left")
        .fillna({"action_points": 0})
        .select(
            "game_id",
            "side",
            "team_id",
            "box_points",
            "action_points",
            "stint_points",
            (F.col("action_points") - F.col("box_points")).alias("feed_gap"),
            (F.col("stint_points") - F.col("action_points")).alias("boundary_gap"),
        )
    )


def constraint_violations(
    actions: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count the rows and distinct values that fail each foreign key and string length check."""
    team_id = F.col("team_id")
    player_id = F.col("player_id")
    referenced_ids = union_by_name(
        _count_by_check(
            actions,
            action_game=F.col("game_id"),
            action_team=when(is_team(team_id), team_id),
            action_player=when(is_player(player_id), player_id),
        ),
        _count_by_check(
            games,
            game_home_team=F.col("home_team_id"),
            game_away_team=F.col("away_team_id"),
        ),
    )
    known_ids = union_by_name(
        *(
            df.select(lit(entity).alias("kind"), F.col(f"{entity}_id").alias("value"))
            for entity, df in (("game", games), ("team", teams), ("player", players))
        )
    )
    orphaned_ids = (
        referenced_ids.withColumn("kind", F.col("check_name"))
        .replace(LOOKUPS, subset="kind")
        .join(known_ids, ["kind", "value"], "left_anti")
    )
    length_violations = union_by_name(
        _count_by_check(
            actions,
            **_build_length_checks(
                action_clock="clock", action_description="description"
            ),
        ),
        _count_by_check(players, **_build_length_checks(player_name="player_name")),
    )
    all_checks = actions.sparkSession.range(1).select(
        explode(lit([*LOOKUPS, *TEXT_LIMITS])).alias("check_name")
    )
    return (
        union_by_name(
            all_checks, orphaned_ids.drop("value"), length_violations.drop("value")
        )
        .groupBy("check_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("bad_rows"),
            count("count").alias("bad_values"),
        )
    )


def _build_length_checks(**columns: str) -> dict[str, Column]:
    """Build one expression per check: the column's value if over the length limit, else null."""
    return {
        check: when(length(column) > TEXT_LIMITS[check], F.col(column))
        for check, column in columns.items()
    }


def _count_by_check(df: DataFrame, **checks: Column) -> DataFrame:
    """Count rows per ``check_name`` and non-null ``value`` in a single pass."""
    check_cols = [expr.alias(check) for check, expr in checks.items()]
    unpivoted = df.unpivot([], check_cols, "check_name", "value").dropna()
    return unpivoted.groupBy("check_name", "value").count()
