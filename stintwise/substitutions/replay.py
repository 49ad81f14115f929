"""Replay logged substitutions from the starting lineups and measure the accuracy of the result."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    floor,
    inline,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stintwise.functions.ids import concat_sorted_ids
from stintwise.operators.ranges import join_ranges
from stintwise.operators.stacking import union_by_name
from stintwise.plans.rotations import TEAM_GAME
from stintwise.sources.scratch import checkpointed

# The range join uses blocks of 1,024 tenths of a second, roughly the length of a typical segment.
_TIME_BLOCK_BITS = 10

# Maximum steps per fold, because a fold copies its accumulator at every step. Two nested folds
# cover a block of ``FOLD_LENGTH ** 2`` steps.
FOLD_LENGTH = 256


def replay_substitutions(
    substitutions: DataFrame, starters: DataFrame, fold_length: int = FOLD_LENGTH
) -> DataFrame:
    """Return the lineup after each substitution for every team that has starters.

    A substitution is ``applied`` if the leaving player is on court and the entering player's id is
    resolved; otherwise the lineup is unchanged. Lineups are not reset between periods.

    Each step depends on the previous one, so a team's substitutions are folded as an array. Very
    large games are split into blocks, each seeded with the final lineup of the previous block.
    """
    passthrough_columns = ("action_id", "period", "tenths_into_game")
    step_index = (
        row_number().over(Window.partitionBy(*TEAM_GAME).orderBy("action_id")) - 1
    )
    steps = sort_array(collect_list(struct(*passthrough_columns, "prev_id", "next_id")))
    blocks = checkpointed(
        substitutions.withColumn("block", floor(step_index / fold_length**2))
        .groupBy(*TEAM_GAME, "block")
        .agg(steps.alias("steps"))
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    lineups = starters.where(size("starters") > 0).withColumnRenamed(
        "starters", "lineup"
    )
    replayed_blocks = []
    for block in range(last_block + 1):
        block_df = blocks.where(col("block") == block).join(lineups, list(TEAM_GAME))
        replayed_blocks.append(
            block_df.withColumn("outcomes", _apply_substitution_steps(fold_length))
        )
        if block < last_block:
            final_lineup = element_at("outcomes", -1)["lineup"].alias("lineup")
            lineups = checkpointed(replayed_blocks[-1].select(*TEAM_GAME, final_lineup))
    return (
        union_by_name(*replayed_blocks)
        .select(*TEAM_GAME, inline(arrays_zip("steps", "outcomes")))
        .select(
            "game_id",
            "steps.action_id",
            "team_id",
            "steps.period",
            "steps.tenths_into_game",
            "outcomes.applied",
            concat_sorted_ids(col("outcomes.lineup")).alias("lineup_after"),
        )
    )


def _apply_substitution_steps(fold_length: int) -> Column:
    """Fold ``steps`` into an array of each step's ``applied`` flag and resulting ``lineup``."""

    def build_outcome(applied: Column, lineup: Column) -> Column:
        return array(struct(applied, lineup)).cast(
            "array<struct<applied boolean, lineup array<long>>>"
        )

    def apply_step(acc: Column, step: Column) -> Column:
        lineup = element_at(acc, -1)["lineup"]
        slot = array_position(lineup, step["prev_id"]).cast("int")
        updated_lineup = concat(
            F.slice(lineup, 1, slot - 1),
            array(step["next_id"]),
            F.slice(lineup, slot + 1, size(lineup)),
        )
        can_apply = (slot > 0) & step["next_id"].isNotNull()
        changed = build_outcome(lit(True), updated_lineup)
        skipped = build_outcome(lit(False), lineup)
        return concat(acc, when(can_apply, changed).otherwise(skipped))

    def apply_chunk(acc: Column, start: Column) -> Column:
        chunk_outcomes = aggregate(
            F.slice("steps", start, fold_length), F.slice(acc, -1, 1), apply_step
        )
        return concat(acc, F.slice(chunk_outcomes, 2, fold_length))

    chunk_starts = sequence(lit(1), size("steps"), lit(fold_length))
    outcomes = aggregate(
        chunk_starts, build_outcome(lit(False), col("lineup")), apply_chunk
    )
    return F.slice(outcomes, 2, size("steps"))


def replay_accuracy(replayed_lineups: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the match rate of replayed lineups against the rotation feed per team and period.

    For simultaneous substitutions, only the lineup after the last one is compared.
    """
    latest_lineups = replayed_lineups.groupBy(
        *TEAM_GAME, "period", "tenths_into_game"
    ).agg(max_by("lineup_after", "action_id").alias("lineup_after"))
    joined_df = join_ranges(
        segments.withColumn("last_tenth", col("end_tenths") - 1),
        latest_lineups,
        TEAM_GAME,
        first="start_tenths",
        last="last_tenth",
        point="tenths_into_game",
        block_bits=_TIME_BLOCK_BITS,
    )
    return (
        joined_df.groupBy("team_id", "period")
        .agg(
            count("*").alias("compared"),
            count_if(col("lineup_after") == col("lineup_hash")).alias("matched"),
        )
        .withColumn("match_share", col("matched") / col("compared"))
    )
