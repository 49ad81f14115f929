"""Integer range operators: point-in-range joins, range merging and sweep-line aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    dense_rank,
    explode,
    explode_outer,
    expr,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

NUM_RANGE_BUCKETS = 64
BLOCK_BITS = 5
UNBOUNDED = 2**63 - 1


def join_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    *,
    first: str,
    last: str,
    point: str,
    how: str = "inner",
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Join each range to the points with the same key where ``first <= point <= last``.

    A join on the key alone would compare all pairs within a key in one task. Instead, values are
    split into blocks of ``2 ** block_bits``, assigned round-robin to ``NUM_RANGE_BUCKETS`` buckets,
    and joined on key and bucket. A point is compared only with ranges that overlap its bucket and
    a hot key spreads over many tasks, yet even an unbounded range is replicated at most
    ``NUM_RANGE_BUCKETS`` times.

    ``how="left"`` is for aggregates that must keep every range: it adds a row with null point
    columns for each bucket in which a range has no match. ``how="right"`` keeps every point, and
    its output can be grouped by key and ``point_bucket_sql(point)`` without another shuffle.
    """
    blocks = expr(range_blocks_sql(first, last, block_bits))
    key_aliases = {name: f"_{name}" for name in key}
    conditions = [
        *(f"{name} = {alias}" for name, alias in key_aliases.items()),
        in_bucket_sql("_block", point, block_bits),
        f"{point} >= {first} AND {point} <= {last}",
    ]
    # Both sides grow with the data, and compressed files make Spark underestimate their size.
    # Hint a sort-merge join so that neither is broadcast.
    joined = (
        ranges.withColumn("_block", explode_outer(blocks))
        .hint("merge")
        .join(
            points.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
        )
        .drop("_block")
    )
    if how == "right":
        return joined.drop(*key).withColumnsRenamed(
            {alias: name for name, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def range_blocks_sql(first: str, last: str, block_bits: int = BLOCK_BITS) -> str:
    """Return SQL for an array with one block for each bucket that a range overlaps."""
    first_block = f"({first} >> {block_bits})"
    last_block = (
        f"least({last} >> {block_bits}, {first_block} + {NUM_RANGE_BUCKETS - 1})"
    )
    return f"sequence({first_block}, greatest({first_block}, {last_block}))"


def in_bucket_sql(block: str, point: str, block_bits: int = BLOCK_BITS) -> str:
    """Return a SQL predicate that checks whether a point and a block are in the same bucket."""
    return f"pmod({block}, {NUM_RANGE_BUCKETS}) = {point_bucket_sql(point, block_bits)}"


def point_bucket_sql(point: str, block_bits: int = BLOCK_BITS) -> str:
    """Return SQL for a point's bucket number."""
    return f"pmod({point} >> {block_bits}, {NUM_RANGE_BUCKETS})"


def merge_ranges(
    ranges: DataFrame, key: Sequence[str], *, first: str, last: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent inclusive ranges into disjoint ranges.

    Every key keeps at least one row, even if all its ranges are empty.
    """
    window = Window.partitionBy(*key).orderBy(first, last)
    prev_max_end = F.max(last).over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.withColumn("_after_gap", col(first) - 1 > prev_max_end)
        .withColumn("_run", count_if("_after_gap").over(running_window))
        .groupBy(*key, "_run")
        .agg(F.min(first).alias(first), F.max(last).alias(last))
        .drop("_run")
    )


def sweep_active_members(
    intervals: DataFrame, key: Sequence[str], *, member: str, start: str, end: str
) -> DataFrame:
    """Return the active members at every interval boundary for each key.

    Intervals are half-open and must not be empty; duplicates and overlaps are allowed. Returns the
    key, ``instant`` and ``members``, the sorted distinct members active until the next instant. A
    key's last instant has no members.

    Uses a sweep line instead of a range join. Intervals are reduced to a net delta per member and
    instant before the first shuffle. A running sum of the deltas shows when a member is active, and
    only active periods are exploded, so the work is proportional to the output size.
    """
    deltas = array(
        struct(col(start).alias("instant"), lit(1).alias("step")),
        struct(col(end).alias("instant"), lit(-1).alias("step")),
    )
    key_window = Window.partitionBy(*key).orderBy("instant")
    member_window = Window.partitionBy(*key, member).orderBy("instant")
    running_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_active = col("open_spans") > 0
    last_rank = when(is_active, col("next_place") - 1).otherwise(col("place"))
    return (
        intervals.select(*key, member, inline(deltas))
        .groupBy(*key, member, "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("place", dense_rank().over(key_window))
        .withColumns(
            {
                "open_spans": F.sum("step").over(running_window),
                "next_place": lead("place").over(member_window),
            }
        )
        .select(
            *key,
            "instant",
            when(is_active, col(member)).alias("member"),
            explode(sequence("place", last_rank)).alias("covered_place"),
        )
        .groupBy(*key, "covered_place")
        .agg(
            # Rows come only from this boundary and earlier ones, so the max is its own instant.
            F.max("instant").alias("instant"),
            sort_array(collect_list("member")).alias("members"),
        )
        .drop("covered_place")
    )
