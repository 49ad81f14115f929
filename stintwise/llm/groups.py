"""Skew-tolerant group aggregations and lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    call_function,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

# One salt per bit of a long, so that a set of salts fits in a bitmask.
NUM_SALTS = 64


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt below ``NUM_SALTS`` that spreads a group's rows across tasks."""
    return pmod(xxhash64(lit("salt"), *columns), lit(NUM_SALTS)).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, groups use map-side aggregation
    and are joined back with a salt derived from ``spread_by``. Aggregates are replicated only to
    the salts their group uses, so small groups add no overhead. Keys must not be null.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = rows.groupBy(*keys).agg(*agg_exprs, used_salts(*spread_by).alias("_salts"))
    return join_salted(
        rows, groups if having is None else groups.where(having), keys, spread_by
    )


def used_salts(*spread_by: str) -> Column:
    """Aggregate the salts used by a group's rows into a 64-bit bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), salt(*spread_by)))


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join of ``rows`` and ``groups``.

    ``groups`` must have one row per group, with its ``used_salts`` bitmask in ``_salts``.
    """
    active_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda bit: getbit("_salts", bit) == 1
    )
    replicated_groups = groups.withColumn("_salt", explode(active_salts)).drop("_salts")
    return (
        rows.withColumn("_salt", salt(*spread_by))
        .join(replicated_groups, [*keys, "_salt"])
        .drop("_salt")
    )


def deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep the ``group`` and ``node`` rows of one group per distinct node set, dropping singletons."""
    fingerprint = struct(bit_xor(xxhash64("node")), F.min("node"), F.max("node"))
    distinct_groups = (
        members.groupBy("group")
        .agg(
            fingerprint.alias("roll"),
            F.count("*").alias("size"),
            used_salts("node").alias("_salts"),
        )
        .where("size > 1")
        .groupBy("roll", "size", "_salts")
        .agg(F.min("group").alias("group"))
    )
    return join_salted(
        members, distinct_groups.select("group", "_salts"), ["group"], ["node"]
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of size ``length`` by binary search."""
    strides = array(*(lit(1 << bit) for bit in range(length.bit_length(), -1, -1)))

    def advance(count: Column, stride: Column) -> Column:
        can_advance = try_element_at(sorted_array, count + stride) <= value
        return when(can_advance, count + stride).otherwise(count)

    return F.aggregate(strides, lit(0), advance)
