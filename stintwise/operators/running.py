"""Skew-resistant running aggregates that split each key across multiple tasks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    max_by,
    shiftright,
    when,
)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    key: str,
    order: str,
    block_bits: int = 16,
    total: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Add column ``name`` by aggregating ``value`` over all preceding rows with the same key.

    ``order`` is an integer column that is unique within a key. ``agg_func`` must be able to merge
    its own partial results, like ``F.sum`` and ``F.max``. The first row of each key gets null.

    Rows are split into blocks of ``2 ** block_bits`` order values, one window partition each. Each
    block starts with a seed row holding the aggregate of all preceding blocks. If ``agg_func`` is
    order-dependent, pass an order-independent equivalent as ``total`` to aggregate each block.
    """
    frame = (Window.unboundedPreceding, -1)
    blocks_df = df.withColumns(
        {"_block": shiftright(order, block_bits), "_value": value}
    )
    block_window = Window.partitionBy(key).orderBy("_block").rowsBetween(*frame)
    seeds_df = (
        blocks_df.groupBy(key, "_block")
        .agg((total or agg_func)("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(block_window))
    )
    row_window = (
        Window.partitionBy(key, "_block")
        .orderBy(asc_nulls_first(order))
        .rowsBetween(*frame)
    )
    return (
        blocks_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(row_window))
        .where(col(order).isNotNull())
        .drop("_block", "_value")
    )


def with_last_non_null(
    df: DataFrame, name: str, value: Column, *, key: str, order: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` in the preceding rows of the same key.

    For numeric values, ``max_by`` avoids the sort that ``max`` over an (order, value) struct needs.
    """

    def last_in_block(column: str) -> Column:
        return max_by(column, when(isnotnull(column), col(order)))

    last = partial(F.last, ignorenulls=True)
    return with_preceding_aggregate(
        df, name, last, value, key=key, order=order, total=last_in_block
    )
