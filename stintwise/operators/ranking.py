"""Rank rows globally without sorting them all in a single partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from stintwise.sources.scratch import checkpointed


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, numbered from 1 in ``rank_no``.

    Each task keeps only its local top rows, so at most ``n`` reach the single partition in
    which they are numbered.
    """
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "rank_no", (monotonically_increasing_id() + 1).cast("int")
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a consecutive global rank starting at 1. ``order_by`` must not produce ties.

    Rows are range-partitioned and sorted, and a row's rank is its position in its partition plus
    the sizes of the preceding partitions. The checkpoint pins the sampled range bounds, so that
    the partition sizes remain valid after a task retry.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, so this is small enough to collect and broadcast.
    partition_stats = (
        sorted_df.groupBy("_partition")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .toArrow()
        .sort_by("_partition")
    )
    offsets = partition_stats.append_column(
        "_last_rank", pc.cumulative_sum(partition_stats["_size"])
    )
    return sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_partition"
    ).select(*df.columns, expr("_last_rank - (_last_place - _place)").alias(rank_col))
