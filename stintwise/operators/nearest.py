"""As-of join that matches the nearest timestamp in either direction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, when


def join_nearest(
    probes: DataFrame,
    targets: DataFrame,
    *,
    key: str,
    probe_time: str,
    target_time: str,
    target_id: str,
    dealt_by: Sequence[str] = (),
    shrunk: bool = False,
) -> DataFrame:
    """Match each probe to the nearest target in time with the same key, with no distance limit.

    Adds ``nearest_id`` and ``nearest_offset`` (the target's time minus the probe's), both null
    where the key has no target with a non-null time. Ties go to the lowest id in either direction.

    Avoids a pairwise join. Targets are first deduplicated to one row per timestamp, so their count
    per key is bounded by its distinct timestamps. One sorted window pass then finds each probe's
    previous and next target. If the targets are already partitioned, pass the partition columns as
    ``dealt_by`` to deduplicate within them without a shuffle. Set ``shrunk`` to skip that
    aggregation when the targets already have only a few rows per timestamp.
    """
    time = col(target_time).alias(probe_time)
    candidates = targets.select(*dealt_by, key, time, col(target_id).alias("_id"))
    if not shrunk:
        candidates = candidates.groupBy(*dealt_by, key, probe_time).agg(
            F.min("_id").alias("_id")
        )
    candidates = candidates.where(col(probe_time).isNotNull()).withColumn(
        "_is_target", lit(True)
    )
    window = Window.partitionBy(key).orderBy(probe_time, "_id")
    events = probes.unionByName(candidates, allowMissingColumns=True).repartition(key)
    events = events.withColumn("_time", when(col("_is_target"), col(probe_time)))
    if dealt_by or shrunk:
        is_duplicate = lag("_time").over(window) == col("_time")
        events = events.withColumn("_is_repeat", is_duplicate).where(
            "_is_repeat IS NOT TRUE"
        )
    neighbour_cols = {
        f"_{func}{name}": expr(f"{func}({name}) IGNORE NULLS").over(window)
        for func in ("lag", "lead")
        for name in ("_id", "_time")
    }
    prev_offset = expr(f"_lag_time - {probe_time}")
    next_offset = expr(f"_lead_time - {probe_time}")
    next_wins_tie = (next_offset == -prev_offset) & expr("_lead_id < _lag_id")
    use_next = prev_offset.isNull() | (next_offset < -prev_offset) | next_wins_tie
    return (
        events.withColumns(neighbour_cols)
        .where(col("_time").isNull())
        .select(
            *probes.columns,
            when(use_next, col("_lead_id"))
            .otherwise(col("_lag_id"))
            .alias("nearest_id"),
            when(use_next, next_offset).otherwise(prev_offset).alias("nearest_offset"),
        )
    )
