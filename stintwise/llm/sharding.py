"""Partition a corpus into size-balanced shards, keeping identical texts in the same shard.

Groups of identical texts are sorted by SHA-256, which also randomizes the corpus order, except that
groups larger than an even share come first. A single global binary search finds the minimum
capacity at which a greedy pass fits them into the shards, and that pass sets the shard boundaries.
Each shard takes at least one group, even if it exceeds the capacity, so an oversized group does not
raise the capacity of the other shards. No contiguous partitioning has a smaller maximum shard size.

The search never collects the full list of groups. It uses aggregates over *buckets* of groups whose
sort keys share a prefix, and has Spark expand only the buckets that contain a shard boundary.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    substring,
    when,
)

from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.groups import count_at_most, salt
from stintwise.llm.stages import StagingWorkspace
from stintwise.sources.scratch import checkpointed

ROW_OVERHEAD = 8
ROWS_PER_FILE = 100_000

# Hex digits in a top-level prefix (about 4,096 buckets), and added per expansion (256 sub-buckets).
_TOP_DIGITS = 3
_OPENING_DIGITS = 2


class PrefixBucket(NamedTuple):
    """Aggregated totals for the groups whose sort keys start with ``prefix``."""

    prefix: str
    size: int
    rows: int
    groups: int


def assign_shards(
    documents: DataFrame, n_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``row_overhead``), ``shard`` and a gapless per-shard ``slot``.

    Minimizes the maximum shard size for the sort order, both overall and among shards with multiple
    groups. Shards are empty only if there are fewer groups than shards.

    Null and empty texts form one group, and long texts are never split. Duplicate rows each get a
    slot, and ids may be null. Other columns are preserved unless they share a name with one of the
    three new columns. Empty input returns no rows.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1.")
    rows = documents.select(
        *alias_passthrough_columns(documents),
        "doc_id",
        sha2(text_or_empty(), 256).alias("digest"),
        salt("doc_id").alias("part"),
        (octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
    )
    with StagingWorkspace(documents.sparkSession) as stages:
        total_size = F.sum("size").alias("size")
        salted_groups = stages.keep(
            rows.groupBy("digest", "part").agg(total_size, count("*").alias("rows"))
        )
        groups = stages.keep(
            salted_groups.groupBy("digest").agg(total_size, F.sum("rows").alias("rows"))
        )
        sort_key = _sort_key(groups, n_shards)
        row_counts = _minimax_row_counts(groups.withColumn("key", sort_key), n_shards)
        offsets = checkpointed(
            _compute_row_offsets(salted_groups.withColumn("key", sort_key))
        )

    shard_starts = lit([0, *accumulate(row_counts[:-1])]).cast("array<long>")
    row_number = F.row_number().over(
        Window.partitionBy("digest", "part").orderBy("doc_id")
    )
    assigned = (
        rows.join(offsets, ["digest", "part"])
        .withColumn("position", col("offset") + row_number - 1)
        .withColumn("shard", count_at_most(shard_starts, n_shards, col("position")) - 1)
        .withColumn("slot", col("position") - get(shard_starts, col("shard")))
    )
    return restore_passthrough_columns(assigned, "size", "shard", "slot")


def write_shards(
    documents: DataFrame, n_shards: int, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new ``path``, partitioned as ``shard=N``.

    Each shard is subpartitioned by slot range (``slot_range=0`` and so on) so that multiple tasks
    can write it. Each range is one Parquet file sorted by slot. Null texts stay null, and empty
    input writes no shards.
    """
    assigned = assign_shards(documents, n_shards)
    with_slot_range = assigned.withColumn(
        "slot_range", expr(f"slot div {rows_per_file}")
    )
    partition_columns = ["shard", "slot_range"]
    sorted_rows = with_slot_range.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "slot"
    )
    sorted_rows.write.partitionBy(partition_columns).parquet(path)


def _sort_key(groups: DataFrame, n_shards: int) -> Column:
    """Return the digest as a sort key, prefixed with a dash so that oversized groups sort first.

    Taken largest first, a group is oversized if it holds at least an even share of the remaining
    bytes. In any other position, it would leave the preceding shard underfilled.
    """
    remaining_size = groups.agg(F.sum("size")).first()[0]
    digest = col("digest")
    oversized = []
    for group in groups.orderBy(desc("size"), digest).take(n_shards - 1):
        if group.size * (n_shards - len(oversized)) < remaining_size:
            break
        oversized.append(group.digest)
        remaining_size -= group.size
    return when(digest.isin(oversized), concat(lit("-"), digest)).otherwise(digest)


def _minimax_row_counts(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the row count of each shard when groups are partitioned in ``key`` order.

    The search assumes that a multi-group bucket can be split at any byte. If no resulting boundary
    relies on this relaxation, no such bucket holds a group above the capacity found, so that
    capacity is the true minimum.
    """
    buckets = _cells(groups, substring("key", 1, _TOP_DIGITS))
    while buckets:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        boundaries = _find_min_capacity_boundaries(buckets, offsets, n_shards)
        split_indices = {
            bisect_right(offsets, boundary) - 1
            for boundary in set(boundaries).difference(offsets)
        }
        if len(buckets) < n_shards:
            split_indices = set(range(len(buckets)))
        # Exact boundaries lie near the estimates, so also expanding adjacent buckets saves passes.
        candidates = {
            bucket
            for index in split_indices
            for bucket in buckets[max(index - 2, 0) : index + 3]
        }
        to_expand = {bucket for bucket in candidates if bucket.groups > 1}
        if not to_expand:
            bounds = _split_largest_shards(
                {0, *(bisect_left(offsets, boundary) for boundary in boundaries)},
                offsets,
                n_shards,
            )
            return [
                sum(bucket.rows for bucket in buckets[start:end])
                for start, end in pairwise(bounds)
            ]
        buckets = sorted(
            {*buckets, *_cells(groups, _extend_prefix(to_expand))} - to_expand
        )
    return []


def _find_min_capacity_boundaries(
    buckets: Sequence[PrefixBucket], offsets: Sequence[int], n_shards: int
) -> list[int]:
    """Return each shard's end byte offset under greedy packing at the minimum feasible capacity."""
    total = offsets[-1]

    def pack_greedily(capacity: int) -> list[int]:
        boundaries, end = [], 0
        for _ in range(n_shards):
            start, end = end, min(end + capacity, total)
            index = bisect_right(offsets, end) - 1
            if end < total and buckets[index].groups == 1:
                end = offsets[index] if offsets[index] > start else offsets[index + 1]
            boundaries.append(end)
        return boundaries

    return pack_greedily(
        bisect_left(
            range(total), total, key=lambda capacity: pack_greedily(capacity)[-1]
        )
    )


def _split_largest_shards(
    bounds: Collection[int], offsets: Sequence[int], n_shards: int
) -> list[int]:
    """Halve the largest shards to fill any unused shards. ``bounds`` are indices into ``offsets``."""
    bounds = sorted(bounds)
    while len(bounds) <= min(n_shards, len(offsets) - 1):
        splittable = (span for span in pairwise(bounds) if span[1] - span[0] > 1)
        start, end = max(
            splittable, key=lambda span: offsets[span[1]] - offsets[span[0]]
        )
        middle = bisect_left(
            offsets, (offsets[start] + offsets[end]) / 2, start + 1, end - 1
        )
        bounds = sorted([*bounds, middle])
    return bounds


def _extend_prefix(buckets: Collection[PrefixBucket]) -> Column:
    """Return a group's sub-bucket prefix, or null if the group is not in any of ``buckets``."""
    return coalesce(
        *(
            when(
                substring("key", 1, prefix_length).isin(
                    [bucket.prefix for bucket in buckets]
                ),
                substring("key", 1, prefix_length + _OPENING_DIGITS),
            )
            for prefix_length in {len(bucket.prefix) for bucket in buckets}
        )
    )


def _cells(groups: DataFrame, prefix: Column) -> list[PrefixBucket]:
    totals = (
        groups.where(prefix.isNotNull())
        .groupBy(prefix)
        .agg(F.sum("size"), F.sum("rows"), count("*"))
    )
    return sorted(PrefixBucket(*row) for row in totals.collect())


def _compute_row_offsets(salted_groups: DataFrame) -> DataFrame:
    """Count the rows preceding each salted group, in earlier buckets and within its own bucket."""
    prefix = substring("key", 1, _TOP_DIGITS)
    # The collected and broadcast data is bounded at one row per top-level bucket.
    buckets = _cells(salted_groups, prefix)
    bucket_ends = pa.table(
        {
            "cell": pa.array([bucket.prefix for bucket in buckets], pa.string()),
            "end": pa.array(accumulate(bucket.rows for bucket in buckets), pa.int64()),
        }
    )
    descending_window = Window.partitionBy("cell").orderBy(desc("digest"), desc("part"))
    return (
        salted_groups.withColumn("cell", prefix)
        .join(
            broadcast(salted_groups.sparkSession.createDataFrame(bucket_ends)), "cell"
        )
        .select(
            "digest",
            "part",
            (col("end") - F.sum("rows").over(descending_window)).alias("offset"),
        )
    )
