"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
``name`` column). Adjacent ids are then paired and the pairs are assigned ids in the same way, until
each text has a single id. Two texts end with the same id at the same level only if they are equal:
hashes determine partitioning, but are never used to test values for equality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from stintwise.llm.documents import filter_by_row_keys, row_key, text_or_empty
from stintwise.llm.groups import with_group_aggregates
from stintwise.llm.stages import StagingWorkspace, get_shuffle_partitions
from stintwise.sources.scratch import checkpointed

BLOCK_BYTES = 2048

# The most frequent values are salted across tasks. These two settings bound the size of the
# broadcast table that identifies them, and do not affect the result.
_SALTED_VALUES_LIMIT = 65_536
_SALTING_THRESHOLD = 64

# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group texts that are equal after collapsing whitespace, marking the smallest id as kept.

    Returns, for every input row, ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the whitespace-collapsed text) and ``row`` (its ``row_key``).

    Null text is treated as empty, and all empty texts are duplicates of each other. Longer texts
    need more levels. A null id is kept only if its group has no other id. Rows with the same id and
    text all count towards ``group_size`` and get the same result. Other columns are ignored, and
    empty input produces no rows.
    """
    with StagingWorkspace(documents.sparkSession) as stages:
        block_ids = _assign_value_ids(
            _split_into_blocks(documents, block_bytes), stages
        )
        rows = block_ids.where(col("place") == 0).select("row", "digest", "width")
        max_blocks = rows.agg(F.max("width")).first()[0] or 1
        levels = [block_ids]
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(_assign_value_ids(_pair_adjacent_ids(levels[-1]), stages))
        root_ids_by_level = (
            value_ids.where(col("width") == 1).select(
                "row", lit(level).alias("level"), "name"
            )
            for level, value_ids in enumerate(levels)
        )
        root_ids = reduce(DataFrame.unionByName, root_ids_by_level).distinct()
        nulls_last = struct(col("row.doc_id").isNull(), "row")
        grouped = with_group_aggregates(
            stages.keep(rows.join(root_ids, "row")),
            ["level", "name"],
            {"keeper": F.min(nulls_last)["row"], "group_size": count("*")},
            spread_by=["row"],
        )
        return checkpointed(
            grouped.select(
                "row.doc_id",
                col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (col("row") == col("keeper")).alias("kept"),
                col("digest").alias("text_sha256"),
                "row",
            )
        )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with its columns unchanged.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    return filter_by_row_keys(
        documents, find_exact_duplicates(documents, block_bytes).where("kept")
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks indexed by ``place``. The first has the text's digest."""
    text_bytes = collapse_whitespace(text_or_empty()).cast("binary")
    num_blocks = greatest(ceil(length("data") / block_bytes), lit(1)).cast("int")
    return (
        documents.select(row_key().alias("row"), text_bytes.alias("data"))
        .withColumn("width", num_blocks)
        .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
        .select(
            "row",
            "width",
            "place",
            substring("data", col("place") * block_bytes + 1, block_bytes).alias(
                "value"
            ),
            when(col("place") == 0, sha2("data", 256)).alias("digest"),
        )
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Build the next level for texts with multiple ids. A trailing odd id is paired with null."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return (
        value_ids.where(col("width") > 1)
        .groupBy(
            "row",
            shiftright(col("width") + 1, 1).alias("width"),
            shiftright("place", 1).alias("place"),
        )
        .agg(struct(left.alias("left"), right.alias("right")).alias("value"))
    )


def _assign_value_ids(rows: DataFrame, stages: StagingWorkspace) -> DataFrame:
    """Replace ``value`` with ``name``, an integer id shared by rows with equal values.

    Values are hashed into buckets (``lane``), and the id combines the bucket with the value's rank
    in it. A hot value is salted across buckets, gets an id in each, and resolves to the smallest.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = 64 * num_partitions
    hashed = rows.withColumn("route", xxhash64("value"))
    hot_keys = (
        hashed.groupBy("route")
        .count()
        .where(col("count") >= _SALTING_THRESHOLD)
        .orderBy(desc("count"), "route")
        .limit(_SALTED_VALUES_LIMIT)
    )
    is_hot_key = col("count").isNotNull()
    salt = when(is_hot_key, pmod(xxhash64("row", "place"), lit(num_partitions)))
    rank = dense_rank().over(Window.partitionBy("lane").orderBy("value")).cast("long")
    passthrough_columns = [column for column in rows.columns if column != "value"]
    with_ids = stages.keep(
        hashed.join(broadcast(hot_keys), "route", "left")
        .withColumn("lane", pmod(xxhash64("route", salt), lit(num_buckets)))
        .select(
            *passthrough_columns,
            (rank * num_buckets + col("lane")).alias("name"),
            when(is_hot_key, col("value")).alias("spread_value"),
        )
    )
    unsalted = with_ids.where(col("spread_value").isNull()).select(
        *passthrough_columns, "name"
    )
    salted = with_ids.where(col("spread_value").isNotNull())
    canonical_ids = (
        salted.select("spread_value", "name")
        .distinct()
        .select(
            "name",
            F.min("name").over(Window.partitionBy("spread_value")).alias("smallest"),
        )
    )
    remapped = salted.join(canonical_ids, "name").select(
        *passthrough_columns, col("smallest").alias("name")
    )
    return unsalted.unionByName(stages.keep(remapped))
