"""Exact prefix and length filters for a Jaccard threshold (Xiao et al., 2008).

Pages that share a template all have similar signatures, but few are near-duplicates. With a
group's tokens sorted by ascending frequency, two matching sets must share a token in a short prefix
of the smaller set and a longer prefix of the other, while template tokens sort last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, row_number, when, xxhash64

from stintwise.llm.groups import deduplicate_groups, with_group_aggregates
from stintwise.llm.stages import StagingWorkspace

# Lower the threshold slightly so that floating-point rounding can never shorten a prefix.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_candidate_groups(
    token_sets: DataFrame, similarity: float, stages: StagingWorkspace
) -> DataFrame:
    """Return ``group`` and ``node`` rows where every matching cross-family pair shares a group.

    ``token_sets`` holds each ``node`` with its current ``group``, its distinct ``tokens``, and its
    ``family``, the connected component it is already known to belong to.
    """
    size = col("size")
    threshold = similarity * _TOLERANCE_FACTOR

    def in_prefix(overlap: float) -> Column:
        return col("rank") <= size - ceil(overlap * size) + 1

    sized_sets = stages.keep(token_sets).withColumn("size", F.size("tokens"))
    tokens = sized_sets.select(
        "group", "node", "family", "size", explode("tokens").alias("token")
    )
    key_columns = ["group", "token"]
    frequency_window = Window.partitionBy("group", "node").orderBy("frequency", "token")
    prefixes = stages.keep(
        with_group_aggregates(
            tokens, key_columns, {"frequency": count("*")}, spread_by=["node"]
        )
        .withColumn("rank", row_number().over(frequency_window))
        .where(in_prefix(threshold) & (col("frequency") > 1))
    )
    smaller_set_size = when(in_prefix(2 * threshold / (1 + threshold)), size)
    aggregates = {
        "smallest": F.min(smaller_set_size),
        "largest": F.max(smaller_set_size),
        "is_mixed": F.min("family") != F.max("family"),
    }
    candidates = with_group_aggregates(
        prefixes, key_columns, aggregates, spread_by=["node"], having=col("is_mixed")
    )
    length_filtered = candidates.where(
        (size >= col("smallest")) & (threshold * size <= col("largest"))
    )
    return deduplicate_groups(
        stages.keep(
            length_filtered.select(xxhash64(*key_columns).alias("group"), "node")
        )
    )
