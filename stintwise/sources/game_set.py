"""A distributed set of game ids for filtering feeds and tables."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, lit, pmod

from stintwise import rules
from stintwise.functions.bitsets import bit_mask, word_index
from stintwise.functions.ids import parse_game_id
from stintwise.operators.running import with_preceding_aggregate
from stintwise.sources.schemas import TEXT
from stintwise.sources.scratch import checkpointed

# Maximum number of id ranges in the pushdown filter. Affects performance only, not final results.
SCAN_RANGES = 32

# Maximum number of 64-bit words in the bitmap filter. Prime, so that id sequences rarely collide.
BITMAP_FILTER_WORDS = 131_071

_ID_UPPER_BOUND = 2**62


class GameSet:
    """The distinct game ids in a DataFrame.

    The ids stay distributed, and a semi join selects matching rows. Before the join, a pushdown
    filter excludes the largest gaps between ids, so that Parquet scans skip most other games.
    """

    def __init__(self, df: DataFrame):
        self.ids = df.select(parse_game_id()).distinct()

    @classmethod
    def pinned(cls, df: DataFrame) -> Self:
        """Create a set with eagerly checkpointed ids, so that the source is never rescanned."""
        return cls(checkpointed(cls(df).ids))

    def __bool__(self) -> bool:
        return bool(self._ranges)

    def may_have(self, start: int, end: int) -> bool:
        """Return whether the set may contain an id in ``[start, end)``, with no false negatives."""
        return any(low < end and start <= high for low, high in self._ranges)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to exactly these games. ``game_id`` may be numeric or a zero-padded string."""
        join_condition = col("game_id").cast("long") == col("wanted_id")
        return self.prefilter(df).join(
            self.ids.toDF("wanted_id"), join_condition, "left_semi"
        )

    def sieve(self, df: DataFrame) -> DataFrame:
        """Filter to these games without shuffling the input, allowing rare false positives.

        ``restrict`` shuffles the input when there are too many ids to broadcast. This method hashes
        the ids into a bounded-size bitmap, which can always be broadcast.
        """

        def get_bitmap_slot(column: str) -> Column:
            return pmod(word_index(column), lit(BITMAP_FILTER_WORDS))

        ids_by_slot = self.ids.groupBy(get_bitmap_slot("game_id").alias("_slot"))
        bitmap = ids_by_slot.agg(bit_or(bit_mask("game_id")).alias("_bits"))
        is_bit_set = col("_bits").bitwiseAND(bit_mask("_game")) != 0
        return (
            self.prefilter(df)
            .withColumn("_game", parse_game_id())
            .join(
                broadcast(bitmap),
                (get_bitmap_slot("_game") == col("_slot")) & is_bit_set,
                "left_semi",
            )
            .drop("_game")
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Apply only the pushdown range filter, which keeps these games and possibly others."""
        game_id = col("game_id")
        is_padded = df.schema["game_id"].dataType == TEXT

        def build_range_predicate(*bounds: int) -> Column:
            low, high = (
                str(n).zfill(rules.GAME_ID_DIGITS) if is_padded else n for n in bounds
            )
            return game_id == low if low == high else game_id.between(low, high)

        return df.where(
            _balanced_or([build_range_predicate(*bounds) for bounds in self._ranges])
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """Inclusive id ranges that cover the set, split at the largest gaps between ids."""
        sentinel = self.ids.sparkSession.range(
            _ID_UPPER_BOUND, _ID_UPPER_BOUND + 1, numPartitions=1
        )
        ids = self.ids.union(sentinel).withColumn("all", col("game_id").isNotNull())
        gaps = with_preceding_aggregate(
            ids, "previous", F.max, col("game_id"), key="all", order="game_id"
        )
        gap_size = coalesce(col("game_id") - col("previous"), lit(_ID_UPPER_BOUND))
        largest_gaps = (
            gaps.where(gap_size > 1)
            .orderBy(gap_size.desc(), "game_id")
            .take(SCAN_RANGES + 1)
        )
        largest_gaps.sort(key=lambda gap: gap.game_id)
        return [
            (gap.game_id, next_gap.previous)
            for gap, next_gap in zip(largest_gaps, largest_gaps[1:])
        ]


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which Parquet handles far better than a chain."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
