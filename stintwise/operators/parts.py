"""Repartition actions once so that downstream steps can reuse the partitioning.

Deduplicating versions, joining game dates, excluding stored actions and writing buckets each use a
different key, so each would reshuffle all the text columns. Partitioning by small ranges of game
ids suits them all. The other side of each join is aggregated to one small lookup per partition key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    sequence,
    shiftleft,
    struct,
    try_element_at,
)

from stintwise.functions.bitsets import bit_mask, word_index

# Spark map lookups are linear scans, so cap the number of games per partition key.
MAX_GAMES = 256

# Salt skewed games: action ids are split into blocks, which are assigned to salts round-robin.
_NUM_SALTS = 16
_BLOCK_BITS = 14
_PREFIX = "_part_of_"


@dataclass(frozen=True)
class GamePartitioner:
    """Partition rows by ranges of ``games`` consecutive game ids, salted by ``action_id``.

    There is no map-side deduplication: every version of an action is shuffled to its partition.
    """

    games: int = 16

    @property
    def column(self) -> str:
        """The name of the partition key column."""
        return f"{_PREFIX}{self.games}"

    def deal(self, actions: DataFrame) -> DataFrame:
        """Add the partition key column and repartition by it."""
        return actions.withColumn(self.column, self._part(_action_salt())).repartition(
            self.column
        )

    def of_games(self, partitioned: DataFrame, games: DataFrame) -> DataFrame:
        """Semi join on ``game_id`` without reshuffling ``partitioned``."""
        lookup = self._per_part(games, collect_set("game_id"))
        has_match = array_contains("_found", col("game_id"))
        return self._beside(partitioned, lookup).where(has_match).drop("_found")

    def with_games(self, partitioned: DataFrame, games: DataFrame) -> DataFrame:
        """Left join a table with one row per game without reshuffling ``partitioned``."""
        entry = struct("game_id", struct(*games.drop("game_id").columns))
        unique_games = games.dropDuplicates(["game_id"])
        lookup = self._per_part(unique_games, map_from_entries(collect_list(entry)))
        joined = self._beside(partitioned, lookup).withColumn("_own", _lookup_by_game())
        return joined.select(*partitioned.columns, "_own.*")

    def without(self, partitioned: DataFrame, existing: DataFrame) -> DataFrame:
        """Anti join on ``game_id`` and ``action_id`` without reshuffling ``partitioned``."""

        def collect_map(key: str, value: str) -> Column:
            return map_from_entries(collect_list(struct(key, value))).alias("_found")

        keys = existing.select(
            "game_id", "action_id", self._part(_action_salt()).alias(self.column)
        ).dropna()
        lookup = (
            _build_id_bitmaps(keys, self.column)
            .groupBy(self.column, "game_id")
            .agg(collect_map("word", "bits"))
            .groupBy(self.column)
            .agg(collect_map("game_id", "_found"))
        )
        bits = coalesce(
            try_element_at(_lookup_by_game(), word_index("action_id")), lit(0)
        )
        is_unmatched = bits.bitwiseAND(bit_mask("action_id")).eqNullSafe(0) | isnull(
            "action_id"
        )
        return self._beside(partitioned, lookup).where(is_unmatched).drop("_found")

    def split_a_game(self, partitioned: DataFrame) -> bool:
        """Return whether any game's rows span more than one partition key."""
        split_flags = partitioned.groupBy("game_id").agg(
            F.min(self.column) != F.max(self.column)
        )
        return split_flags.toDF("game_id", "is_split").where("is_split").count() > 0

    def _part(self, salt: Column) -> Column:
        return (
            shiftleft(expr(f"game_id div {self.games}"), _NUM_SALTS.bit_length() - 1)
            + salt
        )

    def _per_part(self, games: DataFrame, agg_expr: Column) -> DataFrame:
        base_key = col(self.column)
        return (
            games.dropna(subset="game_id")
            .groupBy(self._part(lit(0)).alias(self.column))
            .agg(agg_expr.alias("_found"))
            .withColumn(
                self.column, explode(sequence(base_key, base_key + (_NUM_SALTS - 1)))
            )
        )

    def _beside(self, partitioned: DataFrame, lookup: DataFrame) -> DataFrame:
        return partitioned.join(lookup.hint("merge"), self.column, "left")


def get_partitioner_columns(df: DataFrame) -> list[str]:
    """Return the partition key columns added by ``GamePartitioner``, if any."""
    return [name for name in df.columns if name.startswith(_PREFIX)]


def find_games_with_new_actions(actions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each ``game_id`` with an action not in ``existing``. May contain duplicates."""
    existing_bitmaps = (
        _build_id_bitmaps(existing)
        .withColumnRenamed("bits", "known_bits")
        .hint("merge")
    )
    return (
        _build_id_bitmaps(actions)
        .join(existing_bitmaps, ["game_id", "word"], "left")
        .where("known_bits IS NULL OR bits & ~known_bits != 0")
        .select("game_id")
    )


def _build_id_bitmaps(actions: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = actions.groupBy(
        *extra_keys, "game_id", word_index("action_id").alias("word")
    )
    return grouped.agg(bit_or(bit_mask("action_id")).alias("bits"))


def _action_salt() -> Column:
    return expr(f"coalesce(pmod(action_id >> {_BLOCK_BITS}, {_NUM_SALTS}), 0)")


def _lookup_by_game() -> Column:
    return try_element_at("_found", "game_id")
