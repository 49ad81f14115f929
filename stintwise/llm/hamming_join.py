"""A multi-index join that finds every pair of signatures within a Hamming distance.

A signature is a string of 8-bit symbols, split into ``chunks``. If two signatures differ in fewer
than ``2 * chunks`` symbols then, by the pigeonhole principle, some chunk has at most one mismatch.
Each signature is therefore indexed by every chunk with each of its symbols masked in turn, so
every such pair collides in at least one bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, explode, expr, lit, substring

from stintwise.llm.groups import deduplicate_groups, with_group_aggregates
from stintwise.llm.stages import StagingWorkspace
from stintwise.llm.tiles import BLOCK_ROWS, build_spanning_edges

# A bucket key is packed into one long: one byte for the masked position and seven for the chunk.
MAX_CHUNK_SYMBOLS = 7
MAX_SYMBOLS = 256

# Index the chunks in several passes to bound the size of shuffle files and per-task hash tables.
_PASSES = 4


@dataclass(frozen=True)
class HammingIndex:
    """Chunk layout of a signature, which determines its length and the maximum search distance."""

    chunks: int
    chunk_symbols: int

    def __post_init__(self) -> None:
        if (
            not 2 <= self.chunk_symbols <= MAX_CHUNK_SYMBOLS
            or not 0 < self.symbols <= MAX_SYMBOLS
        ):
            raise ValueError(f"{self} does not fit the index keys.")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1


def find_hamming_edges(
    signatures: DataFrame,
    index: HammingIndex,
    stages: StagingWorkspace,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``signatures`` has one row per ``node`` (long), with its ``signature`` (binary).
    """

    def find_collisions(pass_offsets: range) -> DataFrame:
        entries = _build_index_entries(signatures, index, pass_offsets)
        aggregates = {"size": count("*")}
        has_collision = col("size") > 1
        collisions = with_group_aggregates(
            entries, ["group"], aggregates, spread_by=["node"], having=has_collision
        )
        return stages.keep(collisions.select("group", "node"))

    chunk_offsets = range(0, index.symbols, index.chunk_symbols)
    pass_results = [
        find_collisions(chunk_offsets[pass_index::_PASSES])
        for pass_index in range(min(_PASSES, index.chunks))
    ]
    # Similar signatures collide in many buckets, so deduplicate buckets with identical members.
    payloads = signatures.select("node", col("signature").alias("payload"))
    members = stages.keep(
        deduplicate_groups(reduce(DataFrame.union, pass_results)).join(payloads, "node")
    )
    return build_spanning_edges(
        members,
        partial(_make_distance_predicate, index.max_distance),
        stages,
        block_rows,
    )


def _build_index_entries(
    signatures: DataFrame, index: HammingIndex, chunk_offsets: range
) -> DataFrame:
    """Emit one row per node and symbol of the given chunks, with the masked chunk as ``group``."""
    width = index.chunk_symbols
    chunk = conv(F.hex(substring("signature", col("first") + 1, width)), 16, 10)
    bucket_key_sql = (
        "shiftleft(bigint(first + blank), 56) | chunk & ~shiftleft(255L, 8 * blank)"
    )
    return (
        signatures.withColumn("first", explode(lit(list(chunk_offsets))))
        .select("node", "first", chunk.cast("long").alias("chunk"))
        .withColumn("blank", explode(lit(list(range(width)))))
        .select(expr(bucket_key_sql).alias("group"), "node")
    )


def _make_distance_predicate(
    distance: int, signatures: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return (
        lambda query, candidates: (symbols[candidates] != symbols[query]).sum(axis=1)
        <= distance
    )
