"""Connect matching members of each group without materializing all pairs or collecting large groups.

Each task computes a spanning forest for one *tile* of bounded size at a time. A small group fits in
one tile. A large group is split into blocks with a few pivots replicated to all of them, which
connects most of a near-duplicate cluster in one linear pass. Only members outside the largest
component are then compared with the rest of the group, block by block. This preserves connectivity
while keeping the cost of a very large cluster linear. If many members remain outside it, an
optional exact candidate filter first splits their group into smaller ones.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from stintwise.llm.batches import iter_rows
from stintwise.llm.groups import join_salted, used_salts, with_group_aggregates
from stintwise.llm.stages import StagingWorkspace
from stintwise.sources.schemas import LONG, build_schema

# Takes a tile's payloads and returns a function that flags the candidates matching a given member.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Takes members labelled with their current component (``family``) and returns them in smaller
# groups. Every matching pair from different components must share at least one of those groups.
CandidateFilter = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20
_NUM_PIVOTS = 8
# Up to this many remaining blocks, block comparison is cheaper than filtering. Both are exact.
_SMALL_GROUP_MAX_BLOCKS = 2
_EDGE_COLUMNS = ["group", "tile", "room", "ahead", "node", "other"]


def build_spanning_edges(
    members: DataFrame,
    comparer: Comparer,
    stages: StagingWorkspace,
    block_rows: int = BLOCK_ROWS,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all matching pairs.

    ``members`` must have long ``group`` and ``node`` columns and a binary ``payload`` column.
    """
    row_bytes = greatest(length("payload"), lit(BLOCK_BYTES // block_rows))
    members = members.withColumn("room", row_bytes)
    aggregates = {"size": F.count("*"), "blocks": _num_blocks_for_bytes(F.sum("room"))}
    tile_ids = when(col("pivot"), _all_buckets(col("blocks"))).otherwise(
        array(_hash_bucket("blocks"))
    )
    blocks = (
        with_group_aggregates(members, ["group"], aggregates, spread_by=["node"])
        .withColumn("pivot", _node_hash_fraction() * col("size") < _NUM_PIVOTS)
        .withColumn("tile", explode(tile_ids))
    )
    edge_schema = build_schema(**dict.fromkeys(_EDGE_COLUMNS, LONG))
    block_edges = stages.keep(
        _in_tiles(blocks, "pivot").mapInArrow(
            partial(_build_spanning_forests, comparer), edge_schema
        )
    )
    edges = block_edges.select("node", "other")
    if block_edges.where(col("tile") > 0).isEmpty():
        return edges

    flagged = stages.keep(_flag_largest_component(block_edges))
    fragmented = flagged.where(col("loose_blocks") > _SMALL_GROUP_MAX_BLOCKS)
    if candidate_filter and not fragmented.isEmpty():
        subgroups = stages.keep(
            candidate_filter(fragmented.join(members, ["group", "node"]))
        )
        edges = edges.union(
            build_spanning_edges(subgroups, comparer, stages, block_rows)
        )
        flagged = flagged.where(col("loose_blocks") <= _SMALL_GROUP_MAX_BLOCKS)
    return edges.union(
        _compare_across_blocks(flagged.join(members, ["group", "node"]), comparer)
    )


def _compare_across_blocks(members: DataFrame, comparer: Comparer) -> DataFrame:
    """Compare each block outside the largest component with every other block in its group."""
    in_largest = col("tied")
    num_remaining = col("loose_blocks")
    block = when(in_largest, num_remaining + _hash_bucket("tied_blocks")).otherwise(
        _hash_bucket("loose_blocks")
    )
    partners = _all_buckets(
        when(in_largest, num_remaining).otherwise(num_remaining + col("tied_blocks"))
    )
    block_pairs = members.withColumn("partner", explode(partners)).withColumn(
        "tile", shiftleft(least(block, "partner"), 32) + greatest(block, "partner")
    )
    return _in_tiles(block_pairs, "tied").mapInArrow(
        partial(_find_new_edges, comparer), "node long, other long"
    )


def _flag_largest_component(block_edges: DataFrame) -> DataFrame:
    """Return the members of unresolved groups, with ``tied`` marking the largest component."""
    largest = F.max(struct("room", "other"))
    unresolved_groups = (
        block_edges.groupBy("group", "other")
        .agg(
            F.sum("room").alias("room"),
            F.max("tile").alias("tile"),
            used_salts("node").alias("_salts"),
        )
        .groupBy("group")
        .agg(
            largest["other"].alias("root"),
            _num_blocks_for_bytes(largest["room"]).alias("tied_blocks"),
            _num_blocks_for_bytes(F.sum("room") - largest["room"]).alias(
                "loose_blocks"
            ),
            F.max("tile").alias("last_tile"),
            bit_or("_salts").alias("_salts"),
        )
        .where("last_tile > 0 AND loose_blocks > 0")
    )
    return (
        join_salted(block_edges, unresolved_groups, ["group"], ["node"])
        .groupBy("group", "node", "tied_blocks", "loose_blocks")
        .agg(
            F.max(col("other") == col("root")).alias("tied"),
            F.min("other").alias("family"),
        )
    )


def _num_blocks_for_bytes(num_bytes: Column) -> Column:
    return ceil(num_bytes / BLOCK_BYTES)


def _node_hash_fraction() -> Column:
    """Hash ``node`` to [0, 1], so overlapping groups choose pivots and roots consistently."""
    return xxhash64("node") / 2.0**64 + 0.5


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64("node", lit(count)), col(count))


def _all_buckets(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _in_tiles(placed: DataFrame, ahead: str) -> DataFrame:
    """Repartition and sort by tile. Rows flagged in column ``ahead`` sort first and become roots."""
    return (
        placed.repartition("group", "tile")
        .sortWithinPartitions(
            "group", "tile", desc(ahead), _node_hash_fraction(), "node"
        )
        .select("group", "tile", "room", ahead, "node", "payload")
    )


def _build_spanning_forests(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each member of a tile to the first member of its connected component."""

    def iter_tile_edges() -> Iterator[np.ndarray]:
        for _, members in groupby(iter_rows(batches), itemgetter(0, 1)):
            *metadata, nodes, payloads = zip(*members)
            roots = _find_component_roots(len(nodes), comparer(payloads))
            yield np.array([*metadata, nodes, np.array(nodes)[roots]])

    for chunk in batched(iter_tile_edges(), 256):
        yield pa.record_batch(list(np.hstack(chunk)), _EDGE_COLUMNS)


def _find_new_edges(
    comparer: Comparer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges, skipping self-loops and members already in the largest component."""
    is_new = (pc.field("ahead") == 0) & (pc.field("node") != pc.field("other"))
    for edges in _build_spanning_forests(comparer, batches):
        yield from pa.table(edges).filter(is_new).select(["node", "other"]).to_batches()


def _find_component_roots(
    size: int, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each member's component root by graph search, comparing only with unvisited members."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots
