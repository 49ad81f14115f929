"""Exact k-means on integer vectors, pruned with a vector approximation file (VA-file).

Each iteration scans only the approximations. A vector is skipped if its distance bounds leave a
single candidate centroid, unchanged since the previous iteration. The rest are fetched from a
bucketed table and compared only with centroids whose bounds overlap. Cluster sums are maintained
incrementally across iterations by applying deltas for reassigned vectors.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    sha2,
    transform,
)

from stintwise.llm.batches import slice_by_size
from stintwise.llm.stages import StagingWorkspace, get_shuffle_partitions
from stintwise.llm.va_file import QuantizationGrid
from stintwise.sources.scratch import checkpointed

CELL_BITS = 6

_COMPONENTS_PER_BATCH = 1 << 20
_MAX_DISTANCE = 2**61
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"
_PARTIAL_SUMS_SCHEMA = "cluster long, sums array<long>"


class Clustering(NamedTuple):
    """The result of k-means: per-vector assignments and per-cluster statistics.

    ``assignments`` holds each ``vec_id`` with its ``cluster`` and squared ``distance``.
    ``clusters`` holds each ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    embeddings_df: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector``.

    Each component becomes ``floor(scale * x)``. Embeddings that are null, have the wrong length, or
    contain a null or non-finite value are dropped.
    """

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    return (
        embeddings_df.select("vec_id", col("embedding").cast("array<double>"))
        .where((F.size("embedding") == dimensions) & forall("embedding", is_finite))
        .select(
            "vec_id", transform("embedding", lambda x: floor(scale * x)).alias("vector")
        )
    )


def sample_initial_centroids(vectors_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return up to ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.

    Null ids sort last, and ties between duplicate ids are broken by vector.
    """
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = vectors_df.select("vector", sample_key.alias("draw")).orderBy(
        asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in sorted_df.take(k)], np.int64)


def k_means(
    vectors_df: DataFrame, centroids: np.ndarray, rounds: int, bits: int = CELL_BITS
) -> Clustering:
    """Run ``rounds`` k-means iterations from the given centroids, then compute final assignments.

    ``vectors_df`` has the output schema of ``quantize_embeddings``. Each iteration assigns every
    vector to its nearest centroid (lowest index on ties) and updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. ``bits`` affects how many vectors are
    fetched, never the result.

    All rows are clustered and returned, including those with null or duplicate ids. Other columns
    are ignored, and empty input returns no assignments. Raises ``ValueError`` if distances could
    overflow 64-bit integers.
    """
    spark = vectors_df.sparkSession
    with StagingWorkspace(spark) as stages:
        row_id = monotonically_increasing_id().alias("place")
        indexed_df = stages.keep(
            vectors_df.select(row_id, col("vec_id").cast("long"), "vector")
        )
        if indexed_df.isEmpty():
            return _summarize_clusters(
                spark.createDataFrame([], _ASSIGNMENT_SCHEMA), centroids
            )
        grid = QuantizationGrid.fit(indexed_df, bits)
        _check_range(grid, centroids, indexed_df.count())
        with _bucketed_table(indexed_df, "place", stages.new_path()) as bucketed_df:
            search = _CentroidSearch(
                grid, stages.keep(_approximate_vectors(indexed_df, grid)), bucketed_df
            )
            totals, prev_centroids = (
                np.zeros((len(centroids), 1 + len(grid.edges)), np.int64),
                None,
            )
            for _ in range(rounds):
                totals += search.moves(prev_centroids, centroids)
                sizes, sums, prev_centroids = totals[:, :1], totals[:, 1:], centroids
                centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
            return _summarize_clusters(
                checkpointed(search.assignments(centroids)), centroids
            )


def find_reassignment_candidates(
    approximations_df: DataFrame,
    grid: QuantizationGrid,
    prev_centroids: np.ndarray | None,
    centroids: np.ndarray,
) -> DataFrame:
    """Return the row id (``place``) of each vector whose cluster may have changed.

    ``before`` and ``now`` list its previous and current candidate centroids. If ``prev_centroids``
    is None, every vector is returned and ``before`` is null.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = grid.lookup_tables(centroids)
        prev_tables = (
            None if prev_centroids is None else grid.lookup_tables(prev_centroids)
        )
        for batch in batches:
            candidates = grid.candidates(batch["cells"], tables)
            prev_candidates = pa.nulls(len(candidates), candidates.type)
            may_change = np.ones(len(candidates), bool)
            if prev_centroids is not None:
                prev_candidates = grid.candidates(batch["cells"], prev_tables)
                may_change = pc.not_equal(
                    _unwrap_singletons(prev_candidates), _unwrap_singletons(candidates)
                ).fill_null(True)
            candidate_batch = pa.record_batch(
                {"place": batch["place"], "before": prev_candidates, "now": candidates}
            )
            yield candidate_batch.filter(may_change)

    return approximations_df.mapInArrow(
        filter_candidates, "place long, before array<int>, now array<int>"
    )


class _CentroidSearch(NamedTuple):
    grid: QuantizationGrid
    approximations: DataFrame
    full: DataFrame

    def moves(
        self, prev_centroids: np.ndarray | None, centroids: np.ndarray
    ) -> np.ndarray:
        """Return the deltas to each cluster's size and component sums after a centroid update."""
        shape = len(centroids), 1 + centroids.shape[1]

        def compute_partial_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            deltas = np.zeros(shape, np.int64)
            for batch in batches:
                vectors = _to_matrix(batch["vector"])
                contributions = np.insert(vectors, 0, 1, axis=1)
                np.add.at(
                    deltas,
                    _find_nearest_centroids(vectors, batch["now"], centroids)[0],
                    contributions,
                )
                if prev_centroids is not None:
                    np.subtract.at(
                        deltas,
                        _find_nearest_centroids(
                            vectors, batch["before"], prev_centroids
                        )[0],
                        contributions,
                    )
            changed_clusters = np.flatnonzero(deltas.any(axis=1))
            sums = pa.array(list(deltas[changed_clusters]), pa.list_(pa.int64()))
            yield pa.record_batch({"cluster": changed_clusters, "sums": sums})

        partials_df = self._fetched(prev_centroids, centroids).mapInArrow(
            compute_partial_deltas, _PARTIAL_SUMS_SCHEMA
        )
        elementwise_sum = expr(
            f"array({', '.join(f'sum(sums[{i}])' for i in range(shape[1]))})"
        )
        deltas = np.zeros(shape, np.int64)
        for cluster, sums in (
            partials_df.groupBy("cluster").agg(elementwise_sum).collect()
        ):
            deltas[cluster] = sums
        return deltas

    def assignments(self, centroids: np.ndarray) -> DataFrame:
        """Return each vector's cluster and squared distance to its centroid."""

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clusters, distances = _find_nearest_centroids(
                    _to_matrix(batch["vector"]), batch["now"], centroids
                )
                columns = {
                    "vec_id": batch["vec_id"],
                    "cluster": clusters,
                    "distance": distances,
                }
                yield pa.record_batch(columns)

        return self._fetched(None, centroids).mapInArrow(
            assign_clusters, _ASSIGNMENT_SCHEMA
        )

    def _fetched(
        self, prev_centroids: np.ndarray | None, centroids: np.ndarray
    ) -> DataFrame:
        candidates_df = find_reassignment_candidates(
            self.approximations, self.grid, prev_centroids, centroids
        )
        return self.full.hint("merge").join(candidates_df, "place")


def _approximate_vectors(vectors_df: DataFrame, grid: QuantizationGrid) -> DataFrame:
    @arrow_udf("binary")
    def quantize_to_cells(vectors: pa.Array) -> pa.Array:
        return grid.approximate(_to_matrix(vectors))

    return vectors_df.select("place", quantize_to_cells("vector").alias("cells"))


@contextmanager
def _bucketed_table(rows: DataFrame, key: str, path: str) -> Iterator[DataFrame]:
    """Yield the rows as a table bucketed by ``key`` to avoid a join shuffle. Drop it on exit."""
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    buckets = get_shuffle_partitions(spark)
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(table_name, format="parquet", path=path)
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _find_nearest_centroids(
    vectors: np.ndarray, candidates: pa.ListArray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest candidate centroid (first on ties) and squared distance."""
    counts = pc.list_value_length(candidates).to_numpy()
    clusters = np.zeros(len(vectors), np.int32)
    distances = np.zeros(len(vectors), np.int64)
    for chunk in slice_by_size(
        counts.astype(np.int64) * vectors.shape[1], _COMPONENTS_PER_BATCH
    ):
        candidate_ids = candidates[chunk].flatten().to_numpy()
        offsets = counts[chunk].cumsum() - counts[chunk]
        diffs = vectors[chunk].repeat(counts[chunk], axis=0) - centroids[candidate_ids]
        candidate_distances = np.einsum("ij,ij->i", diffs, diffs)
        distances[chunk] = np.minimum.reduceat(candidate_distances, offsets)
        min_indices = np.flatnonzero(
            candidate_distances == distances[chunk].repeat(counts[chunk])
        )
        clusters[chunk] = candidate_ids[min_indices[min_indices.searchsorted(offsets)]]
    return clusters, distances


def _unwrap_singletons(lists: pa.ListArray) -> pa.Array:
    """Return the element of each single-element list, and null for longer lists."""
    return pc.if_else(
        pc.equal(pc.list_value_length(lists), 1), pc.list_element(lists, 0), None
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(len(vectors), -1)
    )


def _check_range(
    grid: QuantizationGrid, centroids: np.ndarray, num_vectors: int
) -> None:
    if centroids.shape[1:] != (len(grid.edges),) or not len(centroids):
        raise ValueError(
            "Give at least one centroid, of the same length as the vectors."
        )
    values = np.column_stack([grid.edges[:, 0], grid.edges[:, -1], centroids.T]).astype(
        float
    )
    max_distance = (np.ptp(values, axis=1) ** 2).sum()
    max_sum = np.abs(values).max() * num_vectors
    if max(max_distance, max_sum) > _MAX_DISTANCE:
        raise ValueError(
            "The vectors are too large for exact distances. Use a smaller scale."
        )


def _summarize_clusters(assignments_df: DataFrame, centroids: np.ndarray) -> Clustering:
    totals = (
        assignments_df.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    )
    cluster_stats = {cluster: (size, inertia) for cluster, size, inertia in totals}
    clusters = [
        (cluster, centroid, *cluster_stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<long>, size long, inertia long"
    return Clustering(
        assignments_df, assignments_df.sparkSession.createDataFrame(clusters, schema)
    )
