"""Test pruned k-means against brute-force k-means, which computes all vector-centroid distances."""

import hashlib

import numpy as np
import pytest

from stintwise.llm import queries
from stintwise.llm.clustering import (
    sample_initial_centroids,
    k_means,
    find_reassignment_candidates,
    quantize_embeddings,
)
from stintwise.llm.va_file import QuantizationGrid
from tests.llm.corpora import sort_rows, collect_sorted_rows, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def brute_force(
    vectors: np.ndarray, centroids: np.ndarray, num_iterations: int
) -> tuple[list, ...]:
    """Run Lloyd's algorithm and return the final assignments, squared distances and centroids."""
    centroids = centroids.copy()
    for _ in range(num_iterations):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = vectors[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    distances = squared_distances(vectors, centroids)
    return (
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
        centroids.tolist(),
    )


def make_blobs(num_vectors: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate vectors clustered around eight centres and return (vectors, centres)."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (8, 10))
    return (
        centres[rng.integers(8, size=num_vectors)]
        + rng.integers(-99, 99, (num_vectors, 10)),
        centres,
    )


def create_vector_df(spark, vectors: np.ndarray):
    return table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_bounds_contain_exact_distances(spark, bits):
    vectors, centres = make_blobs(500)
    grid = QuantizationGrid.fit(create_vector_df(spark, vectors), bits)
    cells = grid.approximate(vectors)
    assert len(cells[0].as_py()) == -(-10 * bits // 8)
    lower, upper = grid.intervals(cells, grid.lookup_tables(centres))
    exact = squared_distances(vectors, centres) - squared_distances(
        vectors, np.sort(centres, axis=0)[[4]]
    )
    assert (lower <= exact).all() and (exact <= upper).all()


def test_pruning_skips_most_vectors_without_missing_reassignments(spark):
    vectors, centres = make_blobs(1000)
    old_centroids = np.vstack([centres, centres[0] + 9999])
    new_centroids = np.vstack([centres, centres[0] + 50])
    grid = QuantizationGrid.fit(create_vector_df(spark, vectors), 6)
    cells = list(enumerate(grid.approximate(vectors).to_pylist()))
    approximations_df = spark.createDataFrame(cells, "place long, cells binary")
    candidates = {
        row.place
        for row in find_reassignment_candidates(
            approximations_df, grid, old_centroids, new_centroids
        ).collect()
    }
    is_reassigned = squared_distances(vectors, old_centroids).argmin(
        1
    ) != squared_distances(vectors, new_centroids).argmin(1)
    assert set() < set(np.flatnonzero(is_reassigned)) <= candidates
    assert len(candidates) < 200


def test_matches_brute_force_with_ties_duplicates_null_ids_and_empty_clusters(spark):
    vectors = np.random.default_rng(2).integers(-3, 3, (300, 3))
    vectors[:100] = vectors[0]
    ids = [None, None, *(i // 2 for i in range(298))]
    initial_centroids = np.vstack([vectors[[0, 0, 100, 101, 102]], [[90, 90, 90]]])
    vectors_df = table(spark, list(zip(ids, vectors.tolist())), VECTOR_SCHEMA)
    result = k_means(
        vectors_df.selectExpr("*", "1 AS cluster", "2 AS cells"),
        initial_centroids,
        rounds=3,
        bits=2,
    )

    labels, distances, centroids = brute_force(vectors, initial_centroids, 3)
    assert collect_sorted_rows(result.assignments, "*") == sort_rows(
        zip(ids, labels, distances)
    )
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids)
    )
    assert collect_sorted_rows(
        result.clusters.where("cluster = 5"), "size", "inertia"
    ) == [(0, 0)]
    assert not spark.catalog.listTables(pattern="bucketed_*")


def test_only_complete_finite_embeddings_are_quantized_and_sampled(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    rows = [(None, [0.0, 0.0]), (1, [-0.1, 0.3]), *enumerate(invalid_embeddings, 2)]
    vectors_df = quantize_embeddings(
        table(spark, rows, "vec_id long, embedding array<float>"), 2, scale=4
    )
    assert collect_sorted_rows(vectors_df, "*") == [(1, [-1, 1]), (None, [0, 0])]
    assert sample_initial_centroids(vectors_df, 5, seed=2).tolist() == [[-1, 1], [0, 0]]


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.centroid_clusters(spark, str(tmp_path)).collect() == []


def test_rejects_distances_that_overflow_int64(spark):
    vectors = np.array([[2**40], [-(2**40)]])
    with pytest.raises(ValueError, match="too large"):
        k_means(create_vector_df(spark, vectors), vectors, rounds=1)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sample_dir = str(data_dir / "sf0.01")
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    rows.sort(key=lambda row: sha256_hex(f"2:{row.vec_id}"))
    vectors = np.floor(256 * np.array([row.embedding for row in rows])).astype(np.int64)
    labels, distances, centroids = brute_force(vectors, vectors[:40], 5)
    inertia = np.bincount(labels, distances).astype(int).tolist()
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    assert collect_sorted_rows(
        queries.centroid_clusters(spark, sample_dir), "*"
    ) == sort_rows(
        (
            row.vec_id,
            cluster,
            distance,
            inertia[cluster],
            sum(distances),
            digests[cluster],
        )
        for row, cluster, distance in zip(rows, labels, distances)
    )
