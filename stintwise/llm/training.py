"""Shared utilities for the kernel classifiers: bounded sampling and the Nystrom feature map."""

import math
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, octet_length, pmod, row_number, xxhash64


def sample_per_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample at most ``rows_per_label`` rows for each ``label``, ranked by ``draw``.

    Each label is split into buckets with equal quotas, so no single task processes all its rows.
    """
    num_buckets = math.isqrt(rows_per_label)
    window = Window.partitionBy("label", pmod("draw", lit(num_buckets))).orderBy("draw")
    ranked = df.withColumn("rank", row_number().over(window))
    return ranked.where(col("rank") <= rows_per_label // num_buckets).drop("rank")


def sample_within_byte_budget(
    df: DataFrame, rows_per_label: int, total_bytes: int
) -> DataFrame:
    """Return a deterministic sample of at most ``rows_per_label`` full texts for each ``label``.

    ``total_bytes`` is split evenly across labels. Texts are deduplicated, and any text larger than
    the per-label budget is skipped.
    """
    hashed = df.select("label", "text", xxhash64("label", "text").alias("draw"))
    sizes = hashed.select("label", "draw", octet_length("text")).distinct()
    candidates = sorted(sample_per_label(sizes, rows_per_label).collect())
    budget = total_bytes // max(len({row.label for row in candidates}), 1)

    def iter_selected_hashes() -> Iterator[int]:
        for _, label_rows in groupby(
            (row for row in candidates if row[2] <= budget), itemgetter(0)
        ):
            _, hashes, lengths = zip(*label_rows)
            yield from (
                h for h, total in zip(hashes, accumulate(lengths)) if total <= budget
            )

    hash_literals = ", ".join(["NULL", *(f"{h}L" for h in iter_selected_hashes())])
    return hashed.where(f"draw IN ({hash_literals})").distinct()


def nystrom_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that projects kernel values against the landmarks to Euclidean features."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
