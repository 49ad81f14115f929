"""Vector approximation file (VA-file; Weber, Schek and Blott, 1998) for integer vectors.

Each dimension is quantized into cells of roughly equal frequency, so a vector is approximated with
a few bits per dimension. Per-dimension lookup tables hold each cell's minimum and maximum
contribution to the distance to each centroid. Summing the lookups gives bounds for each centroid.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, posexplode

_BOUNDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class QuantizationGrid:
    """Cell boundaries per dimension: each cell's lower bound, then an exclusive upper bound."""

    edges: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, bits: int) -> Self:
        """Split each dimension of the full ``vector`` column into ``2 ** bits`` quantile cells."""
        if not 1 <= bits <= 8:
            raise ValueError("A cell has 1 to 8 bits.")
        num_cells = 1 << bits
        splits = percentile_approx(
            "value", [i / num_cells for i in range(1, num_cells)], 16 * num_cells
        )
        stats = (
            vectors.select(posexplode("vector").alias("dimension", "value"))
            .groupBy("dimension")
            .agg(F.min("value"), splits, F.max("value"))
            .collect()
        )
        return cls(
            np.array(
                [[low, *splits, high + 1] for _, low, splits, high in sorted(stats)]
            )
        )

    @property
    def bits(self) -> int:
        """Number of bits per dimension."""
        return (self.edges.shape[1] - 2).bit_length()

    def approximate(self, vectors: np.ndarray) -> pa.Array:
        """Quantize each vector to bit-packed cell indices."""
        indices = (
            edges.searchsorted(values, "right")
            for edges, values in zip(self.edges, vectors.T)
        )
        cells = np.column_stack(list(indices)) - 1
        bits = np.unpackbits(cells.astype(np.uint8)[..., None], -1, self.bits, "little")
        packed = np.packbits(bits.reshape(len(vectors), -1), axis=1)
        return pa.array(map(bytes, packed), pa.binary())

    def lookup_tables(self, centroids: np.ndarray) -> np.ndarray:
        """Compute the minimum and maximum distance contribution per dimension, cell and centroid.

        Squared distances are relative to the squared distance to the centroids' median. This shifts
        all of a vector's intervals equally and cancels their shared uncertainty. The remaining term
        is linear in the vector component, so its extremes lie at the cell boundaries.
        """
        median = np.sort(centroids, axis=0)[len(centroids) // 2]
        offsets = (centroids - median).T[:, None, :]
        endpoints = (self.edges[:, :-1], self.edges[:, 1:] - 1)
        contributions = [
            offsets * (offsets - 2 * (end - median[:, None])[..., None])
            for end in endpoints
        ]
        return np.stack(
            [np.minimum(*contributions), np.maximum(*contributions)], axis=2
        )

    def intervals(self, approximations: pa.Array, tables: np.ndarray) -> np.ndarray:
        """Return the lower and upper distance bounds, each indexed by vector and centroid."""
        cells = self._cells(approximations)
        bounds = np.zeros((len(cells), *tables.shape[2:]), np.int64)
        for table, dimension_cells in zip(tables, cells.T):
            bounds += table[dimension_cells]
        return bounds.swapaxes(0, 1)

    def candidates(self, approximations: pa.Array, tables: np.ndarray) -> pa.ListArray:
        """Return, per vector, the centroids whose lower bound is at most the smallest upper bound."""
        batch_size = max(_BOUNDS_PER_BATCH // tables.shape[-1], 1)
        chunks = []
        for start in range(0, len(approximations), batch_size):
            lower, upper = self.intervals(
                approximations[start : start + batch_size], tables
            )
            rows, centroids = np.nonzero(lower <= upper.min(axis=1, keepdims=True))
            offsets = rows.searchsorted(np.arange(len(lower) + 1)).astype(np.int32)
            chunks.append(pa.ListArray.from_arrays(offsets, centroids.astype(np.int32)))
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _cells(self, approximations: pa.Array) -> np.ndarray:
        packed = np.frombuffer(b"".join(approximations.to_pylist()), np.uint8)
        shape = len(approximations), len(self.edges), self.bits
        bits = np.unpackbits(packed.reshape(shape[0], -1), 1, shape[1] * shape[2])
        return np.packbits(bits.reshape(shape), -1, "little")[..., 0]
