"""Near-duplicate detection with 8-bit MinHash signatures and a multi-index Hamming join.

Documents are first deduplicated by shingle set. The Hamming join then clusters sets with similar
signatures into candidate groups, within which every match is verified against the full sets. There
are no false positives, and a false negative occurs only if the signatures differ by more than the
join's maximum distance, with probability bounded by ``FALSE_NEGATIVE_RATE``. Large groups of
similar but non-matching texts are split by an exact prefix filter on their rarest shingles.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest

from stintwise.llm.batches import mixed, run_starts, iter_text_batches
from stintwise.llm.components import connected_components
from stintwise.llm.documents import filter_by_row_keys, row_key, text_or_empty
from stintwise.llm.groups import with_group_aggregates
from stintwise.llm.hamming_join import (
    MAX_CHUNK_SYMBOLS,
    MAX_SYMBOLS,
    HammingIndex,
    find_hamming_edges,
)
from stintwise.llm.prefix_filter import find_candidate_groups
from stintwise.llm.stages import StagingWorkspace, limit_arrow_batches
from stintwise.llm.tiles import BLOCK_ROWS, build_spanning_edges
from stintwise.sources.scratch import checkpointed

# Probability of missing a pair exactly at the similarity threshold. It drops sharply above that.
FALSE_NEGATIVE_RATE = 1e-6

_SHINGLES_PER_BATCH = 512
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity for two texts' shingle sets to match.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than the shingle size has one shingle; a text with no words has none and never matches.
    """

    shingle_words: int = 5
    similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.7 <= self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity from 0.7 to 1."
            )

    @cached_property
    def index(self) -> HammingIndex:
        """The layout meeting ``FALSE_NEGATIVE_RATE`` with the widest, then the fewest, chunks."""
        layouts = (
            HammingIndex(chunks, width)
            for width in range(MAX_CHUNK_SYMBOLS, 1, -1)
            for chunks in range(1, MAX_SYMBOLS // width + 1)
        )
        return next(
            index for index in layouts if self._miss_rate(index) <= FALSE_NEGATIVE_RATE
        )

    def _miss_rate(self, index: HammingIndex) -> float:
        size, match_prob = index.symbols, self.similarity
        return sum(
            math.comb(size, errors)
            * (1 - match_prob) ** errors
            * match_prob ** (size - errors)
            for errors in range(index.max_distance + 1, size + 1)
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``n_shingles``, ``digest`` and MinHash ``signature``."""
        hash_params = np.random.default_rng(0).integers(
            1 << 32, size=(2, self.index.symbols, 1)
        )
        multipliers, offsets = (hash_params | 1).astype(np.uint32)

        def sketch_text(text: str) -> dict:
            hashes = self._shingle_hashes(text)
            hashes32 = (hashes ^ hashes >> np.uint64(32)).astype(np.uint32)
            min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
            for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
                permuted = (
                    hashes32[start : start + _SHINGLES_PER_BATCH] * multipliers
                    + offsets
                )
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            return {
                "n_shingles": len(hashes),
                "digest": hashlib.sha256(hashes).digest()[:16],
                "signature": (min_hashes * multipliers[:, 0] >> 24)
                .astype(np.uint8)
                .tobytes(),
            }

        @arrow_udf("n_shingles long, digest binary, signature binary")
        def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_batches(batches, _BYTES_PER_BATCH):
                yield pa.array(map(sketch_text, texts))

        return sketch_udf(text)

    def comparer(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard threshold check for ``texts`` using bitmaps of shared shingles."""
        shingle_ids, id_counter = {}, count()
        id_sets = []
        for text in texts:
            shingles = set(zip(*self._shifted(text.lower().split())))
            id_sets.append(
                np.fromiter(map(shingle_ids.setdefault, shingles, id_counter), np.int64)
            )
        is_shared = np.bincount(np.concatenate(id_sets)) > 1
        bit_index = is_shared.cumsum() - 1
        width = is_shared.sum()
        bitmaps = np.array(
            [
                np.packbits(
                    np.bincount(bit_index[ids[is_shared[ids]]], minlength=width)
                )
                for ids in id_sets
            ]
        )
        sizes = np.array([len(ids) for ids in id_sets])
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )

        def meets_threshold(query: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[candidates] + sizes[query] - overlap
            )

        return meets_threshold

    def narrower_groups(
        self, members: DataFrame, stages: StagingWorkspace
    ) -> DataFrame:
        """Split candidate groups by prefix filtering their shingles. Used as a ``CandidateFilter``."""

        @arrow_udf("array<long>")
        def shingle_hashes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_batches(batches, _BYTES_PER_BATCH):
                yield pa.array(
                    [self._shingle_hashes(text).view(np.int64) for text in texts]
                )

        shingle_sets = members.withColumn(
            "tokens", shingle_hashes_udf(col("payload").cast("string"))
        ).drop("payload")
        groups = find_candidate_groups(shingle_sets, self.similarity, stages)
        return groups.join(members.select("node", "payload"), "node")

    def _shifted(self, words: Sequence) -> list[Sequence]:
        """Return one slice of ``words`` per shingle position, so zipping them yields the shingles."""
        width = min(self.shingle_words, len(words)) or 1
        return [
            words[offset : len(words) - width + offset + 1] for offset in range(width)
        ]

    def _shingle_hashes(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        hashes, *remaining = self._shifted(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        )
        for word_hashes in remaining:
            hashes = mixed(hashes, word_hashes)
        hashes = np.sort(hashes)
        return hashes[run_starts(hashes)]


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicates into connected components, marking the smallest id in each as kept.

    Returns, for every input row, ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row``
    (its ``row_key``).

    Null texts and texts with no words form singleton components. Long texts are not truncated. A
    null id is kept only if its component has no non-null id. Rows with the same id and text get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    min_row_key = F.min(struct(col("row.doc_id").isNull(), "row"))["row"]
    texts = documents.select(row_key().alias("row"), text_or_empty().alias("text"))
    limit_arrow_batches(documents.sparkSession)
    # Disable broadcast joins: both sides of every join here grow with the corpus.
    with StagingWorkspace(documents.sparkSession, broadcasts=False) as stages:
        sketched = texts.withColumn("sketch", config.sketch(col("text")))
        sketches = stages.keep(sketched.select("row", "sketch.*"))
        unique_sets = stages.keep(
            sketches.where(col("n_shingles") > 0)
            .groupBy("digest", "signature")
            .agg(min_row_key.alias("row"))
            .withColumn("node", monotonically_increasing_id())
        )
        candidate_edges = find_hamming_edges(
            unique_sets, config.index, stages, block_rows
        )
        candidate_components = connected_components(candidate_edges, stages)
        members = stages.keep(
            candidate_components.join(unique_sets, "node")
            .join(texts.dropDuplicates(["row"]), "row")
            .select("component", "node", col("text").cast("binary"))
            .toDF("group", "node", "payload")
        )
        candidate_filter = partial(config.narrower_groups, stages=stages)
        verified_edges = build_spanning_edges(
            members, config.comparer, stages, block_rows, candidate_filter
        )
        components = stages.keep(
            connected_components(verified_edges, stages).join(unique_sets, "node")
        )
        representatives = with_group_aggregates(
            components, ["component"], {"keeper": min_row_key}, spread_by=["node"]
        )
        representative_by_digest = unique_sets.join(
            representatives.select("node", "keeper"), "node", "left"
        ).select("digest", coalesce("keeper", "row").alias("verdict"))
        # Union in each set's representative instead of joining, so that skewed groups stay salted.
        resolved = with_group_aggregates(
            sketches.unionByName(
                stages.keep(representative_by_digest), allowMissingColumns=True
            ),
            ["digest"],
            {"keeper": F.min("verdict")},
            spread_by=["row"],
        )
        representative = coalesce("keeper", "row")
        return checkpointed(
            resolved.where(col("verdict").isNull()).select(
                "row.doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative == col("row")).alias("kept"),
                "row",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    """
    return filter_by_row_keys(
        documents, find_near_duplicates(documents, config).where("kept")
    )
