"""Scaled MinHash (FracMinHash) text sketches, using only DataFrame operations.

A sketch holds every shingle hash that falls in a fixed fraction of the hash range. It therefore
grows with its text, a shingle is sampled in every text or in none, and the sketch of several texts
is the union of their sketches. This makes it possible to detect a short passage inside a long
document, which fixed-size sketches cannot do.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stintwise.llm.groups import with_group_aggregates

# Hash shingles in chunks of this size to avoid materialising all hashes of a long text at once.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Sketcher:
    """Samples one in ``scale`` of a text's distinct shingles of ``shingle_bytes`` UTF-8 bytes."""

    shingle_bytes: int = 16
    scale: int = 4

    def __post_init__(self) -> None:
        if self.shingle_bytes < 1 or self.scale < 2:
            raise ValueError("shingle_bytes must be at least 1, and scale at least 2.")

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``text_hash`` and the sorted, sampled ``hashes``.

        Null is treated as empty. A text shorter than a shingle counts as one shingle, so its
        sketch may have no hashes.
        """
        # Passing the bytes as a lambda argument casts the text once instead of once per shingle.
        wrapped_bytes = array(coalesce(text, lit("")).cast("binary"))
        return transform(wrapped_bytes, self._sketch_bytes)[0]

    def _sketch_bytes(self, text_bytes: Column) -> Column:
        last_start = greatest(length(text_bytes) - self.shingle_bytes + 1, lit(1))
        threshold = 2**64 // self.scale

        def sample_chunk(chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + _CHUNK_SIZE - 1, last_start)
            )
            hashes = transform(
                starts,
                lambda start: xxhash64(
                    substring(text_bytes, start, self.shingle_bytes)
                ),
            )
            return F.filter(hashes, lambda value: value.between(0, threshold - 1))

        sampled_hashes = flatten(
            transform(sequence(lit(1), last_start, lit(_CHUNK_SIZE)), sample_chunk)
        )
        return struct(
            xxhash64(text_bytes).alias("text_hash"),
            sort_array(array_distinct(sampled_hashes)).alias("hashes"),
        )


def with_sketches(documents: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add or replace the ``sketch`` column, computed over the full text regardless of length.

    Rows are processed independently: null text is treated as empty, duplicate rows get equal
    sketches, other columns are unconstrained, and empty input produces no rows.
    """
    return documents.withColumn("sketch", sketcher.sketch(col("text")))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Equal texts score 1; otherwise empty sketches score 0."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(left["hashes"]) + size(right["hashes"]) - intersection_size
    return _overlap_ratio(left, right, intersection_size, union_size)


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Equal texts score 1; otherwise an empty query sketch scores 0.
    """
    intersection_size = size(array_intersect(query["hashes"], reference["hashes"]))
    return _overlap_ratio(query, reference, intersection_size, size(query["hashes"]))


def serialize_sketch(sketch: Column) -> Column:
    """Encode a sketch as a string: the text hash, a colon and the sampled hashes, in base 36."""

    def to_base36(value: Column) -> Column:
        return conv(F.hex(value), 16, 36)

    encoded_hashes = array_join(transform(sketch["hashes"], to_base36), ",")
    return concat(to_base36(sketch["text_hash"]), lit(":"), encoded_hashes)


def merge_sketches(sketches: DataFrame, key: str) -> DataFrame:
    """Union the sketches for each ``key``, returning rows of ``collection`` and ``hash``.

    The result is exploded because a large collection's sketch does not fit in one array. Results
    can be merged further with ``union`` and ``distinct``. A null key forms its own collection. Null
    sketches, duplicate rows and texts without hashes add nothing, and empty input produces no rows.
    """
    hashes = explode("sketch.hashes").alias("hash")
    return sketches.select(col(key).alias("collection"), hashes).distinct()


def estimate_collection_containment(merged_sketches: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``merge_sketches`` collection in the union of the rest.

    The null collection is treated like any other, and empty input produces no rows.
    """
    with_counts = with_group_aggregates(
        merged_sketches, ["hash"], {"collections": count("*")}, spread_by=["collection"]
    )
    return with_counts.groupBy("collection").agg(
        avg((col("collections") > 1).cast("double")).alias("containment")
    )


def _overlap_ratio(
    left: Column, right: Column, intersection_size: Column, denominator: Column
) -> Column:
    estimate = coalesce(try_divide(intersection_size, denominator), lit(0.0))
    return when(left["text_hash"] == right["text_hash"], 1.0).otherwise(estimate)
