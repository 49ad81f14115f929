"""Find multi-word passages shared between documents, regardless of their length in bytes.

A *window* is a fixed-length word n-gram. Shuffling every window would move many times the corpus
size, so texts are split into *pieces* whose windows share one *anchor* (a minimizer hash), as in
``substring_dedup``. Anchors found in only one document are filtered out, and a piece found in two
documents is shared in full. Windows are compared individually only for the remaining anchors.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stintwise.llm.batches import (
    mixed,
    ranges,
    run_starts,
    runs,
    sliding_reduce,
    iter_text_batches,
)
from stintwise.llm.documents import row_key, text_or_empty
from stintwise.llm.stages import StagingWorkspace, limit_arrow_batches
from stintwise.llm.substring_dedup import merge_spans
from stintwise.sources.scratch import checkpointed

WINDOW_WORDS = 51

_ANCHOR_FRACTION = 0.3
_HASH_BATCH_SIZE = 1 << 18
_PIECES_TYPE = "array<struct<anchor long, digest long, first int, count int>>"


def find_shared_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find documents that share at least ``window`` consecutive words with another document.

    Returns each document's ``row_key`` as ``row``, and ``shared``: the maximal spans covered by
    shared windows, as zero-based ``start`` and exclusive ``end`` word offsets. Words are split on
    ASCII whitespace, and windows with the same anchor are compared by a 64-bit hash.

    Null texts are treated as empty, long texts are not truncated, and ids may be duplicated or
    null. Rows with the same id and text count as one document. Repetition within a single document
    does not count as shared.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    texts = documents.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("data")
    )
    limit_arrow_batches(documents.sparkSession)
    with StagingWorkspace(documents.sparkSession, broadcasts=False) as stages:
        exploded = texts.select(
            "row", inline(_apply_text_udf(_split_into_pieces, _PIECES_TYPE, window))
        )
        owner = xxhash64("row")
        pieces = stages.keep(exploded).withColumns(
            {"least_owner": owner, "greatest_owner": owner}
        )
        pieces = stages.keep(
            pieces.join(_find_shared_keys(pieces, "anchor"), "anchor", "left_semi")
        )
        covered_span = struct(
            (col("first") + col("earliest")).cast("long").alias("start"),
            (col("first") + col("latest") + window).cast("long").alias("end"),
        )
        return checkpointed(
            pieces.join(
                _find_shared_windows(pieces, texts, window, stages),
                ["anchor", "digest"],
            )
            .groupBy("row")
            .agg(sort_array(collect_set(covered_span)).alias("covered"))
            .select("row", merge_spans(col("covered")).alias("shared"))
        )


def _find_shared_windows(
    pieces: DataFrame, texts: DataFrame, window: int, stages: StagingWorkspace
) -> DataFrame:
    """Return the ``earliest`` and ``latest`` shared window of each distinct piece that has any."""
    location = F.min(struct("row", "first")).alias("place")
    distinct = stages.keep(
        pieces.groupBy("anchor", "digest", "count").agg(*_owner_bounds(), location)
    )
    fully_shared = distinct.where(_has_multiple_owners()).select(
        "anchor", "digest", lit(0).alias("earliest"), (col("count") - 1).alias("latest")
    )
    candidate_anchors = (
        distinct.where(~_has_multiple_owners()).select("anchor").distinct()
    )
    windows = stages.keep(
        _explode_windows(
            distinct.join(candidate_anchors, "anchor", "left_semi"), texts, window
        )
    )
    partially_shared = (
        windows.where(~_has_multiple_owners())
        .join(
            _find_shared_keys(windows, "anchor", "hash"),
            ["anchor", "hash"],
            "left_semi",
        )
        .groupBy("anchor", "digest")
        .agg(F.min("offset").alias("earliest"), F.max("offset").alias("latest"))
    )
    return stages.keep(fully_shared.unionByName(partially_shared))


def _explode_windows(
    distinct_pieces: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the ``offset`` and ``hash`` of every window, reading each piece at its ``place``."""
    piece_columns = ("anchor", "digest", "least_owner", "greatest_owner")
    pieces_by_row = distinct_pieces.groupBy("place.row").agg(
        collect_list(struct(*piece_columns, "place.first", "count")).alias("wanted")
    )
    piece_hashes = F.slice("hashes", col("first") + 1, col("count"))
    return (
        texts.join(pieces_by_row, "row")
        .select(
            "wanted",
            _apply_text_udf(_hash_windows, "array<long>", window).alias("hashes"),
        )
        .select("hashes", inline("wanted"))
        .select(*piece_columns, posexplode(piece_hashes).alias("offset", "hash"))
    )


def _owner_bounds() -> list[Column]:
    """Return min and max owner aggregates, which differ if a group spans multiple documents."""
    return [
        F.min("least_owner").alias("least_owner"),
        F.max("greatest_owner").alias("greatest_owner"),
    ]


def _has_multiple_owners() -> Column:
    return col("least_owner") < col("greatest_owner")


def _find_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one document."""
    return (
        df.groupBy(*keys)
        .agg(*_owner_bounds())
        .where(_has_multiple_owners())
        .select(*keys)
    )


def _apply_text_udf(func: Callable, result_type: str, window: int) -> Column:
    """Apply ``func`` to the ``data`` column as an Arrow UDF, in small batches of texts."""

    @arrow_udf(result_type)
    def process_batch(column: pa.Array) -> pa.Array:
        text_batches = iter_text_batches([column], _HASH_BATCH_SIZE)
        return pa.concat_arrays([func(batch, window) for batch in text_batches])

    return process_batch("data")


def _hash_words(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, window start offsets and window count per text."""
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(run_starts(is_whitespace))
    starts, ends = boundaries[1::2], boundaries[2::2]
    # Vectorised fast path: the length and the first and last eight bytes identify most words.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = (ends - starts).astype(np.uint64)
    shifts = 64 - 8 * np.minimum(lengths, 8)
    prefixes = uint64_view[starts] << shifts
    suffixes = uint64_view[np.maximum(ends - 8, starts)] << shifts
    hashes = reduce(mixed, (prefixes, lengths, suffixes, lengths, lengths))
    for i in np.flatnonzero(lengths > 16).tolist():
        hashes[i] = xxh3_64_intdigest(data[starts[i] : ends[i]])
    text_offsets = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    n_windows = np.maximum(np.diff(text_offsets) - window + 1, 0)
    return hashes, ranges(text_offsets[:-1], n_windows), n_windows


def _hash_windows(texts: list[bytes], window: int) -> pa.ListArray:
    """Return the window hashes of each text."""
    word_hashes, starts, n_windows = _hash_words(texts, window)
    hashes = sliding_reduce(word_hashes, window, mixed).view(np.int64)[starts]
    return pa.ListArray.from_arrays(np.append(0, n_windows.cumsum()), hashes)


def _split_into_pieces(texts: list[bytes], window: int) -> pa.ListArray:
    """Split each text into pieces of ``count`` windows starting at word offset ``first``."""
    word_hashes, starts, n_windows = _hash_words(texts, window)
    anchor_length = max(round(_ANCHOR_FRACTION * window), 1)
    hashes = sliding_reduce(word_hashes, anchor_length, mixed).view(np.int64)
    anchors = sliding_reduce(hashes, window - anchor_length + 1, np.minimum)[starts]
    positions = ranges(np.zeros_like(n_windows), n_windows)
    _, counts = runs(run_starts(anchors) | (positions == 0))
    # Periodic text keeps the same anchor. Split long runs so any two windows of a piece overlap.
    piece_starts, counts = runs(ranges(np.zeros_like(counts), counts) % window == 0)
    spans = zip(
        starts[piece_starts].tolist(),
        (starts[piece_starts] + counts + window - 1).tolist(),
    )
    digests = np.fromiter(
        (xxh3_64_intdigest(word_hashes[start:end]) for start, end in spans), np.uint64
    )
    columns = {
        "anchor": anchors[piece_starts],
        "digest": digests.view(np.int64),
        "first": positions[piece_starts].astype(np.int32),
        "count": counts.astype(np.int32),
    }
    list_offsets = piece_starts.searchsorted(np.append(0, n_windows.cumsum()))
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(columns).to_struct_array()
    )
