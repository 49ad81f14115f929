"""Remove every passage that occurs more than once in a corpus, using suffix arrays.

A *window* is a fixed-length byte sequence. Identical windows are adjacent in a suffix array, but an
array for the whole corpus is too large for one task. Each window is therefore assigned an *anchor*
(a minimizer: the minimum hash of its substrings of a shorter length), and texts are split into
overlapping *pieces* whose windows share one anchor. Identical windows have the same anchor, so one
small suffix array per anchor is equivalent to the global one. Anchors that occur once are skipped.

Identical pieces are deduplicated and indexed once with their count. If too many distinct pieces
still share an anchor, they are split recursively with longer anchors, up to the full window length.
No candidates are dropped.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from stintwise.llm.batches import (
    mixed,
    ranges,
    run_starts,
    runs,
    sliding_reduce,
    iter_text_batches,
    iter_rows,
)
from stintwise.llm.documents import (
    passthrough_name,
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
)
from stintwise.llm.groups import with_group_aggregates
from stintwise.llm.stages import StagingWorkspace, limit_arrow_batches
from stintwise.llm.suffix_array import build_suffix_arrays
from stintwise.sources.scratch import checkpointed

WINDOW_BYTES = 400

# Anchor lengths as fractions of the window, and the maximum distinct pieces per suffix array.
_ANCHOR_FRACTIONS = (0.4, 0.9, 1.0)
_PIECES_PER_ARRAY = 16

_SEGMENT_BYTES = 1 << 17
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 20
_COMPARE_BATCH_SIZE = 1 << 22
_PIECE_SCHEMA = "anchor long, start long, length long, digest binary, periodic boolean"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere.

    All occurrences are removed, within and across documents, including overlapping ones. Adds
    ``n_bytes``, ``removed`` (the maximal spans, as ``start`` and ``end`` offsets into the UTF-8
    text) and ``kept_bytes``, which is binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are
    not truncated. Identical rows count as duplicates of each other, and ids may be null. Other
    columns are preserved unless their names collide with the new ones. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    keyed_documents = documents.select(
        *alias_passthrough_columns(documents), row_key().alias("row")
    )
    data = coalesce(passthrough_name("text"), lit("")).cast("binary")
    offsets = sequence(lit(0), length("data") - window, lit(_SEGMENT_BYTES))
    segments = (
        keyed_documents.withColumn("data", data)
        .withColumn("offset", explode(when(length("data") >= window, offsets)))
        .select(
            struct("row", "offset").alias("source"),
            substring("data", col("offset") + 1, _SEGMENT_BYTES + window - 1).alias(
                "data"
            ),
            lit(1).cast("long").alias("copies"),
        )
    )
    anchor_lengths = sorted(
        {max(round(fraction * window), 1) for fraction in _ANCHOR_FRACTIONS}
    )
    limit_arrow_batches(documents.sparkSession)
    with StagingWorkspace(documents.sparkSession) as stages:
        start = col("source.offset") + col("first")
        covered_span = struct(
            start.alias("start"), (start + col("count") + window - 1).alias("end")
        )
        duplicate_spans = checkpointed(
            _find_duplicate_windows(segments, window, anchor_lengths, stages)
            .groupBy("source.row")
            .agg(sort_array(collect_set(covered_span)).alias("covered"))
        )
    deduplicated = (
        keyed_documents.join(duplicate_spans, "row", "left")
        .withColumn("data", data)
        .withColumn("n_bytes", length("data").cast("long"))
        .withColumn("removed", merge_spans(coalesce("covered", array())))
        .withColumn("kept_bytes", _remove_spans(col("data"), col("removed")))
    )
    return restore_passthrough_columns(deduplicated, "n_bytes", "removed", "kept_bytes")


def _find_duplicate_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    stages: StagingWorkspace,
) -> DataFrame:
    """Return runs of ``count`` duplicate windows starting at offset ``first`` in each ``source``.

    ``texts`` has a ``source`` key of any type, its ``data``, and its occurrence count, ``copies``.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    pieces = stages.keep(_explode_pieces(texts, window, anchor_length))
    occurrences = F.sum(col("copies") + col("periodic").cast("long"))
    duplicate_anchors = stages.keep(
        pieces.groupBy("anchor")
        .agg(occurrences.alias("count"))
        .where("count > 1")
        .select("anchor")
    )
    pieces = stages.keep(pieces.join(duplicate_anchors, "anchor", "left_semi"))
    distinct = stages.keep(_deduplicate_pieces(pieces, texts, stages))

    needs_split = (col("crowd") > _PIECES_PER_ARRAY) & lit(bool(remaining_lengths))
    matches = stages.keep(
        distinct.where(~needs_split)
        .repartition("anchor")
        .sortWithinPartitions("array_bytes", "anchor")
        .select("anchor", "digest", "copies", "data")
        .mapInArrow(
            partial(_search_suffix_arrays, window),
            "digest binary, first long, count long",
        )
    )
    skewed_pieces = distinct.where(needs_split).select(
        col("digest").alias("source"), "data", "copies"
    )
    if not skewed_pieces.isEmpty():
        matches = matches.union(
            stages.keep(
                _find_duplicate_windows(
                    skewed_pieces, window, remaining_lengths, stages
                )
            )
        )
    source_offset = (col("start") + col("first")).alias("first")
    return pieces.join(matches, "digest").select("source", source_offset, "count")


def _deduplicate_pieces(
    pieces: DataFrame, texts: DataFrame, stages: StagingWorkspace
) -> DataFrame:
    """Return distinct pieces with ``data``, total ``copies`` and ``crowd`` (pieces per anchor)."""
    distinct = stages.keep(
        pieces.groupBy("anchor", "digest", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("source", "start")).alias("place"),
        )
    )
    aggregates = {"crowd": count("*"), "array_bytes": F.sum("length")}
    piece_columns = ("anchor", "digest", "copies", *aggregates)
    pieces_by_source = (
        with_group_aggregates(distinct, ["anchor"], aggregates, spread_by=["digest"])
        .groupBy("place.source")
        .agg(
            collect_list(struct(*piece_columns, "place.start", "length")).alias(
                "wanted"
            )
        )
    )
    return (
        texts.select("source", "data")
        .dropDuplicates(["source"])
        .join(stages.keep(pieces_by_source), "source")
        .select("data", inline("wanted"))
        .select(
            *piece_columns,
            substring("data", col("start") + 1, col("length")).alias("data"),
        )
    )


def _compute_anchors(data: bytes, window: int, anchor_length: int) -> np.ndarray:
    """Compute the anchor of the window at each offset."""
    word_size = 8 if anchor_length >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    hashes = sliding_reduce(words, anchor_length, mixed, covered=word_size)
    return sliding_reduce(hashes.view(np.int64), window - anchor_length + 1, np.minimum)


def _split_into_pieces(
    texts: list[bytes], window: int, anchor_length: int
) -> pa.ListArray:
    """Split each text into pieces. Every text must be at least ``window`` bytes long."""
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    anchors = _compute_anchors(data, window, anchor_length)
    text_offsets = lengths.cumsum() - lengths
    start_limits = text_offsets + lengths - window + 1
    is_run_start = run_starts(anchors)
    is_run_start[text_offsets] = is_run_start[start_limits[:-1]] = True
    run_offsets, run_lengths = runs(is_run_start)
    # Only periodic text keeps one anchor for more than ``max_windows`` windows; split those runs.
    max_windows = window - anchor_length + 1
    text_ids = text_offsets.searchsorted(run_offsets, side="right") - 1
    n_pieces = -(-run_lengths // max_windows) * (run_offsets < start_limits[text_ids])
    starts = run_offsets.repeat(n_pieces) + max_windows * ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    ends = (
        np.minimum(starts + max_windows, (run_offsets + run_lengths).repeat(n_pieces))
        + window
        - 1
    )
    pieces = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    # A piece can contain duplicate windows only if the bytes common to all its windows repeat.
    repeat_offsets = [
        piece.find(piece[-window:window], len(piece) - window + 1) for piece in pieces
    ]
    columns = {
        "anchor": anchors[starts],
        "start": starts - text_offsets[text_ids].repeat(n_pieces),
        "length": ends - starts,
        "digest": pa.array(list(map(xxh3_128_digest, pieces)), pa.binary()),
        "periodic": np.array(repeat_offsets) > 0,
    }
    list_offsets = np.append(starts.searchsorted(text_offsets), len(starts))
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(columns).to_struct_array()
    )


def _explode_pieces(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    @arrow_udf(f"array<struct<{_PIECE_SCHEMA}>>")
    def split_texts(column: pa.Array) -> pa.Array:
        text_batches = iter_text_batches([column], _HASH_BATCH_SIZE)
        return pa.concat_arrays(
            [_split_into_pieces(batch, window, anchor_length) for batch in text_batches]
        )

    return texts.select("source", "copies", inline(split_texts("data")))


def _search_suffix_arrays(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in pieces sorted by anchor, processing many anchors per batch."""
    pieces, buffered_bytes = [], 0
    for _, anchor_group in groupby(iter_rows(batches), itemgetter(0)):
        for piece in anchor_group:
            pieces.append(piece)
            buffered_bytes += len(piece[-1])
        if buffered_bytes >= _SORT_BATCH_SIZE:
            yield _find_duplicate_runs(window, pieces)
            pieces, buffered_bytes = [], 0
    if pieces:
        yield _find_duplicate_runs(window, pieces)


def _find_duplicate_runs(window: int, pieces: Sequence[tuple]) -> pa.RecordBatch:
    """Return runs of windows whose suffix array interval contains more than one occurrence."""
    anchors, digests, copies, texts = zip(*pieces)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    piece_offsets = lengths.cumsum() - lengths
    byte_to_piece = np.arange(len(pieces)).repeat(lengths)
    suffixes = build_suffix_arrays(
        data, np.add.reduceat(lengths, runs(run_starts(np.array(anchors)))[0])
    )
    suffixes = suffixes[
        suffixes + window <= (piece_offsets + lengths)[byte_to_piece[suffixes]]
    ]

    windows = sliding_window_view(data, window)
    is_interval_start = np.ones(len(suffixes), bool)
    stride = _COMPARE_BATCH_SIZE // window + 1
    for i in range(1, len(suffixes), stride):
        neighbours = windows[suffixes[i - 1 : i + stride]]
        is_interval_start[i : i + stride] = (neighbours[1:] != neighbours[:-1]).any(
            axis=1
        )
    starts, counts = runs(is_interval_start)
    occurrences = np.add.reduceat(np.array(copies)[byte_to_piece[suffixes]], starts)
    duplicates = np.sort(suffixes[(occurrences > 1).repeat(counts)])

    is_run_start = run_starts(duplicates - np.arange(len(duplicates))) | run_starts(
        byte_to_piece[duplicates]
    )
    starts, counts = runs(is_run_start)
    piece_ids = byte_to_piece[duplicates[starts]]
    digests = pa.array(digests, pa.binary()).take(piece_ids)
    return pa.record_batch(
        {
            "digest": digests,
            "first": duplicates[starts] - piece_offsets[piece_ids],
            "count": counts,
        }
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data``. The spans must be sorted and disjoint."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return array_join(gaps.cast("array<string>"), "").cast("binary")
