"""Find and remove passages of training text that leak benchmark items.

The normalised items are compiled into a generalised suffix automaton. Each text is streamed through
it word by word, which yields the longest match ending at each word. A match is a leak if it reaches
the length threshold, or if it covers enough of an item shorter than that threshold.

Text is tokenised on ASCII spaces, control characters and punctuation, with A to Z lowercased. Each
automaton holds a size-bounded partition of the items; larger benchmarks take one pass per partition.
"""

import re
import string
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from stintwise.llm.batches import releasing_memory
from stintwise.llm.documents import (
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.groups import NUM_SALTS, salt
from stintwise.llm.stages import limit_arrow_batches
from stintwise.llm.suffix_automaton import ROOT, SuffixAutomaton
from stintwise.operators.running import with_preceding_aggregate
from stintwise.operators.stacking import union_by_name
from stintwise.sources.scratch import Workspace, checkpointed

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
AUTOMATON_BYTES = 1 << 20

# Long items are split into pieces of this many windows. Pieces overlap so that no window is lost.
_WINDOWS_PER_PIECE = 4096
_NORMALISATION_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ")
    for code in bytes(range(256)).lower()
)
_LEAK_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.string(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it has at least ``words`` words or reaches ``coverage`` of its item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "A leak has at least one word, and covers a share in (0, 1]."
            )

    def window(self, item_word_count: Column) -> Column:
        """Return the minimum match length, in words, that counts as a leak of an item."""
        coverage_words = ceil(
            item_word_count * lit(self.coverage).cast("decimal(20, 19)")
        )
        return F.least(coverage_words, lit(self.words)).cast("int")


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its leaks of ``items``, which has ``item_id`` and ``text``.

    Adds ``n_words``; the leaked ``spans``, as disjoint half-open ranges of word indices; the
    distinct ``item_ids`` of the leaks, as sorted strings; and ``clean_text``, the text with the
    spans removed. Existing columns with these names are replaced.

    Null and empty texts have no words and are left unchanged; null and empty items match nothing.
    Leaks of an item with a null id are removed but not listed. Texts and items are never truncated,
    duplicate rows get the same result, and duplicate items count once. An empty ``items`` produces
    no leaks, and an empty ``documents`` produces no rows.

    ``automaton_bytes`` limits how much item text is collected and broadcast at a time, and does not
    affect the result. If all items fit, the texts are scanned once with no shuffle.
    """
    limit_arrow_batches(documents.sparkSession)
    rows = documents.select(*alias_passthrough_columns(documents), "doc_id", "text")
    null_results = lit(None).cast(from_arrow_type(pa.list_(_LEAK_RESULT_TYPE)))
    with Workspace(documents.sparkSession) as workspace:
        pieces = _partition_pieces(
            workspace.keep(_split_items(items, thresholds)), automaton_bytes, workspace
        )
        last_part = pieces.agg(F.max("part")).first()[0] or 0
        previous_leaks = [
            _find_leaks(rows, _scan(pieces, part, null_results))
            for part in range(last_part)
        ]
        scan_result = _scan(
            pieces, last_part, col("earlier") if previous_leaks else null_results
        )
    scanned = (
        _join_previous_leaks(rows, union_by_name(*previous_leaks))
        if previous_leaks
        else rows
    ).withColumn("found", scan_result)
    clean_text = coalesce("found.remainder", "text").alias("clean_text")
    return restore_passthrough_columns(
        scanned.select("*", "found.*", clean_text),
        "n_words",
        "spans",
        "item_ids",
        "clean_text",
    )


class LeakFinder(NamedTuple):
    """A suffix automaton annotated with each item's windows (its minimum-length leaks).

    ``windows`` maps state and window length to item ids. ``above`` holds each state's nearest
    suffix-link ancestor that has windows. A match ends with the windows of its own state that fit
    within it, and with all windows of those ancestors. ``least`` therefore holds, per state, the
    minimum match length that counts as a leak.
    """

    automaton: tuple
    windows: dict[int, dict[int, set[str | None]]]
    above: list[int]
    least: list[int]

    @classmethod
    def of(cls, pieces: Iterable[tuple[str | None, int, str]]) -> Self:
        """Build a finder from the item id, window length and normalised text of each piece."""
        items = [
            (item_id, size, text.encode().split()) for item_id, size, text in pieces
        ]
        automaton = SuffixAutomaton.of(words for *_, words in items)
        windows = {}
        for item_id, size, words in items:
            for state in automaton.window_states(words, size):
                windows.setdefault(state, {}).setdefault(size, set()).add(item_id)
        num_states = len(automaton.link)
        output_links = [ROOT] * num_states
        min_lengths = [0] * num_states
        for state in sorted(range(1, num_states), key=automaton.longest.__getitem__):
            parent = automaton.link[state]
            output_links[state] = parent if parent in windows else output_links[parent]
            if output_links[state] == ROOT:
                min_lengths[state] = min(windows.get(state, [sys.maxsize]))
        return cls(tuple(automaton), windows, output_links, min_lengths)

    @releasing_memory
    def examine(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Scan each text for leaks and merge in its results from previous item partitions."""
        for texts, previous_results in batches:
            pairs = zip(
                texts.cast(pa.large_binary()).to_pylist(), previous_results.to_pylist()
            )
            yield pa.array(
                [self._finding(text, results or []) for text, results in pairs],
                _LEAK_RESULT_TYPE,
            )

    def _finding(self, text: bytes, previous_results: list[dict]) -> tuple:
        normalised = text.translate(_NORMALISATION_TABLE)
        words, matched_windows = normalised.split(), set()
        spans = [
            (span["start"], span["end"])
            for result in previous_results
            for span in result["spans"]
        ]
        for end, state, length in SuffixAutomaton(*self.automaton).matches(
            words, self.least
        ):
            suffix_windows = list(self._windows_ending(state, length))
            spans.append((end - max(size for _, size in suffix_windows), end))
            matched_windows.update(suffix_windows)
        if not spans:
            return len(words), [], [], None
        item_ids = set().union(
            *(self.windows[state][size] for state, size in matched_windows),
            *(result["item_ids"] for result in previous_results),
        )
        spans = _merge_spans(spans)
        return (
            len(words),
            spans,
            sorted(item_ids - {None}),
            _remove_spans(text, normalised, spans),
        )

    def _windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        while state != ROOT:
            yield from (
                (state, size) for size in self.windows.get(state, ()) if size <= length
            )
            state = self.above[state]


def _split_items(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Split normalised items into distinct pieces, each with a window length and unique ``place``."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words, window = col("words"), col("window")
    piece_starts = sequence(lit(1), F.size(words) - window + 1, lit(_WINDOWS_PER_PIECE))

    def extract_piece(start: Column) -> Column:
        return array_join(F.slice(words, start, window + _WINDOWS_PER_PIECE - 1), " ")

    return (
        items.select(
            col("item_id").cast("string"),
            regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
        )
        .where(F.size(words) > 0)
        .withColumn("window", thresholds.window(F.size(words)))
        .select(
            "item_id",
            "window",
            explode(transform(piece_starts, extract_piece)).alias("text"),
        )
        .distinct()
        .withColumn("place", monotonically_increasing_id())
    )


def _partition_pieces(
    pieces: DataFrame, part_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign each piece to a ``part``. A part holds at most ``part_bytes`` plus one piece."""
    piece_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    single_group = pieces.withColumn("all", col("place").isNotNull())
    with_offsets = with_preceding_aggregate(
        single_group, "before", F.sum, piece_bytes, key="all", order="place"
    )
    part = expr(f"coalesce(before, 0) div {part_bytes}")
    return workspace.keep(with_offsets.withColumn("part", part))


def _scan(pieces: DataFrame, part: int, previous_results: Column) -> Column:
    """Scan ``text`` with the automaton of one item partition and merge in ``previous_results``."""
    part_pieces = (
        pieces.where(col("part") == part).select("item_id", "window", "text").collect()
    )
    broadcast_finder = pieces.sparkSession.sparkContext.broadcast(
        tuple(LeakFinder.of(part_pieces))
    )

    @arrow_udf(from_arrow_type(_LEAK_RESULT_TYPE))
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return LeakFinder(*broadcast_finder.value).examine(batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return scan_batches.asNondeterministic()(text_or_empty(), previous_results)


def _find_leaks(rows: DataFrame, scan_result: Column) -> DataFrame:
    scanned = rows.select(row_key().alias("row"), scan_result.alias("found"))
    without_text = col("found").withField("remainder", lit(None).cast("string"))
    return checkpointed(
        scanned.where("size(found.spans) > 0").withColumn("found", without_text)
    )


def _join_previous_leaks(rows: DataFrame, leaks: DataFrame) -> DataFrame:
    """Join each row to its previous results, salting to avoid skew from heavily duplicated rows."""
    leaks_by_row = leaks.groupBy("row").agg(collect_set("found").alias("earlier"))
    replicated_leaks = leaks_by_row.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    salted_rows = rows.withColumns(
        {"row": row_key(), "salt": salt(spark_partition_id())}
    )
    return salted_rows.join(replicated_leaks.hint("merge"), ["row", "salt"], "left")


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, normalised: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove everything from the first word through the last word of each span."""
    word_offsets = [match.span() for match in re.finditer(rb"[^ ]+", normalised)]
    span_offsets = [
        offset
        for start, end in spans
        for offset in (word_offsets[start][0], word_offsets[end - 1][1])
    ]
    bounds = [0, *span_offsets, len(text)]
    clean_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return clean_bytes.decode(errors="replace")
