"""Find the stretches in which a text repeats itself, by seeding and extending diagonals.

A run has a smallest period of ``q`` words, is at least two periods and ``min_words`` long, and no
neighbouring word extends it. Laid over itself at lag ``q``, it overlaps in at least ``q`` words and
in at least half of ``min_words``. So the k-grams of that half length are indexed, two occurrences
in one text seed the diagonal of their lag, and a seed is extended both ways, word against word. A
table of how far each lag is covered keeps any stretch of a diagonal from being extended twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stintwise.llm.batches import (
    mixed,
    ranges,
    releasing_memory,
    run_starts,
    slice_by_size,
)
from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from stintwise.llm.stages import limit_arrow_batches

MIN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_BYTES_PER_BATCH = 1 << 19
_SEEDS_PER_BATCH = 1 << 11


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add each text's ``runs`` and its ``collapsed`` form, in place of any columns of those names.

    Words are what lies between ASCII white space, numbered from 0. A run is a ``start``, ``length``
    and ``period`` in words; runs may overlap, and are listed by start and then period. The
    collapsed text keeps only the first period of every run, with one space between words.

    A null, empty or blank text has no runs and collapses to the empty text. Texts of any length are
    read whole. Rows are independent and nothing is shuffled, so repeated rows get the same result,
    ids and other columns may hold anything, and an empty table gives no rows.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    limit_arrow_batches(documents.sparkSession)
    finder = RunFinder(min_words)

    @arrow_udf(_RESULT_TYPE)
    def examined(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return finder.examine(columns)

    rows = documents.select(
        *alias_passthrough_columns(documents), examined(text_or_empty()).alias("found")
    )
    return restore_passthrough_columns(rows.select("*", "found.*"), "runs", "collapsed")


@dataclass(frozen=True)
class RunFinder:
    """The search inside a task. It handles many texts at once, as one sequence of word numbers."""

    min_words: int = MIN_WORDS

    @property
    def seed_words(self) -> int:
        """The overlap with itself that every run is sure to have."""
        return (self.min_words + 1) // 2

    @releasing_memory
    def examine(self, columns: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """The runs and the collapsed form of each text."""
        for texts in columns:
            for stretch in slice_by_size(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
            ):
                yield self._examine(texts[stretch])

    def runs(self, words: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The start, length and period of each run, by start and then period.

        ``owners`` numbers the text of each word. Every text must end in a word of its own.
        """
        covered = np.zeros(len(words), np.int64)
        backwards = words[::-1]
        found = []
        for places, lags in self._seeds(words, owners):
            fresh = places >= covered[lags]
            for place, lag in zip(places[fresh].tolist(), lags[fresh].tolist()):
                if place < covered[lag]:
                    continue
                ahead = agreement(words, place, lag)
                if ahead < self.seed_words:
                    continue
                covered[lag] = place + ahead
                start = place - agreement(backwards, len(words) - place - lag, lag)
                end = place + ahead + lag
                if end - start >= max(self.min_words, 2 * lag):
                    found.append((start, end - start, lag))
                    # The smallest period is seeded first, and its multiples show nothing new.
                    multiples = np.arange(lag, end - start, lag)
                    covered[multiples] = np.maximum(covered[multiples], end - multiples)
        return np.array(sorted(found, key=lambda run: run[::2]), np.int64).reshape(
            -1, 3
        )

    def _seeds(
        self, words: np.ndarray, owners: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places whose k-gram recurs in their text, and at what lags, by place and then lag.

        A longer lag guarantees a longer overlap, which is sure to hold a place of a coarser grid.
        So even one word that is repeated ``n`` times seeds only about ``n log n`` pairs.
        """
        index, place_mask = self._recurring_grams(words, owners)
        by_place = index[np.argsort(index & place_mask)]
        longest = np.bincount(owners).max(initial=0)
        for first in range(0, len(by_place), _SEEDS_PER_BATCH):
            seeds, pairs = by_place[first : first + _SEEDS_PER_BATCH], []
            stride, least_lag = 1, 1
            while len(seeds) and 2 * least_lag <= longest:
                next_lag = 2 * stride + self.seed_words - 1
                lows, highs = (
                    np.searchsorted(index, seeds + lag) for lag in (least_lag, next_lag)
                )
                own = seeds.repeat(highs - lows)
                pairs.append(
                    (own & place_mask, index[ranges(lows, highs - lows)] - own)
                )
                stride, least_lag = 2 * stride, next_lag
                seeds = seeds[seeds % stride == 0]
            if pairs:
                places, lags = map(np.concatenate, zip(*pairs))
                order = np.lexsort((lags, places))
                yield places[order], lags[order]

    def _recurring_grams(
        self, words: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Sorted keys with a hash of a k-gram and its text above its place, and the place mask."""
        count = max(len(words) - self.seed_words + 1, 0)
        hashes = owners[:count].astype(np.uint64)
        codes = words.astype(np.uint64)
        for offset in range(self.seed_words):
            hashes = mixed(hashes, codes[offset : offset + count])
        # The spare bits let a lag be added to a place without reaching the hash.
        bits = (len(words) + self.seed_words).bit_length() + 2
        grams = (mixed(hashes, np.uint64(0)) >> np.uint64(bits + 1)).astype(np.int64)
        keys = np.sort(grams << bits | np.arange(count))
        is_first = run_starts(keys >> bits)
        return keys[~(is_first & np.roll(is_first, -1))], (1 << bits) - 1

    def _examine(self, texts: pa.Array) -> pa.StructArray:
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(pieces.flatten(), "")
        spellings = pieces.flatten().filter(is_word)
        text_of_word = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        numbers = np.arange(len(texts))
        owners = numbers.repeat(np.bincount(text_of_word, minlength=len(texts)) + 1)
        # One place after each text keeps a negative number that nothing else has.
        words = -1 - owners
        places = np.arange(len(spellings)) + text_of_word
        words[places] = spellings.dictionary_encode().indices.to_numpy()

        starts, lengths, periods = self.runs(words, owners).T
        depth = np.bincount(starts + periods, minlength=len(words))
        depth -= np.bincount(starts + lengths, minlength=len(words))
        stays = (depth.cumsum() == 0)[places]

        def by_text(values: pa.Array, text_of_value: np.ndarray) -> pa.ListArray:
            offsets = np.searchsorted(text_of_value, np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        own_starts = starts - np.searchsorted(owners, owners[starts])
        runs = pa.StructArray.from_arrays([own_starts, lengths, periods], _RUN_FIELDS)
        kept = by_text(spellings.filter(stays), text_of_word[stays])
        collapsed = pc.binary_join(kept, pa.scalar(" ", spellings.type))
        return pa.StructArray.from_arrays(
            [by_text(runs, owners[starts]), collapsed], ["runs", "collapsed"]
        )


def agreement(words: np.ndarray, place: int, lag: int) -> int:
    """How many words from ``place`` on equal the word that stands ``lag`` places later."""
    room = len(words) - place - lag
    agreed = 0
    step = 32
    while agreed < room:
        here = slice(place + agreed, place + min(agreed + step, room))
        differs = words[here] != words[lag:][here]
        first = int(differs.argmax())
        if differs[first]:
            return agreed + first
        agreed, step = agreed + len(differs), 4 * step
    return agreed
