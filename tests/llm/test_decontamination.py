"""Test benchmark decontamination against a brute-force n-gram lookup at every position."""

import hashlib
import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm import queries
from stintwise.llm.decontamination import (
    WORD_PATTERN,
    LeakFinder,
    LeakThresholds,
    decontaminate,
)
from stintwise.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def brute_force(items: list[tuple], thresholds: LeakThresholds = LeakThresholds()):
    """Build a function mapping a text to its word count, matched word positions and item IDs."""
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        size = min(thresholds.words, math.ceil(thresholds.coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))

    def find_matches(text: str | None) -> tuple:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    item_ids.update(matched_ids)
        return (
            len(words),
            sorted(matched_positions),
            sorted(str(item_id) for item_id in item_ids - {None}),
        )

    return find_matches


def summarize_matches(result) -> tuple:
    matched_positions = [
        i for span in result["spans"] for i in range(span["start"], span["end"])
    ]
    return result["n_words"], matched_positions, result["item_ids"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(sequences, text):
    automaton = SuffixAutomaton.of(sequences)
    assert len(automaton.link) <= 1 + 2 * sum(map(len, sequences))
    match_lengths = {
        end: n for end, _, n in automaton.matches(text, [0] * len(automaton.link))
    }
    for end in range(1, len(text) + 1):
        suffix_lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert match_lengths.get(end, 0) == max(suffix_lengths, default=0)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=6),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
def test_leak_finder_matches_brute_force_for_long_and_short_items(
    sequences, letters, ngram_size
):
    items = list(enumerate(map(" ".join, sequences)))
    text = " ".join(letters)
    finder = LeakFinder.of(
        (str(n), min(ngram_size, len(item.split())), item) for n, item in items
    )
    (result,) = finder.examine([(pa.array([text]), pa.nulls(1))])
    assert summarize_matches(result[0].as_py()) == brute_force(
        items, LeakThresholds(ngram_size)
    )(text)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    items = [
        (10, "One two three four five six seven eight nine ten eleven."),
        (9, "Ça va?"),
    ]
    documents = [
        (1, "É: ONE, two;three four five\nsix seven eight nine TEN (Ça-va) ça va."),
        (2, "one two three four five six seven eight nine eleven"),
    ]
    result_df = decontaminate(table(spark, documents), table(spark, items, ITEM_SCHEMA))
    assert collect_sorted_rows(result_df, "doc_id", "item_ids", "clean_text") == [
        (1, ["10", "9"], "É: ) ça va."),
        (2, [], documents[1][1]),
    ]


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [(LeakThresholds(), 1 << 20), (LeakThresholds(7, 0.5), 25_000)],
)
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, limits, automaton_bytes
):
    long_item = " ".join(generate_text(6, 30_000).split()[5000:15_000])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(1, 12)),
        (4, long_item),
        (5, "漢字 🙂"),
    ]
    items += [
        (6, generate_text(3, 20)),
        (6, generate_text(3, 20)),
        (6, generate_text(4, 11)),
        (7, generate_text(3, 9) + " x y z"),
    ]
    documents_df = table(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS spans", "2 AS earlier"
    )
    result_df = decontaminate(
        documents_df, table(spark, items, ITEM_SCHEMA), limits, automaton_bytes
    )
    assert set(result_df.columns) == {
        *documents_df.columns,
        "n_words",
        "item_ids",
        "clean_text",
    }

    rows = result_df.collect()
    find_matches = brute_force(items, limits)
    expected = sort_rows(
        (doc_id, *find_matches(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, *summarize_matches(row)) for row in rows) == expected
    for row in rows:
        matched_positions = set(summarize_matches(row)[1])
        assert matched_positions or row.clean_text == row.text
        remaining_words = tuple(
            word
            for i, word in enumerate(tokenize(row.text))
            if i not in matched_positions
        )
        assert tokenize(row.clean_text) == remaining_words


def test_handles_empty_benchmark_or_corpus(spark):
    empty_items_df = table(spark, [], ITEM_SCHEMA)
    items_df = table(spark, [(1, "a")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        decontaminate(table(spark, [(1, "a")]), empty_items_df), "clean_text"
    ) == [("a",)]
    assert decontaminate(table(spark, []), items_df).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    find_matches = brute_force(
        queries.read_table(spark, sample_dir, "benchmark").collect()
    )
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        n_words, matched_positions, item_ids = find_matches(row.text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                n_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert collect_sorted_rows(
        queries.benchmark_leaks(spark, sample_dir), "*"
    ) == sort_rows(expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
