"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm import periodic_runs
from stintwise.llm.periodic_runs import RunFinder, find_runs
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text, table


def brute_force(text: str | None, min_words: int = 12) -> tuple[list[tuple], str]:
    """Return the periodic runs, sorted by start and period, and the text with them collapsed."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(len(words) // 2, 0, -1):
        bounds = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        starts, ends = bounds[::2], bounds[1::2] + period
        long_enough = ends - starts >= max(min_words, 2 * period)
        spans = zip(starts[long_enough].tolist(), ends[long_enough].tolist())
        min_period_by_span.update(dict.fromkeys(spans, period))
    runs = sorted(
        (start, period, end) for (start, end), period in min_period_by_span.items()
    )
    dropped_positions = {
        i for start, period, end in runs for i in range(start + period, end)
    }
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    return [(start, end - start, period) for start, period, end in runs], collapsed


def find_runs_locally(texts: list[str], min_words: int = 12) -> list[tuple]:
    batches = RunFinder(min_words).examine([pa.array(texts, pa.string())])
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for batch in batches
        for row in batch.to_pylist()
    ]


def test_overlapping_runs_match_hand_computed_result():
    text = "go " + "ha " * 12 + "no\tha\nno  ha no ha no ha no ha no ha stop"
    assert find_runs_locally([text]) == [([(1, 12, 1), (12, 13, 2)], "go ha no stop")]


@pytest.mark.parametrize(
    ("period", "length"), [(1, 12), (5, 12), (6, 12), (7, 14), (500, 1000)]
)
def test_minimum_run_length_boundary(period, length):
    words = [f"w{i % period}" for i in range(length)]
    for padding in range(0, 40, 7):
        prefix = [f"p{i}" for i in range(padding)]
        at_minimum, below_minimum = find_runs_locally(
            [" ".join(prefix + words), " ".join(prefix + words[:-1])]
        )
        assert (at_minimum[0], below_minimum[0]) == ([(padding, length, period)], [])


_REPEAT_STRATEGY = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=20), st.integers(1, 6)), max_size=6
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(_REPEAT_STRATEGY, st.integers(1, 3)), max_size=4),
    st.integers(2, 15),
)
def test_nested_repeats_match_brute_force(text_specs, min_words):
    texts = [
        " ".join("".join(pattern * n for pattern, n in segments) * n_repeats)
        for segments, n_repeats in text_specs
    ]
    assert find_runs_locally(texts, min_words) == [
        brute_force(text, min_words) for text in texts
    ]


def test_worst_case_texts_match_brute_force():
    fibonacci_word, rng = "a", random.Random(1)
    while len(fibonacci_word) < 6000:
        fibonacci_word = fibonacci_word.translate({ord("a"): "ab", ord("b"): "a"})
    sequences = [fibonacci_word, rng.choices("ab", k=5000), ("a" * 700 + "b") * 5]
    texts = [" ".join(sequence) for sequence in sequences]
    assert find_runs_locally(texts) == [brute_force(text) for text in texts]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(periodic_runs, "mixed", lambda left, right: left * np.uint64(0))
    texts = [" ".join(random.Random(seed).choices("aab", k=200)) for seed in (1, 1, 2)]
    assert find_runs_locally(texts) == [brute_force(text) for text in texts]


def test_long_single_word_run_is_extended_only_once(monkeypatch):
    original_agreement = periodic_runs.agreement
    lags = []

    def agreement_spy(words, position, lag):
        lags.append(lag)
        return original_agreement(words, position, lag)

    monkeypatch.setattr(periodic_runs, "agreement", agreement_spy)
    assert find_runs_locally(["la " * 300_000]) == [([(0, 300_000, 1)], "la")]
    assert lags == [1, 1]


def test_edge_cases_preserve_columns_and_runs_do_not_span_rows(spark):
    half_run = "x y z " * 2
    rows = [
        *EDGE_CASE_ROWS,
        (9, half_run),
        (9, half_run),
        (10, f"{generate_text(1, 9)} " * 3),
        (11, "é b " * 20),
    ]
    result_df = find_runs(table(spark, rows).selectExpr("*", "1 AS runs", "2 AS found"))
    assert set(result_df.columns) == {
        *table(spark, rows).columns,
        "found",
        "runs",
        "collapsed",
    }
    actual = [
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_empty_table_returns_no_rows(spark):
    assert find_runs(table(spark, [])).collect() == []
