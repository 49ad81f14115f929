import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from stintwise.llm import queries
from stintwise.llm.substring_dedup import remove_duplicate_substrings
from stintwise.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.llm.test_shared_passages import find_shared_spans

short_bytes_strategy = strategies.lists(
    strategies.sampled_from(b"\x00ab\xff"), max_size=50
).map(bytes)


@settings(deadline=None)
@given(strategies.lists(short_bytes_strategy, min_size=1, max_size=5))
def test_suffix_arrays_match_naive_sort(strings):
    expected, offset = [], 0
    for string in strings:
        suffixes = sorted((string[start:], start) for start in range(len(string)))
        expected += [offset + start for _, start in suffixes]
        offset += len(string)
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([*map(len, strings)])
    assert build_suffix_arrays(data, lengths).tolist() == expected


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + window]
        for data in texts
        for start in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        covered = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                covered[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", covered)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, covered) if not is_duplicate
        )


def run_substring_dedup(spark, rows, window):
    deduplicated_df = remove_duplicate_substrings(table(spark, rows), window)
    return sort_rows(
        (doc_id, n_bytes, [tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in collect_sorted_rows(
            deduplicated_df, "doc_id", "n_bytes", "removed", "kept_bytes"
        )
    )


def test_injected_duplicates_match_brute_force(spark):
    passage = generate_text(20, 100)
    long_text = dict(EDGE_CASE_ROWS)[2**62 + 1]
    texts = [
        *(
            f"{generate_text(100 + n, 50)} {passage} {generate_text(200 + n, 50)}"
            for n in range(60)
        ),
        *(replace_random_words(generate_text(21, 300), seed, 3) for seed in range(30)),
        *(
            f"{delimiter}{generate_text(length, 100)[:length]}{delimiter}"
            for length in (399, 400)
            for delimiter in "12"
        ),
        *(f"{letter}{generate_text(22, 90)}" for letter in "éũ"),
        generate_text(23, 100) + generate_text(24, 30) + generate_text(23, 100),
        generate_text(25, 9) * 12,
        "q" * 400,
        "r" * 401,
        long_text[(1 << 17) - 250 : (1 << 17) + 250],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert run_substring_dedup(spark, rows, 400) == sort_rows(brute_force(rows, 400))


@pytest.mark.parametrize("window", [1, 13])
def test_dense_short_duplicates_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(60)]
    assert run_substring_dedup(spark, rows, window) == sort_rows(
        brute_force(rows, window)
    )


def test_empty_table(spark):
    assert run_substring_dedup(spark, [], 400) == []


def test_sample_data_matches_brute_force(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    n_shared_words = {
        doc_id: sum(end - start for start, end in spans)
        for (doc_id, _), spans in find_shared_spans(rows, 51).items()
    }
    assert collect_sorted_rows(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (bool(spans), (n_bytes - len(kept_bytes)) / max(n_bytes, 1))
        + (n_shared_words[doc_id], n_shared_words[doc_id] > 0)
        for doc_id, n_bytes, spans, kept_bytes in brute_force(rows, 400)
    )
