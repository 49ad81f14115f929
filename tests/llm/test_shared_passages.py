import random
import re
from collections import defaultdict

import pytest

from stintwise.llm import queries
from stintwise.llm.shared_passages import find_shared_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def find_shared_spans(rows, window):
    """Map each distinct row to the word spans covered by windows that also occur in another row."""
    words_by_row = {
        row: tuple(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows
    }
    occurrences_by_window = defaultdict(list)
    covered = {row: bytearray(len(words_by_row[row])) for row in words_by_row}
    for row, words in words_by_row.items():
        for start in range(len(words) - window + 1):
            occurrences_by_window[words[start : start + window]].append((row, start))
    for occurrences in occurrences_by_window.values():
        if len({row for row, _ in occurrences}) > 1:
            for row, start in occurrences:
                covered[row][start : start + window] = b"x" * window
    return {
        row: [match.span() for match in re.finditer(b"x+", covered[row])]
        for row in words_by_row
    }


def assert_equals_brute_force(spark, rows, window):
    actual = collect_sorted_rows(
        find_shared_passages(table(spark, rows), window), "row.doc_id", "shared"
    )
    assert sort_rows(
        (doc_id, [*map(tuple, spans)]) for doc_id, spans in actual
    ) == sort_rows(
        (doc_id, spans)
        for (doc_id, _), spans in find_shared_spans(rows, window).items()
        if spans
    )


def test_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    long_passage, short_passage, unshared_passage = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in {"a": 51, "b": 50, "c": 60}.items()
    )
    texts = [
        f"one {long_passage} two",
        f"{long_passage} three",
        f"{short_passage} four",
        f"five {short_passage}",
        f"{unshared_passage} {unshared_passage}",
    ]
    table(spark, [*enumerate(texts), (5, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_removed", "n_shared_words", "has_shared_passage"
    ) == [
        *((doc_id, 0, 51, True) for doc_id in (0, 1)),
        *((doc_id, 0, 0, False) for doc_id in (2, 3, 4, 5)),
    ]


def test_shared_passages_match_brute_force(spark):
    passage = generate_text(30, 51)
    texts = [
        *(
            f"{generate_text(300 + n, n)} {passage} {generate_text(400 + n, 40 - n)}"
            for n in range(41)
        ),
        *(replace_random_words(generate_text(31, 300), seed, 4) for seed in range(10)),
        *(
            generate_text(32, 70).replace(" ", separator)
            for separator in (" ", "\r\n\t\x0b\x0c", "\xa0", "\x1c")
        ),
        *("ha " * n_repeats for n_repeats in (50, 51, 400)),
        f"{generate_text(33, 9)} " * 30,
        *(
            f"{generate_text(34, 30)} {('w' * position + 'v').ljust(word_length, 'w')} {generate_text(35, 30)}"
            for word_length in (7, 8, 9, 16, 17)
            for position in range(word_length)
        ),
    ]
    assert_equals_brute_force(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], 51)


@pytest.mark.parametrize("window", [1, 12])
def test_dense_short_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(20)]
    assert_equals_brute_force(spark, rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_returns_no_rows_when_no_text_fills_a_window(spark, rows):
    assert find_shared_passages(table(spark, rows)).isEmpty()
