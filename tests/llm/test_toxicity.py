import math
import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg

from stintwise.llm import queries, subsequence_kernel
from stintwise.llm.toxicity import TokenizedTexts, fit_svm, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

# Mild insults inserted into synthetic text to create toxic examples.
INSULTS = ("nincompoop", "dimwit", "buffoon", "scoundrel")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, *insults):
    return " ".join(
        f"{generate_text(seed + i, 12)} {insult}." for i, insult in enumerate(insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_toxic_text(3 * n, *rng.sample(INSULTS, 1 + n % 2)))
        for n in range(100, 180)
    ]
    rows += [(n, generate_text(n, 25)) for n in range(1000, 1200)]
    labels = [(n, int(n < 1000)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 1),
        (100, 0),
    ]
    return fit_toxicity(
        table(spark, [*rows, *EDGE_CASE_ROWS]), table(spark, labels, LABEL_SCHEMA)
    )


@cache
def vector(word):
    padded, weights = f"^{word}$", Counter()
    for length in subsequence_kernel.LENGTHS:
        for indices in combinations(range(len(padded)), length):
            if (
                skipped := indices[-1] - indices[0] + 1 - length
            ) <= subsequence_kernel.MAX_SKIPPED:
                weights[tuple(padded[i] for i in indices)] += (
                    subsequence_kernel.DECAY**skipped
                )
    norm = math.hypot(*weights.values())
    return Counter({key: value / norm for key, value in weights.items()})


def dense_kernel(left_words, right_words):
    """Compute the reference kernel matrix by summing over all subsequences, without hashing."""
    pairs = [(vector(a), vector(b)) for a in left_words for b in right_words]
    products = [sum(a[key] * b[key] for key in a.keys() & b.keys()) for a, b in pairs]
    return np.reshape(products, (len(left_words), len(right_words)))


def test_kernel_matches_sum_over_all_subsequences():
    words = ["a", "ab", "aaaaaa", "banana", "bandana", "dimwit", "dimxwit", "漢字漢"]
    kernel = subsequence_kernel.SubsequenceKernel().matrix(words, words)
    assert kernel == pytest.approx(dense_kernel(words, words), abs=1e-5)


def test_svm_matches_dense_dual_solution_when_all_rows_are_landmarks():
    positives = {"dimwit": 3, "dimwits": 1}
    negatives = {"dim": 4, "wit": 1, "timid": 1, "twit": 9}
    words = [*positives, *negatives]
    signs = np.array([1, 1, -1, -1, -1, -1])
    costs = 10 * np.array([3, 1, 2, 1, 1, 3])
    hessian = (dense_kernel(words, words) + 1) * np.outer(signs, signs) + np.diag(
        1 / costs
    )
    dual = np.zeros(len(words))
    for i in list(range(len(words))) * 2000:
        dual[i] = max(dual[i] + (1 - hessian[i] @ dual) / hessian[i, i], 0)
    kernel = subsequence_kernel.SubsequenceKernel()
    bias, coefficients = fit_svm(kernel, words, positives, negatives)
    assert [bias, *coefficients] == pytest.approx(
        [signs @ dual, *(signs * dual)], abs=1e-3
    )


def test_scores_match_dense_kernel(spark, model):
    words = ["dimwit", "dimxwit", "bakedi", "buff"]
    margins = dense_kernel(words, model.landmarks) @ model.coefficients + model.bias
    toxicity = np.clip(margins + 0.5, 0, 1)
    features = [
        np.ones(4),
        np.clip(margins, -1, 1),
        np.tanh(toxicity / 2),
        np.tanh(200 * toxicity),
    ]
    scores = collect_sorted_rows(
        model.score(table(spark, list(enumerate(words)))), "doc_id", "score"
    )
    expected = 1 / (1 + np.exp(-model.calibration @ features))
    assert [score for _, score in scores] == pytest.approx(expected, abs=0.01)


def test_detects_obfuscated_insults(spark, model):
    obfuscated_words = [
        "BUFFOON",
        "d.i.m.w.i.t",
        "d i m w i t",
        "scounxdrel",
        "nincomppoop",
        "scondrel",
    ]
    rows = [
        (n, generate_toxic_text(5000 + 2 * n, word, word))
        for n, word in enumerate(obfuscated_words)
    ]
    assert collect_sorted_rows(model.drop_toxic(table(spark, rows)), "text") == []


def test_detects_insults_split_by_whitespace(spark, model):
    # The split spellings are synthetic test data.
    split_words = [
        "d. i. m. w. i. t",
        "di m wi t",
        "b  u  f  f  o  o  n",
        "sc ou nx dr el",
        "bu\nff oon",
    ]
    rows = [
        (n, generate_toxic_text(6000 + 2 * n, word, word))
        for n, word in enumerate(split_words)
    ]
    assert collect_sorted_rows(model.drop_toxic(table(spark, rows)), "text") == []


def test_learns_toxic_phrase_made_of_benign_words(spark):
    # The toxic phrase and the similar benign phrases are synthetic test data.
    toxic_phrase = "go eat dirt"
    benign_phrases = ("go eat lunch", "worms eat dirt")
    rows = [
        (
            n,
            generate_toxic_text(
                3 * n, *([toxic_phrase] * 2 if n % 2 else benign_phrases)
            ),
        )
        for n in range(220)
    ]
    labels = table(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    filtered_df = fit_toxicity(table(spark, rows), labels).drop_toxic(
        table(spark, rows[200:])
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[200::2]


@pytest.mark.parametrize("floor", [-1.2, -0.8, 0.0])
def test_finds_all_windows_above_margin_threshold(floor):
    texts = [
        generate_text(1, 9000),
        "",
        "ba",
        "ke b a ke d i",
        "ba ba ba ba ba ba",
        "漢 字漢 é",
    ]
    kernel = subsequence_kernel.SubsequenceKernel()
    landmarks = ["bake", "bakedi", "babababa", "漢字漢", "morusate", "linofu"]
    weights = kernel.combination(landmarks, np.array([1.5, 2, 2, 2, 3, -2]))
    windows, offset = [], 0
    for words in map(str.split, texts):
        for start in range(len(words)):
            for count in range(2, min(len(words) - start, 24) + 1):
                if len(window_text := "".join(words[start : start + count])) <= 24:
                    windows.append((offset + start, count, window_text))
        offset += len(words)
    margins = (
        kernel.products([window_text for _, _, window_text in windows], weights) - 1
    )
    expected = [window for window, margin in zip(windows, margins) if margin > floor]
    assert expected
    assert (
        list(zip(*TokenizedTexts.of(texts).windows(kernel, weights, -1.0, floor)[:3]))
        == expected
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    rows = [
        (1, generate_text(7, 30_000)),
        (2, f"{generate_text(7, 30_000)} {' '.join(INSULTS)}"),
    ]
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        model.score(table(spark, rows)), "doc_id", "score"
    )
    assert 0 <= clean_score < 0.5 < toxic_score <= 1


def test_preserves_clean_edge_case_rows_and_columns(spark, model):
    documents = table(spark, EDGE_CASE_ROWS)
    filtered_df = model.drop_toxic(documents)
    assert filtered_df.columns == documents.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == sort_rows(
        (*row, "extra") for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, model, rows):
    assert (
        collect_sorted_rows(model.drop_toxic(table(spark, rows)), "doc_id", "text")
        == rows
    )


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(1, 1), (4, 0)]])
def test_drops_nothing_when_a_class_has_no_training_words(spark, labels):
    documents = table(spark, EDGE_CASE_ROWS[:8])
    assert (
        fit_toxicity(documents, table(spark, labels, LABEL_SCHEMA))
        .drop_toxic(documents)
        .count()
        == 8
    )


def test_fits_with_one_labelled_sentence_per_class(spark):
    documents = table(
        spark, [(1, "You dimwit."), (2, "You darling."), (3, "What a dimwit.")]
    )
    model = fit_toxicity(documents, table(spark, [(1, 1), (2, 0)], LABEL_SCHEMA))
    assert collect_sorted_rows(model.drop_toxic(documents), "doc_id") == [(2,)]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scores = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_df = scores.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01
