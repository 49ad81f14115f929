import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from stintwise.llm import language_id, queries
from stintwise.llm.language_id import LanguageModel, fit_languages
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, collect_sorted_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Derive two more synthetic languages from the same text by character substitution.
LANGUAGE_CHAR_MAPS = {
    "plain": {},
    "round": str.maketrans("aeibkd", "öyåvzx"),
    "greek": str.maketrans("aeioubkdmrstlnfgp", "αειουβκδμρστλνφγπ"),
}


def make_labelled_row(seed, n_words, lang):
    return seed, generate_text(seed, n_words).translate(LANGUAGE_CHAR_MAPS[lang]), lang


@pytest.fixture(scope="module")
def model(spark):
    row_counts = {"plain": 300, "round": 30, "greek": 3}
    rows = [
        make_labelled_row(n, 40, lang)
        for lang in row_counts
        for n in range(row_counts[lang])
    ]
    rows += [
        (None, None, "empty"),
        (1, "123", "digits"),
        (2, generate_text(0, 9), None),
        *rows[:5],
    ]
    return fit_languages(
        table(spark, rows, LABELLED_SCHEMA), sample_rows=50, landmarks=30
    )


def dense_kernel(texts, other_texts):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    pairs = [
        (a, b)
        for a in map(extract_ngrams, texts)
        for b in map(extract_ngrams, other_texts)
    ]
    return np.reshape(
        [len(a & b) / math.sqrt(len(a) * len(b)) for a, b in pairs], (len(texts), -1)
    )


def test_presence_vector_dot_products_match_blended_spectrum_kernel():
    texts = ["a", "Banana banana", "bandana", "漢字"]
    (vectors,) = language_id._iter_presence_vectors(
        texts, np.unique(language_id._extract_ngrams(texts)[1])
    )
    assert vectors @ vectors.T == pytest.approx(dense_kernel(texts, texts), abs=1e-5)


def test_scores_match_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        make_labelled_row(n, 1, lang)
        for lang in sorted(LANGUAGE_CHAR_MAPS)
        for n in (1, 2, 3)
    ]
    texts = [text for _, text, _ in rows]
    targets = np.eye(3).repeat(3, axis=0)
    model = fit_languages(
        table(spark, rows, LABELLED_SCHEMA), sample_rows=3, landmarks=9
    )
    # A text shorter than every excerpt length is counted once per excerpt and once in full.
    ridge = language_id._RIDGE / (1 + len(language_id._EXCERPT_CHARS))
    dual_coefs = np.linalg.solve(
        dense_kernel(texts, texts) + ridge * np.eye(9), targets
    )
    unseen_rows = [
        make_labelled_row(n, 5, lang) for n, lang in enumerate(LANGUAGE_CHAR_MAPS, 4)
    ]
    exp_scores = np.exp(
        language_id._SHARPNESS
        * dense_kernel([row[1] for row in unseen_rows], texts)
        @ dual_coefs
    )
    predictions_df = model.predict(table(spark, unseen_rows, LABELLED_SCHEMA))
    predictions = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in predictions] == [
        sorted(LANGUAGE_CHAR_MAPS)[i] for i in exp_scores.argmax(axis=1)
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        exp_scores.max(1) / exp_scores.sum(1), abs=1e-3
    )


def test_ties_are_broken_by_language_sort_order(spark):
    model = LanguageModel(
        ["a", "b"], np.zeros(1, np.uint32), np.ones((1, 2), np.float32)
    )
    assert collect_sorted_rows(
        model.predict(table(spark, [(1, "x")])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_longer_landmarks_yield_more_ngram_features(spark):
    documents_df = table(spark, [make_labelled_row(1, 400, "plain")], LABELLED_SCHEMA)
    short_features, long_features = (
        fit_languages(documents_df, landmark_chars=n).features for n in (300, 3000)
    )
    assert len(short_features) < len(long_features)


def test_learns_rare_languages(spark, model):
    rows = [
        make_labelled_row(n, n, lang)
        for lang in LANGUAGE_CHAR_MAPS
        for n in (5, 50_000)
    ]
    assert model.languages == sorted(LANGUAGE_CHAR_MAPS)
    assert (
        model.predict(table(spark, rows, LABELLED_SCHEMA))
        .where("lang = lang_pred")
        .count()
        == 6
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.predict(
        table(spark, [*EDGE_CASE_ROWS, (9, "12 ² _ 🙂")])
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {1, 2, 3, 9}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_empty_tables(spark, model):
    assert model.predict(table(spark, [])).count() == 0
    predictions_df = fit_languages(table(spark, [], LABELLED_SCHEMA)).predict(
        table(spark, [(1, "a")])
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    predictions_df = queries.languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.99
