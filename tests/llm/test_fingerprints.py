from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from stintwise.llm import fingerprints
from stintwise.llm.fingerprints import Sketcher, with_sketches
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    uses_python_udf,
)

SPARK_HASH_SEED = 42


def extract_shingles(text):
    data = (text or "").encode()
    return {data[start : start + 16] for start in range(max(len(data) - 15, 1))}


def sample_shingle_hashes(text, scale=4):
    hashes = (
        xxh64_intdigest(shingle, SPARK_HASH_SEED) for shingle in extract_shingles(text)
    )
    return sorted(value for value in hashes if value < 2**64 // scale)


def compare_fingerprints(spark, text_a, text_b):
    pair_df = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    a, b = (Sketcher().sketch(col(name)) for name in "ab")
    sketches_equal = fingerprints.serialize_sketch(a) == fingerprints.serialize_sketch(
        b
    )
    return pair_df.select(
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
        sketches_equal,
    ).first()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_sketch_contains_all_hashes_below_threshold(spark, rows):
    sketches_df = with_sketches(table(spark, rows))
    assert not uses_python_udf(sketches_df)
    expected = sort_rows((doc_id, sample_shingle_hashes(text)) for doc_id, text in rows)
    assert collect_sorted_rows(sketches_df, "doc_id", "sketch.hashes") == expected


def test_sketch_scale_is_configurable(spark):
    sketches_df = with_sketches(table(spark, EDGE_CASE_ROWS), Sketcher(scale=16))
    expected = sort_rows(
        (doc_id, sample_shingle_hashes(text, 16)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(sketches_df, "doc_id", "sketch.hashes") == expected


def test_short_near_duplicates_have_nonzero_jaccard(spark):
    texts = [generate_text(n, 30)[:60] for n in range(100)]
    pairs = [(text, text[:40] + other[:20]) for text, other in pairwise(texts)]
    a, b = (Sketcher().sketch(col(name)) for name in "ab")
    zero_similarity_df = table(spark, pairs, "a string, b string").where(
        fingerprints.estimate_jaccard(a, b) == 0
    )
    assert collect_sorted_rows(zero_similarity_df, "a") == []


def test_estimates_approximate_exact_jaccard_and_containment(spark):
    text_a = generate_text(1, 2000) + generate_text(2, 1000)
    text_b = generate_text(1, 2000) + generate_text(3, 3000)
    a = extract_shingles(text_a)
    b = extract_shingles(text_b)
    jaccard, containment, _ = compare_fingerprints(spark, text_a, text_b)
    assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.04)
    assert containment == pytest.approx(len(a & b) / len(a), abs=0.04)


def test_containment_detects_short_passage_in_long_text(spark):
    jaccard, containment, _ = compare_fingerprints(
        spark, generate_text(1, 40), generate_text(2, 40_000) + generate_text(1, 40)
    )
    assert jaccard < 0.01
    assert containment == 1


def test_texts_shorter_than_a_shingle_match_only_if_equal(spark):
    assert (
        compare_fingerprints(spark, None, "")
        == compare_fingerprints(spark, "a", "a")
        == (1, 1, True)
    )
    assert compare_fingerprints(spark, "a", "b") == (0, 0, False)


def test_merged_sketches_equal_hash_union_and_estimate_containment(spark):
    rows = [
        (1, generate_text(1, 300)),
        (1, generate_text(2, 300)),
        (1, generate_text(2, 300)),
        (None, generate_text(2, 300)),
    ]
    merged_df = fingerprints.merge_sketches(with_sketches(table(spark, rows)), "doc_id")
    expected_union = {
        (key, value) for key, text in rows for value in sample_shingle_hashes(text)
    }
    assert collect_sorted_rows(merged_df, "*") == sort_rows(expected_union)
    containment_by_id = dict(
        fingerprints.estimate_collection_containment(merged_df).collect()
    )
    assert containment_by_id == {None: 1, 1: pytest.approx(0.5, abs=0.1)}


def test_merging_empty_input_returns_no_rows(spark):
    merged_df = fingerprints.merge_sketches(with_sketches(table(spark, [])), "doc_id")
    assert (
        merged_df.collect()
        == fingerprints.estimate_collection_containment(merged_df).collect()
        == []
    )
