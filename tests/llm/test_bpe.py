import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from stintwise.llm import bpe, queries
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, collect_sorted_rows, table


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def generate_edge_case_texts(num_texts):
    # U+10570 and U+11F50 are a letter and a digit added after Java 17's Unicode version.
    fragments = [*" \n\t\r'aé1٣.漢🙂\x85\xa0\x1c᠎　́\U00010570\U00011f50\U000e0fff"]
    fragments += [
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "'re",
        "the",
        "<|endoftext|>",
        "<|endoftext",
        "...",
    ]
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(num_texts)
    ]


@pytest.mark.parametrize("block_words", [500, bpe.BLOCK_WORDS])
def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library, block_words
):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(3000))]
    encoded_df = bpe.encode(table(spark, rows), vocabulary, block_words)
    decoded_df = bpe.decode(encoded_df, vocabulary, keep_ids=True)
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "text") == sort_rows(
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    )


@given(strategies.text("aehtn0.", min_size=1, max_size=60))
def test_merges_apply_by_rank_then_position(vocabulary, library, word):
    expected = [token.value for token in library.model.tokenize(word)]
    assert bpe.merge_symbols(word, vocabulary.ranks) == expected


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary, library):
    partial_char_ids = library.encode("漢").ids[:1]
    rows = [(1, None), (2, []), (3, [64, None, 99_999, -1, 65]), (4, partial_char_ids)]
    ids_df = spark.createDataFrame(rows, "piece long, ids array<int>")
    expected = [(1, ""), (2, ""), (3, "ab"), (4, "�")]
    assert (
        collect_sorted_rows(bpe.decode(ids_df, vocabulary), "piece", "text") == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input(spark, vocabulary, rows):
    decoded_df = bpe.decode(bpe.encode(table(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (doc_id, "") for doc_id, _ in rows
    ]


def test_rejects_non_byte_level_models():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_checksums_match_reference_tokenizer(spark, data_dir, library):
    sample_dir = str(data_dir / "sf0.001")
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, sample_dir), "*"
    ) == sort_rows(expected)
