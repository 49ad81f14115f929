import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest

from stintwise.llm import queries
from stintwise.llm.exact_dedup import (
    BLOCK_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from stintwise.sql_specs import load_specs
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


def generate_short_texts():
    """Generate short texts from a small alphabet.

    This produces many shared prefixes, reordered blocks and high-frequency blocks.
    """
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices("aaé \n", k=rng.randint(0, 8)))) for n in range(1500)
    ]


@pytest.mark.parametrize(
    ("rows", "block_bytes"),
    [
        (generate_short_texts(), 3),
        (EDGE_CASE_ROWS, 16 * BLOCK_BYTES),
        ([], BLOCK_BYTES),
    ],
)
def test_duplicate_groups_match_brute_force(spark, rows, block_bytes):
    result_df = find_exact_duplicates(table(spark, rows), block_bytes).drop("row")
    assert collect_sorted_rows(result_df, "*") == sort_rows(brute_force(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents_df = table(
        spark, [*EDGE_CASE_ROWS[:10], (9, generate_text(3, 120).replace(" ", "\r\n"))]
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    dropped_rows = {(2, ""), (None, generate_text(2, 90))}
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS[:10]) - dropped_rows
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(load_specs()["exact_copies"]).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, f"{data_dir}/sf0.01"), expected)


def test_breaks_id_and_text_ties_by_remaining_columns(spark):
    rows = [(1, "same", source) for source in ("web", "books", "news")]
    deduped_df = drop_exact_duplicates(
        table(spark, rows, "doc_id long, text string, source string")
    )
    assert collect_sorted_rows(deduped_df, "source") == [("books",)]
