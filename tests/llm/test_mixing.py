import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stintwise.llm import queries
from stintwise.llm.mixing import MixTarget, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    uses_python_udf,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
ROWS = [(n, generate_text(n, 4 + n % 11), source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = sum(
    (Counter({source: len(text.split()) + 1}) for _, text, source in ROWS), Counter()
)


def entropy(weights):
    return -sum(
        weight / sum(weights) * math.log(weight / sum(weights)) for weight in weights
    )


def check_mix_and_get_weights(spark, target):
    """Assert that the mix follows its weights and samples each source evenly; return the weights."""
    mixed_df = mix_sources(table(spark, ROWS, DOCUMENT_SCHEMA), target)
    assert not uses_python_udf(mixed_df)
    rows = mixed_df.collect()
    weights = {row.source: row.source_weight for row in rows}
    raw_weights = {
        source: n_tokens ** rows[0].exponent
        for source, n_tokens in TOKENS_BY_SOURCE.items()
    }
    counts_by_doc = Counter(row.doc_id for row in rows)
    for source, raw_weight in raw_weights.items():
        assert weights[source] == pytest.approx(raw_weight / sum(raw_weights.values()))
        token_budget = weights[source] * TOKENS_BY_SOURCE.total() * target.budget
        tokens_used = 0
        source_rows = sorted(
            (row.progress, row.n_tokens) for row in rows if row.source == source
        )
        for progress, n_tokens in source_rows:
            assert progress == pytest.approx(tokens_used / token_budget)
            tokens_used += n_tokens
        assert abs(tokens_used - token_budget) <= 7.5
        counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
        assert max(counts) <= math.ceil(target.max_epochs)
    return weights


@pytest.mark.parametrize("evenness", [0.5, 1])
def test_weights_reach_target_entropy(spark, evenness):
    weights = check_mix_and_get_weights(
        spark, MixTarget(evenness, budget=0.6, max_epochs=50)
    )
    input_entropy = entropy(TOKENS_BY_SOURCE.values())
    target_entropy = input_entropy + evenness * (math.log(3) - input_entropy)
    assert entropy(weights.values()) == pytest.approx(target_entropy, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = check_mix_and_get_weights(spark, MixTarget(evenness=1, max_epochs=3))
    assert weights[None] * TOKENS_BY_SOURCE.total() / TOKENS_BY_SOURCE[
        None
    ] == pytest.approx(3, abs=1e-4)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def run_mix(n_partitions, seed):
        documents_df = table(spark, ROWS, DOCUMENT_SCHEMA).repartition(n_partitions)
        return collect_sorted_rows(
            mix_sources(documents_df, MixTarget(seed=seed), lit(1)), "doc_id", "epoch"
        )

    assert run_mix(1, seed=0) == run_mix(5, seed=0) != run_mix(5, seed=1)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_single_source_is_fully_included_in_every_epoch(spark, rows):
    documents_df = table(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    mixed_df = mix_sources(documents_df, MixTarget(budget=2))
    expected = [(*row, epoch, "extra") for row in rows for epoch in (0, 1)]
    assert collect_sorted_rows(
        mixed_df, "doc_id", "text", "epoch", "budget"
    ) == sort_rows(expected)


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=5, max_epochs=4)


def test_sample_data_weights_match_exponent_grid_search(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    token_counts = Counter()
    target = MixTarget()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        token_counts[row.source] += len(row.text.encode().split()) + 1
    shares = np.array(list(token_counts.values())) / token_counts.total()
    target_entropy = entropy(shares) + target.evenness * (
        math.log(len(shares)) - entropy(shares)
    )
    candidates = (
        shares**exponent / sum(shares**exponent) for exponent in np.linspace(0, 1, 5001)
    )
    weights = next(
        w
        for w in candidates
        if max(w / shares) <= target.max_epochs and entropy(w) <= target_entropy
    )

    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.source: row.source_weight for row in mixed_rows} == pytest.approx(
        dict(zip(token_counts, weights)), rel=1e-3
    )
