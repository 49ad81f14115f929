import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, generate_text, table
from tests.usage import usage_of

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 150), "small" if n % 8 == 0 else "large")
    for n in range(100, 180)
]
# Synthetic text with a mild insult inserted to trigger the toxicity filter.
TOXIC_DOCUMENTS = [
    (n, f"{generate_text(n, 60)} nincompoop {generate_text(-n, 60)}", "large")
    for n in range(200, 240)
]
COPY = (300, generate_text(100, 150).replace(" ", "\n"))
NEAR_COPY = (301, replace_random_words(generate_text(101, 150), 0, 1))


def write_corpus(spark, corpus_dir, documents, labels):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows as the pipeline runs, keyed by stage name."""
    inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, documents_df, corpus_dir):
            inputs[name] = documents_df.collect()
            return stage(spark, documents_df, corpus_dir)

        return name, wrapper

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def test_each_stage_produces_expected_output(spark, tmp_path, stage_inputs):
    null_source_rows = [(*row, None) for row in (COPY, NEAR_COPY, *EDGE_CASE_ROWS)]
    labels = [
        (n, int(n >= 200)) for n, _, _ in [*CLEAN_DOCUMENTS[5:], *TOXIC_DOCUMENTS[5:]]
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS, *null_source_rows], labels
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()

    assert len({tuple(rows[0].__fields__) for rows in stage_inputs.values()}) == 1
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        [(row.doc_id, row.text) for row in rows] for rows in stage_inputs.values()
    )
    assert set(raw) - set(non_toxic) == {row[:2] for row in TOXIC_DOCUMENTS}
    assert set(non_toxic) - set(exact_deduped) == {
        COPY,
        (2, ""),
        (None, generate_text(2, 90)),
    }
    assert len(exact_deduped) == len(set(exact_deduped))
    assert set(exact_deduped) - set(near_deduped) == {NEAR_COPY}
    assert set(mixed) <= set(near_deduped)
    assert mixed.count((104, generate_text(104, 150))) > 1
    assert sorted(row.text for row in result) == sorted(text or "" for _, text in mixed)
    assert all(row.n_tokens == len(row.ids) for row in result)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_drops_near_duplicates_without_broadcast(spark, tmp_path):
    table(spark, [CLEAN_DOCUMENTS[1][:2], NEAR_COPY]).write.parquet(
        path := str(tmp_path / "documents")
    )
    with usage_of(spark) as usage:
        deduped_rows = corpus_pipeline.drop_near_copies(
            spark, spark.read.parquet(path), path
        ).collect()
    assert [row.doc_id for row in deduped_rows] == [101]
    assert usage.plans
    assert not any("BroadcastExchange" in plan for plan in usage.plans)
