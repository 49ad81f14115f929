"""Build a tokenised training mix from a directory of raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All but
the last preserve the columns of ``docs``. See the underlying operators for how each stage handles
nulls, empty strings and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stintwise.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from stintwise.llm.documents import (
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from stintwise.llm.queries import read_table, read_vocabulary
from stintwise.sources.scratch import Workspace, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and treating null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle overlap."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampling produces duplicate rows."""
    return restore_passthrough_columns(
        mixing.mix_sources(
            docs.select(*alias_passthrough_columns(docs), "doc_id", "text", "source")
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``."""
    vocabulary = read_vocabulary()
    tokens = bpe.encode(docs, vocabulary).select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens")
    )
    return bpe.decode(tokens, vocabulary, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage's output as Parquet.

    The result is written to a new directory under ``spark.checkpoint.dir``. Intermediate files are
    deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "corpus")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
