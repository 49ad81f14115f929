"""Queries that run each operator on a full corpus table with its production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    length,
    lit,
    sha2,
    size,
)

from stintwise.llm import (
    bpe,
    clustering,
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    sharding,
    shared_passages,
    site_style,
    substring_dedup,
    toxicity,
)
from stintwise.llm.documents import row_key, text_or_empty

SHARDS = 24
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(vocabulary_dir, VOCABULARY_FILE))


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, corpus_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return which documents are sampled, how often and when, under smoothed source weights."""
    mixed = mixing.mix_sources(read_table(spark, corpus_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "source_weight", "exponent", "progress"
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    config = near_dedup.SimilarityConfig(shingle_words=3, similarity=0.85)
    return near_dedup.find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), config
    ).drop("row")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings of 400+ bytes and checksum the remaining text.

    A passage of over 50 short words can be under 400 bytes and so is not removed. Words in passages
    of that length shared with another document are therefore also counted, whether removed or not.
    """
    documents = read_table(spark, corpus_dir, "documents")
    n_shared = expr(
        "aggregate(shared, 0L, (total, span) -> total + span.end - span.start)"
    )
    shared_counts = shared_passages.find_shared_passages(documents).select(
        "row", n_shared.alias("words")
    )
    n_removed = col("n_bytes") - length("kept_bytes")
    dedup_stats = substring_dedup.remove_duplicate_substrings(documents).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (n_removed > 0).alias("has_repeat"),
        (n_removed / greatest("n_bytes", lit(1))).alias("removed_share"),
        row_key().alias("row"),
    )
    return (
        dedup_stats.join(shared_counts.hint("merge"), "row", "left")
        .withColumn("n_shared_words", coalesce("words", lit(0)))
        .withColumn("has_shared_passage", col("n_shared_words") > 0)
        .drop("row", "words")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds of labels from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = toxicity.fit_toxicity(
        documents, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return site_style.extract_main_text(read_table(spark, corpus_dir, "pages"))


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum for 24 shards balanced by byte size."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = language_id.fit_languages(documents.where(~held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, corpus_dir, "documents")
    ).drop("row")


def centroid_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's cluster after five iterations of k-means with 40 centroids."""
    vectors = clustering.quantize_embeddings(
        read_table(spark, corpus_dir, "embeddings"), 64, scale=256
    )
    result = clustering.k_means(
        vectors, clustering.sample_initial_centroids(vectors, 40, seed=2), rounds=5
    )
    centroid_csv = array_join(col("centroid").cast("array<string>"), ",")
    clusters = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    return result.assignments.join(broadcast(clusters), "cluster").select(
        *result.assignments.columns, *clusters.columns[1:]
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    matches = decontamination.decontaminate(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    n_matched_words = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_matched_words > 0).alias("contaminated"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids get no fold, skip training and have null ``held_out``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
