"""Queries that run the operators on the tables in a data directory, given (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    embedding_duplicates,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    repeats,
    token_counts,
    toxicity,
)
from footfall.llm.corpus import read_table


def _fold() -> Column:
    """Deterministically assign each document to one of five folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def plan_training_mix(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a training mix with round-robin source weights of 3, 1 and 2.

    The budget is 150% of the total word count, capped at two epochs per source. Documents have a
    sampling weight of 2 if labeled high quality, 0.5 if labeled low quality and 1 if unlabeled.
    """
    quality = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return mixing.plan_mix(
        documents,
        mixing.round_robin_weights([3, 1, 2]),
        budget_share=1.5,
        max_epochs=2.0,
        qualities=labels.select("doc_id", quality.alias("quality")),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the labeled documents, holding out one of the five folds."""
    labels = read_table(spark, data_dir, "labels").filter(_fold() != 0)
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return plan_training_mix(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        (_fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that contaminate each document."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, items)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document statistics."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents with more than 512."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, "byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return embedding_duplicates.embedding_groups(
        read_table(spark, data_dir, "embeddings")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, shingle_words=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on four of the five folds."""
    scores = language_model.score_documents(
        read_table(spark, data_dir, "documents"), _fold() != 1
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
