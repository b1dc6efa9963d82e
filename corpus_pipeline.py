"""Five-stage pipeline from raw documents to a training mix, checkpointed to Parquet per stage."""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    repeats,
    toxicity,
)
from footfall.llm.corpus import read_table
from footfall.llm.steps import StepStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Only text is scored; null counts as empty."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles.

    Null and blank texts are all kept. From this stage on, rows with a null id are dropped, and
    duplicate ids resolve to the row with the maximum text value.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents left without content."""
    return repeats.trim_repeats_from_documents(docs, min_bytes=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and blank texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, with one row per document and ``epoch``."""
    plan = queries.plan_training_mix(docs, read_table(spark, sf_dir, "labels"))
    return mixing.apply_mix(docs, plan)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, passing extra columns through.

    Each stage's output is written under ``spark.checkpoint.dir`` and deleted once the next one is
    written. Empty input produces an empty mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_store = None
    for name, stage in STAGES:
        store = StepStore(spark, name)
        docs = store.materialize(stage(spark, docs, sf_dir))
        if previous_store:
            previous_store.close()
        previous_store = store
    return docs
