"""Tests for source mixing: targets, epochs and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": [10] * 10, "a": [10] * 100, "é": [10] * 50, "😀": [0], None: [5] * 20}
    source_texts = [
        (source, "w\t" * size) for source in sizes for size in sizes[source]
    ]
    rows = [(n, *row) for n, row in enumerate(source_texts)]
    rows += [rows[0], (None, "Z", "no id"), (-1, "a", None), (-2, "a", " \x0b")]
    documents = with_conflicting_columns(
        create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    )
    plan = plan_mix(
        documents, round_robin_weights([3, 1, 2]), budget_share=1.5
    ).collect()

    # The small sources reach their caps, so the rest of the 2,550-word budget goes to "a".
    targets = {"Z": 200, "a": 1150, "é": 1000, "😀": 0, None: 200}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sorted(row.doc_id for row in plan) == list(range(-2, len(source_texts)))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sum(sizes[source])}
        assert sum(row.taken for row in source_rows) == target
    assert Counter(row.copies for row in plan if row.source == "a" and row.size) == {
        1: 85,
        2: 15,
    }


@pytest.mark.usefixtures("as_if_large")
def test_sample_is_quality_weighted_and_independent_of_partitioning(spark):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'w' AS text"
    )
    quality_levels = F.array(F.lit(4.0), F.lit(None), F.lit(0.0), F.lit(float("nan")))
    qualities = documents.select(
        "doc_id", quality_levels[F.col("doc_id") % 4].alias("quality")
    )

    def sample_doc_ids(df) -> list[int]:
        plan = plan_mix(df, F.lit(1.0), budget_share=0.1, qualities=qualities)
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(plan.filter("copies = 1"), "doc_id")
        ]

    sample = sample_doc_ids(documents)
    counts = Counter(doc_id % 4 for doc_id in sample)
    assert len(sample) == 600 and counts[2] == 0
    assert 3 < 2 * counts[0] / (counts[1] + counts[3]) < 4.4
    assert (
        sample_doc_ids(documents.repartition(5).sortWithinPartitions(F.desc("doc_id")))
        == sample
    )


def test_mix_repeats_whole_documents_and_excludes_sources_without_positive_weight(
    spark,
):
    rows = [
        (1, "web", "w " * 200_000),
        (2, None, "a b"),
        (3, "spam", "c"),
        (4, "junk", "d"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    ).withColumn("epoch", F.lit("old"))
    weight = weights_by_name({"web": 1, None: 1, "junk": -1})
    mix = apply_mix(
        documents, plan_mix(documents, weight, budget_share=9, max_epochs=3)
    )
    assert mix.columns == documents.columns
    assert collect_sorted_rows(mix, "doc_id", "epoch", "text") == [
        (doc_id, epoch, text) for doc_id, _, text in rows[:2] for epoch in range(3)
    ]
