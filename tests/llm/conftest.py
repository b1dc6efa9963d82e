"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, create_df


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Reduce shuffle partitions, since the operators run many stages on tiny test tables."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def documents_of(spark):
    """Return a factory that builds a documents DataFrame from a dict or (doc_id, text) pairs."""

    def create_documents(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return create_df(
            spark, [(i, text, None, None, None) for i, text in pairs], DOCUMENTS_SCHEMA
        )

    return create_documents
