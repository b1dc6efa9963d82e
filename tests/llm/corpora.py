"""Small corpora. All their words are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.table import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """id row count size score group label bytes spans kept component_id original copies
    quality key weight target part step words license digest vector trained unwanted_id""".split()

_SYLLABLES = "ba do fi gu ke lo mi nu pa ré si tö vu za".split()
_STOP_WORDS = "the of and to in a is".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_replacements):
        words[pos] = f"x{seed}y{pos}"
    return " ".join(words)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).withColumn(
        "a.map", F.create_map(F.lit(1), F.lit(2))
    )
