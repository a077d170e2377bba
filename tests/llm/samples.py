"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "copies",
    "findings",
    "kept",
    "token_ids",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random text. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeéinostß", k=rng.randint(2, 6))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{seed}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, source]) rows, adding `n_chars` and conflicting columns."""
    docs = frame(spark, "doc_id bigint, text string, source string", rows)
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
