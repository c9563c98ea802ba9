"""Helpers for building small test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\0",
    "É\u00a0é \U0001f9ec 日本語",
    "12 !?",
]
PYTHON_NODE_PATTERN = "Python|Pandas|Arrow|ExistingRDD"


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text", *enumerate(texts))


def random_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample ``count`` words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_texts(
    fragments: Sequence[str], count: int, max_fragments: int, seed: int = 1
) -> list[str]:
    """Generate ``count`` texts by concatenating randomly sampled fragments."""
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]
