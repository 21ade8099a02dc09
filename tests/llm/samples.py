"""Small made-up tables for the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba do ke li mu na po ri sa te vo xu".split()


def words(rng: random.Random, n: int) -> list[str]:
    """Invented words."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None], **extra: list) -> DataFrame:
    """A document table of the given texts, with a column whose name results also use."""
    n = len(texts)
    lang, source = extra.get("lang", ["en"] * n), extra.get("source", ["a"] * n)
    rows = [(k, text, lang[k], source[k], "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT + ", component_id string")
