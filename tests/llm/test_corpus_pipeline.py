"""The stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, words


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    texts: list[str | None] = [" ".join(words(rng, 60)) for _ in range(40)]
    body = " ".join(words(rng, 80))
    texts += [texts[0], texts[1] + " more", None, "123 456", "password: abcdefghijkl99 " + body]  # made up
    docs = documents(spark, texts, source=["a"] * 45)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for (name, stage), rows in zip(corpus_pipeline.STAGES, (43, 41, 41, 41, 82), strict=True):
        result = stage(spark, kept, str(tmp_path))
        assert name == corpus_pipeline.STAGES[-1][0] or result.columns == docs.columns
        kept = spark.createDataFrame(result.collect(), result.schema)
        assert kept.count() == rows
        if name == "secret scan":
            assert kept.where("doc_id = 44").first().text == corpus_pipeline.MASK + " " + body
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 82


def test_short_texts_in_known_languages_stay(spark):
    rng = random.Random(4)
    known = words(rng, 400)
    texts = [" ".join(rng.choices(known, k=80)) for _ in range(60)]
    texts += [" ".join(rng.choices(known, k=1 + k % 3)) for k in range(90)] + ["Osrañ.", "Von."]
    unlike = ["".join(chr(0x1400 + rng.randrange(500)) for _ in range(300)), "12 34", "", None]
    n = len(texts)
    docs = documents(spark, texts + unlike, lang=["en"] * 60 + [None] * (n - 56), source=["a"] * (n + 4))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(n))


def test_rows_are_told_apart_without_their_ids(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 400)) for _ in range(12)]
    ids = [0, 1, 1, None, None, None, 2, 3, 4, 5, 6, 7]
    rows = [(i, t, "en", "a") for i, t in zip(ids, texts)]
    # a near copy under the id of another text, and one without an id
    copies = [(1, texts[0] + " more", "en", "a"), (None, texts[3] + " more", "en", "a")]
    docs = spark.createDataFrame(copies[:1] + rows + copies[1:], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert len(kept) == 12 and set(texts) - {r.text for r in kept} <= {texts[3]}
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    assert sorted(r.text for r in mixed) == sorted(texts)


def test_empty_and_odd_documents(spark):
    odd = documents(spark, [None, "", "x" * 20_000, "x"], lang=[None] * 4, source=[None] * 4)
    for table in (odd, odd.where("false"), odd.unionByName(odd)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "")
            table = spark.createDataFrame(table.collect(), table.schema)


def test_columns_named_like_the_stages_own_stay(spark):
    names = ["findings", "row", "row_", "times", "time", "language", "scanned", "found", "blob", "group", "size", "place", "_row"]
    text = " ".join(words(random.Random(9), 90))
    # the password is made up
    docs = documents(spark, [text, text[::-1] + " password: abcdefghijkl99", text])
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        rows = docs.collect()
        assert {r.doc_id for r in rows} == ({0, 1, 2} if name == "language ID" else {0, 1})
        assert all(r[column] == f"{column} {r.doc_id}" for r in rows for column in names)
