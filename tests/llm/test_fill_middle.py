"""Fill-in-the-middle examples against a plain loop over each text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from featurestream.llm import fill_middle
from tests.llm.samples import documents


def expected(doc: int, text: str) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_forms_and_the_way_back(spark):
    rng = random.Random(5)
    parts = ["word", "Two", "é", "🎉", "ß", " ", "\n", ".", "<", ">", "P>", "<S", "1", "\x00", "漢字", "ḱ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    texts += ["", "a", "ab" * 100_000, "é " * 400_000, "has <P> mark", "<M>", None]
    docs = documents(spark, texts)
    found = fill_middle.transform(docs)
    back = found.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    assert [tuple(r)[:-1] for r in back] == [expected(k, text or "") for k, text in enumerate(texts)]
    assert [r.back for r in back] == [text or "" for text in texts]
    assert {r.form for r in back} == {"plain", "psm", "spm"}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["one two three"]).withColumn("doc_id", F.lit(None).cast("long"))
    rows = fill_middle.transform(docs.union(docs)).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert fill_middle.transform(docs.where("false")).count() == 0
