"""Toxicity scores on texts that the model didn't learn from."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurestream.llm import toxicity
from tests.llm.samples import documents, words


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    common, texts, marks = words(rng, 300), [], []
    for k in range(600):
        text = rng.choices(common, k=rng.randint(20, 200)) + words(rng, 10)
        marks.append(int(k % 5 == 0))
        for _ in range(len(text) // 25 + 1 if marks[-1] else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["nasty", "Vile", "rotten"]))
        texts.append(" ".join(text))
    docs = documents(spark, texts + [None, "", "12 34", "calm " * 50_000])
    toxic = F.element_at(F.array(*map(F.lit, marks)), F.col("doc_id").cast("int") + 1)
    model = toxicity.fit(docs.where("doc_id < 400").withColumn("toxic", toxic))
    scores = {r.doc_id: r.s for r in model.scores(docs, "s").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    wrong = [k for k in range(400, 600) if (scores[k] >= toxicity.LIMIT) != bool(marks[k])]
    assert len(wrong) <= 4
    assert all(scores[k] < toxicity.LIMIT for k in range(600, 604))


def test_report_learns_nothing_from_held_out_labels(spark, tmp_path):
    rng = random.Random(6)
    common = words(rng, 100)
    marks = [int(k % 4 == 0) for k in range(300)]
    texts = [" ".join(rng.choices(common, k=30) + ["vile", "nasty"] * mark) for mark in marks]
    apart = [zlib.crc32(str(k).encode()) % 3 == 1 for k in range(300)]
    reports = []
    for name in ("right", "wrong"):
        rows = [(k, 0, 1 - mark if out and name == "wrong" else mark) for k, (mark, out) in enumerate(zip(marks, apart))]
        documents(spark, texts).coalesce(1).write.parquet(str(tmp_path / name / "documents.parquet"))
        labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
        labels.coalesce(1).write.parquet(str(tmp_path / name / "labels.parquet"))
        reports.append({r.doc_id: r for r in toxicity.toxicity_report(spark, str(tmp_path / name)).collect()})
    assert [reports[0][k].held_out for k in range(300)] == apart and any(apart)
    assert [reports[0][k].predicted for k in range(300)] == marks
    assert [reports[1][k].score for k in range(300)] == pytest.approx([reports[0][k].score for k in range(300)])


def test_without_labels(spark):
    docs = documents(spark, ["some text", None])
    model = toxicity.fit(docs.where("false").withColumn("toxic", F.lit(1)))
    assert [r.score for r in model.scores(docs).collect()] == [0.5, 0.5]
    one_class = toxicity.fit(documents(spark, ["good text"] * 30).withColumn("toxic", F.lit(0)))
    assert one_class.scores(docs.where("false")).count() == 0
    assert all(r.score < 0.5 for r in one_class.scores(docs).collect())


def plain_mean_weights(counted: list[tuple[str, int]], texts: list[str]) -> list[float]:
    """The mean log-likelihood ratio of each text's words, against that of an unknown word, by loops."""
    has, follow, total = [Counter(), Counter()], [Counter(), Counter()], [0, 0]
    for text, toxic in counted:
        tokens = text.lower().split()
        pairs = set(zip(tokens, tokens[1:]))
        has[toxic].update(set(tokens) | pairs)
        follow[toxic].update(v for v, _ in pairs)
        total[toxic] += len(set(tokens))

    def telling(x) -> bool:
        n = [has[0][x], has[1][x]]
        expected = [sum(n) * t / sum(total) for t in total]
        gain = 2 * sum(a * math.log(a / e) for a, e in zip(n, expected) if a)
        return n[1] >= toxicity.LEAST_TEXTS and n[1] > expected[1] and gain >= toxicity.TELLING

    listed = {x for x in has[1] if telling(x)}

    def own(x, c) -> float:
        return max(has[c][x] - toxicity.DISCOUNT, 0) if x in listed else 0

    freed = [1 - sum(own(x, c) for x in listed if isinstance(x, str)) / total[c] for c in (0, 1)]

    def chance(v, w, c) -> float:
        shared = max(has[0][w] + has[1][w], 1) / sum(total)
        alone = own(w, c) / total[c] + freed[c] * shared
        if not follow[c][v]:
            return alone
        left = 1 - sum(own(x, c) for x in listed if not isinstance(x, str) and x[0] == v) / follow[c][v]
        return own((v, w), c) / follow[c][v] + left * alone

    def left_after(v) -> float:
        return math.log(chance(v, "unknownword", 1) / chance(v, "unknownword", 0)) - math.log(freed[1] / freed[0])

    out = []
    for text in texts:
        tokens = text.lower().split()
        ratios = [math.log(chance(v, w, 1) / chance(v, w, 0)) for v, w in zip([None] + tokens, tokens)]
        out.append((sum(ratios) + left_after(tokens[-1])) / len(tokens) - math.log(freed[1] / freed[0]))
    return out


def test_phrase_of_ordinary_words_and_plain_model(spark):
    """Only "go home", which is made up for the test, marks the toxic texts; both words are in all texts."""
    rng = random.Random(5)
    common, texts, marks = words(rng, 60), [], []
    for k in range(300):
        text = rng.choices(common, k=30)
        marks.append(int(k % 3 == 0))
        places = sorted(rng.sample(range(1, 28), 4))
        for place, word in zip(places, ("go home",) * 4 if marks[-1] else ("home", "Go", "home", "go")):
            text[place] = word if marks[-1] else f"{word} {rng.choice(common)}"
        texts.append(" ".join(text))
    docs = documents(spark, texts)
    labelled = docs.withColumn("toxic", F.element_at(F.array(*map(F.lit, marks)), F.col("doc_id").cast("int") + 1)).where("doc_id < 200")
    model, few = toxicity.fit(labelled), toxicity.fit(labelled, common=4)
    assert len(few.keys) < len(model.keys) == few.weights.count()
    scores = {r.doc_id: r.score for r in model.scores(docs).collect()}
    assert all((scores[k] >= toxicity.LIMIT) == bool(marks[k]) for k in range(200, 300))
    assert {r.doc_id: r.score for r in few.scores(docs).collect()} == pytest.approx(scores)
    counted = [(r.text, r.toxic) for r in labelled.where("pmod(xxhash64(doc_id), 5) != 0").collect()]
    means = {r.doc_id: r.mean for r in model.mean_weights(docs, "mean").collect()}
    assert [means[k] for k in range(300)] == pytest.approx(plain_mean_weights(counted, texts), abs=1e-9)
