"""Sampled segmentations: round trips, and frequencies against a list of all segmentations."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurestream.llm import subwords
from tests.llm.samples import documents


@pytest.fixture(scope="module")
def vocabulary() -> subwords.Vocabulary:
    return subwords.load_vocabulary(subwords.default_model())


def all_segmentations(text: str, vocabulary: subwords.Vocabulary) -> dict[tuple[int, ...], float]:
    """Every segmentation of a text whose characters all have pieces, with its probability."""
    logs = dict(zip(vocabulary.ids.tolist(), np.log(vocabulary.chances).tolist()))
    ids = {vocabulary.content[i].decode(): i for i in logs}
    text = " " + text
    ways: list[dict] = [{(): 0.0}] + [{} for _ in text]
    for end in range(1, len(text) + 1):
        for start in range(end):
            if (piece := ids.get(text[start:end])) is not None:
                ways[end] |= {(*way, piece): log + logs[piece] for way, log in ways[start].items()}
    total = sum(math.exp(log) for log in ways[-1].values())
    return {way: math.exp(log) / total for way, log in ways[-1].items()}


def test_samples_follow_the_lattice(vocabulary):
    chances, n, k = all_segmentations("a cat", vocabulary), 6000, 3
    drawn = list(subwords.sample_batch(["a cat"] * n, np.arange(n).astype(np.uint64), vocabulary, k))
    firsts, joint = Counter(), Counter()
    for rows in drawn:
        keys = [tuple(r[0].tolist()) for r in rows]
        assert len(set(keys)) == k
        assert all(math.isclose(r[1], math.log(chances[key]), abs_tol=1e-4) for r, key in zip(rows, keys))
        firsts[keys[0]] += 1
        joint[keys[0], keys[1]] += 1
    for way, p in chances.items():
        assert abs(firsts[way] / n - p) < 5 * math.sqrt(p / n) + 1e-3
        for other, q in chances.items():
            if other != way:
                p2 = p * q / (1 - p)
                assert abs(joint[way, other] / n - p2) < 5 * math.sqrt(p2 / n) + 1e-3


def test_inclusion_weights_are_unbiased(vocabulary):
    """Weighting by the inclusion score estimates any sum over all segmentations, here of 1."""
    n = 4000
    drawn = list(subwords.sample_batch(["a cat"] * n, np.arange(n).astype(np.uint64), vocabulary, 3))
    sums = [sum(math.exp(log - inclusion) for _, log, inclusion in rows) for rows in drawn]
    assert abs(np.mean(sums) - 1) < 5 * np.std(sums) / math.sqrt(n)


def test_few_segmentations_give_few_rows(vocabulary):
    chances = all_segmentations("it", vocabulary)
    (rows,) = subwords.sample_batch(["it"], np.array([7], np.uint64), vocabulary, len(chances) + 5)
    assert {tuple(r[0].tolist()) for r in rows} == set(chances)
    assert all(r[2] == 0 for r in rows)


def test_round_trip_and_odd_rows(spark):
    texts = [None, "", " ", "  two  spaces ", "tab\tand\nline", "ünïcode 日本語 🎉🎉 \u0000", "▁ literal ▁▁x", "x" * 3000, "word " * 20_000]
    docs = documents(spark, texts)
    model = subwords.default_model()
    found = subwords.sample_segmentations(docs, model, k=2).withColumn("text", subwords.decode(F.col("pieces"), model))
    rows = found.collect()
    assert all(r.restored and r.text == (texts[r.doc_id] or "") for r in rows)
    assert Counter(r.doc_id for r in rows) == {0: 1, 1: 1, 2: 1} | dict.fromkeys(range(3, 9), 2)
    again = subwords.sample_segmentations(docs.repartition(3), model, k=2).collect()
    key = lambda r: (r.doc_id, r.draw, r.pieces, round(r.log_prob, 3))
    assert sorted(map(key, again)) == sorted(map(key, rows))
    assert subwords.sample_segmentations(docs.where("false"), model).count() == 0


def test_last_code_points_are_characters_like_others(spark):
    # made up; real texts seldom hold these characters
    texts = ["plain words here", "a\U0010ffffb \U0010fffe", "\U0010ffff", "\U0010fffe▁\U0010ffff ▁", "other plain words"]
    model = subwords.default_model()
    found = subwords.sample_segmentations(documents(spark, texts).coalesce(1), model)
    rows = found.withColumn("text", subwords.decode(F.col("pieces"), model)).collect()
    assert {r.doc_id for r in rows} == set(range(5))
    assert all(r.restored and r.text == texts[r.doc_id] for r in rows)


def test_memory_does_not_follow_the_size_of_a_batch(vocabulary):
    # made-up words, nearly all different, so that lattices are as large as they get
    letters = np.random.default_rng(3).integers(97, 123, (150, 2500, 8), dtype=np.uint8)
    letters[:, :, -1] = ord(" ")
    texts = [text.tobytes().decode() for text in letters]
    batch = pa.RecordBatch.from_arrays([pa.array(range(150)), pa.array(range(150)), pa.array(texts)], names=["key", "seed", "text"])
    sampler, most = subwords._sampler(vocabulary, 1), []
    for rows in (50, 150):
        tracemalloc.start()
        assert sum(len(out) for out in sampler(iter([batch[:rows]]))) == rows
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert most[1] < 1.3 * most[0]
