"""Targets and takings of the source mix."""

from __future__ import annotations

import random

import pytest

from featurestream.llm import mixing
from tests.llm.samples import documents, words


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, stop at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(names)}
    open_, stopped, total = set(names), {}, sum(sizes.values())
    while open_:
        left, weights = total - sum(stopped.values()), sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / weights > 3 * sizes[s]}
        if not over:
            return stopped | {s: left * weight[s] / weights for s in open_}
        stopped |= {s: 3.0 * sizes[s] for s in over}
        open_ -= over
    return stopped


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    monkeypatch.setattr(mixing, "_CHUNK", 64)
    rng = random.Random(5)
    sources = rng.choices(["big", "b", "c", "", None, "é", "tiny", "Z"], [60, 8, 8, 5, 5, 5, 1, 8], k=400)
    texts: list[str | None] = [" ".join(words(rng, rng.choice([1, 5, 40, 400]))) for _ in sources]
    texts[3], texts[4], texts[5], sources[6] = None, "", " \n ", "blank"
    texts[6] = ""
    docs, pieces = mixing.mix(documents(spark, texts, source=sources))
    sizes = [len((t or "").split()) for t in texts]
    own = {s: sum(n for n, of in zip(sizes, sources) if of == s) for s in set(sources)}
    targets = expected_targets(own)
    taken = [0] * len(texts)
    doc_of = {r.row: r.doc_id for r in docs.collect()}
    slots: dict[int, int] = {}
    for r in pieces.collect():
        assert 0 <= r.first_word < r.last_word <= sizes[doc_of[r.row]]
        taken[doc_of[r.row]] += r.last_word - r.first_word
        slots[r.slot] = slots.get(r.slot, 0) + r.last_word - r.first_word
    for r in docs.collect():
        assert (r.size, r.source_size) == (sizes[r.doc_id], own[sources[r.doc_id]])
        assert r.target == pytest.approx(targets[sources[r.doc_id]])
        assert taken[r.doc_id] <= 3 * r.size
    for s, target in targets.items():
        assert abs(sum(n for n, of in zip(taken, sources) if of == s) - target) <= 1
    assert max(slots.values()) < 4 * mixing.BLOCK_WORDS


def test_any_stretch_of_slots_is_balanced(spark):
    rows = [(s, n) for s, n in (("a", 1000), ("b", 1000), ("c", 1000))]
    targets = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"))
    share = {r.source_no: r.target / 3000 for r in targets.collect()}
    order = [r.source_no for r in mixing.schedule(spark, targets, 500).where("slot >= 0").orderBy("slot").collect()]
    for start in range(0, 400, 7):
        for s, part in share.items():
            assert abs(order[start : start + 100].count(s) - 100 * part) < 4


def test_empty_table_and_repeated_rows(spark):
    docs, pieces = mixing.mix(documents(spark, ["a b"]).where("false"))
    assert docs.count() == pieces.count() == 0
    one = documents(spark, ["a b c d"])
    docs, pieces = mixing.mix(one.unionByName(one))
    assert docs.count() == 2
    assert sum(r.last_word - r.first_word for r in pieces.collect()) == 8
