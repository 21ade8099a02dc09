"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from featurestream.llm import shingle_join
from tests.llm.samples import documents, words


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected_groups(texts: list[str | None]) -> list[int]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = words(rng, 120)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two three", "one  two\nthree", "é" * 9000]
    for edits in (0, 0, 1, 2, 3, 4, 5, 8, 20):
        copy = list(base)
        for place in rng.sample(range(120), edits):
            copy[place] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, rng.randint(1, 60))) for _ in range(40)]
    found = {r.doc_id: r for r in shingle_join.near_duplicates(documents(spark, texts)).collect()}
    assert [found[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert [found[k].component_id for k in range(len(texts))] == expected_groups(texts)


def test_large_clusters_are_split_without_loss(spark, monkeypatch):
    """Texts on one template, some of them near copies, which all meet but mustn't all come to one task."""
    rng = random.Random(5)
    base, texts = words(rng, 100), []
    for k in range(90):
        text = base[:70] + words(rng, 30) if k % 3 else list(texts[k - 3]) if k else list(base)
        text[rng.randrange(100)] = "changed"
        texts.append(text)
    joined = [" ".join(t) for t in texts]
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 12)
    sizes, blocks = [], shingle_join.blocks

    def counted(keys, clusters):
        placed = blocks(keys, clusters)
        sizes.extend(r["count"] for r in placed.groupBy("block", "low", "high").count().collect())
        return placed

    monkeypatch.setattr(shingle_join, "blocks", counted)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(documents(spark, joined)).collect()}
    assert [found[k] for k in range(90)] == expected_groups(joined)
    assert len(sizes) > 1 and max(sizes) <= 30


def test_empty_table_and_repeated_rows(spark):
    none = documents(spark, ["a"]).where("false")
    assert shingle_join.near_duplicates(none).count() == 0
    twice = documents(spark, ["a b c d e f", "a b c d e f"])
    found = shingle_join.near_duplicates(twice.unionByName(twice)).collect()
    assert [r.component_id for r in found] == [0] * 4


def test_bound_never_loses_a_link():
    rng = np.random.default_rng(4)
    base = np.unique(rng.integers(0, 1 << 63, 300).astype(np.uint64))
    sets = []
    for changed in rng.integers(0, 80, 60):
        kept = rng.permutation(base)[changed:]
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, changed).astype(np.uint64)])))
    group = np.arange(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            if shingle_join.linked(sets[i], sets[j]):
                group[np.isin(group, [group[i], group[j]])] = min(group[i], group[j])
    assert (shingle_join.link_groups(sets) == group).all()
