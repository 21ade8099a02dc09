"""Repeated strings against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from featurestream.llm import repeats
from tests.llm.samples import documents, words


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def texts(length: int) -> list[str | None]:
    """Random texts that share passages of about the length, and odd ones."""
    rng = random.Random(6)
    shared = [" ".join(words(rng, length))[: length + d] for d in (-1, 0, 1, 30, 200)] + ["é" * length]
    out: list[str | None] = [None, "", "x", "a" * (length - 1), "b" * (length + 3), "ab" * length]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.choice([0, 0, 3]) :] if rng.random() < 0.5 else " ".join(words(rng, rng.randint(1, 90))) for _ in range(rng.randint(1, 5))]
        out.append("|".join(parts))
    return out + out[-3:]


def check(spark, length: int) -> None:
    all_ = texts(length)
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents(spark, all_), length).collect()}
    assert [found[k] for k in range(len(all_))] == expected(all_, length)


def test_removed_bytes_equal_those_of_all_windows(spark):
    check(spark, 400)
    check(spark, 50)


def test_buckets_are_cut_between_leading_grams(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET", 3000)
    check(spark, 60)


def test_common_phrases_are_dealt_out(spark, monkeypatch):
    """Phrases in many texts with other surroundings; no more than a bucket is sorted at once."""
    rng = random.Random(3)
    phrases = [" ".join(words(rng, 60))[:n] for n in (40, 70, 95, 130)]
    all_ = [" ".join(words(rng, 20)) + phrases[k % 4] + " ".join(words(rng, 20)) for k in range(160)]
    monkeypatch.setattr(repeats, "BUCKET", 4000)
    dealt, spans = [], repeats.common_gram_spans
    monkeypatch.setattr(repeats, "common_gram_spans", lambda found, n: dealt.append(found.count()) or spans(found, n))
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents(spark, all_), 100).collect()}
    assert [found[k] for k in range(len(all_))] == expected(all_, 100)
    assert dealt and dealt[0] > 40


def test_empty_table_and_repeated_rows(spark):
    one = documents(spark, ["z" * 100 + " ".join(words(random.Random(1), 200))])
    assert repeats.remove_repeats(one.where("false")).count() == 0
    assert all(r.n_removed == r.n_bytes for r in repeats.remove_repeats(one.unionByName(one)).collect())
