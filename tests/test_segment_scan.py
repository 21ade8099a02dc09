"""The running maximum over slices against a sequential brute force."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest

from featurestream.operators import dimension, scan

BASE = datetime(2026, 3, 9)


def _rows(seed: int, n: int):
    """Distinct (segment, time) rows; one segment holds about a third of them."""
    rng = random.Random(seed)
    segments = ["hot"] * 6 + [f"s{i}" for i in range(12)]
    keys = {(rng.choice(segments), BASE + timedelta(seconds=rng.randint(0, 500))) for _ in range(n)}
    return [(*key, rng.choice([None, rng.randint(0, 1000)])) for key in sorted(keys)]


@pytest.mark.parametrize("seed,slices", [(1, 1), (2, 3), (3, 6), (4, 9)])
def test_running_max(spark, seed, slices):
    rows = _rows(seed, 300)
    df = spark.createDataFrame(rows, "seg string, t timestamp, v long")
    got = {(r.seg, r.t): r.running_max for r in scan.running_max(df, ["seg"], ["t"], "v", slices=slices).collect()}
    best: dict[str, int | None] = {}
    for seg, t, v in rows:
        best[seg] = max((x for x in (best.get(seg), v) if x is not None), default=None)
        assert got.pop((seg, t)) == best[seg]
    assert not got


def test_slices_grow_with_the_input(spark):
    small, large = (scan.default_slices(spark.range(n)) for n in (1000, 10**10))
    assert small == 1 and large > 100


def test_busy_content_is_enriched_as_of_arrival(spark):
    rng = random.Random(7)
    at = lambda: BASE + timedelta(seconds=rng.randint(0, 3000))
    changes = [(n, rng.choice(["hot", "hot", "c1", None]), rng.choice(["a", "b", None]), at()) for n in range(2000)]
    events = [(n, rng.choice(["hot", "hot", "c1", "c2", None]), at()) for n in range(3000)]
    enriched = dimension.with_category_as_arrived(
        spark.createDataFrame(events, "event_seq long, content_id string, ingest_time timestamp"),
        spark.createDataFrame(changes, "change_offset long, content_id string, category string, logged_at timestamp"),
    )
    assert "BETWEEN" not in (plan := enriched._jdf.queryExecution().toString()).upper() and "NestedLoop" not in plan
    got = {r.event_seq: r.category for r in enriched.collect()}
    for seq, content, arrived in events:
        known = [(n, category) for n, c, category, logged in changes if c == content and c is not None and logged <= arrived]
        assert got[seq] == ((max(known, key=lambda k: k[0])[1] or "Unknown") if known else None)
