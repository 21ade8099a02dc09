"""The arrival-order front against a sequential brute force on random inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from featurestream.operators import arrival
from featurestream.schemas import USER_EVENTS

BASE = datetime(2026, 3, 9, 0, 0, 0)


def _random_events(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        arrival_at = BASE + timedelta(seconds=rng.randint(0, n // 3), microseconds=rng.choice([0, 0, 5]))
        late = rng.choice([0, 0, 0, 1, 35, 90, 200, 4000])
        event_at = arrival_at - timedelta(seconds=late) + timedelta(seconds=rng.choice([0, 0, 2]))
        text = event_at.strftime("%Y-%m-%dT%H:%M:%SZ") if rng.random() > 0.05 else rng.choice([None, "junk"])
        row = (seq, f"u{rng.randint(1, 3)}", "c1", "view", 1, text, arrival_at)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def _brute_force(rows, delay_seconds=30):
    distinct = {r[0]: r for r in rows}
    ordered = sorted(distinct.values(), key=lambda r: (r[6], r[0]))
    front, out = None, {}
    for r in ordered:
        out[r[0]] = front
        t = datetime.strptime(r[5].rstrip("Z"), "%Y-%m-%dT%H:%M:%S") if r[5] not in (None, "junk") else None
        if t is not None and (front is None or t > front):
            front = t
    return {k: (v, None if v is None else v - timedelta(seconds=delay_seconds)) for k, v in out.items()}


@pytest.mark.parametrize("seed,slices", [(1, 1), (2, 3), (3, 7), (4, 4)])
def test_front_equals_sequential_running_max(spark, seed, slices):
    from featurestream.operators.events import with_row_time

    rows = _random_events(seed, 400)
    df = with_row_time(spark.createDataFrame(rows, USER_EVENTS))
    got = {
        r.event_seq: (r.front, r.watermark)
        for r in arrival.with_front(df, slices=slices).select("event_seq", "front", "watermark").collect()
    }
    assert got == _brute_force(rows)


def test_front_needs_no_copy_of_the_events_on_disk(spark, monkeypatch):
    from featurestream.operators.events import with_row_time

    rows = with_row_time(spark.createDataFrame(_random_events(5, 300), USER_EVENTS))
    monkeypatch.delattr(type(rows), "checkpoint")
    tagged = arrival.with_front(rows)
    assert {r.event_seq: (r.front, r.watermark) for r in tagged.select("event_seq", "front", "watermark").collect()} == _brute_force(_random_events(5, 300))


def test_long_snapshot_keeps_events_apart_until_the_last_step(spark):
    from featurestream.operators.events import first_events

    rows = _random_events(6, 3000)
    first = first_events(spark.createDataFrame(rows, USER_EVENTS), 2000)
    expected = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[6], r[0]))[:2000]
    assert sorted(r.event_seq for r in first.collect()) == sorted(r[0] for r in expected)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrdered" in plan and "Window" not in plan
