"""The live job's feature and metrics topics, kept as tables, against plain loops over the same messages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from featurestream.plans import ingest, lateness
from featurestream.session import settings
from featurestream.streaming import live

from .conftest import data_dir

SCALE = "sf0.001"
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A table folder whose events are the accepted messages."""
    folder = tmp_path_factory.mktemp("landed")
    for name in ("content_changes", "fallback_categories"):
        os.symlink(os.path.join(data_dir(SCALE), f"{name}.parquet"), folder / f"{name}.parquet")
    live.events_from_messages(ingest.ingest_event_messages(spark, data_dir(SCALE))).write.parquet(str(folder / "user_events.parquet"))
    return str(folder)


def test_metrics_count_what_arrived_and_what_was_dropped(spark, landed):
    arrived, rejected, dropped, newest = Counter(), Counter(), Counter(), defaultdict(lambda: None)
    for row in pq.read_table(os.path.join(data_dir(SCALE), "event_messages.parquet"), columns=["ingest_time"]).to_pylist():
        arrived[row["ingest_time"].replace(second=0, microsecond=0, tzinfo=None)] += 1
    accepted = Counter()
    for e in lateness.tagged_events(spark, landed).orderBy("ingest_time", "event_seq").collect():
        minute = e.ingest_time.replace(second=0, microsecond=0)
        accepted[minute] += 1
        newest[minute] = max(e.row_time, e.front) if e.front else e.row_time
        if e.watermark is None:
            continue
        dropped[minute, "tumble_1m"] += e.row_time.replace(second=0) + MINUTE <= e.watermark
        end = e.row_time.replace(minute=e.row_time.minute // 5 * 5, second=0) + 5 * MINUTE
        dropped[minute, "hop_15m_5m"] += sum(end + k * 5 * MINUTE <= e.watermark for k in range(3))
    got = {(r.metric_minute, r.window_family): r for r in live.job_metrics_topic(spark, data_dir(SCALE)).collect()}
    assert len(got) == 2 * len(arrived)
    front, total = None, Counter()
    for minute in sorted(arrived):
        front = newest[minute] or front
        for family in ("tumble_1m", "hop_15m_5m"):
            r = got[minute, family]
            total[family] += dropped[minute, family]
            lag = None if front is None else (minute + MINUTE - front + timedelta(seconds=30)).total_seconds()
            assert (r.messages, r.rejected) == (arrived[minute], arrived[minute] - accepted[minute])
            assert (r.dropped_pairs, r.total_dropped, r.event_time_lag) == (dropped[minute, family], total[family], lag)
    assert total["tumble_1m"] > 0
