"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from featurestream.operators import dimension, events, features
from featurestream.schemas import CONTENT_CHANGES, EVENT_MESSAGES, FEATURE_LOG, USER_EVENTS
from featurestream.sources import messages

T0 = datetime(2026, 5, 24, 10, 0, 0)


def landed(spark, rows):
    return spark.createDataFrame(rows, USER_EVENTS)


def test_event_time_shapes(spark):
    texts = [
        ("2026-05-24T10:00:00Z", True),
        ("2026-05-24T10:00:00", True),
        ("2026-05-24T10:00:00ZZ", False),
        ("2026-05-24T10:00:00.5Z", False),
        ("2026-05-24T10:00:00+02:00", False),
        ("2026-05-24T10:00:00Z ", False),
        ("2026-05-24 10:00:00", False),
        ("2026-02-30T10:00:00Z", False),
        ("2026-05-24T24:00:00Z", False),
        ("junk", False),
        (None, False),
    ]
    rows = [(i, "u1", "c1", "view", 1, t, T0) for i, (t, _) in enumerate(texts)]
    got = {r.event_seq for r in events.valid_events(landed(spark, rows)).collect()}
    assert got == {i for i, (_, ok) in enumerate(texts) if ok}
    bad = {r.event_seq: r.reason for r in events.invalid_of(events.with_row_time(landed(spark, rows))).collect()}
    assert bad[len(texts) - 1] == "missing_timestamp"
    assert bad[3] == "bad_timestamp"


def test_copies_collapse_and_types_count_in_divisor(spark):
    rows = [
        (1, "u1", "c1", "click", 100, "2026-05-24T10:00:05Z", T0),
        (1, "u1", "c1", "click", 100, "2026-05-24T10:00:05Z", T0),
        (2, "u1", "c1", None, None, "2026-05-24T10:00:10Z", T0),
        (3, "u1", "c1", "Click", None, "2026-05-24T10:00:20Z", T0),
        (4, "u2", "c1", "view", None, "2026-05-24T10:00:20Z", T0),
        (5, None, "c1", "click", 7, "2026-05-24T10:00:20Z", T0),
    ]
    valid = events.valid_events(landed(spark, rows))
    out = {r.user_id: r for r in features.user_features(valid).collect()}
    assert set(out) == {"u1", "u2"}
    assert abs(out["u1"].click_rate - 1 / 3) < 1e-12
    assert out["u1"].avg_dwell_time == 100
    assert out["u2"].avg_dwell_time is None


def test_truncated_mean_rounds_toward_zero(spark):
    rows = [
        (1, "u1", "c1", "view", 3000, "2026-05-24T10:00:05Z", T0),
        (2, "u1", "c1", "view", 3001, "2026-05-24T10:00:06Z", T0),
        (3, "u1", "c1", "view", 3001, "2026-05-24T10:00:07Z", T0),
        (4, "u2", "c1", "view", -7, "2026-05-24T10:00:05Z", T0),
        (5, "u2", "c1", "view", 0, "2026-05-24T10:00:06Z", T0),
        (6, "u3", "c1", "view", 2147483647, "2026-05-24T10:00:05Z", T0),
        (7, "u3", "c1", "view", 2147483647, "2026-05-24T10:00:06Z", T0),
    ]
    out = {r.user_id: r.avg_dwell_time for r in features.user_features(events.valid_events(landed(spark, rows))).collect()}
    assert out == {"u1": 3000, "u2": -3, "u3": 2147483647}


def test_engagement_on_window_edges(spark):
    rows = [
        (1, "u1", "c1", "click", 1, "2026-05-24T10:05:00Z", T0),
        (2, "u1", "c2", "like", 1, "2026-05-24T10:04:59Z", T0),
        (3, "u1", "c2", "view", 1, "2026-05-24T10:00:00Z", T0),
    ]
    rates = features.engagement_rate(events.valid_events(landed(spark, rows))).collect()
    c1 = sorted((r.window_start, r.engagement_rate) for r in rates if r.content_id == "c1")
    assert [w.minute for w, _ in c1] == [55, 0, 5]
    assert all(rate == 0.0 for _, rate in c1)
    c2 = {r.window_start.minute: r.engagement_rate for r in rates if r.content_id == "c2"}
    assert c2[0] == 1.0 and c2[50] == 1.0 and c2[55] == 1.0


def test_dimension_latest_offset_and_fallback(spark):
    changes = spark.createDataFrame(
        [
            (1, "c1", "Music", None, None, T0),
            (2, "c1", "Sports", None, None, T0),
            (3, "c2", None, None, None, T0),
            (4, "", "Empty", None, None, T0),
            (5, None, "Null", None, None, T0),
            (6, " c1", "Padded", None, None, T0),
        ],
        CONTENT_CHANGES,
    )
    fallback = spark.createDataFrame([("c9", "Default")], "content_id string, category string")
    dim = {r.content_id: r.category for r in dimension.content_dimension(changes, fallback).collect()}
    assert dim == {"c1": "Sports", "c2": "Unknown", " c1": "Padded"}
    empty = changes.filter(F.lit(False))
    assert [tuple(r) for r in dimension.content_dimension(empty, fallback).collect()] == [("c9", "Default")]


def test_enrichment_keeps_every_event(spark):
    dim = spark.createDataFrame([("c1", "Music")], "content_id string, category string")
    rows = [
        (1, "u1", "c1", "view", 1, "2026-05-24T10:00:00Z", T0),
        (2, "u1", "C1", "view", 1, "2026-05-24T10:00:00Z", T0),
        (3, "u1", None, "view", 1, "2026-05-24T10:00:00Z", T0),
    ]
    got = {r.event_seq: r.category for r in dimension.with_category(landed(spark, rows), dim).collect()}
    assert got == {1: "Music", 2: "Unknown", 3: "Unknown"}


def test_category_as_arrived_ignores_later_metadata(spark):
    def t(minute):
        return datetime(2026, 5, 24, 10, minute)

    changes = spark.createDataFrame(
        [(1, "c1", "Music", None, None, t(5)), (2, "c1", None, None, None, t(10))], CONTENT_CHANGES
    )
    rows = [
        (1, "u1", "c1", "view", 1, "2026-05-24T10:00:00Z", t(1)),
        (2, "u1", "c1", "view", 1, "2026-05-24T10:00:00Z", t(5)),
        (3, "u1", "c1", "view", 1, "2026-05-24T10:00:00Z", t(12)),
        (4, "u1", None, "view", 1, "2026-05-24T10:00:00Z", t(12)),
    ]
    got = {r.event_seq: r.category for r in dimension.with_category_as_arrived(landed(spark, rows), changes).collect()}
    assert got == {1: None, 2: "Music", 3: "Unknown", 4: None}


def test_message_decoding(spark):
    # Made-up messages, some deliberately broken, for the test.
    values = {
        1: '{"user_id":"u1","content_id":"c1","event_type":"view","dwell_time_ms":"12","timestamp":"2026-05-24T10:00:00Z","extra":{"x":1}}',
        2: '{"user_id":"u1","dwell_time_ms":"x","timestamp":"2026-05-24T10:00:00"}',
        3: '{"user_id":"u1","dwell_time_ms":1.5,"timestamp":"2026-05-24T10:00:00Z"}',
        4: "{oops",
        5: None,
        6: "[]",
        7: "null",
        8: '{"user_id":"u1"}',
        9: '{"user_id":"u1","timestamp":null}',
        10: '{"user_id":"u1","timestamp":"2026-05-24T10:00:00.250Z"}',
        11: "",
        12: '{"timestamp":"2026-05-24T10:00:00Z"} trailing',
        13: '{"timestamp":"2026-05-24T10:00:00Z"}{"a":1}',
        14: "{'timestamp':'2026-05-24T10:00:00Z'}",
        15: '{"timestamp":"2026-05-24T10:00:00Z","dwell_time_ms":NaN}',
        16: '{"timestamp":"2026-05-24T10:00:00Z"},{"timestamp":"2026-05-24T10:00:00Z"}',
        17: '[{"timestamp":"2026-05-24T10:00:00Z"}]',
        18: '"text"',
        19: " ",
    }
    frames = spark.createDataFrame(
        [(k, 0, k, "u1", v, T0) for k, v in values.items()], EVENT_MESSAGES
    )
    decoded = messages.decode(frames)
    ok = {r.msg_id: r for r in messages.accepted(decoded).collect()}
    assert set(ok) == {1, 2, 3}
    assert ok[1].dwell_time_ms == 12 and ok[2].dwell_time_ms is None and ok[3].dwell_time_ms is None
    reasons = {r.msg_id: r.reason for r in messages.rejected(decoded).collect()}
    assert reasons == dict.fromkeys([4, 5, 6, 7, *range(11, 20)], "malformed") | {
        8: "missing_timestamp", 9: "missing_timestamp", 10: "bad_timestamp",
    }
    plan = messages.accepted(decoded)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def _log(spark, rows):
    return spark.createDataFrame(rows, FEATURE_LOG)


def test_encoded_messages_round_trip(spark):
    # Made-up events with non-ASCII text and nulls, for the test.
    rows = [
        (1, "u1", "cé", "view", 12, "2026-05-24T10:00:00", T0),
        (2, None, None, None, None, "2026-05-24T10:00:01Z", T0),
    ]
    from featurestream.plans.events import encode_events

    out = {r.event_seq: r for r in encode_events(events.valid_events(landed(spark, rows))).collect()}
    one = json.loads(out[1].msg_value)
    assert one == {"user_id": "u1", "content_id": "cé", "event_type": "view",
                   "dwell_time_ms": 12, "timestamp": "2026-05-24T10:00:00Z"}
    assert out[1].msg_key == "u1"
    two = json.loads(out[2].msg_value)
    assert two["user_id"] is None and "dwell_time_ms" in two and out[2].msg_key is None


def test_content_messages_keep_nulls(spark):
    import os

    from featurestream.plans.events import encode_content_messages

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = encode_content_messages(spark, tables).collect()
    changes = {r.change_offset: r for r in spark.read.parquet(os.path.join(tables, "content_changes.parquet")).collect()}
    assert len(out) == len(changes)
    for r in out:
        body = json.loads(r.msg_value)
        src = changes[r.change_offset]
        assert set(body) == {"content_id", "category", "creator_id", "publish_timestamp"}
        assert body["category"] == src.category and body["content_id"] == src.content_id
        assert r.msg_key == src.content_id


def test_command_line_lists_every_job(capsys):
    from featurestream.__main__ import main
    from featurestream.jobs import JOBS

    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_command_line_takes_parameters(spark, tmp_path):
    import os

    import pytest

    from featurestream.__main__ import main, parse_settings
    from featurestream.plans import events

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "found")
    text = "u0000000042"
    assert main(["entity_search", tables, f"q= {text.upper()} ", "--out", out]) == 0
    found = [r.entity_id for r in spark.read.parquet(out).collect()]
    assert found and all(text.lower() in e.lower() for e in found)
    assert parse_settings(events.event_snapshot, ["n=7"]) == {"n": 7}
    with pytest.raises(ValueError, match="n=..."):
        parse_settings(events.event_snapshot, ["size=7"])


def test_session_keeps_outside_settings():
    """In a process of its own, as a session here would be shared."""
    import os
    import subprocess
    import sys

    code = (
        "from featurestream.session import build_session; s = build_session();"
        "print('SET', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))"
    )
    args = "--master local[3] --conf spark.sql.shuffle.partitions=77 pyspark-shell"
    done = subprocess.run(
        [sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": args}, capture_output=True, text=True, check=True
    )
    assert "SET local[3] 77" in done.stdout
