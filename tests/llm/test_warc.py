"""Web archives: records come back whole, whatever their payloads hold. All pages are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from featurestream.llm import warc
from featurestream.session import new_run_dir

PAGE = "record_id long, uri string, payload string, file string"
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"


@pytest.fixture
def small_slices(spark):
    """Archives are cut into slices of a few thousand bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name in names:
        spark.conf.set(name, "3000")
    yield
    for name in names:
        spark.conf.unset(name)


def expected(pages: list[tuple]) -> list[tuple]:
    bodies = {}
    for record, _, payload, _ in pages:
        body = (payload or "").encode()
        if len(body) >= 1000:
            bodies[body] = max(bodies.get(body, record), record)
    out = []
    for record, uri, payload, _ in pages:
        body = (payload or "").encode()
        holder = bodies.get(body, record)
        kind, refers = ("response", None) if holder == record else ("revisit", holder)
        out.append((record, uri, len(body), hashlib.sha1(body).hexdigest(), kind, refers, None if refers is not None else body))
    return sorted(out, key=repr)


def read(spark, folder: str) -> list[tuple]:
    rows = warc.read_archives(spark, folder).collect()
    found = [(r.record_id, r.uri, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in rows]
    return sorted([(*f[:6], b"" if f[6] is None and f[4] == "response" else f[6]) for f in found], key=repr)


def test_records_inside_payloads_are_not_records(spark, small_slices):
    rng = random.Random(3)
    inner = RECORD.format(2, "hi")
    parts = [inner, "\nWARC/1.", "WARC/1.0\r\n", "\r\n\r\n", "\r\n", "WARC/1.WARC/1.1\r\n\r\n", "é🎉", "text " * 30, RECORD.format(99999, "cut"), RECORD.format("x", "")]
    pages = [(k, f"http://a.example/WARC/1.0/{k}", "".join(rng.choices(parts, k=rng.randint(0, 9))), None) for k in range(60)]
    pages += [(100, None, None, None), (101, "", "", None), (102, "http://a.example/", "x" * 1000, None), (103, "http://b.example/", "x" * 1000, None)]
    pages += [(k, "http://c.example/", "y" * 5000 + inner, None) for k in range(200, 230)]
    folder = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, PAGE).repartition(3), folder)
    assert read(spark, folder) == expected([(a, b or None, c, d) for a, b, c, d in pages])


def test_reading_stops_where_the_chain_breaks(spark):
    texts = {"good": RECORD.format(1, "a") + RECORD.format(1, "b"), "cut": RECORD.format(1, "a") + RECORD.format(50, "b"),
             "gap": RECORD.format(1, "a") + "junk" + RECORD.format(1, "b") + RECORD.format(1, "c"), "none": "no archive" + RECORD.format(1, "a")}
    found = {}
    for name, text in texts.items():
        folder = new_run_dir(spark, "warc-test")
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\r\n").text(folder)
        found[name] = sorted(bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect())
    assert found == {"good": ["a", "b"], "cut": ["a"], "gap": ["a"], "none": []}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    big = "z" * 1000
    pages = [(None, "u", big, None), (5, "u", big, None), (5, "u", big, None), (None, "u", None, None)]
    folder = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, PAGE), folder)
    rows = [(r.record_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(rows, key=repr) == [(5, "response", None), (5, "response", None), (None, "response", None), (None, "revisit", 5)]
    folder = new_run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], PAGE), folder)
    assert warc.read_archives(spark, folder).count() == 0
