"""Jobs that write: restart and replay of streams, store upserts, incremental monitor."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from featurestream.operators.arrival import lateness_seconds
from featurestream.plans import events, ingest, lateness, monitor, sql
from featurestream.plans.compaction import CompactedLog
from featurestream.sources.tables import read_table, read_table_stream
from featurestream.streaming import folds, live

from .conftest import assert_same_rows, data_dir, to_pandas


def _split_landed(table: str, scale: str, parts: int, order: list[str]) -> list[str]:
    """Writes a landed table as ``parts`` files in arrival order, oldest first."""
    data = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(c, "ascending") for c in order]))
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    paths = []
    step = -(-data.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _landing_with(paths: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def test_streaming_ingest_resumes_exactly_once(spark):
    scale = "sf0.001"
    parts = _split_landed("event_messages", scale, 2, ["ingest_time", "msg_id"])
    landing = _landing_with(parts[:1])
    run_dir = tempfile.mkdtemp(prefix="ingest-")
    folds.run_ingest(spark, read_table_stream(spark, landing, "event_messages"), f"{run_dir}/out", f"{run_dir}/cp")
    os.link(parts[1], os.path.join(landing, os.path.basename(parts[1])))
    paths = folds.run_ingest(
        spark, read_table_stream(spark, landing, "event_messages"), f"{run_dir}/out", f"{run_dir}/cp"
    )
    got = spark.read.parquet(paths["events"]).drop("batch_id")
    assert_same_rows(to_pandas(got), to_pandas(ingest.ingest_event_messages(spark, data_dir(scale))))
    quarantine = spark.read.parquet(paths["quarantine"]).drop("batch_id")
    assert_same_rows(to_pandas(quarantine), to_pandas(ingest.rejected_messages(spark, data_dir(scale))))


def test_approx_keys_within_five_percent(spark):
    tables = data_dir("sf0.01")
    approx = {r.feature_name: r.approx_keys for r in monitor.approx_keys_per_feature(spark, tables).collect()}
    exact = {
        r.feature_name: r.n
        for r in monitor.decode_feature_messages(spark, tables)
        .filter(F.col("feature_name").isNotNull())
        .groupBy("feature_name")
        .agg(F.count_distinct("entity_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)


def test_lateness_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    q = lateness.lateness_quantiles(spark, tables).first()
    values = sorted(
        r.late
        for r in lateness.tagged_events(spark, tables)
        .filter(F.col("row_time").isNotNull())
        .select(lateness_seconds(F.col("row_time"), F.col("front")).alias("late"))
        .collect()
    )
    n = len(values)
    for p, got in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99), (0.999, q.p999)]:
        lo = sum(v < got for v in values)
        hi = sum(v <= got for v in values)
        target = p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n, (p, got)
    assert q.max_lateness == values[-1]


def test_the_snapshot_keeps_few_rows_of_each_partition(spark):
    plan = events.event_snapshot(spark, data_dir("odd"), 50)
    assert "WindowGroupLimit" in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.count() == 50


def test_log_is_compacted_though_every_second_batch_is_missing(spark):
    log = CompactedLog(tempfile.mkdtemp(prefix="log-"), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), 3, key="k")
    for batch in range(0, 14, 2):
        log.append(spark.createDataFrame([("a", batch), (str(batch), 1)], "k string, v long"), batch)
        log.commit(spark, batch)
    assert [r.batch_id for r in spark.read.parquet(f"{log.root}/snapshots").orderBy("batch_id").collect()] == [4, 10]
    assert {r.k: r.v for r in log.view(spark).collect()} == {"a": 12} | {str(n): 1 for n in range(0, 14, 2)}
    assert [tuple(r) for r in log.find(spark, "4").collect()] == [("4", 1)]
    assert log.find(spark, "5").count() == 0
    # one key lies in one bucket of the snapshot
    plan = log.find(spark, "4")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan and "PushedFilters: [IsNotNull(k), EqualTo(k,4)]" in plan


def test_amendments_are_part_of_the_next_snapshot(spark):
    log = CompactedLog(tempfile.mkdtemp(prefix="log-"), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), 3, key="k")
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v long")
    for value in range(4):
        assert log.amend(spark, rows(("a", value), (f"b{value}", 1)))
    assert not log.amend(spark, rows(("a", 2)))
    log.append(rows(("a", 9), ("c", 1)), 0)
    log.commit(spark, 0)
    assert {r.k: r.v for r in log.view(spark).collect()} == {"a": 9, "b0": 1, "b1": 1, "b2": 1, "b3": 1, "c": 1}
    read = {path.split("/")[-2] for path in log.view(spark).inputFiles()}
    assert not {f"amendment_batch={n}" for n in range(3)} & read and "amendment_batch=3" in read


def test_live_batches_that_leave_a_family_empty(spark):
    from datetime import datetime

    from featurestream.schemas import USER_EVENTS
    from featurestream.streaming.feature_job import FeatureJob

    def at(minute, second=0):
        return datetime(2026, 5, 24, 10, minute, second)

    dim_dir = tempfile.mkdtemp(prefix="dim-")
    spark.createDataFrame([("c1", "Music")], "content_id string, category string").write.mode(
        "overwrite"
    ).parquet(dim_dir)
    job = FeatureJob(tempfile.mkdtemp(prefix="live-"), dim_dir)
    first = [
        (1, "u1", "c1", "click", 10, "2026-05-24T10:00:05Z", at(0, 6)),
        (2, "u1", "c1", "view", 20, "2026-05-24T10:00:30Z", at(0, 31)),
    ]
    # No content id at all, so the engagement family has no windows.
    second = [
        (3, "u2", None, "view", 5, "2026-05-24T10:05:00Z", at(5, 1)),
        (4, None, None, "view", 5, "2026-05-24T10:00:10Z", at(5, 2)),
    ]
    job.process_batch(spark.createDataFrame(first, USER_EVENTS), 0)
    job.process_batch(spark.createDataFrame(second, USER_EVENTS), 1)
    got = {(r.entity_id, r.feature_value) for r in job.changelog(spark).collect()}
    # The 10:00 user windows close once event time passes 10:01:30; event 4
    # is behind the watermark and its own minute window has closed.
    assert ("u1:click_rate", "0.5") in got and ("u1:avg_dwell_time", "15") in got
    assert ("u1:Music:category_affinity", "2") in got
    assert not any(e.startswith("u2:") for e, _ in got)
    late = {(r.event_seq, r.window_family) for r in job.late_pairs(spark).collect()}
    assert (4, "tumble_1m") in late


def test_live_job_on_an_empty_event_log(spark):
    import pyarrow as pa

    tables = tempfile.mkdtemp(prefix="empty-live-")
    src = pq.read_table(os.path.join(data_dir("odd"), "user_events.parquet"))
    pq.write_table(pa.Table.from_batches([], schema=src.schema), os.path.join(tables, "user_events.parquet"))
    for name in ("content_changes", "fallback_categories"):
        pq.write_table(pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")), os.path.join(tables, f"{name}.parquet"))
    job = live.run_live_job(spark, tables)
    assert job.changelog(spark).count() == 0
    assert job.store_view(spark).count() == 0
    assert job.late_pairs(spark).count() == 0
    counts = {r.window_family: r.dropped_pairs for r in job.dropped_counts(spark).collect()}
    assert counts == {"tumble_1m": 0, "hop_15m_5m": 0}
    assert job.closed(spark, "user").count() == 0
