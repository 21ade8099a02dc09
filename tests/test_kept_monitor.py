"""The monitor that is refreshed bit by bit against reports over the whole changelog."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from featurestream.operators import monitor as operators
from featurestream.plans import kept_monitor, monitor
from featurestream.schemas import FEATURE_LOG
from featurestream.sources.tables import read_table

from .conftest import assert_same_rows, data_dir, to_pandas

END = "2026-03-11 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(spark, request):
    """A table folder and a monitor that read its changelog in five refreshes, one of them without news."""
    tables = data_dir(request.param)
    log = read_table(spark, tables, "feature_log")
    state = tempfile.mkdtemp(prefix="monitor-")
    for upto in ("2026-03-09 05:00:10", "2026-03-09 17:30:00", "2026-03-09 17:30:00", "2026-03-10 20:00:59", END):
        kept_monitor.refresh(spark, log.where(F.col("written_at") <= upto), state, compact_every=3, since="2026-03-09 00:00:00", upto=upto)
    kept_monitor.refresh(spark, log, state, upto=END)
    return tables, state


def test_reports_follow_the_refreshes(spark, refreshed):
    tables, state = refreshed
    pairs = [
        (kept_monitor.state_latest(spark, state), monitor.feature_latest(spark, tables)),
        (kept_monitor.state_board(spark, state), monitor.freshness_board(spark, tables)),
        (kept_monitor.state_health(spark, state), monitor.store_health(spark, tables)),
        *((kept_monitor.state_search(spark, state, q), monitor.entity_search(spark, tables, q)) for q in (" U00000001", "click", "u0", ":Caf", "%")),
    ]
    for got, expected in pairs:
        assert_same_rows(to_pandas(got), to_pandas(expected))
    exact = monitor.decode_feature_messages(spark, tables).groupBy("feature_name").agg(F.count_distinct("entity_id")).collect()
    approx = dict(kept_monitor.state_approx_keys(spark, state).collect())
    assert {name for name, _ in exact if name is not None} == set(approx)
    assert all(abs(approx[name] - n) <= 0.05 * n for name, n in exact if name is not None)


def test_history_has_the_board_of_every_minute(spark, refreshed):
    tables, state = refreshed
    history = kept_monitor.state_history(spark, state).persist()
    assert history.count() == history.select("as_of", "feature_name").distinct().count() == 4 * 2 * 24 * 60
    assert_same_rows(to_pandas(history), to_pandas(kept_monitor.freshness_history(spark, tables)))
    messages = operators.decode_messages(read_table(spark, tables, "feature_log"))
    for at in ("2026-03-09 00:01:00", "2026-03-09 05:01:00", "2026-03-10 12:00:00", END):
        known = operators.latest_per_key(messages.where(F.col("written_at") <= at))
        board = operators.board(operators.newest_computed(known), F.lit(at).cast("timestamp"))
        assert_same_rows(to_pandas(history.where(F.col("as_of") == at).drop("as_of")), to_pandas(board))
    received = kept_monitor.state_received(spark, state, "2026-03-09 17:00:00", "2026-03-09 18:00:00").collect()
    for r in received[::37]:
        known = messages.where((F.col("written_at") <= F.lit(str(r.as_of))) & (F.col("feature_name") == r.feature_name))
        assert r.messages == known.count()
    history.unpersist()


def test_nothing_to_read(spark):
    state = tempfile.mkdtemp(prefix="monitor-")
    for _ in range(2):
        kept_monitor.refresh(spark, spark.createDataFrame([], FEATURE_LOG), state)
    assert kept_monitor.state_history(spark, state).count() == 0
    assert {r.status for r in kept_monitor.state_board(spark, state).collect()} == {"awaiting data"}
