"""Laws that tie the jobs together, and properties of their physical plans."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from featurestream.plans import lateness

from .conftest import data_dir

RECORD = ["entity_id", "feature_name", "feature_value", "computed_at", "window_start", "window_end"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_unpartitioned_window_over_events(spark):
    """The only unpartitioned window in the lateness plan ranks slice maxima, not events."""
    frame = lateness.lateness_buckets(spark, data_dir("sf0.001"))
    specs = [s for line in _plan(frame).splitlines() if "Window [" in line for s in line.split("windowspecdefinition(")[1:]]
    whole = [s for s in specs if re.match(r"\w+#\d+L? (ASC|DESC)", s)]
    assert specs and all(s.startswith("_slice#") for s in whole)
    tops = frame.sparkSession.range(1)  # an unpartitioned window over rows is told apart
    bad = _plan(tops.select(F.max("id").over(Window.orderBy("id"))))
    assert re.search(r"windowspecdefinition\(id#\d+L? ASC", bad)


def test_kept_and_dropped_pairs_cover_every_pair(spark):
    tables = data_dir("odd")
    tagged = lateness.tagged_events(spark, tables).filter(F.col("row_time").isNotNull())
    wm = F.col("watermark")
    pairs = tagged.withColumn("w", F.window("row_time", "15 minutes", "5 minutes"))
    dropped = pairs.filter(wm.isNotNull() & (F.col("w.end") <= wm)).count()
    kept = pairs.filter(wm.isNull() | (F.col("w.end") > wm)).count()
    assert dropped + kept == 3 * tagged.count()
    per_family = {r.window_family: r for r in lateness.drop_rate_by_window(spark, tables).collect()}
    assert per_family["hop_15m_5m"].missed_any <= per_family["hop_15m_5m"].behind_watermark
    assert per_family["tumble_1m"].missed_any == per_family["tumble_1m"].missed_all
