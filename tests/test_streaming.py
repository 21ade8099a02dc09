"""Streaming jobs compared with SQL that states their final result."""

from __future__ import annotations

import pytest

from featurestream.plans import sql
from featurestream.streaming import folds, live

from .conftest import data_dir

JOBS = {
    "stream_feature_changelog": live.stream_feature_changelog,
    "stream_feature_store": live.stream_feature_store,
    "stream_user_features": live.stream_user_features,
    "stream_user_features_hourly": live.stream_user_features_hourly,
    "stream_engagement": live.stream_engagement,
    "stream_affinity": live.stream_affinity,
    "stream_dropped_count": live.stream_dropped_count,
    "stream_late_side_output": live.stream_late_side_output,
    "stream_ingest_events": folds.stream_ingest_events,
    "stream_content_dimension": folds.stream_content_dimension,
    "stream_feature_latest": folds.stream_feature_latest,
    "stream_enrich_as_arrived": folds.stream_enrich_as_arrived,
}


def test_native_watermark_stream_keeps_its_state_on_disk(spark, tmp_path):
    from featurestream.streaming import native

    provider = f"{native.STATE}.providerClass"
    before = spark.conf.get(provider)
    native.run_native_job(spark, data_dir("sf0.001"), str(tmp_path))
    # RocksDB saves its files in zip archives
    assert list((tmp_path / "checkpoint" / "state").rglob("*.zip"))
    assert spark.conf.get(provider) == before


def test_live_job_compresses_its_tables(spark):
    import glob

    import pyarrow.parquet as pq

    job = live.run_live_job(spark, data_dir("sf0.001"))
    for name in ("changelog", "windows_user", "late"):
        files = glob.glob(f"{job.out_dir.removeprefix('file:')}/{name}/**/*.parquet", recursive=True)
        assert files
        groups = [pq.ParquetFile(f).metadata for f in files]
        assert {g.row_group(0).column(0).compression for g in groups if g.num_row_groups} == {"ZSTD"}
