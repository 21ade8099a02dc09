"""Live jobs over tables of several files, and over events delivered in any order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from featurestream.plans import ingest
from featurestream.streaming import folds, live

from .conftest import TABLES, assert_same_rows, data_dir, to_pandas


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> str:
    """The small tables again, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        rows = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        (root / f"{name}.parquet").mkdir()
        for part in range(3):
            step = -(-rows.num_rows // 3)
            pq.write_table(rows.slice(part * step, step), root / f"{name}.parquet" / f"part-{part}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job",
    [live.stream_user_features, live.stream_late_side_output, folds.stream_ingest_events,
     folds.stream_content_dimension, folds.stream_feature_latest, folds.stream_enrich_as_arrived],
)
def test_a_folder_of_files_gives_what_one_file_gives(spark, folders, job):
    whole = to_pandas(job(spark, data_dir("sf0.001")))
    assert len(whole)
    assert_same_rows(to_pandas(job(spark, folders)), whole)


def deliver(path, rows) -> None:
    path.mkdir(exist_ok=True)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir()))}.parquet")


def test_topic_holds_what_the_store_holds(spark, tmp_path):
    """Raw messages to the feature topic, against the store of the same events landed as a table."""
    tables = data_dir("sf0.001")
    for name in ("content_changes", "fallback_categories"):
        os.symlink(os.path.join(tables, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    accepted = ingest.ingest_event_messages(spark, tables)
    live.events_from_messages(accepted).write.parquet(str(tmp_path / "user_events.parquet"))
    expected = to_pandas(live.stream_feature_store(spark, str(tmp_path)))
    assert len(expected)
    assert_same_rows(to_pandas(live.topic_feature_store(spark, tables)), expected, numeric_text={"feature_value"})
