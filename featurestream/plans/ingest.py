"""Ingest of raw event messages into typed events and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurestream.session import new_run_dir, prepare, settle
from featurestream.sources import messages
from featurestream.sources.tables import read_table


def ingest_event_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted messages as typed events, read from the table written here."""
    return spark.read.parquet(write_ingest(spark, tables_dir, out_dir)["events"])


def rejected_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that cannot be decoded or lack a readable event time, with the reason, from the quarantine written here."""
    return spark.read.parquet(write_ingest(spark, tables_dir, out_dir)["quarantine"])


def write_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Writes typed events and the quarantine as two tables under ``out_dir`` (default: a new folder).

    Both writes overwrite, so a rerun over the same messages writes the same rows.
    """
    prepare(spark)
    decoded = settle(messages.decode(read_table(spark, tables_dir, "event_messages")))
    out_dir = out_dir or new_run_dir(spark, "ingest")
    paths = {name: f"{out_dir}/{name}" for name in ("events", "quarantine")}
    messages.accepted(decoded).write.mode("overwrite").parquet(paths["events"])
    messages.rejected(decoded).write.mode("overwrite").parquet(paths["quarantine"])
    return paths
