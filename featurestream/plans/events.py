"""Event validation jobs: typed events, quarantine, snapshot and re-encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.functions.codecs import json_object
from featurestream.functions.times import WIRE_TIME_FORMAT
from featurestream.operators import events
from featurestream.session import new_run_dir, prepare, settle
from featurestream.sources.tables import read_table


def valid_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per distinct event with a readable event time, read from the table written here."""
    return spark.read.parquet(write_validated(spark, tables_dir, out_dir)["valid_events"])


def invalid_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct events whose event time cannot be read, with the reason, from the quarantine written here."""
    return spark.read.parquet(write_validated(spark, tables_dir, out_dir)["invalid_events"])


def write_validated(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Writes the ``valid_events`` and ``invalid_events`` tables under ``out_dir`` (default: a new folder).

    Both writes overwrite, so a rerun over the same input leaves the same
    rows. The distinct events are settled once for the two writes. Returns
    the two table paths.
    """
    prepare(spark)
    parsed = settle(events.with_row_time(events.distinct_events(read_table(spark, tables_dir, "user_events"))))
    out_dir = out_dir or new_run_dir(spark, "validated")
    paths = {name: f"{out_dir}/{name}" for name in ("valid_events", "invalid_events")}
    events.valid_of(parsed).write.mode("overwrite").parquet(paths["valid_events"])
    events.invalid_of(parsed).write.mode("overwrite").parquet(paths["invalid_events"])
    return paths


def event_snapshot(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` distinct events in arrival order, all columns unchanged."""
    prepare(spark)
    return events.first_events(read_table(spark, tables_dir, "user_events"), n)


def encode_events(valid: DataFrame) -> DataFrame:
    """Validated events as keyed JSON messages in the wire form the feature job reads."""
    value = json_object(
        F.col("user_id"),
        F.col("content_id"),
        F.col("event_type"),
        F.col("dwell_time_ms"),
        F.date_format("row_time", WIRE_TIME_FORMAT).alias("timestamp"),
    )
    return valid.select(
        "event_seq", F.col("user_id").alias("msg_key"), value.alias("msg_value")
    )


def encode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable messages for every valid event, keyed by user id."""
    prepare(spark)
    return encode_events(events.valid_events(read_table(spark, tables_dir, "user_events")))


def encode_content_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata changes as keyed JSON messages for the content topic, keyed by content id.

    Every field of the change is written, nulls kept; change_offset says
    which message this is. Changes without a content id have no key.
    """
    prepare(spark)
    changes = read_table(spark, tables_dir, "content_changes")
    value = json_object(
        F.col("content_id"),
        F.col("category"),
        F.col("creator_id"),
        F.col("publish_ts").alias("publish_timestamp"),
    )
    return changes.select(
        "change_offset", F.col("content_id").alias("msg_key"), value.alias("msg_value")
    )
