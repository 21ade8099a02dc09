"""The live feature job run over a table folder, and the views of its outputs.

Each function starts the live job on ``user_events`` read as a stream (the
landed Parquet files, consumed with an available-now trigger), waits for it
to drain the input and returns one of its outputs. Outputs and checkpoints
go to a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.functions.codecs import json_object
from featurestream.operators import dimension, features, records
from featurestream.plans import kept_monitor, replay, store
from featurestream.schemas import TABLE_SCHEMAS
from featurestream.session import new_run_dir, prepare
from featurestream.sources import messages
from featurestream.sources.tables import read_if_written, read_landed_stream, read_table, read_table_stream
from featurestream.streaming import feature_job
from featurestream.streaming.feature_job import FeatureJob, FeatureJobConfig

#: Partitions of a topic that is kept as a table.
TOPIC_PARTITIONS = 8


def run_live_job(
    spark: SparkSession,
    tables_dir: str,
    config: FeatureJobConfig = FeatureJobConfig(),
    events_path: str | None = None,
    max_files_per_trigger: int | None = None,
    run_dir: str | None = None,
) -> FeatureJob:
    """Runs the live job until the landed events are consumed; returns its handle.

    ``events_path`` is a folder where event files land (default: the
    ``user_events`` table of ``tables_dir``). Running again with the same
    ``run_dir`` resumes from its checkpoint and reads only new files.
    """
    prepare(spark)
    run_dir = run_dir or new_run_dir(spark, "live")
    dim = dimension.content_dimension(
        read_table(spark, tables_dir, "content_changes"),
        read_table(spark, tables_dir, "fallback_categories"),
    )
    if events_path:
        stream = read_table_stream(spark, events_path, "user_events", max_files_per_trigger)
    else:
        stream = read_landed_stream(spark, tables_dir, "user_events", max_files_per_trigger)
    query, job = feature_job.start(
        spark, stream, dim, f"{run_dir}/out", f"{run_dir}/checkpoint", config
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return job


def stream_feature_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the live job appended: one per key per emitted window."""
    return run_live_job(spark, tables_dir).changelog(spark)


def stream_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's keyed store after the whole stream: one record per key."""
    job = run_live_job(spark, tables_dir)
    return job.store_view(spark).select(*records.RECORD_COLUMNS)


def publish_feature_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's records as keyed JSON messages, written to a feature topic that is kept as a table.

    A key's messages are in the order of their windows, so compaction keeps the latest.
    """
    topic = f"{new_run_dir(spark, 'published')}/features"
    sent = topic_messages(stream_feature_changelog(spark, tables_dir), F.col("window_end"), 0)
    sent.write.parquet(f"{topic}/batch_id=0", compression="zstd")
    return spark.read.parquet(topic).select("msg_key", "msg_value")


def encode_feature_messages(changelog: DataFrame, *more: Column | str) -> DataFrame:
    """Key: {"entity_id"}; value: the four fields as JSON strings, nulls kept. Columns to keep may follow."""
    return changelog.select(
        json_object(F.col("entity_id")).alias("msg_key"),
        json_object(*[F.col(c) for c in records.RECORD_COLUMNS]).alias("msg_value"),
        *more,
    )


def stream_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live click rate and truncated dwell per user and one-minute window."""
    job = run_live_job(spark, tables_dir)
    return feature_job.user_features_of(job.closed(spark, "user"))


def stream_user_features_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live user features over one-hour windows, same watermark and drop rule."""
    config = replace(FeatureJobConfig(), user_window=features.ONE_HOUR)
    job = run_live_job(spark, tables_dir, config)
    return feature_job.user_features_of(job.closed(spark, "user"))


def stream_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live engagement rate per content item and 15/5-minute sliding window."""
    job = run_live_job(spark, tables_dir)
    return feature_job.engagement_of(job.closed(spark, "content"))


def stream_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live category affinity per user, category and one-minute window."""
    job = run_live_job(spark, tables_dir)
    return job.closed(spark, "affinity").select(
        "user_id",
        "category",
        "window_start",
        "window_end",
        "category_affinity_score",
        "computed_at",
    )


def stream_dropped_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's late-data counters per window family."""
    return run_live_job(spark, tables_dir).dropped_counts(spark)


def stream_late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, window) pair the watermark kept out, with that window."""
    late = run_live_job(spark, tables_dir).late_pairs(spark)
    return late.select(
        "event_seq",
        "window_family",
        "window_start",
        "window_end",
        "user_id",
        "content_id",
        "row_time",
        "watermark",
    )


def events_from_messages(decoded_events: DataFrame) -> DataFrame:
    """Typed events decoded from the event topic, in the landed-event shape the job reads.

    ``msg_id`` identifies the message, so a redelivered message is a copy.
    """
    return decoded_events.select(
        F.col("msg_id").alias("event_seq"),
        "user_id",
        "content_id",
        "event_type",
        "dwell_time_ms",
        "event_ts",
        "ingest_time",
    )


def decode_step(out_dir: str) -> Callable[[DataFrame, int], DataFrame]:
    """Per batch: events from raw messages; rejected ones go to a quarantine under ``out_dir``."""

    def decode(batch: DataFrame, batch_id: int) -> DataFrame:
        decoded = messages.decode(batch)
        messages.rejected(decoded).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        return events_from_messages(messages.accepted(decoded))

    return decode


def message_id(partition: Column, offset: Column) -> Column:
    """One number for a topic partition and an offset in it, different for each pair.

    It has room for half a million partitions of 17 trillion messages; beyond
    that it fails instead of giving two messages one number.
    """
    fits = (partition < (1 << 19)) & (offset < (1 << 44))
    number = F.shiftleft(partition.cast("long"), 44).bitwiseOR(offset)
    return F.when(fits, number).otherwise(F.raise_error(F.lit("partition or offset out of range")).cast("long"))


def start_from_topics(
    spark: SparkSession,
    servers: str,
    events_topic: str,
    metadata_topic: str,
    features_topic: str,
    fallback: DataFrame,
    run_dir: str,
    config: FeatureJobConfig = FeatureJobConfig(),
):
    """Starts the live job from the event topic to the keyed feature topic.

    Events are enriched from a snapshot of the metadata topic.

    The metadata topic is read once, from its start to its current end,
    before the stream starts. Needs the Spark Kafka connector.
    """
    from featurestream.sources import kafka

    prepare(spark)
    meta_frames = kafka.read_topic(spark, servers, metadata_topic)
    meta = F.from_json(
        F.col("msg_value"),
        "content_id string, category string, creator_id string, publish_timestamp string",
    )
    # The topic is keyed by content id, so one content's changes share a
    # partition and its offsets give their log order.
    changes = meta_frames.select(
        F.col("partition_offset").alias("change_offset"), meta.alias("m")
    ).select("change_offset", "m.content_id", "m.category")
    dim = dimension.content_dimension(changes, fallback)
    frames = kafka.read_topic_stream(spark, servers, events_topic)
    frames = frames.withColumn("msg_id", message_id(F.col("topic_partition"), F.col("partition_offset")))
    return feature_job.start(
        spark, frames, dim, f"{run_dir}/out", f"{run_dir}/checkpoint", config, available_now=False,
        decode=decode_step(f"{run_dir}/out"),
        publish=lambda records, _: publish_to_topic(records, servers, features_topic),
    )


def latest_messages(changelog: DataFrame) -> DataFrame:
    """A batch's messages for the keyed feature topic: of each key only the latest window.

    Spark writes the rows of a batch in any order, so with two windows of one
    key compaction might keep the older.
    """
    return encode_feature_messages(store.live_latest(changelog))


def publish_to_topic(changelog: DataFrame, servers: str, topic: str) -> None:
    """Writes a batch's records to the keyed feature topic (compaction keeps the latest per key)."""
    from featurestream.sources import kafka

    kafka.write_topic(latest_messages(changelog), servers, topic)


def topic_messages(changelog: DataFrame, sent: Column, batch_id: int) -> DataFrame:
    """A batch's records as messages with partitions and offsets, as a broker would deal them out at the time ``sent``.

    A key's messages share a partition, in the order of their windows. Offsets
    are counted within each time and window end, and go on from the number of
    earlier messages, so no task has to order a whole partition. Records are
    encoded last, as their messages are much longer.
    """
    partition = F.pmod(F.xxhash64(json_object(F.col("entity_id"))), F.lit(TOPIC_PARTITIONS)).cast("int")
    dealt = changelog.withColumns({"topic_partition": partition, "ingest_time": sent})
    place = ["topic_partition", "ingest_time", "window_end"]
    upto = Window.partitionBy("topic_partition").orderBy("ingest_time", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy(*place).count().select(*place, F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_earlier"))
    earlier = earlier.withColumnsRenamed({c: f"_{c}" for c in place})
    numbered = dealt.withColumn("_number", F.row_number().over(Window.partitionBy(*place).orderBy("entity_id")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    offset = F.lit(batch_id << 40).cast("long") + F.col("_earlier") + F.col("_number")
    return encode_feature_messages(
        numbered.join(F.broadcast(earlier), same), "ingest_time", "topic_partition", offset.alias("partition_offset")
    )


def run_from_messages(
    spark: SparkSession,
    frames: DataFrame,
    dim: DataFrame,
    run_dir: str,
    config: FeatureJobConfig = FeatureJobConfig(),
) -> dict[str, str]:
    """The live job from raw messages to its topics, kept as tables; returns their folders by name.

    For pipelines without a message broker: each batch appends the messages
    that it would publish, one for each record of ``features`` and one for each
    arrival minute and window family of ``metrics``. Running again with the same
    ``run_dir`` resumes.
    """
    topics = {name: f"{run_dir}/{name}" for name in ("features", "metrics")}
    out = f"{run_dir}/out"

    def decode(batch: DataFrame, batch_id: int) -> DataFrame:
        found = decode_step(out)(batch, batch_id)
        arrivals_per_minute(messages.decode(batch)).write.mode("overwrite").parquet(f"{out}/arrivals/batch_id={batch_id}")
        return found

    def publish(emitted: DataFrame, batch_id: int) -> None:
        sent = topic_messages(emitted, F.col("emitted"), batch_id)
        sent.write.mode("overwrite").parquet(f"{topics['features']}/batch_id={batch_id}", compression="zstd")

    def report(session: SparkSession, batch_id: int) -> None:
        arrivals = session.read.parquet(f"{out}/arrivals/batch_id={batch_id}")
        late = read_if_written(session, f"{out}/late/batch_id={batch_id}")
        families = [config.tumble_family, config.hop_family]
        sent = encode_metrics(arrivals, session.createDataFrame([], feature_job.LATE_SCHEMA) if late is None else late, families)
        sent.write.mode("overwrite").parquet(f"{topics['metrics']}/batch_id={batch_id}")

    query, _ = feature_job.start(
        spark, frames, dim, out, f"{run_dir}/checkpoint", config, decode=decode, publish=publish, report=report
    )
    query.awaitTermination()
    return topics


def compacted_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The latest record of each key of a topic kept as a table, decoded from its messages."""
    sent = read_if_written(spark, topic)
    fields = ", ".join(f"{c} string" for c in records.RECORD_COLUMNS)
    if sent is None:
        return spark.createDataFrame([], fields)
    latest = sent.groupBy("msg_key").agg(F.max_by("msg_value", "partition_offset").alias("msg_value"))
    return latest.select(F.from_json("msg_value", fields).alias("record")).select("record.*")


def topic_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed feature topic holds after the live job has read all raw event messages."""
    return compacted_topic(spark, _topics_of(spark, tables_dir, replay.dimension_of(spark, tables_dir))["features"])


def _topics_of(spark: SparkSession, tables_dir: str, dim: DataFrame) -> dict[str, str]:
    prepare(spark)
    frames = read_landed_stream(spark, tables_dir, "event_messages")
    return run_from_messages(spark, frames, dim, new_run_dir(spark, "topic"))


def topic_monitor_history(
    spark: SparkSession, tables_dir: str, start: str = kept_monitor.DEFAULT_START, end: str = kept_monitor.DEFAULT_AS_OF
) -> DataFrame:
    """Per minute and feature, what a monitor had read of the live job's feature topic, and how fresh it was."""
    topic = _topics_of(spark, tables_dir, replay.dimension_of(spark, tables_dir))["features"]
    state_dir = new_run_dir(spark, "topic-monitor")
    sent = read_if_written(spark, topic)
    log = spark.createDataFrame([], TABLE_SCHEMAS["feature_log"]) if sent is None else messages.feature_log(sent)
    kept_monitor.refresh(spark, log, state_dir, since=start, upto=end, reports=("history", "received"))
    return kept_monitor.state_received(spark, state_dir, start, end)


def arrivals_per_minute(decoded: DataFrame) -> DataFrame:
    """(metric_minute, messages, rejected, newest): of each minute of arrival, with its greatest event time."""
    return decoded.groupBy(F.date_trunc("minute", "ingest_time").alias("metric_minute")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.max(F.when(F.col("reason").isNull(), F.col("row_time"))).alias("newest"),
    )


METRICS = "metric_minute timestamp, window_family string, messages bigint, rejected bigint, dropped_pairs bigint, newest timestamp"


def encode_metrics(arrivals: DataFrame, late: DataFrame, families: list[str]) -> DataFrame:
    """A batch's share of each minute's metrics as messages keyed by minute and window family.

    Times are in microseconds since the epoch.
    """
    dropped = late.groupBy(F.date_trunc("minute", "ingest_time").alias("metric_minute"), "window_family").agg(
        F.count("*").alias("dropped_pairs")
    )
    rows = (
        arrivals.withColumn("window_family", F.explode(F.array(*map(F.lit, families))))
        .join(dropped, ["metric_minute", "window_family"], "left")
        .withColumn("dropped_pairs", F.coalesce("dropped_pairs", F.lit(0)))
    )
    key = [F.unix_micros("metric_minute").alias("metric_minute"), F.col("window_family")]
    value = [F.col("messages"), F.col("rejected"), F.col("dropped_pairs"), F.unix_micros("newest").alias("newest")]
    return rows.select(json_object(*key).alias("msg_key"), json_object(*key, *value).alias("msg_value"))


def read_metrics(sent: DataFrame, delay_seconds: int) -> DataFrame:
    """The metrics topic as the monitor's late-event counter reads it: totals per minute and window family.

    A minute whose messages came in several batches has a message from each.
    """
    fields = METRICS.replace("timestamp", "bigint")
    parts = sent.select(F.from_json("msg_value", fields).alias("m")).select("m.*")
    whole = parts.groupBy("metric_minute", "window_family").agg(
        *(F.sum(c).alias(c) for c in ("messages", "rejected", "dropped_pairs")), F.max("newest").alias("newest")
    )
    sofar = Window.partitionBy("window_family").orderBy("metric_minute")
    lag = F.col("metric_minute") + 60_000_000 - (F.max("newest").over(sofar) - delay_seconds * 1_000_000)
    return whole.select(
        F.timestamp_micros("metric_minute").alias("metric_minute"), "window_family", "messages", "rejected", "dropped_pairs",
        F.sum("dropped_pairs").over(sofar).alias("total_dropped"),
        F.floor(lag / 1_000_000).alias("event_time_lag"),
    )


def job_metrics_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute and window family: messages, rejected ones, late drops so far and event-time lag."""
    no_categories = spark.createDataFrame([], "content_id string, category string")
    topic = _topics_of(spark, tables_dir, no_categories)["metrics"]
    sent = read_if_written(spark, topic)
    if sent is None:
        sent = spark.createDataFrame([], "msg_value string")
    return read_metrics(sent, FeatureJobConfig().delay_seconds)


def correction_store_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's keyed store after late events are folded back in: one record per key."""
    job = run_live_job(spark, tables_dir)
    job.correct(spark)
    return job.store_view(spark).select(*store.STORE_COLUMNS)
