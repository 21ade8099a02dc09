"""Kafka topics as Spark sources and sinks.

These are thin: they only name the topic and shape the frame
(``key, value, topic, partition, offset, timestamp``) into the columns the
decoders read. They need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _frames(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("ingest_time"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The whole topic from its earliest to its latest offset, as a batch."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return _frames(raw)


def read_topic_stream(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int = 50_000_000
) -> DataFrame:
    """The topic as a stream, from the earliest offset on first start.

    A micro-batch takes ``max_offsets_per_trigger`` messages at most, so the
    first start works through a long topic in steps.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .load()
    )
    return _frames(raw)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Writes ``msg_key``/``msg_value`` rows to a topic (batch)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
