"""The four features on Spark's own event-time watermark and windowed state.

This is the plain Structured Streaming form of the live job: ``withWatermark``
on the event time, windowed ``groupBy`` aggregations kept in Spark's state
store, and append mode, which emits each window once, after the watermark
passes its end, and never revises it. It uses the same feature operators
as every other job.

Spark advances the watermark between micro-batches and drops a row for a
window only if the window ended before the watermark of the previous
batch. Which late events are dropped therefore depends on how the input is
cut into micro-batches; ``feature_job`` applies the drop rule per event
instead. Use this form when batch-granular drops are acceptable: it keeps
no state of its own outside Spark's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurestream.operators import dimension, events, features, records
from featurestream.session import new_run_dir, prepare, settings
from featurestream.sources.tables import read_landed_stream, read_table

DEFAULT_DELAY = "30 seconds"

STATE = "spark.sql.streaming.stateStore"
#: State on local disk; the memory that RocksDB uses is bounded for each executor, however many stores it has.
DISK_STATE = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def windowed_features(
    landed_events: DataFrame,
    dim: DataFrame,
    delay: str = DEFAULT_DELAY,
    user_window: str = features.ONE_MINUTE,
    hop_size: str = features.HOP_SIZE,
    hop_slide: str = features.HOP_SLIDE,
) -> DataFrame:
    """All four features as store records over a stream of landed events.

    Copies of a message are removed before the watermark is set, as a
    deduplication on the watermark would drop every event behind it, its
    windows open or not. Its state keeps the id of every event, so ``start``
    keeps state in RocksDB, which holds it on disk and not in memory.
    The three aggregates share the deduplicated input; their union is one
    append-mode stream of four-string records with their windows.
    """
    valid = events.with_row_time(landed_events.dropDuplicates(["event_seq"])).filter(F.col("row_time").isNotNull())
    watermarked = valid.withWatermark("row_time", delay)
    user = features.user_activity(watermarked, user_window)
    content = features.content_activity(watermarked, hop_size, hop_slide)
    affinity = features.category_affinity(dimension.with_category(watermarked, dim), user_window)
    return records.to_records(records.long_rows(user, content, affinity))


def start(
    spark: SparkSession,
    landed_events: DataFrame,
    dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = DEFAULT_DELAY,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the native-watermark job, appending records to Parquet under ``out_dir``.

    The file sink commits each micro-batch exactly once through its own log,
    so a restart from the checkpoint neither loses nor repeats records.
    """
    prepare(spark)
    out = windowed_features(landed_events, dim, delay)
    writer = (
        out.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    with settings(spark, DISK_STATE):
        return writer.start()


def run_native_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Runs the native-watermark job over the landed events and returns its records."""
    prepare(spark)
    run_dir = run_dir or new_run_dir(spark, "native")
    dim_path = f"{run_dir}/dimension"
    dimension.content_dimension(
        read_table(spark, tables_dir, "content_changes"),
        read_table(spark, tables_dir, "fallback_categories"),
    ).write.mode("overwrite").parquet(dim_path)
    stream = read_landed_stream(spark, tables_dir, "user_events")
    query = start(spark, stream, spark.read.parquet(dim_path), f"{run_dir}/out", f"{run_dir}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(f"{run_dir}/out")
