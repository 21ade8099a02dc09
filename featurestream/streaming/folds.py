"""Streaming folds: ingest, the content dimension, the monitor's latest view, as-arrived enrichment.

Each job is a Structured Streaming query with a ``foreachBatch`` step that
writes batch ``N``'s output to its own ``batch_id=N`` folder (overwrite, so a
retried batch rewrites the same files). Folds that keep a latest value per
key append each batch to a compacted log (``plans.compaction``), so a batch
costs its own size; readers see the latest value per key at any time. A
restart resumes from the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.operators import dimension, monitor
from featurestream.plans.compaction import CompactedLog
from featurestream.session import new_run_dir, prepare
from featurestream.sources import messages
from featurestream.sources.tables import read_if_written, read_landed_stream, read_table


def _run(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ----------------------------------------------------------------------------
# Ingest


def ingest_step(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Per batch: decode messages, write typed events and the quarantine."""

    def step(batch: DataFrame, batch_id: int) -> None:
        prepare(batch.sparkSession)
        decoded = messages.decode(batch).persist()
        try:
            messages.accepted(decoded).write.mode("overwrite").parquet(
                f"{out_dir}/events/batch_id={batch_id}"
            )
            messages.rejected(decoded).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch_id={batch_id}"
            )
        finally:
            decoded.unpersist()

    return step


def run_ingest(
    spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str
) -> dict[str, str]:
    """Runs the streaming ingest until the available messages are consumed."""
    _run(stream, ingest_step(out_dir), checkpoint)
    return {"events": f"{out_dir}/events", "quarantine": f"{out_dir}/quarantine"}


def stream_ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events written by the streaming ingest of the raw event messages."""
    prepare(spark)
    run_dir = new_run_dir(spark, "ingest")
    stream = read_landed_stream(spark, tables_dir, "event_messages")
    paths = run_ingest(spark, stream, f"{run_dir}/out", f"{run_dir}/checkpoint")
    return spark.read.parquet(paths["events"]).select(*messages.ACCEPTED_COLUMNS)


# ----------------------------------------------------------------------------
# Content dimension


def latest_change(changes: DataFrame) -> DataFrame:
    """Latest change per content id (greatest offset), category kept as logged."""
    return changes.groupBy("content_id").agg(
        F.max_by(F.col("category"), F.col("change_offset")).alias("category"),
        F.max("change_offset").alias("change_offset"),
    )


def dimension_step(view: CompactedLog) -> Callable[[DataFrame, int], None]:
    """Per batch: append the usable changes to the compacted dimension log."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        usable = batch.filter(
            F.col("content_id").isNotNull() & (F.col("content_id") != "")
        ).select("content_id", "category", "change_offset")
        view.append(usable, batch_id)
        view.commit(spark, batch_id)

    return step


def dimension_view(latest: DataFrame | None, fallback: DataFrame) -> DataFrame:
    """The dimension from the folded changes: 'Unknown' for a null category, fallback if empty."""
    if latest is None:
        return fallback.select("content_id", "category")
    return dimension.content_dimension(latest, fallback)


def stream_content_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content dimension kept current from the metadata log read as a stream.

    Each micro-batch appends its usable changes; the dimension is the
    latest change per content id over the newest snapshot and the batches
    after it, and the fallback only while no usable change has arrived.
    """
    prepare(spark)
    view = run_dimension_stream(
        spark, read_landed_stream(spark, tables_dir, "content_changes"), new_run_dir(spark, "dimension")
    )
    return dimension_view(view.view(spark), read_table(spark, tables_dir, "fallback_categories"))


def run_dimension_stream(spark: SparkSession, changes: DataFrame, run_dir: str) -> CompactedLog:
    """Folds a stream of metadata changes into the dimension under ``run_dir``.

    Running again with the same ``run_dir`` resumes from its checkpoint and
    folds only changes that arrived since.
    """
    view = CompactedLog(f"{run_dir}/out", latest_change, key="content_id")
    _run(changes, dimension_step(view), f"{run_dir}/checkpoint")
    return view


# ----------------------------------------------------------------------------
# Monitor's latest view


def latest_step(view: CompactedLog) -> Callable[[DataFrame, int], None]:
    """Per batch: append the decoded messages to the compacted latest view."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        view.append(monitor.decode_messages(batch), batch_id)
        view.commit(spark, batch_id)

    return step


def stream_feature_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record per feature key, folded while the changelog streams in.

    Each micro-batch appends only its own messages; the view (latest per
    key over the newest snapshot and the batches after it) can be read at
    any time while the stream runs.
    """
    prepare(spark)
    view = run_latest_stream(
        spark, read_landed_stream(spark, tables_dir, "feature_log"), new_run_dir(spark, "latest")
    )
    return view.view(spark).select(
        "entity_id", "feature_name", "feature_value", "computed_at", "log_offset", "written_at"
    )


def run_latest_stream(spark: SparkSession, log: DataFrame, run_dir: str) -> CompactedLog:
    """Folds a stream of feature messages into the latest view under ``run_dir``.

    Running again with the same ``run_dir`` resumes from its checkpoint and
    reads only messages that arrived since.
    """
    view = CompactedLog(f"{run_dir}/out", monitor.latest_per_key)
    _run(log, latest_step(view), f"{run_dir}/checkpoint")
    return view


# ----------------------------------------------------------------------------
# As-arrived enrichment from two streams


def _as_arrival_rows(events: DataFrame, changes: DataFrame) -> DataFrame:
    ev = events.select(
        F.lit("event").alias("kind"),
        "event_seq",
        "content_id",
        F.col("ingest_time").alias("arrived"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("long").alias("change_offset"),
    )
    ch = changes.select(
        F.lit("change").alias("kind"),
        F.lit(None).cast("long").alias("event_seq"),
        "content_id",
        F.col("logged_at").alias("arrived"),
        "category",
        "change_offset",
    )
    return ev.unionByName(ch)


def compact_metadata(known: DataFrame, low: Column) -> DataFrame:
    """Metadata that events arriving at or after ``low`` can still be enriched from.

    Changes logged at or before ``low`` collapse to the one with the
    greatest offset per content id: for any later arrival it is the only
    one of them that can win. Changes logged after ``low`` are kept; a null
    ``low`` (no arrival yet) keeps everything.
    """
    old = known.filter(low.isNotNull() & (F.col("logged_at") <= low))
    best = F.max_by(F.struct("change_offset", "category", "logged_at"), F.col("change_offset"))
    base = old.groupBy("content_id").agg(best.alias("s")).select(
        F.col("s.change_offset").alias("change_offset"),
        "content_id",
        F.col("s.category").alias("category"),
        F.col("s.logged_at").alias("logged_at"),
    )
    return base.unionByName(known.filter(low.isNull() | (F.col("logged_at") > low)))


def enrich_step(out_dir: str, horizon_seconds: int = 3600) -> Callable[[DataFrame, int], None]:
    """Per batch: enrich the batch's events from the metadata known so far, then compact it.

    The metadata state holds, per content id, the best change logged before
    the low-water mark (latest arrival minus ``horizon_seconds``) and every
    change after it, so a batch reads a state bounded by the catalogue and
    the recent changes rather than the whole metadata log. Events that arrived
    before the mark, delivered late, are enriched from the whole log instead.
    """
    state_dir = f"{out_dir}/metadata"

    def low_mark(latest: DataFrame) -> Column:
        return latest.select(F.col("latest") - F.make_dt_interval(secs=F.lit(horizon_seconds))).scalar()

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        commits = read_if_written(spark, f"{state_dir}/commits")
        prev = None if commits is None else commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        batch = batch.persist()
        try:
            changes = batch.filter(F.col("kind") == "change").select(
                "change_offset", "content_id", "category", F.col("arrived").alias("logged_at")
            )
            changes.write.mode("overwrite").parquet(f"{state_dir}/log/batch_id={batch_id}")
            evs = batch.filter(F.col("kind") == "event").select(
                "event_seq", "content_id", F.col("arrived").alias("ingest_time")
            ).dropDuplicates(["event_seq"])
            latest = evs.agg(F.max("ingest_time").alias("latest"))
            if prev is None:
                enriched = dimension.with_category_as_arrived(evs, changes)
            else:
                before = spark.read.parquet(f"{state_dir}/latest/batch_id={prev}")
                changes = spark.read.parquet(f"{state_dir}/state/batch_id={prev}").unionByName(changes)
                late = F.coalesce(F.col("ingest_time") < low_mark(before), F.lit(False))
                enriched = dimension.with_category_as_arrived(evs.where(~late), changes)
                delayed = evs.where(late)
                if not delayed.isEmpty():
                    log = spark.read.parquet(f"{state_dir}/log").where(F.col("batch_id") <= batch_id).drop("batch_id")
                    enriched = enriched.unionByName(dimension.with_category_as_arrived(delayed, log))
                latest = latest.unionByName(before).agg(F.max("latest").alias("latest"))
            latest.write.mode("overwrite").parquet(f"{state_dir}/latest/batch_id={batch_id}")
            enriched.select("event_seq", "content_id", "category").write.mode("overwrite").parquet(
                f"{out_dir}/events/batch_id={batch_id}"
            )
            low = low_mark(spark.read.parquet(f"{state_dir}/latest/batch_id={batch_id}"))
            compact_metadata(changes, low).write.mode("overwrite").parquet(f"{state_dir}/state/batch_id={batch_id}")
            spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
                "append"
            ).parquet(f"{state_dir}/commits")
        finally:
            batch.unpersist()

    return step


def run_enrich_stream(
    spark: SparkSession,
    events: DataFrame,
    changes: DataFrame,
    run_dir: str,
    horizon_seconds: int = 3600,
) -> str:
    """Enriches a stream of landed events from a stream of metadata changes; returns the output folder."""
    out_dir = f"{run_dir}/out"
    _run(_as_arrival_rows(events, changes), enrich_step(out_dir, horizon_seconds), f"{run_dir}/checkpoint")
    return f"{out_dir}/events"


def stream_enrich_as_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events enriched live from the metadata stream; an event ahead of its metadata stays null."""
    prepare(spark)
    events = read_landed_stream(spark, tables_dir, "user_events")
    changes = read_landed_stream(spark, tables_dir, "content_changes")
    out = run_enrich_stream(spark, events, changes, new_run_dir(spark, "enrich"))
    return spark.read.parquet(out).drop("batch_id").dropDuplicates(["event_seq"])
