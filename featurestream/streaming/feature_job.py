"""The live feature job: events in, four windowed features out, upserted by key.

One Structured Streaming query reads the event stream with a fixed schema and
hands each micro-batch to ``FeatureJob.process_batch``. That step applies
exactly the operators of the batch and replay jobs:

0. drop copies of messages that earlier batches had. Their ids are kept by day
   of arrival, which copies share, so a batch looks only at its own days and
   an event may be delivered at any time without being lost;
1. validate: unreadable event times are skipped (they never fail the job);
2. tag each event with its watermark in arrival order, starting from the
   front carried over from earlier batches;
3. assign events to windows and count a pair only if its window ends after
   the event's watermark; dropped pairs go to a side output table;
4. add the counted partial aggregates to the open windows carried over;
5. emit every window that the new watermark closes, once, as four-string
   records in the changelog; the keyed store is that changelog compacted
   (latest record per key), with a snapshot every few batches.

Every output of batch ``N`` is written to its own ``batch_id=N`` folder with
overwrite, and batch ``N`` reads only the state written by batch ``N-1``, so
a retried batch rewrites the same files: replaying a batch changes nothing,
and a restart resumes from the query checkpoint without loss or double
counting. The content dimension is materialised once, when the job first starts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurestream.operators import arrival, dimension, events, features, records
from featurestream.plans import store
from featurestream.session import keep_table, prepare
from featurestream.sources.tables import read_if_written

USER_KEYS = ["user_id", "window_start", "window_end"]
CONTENT_KEYS = ["content_id", "window_start", "window_end"]
AFFINITY_KEYS = ["user_id", "category", "window_start", "window_end"]

USER_SUMS = ["events", "clicks", "dwell_sum", "dwell_count"]
CONTENT_SUMS = ["engaged", "views"]
AFFINITY_SUMS = ["category_affinity_score"]

# Schemas of each family's merged windows, for batches that leave a family empty.
WINDOW_SCHEMAS = {
    "user": "user_id string, window_start timestamp, window_end timestamp, events bigint, "
    "clicks bigint, dwell_sum bigint, dwell_count bigint, computed_at timestamp",
    "content": "content_id string, window_start timestamp, window_end timestamp, "
    "engaged bigint, views bigint, computed_at timestamp",
    "affinity": "user_id string, category string, window_start timestamp, window_end timestamp, "
    "category_affinity_score bigint, computed_at timestamp",
}

# Schemas of the job's outputs, for reading them before any batch wrote one.
CHANGELOG_SCHEMA = (
    "entity_id string, feature_name string, feature_value string, computed_at string, "
    "window_start timestamp, window_end timestamp"
)
LATE_SCHEMA = (
    "event_seq bigint, user_id string, content_id string, row_time timestamp, "
    "watermark timestamp, window_family string, window_start timestamp, window_end timestamp, "
    "event_type string, dwell_time_ms int, category string, ingest_time timestamp"
)
STORE_SCHEMA = (
    "entity_id string, feature_name string, feature_value string, computed_at string, "
    "window_start timestamp, window_end timestamp, revision int"
)

SEEN_SCHEMA = "event_seq bigint, arrival_day date, batch_id bigint"


def _names(schema: str) -> list[str]:
    return [column.split(" ")[0] for column in schema.split(", ")]


def _short(interval: str) -> str:
    """An interval as used in a window family's name: '15 minutes' is '15m'."""
    seconds = int(pd.Timedelta(interval).total_seconds())
    return next(f"{seconds // size}{unit}" for size, unit in ((3600, "h"), (60, "m"), (1, "s")) if seconds % size == 0)


@dataclass(frozen=True)
class FeatureJobConfig:
    """Window sizes and the allowed delay of the live job."""

    delay_seconds: int = arrival.DEFAULT_DELAY_SECONDS
    user_window: str = features.ONE_MINUTE
    hop_size: str = features.HOP_SIZE
    hop_slide: str = features.HOP_SLIDE
    compact_every: int = 10

    @property
    def tumble_family(self) -> str:
        return f"tumble_{_short(self.user_window)}"

    @property
    def hop_family(self) -> str:
        return f"hop_{_short(self.hop_size)}_{_short(self.hop_slide)}"


def _merge(parts: DataFrame, key: list[str], sums: list[str]) -> DataFrame:
    return parts.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("computed_at").alias("computed_at")
    )


def _carried_on(open_windows: DataFrame | None, new: DataFrame, key: list[str], sums: list[str]) -> DataFrame:
    """A batch's windows with those carried over; the first batch has only its own, which are whole already."""
    return new if open_windows is None else _merge(open_windows.unionByName(new), key, sums)


class FeatureJob:
    """State layout and per-batch logic of the live job under ``out_dir``."""

    def __init__(
        self,
        out_dir: str,
        dim_path: str,
        config: FeatureJobConfig = FeatureJobConfig(),
        publish: Callable[[DataFrame, int], None] | None = None,
    ):
        self.publish = publish
        self.out_dir = out_dir
        self.dim_path = dim_path
        self.config = config
        self.store = store.keyed_store(
            self._path("store"), self._path("changelog"), config.compact_every
        )

    # -- paths ---------------------------------------------------------------
    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out_dir}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    @property
    def store_dir(self) -> str:
        return self._path("store")

    def _last_committed_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """The newest batch before ``batch_id`` that committed state (empty batches do not)."""
        commits = read_if_written(spark, self._path("state/commits"))
        if commits is None:
            return None
        row = commits.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return None if row[0] is None else int(row[0])

    def _read_state(self, spark: SparkSession, name: str, batch_id: int | None) -> DataFrame | None:
        if batch_id is None:
            return None
        return spark.read.parquet(self._path(f"state/{name}", batch_id))

    def _windows(
        self, spark: SparkSession, family: str, batch_id: int | None, open_: bool
    ) -> DataFrame | None:
        """A batch's merged windows of one family, open (carried over) or closed (emitted).

        None before the first batch; an empty frame when the batch left the
        family without windows (a partitioned write of no rows writes no file).
        """
        if batch_id is None:
            return None
        return self._family(spark, family, self._path(f"windows_{family}", batch_id), open_)

    def _family(self, spark: SparkSession, family: str, path: str, open_: bool) -> DataFrame:
        schema = WINDOW_SCHEMAS[family]
        frame = read_if_written(spark, path)
        if frame is None or "is_open" not in frame.columns:
            return spark.createDataFrame([], schema)
        kept = frame.filter(F.col("is_open") == F.lit(open_))
        return kept.select(*_names(schema))

    # -- one micro-batch -------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # it feeds several actions
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _unseen(self, batch: DataFrame, batch_id: int, first_day, last_day) -> DataFrame:
        """The batch without messages of earlier batches; remembers the others."""
        spark = batch.sparkSession
        dated = batch.withColumn("arrival_day", F.to_date("ingest_time"))
        if read_if_written(spark, self._path("state/seen")) is not None:
            # its own entries are not earlier ones, so a retried batch keeps its messages
            seen = spark.read.schema(SEEN_SCHEMA).parquet(self._path("state/seen")).where(
                (F.col("batch_id") < batch_id) & F.col("arrival_day").between(first_day, last_day)
            )
            dated = dated.join(seen, ["event_seq", "arrival_day"], "left_anti")
        dated.select("event_seq", "arrival_day").write.mode("overwrite").partitionBy(
            "arrival_day"
        ).parquet(self._path("state/seen", batch_id), compression="zstd")
        return dated.drop("arrival_day")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        day = F.to_date("ingest_time")
        rows, first_day, last_day = batch.agg(F.count("*"), F.min(day), F.max(day)).first()
        if rows == 0:
            # No-data batches only move Spark's own watermark; nothing to emit.
            return
        cfg = self.config
        batch = self._unseen(batch, batch_id, first_day, last_day)
        prev = self._last_committed_before(spark, batch_id)
        front_state = self._read_state(spark, "front", prev)
        initial: Column | None = front_state.select("front").scalar() if front_state else None

        parsed = events.with_row_time(batch).drop("event_ts")
        tagged = keep_table(
            arrival.with_front(parsed, cfg.delay_seconds, initial_front=initial).filter(F.col("row_time").isNotNull())
        )

        dim = spark.read.parquet(self.dim_path)
        enriched = dimension.with_category(tagged, dim)

        self._write_late(tagged, dim, batch_id)

        user = features.user_activity(tagged, cfg.user_window, watermark="watermark")
        content = features.content_activity(
            tagged, cfg.hop_size, cfg.hop_slide, watermark="watermark"
        )
        affinity = features.category_affinity(enriched, cfg.user_window, watermark="watermark")

        open_user = self._windows(spark, "user", prev, open_=True)
        open_content = self._windows(spark, "content", prev, open_=True)
        open_affinity = self._windows(spark, "affinity", prev, open_=True)
        merged = {
            "user": _carried_on(open_user, user, USER_KEYS, USER_SUMS),
            "content": _carried_on(open_content, content, CONTENT_KEYS, CONTENT_SUMS),
            "affinity": _carried_on(open_affinity, affinity, AFFINITY_KEYS, AFFINITY_SUMS),
        }

        batch_top = tagged.agg(F.max("row_time").alias("front"))
        fronts = batch_top if front_state is None else front_state.unionByName(batch_top)
        front = fronts.agg(F.max("front").alias("front"))
        front.write.mode("overwrite").parquet(self._path("state/front", batch_id))
        front = spark.read.parquet(self._path("state/front", batch_id))
        cutoff = front.select(
            F.timestamp_micros(F.unix_micros("front") - F.lit(cfg.delay_seconds * 1_000_000))
        ).scalar()
        closes = F.col("window_end") <= cutoff

        # One write per family: closed windows are emitted, open ones carried over.
        for name, frame in merged.items():
            frame.withColumn("is_open", F.coalesce(~closes, F.lit(True))).write.mode(
                "overwrite"
            ).partitionBy("is_open").parquet(self._path(f"windows_{name}", batch_id), compression="zstd")

        closed_rows = records.long_rows(
            self._windows(spark, "user", batch_id, open_=False),
            self._windows(spark, "content", batch_id, open_=False),
            self._windows(spark, "affinity", batch_id, open_=False),
        )
        changelog = records.to_records(closed_rows)
        changelog.write.mode("overwrite").parquet(self._path("changelog", batch_id), compression="zstd")
        if self.publish:
            changelog = spark.read.parquet(self._path("changelog", batch_id))
            # the windows' ends in a batch are few: one for each minute of event time
            ends = arrival.with_emission(changelog.select("window_end").distinct(), tagged, F.lit(cfg.delay_seconds))
            self.publish(changelog.join(F.broadcast(ends), "window_end"), batch_id)
        self.store.commit(spark, batch_id)
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "append"
        ).parquet(self._path("state/commits"))

    def _write_late(self, tagged: DataFrame, dim: DataFrame, batch_id: int) -> None:
        """Side output: every (event, window) pair the watermark kept out, with what corrections need."""
        cfg = self.config
        # a window that has closed ends after all of its events, so only events behind the watermark can miss one
        behind = dimension.with_category(tagged.where("row_time < watermark"), dim)
        families = ((cfg.tumble_family, cfg.user_window, None), (cfg.hop_family, cfg.hop_size, cfg.hop_slide))
        pairs = [
            features.in_windows(behind, size, slide).where("w.end <= watermark").select(
                "*", F.lit(family).alias("window_family"), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
            )
            for family, size, slide in families
        ]
        pairs[0].unionByName(pairs[1]).select(*_names(LATE_SCHEMA)).write.mode("overwrite").parquet(
            self._path("late", batch_id), compression="zstd"
        )

    # -- outputs ---------------------------------------------------------------
    def _all(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Every batch's output ``name``; empty when no batch wrote one yet."""
        frame = read_if_written(spark, self._path(name))
        if frame is None:
            return spark.createDataFrame([], schema)
        return frame.select(*_names(schema))

    def changelog(self, spark: SparkSession) -> DataFrame:
        return self._all(spark, "changelog", CHANGELOG_SCHEMA)

    def closed(self, spark: SparkSession, family: str) -> DataFrame:
        """All windows of a family emitted so far."""
        return self._family(spark, family, self._path(f"windows_{family}"), open_=False)

    def late_pairs(self, spark: SparkSession) -> DataFrame:
        return self._all(spark, "late", LATE_SCHEMA)

    def corrections(self, spark: SparkSession, after: int = -1) -> DataFrame:
        """Records, revision 2, of all windows that lost an event in a batch later than ``after``.

        What the live job counted is kept as sums for each window. The late
        events' own sums are added to those of their windows, so the history
        is not read again.
        """
        lost = read_if_written(spark, self._path("late"))
        if lost is None:
            return spark.createDataFrame([], STORE_SCHEMA)
        late = lost.withColumn("computed_at", F.col("row_time"))
        tumble = late.where(F.col("user_id").isNotNull() & (F.col("window_family") == self.config.tumble_family))
        hop = late.where(F.col("content_id").isNotNull() & (F.col("window_family") == self.config.hop_family))
        sums = {
            "user": (tumble, USER_KEYS, USER_SUMS, features.user_sums()),
            "content": (hop, CONTENT_KEYS, CONTENT_SUMS, features.content_sums()),
            "affinity": (tumble, AFFINITY_KEYS, AFFINITY_SUMS, [F.count("*").alias("category_affinity_score")]),
        }
        whole = {}
        for family, (pairs, key, names, own) in sums.items():
            parts = pairs.groupBy(*key).agg(*own, F.max("computed_at").alias("computed_at"), F.max("batch_id").alias("_batch"))
            parts = parts.where(F.col("_batch") > after).drop("_batch")
            counted = self.closed(spark, family).join(parts.select(key), key, "left_semi")
            whole[family] = _merge(counted.unionByName(parts), key, names)
        return records.to_records(records.long_rows(*whole.values())).withColumn("revision", F.lit(store.CORRECTION_REVISION))

    def correct(self, spark: SparkSession, after: int = -1) -> bool:
        """Upserts the corrections into the keyed store; tells whether any key changed.

        On the same window a higher revision wins, and a correction to an older
        window leaves the record of a newer one. A rerun changes nothing.
        """
        return self.store.amend(spark, store.latest_records(self.corrections(spark, after)))

    def store_view(self, spark: SparkSession) -> DataFrame:
        view = self.store.view(spark)
        return spark.createDataFrame([], STORE_SCHEMA) if view is None else view

    def dropped_counts(self, spark: SparkSession) -> DataFrame:
        """Running late-data counters per window family (always both rows).

        dropped_pairs counts dropped (event, window) pairs; missed_any the
        events with at least one dropped window; missed_all those whose every
        window of the family was dropped.
        """
        cfg, late = self.config, self.late_pairs(spark)
        per_event = late.groupBy("window_family", "event_seq").agg(
            F.count(F.lit(1)).alias("pairs"), F.max("row_time").alias("row_time")
        )
        tumble = F.col("window_family") == cfg.tumble_family
        hop = F.col("window_family") == cfg.hop_family
        # sliding windows that hold the event: those that start after it minus their size, up to it
        size, slide = (int(pd.Timedelta(x).total_seconds() * 1e6) for x in (cfg.hop_size, cfg.hop_slide))
        at = F.unix_micros("row_time")
        hops = F.floor(at / slide) - F.floor((at - size) / slide)
        one_row = per_event.agg(
            F.coalesce(F.sum(F.when(tumble, F.col("pairs"))), F.lit(0)).cast("bigint").alias("tp"),
            F.count_if(tumble).alias("ta"),
            F.coalesce(F.sum(F.when(hop, F.col("pairs"))), F.lit(0)).cast("bigint").alias("hp"),
            F.count_if(hop).alias("ha"),
            F.count_if(hop & (F.col("pairs") >= hops)).alias("hl"),
        )
        return one_row.select(
            F.inline(
                F.array(
                    F.struct(
                        F.lit(cfg.tumble_family).alias("window_family"),
                        F.col("tp").alias("dropped_pairs"),
                        F.col("ta").alias("missed_any"),
                        F.col("ta").alias("missed_all"),
                    ),
                    F.struct(
                        F.lit(cfg.hop_family).alias("window_family"),
                        F.col("hp").alias("dropped_pairs"),
                        F.col("ha").alias("missed_any"),
                        F.col("hl").alias("missed_all"),
                    ),
                )
            )
        )


def materialise_dimension(spark: SparkSession, dim: DataFrame, path: str) -> str:
    """Writes the dimension snapshot unless it is there; every batch reads this copy.

    A restart finds the first start's snapshot, so a retried batch gets the
    categories that it had.
    """
    if read_if_written(spark, path) is None:
        dim.write.mode("overwrite").parquet(path)
    return path


def start(
    spark: SparkSession,
    landed_events: DataFrame,
    dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    config: FeatureJobConfig = FeatureJobConfig(),
    available_now: bool = True,
    query_name: str | None = None,
    decode: Callable[[DataFrame, int], DataFrame] | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
    report: Callable[[SparkSession, int], None] | None = None,
) -> tuple[StreamingQuery, FeatureJob]:
    """Starts the live job on a streaming DataFrame of landed events.

    ``landed_events`` has the landed event columns (``event_seq``,
    ``user_id``, ``content_id``, ``event_type``, ``dwell_time_ms``,
    ``event_ts``, ``ingest_time``). Messages may be delivered in any order and
    any number of times. A stream of another form is given with ``decode``,
    which makes events of each batch. ``publish`` gets the records that each
    batch emits, with the time of emission; a retried batch publishes the same
    ones again. ``report`` is called after each batch, empty ones too.
    """
    prepare(spark)
    job = FeatureJob(out_dir, materialise_dimension(spark, dim, f"{out_dir}/dimension"), config, publish)

    def step(batch: DataFrame, batch_id: int) -> None:
        job.process_batch(decode(batch, batch_id) if decode else batch, batch_id)
        if report:
            report(batch.sparkSession, batch_id)

    writer = (
        landed_events.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start(), job


def user_features_of(closed_user: DataFrame) -> DataFrame:
    return closed_user.select(
        "user_id",
        "window_start",
        "window_end",
        features.click_rate_of(F.col("clicks"), F.col("events")).alias("click_rate"),
        features.truncated_mean_of(F.col("dwell_sum"), F.col("dwell_count")).alias(
            "avg_dwell_time"
        ),
        "computed_at",
    )


def engagement_of(closed_content: DataFrame) -> DataFrame:
    return closed_content.select(
        "content_id",
        "window_start",
        "window_end",
        features.engagement_rate_of(F.col("engaged"), F.col("views")).alias("engagement_rate"),
        "computed_at",
    )

