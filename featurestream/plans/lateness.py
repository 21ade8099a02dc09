"""Late-data analysis of an event log, under the live job's watermark rule.

Each event is judged against its own watermark: the greatest event time of
valid events that arrived before it, minus the delay (30 s by default). The
profile, bucket, drop-rate and per-user reports are single aggregates over
the events tagged by ``arrival.with_front``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.functions.times import whole_seconds_between
from featurestream.operators import arrival, events
from featurestream.session import new_run_dir, prepare
from featurestream.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-11 00:00:00"

MINUTE = 60
HOUR = 3600
HOP_SLIDE_SECONDS = 300
HOP_SIZE_SECONDS = 900


def tagged_events(
    spark: SparkSession,
    tables_dir: str,
    delay_seconds: int = arrival.DEFAULT_DELAY_SECONDS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct events (valid or not) with ``row_time``, ``front`` and ``watermark``.

    ``columns`` names the landed columns to carry besides ``event_seq``,
    ``ingest_time`` and the event time (default: all), so the scan and the
    arrival-order pass read only what a report uses.
    """
    prepare(spark)
    landed = read_table(spark, tables_dir, "user_events")
    if columns is not None:
        keep = ["event_seq", "ingest_time", "event_ts"]
        landed = landed.select(*keep, *[c for c in columns if c not in keep])
    parsed = events.with_row_time(landed)
    return arrival.with_front(parsed if columns is None else parsed.drop("event_ts"), delay_seconds)


def _hop_ends(t: Column) -> tuple[Column, Column]:
    """Ends of the earliest and the latest sliding window that hold ``t``."""
    first = arrival.window_end(t, HOP_SLIDE_SECONDS)
    last = F.timestamp_micros(
        F.unix_micros(first) + F.lit((HOP_SIZE_SECONDS - HOP_SLIDE_SECONDS) * 1_000_000)
    )
    return first, last


def _closed(end: Column, watermark: Column) -> Column:
    """A window ending at ``end`` is closed to an event with this watermark."""
    return watermark.isNotNull() & (end <= watermark)


def _behind(t: Column, watermark: Column) -> Column:
    """The event time is strictly behind the watermark."""
    return watermark.isNotNull() & (t < watermark)


def lateness_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events bucketed by lateness behind the front: 0-30 s, 31-90 s, over 90 s."""
    tagged = tagged_events(spark, tables_dir, columns=[]).filter(F.col("row_time").isNotNull())
    t, wm = F.col("row_time"), F.col("watermark")
    late = arrival.lateness_seconds(t, F.col("front"))
    first_hop_end, _ = _hop_ends(t)
    flags = tagged.select(
        F.when(late <= 30, "0-30s").when(late <= 90, "31-90s").otherwise("over 90s").alias("b"),
        _behind(t, wm).alias("behind"),
        _closed(arrival.window_end(t, MINUTE), wm).alias("dropped"),
        _closed(first_hop_end, wm).alias("missed"),
    )
    aggs = []
    for label, name in [("0-30s", "a"), ("31-90s", "b"), ("over 90s", "c")]:
        inb = F.col("b") == label
        aggs += [
            F.count_if(inb).alias(f"{name}_events"),
            F.count_if(inb & F.col("behind")).alias(f"{name}_behind"),
            F.count_if(inb & F.col("dropped")).alias(f"{name}_dropped"),
            F.count_if(inb & F.col("missed")).alias(f"{name}_missed"),
        ]
    one_row = flags.agg(*aggs)
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("bucket"),
                        F.col(f"{name}_events").alias("events"),
                        F.col(f"{name}_behind").alias("behind_watermark"),
                        F.col(f"{name}_dropped").alias("dropped_1m"),
                        F.col(f"{name}_missed").alias("missed_hop"),
                    )
                    for label, name in [("0-30s", "a"), ("31-90s", "b"), ("over 90s", "c")]
                ]
            )
        )
    )


def drop_rate_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late events lost by one-minute, one-hour and 15/5-minute sliding windows."""
    tagged = tagged_events(spark, tables_dir, columns=[]).filter(F.col("row_time").isNotNull())
    t, wm = F.col("row_time"), F.col("watermark")
    first_hop_end, last_hop_end = _hop_ends(t)
    one_row = tagged.agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(_behind(t, wm)).alias("behind"),
        F.count_if(_closed(arrival.window_end(t, MINUTE), wm)).alias("m"),
        F.count_if(_closed(arrival.window_end(t, HOUR), wm)).alias("h"),
        F.count_if(_closed(first_hop_end, wm)).alias("hop_any"),
        F.count_if(_closed(last_hop_end, wm)).alias("hop_all"),
    )

    def family(name: str, any_col: str, all_col: str) -> Column:
        return F.struct(
            F.lit(name).alias("window_family"),
            F.col("valid").alias("valid_events"),
            F.col("behind").alias("behind_watermark"),
            F.col(any_col).alias("missed_any"),
            F.col(all_col).alias("missed_all"),
        )

    return one_row.select(
        F.inline(
            F.array(
                family("tumble_1m", "m", "m"),
                family("tumble_1h", "h", "h"),
                family("hop_15m_5m", "hop_any", "hop_all"),
            )
        )
    )


def drops_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: valid events and those kept out of their one-minute window."""
    tagged = tagged_events(spark, tables_dir, columns=["user_id"]).filter(
        F.col("row_time").isNotNull() & F.col("user_id").isNotNull()
    )
    per_user = tagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(
            _closed(arrival.window_end(F.col("row_time"), MINUTE), F.col("watermark"))
        ).alias("dropped_1m"),
    )
    return per_user.withColumn(
        "drop_pct", F.col("dropped_1m").cast("double") * 100.0 / F.col("events")
    )


def event_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct events, valid ones, late ones, late percentage, duplicate rows."""
    prepare(spark)
    landed = read_table(spark, tables_dir, "user_events")
    tagged = tagged_events(spark, tables_dir, columns=[])
    rows = landed.select(F.count(F.lit(1))).scalar()
    profile = tagged.agg(
        F.count(F.lit(1)).alias("events"),
        F.count("row_time").alias("valid_events"),
        F.count_if(_behind(F.col("row_time"), F.col("watermark"))).alias("late_events"),
    )
    return profile.select(
        "events",
        "valid_events",
        "late_events",
        F.when(
            F.col("valid_events") > 0,
            F.col("late_events").cast("double") * 100.0 / F.col("valid_events"),
        ).alias("late_pct"),
        (rows - F.col("events")).alias("duplicate_rows"),
    )


def watermark_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: arrivals, valid ones, event-time front, watermark, arrivals behind it.

    The front at the end of a minute is the greatest of (front, own event
    time) over the minute's arrivals, so no running aggregate across
    minutes is needed.
    """
    tagged = tagged_events(spark, tables_dir, columns=[])
    seen = F.greatest(F.col("front"), F.col("row_time"))
    per_minute = tagged.groupBy(F.date_trunc("minute", "ingest_time").alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count("row_time").alias("valid"),
        F.max(seen).alias("max_row_time"),
        F.count_if(
            F.col("row_time").isNotNull() & _behind(F.col("row_time"), F.col("watermark"))
        ).alias("behind"),
    )
    return per_minute.select(
        "arrival_minute",
        "arrived",
        "valid",
        "max_row_time",
        F.timestamp_micros(
            F.unix_micros("max_row_time") - F.lit(arrival.DEFAULT_DELAY_SECONDS * 1_000_000)
        ).alias("watermark"),
        "behind",
    )


def lateness_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 100_000
) -> DataFrame:
    """Approximate p50/p90/p99/p99.9 of lateness, with the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them; with accuracy A the rank error is at most N / A.
    """
    tagged = tagged_events(spark, tables_dir, columns=[]).filter(F.col("row_time").isNotNull())
    late = arrival.lateness_seconds(F.col("row_time"), F.col("front"))
    q = tagged.agg(
        F.percentile_approx(late, [0.5, 0.9, 0.99, 0.999], accuracy).alias("q"),
        F.max(late).alias("max_lateness"),
    )
    return q.select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.col("q")[3].alias("p999"),
        "max_lateness",
    )


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def lateness_sketches(tagged: DataFrame) -> DataFrame:
    """(arrival_minute, events, max_lateness, sketch): each minute's lateness as a mergeable sketch.

    The rank error of a quantile is about 0.2%, however many sketches are merged.
    """
    late = arrival.lateness_seconds(F.col("row_time"), F.col("front"))
    return tagged.groupBy(F.date_trunc("minute", "ingest_time").alias("arrival_minute")).agg(
        F.count("*").alias("events"), F.max(late).alias("max_lateness"), F.kll_sketch_agg_double(late, F.lit(1600)).alias("sketch")
    )


def merged_quantiles(sketches: DataFrame, *span: Column) -> DataFrame:
    """Events and lateness quantiles per span of minutes (none: over all of them), from their sketches alone."""
    whole = sketches.groupBy(*span).agg(
        F.sum("events").alias("events"), F.max("max_lateness").alias("max_lateness"),
        F.kll_merge_agg_double("sketch", F.lit(1600)).alias("sketch"),
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in QUANTILES.items()]
    return whole.where("events > 0").select(*(c for c in whole.columns if c not in ("sketch", "max_lateness")), *found, "max_lateness")


def lateness_by_hour(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per arrival hour: valid events and quantiles of their lateness, to see when the delay would have to grow.

    The minutes' sketches are written to ``out_path`` (default: a new folder),
    where ``merged_quantiles`` finds the quantiles of any other span without
    another pass over the events.
    """
    out_path = out_path or new_run_dir(spark, "lateness-sketches")
    valid = tagged_events(spark, tables_dir, columns=[]).where("row_time is not null")
    lateness_sketches(valid).write.mode("overwrite").parquet(out_path)
    return merged_quantiles(spark.read.parquet(out_path), F.date_trunc("hour", "arrival_minute").alias("arrival_hour"))


def watermark_lag(
    spark: SparkSession, tables_dir: str, as_of: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """How far event-time progress (max event time minus the delay) trails ``as_of``."""
    prepare(spark)
    valid = events.valid_events(read_table(spark, tables_dir, "user_events"), [])
    top = valid.agg(F.max("row_time").alias("max_row_time"))
    wm = F.timestamp_micros(
        F.unix_micros("max_row_time") - F.lit(arrival.DEFAULT_DELAY_SECONDS * 1_000_000)
    )
    return top.select(
        "max_row_time",
        wm.alias("watermark"),
        whole_seconds_between(F.lit(as_of).cast("timestamp"), wm).alias("lag_seconds"),
    )
