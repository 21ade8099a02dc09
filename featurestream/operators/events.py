"""Validation of landed events.

A landed row is one delivery of a message; rows that share ``event_seq`` are
copies of one event. An event is valid when its wire event time parses (see
``parse_event_time``); ids and types are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurestream.functions.times import parse_event_time
from featurestream.operators.scan import default_slices

EVENT_COLUMNS = [
    "event_seq",
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "row_time",
    "ingest_time",
]


def distinct_events(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event: copies that share an event_seq collapse to one.

    Rows that share an event_seq are copies of one message, equal in every
    column and so in any subset of columns: projecting ``event_seq`` and the
    ``columns`` a job needs, then removing repeated rows, keeps exactly one
    row per event_seq. The scan reads only those columns. Rows are dealt out by
    event_seq first, so there is one exchange and no sort: as copies are few,
    comparing rows before it would remove next to nothing, yet hold all rows of
    an input split in memory.
    """
    if columns is not None:
        landed = landed.select("event_seq", *[c for c in columns if c != "event_seq"])
    return landed.repartition(default_slices(landed), "event_seq").distinct()


def with_row_time(events: DataFrame) -> DataFrame:
    """Adds ``row_time``, the parsed UTC event time, null when unreadable."""
    return events.withColumn("row_time", parse_event_time(F.col("event_ts")))


def valid_events(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed, distinct events with a readable event time: the input of every feature job.

    ``columns`` names the landed columns a job needs besides ``event_seq``
    and the event time (default: all of them).
    """
    if columns is None:
        return valid_of(with_row_time(distinct_events(landed)))
    wanted = [c for c in columns if c not in ("event_seq", "event_ts")]
    parsed = with_row_time(distinct_events(landed, wanted + ["event_ts"]))
    return parsed.filter(F.col("row_time").isNotNull()).select("event_seq", *wanted, "row_time")


def valid_of(parsed: DataFrame) -> DataFrame:
    """The distinct events with a row_time."""
    return parsed.filter(F.col("row_time").isNotNull()).select(*EVENT_COLUMNS)


def invalid_of(parsed: DataFrame) -> DataFrame:
    """Quarantine: the distinct events without a row_time, with a reason."""
    return parsed.filter(F.col("row_time").isNull()).select(
        "event_seq",
        "event_ts",
        F.when(F.col("event_ts").isNull(), F.lit("missing_timestamp"))
        .otherwise(F.lit("bad_timestamp"))
        .alias("reason"),
    )


def first_events(landed: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` distinct events in arrival order (ingest_time, then event_seq).

    Valid or not, all columns unchanged. Once copies are gone, each partition
    keeps its own first ``n`` events, and only those meet in one task.
    """
    if n <= int(landed.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")):
        # Spark cuts each partition by so low a rank itself, before anything is shuffled
        arrived = Window.orderBy("ingest_time", "event_seq")
        return landed.withColumn("_rank", F.dense_rank().over(arrived)).where(F.col("_rank") <= n).drop("_rank").distinct()
    return distinct_events(landed).orderBy("ingest_time", "event_seq").limit(n)
