"""Event-time progress in arrival order: the per-event front and watermark.

The live job sees events in arrival order (``ingest_time``, then
``event_seq``). For each event, its *front* is the greatest event time among
the valid events that arrived before it (none for the first), and its
*watermark* is the front minus the allowed delay. A (event, window) pair is
dropped when the window ends at or before the event's watermark.

The front is a running maximum over a total order. It is found within short
spans of arrival time, and the greatest event time of the earlier spans, one row
for each span, is joined to them: events are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurestream.operators.scan import carry_forward, with_earlier_slices

DEFAULT_DELAY_SECONDS = 30
SPAN_MICROS = 60_000_000


def with_span(events: DataFrame, spans: int | None = None) -> DataFrame:
    """``events`` with ``_slice``, the minute of arrival, or one of ``spans`` equal spans; unknown times come first."""
    at, width = F.unix_micros("ingest_time"), SPAN_MICROS
    if spans:
        first, last = events.agg(F.min(at), F.max(at)).first()
        width = 1 if first is None else (last - first) // spans + 1
    return events.withColumn("_slice", F.coalesce(F.floor(at / width), F.lit(-1 << 62)))


def with_front(
    events: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    slices: int | None = None,
    initial_front: Column | None = None,
) -> DataFrame:
    """Adds ``front`` and ``watermark`` to each distinct event, in arrival order.

    ``events`` has ``event_seq``, ``ingest_time`` and ``row_time`` (null for an
    invalid event, which then moves nothing). Copies sharing an event_seq
    collapse to one row. ``initial_front`` is the front carried in from
    earlier input (a live job's previous micro-batches). ``slices`` cuts the
    arrival time into so many spans instead of minutes.
    """
    order = ["ingest_time", "event_seq"]
    sliced = with_earlier_slices(with_span(events, slices), [], "row_time")
    arrived = Window.partitionBy("_slice").orderBy(*order)
    fronts = [F.max("row_time").over(arrived.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carried")]
    if initial_front is not None:
        fronts.append(initial_front)
    # copies of a message share its arrival time, so they are neighbours
    copy = (F.lag("event_seq").over(arrived) == F.col("event_seq")) & (
        F.lag("ingest_time").over(arrived) == F.col("ingest_time")
    )
    return (
        sliced.withColumn("front", F.greatest(*fronts))
        .withColumn("_copy", F.coalesce(copy, F.lit(False)))
        .where(~F.col("_copy"))
        .withColumn("watermark", F.col("front") - F.make_dt_interval(secs=F.lit(delay_seconds)))
        .drop("_copy", "_slice", "_carried")
    )


def window_end(t: Column, seconds: int) -> Column:
    """End of the epoch-aligned window of ``seconds`` that holds ``t``."""
    start = F.floor(F.unix_micros(t) / (seconds * 1_000_000)) * (seconds * 1_000_000)
    return F.timestamp_micros((start + seconds * 1_000_000).cast("bigint"))


def lateness_seconds(row_time: Column, front: Column) -> Column:
    """How far an event trails the front, in seconds; 0 when ahead or first."""
    late = (F.unix_micros(front) - F.unix_micros(row_time)) / 1_000_000
    return F.when(front.isNull() | (late < 0), F.lit(0.0)).otherwise(late.cast("double"))


def with_emission(windows: DataFrame, valid: DataFrame, delay: Column) -> DataFrame:
    """``windows`` with ``emitted``: when the first event arrived that closes ``window_end`` after the delay."""
    reached = valid.groupBy("row_time").agg(F.min("ingest_time").alias("arrived"))
    closing = F.unix_micros("window_end") + delay * 1_000_000
    # in falling order of time, the earliest arrival so far is the greatest negative one
    found = carry_forward(
        windows, -closing, reached, -F.unix_micros("row_time"), -F.unix_micros("arrived"), [], "_arrived"
    )
    return found.where("_arrived is not null").withColumn("emitted", F.timestamp_micros(-F.col("_arrived"))).drop("_arrived")
