"""The four windowed features, each written once for batch and streaming input.

Input is a DataFrame of typed events (see ``events.valid_events``) with an
event-time column ``row_time``. Windows are epoch-aligned and half-open,
``[window_start, window_end)``. Every aggregate is a built-in, so Spark
plans a partial aggregate, one exchange on the group key and a final
aggregate, all inside whole-stage code generation.

* click rate: clicks over all events, per user and tumbling window;
* average dwell time: integer mean of non-null dwell times, truncated
  toward zero, per user and tumbling window (an exact mean is optional);
* engagement rate: likes plus shares per view, per content item and
  sliding window, 0.0 without views;
* category affinity: event count per user, category and tumbling window.

``computed_at`` is always the greatest event time in the window.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurestream.operators.scan import default_slices

ONE_MINUTE = "1 minute"
ONE_HOUR = "1 hour"
HOP_SIZE = "15 minutes"
HOP_SLIDE = "5 minutes"

# Event types as the features compare them: exact, case-sensitive text.
CLICK = "click"
VIEW = "view"
ENGAGED = ["like", "share"]


def click_rate_of(clicks: Column, events: Column) -> Column:
    """clicks / events as a double; null when there are no events."""
    return F.try_divide(clicks.cast("double"), events.cast("double")).alias("click_rate")


def truncated_mean_of(total: Column, n: Column) -> Column:
    """Integer mean rounded toward zero in exact long arithmetic; null when n is 0.

    ``div`` is Spark's integral division, which truncates toward zero.
    """
    return F.when(n > 0, F.call_function("div", total.cast("bigint"), n.cast("bigint"))).cast(
        "int"
    )


def exact_mean_of(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def engagement_rate_of(engaged: Column, views: Column) -> Column:
    return F.when(views > 0, engaged.cast("double") / views.cast("double")).otherwise(
        F.lit(0.0)
    )


def in_windows(
    events: DataFrame, size: str, slide: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Assigns each event to its windows (column ``w``), one row per (event, window).

    With ``watermark`` (the name of a per-event watermark column), a pair
    counts only if its window ends after that watermark: the late-data rule
    of the live job, applied per window, so an event can miss one sliding
    window and still count in the others. A null watermark drops nothing.
    """
    w = F.window("row_time", size, slide) if slide else F.window("row_time", size)
    assigned = events.withColumn("w", w)
    if watermark is not None:
        wm = F.col(watermark)
        assigned = assigned.filter(wm.isNull() | (F.col("w.end") > wm))
    return assigned


def dealt_out(assigned: DataFrame, events: DataFrame, *keys: str) -> DataFrame:
    """Events with their windows (column ``w``), dealt out by key and window into slices that follow the size of ``events``.

    A user has few events in a window, so adding them up where they were read
    would save little, yet hold a row for nearly every event of a task's input
    in memory. Streams keep their own partitions.
    """
    return assigned if events.isStreaming else assigned.repartition(default_slices(events), *keys, "w")


def user_sums(has_type: bool = True, has_dwell: bool = True) -> list[Column]:
    """The partial sums behind click rate and dwell time."""
    none = F.lit(None).cast("bigint")
    return [
        F.count(F.lit(1)).alias("events"),
        (F.count_if(F.col("event_type") == CLICK) if has_type else none).alias("clicks"),
        (F.sum(F.col("dwell_time_ms").cast("bigint")) if has_dwell else none).alias("dwell_sum"),
        (F.count("dwell_time_ms") if has_dwell else none).alias("dwell_count"),
    ]


def content_sums() -> list[Column]:
    """The partial sums behind the engagement rate."""
    return [
        F.count_if(F.col("event_type").isin(ENGAGED)).alias("engaged"),
        F.count_if(F.col("event_type") == VIEW).alias("views"),
    ]


def user_activity(
    events: DataFrame, size: str = ONE_MINUTE, watermark: str | None = None
) -> DataFrame:
    """Per user and tumbling window: the partial sums behind click rate and dwell time.

    Both user features come from this one aggregate, so a job that needs
    both reads and shuffles the events once; a job that needs one of them
    may leave out the other's column (``event_type`` or ``dwell_time_ms``)
    and its partial is then null. Events with a null user are left out:
    they have no key.
    """
    sums = user_sums("event_type" in events.columns, "dwell_time_ms" in events.columns)
    assigned = in_windows(events.filter(F.col("user_id").isNotNull()), size, watermark=watermark)
    return (
        dealt_out(assigned, events, "user_id")
        .groupBy(F.col("user_id"), F.col("w"))
        .agg(*sums, F.max("row_time").alias("computed_at"))
        .select(
            "user_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "clicks",
            "dwell_sum",
            "dwell_count",
            "computed_at",
        )
    )


def user_features(events: DataFrame, size: str = ONE_MINUTE) -> DataFrame:
    """Click rate and truncated average dwell per user and window."""
    return user_activity(events, size).select(
        "user_id",
        "window_start",
        "window_end",
        click_rate_of(F.col("clicks"), F.col("events")).alias("click_rate"),
        truncated_mean_of(F.col("dwell_sum"), F.col("dwell_count")).alias("avg_dwell_time"),
        "computed_at",
    )


def click_rate(events: DataFrame, size: str = ONE_MINUTE) -> DataFrame:
    """Share of a user's events in the window that are exactly 'click'.

    Null, unknown or differently spelled types count in the divisor only.
    """
    return user_features(events, size).select(
        "user_id", "window_start", "window_end", "click_rate", "computed_at"
    )


def avg_dwell_time(events: DataFrame, size: str = ONE_MINUTE) -> DataFrame:
    """Truncated integer mean of the non-null dwell times of a user's events in the window."""
    return user_features(events, size).select(
        "user_id", "window_start", "window_end", "avg_dwell_time", "computed_at"
    )


def avg_dwell_time_exact(events: DataFrame, size: str = ONE_MINUTE) -> DataFrame:
    """The untruncated mean dwell time as a double."""
    return user_activity(events, size).select(
        "user_id",
        "window_start",
        "window_end",
        exact_mean_of(F.col("dwell_sum"), F.col("dwell_count")).alias("avg_dwell_time"),
        "computed_at",
    )


def content_panes(events: DataFrame, slide_s: int, sums: list[Column], watermark: str | None = None) -> DataFrame:
    """``sums`` and the latest event time (``computed_at``) per content item and pane as long as the slide.

    ``missed`` parts a pane's events by how many of the windows that hold it
    had closed when they came; it is 0 without a watermark.
    """
    pane = F.floor(F.unix_micros("row_time") / (slide_s * 1_000_000))
    missed = F.lit(0).cast("bigint")
    if watermark is not None:
        # the first window that holds a pane ends with it, each further one a slide later
        ended = F.floor(F.unix_micros(watermark) / (slide_s * 1_000_000)) - pane
        missed = F.coalesce(F.greatest(ended, missed), missed)
    keyed = events.filter(F.col("content_id").isNotNull())
    return keyed.groupBy("content_id", pane.alias("pane"), missed.alias("missed")).agg(
        *sums, F.max("row_time").alias("computed_at")
    )


def windows_of_panes(panes: DataFrame, first: Column, events: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Each pane once for each window that holds it, from that ending with pane ``first`` on (column ``last``).

    The rows are dealt out by window into slices that follow the size of
    ``events``. Panes of one window seldom share a task before, so adding them
    up there would save nothing, yet hold every window of every pane in memory.
    """
    each = size_s // slide_s
    last = F.explode(F.sequence(first, F.col("pane") + each - 1))
    return panes.withColumn("last", last).repartition(default_slices(events) * each, "content_id", "last")


def content_activity(
    events: DataFrame,
    size: str = HOP_SIZE,
    slide: str = HOP_SLIDE,
    watermark: str | None = None,
) -> DataFrame:
    """Per content item and sliding window: engaged events, views and the latest event time.

    Events are first added up in panes as long as the slide, and each pane's
    sums then go to the windows that hold it, so no event is copied. With a
    watermark the panes also part events by how many of their windows had
    closed when they came. A stream, or a size that isn't a multiple of the
    slide, has each event assigned to its windows instead.
    """
    size_s, slide_s = (int(pd.Timedelta(x).total_seconds()) for x in (size, slide))
    keyed = events.filter(F.col("content_id").isNotNull())
    if events.isStreaming or size_s % slide_s:
        assigned = in_windows(keyed, size, slide, watermark=watermark)
        counted = assigned.groupBy("content_id", "w").agg(*content_sums(), F.max("row_time").alias("computed_at"))
        return counted.select(
            "content_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "engaged", "views", "computed_at"
        )
    panes = content_panes(events, slide_s, content_sums(), watermark).where(F.col("missed") < size_s // slide_s)
    return (
        windows_of_panes(panes, F.col("pane") + F.col("missed"), events, size_s, slide_s)
        .groupBy("content_id", "last")
        .agg(F.sum("engaged").alias("engaged"), F.sum("views").alias("views"), F.max("computed_at").alias("computed_at"))
        .select(
            "content_id",
            F.timestamp_seconds((F.col("last") + 1) * slide_s - size_s).alias("window_start"),
            F.timestamp_seconds((F.col("last") + 1) * slide_s).alias("window_end"),
            "engaged",
            "views",
            "computed_at",
        )
    )


def engagement_rate(
    events: DataFrame, size: str = HOP_SIZE, slide: str = HOP_SLIDE
) -> DataFrame:
    """(likes + shares) / views per content item and sliding window; 0.0 without views."""
    return content_activity(events, size, slide).select(
        "content_id",
        "window_start",
        "window_end",
        engagement_rate_of(F.col("engaged"), F.col("views")).alias("engagement_rate"),
        "computed_at",
    )


def category_affinity(
    enriched: DataFrame, size: str = ONE_MINUTE, watermark: str | None = None
) -> DataFrame:
    """Event count per user, category and tumbling window, neither weighted nor normalised.

    ``enriched`` carries a non-null ``category`` per event (see
    ``dimension.with_category``).
    """
    assigned = in_windows(enriched.filter(F.col("user_id").isNotNull()), size, watermark=watermark)
    return (
        dealt_out(assigned, enriched, "user_id", "category")
        .groupBy(F.col("user_id"), F.col("category"), F.col("w"))
        .agg(
            F.count(F.lit(1)).alias("category_affinity_score"),
            F.max("row_time").alias("computed_at"),
        )
        .select(
            "user_id",
            "category",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "category_affinity_score",
            "computed_at",
        )
    )
