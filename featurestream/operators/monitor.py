"""Monitoring of the feature store from its changelog.

The changelog is the keyed feature topic: one message per key each time
one of its windows closes. Its current view is the latest message per key
by log order, as topic compaction leaves it. Freshness is the age of a
record's ``computed_at`` at a given time ``as_of``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurestream.functions.keys import TRACKED_FEATURES
from featurestream.functions.times import STORE_TIME_SHAPE, parse_store_time, whole_seconds_between
from featurestream.operators.scan import running_max

MESSAGE_FIELDS = ["entity_id", "feature_name", "feature_value", "computed_at"]

# Freshness thresholds: a record under FRESH_SECONDS old is fresh; the store
# lag is fine up to LAG_WARN_SECONDS and bad beyond LAG_ALERT_SECONDS.
FRESH_SECONDS = 120
LAG_WARN_SECONDS = 30
LAG_ALERT_SECONDS = 120

GREEN = "green"
ORANGE = "orange"
RED = "red"


def decode_messages(log: DataFrame) -> DataFrame:
    """Messages as the monitor reads them: empty ones skipped, a missing key made ''.

    An empty message has all four fields null; it deletes nothing.
    """
    empty = F.col("entity_id").isNull()
    for name in MESSAGE_FIELDS[1:]:
        empty = empty & F.col(name).isNull()
    return log.filter(~empty).select(
        "log_offset",
        F.coalesce(F.col("entity_id"), F.lit("")).alias("entity_id"),
        "feature_name",
        "feature_value",
        "computed_at",
        "written_at",
    )


def latest_per_key(messages: DataFrame, order: str = "log_offset") -> DataFrame:
    """The message with the greatest ``order`` per entity_id; keys never expire.

    ``row_number() == 1`` plans as a window group limit: every partition
    keeps its own top row per key before the exchange, so a key repeated
    many times ships one row per input partition.
    """
    w = Window.partitionBy("entity_id").orderBy(F.col(order).desc())
    return (
        messages.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def search(latest: DataFrame, query: str) -> DataFrame:
    """Records whose key contains ``query`` (trimmed, any case) as a literal substring.

    An empty query matches nothing. ``contains`` has no wildcards, so '%'
    and '_' match only themselves. Sorted by key.
    """
    q = query.strip().lower()
    if not q:
        return latest.limit(0).select(*MESSAGE_FIELDS)
    return (
        latest.filter(F.lower(F.col("entity_id")).contains(F.lit(q)))
        .select(*MESSAGE_FIELDS)
        .orderBy("entity_id")
    )


def age_seconds(computed_at: Column, as_of: Column) -> Column:
    """Whole seconds from a store time to ``as_of``; null when the text is not a store time."""
    return whole_seconds_between(as_of, parse_store_time(computed_at))


def freshness_label(age: Column) -> Column:
    """'<s>s ago' under two minutes (negative ages too), '<m>m ago' beyond, 'unknown' without an age."""
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < FRESH_SECONDS, F.format_string("%ds ago", age))
        .otherwise(F.format_string("%dm ago", F.floor(age / 60)))
    )


def freshness_colour(age: Column) -> Column:
    return F.when(age.isNotNull() & (age < FRESH_SECONDS), F.lit(GREEN)).otherwise(F.lit(ORANGE))


def with_freshness(latest: DataFrame, as_of: Column) -> DataFrame:
    age = age_seconds(F.col("computed_at"), as_of)
    return latest.withColumn("age_seconds", age).withColumn(
        "freshness", freshness_label(F.col("age_seconds"))
    ).withColumn("colour", freshness_colour(F.col("age_seconds")))


def newest_computed(latest: DataFrame) -> DataFrame:
    """Per feature name: the newest well-formed computed_at, and the number of records."""
    well_formed = F.col("computed_at").rlike(STORE_TIME_SHAPE)
    return (
        latest.filter(F.col("feature_name").isNotNull())
        .groupBy("feature_name")
        .agg(
            F.max(F.when(well_formed, F.col("computed_at"))).alias("newest_computed_at"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def minutes_held(records: DataFrame, first: int, minutes: int) -> DataFrame:
    """(feature_name, level, node, newest_computed_at, records): which records were current when.

    A record is its key's latest from when it is written until one with a
    greater offset is. The minutes of that stretch, counted from ``first`` (in
    minutes since the epoch), are covered by blocks of 1, 2, 4, ... minutes, at
    most two of each size, so a record costs a few rows however long it was
    current. Block ``node`` of ``level`` starts at minute ``node * 2 ** level``.
    """
    minute = 60 * 1_000_000
    order = records.withColumn("_back", -F.col("log_offset")).withColumn("_sooner", -F.unix_micros("written_at"))
    held = running_max(order, ["entity_id"], ["_back"], "_sooner", earlier=True)
    start = F.greatest(F.ceil(F.unix_micros("written_at") / minute) - first, F.lit(0))
    stop = F.least(F.coalesce(F.ceil(-F.col("running_max") / minute) - first, F.lit(minutes)), F.lit(minutes))
    levels = F.sequence(F.lit(0), F.lit(minutes.bit_length()))
    held = held.select("feature_name", "computed_at", start.alias("a"), stop.alias("b"), F.explode(levels).alias("level"))
    size = F.pow(F.lit(2.0), F.col("level"))
    ends = held.where("a < b").select(
        "feature_name", "computed_at", "level", F.ceil(F.col("a") / size).alias("a"), F.floor(F.col("b") / size).alias("b")
    )
    inner = F.col("a") + F.col("a") % 2
    left = F.when((F.col("a") % 2 == 1) & (F.col("a") < F.col("b")), F.col("a"))
    right = F.when((F.col("b") % 2 == 1) & (inner < F.col("b")), F.col("b") - 1)
    blocks = ends.select("feature_name", "computed_at", "level", F.explode(F.array(left, right)).alias("node"))
    well_formed = F.when(F.col("computed_at").rlike(STORE_TIME_SHAPE), F.col("computed_at"))
    return blocks.where("node is not null").groupBy("feature_name", "level", "node").agg(
        F.max(well_formed).alias("newest_computed_at"), F.count("*").alias("records")
    )


def board_minutes(held: DataFrame, first: int, minutes: int) -> DataFrame:
    """(minute, feature_name, newest_computed_at, records) for each minute and tracked feature.

    ``held`` comes from ``minutes_held``. A minute's row combines the blocks that
    hold it, one of each size.
    """
    levels = F.sequence(F.lit(0), F.lit(minutes.bit_length()))
    asked = (
        held.sparkSession.range(minutes)
        .withColumn("feature_name", F.explode(F.array(*map(F.lit, TRACKED_FEATURES))))
        .withColumn("level", F.explode(levels))
        .withColumn("node", F.floor(F.col("id") / F.pow(F.lit(2.0), F.col("level"))))
    )
    return (
        asked.join(held, ["feature_name", "level", "node"], "left")
        .groupBy((F.col("id") + first).alias("minute"), "feature_name")
        .agg(F.max("newest_computed_at").alias("newest_computed_at"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    )


def tally(records: DataFrame, each: int = 1) -> DataFrame:
    """(feature_name, computed_at, records): how many records there are, ``each`` counting for so many."""
    return records.groupBy("feature_name", "computed_at").agg((F.count("*") * each).alias("records"))


def merge_tallies(*tallies: DataFrame) -> DataFrame:
    """The sum of tallies, without what comes to nothing."""
    return (
        reduce(DataFrame.unionByName, tallies)
        .groupBy("feature_name", "computed_at")
        .agg(F.sum("records").alias("records"))
        .where("records != 0")
    )


def newest_of_tally(tallied: DataFrame) -> DataFrame:
    """What ``newest_computed`` gives for the tallied records."""
    well_formed = F.when(F.col("computed_at").rlike(STORE_TIME_SHAPE), F.col("computed_at"))
    return tallied.where("feature_name is not null").groupBy("feature_name").agg(
        F.max(well_formed).alias("newest_computed_at"), F.sum("records").alias("records")
    )


def board(newest: DataFrame, as_of: Column) -> DataFrame:
    """One row per tracked feature: newest computed_at, freshness, colour and status.

    ``newest`` comes from ``newest_computed``. A single global aggregate holds
    one slot per tracked name, so all four rows exist even when the store is
    empty.
    """
    slots = []
    for i, name in enumerate(TRACKED_FEATURES):
        mine = F.col("feature_name") == name
        slots += [
            F.max(F.when(mine, F.col("newest_computed_at"))).alias(f"n{i}"),
            F.coalesce(F.sum(F.when(mine, F.col("records"))), F.lit(0)).alias(f"c{i}"),
        ]
    one_row = newest.agg(*slots)
    rows = one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("feature_name"),
                        F.col(f"n{i}").alias("newest_computed_at"),
                        F.col(f"c{i}").alias("records"),
                    )
                    for i, name in enumerate(TRACKED_FEATURES)
                ]
            )
        )
    )
    return with_status(rows, as_of)


def with_status(rows: DataFrame, as_of: Column, keep: list[str] | None = None) -> DataFrame:
    """The board's columns from (feature_name, newest_computed_at, records), at a time that may differ by row.

    Columns to ``keep`` come first.
    """
    age = age_seconds(F.col("newest_computed_at"), as_of)
    present = F.col("records") > 0
    colour = F.when(present, freshness_colour(age))
    return rows.select(
        *(keep or []),
        "feature_name",
        "newest_computed_at",
        F.when(present, freshness_label(age)).alias("freshness"),
        colour.alias("colour"),
        F.when(~present, F.lit("awaiting data"))
        .when(colour == GREEN, F.lit("fresh"))
        .otherwise(F.lit("stale"))
        .alias("status"),
    )


def lag_status(lag: Column) -> Column:
    return (
        F.when(lag.isNull(), F.lit(ORANGE))
        .when(lag > LAG_ALERT_SECONDS, F.lit(RED))
        .when(lag > LAG_WARN_SECONDS, F.lit(ORANGE))
        .otherwise(F.lit(GREEN))
    )


def health(messages: DataFrame, as_of: Column) -> DataFrame:
    """Messages received, keys tracked, last write, and the update lag with its colour."""
    counters = messages.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("entity_id").alias("tracked_keys"),
        F.max("written_at").alias("last_update"),
    )
    lag = whole_seconds_between(as_of, F.col("last_update"))
    return counters.select(
        "total_messages",
        "tracked_keys",
        "last_update",
        lag.alias("lag_seconds"),
        lag_status(lag).alias("lag_status"),
    )


def approx_keys(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct keys per feature name (HyperLogLog++, about 1% error)."""
    return (
        messages.filter(F.col("feature_name").isNotNull())
        .groupBy("feature_name")
        .agg(
            F.approx_count_distinct("entity_id", rsd=relative_error)
            .cast("double")
            .alias("approx_keys")
        )
    )


def report(latest: DataFrame, as_of: Column) -> DataFrame:
    """Latest values with their freshness, newest computed_at (as text) first."""
    fresh = with_freshness(latest, as_of)
    return fresh.select(
        "entity_id",
        F.coalesce(F.col("feature_name"), F.lit("")).alias("feature_name"),
        F.coalesce(F.col("feature_value"), F.lit("")).alias("feature_value"),
        F.coalesce(F.col("computed_at"), F.lit("")).alias("computed_at"),
        "freshness",
    ).orderBy(F.col("computed_at").desc())
