"""The monitor that runs all the time: every refresh adds what is new to the reports it keeps.

A refresh reads the changelog messages after the offsets it has folded, and of
the latest view only the records that these messages replace. From both it
brings up to date, under one folder:

* ``latest``: the latest record per key, as a compacted log;
* ``tally``: how many current records there are for each feature and
  computed_at. A replaced record is taken out again, so the newest computed_at
  follows without a pass over the keys;
* ``history``: the freshness board of every whole minute since the last refresh;
* ``received``: messages and newest computed_at per feature and minute;
* ``sketches``: the distinct keys of each feature, as mergeable sketches;
* ``grams``: an index from three-letter parts of keys to keys, for searches;
* ``offsets`` and ``counters``.

Each refresh writes its own folders and is committed last, so a failed one is
simply run again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.functions.keys import TRACKED_FEATURES
from featurestream.functions.times import STORE_TIME_SHAPE, whole_seconds_between
from featurestream.operators import monitor
from featurestream.plans.compaction import CompactedLog
from featurestream.session import new_run_dir, prepare, settle
from featurestream.sources.tables import read_if_written, read_table

DEFAULT_START = "2026-03-09 00:00:00"
DEFAULT_AS_OF = "2026-03-11 00:00:00"
GRAM = 3
#: What a refresh can keep besides the latest view, the tally and the counters.
REPORTS = ("history", "received", "sketches", "grams")
_MINUTE = 60_000_000


def monitor_state(state_dir: str, compact_every: int = 10) -> CompactedLog:
    """The monitor's latest view: decoded messages compacted to the latest per key."""
    return CompactedLog(f"{state_dir}/latest", monitor.latest_per_key, compact_every)


def _minute(at: str) -> int:
    """Whole minutes since the epoch, of a time in UTC."""
    return int(datetime.fromisoformat(at).replace(tzinfo=timezone.utc).timestamp()) // 60


def _unread(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """The messages after the greatest offset folded of their partition."""
    # a literal bound reaches the Parquet scan; the exact one of each partition follows. A
    # partition that is new since the last refresh can start below the bound.
    folded = {r.topic_partition: r.max_offset for r in offsets.collect()}
    if not folded:
        return log
    log = log.where((F.col("log_offset") > min(folded.values())) | ~F.col("topic_partition").isin(list(folded)))
    bounds = F.broadcast(offsets.withColumnRenamed("max_offset", "_folded"))
    return log.join(bounds, "topic_partition", "left").where("_folded is null or log_offset > _folded").drop("_folded")


def refresh(
    spark: SparkSession,
    log: DataFrame,
    state_dir: str,
    compact_every: int = 10,
    since: str | None = None,
    upto: str | None = None,
    reports: tuple[str, ...] = REPORTS,
) -> int:
    """Folds new changelog messages into the monitor state under ``state_dir``; returns the refresh number.

    The board's history goes on to the last whole minute at ``upto``, the time of
    the refresh (default: that of the newest message). It begins after ``since``
    (default: the minute of the first message). Messages have to be read in the
    order of their writing: one that is older than a minute already kept does
    not change that minute. ``reports`` names those of REPORTS that are kept
    besides the latest view and the board, the same ones in every refresh.
    """
    prepare(spark)
    view = monitor_state(state_dir, compact_every)
    last = view.last_committed(spark)
    n = 0 if last is None else last + 1
    kept = {} if last is None else {name: _kept(spark, state_dir, name, last) for name in ("offsets", "tally", "counters")}

    def keep(name: str, frame: DataFrame) -> None:
        frame.write.mode("overwrite").parquet(f"{state_dir}/{name}/batch_id={n}")

    fresh = (_unread(log, kept["offsets"]) if kept else log).persist()
    try:
        view.append(monitor.decode_messages(fresh), n)
        offsets = fresh.groupBy("topic_partition").agg(F.max("log_offset").alias("max_offset"))
        if kept:
            offsets = kept["offsets"].unionByName(offsets).groupBy("topic_partition").agg(F.max("max_offset").alias("max_offset"))
        keep("offsets", offsets)
    finally:
        fresh.unpersist()
    new = spark.read.parquet(f"{view.log_dir}/batch_id={n}")
    old = settle(view.rows_of(spark, new.select("entity_id"), upto=last)) if kept else new.limit(0)
    touched = settle(old.unionByName(new))
    untouched = monitor.merge_tallies(kept["tally"], monitor.tally(old, -1)) if kept else monitor.tally(old)
    keep("tally", monitor.merge_tallies(untouched, monitor.tally(monitor.latest_per_key(touched))))

    at = F.unix_micros("written_at")
    messages, oldest, newest = new.agg(F.count("*"), F.min(at), F.max(at)).first()
    total, latest, first = kept["counters"].first() if kept else (0, None, None)
    latest = max((at for at in (latest, newest) if at is not None), default=None)
    if first is None and (since or oldest is not None):
        first = _minute(since) + 1 if since else oldest // _MINUTE
    end = _minute(upto) if upto else latest and latest // _MINUTE
    minutes = max(0, end + 1 - first) if first is not None and end is not None else 0
    if minutes and "history" in reports:
        keep("history", _board_history(touched, untouched, first, minutes))
    keep("counters", spark.createDataFrame(
        [(total + messages, latest, None if first is None else first + minutes)],
        "total_messages long, last_update_micros long, next_minute long",
    ))

    named = new.where("feature_name is not null")
    if "received" in reports:
        # a minute counts what was written up to it
        well_formed = F.when(F.col("computed_at").rlike(STORE_TIME_SHAPE), F.col("computed_at"))
        keep("received", named.groupBy(F.ceil(at / _MINUTE).alias("minute"), "feature_name").agg(
            F.count("*").alias("messages"), F.max(well_formed).alias("newest_computed_at")
        ))
    if "sketches" in reports:
        sketches = named.groupBy("feature_name").agg(F.hll_sketch_agg("entity_id", 14).alias("keys"))
        if kept:
            before = _kept(spark, state_dir, "sketches", last)
            sketches = before.unionByName(sketches).groupBy("feature_name").agg(F.hll_union_agg("keys").alias("keys"))
        keep("sketches", sketches)
    if "grams" in reports:
        added = new.select("entity_id").distinct().join(old, "entity_id", "left_anti")
        keep("grams", added.select(F.explode(_grams(F.lower("entity_id"))).alias("gram"), "entity_id").sortWithinPartitions("gram"))
    view.commit(spark, n)
    return n


def _kept(spark: SparkSession, state_dir: str, name: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/{name}/batch_id={batch_id}")


def _board_history(touched: DataFrame, untouched: DataFrame, first: int, minutes: int) -> DataFrame:
    """The board of each minute: from records that came or went meanwhile, and those that stood all the time."""
    rows = monitor.board_minutes(monitor.minutes_held(touched, first, minutes), first, minutes)
    standing = monitor.newest_of_tally(untouched).toDF("feature_name", "_newest", "_records")
    rows = rows.join(F.broadcast(standing.where(F.col("feature_name").isin(TRACKED_FEATURES))), "feature_name", "left").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("as_of"),
        "feature_name",
        F.greatest("newest_computed_at", "_newest").alias("newest_computed_at"),
        (F.col("records") + F.coalesce("_records", F.lit(0))).alias("records"),
    )
    return monitor.with_status(rows, F.col("as_of"), keep=["as_of"])


def _grams(text: Column) -> Column:
    """The distinct parts of GRAM characters of a text."""
    places = F.sequence(F.lit(1), F.length(text) - GRAM + 1)
    parts = F.transform(places, lambda at: F.substring(text, at, F.lit(GRAM)))
    return F.when(F.length(text) >= GRAM, F.array_distinct(parts))


# ----------------------------------------------------------------------------
# Reports from what was kept


def state_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """The folded latest record per key."""
    return monitor_state(state_dir).view(spark)


def _last_kept(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return _kept(spark, state_dir, name, monitor_state(state_dir).last_committed(spark))


def _all_kept(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """What every refresh wrote; one that failed doesn't count."""
    rows = read_if_written(spark, f"{state_dir}/{name}")
    last = monitor_state(state_dir).last_committed(spark)
    return None if rows is None else rows.where(F.col("batch_id") <= F.lit(last)).drop("batch_id")


def state_health(spark: SparkSession, state_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """store_health without a pass over messages or keys."""
    keys = _last_kept(spark, state_dir, "tally").agg(F.coalesce(F.sum("records"), F.lit(0)).alias("tracked_keys"))
    counters = _last_kept(spark, state_dir, "counters").withColumn("last_update", F.timestamp_micros("last_update_micros"))
    lag = whole_seconds_between(F.lit(as_of).cast("timestamp"), F.col("last_update"))
    return counters.join(F.broadcast(keys)).select(
        "total_messages", "tracked_keys", "last_update", lag.alias("lag_seconds"), monitor.lag_status(lag).alias("lag_status")
    )


def state_board(spark: SparkSession, state_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """freshness_board from the tally, without a pass over the keys."""
    newest = monitor.newest_of_tally(_last_kept(spark, state_dir, "tally"))
    return monitor.board(newest, F.lit(as_of).cast("timestamp"))


def state_approx_keys(spark: SparkSession, state_dir: str) -> DataFrame:
    """approx_keys_per_feature from the kept sketches (about 1% error)."""
    keys = F.hll_sketch_estimate("keys").cast("double").alias("approx_keys")
    return _last_kept(spark, state_dir, "sketches").select("feature_name", keys)


def state_search(spark: SparkSession, state_dir: str, q: str) -> DataFrame:
    """entity_search that reads only the records whose keys have all three-letter parts of ``q``.

    A query of one or two letters has none, so it looks at every key.
    """
    view, text = monitor_state(state_dir), q.strip().lower()
    if len(text) < GRAM:
        return monitor.search(view.view(spark), q)
    grams = sorted({text[k : k + GRAM] for k in range(len(text) - GRAM + 1)})
    index = _all_kept(spark, state_dir, "grams").where(F.col("gram").isin(grams))
    found = index.groupBy("entity_id").agg(F.count_distinct("gram").alias("n")).where(F.col("n") == len(grams))
    return monitor.search(view.rows_of(spark, found.select("entity_id")), q)


def state_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept freshness board of every minute so far."""
    fields = "as_of timestamp, feature_name string, newest_computed_at string, freshness string, colour string, status string"
    history = _all_kept(spark, state_dir, "history")
    return spark.createDataFrame([], fields) if history is None else history


def state_received(spark: SparkSession, state_dir: str, start: str, end: str) -> DataFrame:
    """Per minute after ``start`` up to ``end`` and tracked feature: messages read so far, and how fresh their newest is.

    Other than on the board, replaced messages count.
    """
    first = _minute(start) + 1
    minutes = max(0, _minute(end) + 1 - first)
    asked = spark.range(first, first + minutes).select(
        F.col("id").alias("minute"), F.explode(F.array(*map(F.lit, TRACKED_FEATURES))).alias("feature_name"), F.lit(True).alias("asked")
    )
    got = _all_kept(spark, state_dir, "received").where(F.col("feature_name").isin(TRACKED_FEATURES))
    sofar = Window.partitionBy("feature_name").orderBy("minute").rangeBetween(Window.unboundedPreceding, 0)
    rows = asked.unionByName(got, allowMissingColumns=True).select(
        "minute", "feature_name", "asked",
        F.coalesce(F.sum("messages").over(sofar), F.lit(0)).alias("records"),
        F.max("newest_computed_at").over(sofar).alias("newest_computed_at"),
    )
    rows = rows.where("asked").withColumn("as_of", F.timestamp_seconds(F.col("minute") * 60)).withColumn("messages", F.col("records"))
    return monitor.with_status(rows, F.col("as_of"), keep=["as_of", "messages"])


# ----------------------------------------------------------------------------
# Jobs over a table folder


def monitor_refresh(spark: SparkSession, tables_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """One refresh of a new monitor over the whole changelog, reported newest first."""
    prepare(spark)
    state_dir = new_run_dir(spark, "monitor")
    refresh(spark, read_table(spark, tables_dir, "feature_log"), state_dir, reports=())
    return monitor.report(state_latest(spark, state_dir), F.lit(as_of).cast("timestamp"))


def freshness_history(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_AS_OF
) -> DataFrame:
    """The freshness board of every whole minute after ``start`` up to ``end``, as a monitor keeps it."""
    prepare(spark)
    state_dir = new_run_dir(spark, "monitor-history")
    refresh(spark, read_table(spark, tables_dir, "feature_log"), state_dir, since=start, upto=end, reports=("history",))
    return state_history(spark, state_dir)
