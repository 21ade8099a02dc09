"""Latest row per key over an append-only log, compacted by periodic snapshots.

This is how a compacted topic and its consumer see a keyed changelog: each
batch of new rows is appended under its own ``batch_id=N`` folder, and the
current view is the latest row per key. Reading the whole log for every
view would grow without bound, and rewriting the view on every batch would
make each batch cost the size of the view; instead a snapshot of the view
is written every ``compact_every`` batches, and the view is the latest row
per key over the newest snapshot and what was added after it.

A snapshot is spread over buckets by a hash of the key and sorted by key, with
Bloom filters. So ``find`` reads one bucket, and ``rows_of`` only the buckets of
the keys it is given.

Appends overwrite their batch folder and snapshots are derived only from
earlier data, so a retried batch or compaction rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.session import keep_table
from featurestream.sources.tables import read_if_written


class CompactedLog:
    """An append-only keyed log under ``root`` with a latest-per-key view.

    ``latest`` reduces rows to one per ``key`` (for example ``row_number() == 1``
    over the key ordered by log position); ``log_dir`` defaults to
    ``root/log`` and may be a folder another writer appends to. ``buckets``
    may differ from one run to the next only for a new ``root``.
    """

    def __init__(
        self,
        root: str,
        latest: Callable[[DataFrame], DataFrame],
        compact_every: int = 10,
        log_dir: str | None = None,
        key: str = "entity_id",
        buckets: int = 16,
    ):
        self.root = root
        self.latest = latest
        self.compact_every = compact_every
        self.log_dir = log_dir or f"{root}/log"
        self.key = key
        self.buckets = buckets

    # -- writing ---------------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.log_dir}/batch_id={batch_id}")

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        """Marks ``batch_id`` complete; compacts once enough batches follow the last snapshot.

        Batches are counted, not their numbers, as some batches are empty and
        never get here.
        """
        base, _ = self._base(spark, batch_id - 1)
        marks = read_if_written(spark, f"{self.root}/commits")
        since = F.col("batch_id").between(base + 1, batch_id - 1)
        done = 0 if marks is None else marks.where(since).select("batch_id").distinct().count()
        if done + 1 >= self.compact_every:
            self._snapshot(spark, batch_id)
        self._mark(spark, "commits", batch_id)

    def amend(self, spark: SparkSession, rows: DataFrame) -> bool:
        """Adds rows from outside the batches; writes nothing if they change no key of the view.

        Only the keys of ``rows`` are looked up. Amendments are part of the next
        snapshot, which is also written when many of them wait for it. ``rows``
        may take long to compute, so that is done once, before they are compared.
        """
        rows = keep_table(rows)
        view = self.rows_of(spark, rows.select(self.key))
        if view is not None:
            merged = self.latest(view.unionByName(rows, allowMissingColumns=True))
            if merged.exceptAll(view.select(merged.columns)).isEmpty():
                return False
        number = self._amendments(spark)
        rows.write.mode("overwrite").parquet(f"{self.root}/amendment_batch={number}")
        self._mark(spark, "amendments", number)
        if number + 1 - self._base(spark, None)[1] >= self.compact_every:
            last = self.last_committed(spark)
            self._snapshot(spark, -1 if last is None else last)
        return True

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        amended = self._amendments(spark)
        view = self.view(spark, upto=batch_id).withColumn("key_bucket", self._bucket(F.col(self.key)))
        (
            view.repartition("key_bucket")
            .sortWithinPartitions("key_bucket", self.key)
            .write.mode("overwrite")
            .option(f"parquet.bloom.filter.enabled#{self.key}", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .partitionBy("key_bucket")
            .parquet(self._snapshot_path(batch_id, amended))
        )
        self._mark(spark, "snapshots", batch_id, amended)

    def _snapshot_path(self, batch_id: int, amended: int) -> str:
        return f"{self.root}/snapshot_{batch_id}_{amended}"

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _mark(self, spark: SparkSession, table: str, batch_id: int, amended: int = 0) -> None:
        spark.range(1).select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(amended).cast("long").alias("amended")
        ).write.mode("append").parquet(f"{self.root}/{table}")

    # -- reading ---------------------------------------------------------------
    def _last(self, spark: SparkSession, table: str) -> int | None:
        marks = read_if_written(spark, f"{self.root}/{table}")
        return None if marks is None else marks.agg(F.max("batch_id")).first()[0]

    def last_committed(self, spark: SparkSession) -> int | None:
        return self._last(spark, "commits")

    def _amendments(self, spark: SparkSession) -> int:
        last = self._last(spark, "amendments")
        return 0 if last is None else last + 1

    def _base(self, spark: SparkSession, upto: int | None) -> tuple[int, int]:
        """The newest snapshot up to a batch: its last batch (-1: none) and how many amendments it holds."""
        marks = read_if_written(spark, f"{self.root}/snapshots")
        if marks is None:
            return -1, 0
        if upto is not None:
            marks = marks.where(F.col("batch_id") <= upto)
        found = marks.agg(F.max(F.struct("batch_id", "amended"))).first()[0]
        return (-1, 0) if found is None else tuple(found)

    def _parts(self, spark: SparkSession, upto: int | None, buckets: list[int] | None = None) -> list[DataFrame]:
        """The newest snapshot (of some buckets, if given) and everything added after it."""
        base, amended = self._base(spark, upto)
        parts = []
        if (base, amended) != (-1, 0):
            snapshot = read_if_written(spark, self._snapshot_path(base, amended))
            if snapshot is not None and "key_bucket" in snapshot.columns:
                if buckets is not None:
                    snapshot = snapshot.where(F.col("key_bucket").isin(buckets))
                parts.append(snapshot.drop("key_bucket"))
        log = read_if_written(spark, self.log_dir)
        if log is not None:
            log = log.filter(F.col("batch_id") > base)
            if upto is not None:
                log = log.filter(F.col("batch_id") <= upto)
            parts.append(log.drop("batch_id"))
        for number in range(amended, self._amendments(spark)):
            parts.append(spark.read.parquet(f"{self.root}/amendment_batch={number}"))
        return parts

    def _merged(self, parts: list[DataFrame]) -> DataFrame | None:
        if not parts:
            return None
        return self.latest(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))

    def view(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Latest row per key over all batches up to ``upto`` (default: all)."""
        return self._merged(self._parts(spark, upto))

    def rows_of(self, spark: SparkSession, keys: DataFrame, upto: int | None = None) -> DataFrame | None:
        """The view's rows of the keys in the only column of ``keys``; other buckets aren't read."""
        if not self._parts(spark, upto):
            return None
        keys = keys.toDF("_wanted").distinct()
        buckets = [r[0] for r in keys.select(self._bucket(F.col("_wanted"))).distinct().collect()]
        parts = self._parts(spark, upto, buckets)
        return self._merged([part.join(keys, part[self.key] == F.col("_wanted"), "left_semi") for part in parts])

    def find(self, spark: SparkSession, key: str) -> DataFrame | None:
        """The view's row of one key."""
        bucket = spark.range(1).select(self._bucket(F.lit(key))).first()[0]
        return self._merged([part.where(F.col(self.key) == key) for part in self._parts(spark, None, [bucket])])
