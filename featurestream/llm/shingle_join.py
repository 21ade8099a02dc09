"""Near-duplicate documents: a similarity join on sets of five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at
least 80 %. The join runs in three steps:

1. Documents with equal sets become one class. Each class gets minima of its
   shingle hashes under many hash functions; classes that agree in one of the
   bands of minima meet, and connected meetings form a cluster. Two sets at
   the threshold miss each other in all bands with a chance below 1e-5.
2. A cluster that fits one task is a block. A larger one has a block for each
   key that its classes share, and a key with too many of them is cut into
   parts, with a block for every two. So no task grows with the corpus.
3. Within a block every document is a point: its shingles are hashed into
   groups, and the coordinates are the group counts. The points stand in a
   packed R-tree. The sum of coordinate minima with a box bounds the overlap
   with every document in the box, which rules out most pairs.
4. Surviving pairs are compared exactly, and the links of all blocks joined.

A tree over the whole corpus could not rule out anything: with dozens of
coordinates of near-equal spread all boxes overlap. The bands therefore carry
documents to the right tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.llm.graph import components
from featurestream.llm.text_bytes import mix, shingle_sets

BANDS, ROWS = 30, 5
GROUPS = 64
FANOUT = 16
#: Sets, and bytes of their texts, that are compared in one task.
BLOCK_SETS, BLOCK_BYTES = 1 << 14, 1 << 25

_rng = np.random.default_rng(5)
_FLIPS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1)).astype(np.uint32)
_FACTORS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1)).astype(np.uint32) | np.uint32(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima; sets of similarity s share a given key with chance s ** ROWS."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for a in range(0, len(low), 4096):
        np.minimum(least, ((low[a : a + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, high, low, bands = [], [], [], []
        widths = pc.binary_length(batch.column(1)).cast(pa.int64()).fill_null(0)
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            high.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            low.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
             pa.array(low, pa.int64()), pa.array(bands, pa.list_(pa.int64())), widths],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "width"],
        )


class CountTree:
    """A packed R-tree over group counts; boxes keep coordinate maxima and the least set size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 0], sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > 1:
            tops, least = self.levels[-1]
            edges = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(tops, edges), np.minimum.reduceat(least, edges)))

    def near(self, counts: np.ndarray, size: int, alive: np.ndarray) -> np.ndarray:
        """Points that may overlap enough with a set of these counts, among those alive."""
        found = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            if depth == 0:
                found = found[alive[self.order[found]]]
            bound = np.minimum(tops[found], counts).sum(axis=1)
            found = found[9 * bound >= 4 * (size + least[found])]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][1])]
        return self.order[found]


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have at least 80 % of their union in common."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 80 * (len(a) + len(b) - common)


def link_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set that links reach from it."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    counts = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(counts, sizes)
    alive, group = np.ones(len(sets), dtype=bool), np.arange(len(sets))
    left = len(sets)
    for first in range(len(sets)):
        if not alive[first]:
            continue
        alive[first], left, queue = False, left - 1, [first]
        while queue and left:
            one = queue.pop()
            for other in tree.near(counts[one], sizes[one], alive):
                if linked(sets[one], sets[other]):
                    alive[other], group[other], left = False, first, left - 1
                    queue.append(other)
    return group


def _resolve(block: pa.Table) -> pa.Table:
    block = block.sort_by("rep")
    ids = block.column("rep")
    group = link_groups(list(shingle_sets(block.column("text"))))
    apart = np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"u": ids.take(pa.array(apart)), "v": ids.take(pa.array(group[apart]))})


def _blocks_needed() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("width") / BLOCK_BYTES))


def blocks(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """(rep, block, low, high): the blocks in which each set is compared.

    ``keys`` (rep, width, key) has the shared band keys, ``clusters`` (rep,
    component) what they connect. Any two sets with a common key share a block.
    """
    widths = keys.groupBy("rep").agg(F.max("width").alias("width"))
    large = tables.settle(
        clusters.join(widths, "rep").groupBy("component").agg(_blocks_needed().alias("n")).where("n > 1").select("component")
    )
    whole = clusters.join(large, "component", "left_anti").select(
        "rep", F.col("component").alias("block"), F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")
    )
    split = keys.join(clusters.join(large, "component", "left_semi").select("rep"), "rep", "left_semi")
    # two parts make a block, so each is half as large
    needed = split.groupBy("key").agg(_blocks_needed().alias("n")).select("key", F.when(F.col("n") > 1, 2 * F.col("n")).otherwise(1).alias("parts"))
    pairs = (
        split.join(needed, "key")
        .withColumn("part", F.pmod(F.xxhash64("rep"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where("part != other or parts = 1")
    )
    return whole.unionByName(
        pairs.select("rep", F.col("key").alias("block"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach. Null, empty and
    blank texts have no shingles and stay alone. Other columns are ignored. A
    repeated doc_id gives one row for each of its rows. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = tables.settle(
        docs.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, width long"
        )
    )
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"), F.max("width").alias("width"))
    )
    keys = classes.select("rep", "width", F.explode("bands").alias("key"))
    meetings = keys.groupBy("key").agg(F.min("rep").alias("v"), F.max("rep").alias("top")).where("v < top")
    shared = tables.settle(keys.join(meetings.select("key", "v"), "key"))
    clusters = components(shared.select(F.col("rep").alias("u"), "v")).withColumnRenamed("node", "rep")
    members = docs.withColumnRenamed("doc_id", "rep").join(blocks(shared.drop("v"), clusters), "rep")
    links = members.groupBy("block", "low", "high").applyInArrow(_resolve, "u long, v long")
    resolved = components(links).select(F.col("node").alias("rep"), F.col("component").alias("component_id"))
    found = classes.select("set_a", "set_b", "rep").join(resolved, "rep", "left")
    return signed.join(found, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "rep", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a table folder."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
