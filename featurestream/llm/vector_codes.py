"""Near-duplicate vectors by cosine, found through randomised-rotation binary codes.

Every vector is rotated by a fixed random rotation and reduced to the signs of
its coordinates. With the code goes a correction factor, the inner product of
the unit vector and its code. Dividing by that factor makes the inner product
of another vector with the code an unbiased estimate of the cosine, and the
factor also gives the width of the estimate's confidence bound. Only pairs
whose bound reaches the threshold are computed again in double precision.

Which pairs meet at all is decided by several tables of sign bits: vectors
that agree in all bits of one table share a bucket. The number of bits follows
the number of vectors, so buckets keep their size, and the number of tables
follows the bits, so that a pair at the threshold is missed with a chance
below 1e-5. Larger buckets are cut into blocks that are compared block by
block in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.llm.graph import components

BUCKET = 1024
BLOCK = 2048
MISSED = 1e-5
#: Standard deviations of the estimate's error that the confidence bound spans.
SPREAD = 5.0

_rotations: dict[tuple[int, int], np.ndarray] = {}


def rotation(size: int, number: int) -> np.ndarray:
    """One of a fixed series of random rotations for vectors of ``size`` components."""
    if (size, number) not in _rotations:
        gauss = np.random.default_rng([size, number]).standard_normal((size, size))
        q, r = np.linalg.qr(gauss)
        _rotations[size, number] = q * np.sign(np.diag(r))
    return _rotations[size, number]


def plan_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """(tables, bits of each) for so many vectors."""
    bits = max(1, math.ceil(math.log2(max(2, vectors) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - agree))), bits


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(rows: np.ndarray, n_tables: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed codes, correction factors, bucket of each table) of unit vectors."""
    size = rows.shape[1]
    turned = rows @ rotation(size, 0)
    factors = np.abs(turned).sum(axis=1) / math.sqrt(size)
    signs = [turned > 0]
    while len(signs) * size < n_tables * bits:
        signs.append(rows @ rotation(size, len(signs)) > 0)
    wide = np.hstack(signs)[:, : n_tables * bits].reshape(len(rows), n_tables, bits)
    return np.packbits(signs[0], axis=1), factors, wide @ (1 << np.arange(bits, dtype=np.int64))


def _encoder(n_tables: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            lengths = np.asarray(vectors.value_lengths())
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                rows = part.column(2).flatten().to_numpy().reshape(-1, size)
                codes, factors, buckets = encode(unit(rows), n_tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(factors), pa.array(list(buckets), pa.list_(pa.int64()))],
                    names=["rep", "copies", "vector", "code", "factor", "buckets"],
                )

    return run


def close_pairs(
    rows: np.ndarray, codes: np.ndarray, factors: np.ndarray, others: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (row, other) with cosine >= threshold.

    ``codes`` (signs as -1 and 1) and ``factors`` belong to ``others``.
    """
    size = rows.shape[1]
    width = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(0, 1 / factors**2 - 1))
    width *= min(1.0, SPREAD / math.sqrt(max(1, size - 1)))
    turned = (rows @ rotation(size, 0)).astype(np.float32)
    estimates = turned @ codes.T.astype(np.float32) / (math.sqrt(size) * factors).astype(np.float32)
    i, j = np.nonzero(estimates >= threshold - width - 1e-5)
    exact = np.concatenate(
        [np.einsum("ij,ij->i", rows[i[a : a + 65536]], others[j[a : a + 65536]]) for a in range(0, len(i), 65536)]
        or [np.zeros(0)]
    )
    return i[exact >= threshold], j[exact >= threshold]


def joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member of each item's group, once links i-j join the groups that ``root`` tells."""
    # what linked an item to its group so far holds on, so groups are lowered as a whole
    i, j = np.append(i, np.arange(len(root))), np.append(j, root)
    root = root.copy()
    while np.any(root[i] != root[j]):
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], least)
        np.minimum.at(root, root[j], least)
        root = root[root]
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
    return root


def _matcher(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        table, size = block.column("table")[0].as_py(), block.column("size")[0].as_py()
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        rows = unit(block.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size))
        packed = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(len(rows), -1)
        codes = np.unpackbits(packed, axis=1, count=size).astype(np.int8) * 2 - 1
        factors = block.column("factor").to_numpy()
        buckets = block.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        copies, part = block.column("copies").to_numpy(), block.column("part").to_numpy()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for a in range(0, len(left), 512):
            some = left[a : a + 512]
            i, j = close_pairs(rows[some], codes[right], factors[right], rows[right], threshold)
            i, j = some[i], right[j]
            # a pair that shares an earlier table's bucket was counted there
            new = (i < j) if low == high else np.ones(len(i), bool)
            for earlier in range(table):
                new &= buckets[i, earlier] != buckets[j, earlier]
            i, j = i[new], j[new]
            links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
            links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
            root = joined(root, i, j)
        met = np.flatnonzero(links)
        ids = block.column("rep").to_numpy()
        return pa.table({"rep": ids[met], "links": links[met], "root": ids[root[met]]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with cosine >= ``threshold``,
    ``component_id`` is the smallest vec_id that links reach, and ``kept``
    marks that vector. Vectors that are null, empty or zero, or that hold null
    or non-finite components, link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and count as often as they occur.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = (
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    )
    distinct = tables.settle(distinct.select("rep", "copies", "vector"))
    n_tables, bits = plan_tables(distinct.count(), threshold)
    coded = tables.settle(
        distinct.mapInArrow(
            _encoder(n_tables, bits),
            "rep long, copies long, vector array<double>, code binary, factor double, buckets array<long>",
        )
    )
    place = ["size", "table", "bucket"]
    placed = coded.select("*", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    large = placed.groupBy(place).count().where(F.col("count") > BLOCK)
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    blocks = (
        placed.join(large, place, "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("rep"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("count", "parts", "other")
    )
    met = tables.settle(
        blocks.groupBy(*place, "low", "high").applyInArrow(_matcher(threshold), "rep long, links long, root long")
    )
    reached = components(met.select(F.col("rep").alias("u"), F.col("root").alias("v")))
    found = (
        distinct.join(met.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(reached.withColumnRenamed("node", "rep"), "rep", "left")
        .select("vector", "rep", "copies", "links", "component")
    )
    component = F.coalesce("component", "rep", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a table folder."""
    return near_vectors(tables.read(spark, tables_dir, "embeddings"))
