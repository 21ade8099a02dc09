"""Exact top-k search by inner product in three phases with a uniform threshold.

The components of the vectors are dealt to a few lists; each list knows only
its part of a score, and the score is the sum over the lists.

1. Each list reports, for every query, its highest partial scores. The totals
   of the vectors so found give a cutoff that the k-th best total can't be
   below.
2. With the cutoff known, each list collects every vector whose partial score
   reaches the cutoff divided by the number of lists. A total at the cutoff
   needs at least one such entry, so the collection is complete.
3. Entries whose upper bound (known partial scores, and the list's limit for
   the others) reaches the cutoff are resolved exactly.

Queries and candidates meet in blocks: a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.llm import tables

LISTS = 4
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The integer vectors as rows; doubles where all sums of products stay exact in them."""
    values = column.combine_chunks().flatten().to_numpy().reshape(-1, size)
    return values.astype(np.float64) if np.abs(values.astype(np.float64)).max(initial=0) ** 2 * size < 2**52 else values


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The partial scores of each list: lists x queries x rows."""
    cuts = np.linspace(0, queries.shape[1], min(LISTS, queries.shape[1]) + 1).astype(int)
    if queries.dtype != rows.dtype:
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    return np.stack([queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])])


def _first_phase(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The totals of each query's vectors with the k highest partial scores in some list."""
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            size = queries.column("size")[0].as_py()
            q, x = _matrix(queries.column("vector"), size), _matrix(rows.column("vector"), size)
            ids, own = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            for a in range(0, len(q), 128):
                parts = partial_scores(q[a : a + 128], x)
                totals = parts.sum(axis=0)
                top = min(k + 1, len(x))  # one more, as a query may find itself
                best = np.argpartition(parts, len(x) - top, axis=2)[:, :, len(x) - top :]
                best = np.sort(best.transpose(1, 0, 2).reshape(totals.shape[0], -1), axis=1)
                new = np.ones(best.shape, bool)
                new[:, 1:] = best[:, 1:] != best[:, :-1]
                new &= ids[best] != own[a : a + 128, None]
                i, j = np.nonzero(new)
                out["query_id"].append(own[a + i])
                out["vec_id"].append(ids[best[i, j]])
                out["score"].append(totals[i, best[i, j]].astype(np.int64))
        return pa.table({c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in out.items()})

    return run


def _last_phases(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Every vector whose total reaches its query's cutoff."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        size = queries.column("size")[0].as_py()
        q, x = _matrix(queries.column("vector"), size), _matrix(rows.column("vector"), size)
        ids, own = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        cutoffs = queries.column("cutoff").to_numpy()
        for a in range(0, len(q), 128):
            parts = partial_scores(q[a : a + 128], x)
            cutoff = cutoffs[a : a + 128, None].astype(parts.dtype)
            limit = cutoff // len(parts)
            sent = parts >= limit
            bound = np.where(sent, parts, limit).sum(axis=0)
            i, j = np.nonzero(sent.any(axis=0) & (bound >= cutoff))
            totals = parts[:, i, j].sum(axis=0)
            good = (totals >= cutoff[i, 0]) & (ids[j] != own[a + i])
            out["query_id"].append(own[a + i[good]])
            out["vec_id"].append(ids[j[good]])
            out["score"].append(totals[good].astype(np.int64))
    return pa.table({c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in out.items()})


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows of ``vectors``.

    Both tables have (vec_id, vector), vector an array of long. A row is no
    candidate for the query of the same id; ties go to the smaller vec_id.
    Only vectors of the query's length are candidates. Of equal vectors only
    the k + 1 smallest ids can be in an answer, so the others leave early.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    rows = tables.settle(rows.withColumn("size", F.size("vector")).where("size > 0"))
    queries = tables.settle(queries.withColumn("size", F.size("vector")).where("size > 0"))
    n_rows = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))

    def deal(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in a block of its own table, once for every block of the other."""
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        )

    def meet(asked: DataFrame, phase: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        block = ["size", "query_block", "row_block"]
        left = deal(asked, "query_block", n_queries, "row_block", n_rows).groupBy(block)
        right = deal(rows, "row_block", n_rows, "query_block", n_queries).groupBy(block)
        return left.cogroup(right).applyInArrow(phase, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cutoffs = ranked(meet(queries, _first_phase(k))).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff")
    )
    # with fewer than k other vectors there is no cutoff: all of them are in the answer
    none = F.lit(-(2**62)).cast("long")
    asked = tables.settle(queries.join(cutoffs, "vec_id").withColumn("cutoff", F.coalesce("cutoff", none)))
    return ranked(meet(asked, _last_phases)).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows of (vec_id, embedding) that can be searched, each component x as floor(256 x)."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )


def top_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best neighbours of every fiftieth embedding among all others."""
    vectors = quantised(tables.read(spark, tables_dir, "embeddings"))
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"))
