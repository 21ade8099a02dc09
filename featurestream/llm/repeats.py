"""Removal of long byte strings that occur more than once in a corpus.

Every byte is removed that a string of 400 bytes covers which also starts
somewhere else. Strings of that length are compared as suffixes in sorted
order, but only suffixes that can have an equal are sorted at all:

1. Each 400-byte window has a leading gram: of all short grams within it, the
   leftmost with the smallest hash. Equal windows have equal leading grams at
   equal offsets. Neighbouring windows mostly share one, so a text falls into
   segments, about one for 200 bytes, and only hashes of them are shuffled.
2. A segment that occurs twice is repeated throughout. A segment whose leading
   gram occurs nowhere else is unique throughout.
3. The rest, mostly the edges of repeats, is range-partitioned by leading gram
   on splitters that Spark samples. Equal windows thus meet in one bucket, and
   none has an equal across a boundary. A bucket sorts its suffixes on two
   keys, the first eight bytes and a 64-bit fingerprint of the others, and
   compares neighbours.
4. A leading gram with more bytes than a bucket, such as a common phrase, is
   dealt out further. Its windows are parted by where the gram stands in them,
   and those of one part share a longer string around the gram. Where that
   string occurs again, the windows are grouped by the two keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.llm.text_bytes import chunks, range_hash, range_sums

LENGTH = 400
GRAM = 32
#: Bytes of segments that are sorted together.
BUCKET = 2_000_000
#: Parts of the windows of a very common leading gram.
PARTS = 4


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n], upto[width - 1 : width - 1 + n])


def segments(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(text, first, end, lead, whole): runs of windows of one text with the same leading gram.

    The windows start from ``first`` and end by ``end`` (places in ``data``).
    ``lead`` hashes the gram and ``whole`` the bytes from first to end.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = range_sums(data)
    places = np.arange(len(data) - gram + 1)
    hashes = range_hash(sums, places, places + gram)
    low = max(24, len(data).bit_length())
    ranked = (hashes >> np.uint64(low) << np.uint64(low)) | places.astype(np.uint64)
    lead = (sliding_least(ranked, length - gram + 1) & np.uint64((1 << low) - 1)).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(lead)), side="right") - 1
    valid = np.arange(len(lead)) + length <= bounds[text + 1]
    at = np.flatnonzero(valid)
    new = np.ones(len(at), bool)
    new[1:] = (lead[at[1:]] != lead[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = at[new]
    end = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + length if len(at) else first
    return text[first], first, end, hashes[lead[first]].view(np.int64), range_hash(sums, first, end).view(np.int64)


def _segment_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in chunks(batch.column(2)):
                text, first, end, lead, whole = segments(data, bounds, length)
                at = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(first - bounds[text]),
                     pa.array(end - first), pa.array(lead), pa.array(whole)],
                    names=["doc_id", "digest", "start", "width", "lead", "whole"],
                )

    return run


def window_keys(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, first bytes, fingerprint of the others) of the windows in ``data``; none crosses a bound."""
    sums = range_sums(data)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds[:-1], bounds[1:])])
    head = min(8, length)
    first = np.zeros(len(starts), np.uint64)
    for k in range(head):
        first = first << np.uint64(8) | data[starts + k]
    return starts, first, range_hash(sums, starts + head, starts + length)


def repeated_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows in ``data`` that have an equal at another start; none crosses a bound."""
    starts, first, rest = window_keys(data, bounds, length)
    order = np.lexsort((rest, first))
    same = (first[order[1:]] == first[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]])
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return starts[found]


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and end places of the stretches that sorted windows cover."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + length


def _sorted_buckets(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def solve(bucket: pa.Table) -> pa.RecordBatch:
        texts = bucket.column("bytes").to_pylist()
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        starts = repeated_windows(np.frombuffer(b"".join(texts), np.uint8), bounds, length)
        row = np.searchsorted(bounds, starts, side="right") - 1
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        cuts = np.flatnonzero(np.diff(row)) + 1
        for some, of in zip(np.split(starts, cuts), np.split(row, cuts)):
            if len(some):
                first, end = _runs(some - bounds[of[0]], length)
                for part, values in zip(out, (np.full(len(first), of[0]), first, end)):
                    part.append(values)
        at, first, end = (np.concatenate(part) for part in out)
        base = bucket.column("start").to_numpy()[at]
        rows = pa.array(at)
        return pa.RecordBatch.from_arrays(
            [bucket.column("doc_id").combine_chunks().take(rows), bucket.column("digest").combine_chunks().take(rows),
             pa.array(base + first), pa.array(base + end)],
            names=["doc_id", "digest", "first", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            leads = batch.column("lead").to_numpy()
            changes = np.flatnonzero(np.diff(leads)) + 1
            if held and leads[0] != held[-1].column("lead")[-1].as_py():
                changes = np.append(0, changes)
            done = 0
            for change in changes.tolist():
                part = batch.slice(done, change - done)
                if size + part.nbytes >= BUCKET:
                    yield solve(pa.Table.from_batches([*held, part]))
                    held, size, done = [], 0, change
            held.append(batch.slice(done))
            size += held[-1].nbytes
        if held and sum(b.num_rows for b in held):
            yield solve(pa.Table.from_batches(held))

    return run


def _parted(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments cut into PARTS by the place of the leading gram in their windows.

    ``core`` hashes the string around the gram that all windows of a part hold.
    """
    gram = min(GRAM, length)
    edges = np.unique(np.linspace(0, length - gram + 1, PARTS + 1).astype(int)).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, cores, cut = [], [], [], []
            for row, (lead, start, text) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("lead", "start", "bytes")))):
                sums, places = range_sums(np.frombuffer(text, np.uint8)), np.arange(len(text) - gram + 1)
                at = int(np.argmax(range_hash(sums, places, places + gram).view(np.int64) == lead))
                for low, high in zip(edges[:-1], edges[1:]):
                    first, last = max(0, at - high + 1), min(len(text) - length, at - low)
                    if first <= last:
                        core = range_hash(sums, np.array([at - low]), np.array([at - high + 1 + length]))
                        rows.append(row)
                        starts.append(start + first)
                        cores.append(core.view(np.int64)[0])
                        cut.append(text[first : last + length])
            at_rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at_rows), batch.column("digest").take(at_rows), pa.array(starts, pa.int64()),
                 pa.array(cores, pa.int64()), pa.array(cut, pa.binary())],
                names=["doc_id", "digest", "start", "core", "bytes"],
            )

    return run


def _window_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                texts = batch.column("bytes").to_pylist()
                bounds = np.append(0, np.cumsum([len(t) for t in texts]))
                starts, head, rest = window_keys(np.frombuffer(b"".join(texts), np.uint8), bounds, length)
                row = np.searchsorted(bounds, starts, side="right") - 1
                first = batch.column("start").to_numpy()[row] + starts - bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), batch.column("digest").take(pa.array(row)),
                     pa.array(first), pa.array(head.view(np.int64)), pa.array(rest.view(np.int64))],
                    names=["doc_id", "digest", "first", "head", "rest"],
                )

    return run


def common_gram_spans(found: DataFrame, length: int) -> DataFrame:
    """(doc_id, digest, first, end) of the repeated windows in segments (lead, doc_id, digest, start, bytes) of common grams."""
    parts = tables.settle(found.mapInArrow(_parted(length), "doc_id long, digest long, start long, core long, bytes binary"))
    again = parts.groupBy("core").count().where("count > 1").select("core")
    windows = parts.join(again, "core", "left_semi").select("doc_id", "digest", "start", "bytes").mapInArrow(
        _window_rows(length), "doc_id long, digest long, first long, head long, rest long"
    )
    repeated = windows.groupBy("head", "rest").count().where("count > 1").select("head", "rest")
    return windows.join(repeated, ["head", "rest"], "left_semi").select(
        "doc_id", "digest", "first", (F.col("first") + length).alias("end")
    )


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes and the hash of what stays, from (doc_id, text as bytes, spans)."""
    for batch in batches:
        out: list[tuple[int, int, int, str]] = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, kept, removed, runs, upto = text.as_buffer() or b"", hashlib.sha256(), 0, 0, 0
            view, start, end = memoryview(text), 0, -1
            for span in [*sorted((s["first"], s["end"]) for s in spans.as_py() or []), (len(view) + 1, len(view) + 1)]:
                if span[0] > end:
                    if end >= 0:
                        removed, runs = removed + end - start, runs + 1
                    kept.update(view[max(end, 0) : span[0]])
                    start = span[0]
                end = max(end, span[1])
            out.append((len(view), removed, runs, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(list(c), t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()]))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, digest, first, end): stretches of (doc_id, digest, text) that repeated strings cover, in bytes.

    Stretches may overlap. ``digest`` tells texts of one doc_id apart.
    """
    found = docs.mapInArrow(
        _segment_rows(length), "doc_id long, digest long, start long, width long, lead long, whole long"
    )
    leads = found.groupBy("lead").count().where("count > 1")
    shared = tables.settle(found.join(leads.select("lead"), "lead", "left_semi"))
    place = F.struct("doc_id", "digest", "start", "width")
    kinds = shared.groupBy("lead", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    copied = shared.join(kinds.where("copies > 1").select("lead", "whole"), ["lead", "whole"], "left_semi").select(
        "doc_id", "digest", F.col("start").alias("first"), (F.col("start") + F.col("width")).alias("end")
    )
    # windows of single segments can only equal windows of other segments with their leading gram
    mixed = kinds.groupBy("lead").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    asked = kinds.join(mixed.select("lead"), "lead", "left_semi").select("lead", "place.*")
    common = tables.settle(asked.groupBy("lead").agg(F.sum("width").alias("width")).where(F.col("width") > BUCKET).select("lead"))

    # texts are shuffled once, for both kinds of grams
    part = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("width").cast("int"))
    marked = asked.join(common.withColumn("common", F.lit(True)), "lead", "left")
    cut = tables.written(
        docs.join(marked, ["doc_id", "digest"]).select(
            "lead", "doc_id", "digest", "start", part.alias("bytes"), F.coalesce("common", F.lit(False)).alias("common")
        ),
        "repeat-edges",
    )
    edges = (
        cut.where("not common")
        .drop("common")
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(_sorted_buckets(length), "doc_id long, digest long, first long, end long")
    )
    return copied.unionByName(edges).unionByName(common_gram_spans(cut.where("common").drop("common"), length))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text).

    ``n_spans`` counts the maximal removed runs, and the hash is over the bytes
    that stay. No string crosses from one text to another. A null text is
    empty; texts below the length keep everything. A repeated row is a text of
    its own, so both lose what they share.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    spans = repeated_spans(docs, length).groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("first", "end")).alias("spans")
    )
    return docs.join(spans, ["doc_id", "digest"], "left").select("doc_id", F.col("text").cast("binary"), "spans").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from each document of a table folder."""
    return remove_repeats(tables.read(spark, tables_dir, "documents"))
