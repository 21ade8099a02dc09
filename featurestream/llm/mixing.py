"""Mixing sources to target weights on a low-discrepancy schedule.

A mix is a row of slots. Slot n belongs to the source in whose share of the
unit interval the n-th golden-ratio point falls, so every stretch of the mix
holds the sources in close to their target shares. A source's slots are
ranked, and its shuffled documents, read as one stream of words and repeated
where the target exceeds them, are cut into as many blocks of equal length.
Slot and block join on source and rank.

Ranks and stream positions are running sums. They are taken in two levels,
within chunks and over the chunks' totals, so that a source with most of the
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurestream.llm import tables

WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_PASSES = 3
BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"

_CELLS = 4096
_CHUNK = 1 << 14
_SPAN = 1 << 31
#: The golden ratio's fraction of the span.
_GOLDEN = 1327217885


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size), one row per source.

    Sources in order of their names, null last, take the weights in turn and
    share the total size by them. A target stops at MOST_PASSES times the
    source's size; the excess is shared again by weight until no target is
    above. That fixed point is ``least(limit, level * weight)``, and the level
    is the greatest of those that follow when the sources with the lowest
    limits per weight stop first.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    numbered = own.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_PASSES)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    stopped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_ = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = limited.withColumn("stopped", stopped).withColumn("open", open_).withColumn(
        "total", F.sum("source_size").over(everything)
    )
    level = F.max((F.col("total") - F.col("stopped")) / F.col("open")).over(everything)
    return levels.withColumn("level", level).select(
        "source", "source_no", "source_size",
        F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"),
    )


def running(frame: DataFrame, chunk: str, order: list[str], value: Column) -> DataFrame:
    """``frame`` with ``before``: the sum of ``value`` over the source's earlier rows, by chunk and order."""
    frame = frame.withColumn("value", value)
    totals = frame.groupBy("source_no", chunk).agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy("source_no").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", chunk, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        frame.join(totals, ["source_no", chunk])
        .withColumn("before", F.col("base") + F.coalesce(F.sum("value").over(within), F.lit(0)))
        .drop("base", "value")
    )


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, rank) for golden-ratio points; slots before 0 open each source once."""
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy())
    shares = targets.where("target >= 1").withColumn("to", share)
    shares = shares.withColumn("from", F.lag("to", 1, 0.0).over(Window.orderBy("source_no")))
    # a grid over the unit interval makes the search for a point's source an equi-join
    last = F.least(F.floor(F.col("to") * _CELLS), F.lit(_CELLS - 1).cast("long"))
    cells = shares.select("source_no", "from", "to", F.explode(F.sequence(F.floor(F.col("from") * _CELLS), last)).alias("cell"))
    point = (F.col("id") % _SPAN * F.lit(_GOLDEN)) % _SPAN / F.lit(float(_SPAN))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell")
        .where("point >= from and point < to")
        .select("slot", "source_no")
    )
    opening = shares.select((-1 - F.col("source_no")).cast("long").alias("slot"), "source_no")
    ranked = running(
        drawn.unionByName(opening).withColumn("chunk", F.floor(F.col("slot") / _CHUNK)), "chunk", ["slot"], F.lit(1)
    )
    return ranked.select("slot", "source_no", F.col("before").alias("rank"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces that fill the mix, from (doc_id, text, source).

    First: (row, doc_id, size, source_size, target), ``row`` numbering the
    rows, or taken from the column that the argument names. Second: (slot, row, first_word, last_word), the words that a slot
    takes from a document, from the first up to but without the last. Null
    and blank texts have no words and fill no slot; null is a source like any
    other. Equal rows count separately.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = tables.settle(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), number.alias("row"))
    )
    targets = tables.settle(source_targets(sized, weights))
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    placed = (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name", "source")
        .withColumn("order", F.xxhash64("doc_id", F.lit(17)))
    )
    chunks = max(1, rows // _CHUNK)
    stream = running(
        placed.where("size > 0").withColumn("chunk", F.floor((F.col("order") / 2.0**64 + 0.5) * chunks)),
        "chunk", ["order", "row"], F.col("size"),
    )
    slots = tables.settle(schedule(spark, targets, words // BLOCK_WORDS))
    counts = slots.groupBy("source_no").agg(F.count("*").alias("blocks"))
    # word w of the repeated stream is in block ((w + 1) * blocks - 1) div length
    block = "((cast({} as decimal(20, 0)) + 1) * blocks - 1) div length"
    bound = "cast(cast({} as decimal(20, 0)) * length div blocks as long)"
    pieces = (
        stream.join(counts, "source_no")
        .withColumn("length", F.floor("target"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
        .withColumn("start", F.col("before") + F.col("pass") * F.col("source_size"))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), "length"))
        .where("start < stop")
        .withColumn("rank", F.explode(F.expr(f"sequence({block.format('start')}, {block.format('stop - 1')})")))
        .withColumn("first", F.greatest("start", F.expr(bound.format("rank"))))
        .withColumn("last", F.least("stop", F.expr(bound.format("(rank + 1)"))))
    )
    taken = slots.join(pieces, ["source_no", "rank"]).select(
        "slot", "row", (F.col("first") - F.col("start")).alias("first_word"), (F.col("last") - F.col("start")).alias("last_word")
    )
    return placed.select("row", "doc_id", "size", "source_size", "target"), taken


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words the mix takes from each document."""
    docs, pieces = mix(tables.read(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
