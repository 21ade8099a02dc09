"""Toxicity scores from two class-conditional Kneser-Ney models of words and word pairs.

One model is learnt from texts marked toxic, one from the others. As usual with
this smoothing, a word or pair counts once for each text that has it, so bursts
within a text weigh no more than one use. A pair's chance is its own count less
a discount, plus the freed mass times the chance of its second word; a word's is
its own count less the discount, plus the freed mass times a back-off that both
classes share. A text's score compares its log-likelihoods under the two models,
divided by its number of words.

Words and pairs found in at least two toxic texts, and in more of them than
chance explains, have counts of their own. All else is left to the shared
back-off and says nothing about the class. Counts are
exact, stand in Spark tables and grow with the labelled texts. Tasks that read
texts know the most common expressions, of which there can be no more than
``COMMON``; the weights of all others are joined to the texts that hold them.
Bitmaps only spare the shuffle expressions that no table lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.llm.text_bytes import LOWER, chunks, mix, range_hash, range_sums, words

#: What each count gives to the back-off.
DISCOUNT = 0.75
#: Toxic texts that a word or pair must occur in to have counts of its own.
LEAST_TEXTS = 2
#: Likelihood ratio statistic from which toxic texts use an expression more than others do (p = 0.0001).
TELLING = 15.13
#: Most expressions whose weights are sent to every task.
COMMON = 1 << 21
#: Score from which a text counts as toxic.
LIMIT = 0.7

CELL_BITS = 27
CHUNK = 4 << 20
COUNTS = "key long, before long, word long, texts long, followers long"

_letters = np.zeros(256, dtype=bool)
_letters[97:123] = _letters[65:91] = _letters[128:] = True
NOT_LETTERS = ~_letters


def expression_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of each word after another; a word by itself follows 0, and 0 by itself has the key 0."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def expressions(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, firsts, text, before, word) of each chunk of texts: all its words, then all its pairs.

    Text k of the chunk has the words firsts[k]:firsts[k + 1].
    """
    for row, data, bounds in chunks(column, CHUNK):
        data = LOWER[data]
        starts, ends, firsts = words(data, bounds, NOT_LETTERS)
        word = range_hash(range_sums(data), starts, ends)
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        second = np.flatnonzero(text[1:] == text[:-1]) + 1
        before = np.concatenate([np.zeros(len(word), np.uint64), word[second - 1]])
        yield row, firsts, np.concatenate([text, text[second]]), before, np.concatenate([word, word[second]])


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's cell is marked."""
    cells = keys >> np.uint64(64 - CELL_BITS)
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(vocabulary: DataFrame) -> np.ndarray:
    """A bit for each of 2 ** CELL_BITS ranges of keys, set where the table has one."""
    cell = F.shiftrightunsigned("key", 64 - CELL_BITS)
    parts = vocabulary.groupBy(F.shiftright(cell, 15).alias("part")).agg(
        F.bitmap_construct_agg(cell.bitwiseAND(F.lit(32767))).alias("bits")
    )
    bitmap = np.zeros((1 << (CELL_BITS - 15), 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def counter(bitmap: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the expressions of texts, of those in the bitmap if there is one.

    ``texts`` is the number of texts with an expression, ``followers`` how often
    a text has another word after it. The followers of the key 0 are all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, before, word in expressions(batch.column(0)):
                keys = expression_keys(before, word)
                order = np.lexsort((keys, text))
                new = np.ones(len(order), bool)
                new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
                once = order[new]
                nothing = np.zeros(len(once), np.uint64)
                keys = np.concatenate([keys[once], expression_keys(nothing, before[once])])
                before, word = np.concatenate([before[once], nothing]), np.concatenate([word[once], before[once]])
                follows = np.arange(len(keys)) >= len(once)
                if bitmap is not None:
                    kept = np.flatnonzero(in_bitmap(bitmap, keys))
                    keys, before, word, follows = keys[kept], before[kept], word[kept], follows[kept]
                found, at, group = np.unique(keys, return_index=True, return_inverse=True)
                both = np.bincount(group * 2 + follows, minlength=2 * len(found)).reshape(-1, 2)
                columns = [found.view(np.int64), before[at].view(np.int64), word[at].view(np.int64), both[:, 0], both[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int64)) for c in columns], names=["key", "before", "word", "texts", "followers"]
                )

    return run


def count_expressions(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """(key, before, word, texts, followers) over all rows of a table of one column of texts."""
    return texts.mapInArrow(counter(bitmap), COUNTS).groupBy("key").agg(
        F.min("before").alias("before"), F.min("word").alias("word"),
        F.sum("texts").alias("texts"), F.sum("followers").alias("followers"),
    )


def expression_weights(counts: DataFrame) -> DataFrame:
    """(key, texts, weight) for a table (key, before, word, texts_0, texts_1, followers_0, followers_1).

    A text's log-likelihood ratio, toxic to ordinary, is the sum of the weights
    of its words and pairs. A word's weight holds what the change to the back-off
    after it costs, a pair's only what it adds to its two words. An unknown word
    weighs 0.
    """

    def own(label: int) -> Column:
        return F.when(F.col("telling"), F.greatest(F.col(f"texts_{label}") - DISCOUNT, F.lit(0.0))).otherwise(0.0)

    def ratio(name: str) -> Column:
        return F.ln(F.col(f"{name}_1") / F.col(f"{name}_0"))

    total = counts.where("key = 0").agg(*(F.sum(f"followers_{c}") for c in (0, 1))).first()
    if not all(total):
        return counts.select("key", F.lit(0).cast("long").alias("texts"), F.lit(0.0).alias("weight")).where("false")
    expected = [(F.col("texts_0") + F.col("texts_1")) * (n / sum(total)) for n in total]
    gain = [F.when(F.col(f"texts_{c}") > 0, F.col(f"texts_{c}") * F.ln(F.col(f"texts_{c}") / expected[c])).otherwise(0.0) for c in (0, 1)]
    counts = counts.withColumn("telling", (F.col("texts_1") > expected[1]) & (2 * (gain[0] + gain[1]) >= TELLING))
    alone = counts.where("before = 0 and key != 0")
    kept = alone.agg(*(F.coalesce(F.sum(own(c)), F.lit(0.0)) for c in (0, 1))).first()
    freed = [1 - k / n for k, n in zip(kept, total)]
    shared = (F.col("texts_0") + F.col("texts_1")) / sum(total)
    single = alone.select(
        "key", "word", "followers_0", "followers_1", (F.col("texts_0") + F.col("texts_1")).alias("texts"),
        *((own(c) / total[c] + freed[c] * shared).alias(f"chance_{c}") for c in (0, 1)),
    )
    pairs = counts.where("before != 0 and telling").select("key", "before", "word", "texts_0", "texts_1", "telling")
    after = pairs.groupBy(F.col("before").alias("word")).agg(*(F.sum(own(c)).alias(f"kept_{c}") for c in (0, 1)))
    single = tables.written(
        single.join(after, "word", "left").select(
            *single.columns,
            *(F.coalesce(1 - F.try_divide(f"kept_{c}", f"followers_{c}"), F.lit(1.0)).alias(f"freed_{c}") for c in (0, 1)),
        ),
        "toxicity-words",
    )
    context = single.select(F.col("word").alias("before"), "followers_0", "followers_1", "freed_0", "freed_1")
    joined = pairs.join(context, "before").join(single.select("word", "chance_0", "chance_1"), "word").select(
        "*",
        *(
            (F.coalesce(F.try_divide(own(c), F.col(f"followers_{c}")), F.lit(0.0)) + F.col(f"freed_{c}") * F.col(f"chance_{c}"))
            .alias(f"pair_{c}")
            for c in (0, 1)
        ),
    )
    return single.select(
        "key", "texts", (ratio("chance") - float(np.log(freed[1] / freed[0])) + ratio("freed")).alias("weight")
    ).unionByName(
        joined.select(
            "key", (F.col("texts_0") + F.col("texts_1")).alias("texts"),
            (ratio("pair") - ratio("chance") - ratio("freed")).alias("weight"),
        )
    )


def logistic(values: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through so many toxic and ordinary texts at each value."""
    scale = max(np.sqrt(np.average(values**2, weights=toxic + ordinary)), 1e-6)
    design = np.column_stack([values / scale, np.ones(len(values))])
    weights = np.array([0.0, np.log((toxic.sum() + 0.5) / (ordinary.sum() + 0.5))])
    ridge = np.diag([1e-2, 1e-6])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (toxic - (toxic + ordinary) * chance) - ridge @ weights
        bend = (design * ((toxic + ordinary) * chance * (1 - chance))[:, None]).T @ design + ridge
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    return max(0.0, float(weights[0] / scale)), float(weights[1])


@dataclass
class Model:
    """The weights of all expressions, those of the common ones by sorted key, and the curve from mean weight to score."""

    weights: DataFrame
    bitmap: np.ndarray
    keys: np.ndarray
    common: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def _known(self, text: Column) -> Column:
        """(total, words, others): the weight of a text's common expressions, its length, and the keys of the others."""
        bitmap, keys, common = self.bitmap, self.keys, self.common

        def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in parts:
                total, length = np.zeros(len(part)), np.zeros(len(part), np.int64)
                others, ends = [np.zeros(0, np.int64)], np.zeros(len(part) + 1, np.int64)
                for row, firsts, text, before, word in expressions(part):
                    found = expression_keys(before, word)
                    listed = np.flatnonzero(in_bitmap(bitmap, found))
                    found, text = found[listed], text[listed] + row
                    at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                    here = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                    total += np.bincount(text[here], common[at[here]], minlength=len(part))
                    length[row : row + len(firsts) - 1] = np.diff(firsts)
                    order = np.flatnonzero(~here)[np.argsort(text[~here], kind="stable")]
                    others.append(found[order].view(np.int64))
                    ends[1:] += np.bincount(text[order], minlength=len(part))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends).astype(np.int32)), pa.array(np.concatenate(others)))
                yield pa.StructArray.from_arrays([pa.array(total), pa.array(length), lists], ["total", "words", "others"])

        return F.arrow_udf(run, "total double, words long, others array<long>")(text)

    def mean_weights(self, docs: DataFrame, name: str) -> DataFrame:
        """The table with the mean weight of each text's words in place of the text; 0 without words."""
        row, known, key, more = (tables.unused(docs, n) for n in ("row", "known", "key", "more"))
        texts = docs.withColumn(row, F.monotonically_increasing_id()).withColumn(known, self._known(F.col("text").cast("string")))
        texts = tables.written(texts.drop("text"), "toxicity-texts")
        others = (
            texts.select(row, F.explode(f"{known}.others").alias(key))
            .join(self.weights.select(F.col("key").alias(key), "weight"), key)
            .groupBy(row)
            .agg(F.sum("weight").alias(more))
        )
        total = F.col(f"{known}.total") + F.coalesce(more, F.lit(0.0))
        mean = total / F.greatest(F.col(f"{known}.words"), F.lit(1))
        return texts.join(others, row, "left").withColumn(name, mean).drop(row, known, more)

    def scores(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """The table with a score from 0 to 1 in place of the column text.

        Texts that are null, empty or without letters say nothing either way and
        get the score of a mean weight of 0. Other columns stay, except one called ``name``.
        """
        return self.mean_weights(docs, name).withColumn(name, 1 / (1 + F.exp(-(self.slope * F.col(name) + self.offset))))


def fit(labelled: DataFrame, common: int = COMMON) -> Model:
    """The model for (doc_id, text, toxic), toxic 0 or 1; rows with nulls teach nothing.

    Four fifths of the texts, chosen by a hash of doc_id, are counted. The
    others, which the counts don't know, set the logistic curve that turns
    mean weights into scores. Without labels every score is one half. At most
    ``common`` expressions are sent to every task, which changes no result.
    """
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    labelled = tables.written(
        labelled.where("text is not null and toxic in (0, 1)").select(
            F.col("text").cast("string").alias("text"), F.col("toxic").cast("long").alias("toxic"), apart.alias("apart")
        ),
        "toxicity-labelled",
    )
    toxic, ordinary = (labelled.where(~F.col("apart") & (F.col("toxic") == c)).select("text") for c in (1, 0))
    listed = tables.written(count_expressions(toxic).where((F.col("texts") >= LEAST_TEXTS) | (F.col("key") == 0)), "toxicity-listed")
    bitmap = bitmap_of(listed)
    others = count_expressions(ordinary, bitmap).select("key", F.col("texts").alias("texts_0"), F.col("followers").alias("followers_0"))
    counts = listed.withColumnsRenamed({"texts": "texts_1", "followers": "followers_1"}).join(others, "key", "left")
    counts = tables.written(counts.fillna(0, ["texts_0", "followers_0"]), "toxicity-counts")
    weights = tables.written(expression_weights(counts).where("abs(weight) > 1e-9"), "toxicity-weights")
    # no more than ``common`` expressions can each hold that part of all uses
    uses = weights.agg(F.sum("texts")).first()[0] or 0
    sent = weights.where(F.col("texts") * common >= uses).select("key", "weight").toArrow()
    keys = sent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = Model(weights, bitmap_of(weights), keys[order], sent.column("weight").to_numpy()[order])
    found = (
        model.mean_weights(labelled.where("apart").select("text", "toxic"), "mean")
        .groupBy(F.round("mean", 4).alias("mean"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
        .toArrow()
    )
    if found.num_rows:
        model.slope, model.offset = logistic(*(found.column(n).to_numpy().astype(float) for n in ("mean", "toxic", "ordinary")))
    return model


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for all documents of a table folder.

    Null and empty texts get the score of a text that says nothing either way.
    """
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    labels = tables.read(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out())
    # labels grow with the documents, so they are hashed by partition and never sent out whole
    model = fit(docs.where(~held_out()).join(labels.hint("shuffle_hash"), "doc_id"))
    return model.scores(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted")
    )
