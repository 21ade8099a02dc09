"""Fill-in-the-middle examples: texts cut at token borders, with the middle moved to the end.

A token is a run of ASCII letters or any other single character. Every byte of
a batch of texts gets a class that tells whether it begins a token, and a
wavelet matrix over the classes answers how many of each class come before any
place. These ranks add up to counts of tokens and of characters; bisection on
them finds both cuts of all texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many stay as they are, and of 100 others so many have the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
#: The classes: a later byte of a character, a letter after a letter, a letter that begins a run, any other character.
INNER, LETTER, WORD, OTHER = range(4)
_CUTS = "n long, prefix_bytes int, middle_bytes int, prefix_chars long, middle_chars long"


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def ones(self, upto: np.ndarray) -> np.ndarray:
        word = upto >> 6
        mask = (np.uint64(1) << (upto & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Rank queries on a row of small codes."""

    def __init__(self, codes: np.ndarray, depth: int) -> None:
        self.levels = []
        for shift in reversed(range(depth)):
            ones = (codes >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(ones) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, upto: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before each place."""
        first = np.zeros_like(upto)
        for shift, bits, zeros in self.levels:
            if code >> shift & 1:
                first, upto = zeros + bits.ones(first), zeros + bits.ones(upto)
            else:
                first, upto = first - bits.ones(first), upto - bits.ones(upto)
        return upto - first


def classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each byte of a chunk of texts."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    follows = np.zeros(len(data) + 1, dtype=bool)
    follows[1:-1] = letter[:-1][: max(0, len(data) - 1)]
    follows[bounds] = False
    found = np.where(letter, np.where(follows[:-1], LETTER, WORD), OTHER).astype(np.uint8)
    found[(data & 0xC0) == 0x80] = INNER
    return found


def _cut(data: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The columns of _CUTS for a chunk of texts and two draws for each."""
    matrix = WaveletMatrix(classes(data, bounds), 2)

    def tokens(upto: np.ndarray) -> np.ndarray:
        return matrix.rank(WORD, upto) + matrix.rank(OTHER, upto)

    begin, end = bounds[:-1], bounds[1:]
    base = tokens(begin)
    n = tokens(end) - base
    draws = first % (n + 1), second % (n + 1)
    cuts = []
    for wanted in (np.minimum(*draws), np.maximum(*draws)):
        # the last place with no more than the wanted tokens before it
        low, high = begin.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = tokens(middle) - base <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(low)
    chars = [place - matrix.rank(INNER, place) for place in (begin, *cuts)]
    return [n, cuts[0] - begin, cuts[1] - cuts[0], chars[1] - chars[0], chars[2] - chars[1]]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = [column.to_numpy(zero_copy_only=False).astype(np.int64) for column in (first, second)]
    parts = [
        _cut(data, bounds, *(draw[row : row + len(bounds) - 1] for draw in draws)) for row, data, bounds in text_bytes.chunks(texts)
    ]
    kinds = {"n": pa.int64(), "prefix_bytes": pa.int32(), "middle_bytes": pa.int32(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))


def _draw(doc_id: Column, seed: str, number: int) -> Column:
    """The number-th (from 0) of a document's even draws from 0 to 2 ** 32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def transform(docs: DataFrame, seed: str = "1", plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) from (doc_id, text), one row for each.

    ``n`` is the number of tokens. The form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is: so stay
    empty and null texts, texts that hold one of the marks, and ``plain`` of 100
    others. All choices follow from ``seed`` and doc_id alone, so rows that share
    a doc_id or have none are cut by the same draws.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = F.arrow_udf(_cuts, _CUTS)(F.col("text"), F.col("first"), F.col("second"))
    rows = docs.select("doc_id", text.alias("text"), _draw(F.col("doc_id"), seed, 0).alias("first"), _draw(F.col("doc_id"), seed, 1).alias("second"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.col("text").contains(mark)
    stays = (F.col("text") == "") | marked | (_draw(F.col("doc_id"), seed, 2) % 100 >= 100 - plain)
    form = F.when(stays, "plain").when(_draw(F.col("doc_id"), seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    found = rows.select("doc_id", "text", cut.alias("cut")).select("doc_id", "text", "cut.*", form.alias("form"))
    data = F.col("text").cast("binary")
    upto = F.col("prefix_bytes") + F.col("middle_bytes")
    prefix = F.substring(data, F.lit(1), F.col("prefix_bytes")).cast("string")
    middle = F.substring(data, F.col("prefix_bytes") + 1, F.col("middle_bytes")).cast("string")
    suffix = F.substring(data, upto + 1, F.octet_length("text") - upto).cast("string")
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut_at = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return found.select("doc_id", "n", "form", *cut_at, output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def fill_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) for all documents of a table folder."""
    found = transform(tables.read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
