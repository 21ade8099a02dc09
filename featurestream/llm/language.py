"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A letter's vector is permuted by
its place in an n-gram, and the permuted vectors are bound into the n-gram's
vector by multiplication. A text is the bundle (sum) of its n-gram vectors,
each weighted by the square root of its count, and so is a language. A text
is given the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables

DIMENSIONS = 1024
GRAM = 3
LETTERS = 4093
#: Texts per language that prototypes are learnt from, about.
SAMPLE = 2000
#: Code points of text, and texts, that are turned into vectors at once.
CHUNK, ROWS = 400_000, 256
#: Distinct n-grams whose vectors are held at once.
BLOCK = 4096
#: A cosine that vectors without anything in common reach by chance in one text of a million.
CHANCE = 5 / DIMENSIONS**0.5
#: Distinct n-grams up to which even a text in a known language may be no closer to it than chance.
FEW = 32

_letters: list[np.ndarray] = []


def letter_vectors() -> np.ndarray:
    """The sign vector of each letter code; code 0 stands for whatever parts words."""
    if not _letters:
        signs = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8)
        _letters.append((signs * 2 - 1).astype(np.float32))
    return _letters[0]


def letter_codes(text: str) -> np.ndarray:
    """The lower-cased text as letter codes, with one 0 for each run of other characters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(_is_letter(points), points % (LETTERS - 1) + 1, 0)
    return codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]


_kinds: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; every point is looked up once."""
    if not _kinds:
        _kinds.append(np.zeros(0x110000, dtype=np.int8))
    known = _kinds[0]
    if not known[points].all():
        for point in np.unique(points[known[points] == 0]).tolist():
            known[point] = 1 if chr(point).isalpha() else -1
    return known[points] > 0


def trigrams(text: str) -> np.ndarray:
    """The codes of a text's n-grams in order, none for a text without letters."""
    codes = letter_codes(text)
    if not codes.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.int64)
    gram = codes[: -GRAM + 1]
    for k in range(1, GRAM):
        gram = gram * LETTERS + codes[k : len(codes) - GRAM + 1 + k]
    return gram


def profiles(texts: list[str]) -> np.ndarray:
    """One bundled vector per text; a text without letters has the zero vector.

    N-grams are bound and added in blocks, so memory follows the block and the
    number of n-grams, not texts times distinct n-grams.
    """
    rows, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, text in enumerate(texts):
        gram = trigrams(text)
        grams.append(gram)
        rows.append(np.full(len(gram), row))
    # factorize keeps the order of appearance and needs no sort
    which, distinct = pd.factorize(np.concatenate(grams))
    found, counts = np.unique(which * len(texts) + np.concatenate(rows), return_counts=True)
    weights = np.sqrt(counts, dtype=np.float32)
    letters, out = letter_vectors(), np.zeros((len(texts), DIMENSIONS), np.float32)
    for a in range(0, len(distinct), BLOCK):
        some = distinct[a : a + BLOCK]
        bound = np.ones((len(some), DIMENSIONS), np.float32)
        for k in range(GRAM):
            bound *= np.roll(letters, k, axis=1)[some // LETTERS ** (GRAM - 1 - k) % LETTERS]
        first, last = np.searchsorted(found, [a * len(texts), (a + len(some)) * len(texts)])
        block = np.zeros((len(texts), len(some)), np.float32)
        block[found[first:last] % len(texts), found[first:last] // len(texts) - a] = weights[first:last]
        out += block @ bound
    return out


def batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of at most ROWS texts, of about CHUNK code points."""
    first = held = 0
    for k, text in enumerate(texts):
        if k > first and (held + len(text) > CHUNK or k - first >= ROWS):
            yield first, k
            first, held = k, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def _bundles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum of unit profiles per language and task."""
    sums: dict[str, np.ndarray] = {}
    for part in parts:
        texts, langs = part.column(0).to_pylist(), part.column(1).to_pylist()
        for a, b in batches(texts):
            found = profiles(texts[a:b])
            found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
            for lang, vector in zip(langs[a:b], found):
                sums[lang] = sums.get(lang, 0) + vector
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.astype(float) for v in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "bundle"],
    )


def learn(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and unit prototypes from (doc_id, text, lang).

    Of languages with more than ``sample`` texts, a share that comes to about
    that many is used, chosen by a hash of doc_id. Rows without text or
    language teach nothing. The result has one vector per language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < sample)
    bundles = chosen.select("text", "lang").mapInArrow(_bundles, "lang string, bundle array<double>")
    place = bundles.select("lang", F.posexplode("bundle").alias("place", "value"))
    summed = place.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = summed.groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("bundle")
    )
    rows = sorted(found.collect())
    langs = [r.lang for r in rows]
    prototypes = np.array([r.bundle for r in rows], dtype=np.float32).reshape(len(rows), DIMENSIONS)
    return langs, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def predict(text: Column, langs: list[str], prototypes: np.ndarray) -> Column:
    """struct(lang_pred, score) of a text; ``und`` and 0 if it is null or has no letter.

    The score is the cosine with the prototype, and 0 if that is negative.
    """

    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.fillna("").tolist()
            names, scores = [], []
            for a, b in batches(texts):
                found = profiles(texts[a:b])
                norms = np.linalg.norm(found, axis=1)
                if not langs:
                    norms[:] = 0
                cosines = found @ prototypes.T / np.maximum(norms, 1e-9)[:, None] if langs else np.zeros((b - a, 1))
                best = cosines.argmax(axis=1)
                names += [langs[k] if n else "und" for k, n in zip(best, norms)]
                scores += np.where(norms > 0, cosines.max(axis=1).clip(0, 1), 0).tolist()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(score, "lang_pred string, score double")(text)


def may_be_known(text: Column, prototypes: np.ndarray) -> Column:
    """Whether a text has letters and isn't clearly unlike every language.

    The fewer distinct n-grams a text has, the lower is its cosine with its own
    language. So the cosine it needs rises from 0 at FEW of them towards CHANCE.
    """

    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts, out = part.fillna("").tolist(), []
            for a, b in batches(texts):
                found = profiles(texts[a:b])
                norms = np.linalg.norm(found, axis=1)
                cosines = (found @ prototypes.T).max(axis=1) / np.maximum(norms, 1e-9)
                for one, norm, cosine in zip(texts[a:b], norms, cosines):
                    near = cosine >= CHANCE or cosine >= CHANCE * (1 - FEW / max(1, len(np.unique(trigrams(one)))))
                    out.append(bool(norm > 0 and near))
            yield pd.Series(out, dtype=bool)

    return F.pandas_udf(judge, "boolean")(text)


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a column ``language``: struct(lang_pred, score), learnt from ``labelled``."""
    return docs.withColumn("language", predict(F.col("text").cast("string"), *learn(labelled)))


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for all documents of a table folder."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
