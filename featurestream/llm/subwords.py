"""Sampled subword segmentations of texts, without repetition, and their decoding.

A vocabulary spans a lattice over a text: every piece that matches at a place
is an arc. Arcs are weighted by Zipf's law from the piece's rank, so every
segmentation has a probability. The operator draws the ``k`` segmentations
with the highest Gumbel-perturbed log-probabilities, which is a sample without
replacement. It finds them by a best-first search from the top down: a set of
segmentations has a perturbed maximum; that maximum's path is split off, and
the maximum of those that leave it somewhere is drawn below the one known; then
the best set is opened next, where its maximum leaves the path.

A space only ever begins a piece, so the lattice of a text is a chain of word
lattices. Each distinct word's lattice is built once for a
batch, and all words of a batch are walked together. Draws come from a hash of
the row's key, so a rerun on other partitions gives the same rows.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.llm import tables
from featurestream.llm.text_bytes import mix, powers

SPACE = "▁"
#: A "▁" that the text itself holds, and a word's end. No character has these code points.
LITERAL, BREAK = 0x110000, 0x110001
FIRST_BYTE = 3
#: Code points whose words share one set of lattices, and those walked at once. A task's memory follows the first.
SHARED, CHUNK = 1_000_000, 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP, _PLACE = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)


@dataclass
class Vocabulary:
    """Pieces in the order of their hashes, with ids and probabilities, and the bytes of every id.

    ``begun`` tells by a hash's first 20 bits whether a longer piece may begin so.
    """

    hashes: np.ndarray
    begun: np.ndarray
    ids: np.ndarray
    chances: np.ndarray
    longest: int
    content: list[bytes]

    def find(self, coded: np.ndarray, short: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are.

        ``short`` holds the hashes' first 20 bits, and ``table`` comes from ``index``.
        """
        where = table[short]
        at = np.flatnonzero(where)
        where = where[at] - 1
        crowded = np.flatnonzero(where < 0)
        where[crowded] = np.minimum(np.searchsorted(self.hashes, coded[at[crowded]]), len(self.hashes) - 1)
        right = self.hashes[where] == coded[at]
        return at[right], where[right]

    def index(self) -> np.ndarray:
        """1 + the piece by the hash's first 20 bits, 0 where there is none and -1 where there are several."""
        place = (self.hashes >> np.uint64(44)).astype(np.int64)
        table = np.zeros(1 << 20, np.int32)
        table[place] = np.arange(1, len(place) + 1)
        table[place[1:][place[1:] == place[:-1]]] = -1
        return table


def _string_sums(points: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(points)), out=sums[1:])
    return sums


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback, its ids in order of rank.

    Pieces with a space after their first character, such as runs of spaces,
    can be decoded but are not drawn.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    content, found = [], {}
    for piece in range(model.get_piece_size()):
        text = model.id_to_piece(piece)
        if model.is_byte(piece):
            content.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(piece) or model.is_unknown(piece):
            content.append(b"")
        else:
            content.append(text.replace(SPACE, " ").encode())
            if SPACE not in text[1:]:
                found[text] = piece
    rank = np.arange(1, len(found) + 1)
    sums = [_string_sums(np.array([ord(c) for c in text]))[1:] for text in found]
    hashes = np.array([own[-1] for own in sums], np.uint64)
    begun = np.zeros(1 << 20, bool)
    begun[(np.concatenate([own[:-1] for own in sums]) >> np.uint64(44)).astype(np.int64)] = True
    order = np.argsort(hashes)
    chances = 1 / (rank + 1.0) / (1 / (rank + 1.0)).sum()
    return Vocabulary(hashes[order], begun, np.array(list(found.values()))[order], chances[order], max(map(len, found)), content)


@dataclass
class Lattices:
    """Word lattices: slot s (a place in a word) has the arcs ``firsts[s]:firsts[s + 1]``.

    An arc has its chance given the slot, the running sum of chances up to it,
    a piece id and a length.
    """

    starts: np.ndarray
    firsts: np.ndarray
    chances: np.ndarray
    sums: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray


def build(words: np.ndarray, vocabulary: Vocabulary) -> Lattices:
    """The lattices of distinct words, each after its space and before a slot without arcs where it ends."""
    # words are split at spaces, so a space can only be the end of one
    points = np.frombuffer((SPACE + (" " + SPACE).join(words) + " ").encode("utf-32-le"), np.uint32).copy()
    ends = points == ord(" ")
    points[1:][(points[1:] == ord(SPACE)) & ~ends[:-1]] = LITERAL
    points[ends] = BREAK
    n = len(points)
    hashed, back, table = _string_sums(points), powers(_INVERSE, n), vocabulary.index()
    found, counts, reach = [], np.zeros(n, np.int64), np.arange(1, n + 1)
    alive = np.arange(n)
    for length in range(1, min(vocabulary.longest, n) + 1):
        alive = alive[: np.searchsorted(alive, n - length, side="right")]
        coded = (hashed[alive + length] - hashed[alive]) * back[alive]
        short = (coded >> np.uint64(44)).astype(np.int64)
        at, piece = vocabulary.find(coded, short, table)
        at, alive = alive[at], alive[vocabulary.begun[short]]
        if length == 1:
            # a character without a piece is spelt in bytes
            bare = np.ones(n, bool)
            bare[at] = False
            bare = np.flatnonzero(bare & (points != BREAK))
            counts[bare] = 1
        counts[at] += 1
        reach[at] = at + length
        found.append((at, piece))
    firsts = np.append(0, np.cumsum(counts))
    chances, pieces, lengths = np.zeros(firsts[-1]), np.zeros(firsts[-1], np.int32), np.ones(firsts[-1], np.int8)
    chances[firsts[bare]] = vocabulary.chances.min()
    # several bytes are marked by the negative character
    own = points[bare].astype(np.int32)
    pieces[firsts[bare]] = np.where(own < 128, own + FIRST_BYTE, -own)
    upto = firsts[:-1].copy()
    upto[bare] += 1
    for length, (at, piece) in enumerate(found, 1):
        place = upto[at]
        chances[place], pieces[place], lengths[place] = vocabulary.chances[piece], vocabulary.ids[piece], length
        upto[at] += 1
    # Sums over all ways from a slot onwards, as logarithms. Only their ratios matter, so they start
    # anew at every slot that no arc crosses, and are taken by the distance from the next such slot.
    free = np.flatnonzero(np.append(True, np.maximum.accumulate(reach)[:-1] <= np.arange(1, n)))
    gaps = np.diff(free, append=n)
    left = np.repeat(free + gaps, gaps) - np.arange(n)
    order, total = np.argsort(left.astype(np.int16 if gaps.max() < 32768 else np.int64), kind="stable"), np.zeros(n + 1)
    edges = np.append(0, np.cumsum(np.bincount(left)))
    for distance in range(1, len(edges) - 1):
        slots = order[edges[distance] : edges[distance + 1]]
        slots = slots[counts[slots] > 0]
        own = counts[slots]
        begin = np.cumsum(own) - own
        arcs = np.repeat(firsts[slots] - begin, own) + np.arange(own.sum())
        if distance > 1 and len(slots):
            ends = np.repeat(slots, own) + lengths[arcs]
            further = np.where(lengths[arcs] < distance, total[ends], 0)
            ways = chances[arcs] * np.exp(further - np.repeat(total[slots + 1], own))
            sums = np.add.reduceat(ways, begin)
            total[slots] = total[slots + 1] + np.log(sums)
            chances[arcs] = ways / np.repeat(sums, own)
        else:
            total[slots], chances[arcs] = np.log(chances[arcs]), 1
    sums = np.cumsum(chances)
    base = np.repeat(np.append(0, sums)[firsts[:-1]], counts)
    sums = (sums - base).astype(np.float32)
    sums[firsts[1:][counts > 0] - 1] = 2  # no draw goes past the last arc
    return Lattices(np.append(0, np.flatnonzero(points == BREAK)[:-1] + 1), firsts, chances, sums, pieces, lengths)


@dataclass
class Walk:
    """Steps in text order: word number, slot, arc, log chance, and chance of the slot's other arcs."""

    word: np.ndarray
    slot: np.ndarray
    arc: np.ndarray
    log: np.ndarray
    rest: np.ndarray


def walk(lattices: Lattices, slots: np.ndarray, keys: np.ndarray) -> Walk:
    """A random path from each slot to its word's end."""
    firsts, steps, step = lattices.firsts, [], 0
    counts, word = np.zeros(len(slots), np.int64), np.arange(len(slots))
    while True:
        arc = firsts[slots]
        on = np.flatnonzero(firsts[slots + 1] > arc)
        if not len(on):
            break
        word, slots, keys, arc = word[on], slots[on], keys[on], arc[on]
        draw = ((mix(keys + np.uint64(step * int(_STEP) % 2**64)) >> np.uint64(40)) * 2.0**-24).astype(np.float32)
        past = np.flatnonzero(lattices.sums[arc] <= draw)
        while len(past):
            arc[past] += 1
            past = past[lattices.sums[arc[past]] <= draw[past]]
        steps.append((word, slots, arc))
        counts[word] += 1
        slots, step = slots + lattices.lengths[arc], step + 1
    begin = np.append(0, np.cumsum(counts))
    parts = [np.zeros(begin[-1], np.int64) for _ in range(3)]
    for step, found in enumerate(steps):
        at = begin[found[0]] + step
        for part, values in zip(parts, found):
            part[at] = values
    chance = lattices.chances[parts[2]]
    others = np.where(firsts[parts[1] + 1] - firsts[parts[1]] > 1, np.maximum(1 - chance, 1e-12), 0)
    return Walk(*parts, np.log(chance), others)


def below(top: float, mass: float, draw: float) -> float:
    """The perturbed maximum of a set with this probability, on condition that it is below ``top``.

    ``draw`` is uniform between 0 and 1.
    """
    if mass <= 0:
        return -math.inf
    one, two = -top, math.log(-math.log(draw)) - math.log(mass)
    return -max(one, two) - math.log1p(math.exp(-abs(one - two)))


@dataclass
class Path:
    """One drawn segmentation, and the segmentations that leave it: their chance by step, and their maximum."""

    steps: Walk
    log: float
    leaving: np.ndarray
    maximum: float
    used: dict[int, list[int]]


Sample = list[tuple[np.ndarray, float, float]]


def runs(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Stretches of items whose sizes come to the limit at most, or single larger items."""
    first = held = 0
    for k, size in enumerate(sizes):
        if k > first and held + size > limit:
            yield first, k
            first, held = k, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)


def sample_batch(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> Iterator[Sample]:
    """For each text up to k of (piece ids, log-probability, log inclusion probability), best first."""
    split = [t.split(" ") if t else [] for t in texts]
    firsts = np.append(0, np.cumsum([len(w) for w in split]))
    which, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
    lattices = build(distinct, vocabulary) if len(distinct) else None
    for a, b in runs([len(t) for t in texts], CHUNK):
        if firsts[a] == firsts[b]:
            yield from ([(np.zeros(0, np.int32), 0.0, 0.0)] for _ in range(a, b))
        else:
            yield from draw_paths(lattices, lattices.starts[which[firsts[a] : firsts[b]]], firsts[a : b + 1] - firsts[a], seeds[a:b], k)


def draw_paths(lattices: Lattices, starts: np.ndarray, firsts: np.ndarray, seeds: np.ndarray, k: int) -> list[Sample]:
    """The k best perturbed segmentations of each text; text t has the words ``firsts[t]:firsts[t + 1]``."""
    row = np.repeat(np.arange(len(seeds)), np.diff(firsts))
    place = (np.arange(firsts[-1]) - firsts[row]).astype(np.uint64)
    paths: list[list[Path]] = [[] for _ in seeds]
    tops, opened = [0.0] * len(seeds), [None] * len(seeds)
    slots, live = starts, np.ones(len(starts), bool)
    for draw in range(k):
        words = np.flatnonzero(live)
        keys = mix(seeds[row[words]] + place[words] * _PLACE + np.uint64((draw + 1) * int(_STEP) % 2**64))
        steps = walk(lattices, slots[words], keys)
        steps.word = words[steps.word]
        cuts = np.searchsorted(steps.word, firsts)
        # four numbers between 0 and 1 for each text
        random = mix(mix(seeds)[:, None] + np.arange(4 * draw + 1, 4 * draw + 5, dtype=np.uint64))
        random = (((random >> np.uint64(12)) + 0.5) * 2.0**-52).tolist()
        slots, live = starts.copy(), np.zeros(len(starts), bool)
        for t in range(len(seeds)):
            if firsts[t] == firsts[t + 1] or (draw and opened[t] is None):
                continue
            new = Walk(*(x[cuts[t] : cuts[t + 1]] for x in vars(steps).values()))
            kept, used = 0, {}
            if draw:
                # the new path follows its parent up to where it leaves it
                parent, kept, arc, top = opened[t]
                old = parent.steps
                used = {kept: [*parent.used.get(kept, [old.arc[kept]]), arc]}
                rest = others(lattices, old.slot[kept], used[kept]).sum()
                joint = (old.word[kept], old.slot[kept], arc, np.log(lattices.chances[arc]), rest)
                new = Walk(*(np.concatenate([a[:kept], [b], c]) for a, b, c in zip(vars(old).values(), joint, vars(new).values())))
            else:
                top = -math.log(-math.log(random[t][0]))
            before = np.append(0, np.cumsum(new.log))
            leaving = np.exp(before[:-1]) * new.rest
            leaving[:kept] = 0
            paths[t].append(Path(new, float(before[-1]), leaving, below(top, float(leaving.sum()), random[t][1]), used))
            # the set to open next, over all paths
            best = max(paths[t], key=lambda p: p.maximum)
            tops[t], opened[t] = best.maximum, None
            if tops[t] > -np.inf and draw + 1 < k:
                sums = np.cumsum(best.leaving)
                at = int(np.searchsorted(sums, random[t][2] * sums[-1], side="right"))
                best.leaving[at] = 0
                best.maximum = below(tops[t], float(best.leaving.sum()), random[t][3])
                slot, word = best.steps.slot[at], best.steps.word[at]
                left = others(lattices, slot, best.used.get(at, [best.steps.arc[at]]))
                # how far the draw is into its step's share is a draw of its own
                within = (random[t][2] * sums[-1] - (sums[at - 1] if at else 0)) / (sums[at] - (sums[at - 1] if at else 0))
                arc = int(lattices.firsts[slot] + np.searchsorted(np.cumsum(left), within * left.sum(), side="right"))
                opened[t] = (best, at, arc, tops[t])
                live[word : firsts[t + 1]] = True
                slots[word] = slot + lattices.lengths[arc]
    out = []
    for found, top in zip(paths, tops):
        rows = [] if found else [(np.zeros(0, np.int32), 0.0, 0.0)]
        for path in found:
            gap = path.log - top
            inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700)))))
            rows.append((_spell(lattices.pieces[path.steps.arc]), path.log, inclusion))
        out.append(rows)
    return out


def others(lattices: Lattices, slot: int, used: list[int]) -> np.ndarray:
    """The chances of a slot's arcs, without those used."""
    first = lattices.firsts[slot]
    chances = lattices.chances[first : lattices.firsts[slot + 1]].copy()
    chances[np.array(used) - first] = 0
    return chances


def _spell(pieces: np.ndarray) -> np.ndarray:
    """Piece ids with characters of several bytes spelt out."""
    marked = np.flatnonzero(pieces < 0)
    if not len(marked):
        return pieces
    spelt = [(SPACE if -p == LITERAL else chr(-p)).encode() for p in pieces[marked].tolist()]
    widths = np.ones(len(pieces), np.int64)
    widths[marked] = [len(s) for s in spelt]
    out = np.repeat(pieces, widths)
    out[np.repeat(pieces < 0, widths)] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int32) + FIRST_BYTE
    return out


def decode_ids(ids: list[int], content: list[bytes]) -> str:
    """The text of a piece sequence, without the space that encoding puts first."""
    return b"".join(map(content.__getitem__, ids))[1:].decode("utf-8", "replace")


def _rows(keys: pa.Array, texts: list[str], first: int, samples: list[Sample], content: list[bytes]) -> pa.RecordBatch:
    """The output rows of the texts from ``first`` on."""
    row = np.repeat(np.arange(first, first + len(samples)), [len(s) for s in samples])
    flat = [one for sample in samples for one in sample]
    ends = np.append(0, np.cumsum([len(ids) for ids, _, _ in flat])).astype(np.int32)
    exact = [decode_ids(ids.tolist(), content) == texts[r] for r, (ids, _, _) in zip(row, flat)]
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(row)),
         pa.array(np.concatenate([np.arange(1, len(s) + 1) for s in samples]).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids for ids, _, _ in flat]).astype(np.int32))),
         pa.array([log for _, log, _ in flat]), pa.array([log for _, _, log in flat]), pa.array(exact)],
        names=["key", "draw", "pieces", "log_prob", "log_inclusion", "restored"],
    )


def _sampler(vocabulary: Vocabulary, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.asarray(batch.column(1)).view(np.uint64)
            column = batch.column(2).fill_null("")
            for first, last in runs(pc.utf8_length(column).to_pylist(), SHARED):
                texts, keys = column[first:last].to_pylist(), batch.column(0)[first:last]
                found = sample_batch(texts, seeds[first:last], vocabulary, k)
                for a, b in runs([len(t) for t in texts], CHUNK):
                    yield _rows(keys, texts, a, list(itertools.islice(found, b - a)), vocabulary.content)

    return run


def sample_segmentations(docs: DataFrame, model: str, k: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, draw, pieces, log_prob, log_inclusion, restored): k distinct segmentations of each text.

    ``draw`` counts from 1, ``log_prob`` is the segmentation's log-probability
    and ``log_inclusion`` the log of its chance to be among the k, given the
    cutoff. ``restored`` tells whether decoding gives the text back. A text
    with fewer segmentations gives fewer rows; a null or empty one gives a
    single row without pieces. Rows with equal keys and texts give equal rows.
    """
    vocabulary = load_vocabulary(model)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key)).alias("seed"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = f"key {kind}, draw int, pieces array<int>, log_prob double, log_inclusion double, restored boolean"
    return rows.mapInArrow(_sampler(vocabulary, k), out).withColumnRenamed("key", key)


def decode(pieces: Column, model: str) -> Column:
    """The text of a column of piece ids; null for null."""
    content = load_vocabulary(model).content

    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda ids: None if ids is None else decode_ids(list(ids), content)).astype(object)

    return F.pandas_udf(texts, "string")(pieces)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document of a table folder."""
    return sample_segmentations(tables.read(spark, tables_dir, "documents"), default_model())
