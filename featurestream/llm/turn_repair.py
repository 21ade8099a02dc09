"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A repaired conversation has an optional system turn and then user and assistant
turns by turns. Each row can be kept, given another role or deleted, and empty
turns can be inserted. The places before, between and after the rows and the
speaker of the last turn make a lattice of edits. Bidirectional Dijkstra finds
the cheapest way through it: a search from the start and one from the end meet,
and go on until no crossing of equal cost is left.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs. A cut-off turn that stays costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Rows that are searched at once; longer conversations are searched piece by piece.
PIECE = 256

#: What was said last: nothing, or a turn of the system, the user or the assistant.
START, SYSTEM, USER, REPLY = range(4)
STATES = (START, SYSTEM, USER, REPLY)
FINAL = (START, REPLY)
_SAYS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): REPLY, (REPLY, "u"): USER}
_SPACES = " \t\n\x0b\f\r"

Way = tuple[int, str]


@lru_cache(maxsize=None)
def _moves(code: str, forward: bool) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """For each state the (state, cost, letter) of all edits of a row, or inserts for an empty code.

    A row's code is the initial of its role, in upper case if its text is cut
    off, or ``-`` if it must go.
    """
    moves = []
    for (state, role), after in _SAYS.items():
        more = CUT_OFF if code.isupper() else 0
        if not code and role != "s":
            moves.append((state, after, INSERT, "I"))
        elif code.lower() == role:
            moves.append((state, after, more, "K"))
        elif code and code != "-" and role != "s":
            moves.append((state, after, REROLE + more, "R"))
    if code:
        moves += [(state, state, DELETE, "D") for state in STATES]
    ends = [(a, b) if forward else (b, a) for a, b, _, _ in moves]
    return tuple(tuple((b, *move[2:]) for (a, b), move in zip(ends, moves) if a == state) for state in STATES)


class _Side:
    """One of the two searches: the best ways known to each (place, state), and which are final."""

    def __init__(self, codes: str, forward: bool, states: tuple[int, ...]) -> None:
        self.codes, self.forward = codes, forward
        place = 0 if forward else len(codes)
        self.ways: dict[tuple[int, int], Way] = {(place, state): (0, "") for state in states}
        self.final: set[tuple[int, int]] = set()
        # among equal costs places go in the order of the search, as edits without cost lead one place on
        self.heap = [(0, 0, state) for state in states]

    def nearest(self) -> float:
        while self.heap and self._node(self.heap[0]) in self.final:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else inf

    def _node(self, entry: tuple[int, int, int]) -> tuple[int, int]:
        return (entry[1] if self.forward else len(self.codes) - entry[1], entry[2])

    def neighbours(self, node: tuple[int, int]) -> list[tuple[tuple[int, int], int, str]]:
        place, state = node
        found = [((place, after), cost, letter) for after, cost, letter in _moves("", self.forward)[state]]
        if place < len(self.codes) if self.forward else place > 0:
            code, beyond = (self.codes[place], place + 1) if self.forward else (self.codes[place - 1], place - 1)
            found += [((beyond, after), cost, letter) for after, cost, letter in _moves(code, self.forward)[state]]
        return found

    def settle(self, other: _Side) -> float:
        """Make the nearest node final; the least cost of a way through it that both sides know."""
        node = self._node(heapq.heappop(self.heap))
        self.final.add(node)
        cost, audit = self.ways[node]
        least = inf
        for after, more, letter in self.neighbours(node):
            way = (cost + more, audit + letter if self.forward else letter + audit)
            if after not in self.ways or way < self.ways[after]:
                self.ways[after] = way
                heapq.heappush(self.heap, (way[0], after[0] if self.forward else len(self.codes) - after[0], after[1]))
            if after in other.ways:
                least = min(least, way[0] + other.ways[after][0])
        return least


def search(codes: str, start: int, ends: tuple[int, ...]) -> Way | None:
    """The cheapest (cost, audit) from ``start`` before the first row to one of ``ends`` after the last.

    Of equally cheap ones the least audit; None if there is no way.
    """
    ahead, back = _Side(codes, True, (start,)), _Side(codes, False, ends)
    best = ahead.settle(back)
    for _ in ends:
        best = min(best, back.settle(ahead))
    while min(ahead.nearest(), back.nearest()) < inf and ahead.nearest() + back.nearest() <= best:
        one, other = (ahead, back) if ahead.nearest() <= back.nearest() else (back, ahead)
        best = min(best, one.settle(other))
    crossings = (
        ahead.ways[node][1] + letter + back.ways[after][1]
        for node in ahead.final
        for after, cost, letter in ahead.neighbours(node)
        if after in back.final and ahead.ways[node][0] + cost + back.ways[after][0] == best
    )
    return None if best == inf else (int(best), min(crossings))


@lru_cache(maxsize=1 << 14)
def _piece(codes: str, start: int, ends: tuple[int, ...]) -> Way | None:
    return search(codes, start, ends)


def cheapest(codes: str) -> Way:
    """The cost and the audit of the cheapest repair of a conversation."""
    ways: dict[int, Way] = {START: (0, "")}
    for first in range(0, len(codes), PIECE):
        piece, last = codes[first : first + PIECE], first + PIECE >= len(codes)
        found: dict[int, Way] = {}
        for ends in [FINAL] if last else [(state,) for state in STATES]:
            for start, (cost, audit) in ways.items():
                way = _piece(piece, start, ends)
                if way:
                    found[ends[0]] = min(found.get(ends[0], (inf, "")), (cost + way[0], audit + way[1]))
        ways = found
    return ways[START]


def _plan(codes: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and audit, and for each turn of the repaired conversation its row (from 1, 0 if new) and new role."""
    cost, audit = cheapest(codes)
    rows, roles, row, replies = [], [], 0, True
    for letter in audit:
        row += letter != "I"
        if letter == "D":
            continue
        kept_system = letter == "K" and codes[row - 1] in "sS"
        replies = kept_system or not replies
        rows.append(0 if letter == "I" else row)
        roles.append(None if letter == "K" else "assistant" if replies else "user")
    return cost, audit, rows, roles


def _plans(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_plan(one) for one in codes], columns=["cost", "audit", "rows", "roles"])


def _total(condition: Column) -> Column:
    return F.sum(condition.cast("long"))


def repair(turns: DataFrame) -> DataFrame:
    """Each conversation of (conv_id, turn, role, text) with its faults and its cheapest repair.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns).
    Rows go by ``turn``, null first; rows that tie, by role and text. Null roles
    and texts are empty. Of each row the first fault counts: ``blank`` (nothing
    but white space), ``duplicate`` (an earlier row has its role and text),
    ``truncated`` (doesn't end in a full stop, exclamation or question mark).
    ``gaps`` is the number of missing turn numbers, ``illegal`` that of
    neighbours whose roles can't follow each other. Blank and duplicate rows are
    always deleted. ``audit`` has a letter for each edit: K keeps, R changes the
    role, D deletes, I inserts an empty turn; of equally cheap repairs the least
    in ASCII order is chosen. ``turns`` is the repaired conversation as (role,
    text), so a conversation has to fit into one row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    by_turn = [F.asc_nulls_first("turn"), "role", "text"]
    order = Window.partitionBy("conv_id").orderBy(*by_turn)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("n")
    initial = F.substring("role", 1, 1)
    trimmed = F.rtrim("text", F.lit(_SPACES))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(
        F.when(initial.isin("s", "u", "a"), F.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
        .when(F.col("fault") == "truncated", "X").otherwise("x")
    )
    pair = F.concat(F.lag(initial).over(order), initial)
    rows = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .select(
            "*",
            F.row_number().over(order).alias("n"),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        )
        .withColumn("fault", fault)
    )
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - _total(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *(_total(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        _total(F.col("illegal")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("n", code.alias("code"), "role", "text"))).alias("rows"),
    )
    codes = F.array_join(F.transform("rows", lambda r: r["code"]), "")
    plan = F.pandas_udf(_plans, "cost long, audit string, rows array<int>, roles array<string>")(codes)

    def turn(row: Column, role: Column) -> Column:
        old = F.get("rows", row - 1)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return whole.withColumn("plan", plan).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
        F.zip_with("plan.rows", "plan.roles", turn).alias("turns"),
    )
