"""Conversations made to alternate between user and assistant again, at the least cost in edits.

Each turn of a conversation is kept, given the other role, or deleted, and empty turns may be
inserted, until the roles read: at most one system turn, then user and assistant in turns. The
cheapest edits are found by iterative-deepening A*: a depth-first search that tries edits in
alphabetical order under a cost bound, which rises until a path fits. The first such path is the
answer, so ties go to the edits that come first in the alphabet.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.words import WHITE_SPACE

# What an edit costs. A turn that stays though its text breaks off costs one more.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, BROKEN_COST = 3, 2, 2, 1

# Codes of a turn: the initial of its role ("x" for any other), in upper case if its text breaks
# off; "b" and "d" for blank turns and duplicates, which must go.
MUST_GO = "bd"

START = ""  # what stands before the first turn
ROLES = {"u": "user", "a": "assistant"}

# Conversations fall into short stretches that often repeat; so many are remembered in a worker.
REMEMBERED = 50_000

_REPAIR_NAMES = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
_REPAIR_TYPES = [pa.int64()] * 7 + [pa.string()] * 2
REPAIR_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def due(last: str) -> str:
    """The role that follows a turn."""
    return "a" if last == "u" else "u"


class Stretch:
    """The cheapest edits of some turns in a row, between a known turn before and a known last one.

    ``last`` is the initial of the turn before (or ``START``), ``end`` that of the last turn
    afterwards. At the end ``a`` also allows that no turn stays at all.
    """

    def __init__(self, codes: str, last: str, end: str):
        self.codes, self.last, self.end = codes, last, end
        # From each turn on: cost of what every repair pays for single turns, cost of mending
        # equal neighbours, the next role, and how many equal neighbours it starts with.
        single, pairs, role, equal = 0, 0, due(end), 0
        self.rest = [(single, pairs, role, equal)]
        self.system_from = codes.lower().rfind("s")
        for code in reversed(codes):
            kind = code.lower()
            if code in MUST_GO:
                single += DELETE_COST
            else:
                single += BROKEN_COST if code.isupper() else 0
                if kind not in ROLES:
                    single, role, equal = single + 2, "", 0
                else:
                    equal = equal + 1 if kind == role else 0
                    pairs, role = pairs + 2 * (equal % 2), kind
            self.rest.append((single, pairs, role, equal))
        self.rest.reverse()

    def at_least(self, at: int, last: str) -> int:
        """A lower bound of what the turns from ``at`` on will cost.

        One edit mends at most two pairs of equal neighbours that touch, so k pairs in a row cost
        two for each two of them. Turns of other roles cost two each, but for one system turn at the start.
        """
        single, pairs, role, equal = self.rest[at]
        if role and role != due(last):
            pairs += 2 * ((equal + 1) % 2)
        return single + pairs - (2 if last == START and at <= self.system_from else 0)

    def edits(self, at: int, last: str) -> Iterator[tuple[str, int, str, int]]:
        """Edits that may come next, in alphabetical order: letter, next turn, its predecessor, cost."""
        code = self.codes[at : at + 1]
        if code:
            yield DELETE, at + 1, last, DELETE_COST
        yield INSERT, at, due(last), INSERT_COST
        if code and code not in MUST_GO:
            kind, extra = code.lower(), BROKEN_COST if code.isupper() else 0
            if kind == due(last) or (kind == "s" and last == START):
                yield KEEP, at + 1, kind, extra
            yield REROLE, at + 1, due(last), REROLE_COST + extra

    def cheapest(self) -> tuple[int, str]:
        """Cost and letters of the first of the cheapest repairs."""
        bound = self.at_least(0, self.last)
        failed: dict[tuple[int, str], int] = {}  # the most that was left where no path fitted
        while (letters := self._within(bound, failed)) is None:
            bound += 1
        return bound, letters

    def _within(self, bound: int, failed: dict[tuple[int, str], int]) -> str | None:
        path, letters = [(0, self.last, bound, self.edits(0, self.last))], []
        while path:
            at, last, left, options = path[-1]
            if at == len(self.codes) and (last == self.end or (last == START and self.end == "a")):
                return "".join(letters)
            for letter, to, then, cost in options:
                remaining = left - cost
                if remaining >= self.at_least(to, then) and failed.get((to, then), -1) < remaining:
                    path.append((to, then, remaining, self.edits(to, then)))
                    letters.append(letter)
                    break
            else:
                failed[at, last] = left
                path.pop()
                if letters:
                    letters.pop()
        return None


@functools.lru_cache(maxsize=REMEMBERED)
def _remembered(codes: str, last: str, end: str) -> tuple[int, str]:
    return Stretch(codes, last, end).cheapest()


# In the middle of so many turns that alternate and may stay, every cheapest repair keeps the
# turn: to leave it out, or give it the other role, costs more than two insertions around it.
CERTAIN = 11


def stretches(codes: str) -> Iterator[tuple[str, str, str]]:
    """Cuts a conversation behind turns that surely stay: codes, role before, role at the end."""
    start, last, run = 0, START, 0
    for i, code in enumerate(codes):
        kind = code.lower()
        if code in MUST_GO or kind not in ROLES:
            run = 0
        else:
            run = run + 1 if run and kind != codes[i - 1].lower() else 1
        middle = i - CERTAIN // 2
        if run >= CERTAIN and middle - start >= CERTAIN:
            kept = codes[middle].lower()
            yield codes[start : middle + 1], last, kept
            start, last = middle + 1, kept
    yield codes[start:], last, "a"


def repair(codes: str) -> tuple[int, str]:
    """Cost and letters of the first of the cheapest repairs of a whole conversation."""
    parts = [_remembered(*s) if len(s[0]) <= 200 else Stretch(*s).cheapest() for s in stretches(codes)]
    return sum(cost for cost, _ in parts), "".join(letters for _, letters in parts)


class Repaired:
    """Digest of a repaired conversation, fed with its original turns one after the other."""

    def __init__(self, letters: str):
        self.letters, self.at, self.last = letters, 0, START
        self.digest, self.between = hashlib.sha256(), b""

    def _write(self, role: str, text: str) -> None:
        self.digest.update(self.between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        self.between, self.last = b"\n", role[:1]

    def insert(self) -> None:
        """Write the turns that are inserted here."""
        while self.letters[self.at : self.at + 1] == INSERT:
            self._write(ROLES[due(self.last)], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        letter = self.letters[self.at]
        self.at += 1
        if letter != DELETE:
            self._write(role if letter == KEEP else ROLES[due(self.last)], text)

    def finish(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def turn_codes(text: Column, role: Column, seen: Column) -> Column:
    """Each turn's code; a turn's first fault counts: blank, seen earlier, or text that breaks off."""
    end = F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    return F.when(end == "", "b").when(seen, "d").when(end.isin(".", "!", "?"), initial).otherwise(F.upper(initial))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation; one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as one
    space. Turns are taken by number, nulls first, then by role and text. ``gaps``: numbers missing
    between the first and the last; ``blank``, ``duplicate``, ``truncated``: turns by first
    fault; ``illegal``: neighbours whose roles may not follow each other. ``audit`` has a letter
    per edit (D, I, K, R), ``cost`` their cost, and ``repaired_sha256`` digests the result as
    ``role:text`` lines. Conversations listed in ``conversations`` but without turns get zeros, an empty
    audit and the digest of an empty text. A null ``conv_id`` is a conversation of its own; empty tables give no rows.

    Texts cross one shuffle. A conversation's turns come to a worker twice in order, first as
    codes and then as texts, so that it holds one character per turn but never all the texts.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"), F.lit(True).alias("real"))
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(listed.withColumn("real", F.lit(False)), allowMissingColumns=True)
    # All three windows and the sort below share the one shuffle by conversation.
    by_turn = Window.partitionBy("conv_id").orderBy(F.desc("real"), F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumns({
        "place": F.row_number().over(by_turn),
        "pair": F.concat(F.substring(F.lag("role").over(by_turn), 1, 1), F.substring("role", 1, 1))})
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    coded = placed.withColumn("code", F.when(F.col("real"), turn_codes(F.col("text"), F.col("role"), seen)))
    illegal = F.coalesce(~F.col("pair").isin("su", "ua", "au") & (F.col("place") > 1) & F.col("real"), F.lit(False))
    none = F.lit(None).cast("string")
    passes = F.array(
        F.struct(F.lit(0).alias("phase"), F.col("code").alias("code"), illegal.alias("illegal"), F.col("turn").alias("turn"), none.alias("role"), none.alias("text")),
        F.struct(F.lit(1).alias("phase"), none.alias("code"), illegal.alias("illegal"), F.col("turn").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text")))
    twice = coded.select("conv_id", "place", "real", F.inline(passes)).where(F.col("real") | (F.col("phase") == 0))
    ordered = twice.sortWithinPartitions("conv_id", "phase", "place").select("conv_id", "phase", "code", "illegal", "turn", "role", "text")
    return ordered.mapInArrow(_repairs, REPAIR_SCHEMA)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of conversations whose turns follow each other: all codes, then all texts."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    done = (_repaired(conversation, turns) for conversation, turns in itertools.groupby(rows, operator.itemgetter(0)))
    while some := list(itertools.islice(done, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), _REPAIR_TYPES, strict=True)], names=_REPAIR_NAMES)


def _repaired(conversation: int | None, turns: Iterator[tuple]) -> tuple:
    codes, illegal, first, last, numbers, cost, result = [], 0, None, None, 0, 0, Repaired("")
    for _, phase, code, breaks, turn, role, text in turns:
        if phase == 0 and code:
            codes.append(code)
            illegal += breaks
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        elif phase == 1:
            if not result.letters:
                cost, letters = repair("".join(codes))
                result = Repaired(letters)
            result.turn(role, text)
    faults = [codes.count("b"), codes.count("d"), sum(map(str.isupper, codes))]
    gaps = 0 if last is None else last - first + 1 - numbers
    return conversation, gaps, *faults, illegal, cost, result.letters, result.finish()
