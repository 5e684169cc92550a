"""Packing token sequences for training: bins with limits on tokens, segments and loss-bearing tokens.

Vector bin packing by the dot-product heuristic: one bin is open at a time, and among the
waiting segments that fit it takes the one whose size vector has the largest dot product
with the room left, each limit scaled to 1. Large segments go first, small ones fill gaps,
and segments heavy in a scarce resource go where that resource is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.tokens import END_ID, encoder, tokenizer_json

PIECE_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one training sequence may hold. ``waiting`` segments are compared for each place."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    waiting: int = 1024
    smallest_cut: int = 8


@dataclass
class Segment:
    """A run of one document's ids; the first ``quiet`` of them bear no loss."""

    key: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    quiet: int

    def cut(self, at: int) -> tuple[Segment, Segment]:
        head = Segment(self.key, self.start, self.doc_tokens, self.ids[:at], min(self.quiet, at))
        return head, Segment(self.key, self.start + at, self.doc_tokens, self.ids[at:], max(0, self.quiet - at))

    def longest(self, tokens: int, loss: int) -> int:
        """Ids from the start that stay within both amounts."""
        return min(len(self.ids), tokens, self.quiet + loss)


class Packer:
    """Places segments into sequences; a sequence leaves as soon as it is closed."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.scale = 1.0 / np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.waiting: list[Segment | None] = []
        self.sizes = np.zeros((2 * limits.waiting + 2, 3))
        self.free: list[int] = []

    def _wait(self, segment: Segment) -> None:
        segment.ids = segment.ids.copy()  # a view would keep its whole document in memory
        at = self.free.pop() if self.free else len(self.waiting)
        if at == len(self.waiting):
            self.waiting.append(None)
        self.waiting[at] = segment
        self.sizes[at] = (len(segment.ids), 1, len(segment.ids) - segment.quiet)

    def _take(self, at: int) -> Segment:
        segment, self.waiting[at] = self.waiting[at], None
        self.sizes[at] = np.inf
        self.free.append(at)
        return segment

    def _fill(self) -> list[Segment]:
        """One sequence from what is waiting; a gap left by whole segments takes part of another."""
        room, placed = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float), []
        while room[1] >= 1 and len(self.free) < len(self.waiting):
            sizes = self.sizes[: len(self.waiting)]
            fits = np.flatnonzero((sizes <= room).all(axis=1))
            if len(fits):
                at = int(fits[np.argmax(sizes[fits] @ (room * self.scale**2))])
                segment = self._take(at)
            else:
                if room[0] < self.limits.smallest_cut:
                    break
                at = int(np.argmax(np.where(np.isinf(sizes[:, 0]), -1, sizes[:, 0])))
                whole = self.waiting[at]
                length = whole.longest(int(room[0]), int(room[2]))
                if length < self.limits.smallest_cut:
                    break
                segment, rest = self._take(at).cut(length)
                self._wait(rest)
            placed.append(segment)
            room -= (len(segment.ids), 1, len(segment.ids) - segment.quiet)
        return placed

    def add(self, segment: Segment) -> Iterator[list[Segment]]:
        """Full-size cuts leave as sequences of their own; the rest waits for company."""
        while len(segment.ids) > (most := segment.longest(self.limits.tokens, self.limits.loss_tokens)) or len(segment.ids) == self.limits.tokens:
            head, segment = segment.cut(most)
            if most == self.limits.tokens:
                yield [head]
            else:
                self._wait(head)
            if not len(segment.ids):
                break
        if len(segment.ids):
            self._wait(segment)
        while len(self.waiting) - len(self.free) > self.limits.waiting:
            yield from self._close(self._fill())

    def finish(self) -> Iterator[list[Segment]]:
        """What is still waiting."""
        while len(self.waiting) > len(self.free):
            yield from self._close(self._fill())

    def _close(self, placed: list[Segment]) -> Iterator[list[Segment]]:
        """A sequence that another limit than that on tokens has ended, or the lack of segments,
        is cut into lengths that are powers of two, which need no padding."""
        left = sum(len(s.ids) for s in placed)
        if self.limits.tokens - left < self.limits.smallest_cut:
            yield placed
            return
        while left:
            size, taken = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                head, tail = placed[0].cut(min(size, len(placed[0].ids)))
                taken.append(head)
                size -= len(head.ids)
                placed = [tail, *placed[1:]] if len(tail.ids) else placed[1:]
            yield taken


def pack_documents(docs: DataFrame, limits: Limits = Limits(), prompt: str | None = None, definition: str | None = None) -> DataFrame:
    """Pack every id of every document; one row per piece, with its place in its sequence.

    ``text`` (null: empty) is encoded and closed by id 1. For instruction data ``prompt``
    names a column whose ids precede the text's and bear no loss. Each id lies in exactly
    one piece. Repeated and null ids are documents of their own; other columns are ignored;
    an empty table gives no rows.

    Each input partition is packed on its own, holding at most ``limits.waiting`` segments:
    no shuffle, and memory does not depend on the partition's size. ``sequence_id`` starts
    with the partition's number.
    """
    definition = definition or tokenizer_json()
    wanted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
        (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, end = encoder(definition).encode, END_ID.to_bytes(4, "little")
        packer, rows, size = Packer(limits), [], 0
        sequence = TaskContext.get().partitionId() << 36

        def place(segments: list[Segment]) -> int:
            nonlocal sequence
            offset = 0
            for s in segments:
                rows.append((s.key, s.start, len(s.ids), len(s.ids) - s.quiet, s.doc_tokens, sequence, offset, s.ids.tobytes()))
                offset += len(s.ids)
            sequence += 1
            return offset

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for key, text, before in zip(batch["doc_id"], batch["text"], batch["prompt"], strict=True):
                quiet = encode(before)
                ids = np.frombuffer(quiet + encode(text) + end, "<u4")
                for placed in packer.add(Segment(None if pd.isna(key) else int(key), 0, len(ids), ids, len(quiet) // 4)):
                    size += place(placed)
                if size > 2_000_000:
                    yield table()
                    size = 0
        for placed in packer.finish():
            place(placed)
        if rows:
            yield table()

    return wanted.mapInPandas(pack, PIECE_SCHEMA)
