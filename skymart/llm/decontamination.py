"""Finding benchmark passages in documents: q-gram counts in diagonal bands, then alignment.

A passage with at most ``e`` edits keeps at least ``length + 1 - q * (e + 1)`` of its q-grams,
all within ``e`` diagonals of each other. Documents are scanned for shared q-grams, counted
in bands of diagonals that overlap by ``e``; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.selection import selection
from skymart.llm.words import MIX

HIT_SCHEMA = "doc_id long, item_id long, item_start int, start int, end int, edits int"

# Benchmark characters that are scanned for at once; larger benchmarks take several scans.
BENCHMARK_CHARACTERS = 8_000_000
SLOTS = 1 << 22
# Texts with more hits than this are counted in slices of so many bands; alignments remembered per text.
SLICE_HITS = 200_000
SLICE_BANDS = 512
REMEMBERED = 10_000


@dataclass(frozen=True)
class Passages:
    """Benchmark texts are sought in probes of ``length`` characters, half overlapping, each
    with at most ``edits`` edits; a text shorter than that is a probe of its own."""

    length: int = 80
    edits: int = 6
    q: int = 10
    least: int = 40


def characters(text: str) -> np.ndarray:
    """Code points in lower case, all white space and controls as one kind; positions stay."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points <= 32, 32, points)


def grams(points: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters from each position on."""
    n = len(points) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # By doubling: hashes of 1, 2, 4... characters join to any length.
    out, done, block, size = None, 0, points.astype(np.uint64) * MIX, 1
    while True:
        if q & size:
            part = block[done : done + n]
            out = part if out is None else (out ^ (out >> np.uint64(29))) * MIX + part
            done += size
        if size * 2 > q:
            return out
        block = (block[:-size] ^ (block[:-size] >> np.uint64(31))) * MIX + block[size:]
        size *= 2


class Probes:
    """The q-grams of benchmark passages, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]], passages: Passages):
        self.passages, self.items, self.texts = passages, [], []
        for item, text in items:
            points = characters(text or "")
            step = passages.length // 2
            starts = range(0, max(1, len(points) - passages.length + 1), step)
            for start in sorted({*starts, max(0, len(points) - passages.length)}):
                probe = points[start : start + passages.length]
                if len(probe) >= passages.least:
                    self.items.append((item, start))
                    self.texts.append(probe)
        found = [grams(t, passages.q) for t in self.texts]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        probe = np.repeat(np.arange(len(found)), [len(f) for f in found])
        at = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(f)) for f in found]])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.probe, self.at = hashes[order], probe[order], at[order]
        self.slots = np.zeros(SLOTS, bool)
        self.slots[(self.hashes >> np.uint64(42)).astype(np.int64)] = True
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = passages.edits * lengths // passages.length
        self.least_shared = np.maximum(1, lengths + 1 - passages.q * (self.edits + 1))
        self.budget = passages.edits + 1

    def bands(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probes and diagonal bands that share enough q-grams, ordered by probe, then band.

        Bands are two budgets wide and a budget apart, so the hits of one passage lie together
        in some band. A text with very many hits repeats itself, or the benchmark does: it is
        taken in slices, and equal slices are counted once.
        """
        here = np.flatnonzero(self.slots[(hashes >> np.uint64(42)).astype(np.int64)])
        low = np.searchsorted(self.hashes, hashes[here])
        count = np.searchsorted(self.hashes, hashes[here], side="right") - low
        here, low, count = here[count > 0], low[count > 0], count[count > 0]
        if count.sum() <= SLICE_HITS or len(hashes) <= 2 * SLICE_BANDS * self.budget:
            return self._count(here, low, count)
        step, reach = SLICE_BANDS * self.budget, self.passages.length + 2 * self.budget
        seen: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        out = []
        for start in range(0, len(hashes), step):
            # Bands that begin before the text belong to the first slice.
            key = hashes[start : start + step + reach].tobytes() + bytes(start == 0)
            if key not in seen:
                a, b = np.searchsorted(here, [start, start + step + reach])
                probe, band = self._count(here[a:b] - start, low[a:b], count[a:b])
                own = (band < SLICE_BANDS) & ((band >= 0) | (start == 0))
                seen[key] = probe[own], band[own]
            probe, band = seen[key]
            out.append((probe, band + start // self.budget))
        probe, band = (np.concatenate(part) for part in zip(*out, strict=True))
        order = np.lexsort((band, probe))
        return probe[order], band[order]

    def _count(self, here: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(here):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        band = (np.repeat(here, count) - self.at[entry]) // self.budget
        first, width = int(band.min()) - 1, int(band.max() - band.min()) + 2
        place = self.probe[entry] * width + band - first
        places, shared = np.unique(np.concatenate([place, place - 1]), return_counts=True)
        probe = places // width
        enough = shared >= self.least_shared[probe]
        return probe[enough], places[enough] % width + first

    def find(self, text: str) -> Iterator[tuple[int, int, int, int, int]]:
        """``item_id, item_start, start, end, edits`` of every passage region that holds.

        Regions of one probe that overlap, as in a ruled line, are one region with the fewest edits.
        """
        points = characters(text)
        aligned: dict[tuple[int, bytes], tuple[int, int, int] | None] = {}
        last = None
        for p, b in zip(*(part.tolist() for part in self.bands(grams(points, self.passages.q))), strict=True):
            length, edits = len(self.texts[p]), int(self.edits[p])
            if last and last[0] == p and b * self.budget < last[2] - length // 2:
                continue
            start = max(0, b * self.budget - edits)
            region = points[start : start + length + 2 * self.budget + 2 * edits]
            key = p, region.tobytes()
            if key not in aligned:
                if len(aligned) >= REMEMBERED:
                    aligned.clear()
                aligned[key] = align(self.texts[p], region, edits)
            if found := aligned[key]:
                if last and last[0] == p and start + found[0] < last[2]:
                    last = p, last[1], max(last[2], start + found[1]), min(last[3], found[2])
                    continue
                if last:
                    yield *self.items[last[0]], *last[1:]
                last = p, start + found[0], start + found[1], found[2]
        if last:
            yield *self.items[last[0]], *last[1:]


def align(probe: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best place for ``probe`` in ``region``, if within ``edits``.

    Rows are computed whole, in numpy; the region is only a few budgets wider than the
    probe, so all of them lie in its band.
    """
    n = len(region)
    steps = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), steps.copy()
    for i, c in enumerate(probe, 1):
        change = np.append(i, np.minimum(cost[1:] + 1, cost[:-1] + (region != c)))
        origin = np.append(0, np.where(cost[:-1] + (region != c) <= cost[1:] + 1, start[:-1], start[1:]))
        best = np.minimum.accumulate((change - steps) * (n + 1) + steps)  # insertions run to the right
        source = best % (n + 1)
        cost, start = change[source] + steps - source, origin[source]
        if cost.min() > edits:
            return None
    end = int(np.argmin(cost))
    return int(start[end]), end, int(cost[end])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """Every region of a document that holds a benchmark passage: ``doc_id``, ``item_id``,
    ``item_start`` (of the probe in the item), ``start`` and ``end`` (of the region) and ``edits``.

    Case and kinds of white space do not count. Null and short texts match nothing, as do
    benchmark texts under ``passages.least`` characters; repeated rows are each reported.
    Documents are read whole and are not shuffled; the benchmark is taken in blocks of a
    fixed size, each sent to all tasks.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // BENCHMARK_CHARACTERS + 1
    found = None
    for part in range(parts):
        items = [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]
        hits = scan(docs, items, passages)
        found = hits if found is None else found.union(hits)
    return found


def scan(docs: DataFrame, items: list[tuple[int, str]], passages: Passages) -> DataFrame:
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probes = Probes(items, passages)
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"], strict=True) if text for hit in probes.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "item_start", "start", "end", "edits"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(match, HIT_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept.

    The text alone decides, so its hash names the hits: ids may be null or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    hits = selection(benchmark_passages(texts, benchmark, passages).select(F.col("doc_id").alias("__hit")).distinct())
    return docs.join(hits, F.xxhash64(docs.text) == hits["__hit"], "left_anti")
