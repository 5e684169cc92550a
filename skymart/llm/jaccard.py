"""Jaccard join of documents' word shingles with signature trees.

Sets that can reach the similarity at all are first brought together: hashed shingles fall
into so many buckets that two similar sets must agree on a whole, non-empty one (pigeonhole).
Everything connected by such agreement forms a block. In each block a signature tree holds
the sets: a node knows the OR of its sets' token bitmaps and their range of sizes. Two trees
(or one, with itself) are traversed together, and a pair of nodes is left out when even the
largest possible overlap is too small, or when all its sets are already connected. What
remains is compared exactly. No link between different sets is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.components import connected_components
from skymart.llm.selection import selection
from skymart.llm.words import mixed, shingles
from skymart.sources.tables import new_work_dir

FANOUT = 8

# Shingles that one task compares; larger blocks are split and joined part by part.
BLOCK_SHINGLES = 4_000_000

# Characters of the texts whose keys a task holds at once: keys take several times the room of their texts.
KEYED_CHARS = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Two sets link when ``100 * overlap >= percent * union``; shingles take ``words`` words."""

    words: int = 5
    percent: int = 80

    def links(self, overlap, a, b):
        return 100 * overlap >= self.percent * (a + b - overlap)

    def least_overlap(self, a, b):
        """The smallest overlap with which sets of at least these sizes can link."""
        return self.percent * (a + b) / (100 + self.percent)


def set_id(tokens: np.ndarray) -> int:
    """Identifies a set: equal sets of any documents share it."""
    total = np.add.reduce(mixed(tokens), dtype=np.uint64) if len(tokens) else np.uint64(0)
    return int(mixed(np.array([total ^ np.uint64(len(tokens))]))[0].view(np.int64))


def bucket_keys(tokens: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Keys of a set such that any two different sets that link share one.

    Sizes are divided into classes as wide as linked sizes can differ. Linked sets whose
    smaller size is below ``top`` differ in at most ``most`` tokens, so out of more than
    ``most`` buckets some agree. A set with so many empty buckets that only these might
    agree has keys for them, too.
    """
    size, ratio = len(tokens), similarity.percent / 100
    if not size:
        return np.zeros(0, np.uint64)
    own, keys = int(math.log(size + 0.5) / -math.log(ratio)), []
    values = mixed(tokens ^ np.uint64(0x5BF03635))
    for level in (own - 1, own):
        top = math.ceil(ratio ** -(level + 1))
        if level < own and size * ratio >= top + 1:
            continue
        most = math.floor(top * (1 - ratio) / ratio + 1e-9)
        if not most:
            continue
        n = math.ceil(1.1 * most) + 2
        edges = np.searchsorted(tokens, np.arange(n, dtype=np.uint64) * np.uint64(2**64 // n))
        counts = np.diff(np.append(edges, size))
        full = np.flatnonzero(counts)
        sums = np.add.reduceat(values, edges[full])
        salt = full.astype(np.uint64) + np.uint64(level << 32)
        keys.append(mixed(sums + salt * np.uint64(0xD6E8FEB86659FD93)))
        if n - len(full) >= n - most:
            keys.append(mixed(np.flatnonzero(counts == 0).astype(np.uint64) + np.uint64(level << 32)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class Sets:
    """Token sets of one task with their connections so far."""

    def __init__(self, tokens: list[np.ndarray], known: np.ndarray, similarity: Similarity):
        self.tokens, self.similarity = tokens, similarity
        self.sizes = np.array([len(t) for t in tokens])
        self.label = np.unique(known, return_inverse=True)[1].astype(np.int64)
        self.links: list[tuple[int, int]] = []
        # Four bits a token keep chance overlaps low; longer sets of a task decide.
        self.bits = 1 << max(9, int(4 * self.sizes.max() - 1).bit_length())
        self.maps = np.zeros((len(tokens), self.bits // 64), np.uint64)
        for row, own in zip(self.maps, tokens, strict=True):
            at = own >> np.uint64(64 - self.bits.bit_length() + 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        # Tokens that share a bit with another one: what a bitmap's count may miss.
        self.missed = self.sizes - np.bitwise_count(self.maps).sum(axis=1)

    def compare(self, a: int, b: int) -> bool:
        """Links two sets if they are similar enough."""
        if self.label[a] == self.label[b]:
            return True
        x, y = self.tokens[a], self.tokens[b]
        if len(x) > len(y):
            x, y = y, x
        at = np.searchsorted(y, x)
        overlap = int((y[np.minimum(at, len(y) - 1)] == x).sum())
        if not self.similarity.links(overlap, len(x), len(y)):
            return False
        self.links.append((a, b))
        self.label[self.label == self.label[b]] = self.label[a]
        return True


def tree(sets: Sets, members: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels from the leaves (single sets) to the root; similar sets stand side by side."""
    order = members[np.lexsort((sets.sizes[members], [sets.tokens[i][0] for i in members]))]
    level = {"maps": sets.maps[order], "least": sets.sizes[order], "most": sets.sizes[order], "missed": sets.missed[order], "first": order, "set": order}
    levels = [level]
    while len(level["least"]) > 1:
        at = np.arange(0, len(level["least"]), FANOUT)
        level = {
            "maps": np.bitwise_or.reduceat(level["maps"], at, axis=0), "least": np.minimum.reduceat(level["least"], at),
            "most": np.maximum.reduceat(level["most"], at), "missed": np.maximum.reduceat(level["missed"], at), "first": level["first"][at]}
        levels.append(level)
    for below, level in zip(levels, levels[1:], strict=False):  # the first set of a node stands for its neighbours
        for i, first in enumerate(level["first"]):
            for other in below["first"][i * FANOUT + 1 : (i + 1) * FANOUT]:
                sets.compare(int(first), int(other))
    return levels


def connected(sets: Sets, levels: list[dict[str, np.ndarray]]) -> list[np.ndarray]:
    """By level, the label that all sets of a node share, or a number of its own below zero."""
    out = [sets.label[levels[0]["set"]]]
    for level in levels[1:]:
        at = np.arange(0, len(out[-1]), FANOUT)
        low, high = np.minimum.reduceat(out[-1], at), np.maximum.reduceat(out[-1], at)
        out.append(np.where(low == high, low, -1 - np.arange(len(at))))
    return out


def traverse(sets: Sets, left: list[dict[str, np.ndarray]], right: list[dict[str, np.ndarray]]) -> None:
    """Compare all sets of two trees (or of one with itself), leaving out hopeless pairs of nodes."""
    same, depth = left is right, max(len(left), len(right)) - 1
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(depth, -1, -1):
        if not len(a):
            return
        x, y = left[min(level, len(left) - 1)], right[min(level, len(right) - 1)]
        p, q = connected(sets, left)[min(level, len(left) - 1)], connected(sets, right)[min(level, len(right) - 1)]
        kept = []
        for at in range(0, len(a), block := max(1, 4_000_000 // x["maps"].shape[1])):
            i, j = a[at : at + block], b[at : at + block]
            ok = ((p[i] != q[j]) | (p[i] < 0)) & (100 * x["most"][i] >= sets.similarity.percent * y["least"][j]) & (100 * y["most"][j] >= sets.similarity.percent * x["least"][i])
            i, j = i[ok], j[ok]
            shared = np.bitwise_count(x["maps"][i] & y["maps"][j]).sum(axis=1, dtype=np.int64) + np.minimum(x["missed"][i], y["missed"][j])
            ok = shared >= sets.similarity.least_overlap(x["least"][i], y["least"][j])
            kept.append((i[ok], j[ok]))
        a, b = (np.concatenate(k) for k in zip(*kept, strict=True))
        if level:  # down to the children; of a tree with itself, each pair once
            children = []
            for nodes, levels in ((a, left), (b, right)):
                down = level < len(levels)
                n = len(levels[min(level, len(levels)) - 1]["least"])
                child = nodes[:, None] * FANOUT + np.arange(FANOUT) if down else nodes[:, None]
                children.append((child, child < n))
            (ca, va), (cb, vb) = children
            ok = va[:, :, None] & vb[:, None, :]
            a, b = np.broadcast_to(ca[:, :, None], ok.shape)[ok], np.broadcast_to(cb[:, None, :], ok.shape)[ok]
            if same:
                a, b = a[a <= b], b[a <= b]
    for i, j in zip(left[0]["set"][a].tolist(), right[0]["set"][b].tolist(), strict=True):
        if i != j:
            sets.compare(i, j)


def join_block(frame: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    """Links that connect the similar sets of one block (rows: id, known, side, text).

    Rows of two sides are compared across them only; ``known`` are earlier connections.
    """
    frame = frame.drop_duplicates("id")
    tokens = [shingles(t, similarity.words) for t in frame["text"]]
    sets = Sets(tokens, frame["known"].to_numpy(), similarity)
    trees = [tree(sets, np.flatnonzero(frame["side"].to_numpy() == side)) for side in sorted(set(frame["side"]))]
    traverse(sets, trees[0], trees[-1])
    ids = frame["id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in sets.links], "b": [ids[j] for _, j in sets.links]}, dtype="int64")


def keys_of_texts(texts: pd.Series, similarity: Similarity) -> Iterator[pd.DataFrame]:
    """:func:`keys_of_part` of all texts, in parts of about ``KEYED_CHARS`` characters."""
    part = np.cumsum([len(t or "") for t in texts]) // KEYED_CHARS
    for _, some in texts.groupby(part):
        yield keys_of_part(some, similarity)


def keys_of_part(texts: pd.Series, similarity: Similarity) -> pd.DataFrame:
    """``key`` and ``id`` of every set, each key once: sets of the part that share a key are
    connected to its first one by a key of their own, so common keys stay rare in the shuffle."""
    found, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for text in texts:
        tokens = shingles(text, similarity.words)
        found.append(bucket_keys(tokens, similarity))
        ids.append(np.full(len(found[-1]), set_id(tokens)))
    key, owner = np.concatenate(found), np.concatenate(ids)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    pivot = np.repeat(owner[first], np.diff(np.append(first, len(key))))
    pairs = np.unique(np.stack([owner, pivot], axis=1)[owner != pivot], axis=0).astype(np.uint64)
    own = mixed(mixed(pairs[:, 0]) + pairs[:, 1])
    return pd.DataFrame({
        "key": np.concatenate([key[first], own, own]).view(np.int64),
        "id": np.concatenate([owner[first], *pairs.T.astype(np.int64)])})


def candidate_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """``id`` and ``block`` of every set that shares a key with another; links stay inside blocks."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from keys_of_texts(batch["text"], similarity)

    keyed = texts.select("text").mapInPandas(keys, "key long, id long")
    met = keyed.select("id", F.min("id").over(Window.partitionBy("key")).alias("least")).where("id <> least")
    return connected_components(met.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("component", "block")


def link_blocks(members: DataFrame, texts: DataFrame, folder: str, similarity: Similarity) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets within each block.

    ``members``: ``id``, ``block``, ``n_shingles`` and the document (``doc_id``, ``text_key``)
    that holds the set. A block too large for one task is split: first each part is joined
    with itself, then one set of each group found stands for it, and only groups that are
    still apart are compared part by part.
    """
    spark = members.sparkSession
    text = texts.withColumn("text_key", F.xxhash64("text"))

    def joined(sets: DataFrame, name: str) -> DataFrame:
        """Join the rows of each (block, part); columns id, known, side, doc_id, text_key."""
        held = selection(sets.select("block", "part", "id", "known", "side", "doc_id", "text_key"))
        full = text.join(held, held.doc_id.eqNullSafe(text.doc_id) & (held.text_key == text.text_key)).select("block", "part", "id", "known", "side", "text")
        full.groupBy("block", "part").applyInPandas(lambda frame: join_block(frame, similarity), "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    whole = Window.partitionBy("block")
    split = members.withColumn("parts", F.ceil(F.sum("n_shingles").over(whole) / BLOCK_SHINGLES)).withColumn("part", F.expr("pmod(id, parts)"))
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    links = joined(split.withColumns({"known": F.col("id"), "side": F.lit(0)}), "within")
    large = split.where("parts > 1")
    if large.isEmpty():
        return links

    def grouped(links: DataFrame) -> DataFrame:
        found = connected_components(links)
        return large.join(found, "id", "left").withColumn("known", F.coalesce("component", "id")).drop("component")

    heads = grouped(links).where("id = known").withColumn("parts", F.ceil(F.sum("n_shingles").over(whole) / BLOCK_SHINGLES))
    links = links.union(joined(heads.withColumns({"part": F.expr("pmod(id, parts)"), "side": F.lit(0)}), "heads"))
    apart = grouped(links).withColumn("groups", F.max("known").over(whole) != F.min("known").over(whole)).where("groups")
    other = apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("other <> part")
    across = other.withColumns({"side": F.col("part"), "part": F.least("part", "other") * F.col("parts") + F.greatest("part", "other")})
    return links.union(joined(across, "across"))


def shingle_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Groups of documents connected by links: ``doc_id``, ``n_shingles`` and ``component_id``.

    One row per input row. ``component_id`` is the smallest ``doc_id`` reachable by links,
    the document's own included. Texts without words, and null texts, have no shingles and
    link with nothing. Rows that share an id are documents of their own. Null ids take part,
    but name a group only if it has no other id. An empty table gives no rows; other
    columns are ignored.
    """
    return grouped_texts(docs, similarity).drop("text_key")


def grouped_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """:func:`shingle_groups` with ``text_key``, the ``xxhash64(text)`` of each row."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Of each set only its size and id are held.
            sets = [(len(s), set_id(s)) for s in (shingles(t, similarity.words) for t in batch["text"])]
            yield batch[["doc_id", "text_key"]].assign(n_shingles=[n for n, _ in sets], id=[i for _, i in sets])

    texts.withColumn("text_key", F.xxhash64("text")).mapInPandas(
        describe, "doc_id long, text_key long, n_shingles long, id long").write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    # One document stands for each set, so exact copies are compared once.
    first = F.min_by(F.struct("doc_id", "text_key", "n_shingles"), F.struct(F.col("doc_id").isNull(), "doc_id"))
    sets = described.where("n_shingles > 0").groupBy("id").agg(first.alias("first")).select("id", "first.*")

    candidate_blocks(texts, similarity).join(sets, "id").write.parquet(f"{folder}/members")
    links = link_blocks(spark.read.parquet(f"{folder}/members"), texts, folder, similarity)
    groups = sets.join(connected_components(links), "id", "left").select("id", "doc_id", F.coalesce("component", "id").alias("component"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("id", "component_id")
    return described.join(named, "id", "left").select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One document of each group stays: the one with the smallest id. Columns are those of ``docs``.

    Documents without words stay. Rows are judged one by one, also where they share an id:
    of repeated rows under one id, those of the group's smallest id stay together; rows with
    a null id stay unless their group has another id.
    """
    groups = grouped_texts(docs, similarity).withColumnsRenamed({"doc_id": "group_doc", "text_key": "group_text"})
    gone = selection(groups.where(~F.col("group_doc").eqNullSafe(F.col("component_id"))).select("group_doc", "group_text").distinct())
    return docs.join(gone, docs.doc_id.cast("long").eqNullSafe(gone.group_doc) & (F.xxhash64(docs.text) == gone.group_text), "left_anti")
