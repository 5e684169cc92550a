"""Quality scores from a kernel model over a few statistics of each text.

Random Fourier features (cosines of random projections) approximate a Gaussian kernel, so a
linear ridge regression on them draws curved borders. Its normal equations are sums over
labelled texts and are added up by Spark; isotonic regression then turns the raw scores into shares of
good texts.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.sources.tables import new_work_dir

# Kinds of bytes whose shares of a text are among its statistics.
BYTE_KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t\r", "line": "\n", "stop": ".?", "comma": ",;:",
    "shout": "!", "symbol": "#*$%&|<>@=+_^~/\\{}[]()", "quote": "\"'"}
_KINDS = np.array([[b in kind.encode() for b in range(256)] for kind in BYTE_KINDS.values()], np.float64).T

STATISTICS = [
    "log_chars", "log_words", "chars_per_word", "distinct_words", "repeats_next", "distinct_lines", "log_words_per_line",
    *BYTE_KINDS, "not_ascii"]
STATS_SCHEMA = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)


def statistics(text: str | None) -> list[float]:
    """Length, repetition and shares of kinds of characters; null counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(len(words), 1)
    counts = np.bincount(data, minlength=256)
    return [
        math.log1p(len(text or "")), math.log1p(len(words)), math.log1p(len(data) / n),
        math.log((len(set(words)) + 1) / (len(words) + 1)), sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), math.log1p(len(words) / len(lines)),
        *np.sqrt(counts @ _KINDS / max(len(data), 1)), math.sqrt(counts[128:].sum() / max(len(data), 1))]


@dataclass(frozen=True)
class Kernel:
    """``features`` cosines approximate a Gaussian kernel whose ``width`` is in standard deviations
    of the statistics; ``ridge`` is the penalty per labelled text. ``bins`` raw scores are told apart."""

    features: int = 512
    width: float = 6.0
    ridge: float = 1e-5
    bins: int = 2000
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """``raw`` and ``share``: raw regression scores in ascending order, and what part of such texts is good."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """A constant and the cosines of each row's random projections."""
        near = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.hstack([np.ones((len(stats), 1)), np.cos(near @ self.directions + self.phases)])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.share)


def rising(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Shares good / total by bin, pooled with neighbours wherever they would fall."""
    blocks: list[list[float]] = []
    for n, k in zip(total.tolist(), good.tolist(), strict=True):
        blocks.append([n, k, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(bins), k / n) for n, k, bins in blocks])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row's whole text, written to the shared working folder once."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = pd.DataFrame([statistics(text) for text in batch["text"]], columns=STATISTICS, dtype="float64")
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), stats], axis=1)

    folder = new_work_dir(docs.sparkSession, "statistics")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(describe, STATS_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(STATS_SCHEMA).parquet(folder)


def normal_equations(labelled: DataFrame, model: QualityModel, parts: int = 8) -> np.ndarray:
    """Products of all features and the label, summed over all rows: one matrix.

    Every task sums its rows, ``parts`` tasks sum those matrices, and the driver the rest.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            rows = np.hstack([model.features(batch[STATISTICS].to_numpy()), batch[["good"]].to_numpy(np.float64)])
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(one) for batch in batches for one in batch["sums"])
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = labelled.mapInPandas(products, "sums binary").repartition(parts).mapInPandas(summed, "sums binary").collect()
    size = len(model.phases) + 2
    return sum((np.frombuffer(row.sums) for row in sums), np.zeros(size * size)).reshape(size, size)


def train(stats: DataFrame, labels: DataFrame, kernel: Kernel = Kernel()) -> QualityModel:
    """Fit to all labelled texts (``doc_id``, ``quality`` 0 or 1); null ids and labels do not count.

    Of several labels of one id the highest holds. Without any label all texts score 0.5.
    """
    marks = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("good"))
    labelled = stats.join(marks, "doc_id")
    moments = stats.agg(*[F.avg(name) for name in STATISTICS], *[F.stddev_pop(name) for name in STATISTICS]).first()
    centre, scale = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    draw = np.random.default_rng(kernel.seed)
    directions = draw.normal(size=(len(STATISTICS), kernel.features)) / kernel.width
    blank = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0), directions, draw.uniform(0, 2 * np.pi, kernel.features), np.zeros(kernel.features + 1), np.zeros(1), np.full(1, 0.5))

    products = normal_equations(labelled, blank)
    n = products[0, 0]
    if not n:
        return blank
    weights = np.linalg.solve(products[:-1, :-1] + kernel.ridge * n * np.eye(kernel.features + 1), products[:-1, -1])
    fitted = replace(blank, weights=weights)

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(fitted.features(batch[STATISTICS].to_numpy()) @ weights, -0.5, 1.5)
            yield pd.DataFrame({"bin": np.round((raw + 0.5) / 2 * kernel.bins).astype(np.int64), "good": batch["good"]})

    counts = labelled.mapInPandas(bins, "bin long, good int").groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")).toPandas().sort_values("bin")
    return replace(fitted, raw=counts["bin"].to_numpy() / kernel.bins * 2 - 0.5, share=rising(counts["n"].to_numpy(), counts["good"].to_numpy()))


def score_documents(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the share of good texts among such) of every row of statistics."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch[STATISTICS].to_numpy())})

    return stats.mapInPandas(score, "doc_id long, score double")
