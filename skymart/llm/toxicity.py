"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A logistic model over the words of a text, and their beginnings, is fitted to labelled texts. Each text
that names a group also counts with the term swapped for another of its kind, and the
difference of the two scores is penalised: mentioning a group then says little by itself.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import lower_ascii, words

# Terms of one kind, any of which may stand for another in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual", "queer"),
    ("transgender", "cisgender", "trans", "nonbinary"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("black", "white", "asian", "latino", "hispanic", "indigenous", "arab", "african", "european"),
    ("mexican", "chinese", "indian", "american", "russian", "turkish", "polish", "german", "french", "spanish", "nigerian"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("blind", "deaf", "disabled", "autistic"), ("old", "young", "elderly"),
)

# Features are hashed into this many columns.
WIDTH = 1 << 22
BEGINNINGS = (4, 5, 6)

# Standard errors by which a feature's share must differ between the labels to be considered.
SIGNIFICANT = 5


@dataclass(frozen=True)
class Training:
    """``most_texts`` bounds the random sample of labelled texts that the fit takes; it is
    sent to the driver as feature numbers. ``most_features`` are kept, by significance."""

    most_texts: int = 12_000
    most_features: int = 6_000
    swap_penalty: float = 4.0
    sparsity: float = 5e-5
    steps: int = 200
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by feature column; ``seen`` remembers the weighted columns of chunks of text."""

    bias: float
    weights: dict[int, float]
    seen: dict[str, list[int]] = field(default_factory=dict, repr=False, compare=False)

    def score(self, text: str | None) -> float:
        """Probability that the label is 1; an empty text has that of a text without signs."""
        seen, signs = self.seen, set()
        if len(seen) > 500_000:
            seen.clear()
        for chunk in set(lower_ascii(text or "").replace("\n", " ").split(" ")):
            found = seen.get(chunk)
            if found is None:
                found = seen[chunk] = [c for w in chunk.split() for c in word_columns(bare(w)) if c in self.weights]
            if found:
                signs.update(found)
        return 1 / (1 + math.exp(-self.bias - sum(self.weights[c] for c in sorted(signs))))


def bare(word: str) -> str:
    """A word in lower case without signs around it."""
    return word.lower().strip("\"'.,;:!?()[]{}<>#*$%&|-_“”„«»…")


def word_columns(word: str) -> list[int]:
    """Columns of a word and of its beginnings, which related forms share."""
    parts = [word, *[f"{word[:n]}~" for n in BEGINNINGS if len(word) > n]]
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) % WIDTH for part in parts]


def text_columns(found: set[str]) -> np.ndarray:
    return np.array(sorted({c for w in found for c in word_columns(w)}), np.int32)


def fit(texts: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, training: Training) -> ToxicityModel:
    """Fit the model to feature columns of texts, and of the same texts with groups swapped.

    Minimises the logistic loss, plus the absolute weights (so that few features stay), plus
    ``swap_penalty`` times the squared change of the score under a swap. Without texts of
    both labels only the bias is fitted.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(prior, {})
    flat, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    bad = np.bincount(flat[toxic[owner] == 1], minlength=WIDTH)
    good = np.bincount(flat[toxic[owner] == 0], minlength=WIDTH)
    n_bad, n_good = toxic.sum(), len(toxic) - toxic.sum()
    rate = (bad + good) / len(toxic)
    deviation = np.abs(bad / n_bad - good / n_good) / np.sqrt(np.maximum(rate * (1 - rate), 1e-12) * (1 / n_bad + 1 / n_good))
    deviation[bad + good < 2] = 0
    columns = np.sort(np.argsort(-deviation, kind="stable")[: training.most_features])
    columns = columns[deviation[columns] > SIGNIFICANT]
    if not len(columns):
        return ToxicityModel(prior, {})

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values = np.concatenate([np.zeros(0, np.int32), *rows])
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        return row[columns[at] == values], at[columns[at] == values]

    row, col = matrix(texts)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    first, second = matrix([texts[i] for i in pairs]), matrix([swapped[i] for i in pairs])
    swap_row, swap_col = (np.concatenate(x) for x in zip(first, second, strict=True))
    sign = np.concatenate([np.ones(len(first[0])), -np.ones(len(second[0]))])

    n, k = len(texts), len(columns)
    weights, bias, ahead, momentum = np.zeros(k), prior, np.zeros(k), 1.0
    # A bound of the loss's curvature gives a step size that always descends.
    width = np.bincount(row, minlength=n)
    curvature = np.bincount(col, weights=width[row], minlength=k) / (4 * n)
    if pairs:
        swap_width = np.bincount(swap_row, minlength=len(pairs))
        curvature += 2 * training.swap_penalty * np.bincount(swap_col, weights=swap_width[swap_row], minlength=k) / len(pairs)
    size = 1 / np.maximum(curvature, 1e-6)
    for _ in range(training.steps):
        logit = bias + np.bincount(row, weights=ahead[col], minlength=n)
        error = 1 / (1 + np.exp(-logit)) - toxic
        gradient = np.bincount(col, weights=error[row], minlength=k) / n
        if pairs:
            change = np.bincount(swap_row, weights=sign * ahead[swap_col], minlength=len(pairs))
            gradient += 2 * training.swap_penalty * np.bincount(swap_col, weights=sign * change[swap_row], minlength=k) / len(pairs)
        moved = ahead - size * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - size * training.sparsity, 0)
        bias -= error.mean() * 2
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / after * (new - weights), new, after
    kept = weights != 0
    return ToxicityModel(float(bias), dict(zip(columns[kept].tolist(), weights[kept].tolist(), strict=True)))


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit to the labelled texts (``doc_id``, ``toxic``), or a random ``most_texts`` of them.

    Null labels and texts do not count. The sample is small by its bound, so its ids are
    sent to all tasks and documents are scanned without a shuffle.
    """
    sample = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    sample = sample.groupBy("labelled").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("labelled"), "labelled").limit(training.most_texts)
    swaps = {term: group[(i + 1) % len(group)] for group in training.groups for i, term in enumerate(group)}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [{b for w in words(t) if (b := bare(w))} for t in batch["text"]]
            yield pd.DataFrame({
                "labelled": batch["labelled"], "toxic": batch["toxic"], "columns": [text_columns(f).tobytes() for f in found],
                "swapped": [text_columns({swaps.get(w, w) for w in f}).tobytes() if not swaps.keys().isdisjoint(f) else None for f in found]})

    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    rows = held.select("labelled", "toxic", "text").mapInPandas(describe, "labelled long, toxic int, columns binary, swapped binary")
    rows = rows.toPandas().sort_values(["labelled", "columns"], ignore_index=True)
    return fit(
        [np.frombuffer(c, np.int32) for c in rows["columns"]], [None if s is None else np.frombuffer(s, np.int32) for s in rows["swapped"]],
        rows["toxic"].to_numpy(np.int64), training)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; the text alone decides. Null texts count as empty."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
