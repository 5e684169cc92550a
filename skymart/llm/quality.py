"""Quality rules judged together with the record of a document's host.

Rule failures are counted by host; each host's failure rate is shrunk towards the
corpus by a beta prior fitted to all hosts, and hosts that mostly fail are rejected
with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import WHITE_SPACE, runs, word_hashes, words
from skymart.sources.tables import new_work_dir

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
STAT_SCHEMA = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rules:
    """Limits per document, and the shrunk failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_share: float = 0.2
    max_symbols_per_word: float = 0.1
    max_host_failure: float = 0.5


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words inside repeated 5-word windows."""
    text = text or ""
    found = words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = runs(word_hashes().of(found), REPEAT_WINDOW)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = 0
    if len(again):
        covered = np.zeros(len(found) + 1, np.int64)
        at = np.flatnonzero(np.isin(windows, again))
        np.add.at(covered, at, 1)
        np.add.at(covered, at + REPEAT_WINDOW, -1)
        repeated = int((np.cumsum(covered[:-1]) > 0).sum())
    return len(found), sum(map(len, found)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def judge_documents(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """Counts and verdict of every document: one row per input row.

    ``base_failed``: too few words or too many repeated ones. ``failed``: that, or too many
    symbols. ``host_rate`` is the host's shrunk rate of ``failed``; ``kept`` is true where
    neither the document failed nor its host is rejected. Null texts have no words and fail;
    rows with a null host form a host of their own; an empty table gives no rows.

    The counts are written to the shared working folder once and used twice; hosts are
    aggregated before they are shuffled, so a host with most of the rows is no burden.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = pd.DataFrame([text_stats(t) for t in batch["text"]], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")
            yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), stats], axis=1)

    folder = new_work_dir(docs.sparkSession, "quality")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text").mapInPandas(count, STAT_SCHEMA).write.parquet(folder)
    base_failed = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    judged = (
        docs.sparkSession.read.schema(STAT_SCHEMA).parquet(folder)
        .withColumn("base_failed", base_failed)
        .withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words")))
    )
    rates = host_rates(judged).withColumnRenamed("host", "judged_host")
    return judged.join(rates, judged.host.eqNullSafe(rates.judged_host), "left").drop("judged_host").withColumn(
        "kept", ~F.col("failed") & (F.col("host_rate") <= rules.max_host_failure))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host_rate`` per ``host``: its share of ``failed`` rows, shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all rows; its weight follows from how much the
    hosts' rates vary beyond what chance gives (method of moments), from 1 to 10,000 rows.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    total = hosts.agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"))
    # Between-host variance by the usual one-way estimator, then the beta weight it implies.
    mean = F.col("bad") / F.col("n")
    within = (F.col("bad") - F.col("spread")) / F.greatest(F.col("n") - F.col("hosts"), F.lit(1))
    between = (F.col("spread") - F.col("bad") * mean - (F.col("hosts") - 1) * within) / F.greatest(F.col("n") - F.col("squares") / F.col("n"), F.lit(1))
    weight = F.least(F.greatest(F.coalesce(F.when(between > 0, mean * (1 - mean) / between - 1), F.lit(1e4)), F.lit(1.0)), F.lit(1e4))
    prior = total.select(mean.alias("mean"), weight.alias("weight")).first()
    mean, weight = prior["mean"] or 0.0, prior["weight"] or 1.0
    return hosts.select("host", ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))
