"""Kernel quality scores: held-out accuracy on made-up texts, calibration, and odd tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from skymart.llm import kernel_quality as kq


def texts(n: int, seed: int):
    """Made-up texts: sentences, and four kinds of junk."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        sentences = " ".join(w.capitalize() + "." if k % 9 == 0 else w for k, w in enumerate(words))
        junk = [sentences.upper().replace(".", "!!"), " ".join(words[:1] * len(words)), " | ".join(words), " ".join(w + rng.choice(["###", "$$$"]) for w in words)]
        good = i % 5 > 0
        yield i, sentences if good else junk[i // 5 % 4], int(good)


def test_scores_separate_held_out_texts(spark):
    rows = list(texts(600, 1))
    docs = spark.createDataFrame([(i, text, 0.5) for i, text, _ in rows] + [(None, "no id", 0.1), (1000, None, 0.1), (1001, "", 0.1)], "doc_id long, text string, score double").repartition(5)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 3] + [(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    stats = kq.text_statistics(docs)
    got = {r.doc_id: r.score for r in kq.score_documents(stats, kq.train(stats, labels)).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001]
    held = [(got[i] >= 0.5) == bool(good) for i, _, good in rows if not i % 3]
    assert np.mean(held) > 0.97


def test_summed_equations_equal_those_of_the_whole_table(spark):
    stats = kq.text_statistics(spark.createDataFrame([(i, t) for i, t, _ in texts(80, 2)], "doc_id long, text string").repartition(7))
    labelled = stats.withColumn("good", (F.col("doc_id") % 2).cast("int"))
    draw = np.random.default_rng(0)
    k = len(kq.STATISTICS)
    model = kq.QualityModel(np.zeros(k), np.ones(k), draw.normal(size=(k, 6)), np.zeros(6), np.zeros(7), np.zeros(1), np.zeros(1))
    table = labelled.toPandas()
    rows = np.hstack([model.features(table[kq.STATISTICS].to_numpy()), table[["good"]].to_numpy()])
    assert np.allclose(kq.normal_equations(labelled, model, parts=3), rows.T @ rows)


def test_rising_shares_are_the_best_rising_fit():
    rng = np.random.default_rng(4)
    for _ in range(50):
        n = rng.integers(1, 9, 12)
        good = rng.binomial(n, 0.5)
        fit = kq.rising(n, good)
        # The known closed form: the largest of the least means over all intervals around a bin.
        best = [max(min(good[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
        assert np.allclose(fit, best)


def test_without_labels_or_texts(spark):
    none, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    stats = kq.text_statistics(none)
    assert kq.score_documents(stats, kq.train(stats, labels)).count() == 0
    stats = kq.text_statistics(spark.createDataFrame([(1, "text")], "doc_id long, text string"))
    assert [tuple(r) for r in kq.score_documents(stats, kq.train(stats, labels)).collect()] == [(1, 0.5)]
