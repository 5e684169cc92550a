"""Fill-in-the-middle examples against plain Python slicing of the same texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F
from skymart.llm import infill

TEXTS = [
    "", None, "a", "Plain text of a few words.", "öäü €uro 𝄞 music\n\nand lines\r\n", "holds <S> already", "ends in <P", "<", "S> opens",
    "﷐﷑ rare characters", "\x00 control \x1f", "x" * 300_000, "long word " * 20_000]


def expected(doc_id, text, pattern, how):
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    a, b = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle = "".join(units[:a]), "".join(units[a:b])
    suffix = text[len(prefix) + len(middle) :]
    if not n or re.search("<[PSM]>", text) or third % 100 >= 100 - how.plain_percent:
        return n, "plain", None, None, text
    if fourth % 100 < how.suffix_first_percent:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("how", [infill.Infill(), infill.Infill(unit=r"[ \n]*[^ \n]+", plain_percent=0, suffix_first_percent=50, seed=9)])
def test_examples_equal_plain_slices_and_restore_the_text(spark, how):
    rows = [(i * 7 + j, text) for j in range(4) for i, text in enumerate(TEXTS)] + [(None, "no id"), (5, "same"), (5, "same")]
    docs = spark.createDataFrame([(*row, "p", 1) for row in rows], "doc_id long, text string, form string, n int").repartition(3)
    got = infill.fill_in_middle(docs, how).withColumn("again", infill.restored()).collect()
    pattern = how.unit.replace("(?s:.)", r"[\s\S]")
    want = [(i, *expected(i, text, pattern, how), text or "") for i, text in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_examples(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).where(F.lit(True)).count() == 0
