"""Personal data in texts: fixed patterns, plus a conditional random field over word shapes."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm import crf, personal_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("phone", "id", "secret")
LABELS = ("other", *FIELD_KINDS)

# An address ends at its domain; what may stand before the @ is taken back to its start.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# Lines that can hold a value: all values have digits, but for secrets set with one of these words.
SECRET_WORDS = ("passw", "passphrase", "secret", "token", "credential", "api_key", "api key", "apikey")
HOLDS_VALUE = re.compile("|".join(("[0-9]", *SECRET_WORDS)), re.IGNORECASE)
SET = re.compile(r"\w=\W*\w")
WORD = re.compile(r"\S+")
RUNS = (re.compile("[A-Z]+"), re.compile("[^\\W\\dA-Z_]+"), re.compile("[0-9]"))

SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int,found_by:string>>"


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits), 1))
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses, internet addresses, payment cards and international phone numbers, by kind.

    In each kind matches are taken from the left and do not overlap; those that fail the
    check of their values are dropped. Work is linear in the length of the text.
    """
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at - len(before := text[last:at]) + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append(("email", start, found.end()))
        last = found.end() if found else at + 1
        at = text.find("@", last)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 16 <= m.end() - m.start() <= 37 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


@functools.lru_cache(maxsize=100_000)
def shape(word: str) -> tuple[str, ...]:
    """Features of a word by itself: its shape with digits kept apart and joined, and its make-up."""
    core = word.strip("\"'.,;:!?()[]")
    exact = core
    for pattern, sign in zip(RUNS, "Aa9", strict=True):
        exact = pattern.sub(sign, exact)
    digits = exact.count("9")
    size = "0-5" if len(core) < 6 else "6-11" if len(core) < 12 else "12-"
    kind = "none" if not digits else "all" if core.isdigit() else "signs" if not any(c.isalpha() for c in core) else "mixed"
    out = [f"digits {kind}", f"digits {kind} {size}", f"short {re.sub('9+', '9', exact)[:12]}"]
    if kind == "mixed":
        out.append(f"begins {core[:4]}")
    return (*out, f"shape {exact}") if len(exact) <= 16 else tuple(out)


@functools.lru_cache(maxsize=100_000)
def name(word: str) -> str:
    return word.strip("\"'.,;:!?()[]").lower()[:24]


def features(words: list[str]) -> list[list[str]]:
    names = ["", "", *map(name, words), ""]
    shapes = [(), *map(shape, words), ()]
    return [
        ["any", *shapes[i + 1], f"after {names[i + 1]}", f"two after {names[i]}", *(f"left {s}" for s in shapes[i][:2]), *(("set",) if i and words[i - 1][-1] in ":=" else ()), *(f"right {s}" for s in shapes[i + 2][:2])]
        for i in range(len(words))]


@functools.lru_cache(maxsize=1)
def value_model() -> crf.LinearChain:
    """The field trained on the labelled sentences."""
    sequences, labels = [], []
    for sentence in personal_texts.SENTENCES:
        words, own = [], []
        for part in re.split(r"(\[\w+:[^\]]*\]\S*)", sentence):
            kind = re.match(r"\[(\w+):(.*)\](\S*)$", part)
            found = (kind[2] + kind[3] if kind else part).split()
            words += found
            own += [kind[1] if kind else "other"] * len(found)
        sequences.append(features(words))
        labels.append(own)
    return crf.train(sequences, labels, LABELS)


def field_spans(texts: list[str], model: crf.LinearChain, taken: list[list[tuple[str, int, int]]] | None = None) -> list[list[tuple[str, int, int]]]:
    """Phone numbers in national formats, identity numbers and secrets, for each text.

    The sequences are the lines with a digit or a word for secrets; the words of a line are
    labelled together. Neighbours with one label form a span, without the punctuation around
    it. Only a secret may lack digits, as one word that is set by ``:`` or ``=``. Words that touch a span of ``taken`` are left out of
    secrets and identity numbers; a phone number that touches one is left out whole.
    """
    taken = taken or [[] for _ in texts]
    lines = []
    for i, text in enumerate(texts):
        start, lower = 0, text.lower()
        holds_value = HOLDS_VALUE if any(word in lower for word in SECRET_WORDS) else DIGIT
        while sign := holds_value.search(text, start):
            begin = text.rfind("\n", start, sign.start()) + 1 or start
            start = text.find("\n", sign.start()) + 1 or len(text) + 1
            lines.append((i, list(WORD.finditer(text, begin, start - 1))))
    scores = [np.array([model.scores(f) for f in features([m[0] for m in words])]).reshape(-1, len(LABELS)) for _, words in lines]
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (i, words), labels in zip(lines, model.decode(scores), strict=True):
        if not labels.any():
            continue
        labels = without_taken(words, labels, taken[i])
        for k in np.flatnonzero(labels == LABELS.index("secret")):
            if not (DIGIT.search(words[k][0]) or SET.search(words[k][0]) or k and words[k - 1][0][-1] in ":="):
                labels[k] = 0
        edges = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:], strict=False):
            if labels[a]:
                start, end = words[a].start(), words[b - 1].end()
                found = texts[i][start:end]
                start += len(found) - len(found.lstrip("\"'.,;:!?["))
                end -= len(found) - len(found.rstrip("\"'.,;:!?]"))
                if start < end and (LABELS[labels[a]] == "secret" or DIGIT.search(texts[i], start, end)):
                    out[i].append((LABELS[labels[a]], start, end))
    return out


def without_taken(words: list[re.Match], labels: np.ndarray, taken: list[tuple[str, int, int]]) -> np.ndarray:
    """``labels`` with those of words inside ``taken`` spans removed, and of phone numbers around them."""
    if not taken:
        return labels.copy()
    starts, ends = np.array([m.span() for m in words]).T
    touched = np.zeros(len(words), bool)
    for _, start, end in taken:
        touched[np.searchsorted(ends, start, side="right") : np.searchsorted(starts, end)] = True
    run = np.cumsum(np.diff(labels, prepend=-1) != 0)
    phones = np.isin(run, run[touched]) & (labels == LABELS.index("phone"))
    return np.where(touched | phones, 0, labels)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, found_by) for every row.

    ``found_by`` is ``pattern`` or ``field``; positions count code points, ends exclusive.
    Spans of the field share no word with one of a pattern. Spans are ordered by kind
    (email, ip, card, phone, id, secret), then start. Null and empty texts have none;
    repeated rows are each reported; other columns are ignored.
    """
    model = value_model()
    order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, "id", "secret"))}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            patterns, out = [pattern_spans(t) for t in texts], []
            for fixed, more in zip(patterns, field_spans(texts, model, patterns), strict=True):
                spans = [(*s, "pattern") for s in fixed] + [(*s, "field") for s in more]
                out.append([dict(zip(("kind", "start", "end", "found_by"), s, strict=True)) for s in sorted(spans, key=lambda s: (order[s[0]], s[1]))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": out})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(find, f"doc_id long, spans {SPAN_SCHEMA}")
