"""Removing repeated lines across a corpus, equal ones and those few word edits apart.

A line one word edit away from another equals it after deleting at most one word from
either. Every line emits its deletion variants as hashed keys; lines that share one meet,
the edit distance of each pair found is checked, and the earliest line stays.

Long lines may differ in more words. Between so few edits some run of ``RUN`` words stays
whole, and the least hash among the shorter runs within it is the same in both lines. Lines
that share such a mark meet.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.selection import selection
from skymart.llm.words import MIX, MIX2, WHITE_SPACE, lower_ascii, mixed, words
from skymart.sources.tables import new_work_dir

HALVES = ("half_0", "half_1", "half_2", "half_3")
LINE_SCHEMA = "doc_id long, text_key long, line_no long, n_words long, n_long long, line long, " + ", ".join(f"{h} long" for h in HALVES) + ", marks array<long>"

NEW_LINE = ord("\n")
BLANK = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))
INVERSE, INVERSE2 = (pow(int(m), -1, 1 << 64) for m in (MIX, MIX2))

# Words of a run that two long lines share, and of the runs in it that are hashed.
RUN, MARK = 13, 7

HASHED_BYTES = 100_000


@dataclass(frozen=True)
class LineRules:
    """Lines under ``min_words`` go only with the rest of their document; one edit is allowed from
    ``min_edit_words`` on, and one for every ``words_per_edit`` words of the shorter line."""

    min_words: int = 5
    min_edit_words: int = 10
    words_per_edit: int = 20

    def __post_init__(self):
        # With e edits in e * words_per_edit words, the longest run left is shortest for e = 2.
        if (2 * self.words_per_edit - 2 + 2) // 3 < RUN:
            raise ValueError(f"words_per_edit is too small for lines to share {RUN} words")


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))


def powers(base: int, count: int) -> np.ndarray:
    """1, ``base``, its square... modulo 2 ** 64; tables of common sizes are kept."""
    return _powers(base, 1 << max(count - 1, 1).bit_length())[:count]


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and where it begins.

    A word's hash is a sum over its bytes times powers, so prefix sums give those of all words.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.diff(BLANK[data].astype(np.int8), prepend=1, append=1)
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.append(np.uint64(0), np.add.accumulate(BYTE_HASHES[data] * powers(int(MIX2), len(data))))
    return mixed((sums[end] - sums[start]) * powers(INVERSE2, len(data) + 1)[start]), start


def prefix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Order-sensitive hashes of the first 0, 1, 2... words: sums of words times powers."""
    return np.append(np.uint64(0), np.add.accumulate(hashes * powers(int(MIX), len(hashes))))


def line_table(texts: list[str], rules: LineRules) -> pd.DataFrame:
    """Every line with words, with the position of its text: ``line`` identifies its words,
    ``n_long`` counts the lines of its text that have ``min_words`` or more.

    ``half_0`` to ``half_3`` are keys of which lines one edit apart share at least one: the
    edit leaves either the first half or the rest unchanged, where halves are those of the
    shorter line, which is this line itself or one with a word less.
    """
    data = b"\n".join([text.encode("utf-8", "surrogatepass") for text in texts])
    hashes, at = hashed_words(data)
    # Lines of all texts are numbered on; each word knows its own.
    line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == NEW_LINE), at)
    start = np.flatnonzero(np.diff(line, prepend=-1))
    end = np.append(start[1:], len(line))[: len(start)]
    before = np.cumsum([0, *[text.count("\n") + 1 for text in texts]])
    owner = np.searchsorted(before, line[start], "right") - 1
    numbers, size = line[start] - before[owner], end - start
    # Prefix sums over all words give the hash of any run of them at once.
    sums, back = prefix_hashes(hashes), powers(INVERSE, len(hashes) + 1)
    table = {"text": owner, "line_no": numbers, "n_words": size, "n_long": np.bincount(owner, size >= rules.min_words, len(texts))[owner].astype(np.int64), "line": run_ids(sums, back, start, end)}
    for i, (shorter, side) in enumerate(((1, 0), (1, 1), (0, 0), (0, 1))):
        whole = size - shorter
        first, last = (end - (whole - whole // 2), end) if side else (start, start + whole // 2)
        salt = mixed((2 * whole + side).astype(np.uint64))
        table[f"half_{i}"] = mixed(run_ids(sums, back, first, last).view(np.uint64) + salt).view(np.int64)
    table["marks"] = line_marks(sums, back, start, np.where(size >= 2 * rules.words_per_edit, end, start))
    return pd.DataFrame(table)


def line_marks(sums: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """For each line the least hash within every run of ``RUN`` words."""
    none = np.zeros(0, np.int64)
    if len(sums) <= RUN:
        return [none] * len(start)
    at = np.arange(len(sums) - MARK)
    hashes = run_ids(sums, back, at, at + MARK)
    least = np.lib.stride_tricks.sliding_window_view(hashes, RUN - MARK + 1).min(axis=1)
    # Neighbouring runs mostly share their least hash, which counts once; every line starts anew.
    new = np.diff(least, prepend=least[0]) != 0
    new[start[end - start >= RUN]] = True
    places = np.flatnonzero(new)
    first, last = np.searchsorted(places, start), np.searchsorted(places, end - RUN + 1)
    marks = least[places]
    return [marks[a:b] if b > a else none for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def run_ids(sums: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * back[start]).view(np.int64)


def deletion_variants(hashes: np.ndarray) -> np.ndarray:
    """Identity of the line without its first, second... word, as :func:`line_table` gives it."""
    before = prefix_hashes(hashes)
    moved = prefix_hashes(hashes[1:])
    return mixed(before[:-1] + moved[-1] - moved).view(np.int64)


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether two word sequences differ by at most one inserted, deleted or replaced word."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced words lead from ``a`` to ``b`` (hashes of words)."""
    if abs(len(a) - len(b)) > most:
        return False
    # Many near lines differ in replaced words only.
    if len(a) == len(b) and np.count_nonzero(a != b) <= most:
        return True
    # Each edit changes at most two of the counts of words by hash, by one.
    if np.abs(word_counts(a, 12) - word_counts(b, 12)).sum() > 2 * most:
        return False
    # Where words differ on each diagonal, and how far into ``a`` it gets with so many edits.
    differ: dict[int, np.ndarray] = {}
    reach: dict[int, int] = {}
    for edits in range(most + 1):
        further = {}
        for d in range(-edits, edits + 1):
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -2), reach.get(d + 1, -2) + 1) if edits else 0
            end = min(len(a), len(b) - d)
            i = min(i, end)
            if i < 0 or i + d < 0:
                continue
            if d not in differ:
                start = max(0, -d)
                differ[d] = np.append(np.flatnonzero(a[start:end] != b[start + d : end + d]) + start, end)
            further[d] = int(differ[d][np.searchsorted(differ[d], i)])
        reach = further
        if reach.get(len(b) - len(a), -1) >= len(a):
            return True
    return False


def word_counts(hashes: np.ndarray, bits: int = 6) -> np.ndarray:
    """Numbers of words by the first bits of their hash."""
    return np.bincount((hashes >> (8 * hashes.itemsize - bits)).astype(np.int64), minlength=1 << bits)


def line_words(line: str) -> list[str]:
    return words(lower_ascii(line))


def line_hashes(lines: Iterable[str]) -> Iterator[np.ndarray]:
    """The hashes of each line's words; lines are hashed together, about ``HASHED_BYTES`` at once."""
    held: list[bytes] = []
    size = 0
    for line in lines:
        held.append(line.encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= HASHED_BYTES:
            yield from _line_hashes(held)
            held, size = [], 0
    if held:
        yield from _line_hashes(held)


def _line_hashes(lines: list[bytes]) -> list[np.ndarray]:
    hashes, at = hashed_words(b"\n".join(lines))
    return np.split(hashes, np.searchsorted(at, np.cumsum([len(line) + 1 for line in lines[:-1]])))


def shortened(hashes: np.ndarray) -> np.ndarray:
    """32-bit hashes, which take less room than the words."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def short_hashes(line: str) -> np.ndarray:
    return shortened(next(line_hashes([line])))


def repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The lines that earlier ones repeat, by document: ``doc_id``, ``text_key`` and ``gone``,
    their numbers. A short line is among them if an earlier document has the same and no
    longer line of its own document stays: copies leave no stub, other texts keep their headings.

    Lines are compared as words, A-Z lower-cased. Earlier is the smaller (``doc_id``,
    ``text_key``, ``line_no``); a null id comes first. ``text_key`` is ``xxhash64(text)``, so
    repeated rows under one id count as one document.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.iloc[at : at + 250]
                table = line_table([t or "" for t in part["text"]], rules)
                own = part[["doc_id", "text_key"]].iloc[table.pop("text")].reset_index(drop=True)
                yield pd.concat([own.astype({"doc_id": "Int64"}), table], axis=1)

    # Hashes hardly repeat within a file, so a dictionary of them only costs time.
    texts.mapInPandas(split, LINE_SCHEMA).write.option("parquet.enable.dictionary", "false").parquet(f"{folder}/lines")
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/lines")
    place = F.struct("doc_id", "text_key", "line_no")
    keys = F.when(F.col("n_words") >= rules.min_edit_words, F.struct(*HALVES))
    first = lines.groupBy("line").agg(F.min(F.struct(place.alias("first"), keys.alias("halves"))).alias("held"), F.count(F.lit(1)).alias("n")).select("line", "held.*", "n")
    # Every step below needs them.
    first.write.parquet(f"{folder}/first")
    first = spark.read.schema(first.schema).parquet(f"{folder}/first")

    # Lines that share half their words with another line; only these can have a near one.
    halves = first.where("halves is not null").select("line", F.explode(F.array(*[f"halves.{h}" for h in HALVES])).alias("half"))
    halves = halves.repartition("half")  # hardly any repeats, so counting before the exchange would not pay
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    halved = halves.join(shared, "half").select("line", F.lit(True).alias("halved"))

    # Long lines that share a mark with another line.
    marks = lines.select("line", F.explode("marks").alias("mark"))
    common = marks.groupBy("mark").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("mark")
    marks.join(selection(common), "mark").distinct().join(first.select("line", "first"), "line").write.parquet(f"{folder}/marks")
    marked = spark.read.parquet(f"{folder}/marks")

    likely = halved.union(marked.select("line", F.lit(False))).groupBy("line").agg(F.max("halved").alias("halved"))
    content = line_contents(first.select("line", "first").join(likely, "line"), texts, folder)
    near = near_lines(content.where("halved").drop("halved"), folder).select("line")
    near = near.union(near_long_lines(marked, content.select("line", "content"), folder, rules)).distinct().withColumn("near", F.lit(True))

    # A line that comes once and has no near one repeats nothing.
    verdict = first.select("line", "first", "n").join(near, "line", "left").where("n > 1 or near").drop("n")
    again, short = ~F.col("place").eqNullSafe(F.col("first")), F.col("n_words") < rules.min_words
    elsewhere = ~(F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place.text_key") == F.col("first.text_key")))
    repeated = lines.select("line", place.alias("place"), "n_words", "n_long").join(verdict, "line").where(
        F.when(short, elsewhere).otherwise(again | F.col("near").isNotNull()))
    by_document = repeated.groupBy("place.doc_id", "place.text_key").agg(
        F.collect_set(F.when(~short, F.col("place.line_no"))).alias("long"), F.collect_set(F.when(short, F.col("place.line_no"))).alias("short"), F.max("n_long").alias("n_long"))
    gone = F.when(F.size("long") == F.col("n_long"), F.concat("long", "short")).otherwise(F.col("long"))
    return by_document.select("doc_id", "text_key", gone.alias("gone")).where(F.size("gone") > 0)


def line_contents(likely: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """``likely`` (``line``, ``first``, ``halved``) with the ``content`` of each line."""
    wanted = likely.groupBy("first.doc_id", "first.text_key").agg(F.collect_list(F.struct("line", "first", "halved")).alias("wanted"))
    wanted = selection(wanted.withColumnsRenamed({"doc_id": "d", "text_key": "k"}), "wanted")
    content = texts.join(wanted, texts.doc_id.eqNullSafe(F.col("d")) & (texts.text_key == F.col("k")))
    # Texts are split before their lines are taken, not again for each of them.
    content = content.select(F.split("text", "\n").alias("lines"), "wanted").select("lines", F.explode("wanted").alias("w"))
    content = content.select("w.line", "w.first", "w.halved", F.expr("lines[w.first.line_no]").alias("content")).dropDuplicates(["line"])
    content.write.parquet(f"{folder}/content")
    return likely.sparkSession.read.schema(content.schema).parquet(f"{folder}/content")


def near_lines(content: DataFrame, folder: str) -> DataFrame:
    """``line`` and ``earlier`` for each line (``line``, ``first``, ``content``) that has a line
    one word edit away at an earlier place; ``earlier`` is the first such line.

    Lines that share a variant without the same word place differ in that word only, so the
    first of them serves all. Otherwise one line is the other without a word. Each group of
    variants thus needs its earliest lines, never its pairs.
    """
    spark = content.sparkSession

    def vary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The line itself, and each variant with the place of its missing word."""
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                variants = [deletion_variants(h) for h in line_hashes(part["content"])]
                counts = np.array([len(v) for v in variants])
                places = np.concatenate([np.arange(n) for n in counts])
                row = np.concatenate([np.arange(len(part)), np.repeat(np.arange(len(part)), counts)])
                found = pd.DataFrame({"variant": np.concatenate([part["line"].to_numpy(), *variants]), "place": np.append(np.full(len(part), -1), places)})
                yield pd.concat([found, part[["line", "doc_id", "text_key", "line_no"]].astype({"doc_id": "Int64"}).iloc[row].reset_index(drop=True)], axis=1)

    schema = "variant long, place int, line long, doc_id long, text_key long, line_no long"
    content.select("line", "first.*", "content").mapInPandas(vary, schema).write.parquet(f"{folder}/variants")
    varied = spark.read.schema(schema).parquet(f"{folder}/variants")
    # Most variants belong to one line only and meet nothing.
    met = varied.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("variant")
    # The others count both by the place of the missing word and without it.
    places = F.when(F.col("place") < 0, F.array("place")).otherwise(F.array("place", F.lit(-1)))
    varied = varied.join(selection(met), "variant").select(
        "variant", F.explode(places).alias("missing"), (F.col("place") < 0).alias("whole"), "line", F.struct("doc_id", "text_key", "line_no").alias("first"))
    entry = F.struct("first", "line")
    groups = varied.groupBy("variant", "missing").agg(
        F.min(entry).alias("any"), F.min(F.when(F.col("whole"), entry)).alias("longer"),
        F.min(F.when(~F.col("whole"), entry)).alias("shorter"), F.count(F.lit(1)).alias("n")).where("n > 1")
    earlier = F.when(F.col("missing") >= 0, F.col("any")).when(F.col("whole"), F.col("shorter")).otherwise(F.col("longer"))
    pairs = varied.join(groups, ["variant", "missing"]).withColumn("earlier", earlier).where("earlier.first < first")
    pairs = pairs.select("line", F.col("earlier.first").alias("at"), F.col("earlier.line").alias("earlier")).distinct()

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[within_one_edit(line_words(a), line_words(b)) for a, b in zip(batch["a"], batch["b"], strict=True)]].drop(columns=["a", "b"])

    sides = [content.select(F.col("line").alias(name), F.col("content").alias(side)) for name, side in (("line", "a"), ("earlier", "b"))]
    checked = pairs.join(sides[0], "line").join(sides[1], "earlier").select("line", "earlier", "at", "a", "b")
    checked = checked.mapInPandas(check, checked.drop("a", "b").schema)
    return checked.groupBy("line").agg(F.min_by("earlier", "at").alias("earlier"))


def near_long_lines(marked: DataFrame, content: DataFrame, folder: str, rules: LineRules) -> DataFrame:
    """Each ``line`` of ``marked`` (``line``, ``mark``, ``first``) with an earlier one within its edits.

    Lines are compared with the first line of each of their marks. Those that this leaves open
    are compared with the next line of similar word counts, and what is open then with all such
    lines. Marks only bring line numbers and word counts together; each pair
    found is compared once, however many marks it shares.
    """
    spark = marked.sparkSession

    def allowed(a, b):
        return np.maximum(1, np.minimum(a, b) // rules.words_per_edit)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [shortened(h) for h in line_hashes(batch["content"])]
            counts = [np.minimum(word_counts(h), 255).astype(np.uint8).tobytes() for h in hashes]
            yield pd.DataFrame({"line": batch["line"], "size": [len(h) for h in hashes], "counts": counts, "hashed": [h.tobytes() for h in hashes]})

    schema = "line long, size int, counts binary, hashed binary"
    content.join(marked.select("line").distinct(), "line", "left_semi").mapInPandas(describe, schema).write.parquet(f"{folder}/hashed")
    known = spark.read.schema(schema).parquet(f"{folder}/hashed")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = ((np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for a, b in zip(batch["a"], batch["b"], strict=True))
            yield batch[["line"]][[within_edits(a, b, int(allowed(len(a), len(b)))) for a, b in pairs]]

    def settled(pairs: DataFrame, name: str) -> DataFrame:
        """The lines of those pairs (``line``, ``other``) that are within their edits."""
        sides = pairs.distinct().join(known.select("line", F.col("hashed").alias("a")), "line").join(known.select(F.col("line").alias("other"), F.col("hashed").alias("b")), "other")
        sides.select("line", "a", "b").mapInPandas(check, "line long").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.schema("line long").parquet(f"{folder}/{name}")

    marked = marked.repartition("mark")  # once for both uses
    heads = marked.groupBy("mark").agg(F.min(F.struct("first", "line")).alias("head"), F.count(F.lit(1)).alias("n")).select("mark", F.col("head.line").alias("head"), "n")
    met = marked.join(heads, "mark")
    met.write.parquet(f"{folder}/met")
    met = spark.read.schema(met.schema).parquet(f"{folder}/met")
    near = settled(met.where("line <> head").select("line", F.col("head").alias("other")), "near_first")
    for name, every in (("near_next", False), ("near_any", True)):
        rest = met.where("n > 2").join(near.distinct().withColumn("done", F.lit(True)), "line", "left")
        rest = rest.select("mark", "first", "line", (F.col("line") == F.col("head")).alias("head"), (F.col("done").isNull() & (F.col("line") != F.col("head"))).alias("open"))
        unsettled = selection(rest.where("open").select("mark").distinct())
        rest = rest.join(unsettled, "mark").join(known.drop("hashed"), "line").repartition("mark").sortWithinPartitions("mark", "first")
        alike = functools.partial(similar_lines, allowed=allowed, every=every)
        near = near.union(settled(rest.drop("first").mapInPandas(alike, "line long, other long"), name))
    return near


def similar_lines(batches: Iterator[pd.DataFrame], allowed: Callable, every: bool) -> Iterator[pd.DataFrame]:
    """Open lines with those before them whose word counts allow so few edits: the next or ``every`` one.

    Rows come by mark and place; a mark's rows may span batches. Its first line is left out.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        marks = batch["mark"].to_numpy()
        if held and held[0]["mark"].iat[0] != marks[0]:
            yield _similar(pd.concat(held), allowed, every)
            held = []
        last = int(np.flatnonzero(marks != marks[-1])[-1]) + 1 if marks[0] != marks[-1] else 0
        if last:
            yield _similar(pd.concat([*held, batch.iloc[:last]]), allowed, every)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield _similar(pd.concat(held), allowed, every)


def _similar(rows: pd.DataFrame, allowed: Callable, every: bool) -> pd.DataFrame:
    size, line, mark, head = (rows[c].to_numpy() for c in ("size", "line", "mark", "head"))
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(len(rows), -1).astype(np.int16)
    start = np.maximum.accumulate(np.where(np.diff(mark, prepend=mark[0]) != 0, np.arange(len(mark)), 0))
    pairs: set[tuple[int, int]] = set()
    for i in np.flatnonzero(rows["open"].to_numpy()):
        before = slice(start[i], i)
        # Each edit changes at most two counts by one.
        alike = (np.abs(counts[before] - counts[i]).sum(axis=1) <= 2 * allowed(size[before], size[i])) & ~head[before]
        others = line[before][alike]
        pairs.update((line[i], other) for other in (others if every else others[:1]))
    return pd.DataFrame(sorted(pairs), columns=["line", "other"], dtype="int64")


def drop_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` without repeated lines, with ``n_lines`` and ``n_dropped`` per document.

    Every row stays, if need be with an empty text; null texts stay null. All other columns
    are kept; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    gone = repeated_lines(docs, rules).withColumnsRenamed({"doc_id": "__doc", "text_key": "__key", "gone": "__gone"})
    gone = selection(gone, "__gone")
    joined = docs.drop("n_lines", "n_dropped").join(gone, docs.doc_id.cast("long").eqNullSafe(gone["__doc"]) & (F.xxhash64(docs.text) == gone["__key"]), "left")
    lines = F.split("text", "\n")
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    kept = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("__gone", i)), "\n"))
    return joined.withColumns({"n_lines": F.coalesce(n_lines, F.lit(0)), "n_dropped": F.coalesce(F.size("__gone"), F.lit(0)), "text": kept}).select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
