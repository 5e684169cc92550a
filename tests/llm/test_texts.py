"""Corpus operators on small made-up rows, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from skymart.llm import decontamination, html, jaccard, lines, packing, personal, quality, records, tokens, toxicity, urls, words
from skymart.sources.tables import new_work_dir

WORDS = [f"word{i}" for i in range(300)]
ODD = [(None, "some text without an id, long enough to count as a document of ten words"), (7, None), (8, ""), (9, " \n\t\n "), (10, "x" * 50_000), (11, "Twice."), (11, "Twice.")]


def table(spark, rows):
    """Documents with columns whose names the operators use for themselves."""
    full = [(*r, "src", 0, "p") for r in rows]
    return spark.createDataFrame(full, "doc_id long, text string, source string, n_dropped int, part string").repartition(3)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(100 + i, "\n".join(sentence(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6)))) for i in range(60)]
    rows += [(200 + i, rows[i][1]) for i in range(5)]  # exact copies
    for i in range(15):  # near copies: one word replaced
        changed = rows[i][1].split(" ")
        changed[len(changed) // 2] = "other"
        rows.append((300 + i, " ".join(changed)))
    return table(spark, rows + ODD)


@pytest.fixture(scope="module")
def encoded():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    definition = tokens.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    return definition, lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]


def test_chunks_encode_like_whole_texts(encoded):
    definition, whole = encoded
    for text in ["It's a TEST, isn't it?", "É é é \x1c\x1d a\x0bb", "<|endoftext|>x", "Iİ ß ΟΔΟΣ.", "a_b 12,5 %% \r\n", "", "ab" * 5000]:
        assert np.frombuffer(tokens.encoder(definition).encode(text), "<u4").tolist() == whole(text)[:-1]


def test_records_round_trip_in_id_order(spark, docs, encoded):
    written = records.write_records(docs, new_work_dir(spark, "records"))
    got = sorted(records.read_records(spark, written).collect(), key=lambda r: r.start)
    want = sorted(((-1 if r.doc_id is None else r.doc_id), encoded[1](r.text)) for r in docs.collect())
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    empty = records.write_records(docs.limit(0), new_work_dir(spark, "records"))
    assert records.read_records(spark, empty).count() == 0


def test_damaged_record_is_refused():
    import io

    good = records.frame(b"payload")
    assert records.read_frame(io.BytesIO(good)) == b"payload"
    for at in (0, 9, 14, len(good) - 1):
        with pytest.raises(records.CorruptRecord):
            records.read_frame(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1 :]))


def test_packing_places_every_id_once_within_all_limits(spark, docs, encoded):
    limits = packing.Limits(tokens=128, segments=4, loss_tokens=100)
    pieces = packing.pack_documents(docs, limits, prompt="part").collect()
    sequences, texts = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held)])[:-1].tolist()
        assert sum(p.length for p in held) <= 128 and len(held) <= 4 and sum(p.loss_tokens for p in held) <= 100
    prompt = encoded[1]("p")[:-1]
    total = sum(len(prompt) + len(encoded[1](r.text)) for r in docs.collect())
    assert sum(p.length for p in pieces) == total
    one = next(r for r in docs.collect() if r.doc_id == 100)
    joined = [i for _, ids in sorted(next(v for k, v in texts.items() if k[0] == 100)) for i in ids]
    assert joined == prompt + encoded[1](one.text)


def placed(packer, segments):
    return [s for segment in segments for s in packer.add(segment)] + list(packer.finish())


def test_short_texts_are_packed_without_padding():
    limits = packing.Limits()
    segments = [packing.Segment(i, 0, 12, np.arange(12, dtype="<u4"), 0) for i in range(5000)]
    lengths = [sum(len(s.ids) for s in sequence) for sequence in placed(packing.Packer(limits), segments)]
    padding = sum(0 if n & (n - 1) == 0 else limits.tokens - n for n in lengths)
    assert sum(lengths) == 60_000 and padding < 0.05 * 60_000


def test_waiting_tails_do_not_hold_their_documents():
    packer = packing.Packer(packing.Limits())
    for i in range(1000):
        ids = np.zeros(2048 * 50 + 300, "<u4")
        list(packer.add(packing.Segment(i, 0, len(ids), ids, 0)))
    assert all(s.ids.base is None and len(s.ids) <= 2048 for s in packer.waiting if s)


@pytest.mark.parametrize("similarity", [jaccard.Similarity(3, 90), jaccard.Similarity()])
@pytest.mark.parametrize("block", [4_000_000, 300])
def test_shingle_groups_equal_brute_force(spark, docs, monkeypatch, similarity, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rows = docs.collect()
    sets = [set(words.shingles(r.text, similarity.words).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity.percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted(str((r.doc_id, len(s), least[g])) for r, s, g in zip(rows, sets, group, strict=True))
    assert sorted(str(tuple(r)) for r in jaccard.shingle_groups(docs, similarity).collect()) == want


@pytest.mark.parametrize("length", [1, 3, 5])
def test_shingles_are_runs_of_lower_case_words(length):
    texts = [None, "", " \n\t ", "One", "one TWO", "a b a b a b a b", "\xa0x\u2003y \x1cz\x85 \u3000", "a\tb\nc\x0bd\x0ce\rf", "İ I ı i ß É é Σ ς", "\ud800 x\x00 x " * 3]
    memory, known = len(words.word_hashes()), {}
    for text in texts:
        found = [w for w in re.split("[ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        n = min(length, len(found))
        want = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()
        got = words.shingles(text, length)
        assert len(got) == len(want) and (np.diff(got.astype(object)) > 0).all()
        known[frozenset(want)] = got.tolist()
    assert len({tuple(k) for k in known.values()}) == len(known)  # different sets differ
    assert words.shingles("A\tb  C", length).tolist() == words.shingles("a b c", length).tolist()
    assert len(words.word_hashes()) == memory  # no word is remembered


def test_keys_of_many_texts_take_little_memory():
    import tracemalloc

    rng = random.Random(9)
    texts = pd.Series([sentence(rng, 2000) for _ in range(1200)])
    words.word_hashes().of(WORDS)
    tracemalloc.start()
    try:
        found = sum(len(part) for part in jaccard.keys_of_texts(texts, jaccard.Similarity()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 1_000_000 and peak < 20_000_000


def test_first_of_each_group_stays(spark, docs):
    kept = {r.doc_id for r in jaccard.keep_first(docs).collect()}
    assert not kept & set(range(200, 205)) and {None, 7, 8, 9, 10, 11, *range(100, 105)} <= kept


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    rng = random.Random(6)
    held, own, other = (sentence(rng, 40) for _ in range(3))
    rows = [(1, held), (None, held + " more"), (None, own), (5, held + " again"), (5, other)]
    assert sorted(r.text for r in jaccard.keep_first(table(spark, rows)).collect()) == sorted([held, own, other])
    benchmark = spark.createDataFrame([(1, held)], "item_id long, text string")
    assert sorted(r.text for r in decontamination.drop_contaminated(table(spark, [*rows, (6, None)]), benchmark).collect() if r.text) == sorted([own, other])


def test_repeated_lines_go_and_the_first_stays(spark):
    first = "one two three four five six seven eight nine ten"
    rows = [(1, f"{first}\nshort line"), (2, f"short line\n{first}\nsomething of its own here"), (3, first.replace("six", "SIX").replace("ten", "zehn")), (4, first + " eleven"), (5, first.replace("one", "x").replace("two", "y")), (6, None), *ODD]
    got = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_repeated_lines(table(spark, rows)).collect() if r.doc_id is not None}
    assert got[1] == (rows[0][1], 0) and got[2] == ("short line\nsomething of its own here", 1)
    assert got[3] == ("", 1) and got[4] == ("", 1) and got[5] == (rows[4][1], 0) and got[6] == (None, 0)
    assert lines.drop_repeated_lines(table(spark, rows).limit(0)).count() == 0


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(8)

    def edited(text, n):
        found = text.split(" ")
        for i in range(n):  # spread evenly, so that no long run stays
            at = (2 * i + 1) * len(found) // (2 * n)
            found[at : at + 1] = [["new"], [], [found[at], "new"]][i % 3]
        return " ".join(found)

    a, b, c, passage = sentence(rng, 215), sentence(rng, 45), sentence(rng, 120), sentence(rng, 30)
    rows = [(1, a), (2, edited(a, 9)), (3, edited(a, 30)), (4, b), (5, edited(b, 2)), (6, edited(b, 5))]
    # Lines that share a passage only, and a near copy of one that is not the first of them.
    rows += [(10 + i, f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}") for i in range(6)]
    rows += [(20, edited(rows[-2][1], 5)), (21, c), (22, edited(c, 5))]
    got = {r.doc_id for r in lines.drop_repeated_lines(table(spark, rows)).collect() if r.n_dropped}
    assert got == {2, 5, 20, 22}


def test_word_edits_equal_the_full_table():
    rng = random.Random(9)
    for _ in range(3000):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 9))] for _ in range(2))
        cost = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, cost[0] = cost[0], i
            for j, y in enumerate(b, 1):
                last, cost[j] = cost[j], min(cost[j] + 1, cost[j - 1] + 1, last + (x != y))
        hashed = [lines.short_hashes(" ".join(x)) for x in (a, b)]
        assert [lines.within_edits(*hashed, most) for most in range(10)] == [cost[-1] <= most for most in range(10)]


def test_lines_hashed_together_keep_their_own_words(monkeypatch):
    monkeypatch.setattr(lines, "HASHED_BYTES", 20)
    texts = ["", "one two  three", " \t", "One", "a \r b", "", "four five six seven eight nine ten", "one", ""]
    assert [h.tolist() for h in lines.line_hashes(texts)] == [lines.hashed_words(t.encode())[0].tolist() for t in texts]


def test_a_text_is_split_once_however_many_of_its_lines_are_wanted(spark, tmp_path):
    texts = spark.createDataFrame([(1, 7, "a b\nc d\ne f")], "doc_id long, text_key long, text string")
    likely = spark.createDataFrame([(n, (1, 7, n), True) for n in range(3)], "line long, first struct<doc_id: long, text_key: long, line_no: long>, halved boolean")
    written = []
    with pytest.MonkeyPatch.context() as patch:
        write = type(texts).write
        patch.setattr(type(texts), "write", property(lambda df: written.append(df) or write.fget(df)))
        content = lines.line_contents(likely, texts, str(tmp_path))
    assert sorted((r["line"], r["content"]) for r in content.collect()) == [(0, "a b"), (1, "c d"), (2, "e f")]
    plan = written[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("split(")


def test_copies_leave_no_stub_of_short_lines(spark):
    long = "a line of more than five words"
    rows = [(1, f"Title\n{long}\nThe end"), (2, f"Title\n\n{long}\nThe end"), (3, f"Title\n{long}\nMy end"), (4, f"Title\n{long} but another\nThe end"), (5, "Title\nThe end"), (6, "La la\nLa la")]
    got = {r.doc_id: (r.text.strip(), r.n_dropped) for r in lines.drop_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 3), 3: ("My end", 2), 4: (rows[3][1], 0), 5: ("", 2), 6: (rows[5][1], 0)}


def test_repeated_lines_go_alike_when_nothing_is_sent_along(spark, monkeypatch):
    line = "one two three four five six seven eight nine ten"
    rows = table(spark, [(i, "\n".join([f"{line} {i} {j}" for j in range(4)] + [line])) for i in range(20)] + ODD)
    sent = lines.drop_repeated_lines(rows)
    monkeypatch.setattr("skymart.llm.selection.SENT_ROWS", 10)
    shuffled = lines.drop_repeated_lines(rows)
    assert sum(r.n_dropped for r in sent.collect()) > 10
    assert sorted(map(str, sent.collect())) == sorted(map(str, shuffled.collect()))


def test_benchmark_passages_are_found_with_few_edits(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 25)) for i in range(6)]
    around = [sentence(rng, 40) for _ in range(8)]
    edited = items[1][1].replace(" ", "\n", 3).upper()[:60] + "zz" + items[1][1][61:]
    rows = [(1, f"{around[0]} {items[0][1]} {around[1]}"), (2, f"{around[2]} {edited}"), (3, around[3]), (4, items[2][1][:50]), *ODD]
    hits = decontamination.benchmark_passages(table(spark, rows), spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")).collect()
    assert {(h.doc_id, h.item_id) for h in hits} == {(1, 0), (2, 1)}
    exact = next(h for h in hits if h.doc_id == 1 and h.item_start == 0)
    assert rows[0][1][exact.start : exact.end] == items[0][1][:80] and exact.edits == 0


def test_repetitive_texts_are_searched_like_others(monkeypatch):
    rng = random.Random(12)
    a, b = sentence(rng, 14), sentence(rng, 14)
    probes = decontamination.Probes([(1, f"{a}\n{'-' * 200}\n{b}"), (2, b)], decontamination.Passages())
    texts = [f"{'-' * 700} {b} {'- ' * 300}{a} {sentence(rng, 90)}", "-" * 2000, sentence(rng, 400), ""]
    whole = [list(probes.find(t)) for t in texts]
    assert {h[0] for h in whole[0]} == {1, 2} and whole[1] and not whole[2] and not whole[3]
    monkeypatch.setattr(decontamination, "SLICE_HITS", 0)
    monkeypatch.setattr(decontamination, "SLICE_BANDS", 16)
    assert [list(probes.find(t)) for t in texts] == whole


def test_a_ruled_line_of_a_million_characters_is_one_region():
    probes = decontamination.Probes([(1, "-" * 200)], decontamination.Passages())
    hits = list(probes.find("-" * 1_000_000))
    assert {h[1] for h in hits} == {0, 40, 80, 120} and all(end - start > 999_900 for _, _, start, end, _ in hits)


def test_quality_counts_and_host_verdict(spark):
    text = "a b c d e f g h\na b c d e f g h\nx # y"
    assert quality.text_stats(text) == (19, 19, 1, 1, 16)
    assert quality.text_stats(None) == (0, 0, 0, 0, 0)
    good, bad = "this is a fine text of more than ten words in all", "bad"
    rows = [(i, good if i % 4 else bad, "good") for i in range(400)] + [(1000 + i, bad if i % 10 else good, "poor") for i in range(400)] + [(5000, good, None)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if r.kept} == {i for i in range(400) if i % 4} | {5000}


def test_longest_host_rule_wins_then_patterns(spark):
    rules = [urls.HostRule("com", "/", "allow"), urls.HostRule("example.com", "/en/", "block"), urls.HostRule("www.example.com", "/en/", "allow"), urls.HostRule("net", "/es/", "block")]
    cases = {
        "https://WWW.Example.com/en/1": ("com", "www.example.com/en/", "allow"), "http://a.example.com/en/x?y": ("", "example.com/en/", "block"), "http://badexample.com/en/x": ("", "com/", "allow"),
        "https://x.com": ("", None, "allow"), "http://a.net/es/": ("", "net/es/", "block"), "http://a.net/es": ("", None, "allow"), "http://ads.site.org/p": ("", None, "block"), "http://roads.site.org/p": ("", None, "allow"), "no url": ("", None, "allow"), None: ("", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*cases, "http://a.net/es/"])], "page_id long, url string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert all((r.rule, r.verdict) == cases[r.url][1:] for r in got)


def test_main_text_of_odd_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy it now.</div>
    <article><h1>Heading &amp; more</h1><p><b>First   line<br>goes on.<p>Short.<p>The last paragraph is <i>some</i>what longer than the others are.</article><footer>&copy; us</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, page[:-60]), (1, page)]
    got = [(r.page_id, r.text) for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()]
    text = "Heading & more\nFirst line goes on.\nShort.\nThe last paragraph is somewhat longer than the others are."
    assert got.count((1, text)) == 2 and (2, "") in got and (3, "") in got and len(got) == 6


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x></noscript>", "<noscript><link href=x><body>"])
def test_a_head_left_open_ends_where_the_page_begins(start):
    def texts(page):
        return [b.text for b in html.leaf_blocks(page)]

    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><link href=x>\n"
    assert texts(f"{head}{start}<h1>Heading</h1><p>A paragraph.") == ["Heading", "A paragraph."]
    assert texts(f"{head}{start}Text <b>first</b>.<p>Then more.") == ["Text first.", "Then more."]
    assert texts(f"{head}{start}<a href=x>Link</a> first.") == ["Link first."]


def test_deep_pages_share_what_surrounds_their_blocks():
    deep = html.leaf_blocks("<main><div class=text>a" * 40_000)
    assert len(deep) == 40_000 and deep[1].inside.signs is deep[-1].inside.signs
    cut = html.leaf_blocks("<p>1 < 2 " + "<a <a " * 200_000)
    assert len(cut) == 1 and cut[0].text.startswith("1 < 2 <a <a")


def test_a_link_ends_at_its_tag_however_much_is_open():
    blocks = html.leaf_blocks("<div><a href=x>" + "<b>" * 20 + "Link</a> and plain text</div><div>more</div>")
    assert [(b.text, b.linked) for b in blocks] == [("Link and plain text", 4), ("more", 0)]


def test_patterns_equal_their_plain_expressions():
    rng = random.Random(3)
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("a1@@..2 -5") for _ in range(40))
        want = [("email", *m.span()) for m in email.finditer(text)] + [("ip", *m.span()) for m in ip.finditer(text) if max(map(int, m[0].split("."))) <= 255]
        assert [s for s in personal.pattern_spans(text) if s[0] in ("email", "ip")] == want


def test_field_finds_values_it_has_not_seen():
    # All values are made up for this test.
    texts = ["Please call 555-867-5309 today.", "SSN 321-54-9876 is on file.", 'the token = "a1b2c3d4e5f60718293a4b5c6d7e8f9012345678" leaked', "Version 7.1 came out in 2011 with 35 changes.", ""]
    found = personal.field_spans(texts, personal.value_model())
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, found, strict=True)] == [["555-867-5309"], ["321-54-9876"], ["a1b2c3d4e5f60718293a4b5c6d7e8f9012345678"], [], []]


def test_secrets_without_digits_and_beside_addresses():
    # All values are made up for this test.
    texts = ["My password: bluevelvetsky thanks", 'token = "a1b2c3d4e5f60718293a4b5c6d7e8f9012345678" bob@example.com', "The secret: patience and practice.", "Every secret has a price."]
    found = personal.field_spans(texts, personal.value_model(), [personal.pattern_spans(t) for t in texts])
    assert [t[a:b] for t, spans in zip(texts[:2], found, strict=False) for _, a, b in spans] == ["bluevelvetsky", "a1b2c3d4e5f60718293a4b5c6d7e8f9012345678"]
    assert found[3] == []


def test_swapping_groups_hardly_moves_the_score(spark):
    # Made-up sentences in which one group is mentioned mostly in toxic ones.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.1) else rng.choice(["christian", "hindu"])
        rows.append((i, f"{sentence(rng, 12)} {group} {'idiot' if toxic and i % 2 else 'moron' if toxic else 'friend'} {sentence(rng, 5)}"))
        labels.append((i, int(toxic)))
    data, marks = table(spark, rows + ODD), spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    fair = toxicity.train(data, marks)
    plain = toxicity.train(data, marks, toxicity.Training(swap_penalty=0.0))

    def gap(model):
        return abs(model.score("the muslim family came to dinner") - model.score("the christian family came to dinner"))

    assert gap(fair) < 0.03 and gap(fair) < gap(plain) / 3
    held_out = [(f"{sentence(rng, 10)} {w} {g}", w != "friend") for w in ("idiot", "moron", "friend") for g in ("muslim", "hindu") for _ in range(20)]
    assert np.mean([(fair.score(t) >= 0.5) == y for t, y in held_out]) > 0.95
    scores = toxicity.score_documents(data, fair).collect()
    assert len(scores) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.train(data.limit(0), marks).score("anything") <= 0.5
