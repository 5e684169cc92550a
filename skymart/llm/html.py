"""Main text of web pages: a conditional random field labels the leaf blocks of each page."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skymart.llm import crf, html_pages

LABELS = ("other", "main")

# Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("head script style noscript template textarea select svg math iframe object title button".split())
# What can stand in a head; any other element, or text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# An opening tag of these ends an open element of the same row.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
HOLDS = {"li": {"ul", "ol"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*\Z",
    re.DOTALL | re.IGNORECASE)
CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<]*\Z")
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_WORD = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Element:
    """An open element; ``signs`` are the features of it and of all elements around it."""

    tag: str
    signs: frozenset[str] = frozenset()
    label: str | None = None


@dataclass(frozen=True)
class Block:
    """A run of text that no block element interrupts, with the element that holds it."""

    text: str
    linked: int
    inside: Element


PAGE = Element("none")


@functools.lru_cache(maxsize=50_000)
def attributes(text: str) -> tuple[tuple[str, ...], str | None]:
    """The words of an element's names and, on labelled pages, its label."""
    names, label = [], None
    for name, value in ATTRIBUTE.findall(text):
        if name.lower() in ("class", "id", "role"):
            names += NAME_WORD.findall(value.lower())
        elif name in ("keep", "drop"):
            label = LABELS[name == "keep"]
    return tuple(names), label


def element(tag: str, text: str, parent: Element, known: Container[str] | None) -> Element:
    names, label = attributes(text)
    own = () if tag in ("html", "body") else (f"in {tag}", *(f"named {n}" for n in names))
    new = [sign for sign in own if sign not in parent.signs and (known is None or sign in known)]
    return Element(tag, parent.signs.union(new) if new else parent.signs, label or parent.label)


class OpenElements:
    """The block elements that are open at one place of a page, and the link, if any.

    Elements are found by tag, so the depth of a page does not slow it down.
    """

    def __init__(self) -> None:
        self.stack: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.silent = 0
        self.link: int | None = None

    @property
    def last(self) -> Element:
        return self.stack[-1] if self.stack else PAGE

    def open(self, new: Element) -> None:
        self.places[new.tag].append(len(self.stack))
        self.stack.append(new)
        self.silent += new.tag in SILENT

    def close(self, tags: Iterable[str], within: Iterable[str] = ()) -> None:
        """End the innermost element of ``tags`` and all inside it, unless one of ``within`` lies between."""
        at = max((self.places[t][-1] for t in tags if self.places[t]), default=-1)
        if at < 0 or any(self.places[t] and self.places[t][-1] > at for t in within):
            return
        while len(self.stack) > at:
            tag = self.stack.pop().tag
            self.places[tag].pop()
            self.silent -= tag in SILENT
        if self.link is not None and self.link > at:
            self.link = None


def without_open_end(html: str) -> str:
    """``html`` without a comment or tag that its end cuts off; other ``<`` after the last tag are text."""
    last = html.rfind(">") + 1
    end = html[last:]
    return html[:last] + CUT_OFF.sub("", end.partition("<!--")[0]).replace("<", "&lt;") if "<" in end else html


def leaf_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The page's text by blocks, in page order. Unclosed, crossed and cut-off tags are borne.

    ``known`` names the features of elements to keep (default: all), which bounds what a
    deeply nested page holds in memory.
    """
    blocks: list[Block] = []
    around = OpenElements()
    pieces: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            if not around.silent and (text := " ".join(unescape("".join(pieces)).split())):
                blocks.append(Block(text, linked, around.last))
            pieces.clear()
            linked = 0

    def end_head(foreign: bool) -> None:
        if foreign and around.last.tag == "head":
            flush()
            around.close(("head",))

    html = without_open_end(html)
    for m in MARKUP.finditer(html):
        if text := html[at : m.start()]:
            end_head(not text.isspace())
            pieces.append(text)
            linked += len(text) * (around.link is not None)
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        end_head(not m[2] and tag not in IN_HEAD)
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":  # links do not nest
                around.link = None if m[2] else len(around.stack)
            continue
        flush()
        if m[2]:
            around.close((tag,))
            continue
        if tag == "body":
            around.close(("head",))
        if tag in CLOSES_P:
            around.close(("p",))
        if tag in ENDS:
            around.close(ENDS[tag], HOLDS.get(tag, ("div", "article", "section", "td")))
        if tag not in EMPTY:
            around.open(element(tag, m[4] or "", around.last, known))
    if text := html[at:]:
        end_head(not text.isspace())
        pieces.append(text)
    flush()
    return blocks


def features(block: Block) -> list[str]:
    """Ancestor tags and names, the own tag, and length, ending and links of the text."""
    count = block.text.count(" ") + 1
    size = "1-4" if count < 5 else "5-14" if count < 15 else "15-"
    found = ["any", f"own {block.inside.tag}", f"words {size}", f"stop {block.text[-1] in '.!?…:;'}", *block.inside.signs]
    if 2 * block.linked > len(block.text):
        found.append("links")
    return sorted(found)


@functools.lru_cache(maxsize=1)
def page_model() -> crf.LinearChain:
    """The field trained on the labelled pages, each with several fillings of text."""
    sequences, labels = [], []
    for filling in range(4):
        for page in html_pages.PAGES:
            count = iter(range(filling, 10_000))
            blocks = leaf_blocks(re.sub(r"\b([SML])\b", lambda m: html_pages.TEXTS[m[1]][next(count) % len(html_pages.TEXTS[m[1]])], page))
            sequences.append([features(b) for b in blocks])
            labels.append([b.inside.label or "other" for b in blocks])
    return crf.train(sequences, labels, LABELS)


def main_texts(pages: list[str | None], model: crf.LinearChain) -> list[str]:
    """The main text of each page: its main blocks, joined by line ends."""
    blocks = [leaf_blocks(html or "", model.weights) for html in pages]
    scores = [[model.scores(features(b)) for b in page] for page in blocks]
    found = model.decode([np.array(s).reshape(-1, len(LABELS)) for s in scores])
    return ["\n".join(b.text for b, label in zip(page, labels, strict=True) if label) for page, labels in zip(blocks, found, strict=True)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the main text of the whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.
    Null and empty html, and pages without main text, give an empty text. Every row stays,
    repeated ones too; other columns pass through, one named ``text`` is replaced.
    """
    model = page_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=main_texts(batch["html"].tolist(), model)).drop(columns="html")

    kept = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html")
    return kept.mapInPandas(extract, f"{schema}, text string" if schema else "text string")
