"""Fill-in-the-middle examples: texts whose middle is moved to the end, for training on infilling.

A text is cut into units, two of its unit borders are drawn from a hash of its id, and
the three pieces are written with a mark before each. All steps but the draw are Arrow
column functions over a slice of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INFILL_SCHEMA = "doc_id long, n long, form string, prefix_units long, middle_units long, output string"

# Bytes of text cut at once; a longer text is cut alone. A unit takes about 40 bytes meanwhile.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Infill:
    """``unit`` is a regular expression for the pieces that stay whole, matched from the left:
    one character, or for instance ``\\s*\\S+`` for words.

    Of 100 texts about ``plain_percent`` stay as they are. Of the others ``suffix_first_percent``
    put the suffix before the prefix. ``seed`` gives other draws.
    """

    unit: str = "(?s:.)"
    plain_percent: int = 10
    suffix_first_percent: int = 20
    seed: int = 1


def draws(doc_id: str, seed: int, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that follow from a document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def unused_character(texts: pa.Array) -> str:
    """A character that none of the texts holds, from those that Unicode keeps free."""
    return next(c for c in map(chr, range(0xFDD0, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, list[np.ndarray], list[pa.Array]]:
    """Number of units of each text, the ends of prefix and middle, and the three pieces.

    The ends are the draws ``first`` and ``second``, reduced to 0..n, in ascending order.
    What no unit matches at a text's end belongs to the suffix.
    """
    border = unused_character(texts)
    units = pc.split_pattern(pc.replace_substring_regex(texts, f"({unit})", rf"\1{border}"), border)
    # Behind the last unit's border lies one more entry, empty or without a unit.
    n = pc.list_value_length(units).to_numpy() - 1
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinal = np.arange(len(flat)) - units.offsets.to_numpy()[parent]
    drawn = first % (n + 1), second % (n + 1)
    ends = [np.zeros_like(n), np.minimum(*drawn), np.maximum(*drawn), n + 1]
    pieces = []
    for begin, end in zip(ends, ends[1:]):
        role = (ordinal >= begin[parent]) & (ordinal < end[parent])
        offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, pa.array(role))), ""))
    return n, ends[1:3], pieces


def rearrange(texts: pa.Array, numbers: list[np.ndarray], how: Infill) -> dict[str, pa.Array]:
    """The columns of ``INFILL_SCHEMA`` but the id, for texts without nulls."""
    first, second, third, fourth = numbers
    n, (prefix_end, middle_end), (prefix, middle, suffix) = cut(texts, first, second, how.unit)
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = pa.array(marked | (n == 0) | (third % 100 >= 100 - how.plain_percent))
    suffix_first = pa.array(fourth % 100 < how.suffix_first_percent)
    output = pc.if_else(
        suffix_first,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    nothing = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(n, pa.int64()), "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_units": pc.if_else(plain, nothing, pa.array(prefix_end, pa.int64())),
        "middle_units": pc.if_else(plain, nothing, pa.array(middle_end - prefix_end, pa.int64())),
        "output": pc.if_else(plain, texts, output)}


def fill_in_middle(docs: DataFrame, how: Infill = Infill()) -> DataFrame:
    """One row per document: its number of units ``n``, ``form``, units of prefix and middle, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, also where it is empty, null, or holds one of the marks.
    Plain texts have null piece sizes. Equal ids give equal draws, so repeated rows give
    repeated results; a null id draws like an empty one. An empty table gives no rows.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
            start = 0
            while start < len(done):
                before = done[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(done, before + SLICE_BYTES, "right")))
                part = batch.slice(start, end - start)
                columns = rearrange(part["text"], [part[f"draw{i}"].to_numpy() for i in range(4)], how)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **columns})
                start = end

    numbers = [draw.alias(f"draw{i}") for i, draw in enumerate(draws("doc_id", how.seed))]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *numbers).mapInArrow(examples, INFILL_SCHEMA)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made of."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2]), F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))
