"""Token ids of whole texts, encoded word by word.

The tokenizer used here drops white space and never joins characters across it,
so a text's ids are the ids of its space-separated chunks in a row. Chunks repeat
far more often than texts do: each is encoded once and remembered.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np

# Closes every document in a token stream.
END_ID = 1

# Chunks remembered per Python worker, and the longest one worth remembering.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 48

# Composed Latin letters with an optional run of punctuation: the tokenizer lower-cases
# and splits these into the word and the run, and changes nothing else.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"([{LETTERS}]+)([^\w\s'\x00-\x1f\x7f-\U0010ffff]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, read once on the driver and shipped with the tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Equals ``Tokenizer.encode(text, add_special_tokens=False)`` for tokenizers that
    lower-case, split words from punctuation and map bytes to characters before merging.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {c: spelled(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._known: dict[str, bytes] = {"": b""}

    def _new(self, chunk: str) -> bytes:
        """Ids of a chunk not seen before; its lower-case word is remembered as well."""
        plain = PLAIN.fullmatch(chunk)
        if not plain or len(chunk) > REMEMBERED_LENGTH:
            return np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        word, marks = plain[1].lower(), plain[2]
        ids = self._known.get(word)
        if ids is None:
            pieces = self._merge(word if word.isascii() else word.translate(self._spelling))
            ids = self._known[word] = b"".join([p.id.to_bytes(4, "little") for p in pieces])
        if marks:
            ids += self._known.get(marks) or self._known.setdefault(
                marks, np.array(self._tokenizer.encode(marks, add_special_tokens=False).ids, "<u4").tobytes())
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of one text, without any end id; null counts as empty."""
        chunks = (text or "").replace("\n", " ").split(" ")
        known = self._known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            pass
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        out = []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                ids = self._new(chunk)
                if len(chunk) <= REMEMBERED_LENGTH:
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> ChunkEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return ChunkEncoder(definition)
