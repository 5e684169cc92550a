"""Words of whole texts and hashes of word runs, in numpy."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd

# White space is the space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_TO_SPACE = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))
_CONTROLS = WHITE_SPACE[3:] + "\t"

# Odd 64-bit factors that mix hashes and make their order in a run count.
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def words(text: str) -> list[str]:
    """Runs of characters other than the six white-space characters."""
    text = text.replace("\n", " ")
    if any(c in text for c in _CONTROLS):
        text = text.translate(_TO_SPACE)
    return [w for w in text.split(" ") if w]


def lower_ascii(text: str) -> str:
    """Lower-cases A to Z only."""
    # Bytes know no other letters, and UTF-8 uses those of A to Z for nothing else.
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered up to a number of them."""

    LIMIT = 200_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value

    def of(self, found: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


@functools.cache
def word_hashes() -> WordHashes:
    """One memory per Python worker."""
    return WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit hashes, so that sums of them stay distinctive."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX2
    return values ^ (values >> np.uint64(32))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * MIX + hashes[i : i + n]
    return mixed(out)


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    With fewer words than ``length`` the whole sequence is the only shingle;
    without words there is none.
    """
    # Bytes know no letters but A to Z and no white space but the six characters.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    # All words at once: rare ones make a memory of words slow and large.
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    ordered = np.sort(runs(hashes, min(length, len(found))))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]
