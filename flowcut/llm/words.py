"""Words of a text and their hashes, shared by the text operators.

A word is a run of characters other than space and the controls 9 to 13
(``[^\\x20\\x09-\\x0D]+``).  ``bytes.split()`` cuts at exactly these bytes, and
UTF-8 never uses them inside another character, so texts are cut as bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of ``text`` (none for NULL), with A-Z in lower case if ``lower``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(LOWER_ASCII) if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` neighbouring words (none when there are fewer words)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed
