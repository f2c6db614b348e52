"""Words, word hashes and word windows of a text, with numpy.

A word is a run of bytes other than space and the control characters 9 to 13, which is how
``bytes.split`` cuts a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

PIECE_BYTES = 1 << 20  # a long text is split into words this much at a time
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xC2B2AE3D27D4EB4F
_GAP = re.compile(rb"[\x20\x09-\x0d]")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(data: bytes) -> Iterator[bytes]:
    """Cuts a text between words into pieces of about ``PIECE_BYTES``."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        gap = _GAP.search(data, start + PIECE_BYTES)
        if not gap:
            break
        yield data[start : gap.start()]
        start = gap.end()
    yield data[start:] if start else data


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    found = [np.fromiter(map(xxh3_64_intdigest, w), np.uint64, len(w)) for w in map(bytes.split, pieces(data))]
    return found[0] if len(found) == 1 else np.concatenate(found)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spreads the values evenly over 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Rabin-Karp hashes (modulo 2^64) of all windows of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * np.uint64(base) + words[j : j + n]
    return scrambled(total)


def shingles(data: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles, with A-Z in lower case.

    A text with fewer than ``width`` words has one shingle, all its words; one without words has none.
    """
    words = word_hashes(data.lower())
    return np.unique(window_hashes(words, min(width, max(1, len(words)))))
