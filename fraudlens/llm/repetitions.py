"""Periodic runs: finds stretches of a text that repeat the same words over and over.

A run of period q agrees with itself q words further on. So it is enough to compare words at a
few places for each period, and where they agree, to ask how far both places agree in either
direction. A grammar answers that: runs of one letter and pairs of neighbouring letters are
replaced by new letters, again and again, so that equal stretches become equal letters, whatever
stands around them. Two places are then compared letter by letter up the levels and down again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.llm.words import scrambled, text_bytes, word_hashes

LEAST_REPEATS = 4  # a run is at least so many periods long
LEAST_WORDS = 6
CHUNK_BYTES = 4 << 20  # of text that shares a grammar
CANDIDATES = 1 << 21  # places that are compared at once
_LETTER_BITS = 32
RUN_SCHEMA = "doc_id {}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Level(NamedTuple):
    """The text in the letters of one level, and where they lie in the next one above."""

    letters: np.ndarray
    above: np.ndarray  # for each letter, the letter that it is part of
    first: np.ndarray  # for each letter above, its first letter here; and one end
    blocks: bool  # whether letters above are runs of one letter, or else pairs

    def mirrored(self) -> Level:
        """The same level of the text read backwards."""
        n = len(self.letters)
        return Level(self.letters[::-1], len(self.first) - 2 - self.above[::-1], n - self.first[::-1], self.blocks)


def _renamed(letters: np.ndarray, first: np.ndarray, joined: np.ndarray, names: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """The letters above: new ones, numbered from ``free``, where ``joined``, with one for each name."""
    above = letters[first]
    found, number = np.unique(names, return_inverse=True)
    above[joined] = free + number
    return above, free + len(found)


def grammar(text: np.ndarray) -> list[Level]:
    """Compresses a text of small numbers to a single letter, by blocks and by pairs in turn."""
    levels: list[Level] = []
    letters, free, turn = text.astype(np.int64), int(text.max(initial=0)) + 1, 0
    while len(letters) > 1:
        turn += 1
        blocks = turn % 2 == 1
        starts = np.ones(len(letters), bool)
        if blocks:
            starts[1:] = letters[1:] != letters[:-1]
            first = np.flatnonzero(starts)
            sizes = np.diff(first, append=len(letters))
            joined = sizes > 1
            names = letters[first[joined]] << _LETTER_BITS | sizes[joined]
        else:
            # Letters fall into two halves at random; a pair has its first letter in one and its second in the other.
            half = scrambled(letters.astype(np.uint64) + np.uint64(turn << _LETTER_BITS)) & np.uint64(1)
            pairs = max(half[:-1] < half[1:], half[:-1] > half[1:], key=np.count_nonzero)
            starts[1:] = ~pairs
            first = np.flatnonzero(starts)
            joined = np.append(pairs, False)[first]
            names = letters[first[joined]] << _LETTER_BITS | letters[first[joined] + 1]
        if len(names):
            above, free = _renamed(letters, first, joined, names, free)
            levels.append(Level(letters, np.cumsum(starts) - 1, np.append(first, len(letters)), blocks))
            letters = above
    return levels


def common_lengths(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many letters of the text agree from each place in ``x`` and in ``y`` on, going right.

    The places differ, and somewhere to the right of each pair stands a letter that occurs once.
    """
    start, x, y = x, x.copy(), y.copy()
    top = np.zeros(len(x), np.int64)  # the level at which both places were seen to differ
    going = np.arange(len(x))
    for h, (letters, above, first, blocks) in enumerate(levels):
        top[going] = h
        going = going[letters[x[going]] == letters[y[going]]]
        if not len(going):
            break
        a, b = x[going], y[going]
        inside = (first[above[a]] != a) | (first[above[b]] != b)
        left, right = first[above[a] + 1] - a, first[above[b] + 1] - b
        step = np.where(inside, np.minimum(left, right) if blocks else 1, 0)
        x[going] += step
        y[going] += step
        going = going[~inside | (left == right)] if blocks else going
        x[going], y[going] = above[x[going]], above[y[going]]
        top[going] = h + 1
    for h in range(int(top.max(initial=0)), 0, -1):
        letters, _, first, blocks = levels[h - 1]
        down = np.flatnonzero(top >= h)
        a, b = x[down], y[down]
        sizes = np.minimum(first[a + 1] - first[a], first[b + 1] - first[b]) if blocks else 1
        a, b = first[a], first[b]
        step = np.where(letters[a] == letters[b], sizes, 0)
        x[down], y[down] = a + step, b + step
    return x - start


def candidates(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods, so that each run of a text of ``n`` words has a place in it.

    A run of period q agrees with itself at 3 q places in a row at least, one of which is a
    multiple of 3 q. Over all periods that makes about n/3 times the logarithm of n.
    """
    periods = np.arange(1, n // LEAST_REPEATS + 1)
    steps = (LEAST_REPEATS - 1) * periods
    counts = (n - periods - 1) // steps + 1
    before = np.cumsum(counts) - counts
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(before // CANDIDATES)) + 1):
        places = np.arange(counts[part].sum()) - np.repeat(before[part] - before[part[:1]], counts[part])
        yield places * np.repeat(steps[part], counts[part]), np.repeat(periods[part], counts[part])


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """(start, length, period) of each text's runs, by start and then period.

    Texts are arrays of word hashes. They share a grammar, with a letter of its own before,
    between and after them, which no comparison gets past.
    """
    sizes = np.array([len(x) for x in texts])
    offsets = np.cumsum(sizes + 1) - sizes
    words, letters = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]), return_inverse=True)
    whole = np.empty(sizes.sum() + len(texts) + 1, np.int64)
    borders = np.append(offsets - 1, len(whole) - 1)
    is_word = np.ones(len(whole), bool)
    is_word[borders] = False
    whole[is_word] = letters
    whole[borders] = len(words) + np.arange(len(borders))

    found = []
    for offset, n in zip(offsets.tolist(), sizes.tolist(), strict=True):
        for places, periods in candidates(n) if n >= LEAST_WORDS else ():
            places += offset
            same = whole[places] == whole[places + periods]
            found.append((places[same], periods[same]))
    places, periods = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (offsets[:0],) * 2
    if not len(places):
        return [np.zeros((0, 3), np.int64) for _ in texts]

    levels = grammar(whole)
    after = common_lengths(levels, places, places + periods)
    backwards = len(whole) - places
    before = common_lengths([x.mirrored() for x in levels], backwards, backwards - periods)
    starts, ends = places - before, places + periods + after
    kept = ends - starts >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)
    runs = np.unique(np.stack([starts, ends, periods], 1)[kept], axis=0)
    # Multiples of a run's period give the same stretch; only its smallest period counts.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    parts = np.split(runs, np.searchsorted(runs[:, 0], offsets[1:]))
    return [np.stack([x[:, 0] - offset, x[:, 1] - x[:, 0], x[:, 2]], 1) for x, offset in zip(parts, offsets, strict=True)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are left when every run is cut down to its first period."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each whole text, and the text without their repeats; one row per input row.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` times its smallest
    period, which can't be extended. Returns doc_id, n_words, runs (by start, then period) and
    ``collapsed``: the words that are in no run after its first period, joined by single spaces.
    A null or empty text has no words and no runs. Rows don't affect each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pair = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = find_runs([word_hashes(data) for data in texts])
        words = [data.split() for data in texts]
        ends = np.cumsum([0, *map(len, found)])
        table = np.concatenate(found)
        runs = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], fields=list(pair))
        columns = [
            ids,
            pa.array(map(len, words), pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
            pa.array(map(collapse, words, found), pa.binary()).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(x) for x in text_bytes(batch.column("text"))])
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1):
                if len(part):
                    chunk = batch.slice(part[0], len(part))
                    yield rows(chunk.column("doc_id"), text_bytes(chunk.column("text")))

    return docs.select("doc_id", "text").mapInArrow(find, RUN_SCHEMA.format(kind))
