"""Removes passages that an earlier document already has.

Every window of consecutive words is hashed (Rabin-Karp). A window is a repeat where the same
words also start in a document with a smaller id. Overlapping repeats merge into maximal
intervals, whose words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.packed import bucket_count, by_bucket, chunks, unpacked
from fraudlens.llm.tables import documents
from fraudlens.llm.words import OTHER_BASE, text_bytes, window_hashes, word_hashes

WINDOW_WORDS = 13
BUCKET_BYTES = 16 << 20  # of text whose windows are compared together


def _later(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts pairs by hash, then document. Returns that order, which pairs open a hash, and
    which belong to a later document than the first one with the same hash."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    opens = np.ones(len(order), bool)
    opens[1:] = hashes[1:] != hashes[:-1]
    first = docs[np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(order) else docs
    return order, opens, docs > first


def repeated_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """doc_id and the packed hashes of its windows that also start in an earlier document.

    Windows are dealt into buckets by a second, independent hash, so only windows that agree
    in both are taken for equal. A task settles what it can by itself: of a window that
    several of its documents have, it sends on the first one only. So a passage that
    a third of all documents share reaches its bucket once per task.
    """
    n = bucket_count(docs, BUCKET_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            words = [word_hashes(data) for _, data in rows]
            counts = [max(0, len(w) - width + 1) for w in words]
            if not sum(counts):
                continue
            hashes = np.concatenate([window_hashes(w, width) for w in words])
            bucket = (np.concatenate([window_hashes(w, width, OTHER_BASE) for w in words]) % np.uint64(n)).astype(np.int32)
            ids = np.repeat(np.array([doc_id for doc_id, _ in rows], np.int64), counts)
            order, opens, later = _later(hashes, ids)
            sent, settled = np.sort(order[opens]), np.sort(order[later])
            yield from by_bucket(bucket[sent], {"hashes": hashes[sent], "docs": ids[sent], "settled": np.zeros(len(sent), bool)})
            yield from by_bucket(
                (ids[settled] % n).astype(np.int32),
                {"hashes": hashes[settled], "docs": ids[settled], "settled": np.ones(len(settled), bool)},
            )

    def settle(table: pa.Table) -> pa.Table:
        pairs = unpacked(table, hashes=np.uint64, docs=np.int64, settled=np.bool_)
        settled = pairs["settled"]
        hashes, ids = pairs["hashes"][~settled], pairs["docs"][~settled]
        order, _, later = _later(hashes, ids)
        hashes = np.concatenate([pairs["hashes"][settled], hashes[order[later]]])
        ids = np.concatenate([pairs["docs"][settled], ids[order[later]]])
        found = list(by_bucket((ids % n).astype(np.int32), {"hashes": hashes, "docs": ids}))
        return pa.Table.from_batches(found, _BY_DOCUMENT)

    def gather(table: pa.Table) -> pa.Table:
        pairs = unpacked(table, hashes=np.uint64, docs=np.int64)
        order = np.argsort(pairs["docs"], kind="stable")
        hashes, ids = pairs["hashes"][order], pairs["docs"][order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        parts = [part.tobytes() for part in np.split(hashes, starts[1:])]
        return pa.table({"doc_id": pa.array(ids[starts], pa.int64()), "windows": pa.array(parts, pa.binary())})

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket int, hashes binary, docs binary, settled binary")
    settled = dealt.groupBy("bucket").applyInArrow(settle, "bucket int, hashes binary, docs binary")
    return settled.groupBy("bucket").applyInArrow(gather, "doc_id long, windows binary")


_BY_DOCUMENT = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary())])


def removal_intervals(repeats: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merges windows, given as a flag for each start, into maximal (start, end) word intervals."""
    starts = np.flatnonzero(repeats)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    firsts = starts[np.concatenate([[0], gaps + 1])]
    lasts = starts[np.concatenate([gaps, [len(starts) - 1]])]
    return list(zip(firsts.tolist(), (lasts + width).tolist(), strict=True))


def without_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Cuts out every word that a repeated window covers.

    Takes doc_id and text; returns doc_id, n_words, n_removed and ``kept``, the remaining
    words joined by single spaces. Repeats are judged on the texts as given, not on what is
    left of them. A null text has no words. Rows that share an id count as one document, and
    rows without an id keep all their words and don't affect others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for data, windows in zip(text_bytes(batch.column("text")), batch.column("windows").to_pylist(), strict=True):
                words = data.split()
                n_words.append(len(words))
                if windows:
                    repeated = np.isin(window_hashes(word_hashes(data), width), np.frombuffer(windows, np.uint64))
                    for start, end in reversed(removal_intervals(repeated, width)):
                        del words[start:end]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    rows = docs.select("doc_id", "text").join(repeated_windows(docs, width), "doc_id", "left")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and the digest of the rest."""
    kept = without_repeats(documents(spark, sf_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
