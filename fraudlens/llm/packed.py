"""Ships many (hash, text) pairs through a shuffle as packed arrays.

A row per word window would cost several times the hash itself. Here a task packs all pairs
that it has for one bucket into a single row of parallel arrays. Pairs of one text stand
together, so what is true of the text is written once for each run of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.words import text_bytes

CHUNK_BYTES = 8 << 20  # of text that a task packs at a time
Pairs = dict[str, np.ndarray]


def bucket_count(docs: DataFrame, size: int) -> int:
    """Buckets to deal pairs into, so that each gets the pairs of about ``size`` bytes of text.

    Every task writes a row for each bucket, so the number follows the texts, not the session's
    partitions: more partitions than the texts need would only cut the rows up.
    """
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size


def chunks(batches: Iterator[pa.RecordBatch], key: str | None = "doc_id", size: int = CHUNK_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """(key, text) of the rows that have a key, in lists with about ``size`` bytes of text.

    Without a ``key`` column, all rows are returned, with 0 for their key.
    """
    rows: list[tuple[int, bytes]] = []
    held = 0
    for batch in batches:
        keys = batch.column(key).to_pylist() if key else [0] * batch.num_rows
        for value, data in zip(keys, text_bytes(batch.column("text")), strict=True):
            if value is not None:
                rows.append((value, data))
                held += len(data)
            if held >= size:
                yield rows
                rows, held = [], 0
    yield rows


def by_bucket(bucket: np.ndarray, pairs: Pairs, owner: np.ndarray | None = None, about: Pairs | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with the bytes of its part of each array.

    ``owner`` numbers the text of each pair, and ``about`` has arrays with one value for each
    text. Those are written once for each run of up to 255 pairs with the same owner.
    """
    order = np.argsort(bucket, kind="stable")
    bucket, about = bucket[order], about or {}
    owner = None if owner is None else owner[order]
    pairs = {name: values[order] for name, values in pairs.items()}
    starts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts, len(bucket)][1:], strict=True):
        parts = {name: values[start:end] for name, values in pairs.items()}
        if owner is not None:
            first = np.flatnonzero(np.diff(owner[start:end], prepend=-1))
            lengths = np.diff(first, append=end - start)
            if lengths.max() > 255:  # a longer run goes on as a new one
                first = np.concatenate([np.arange(i, i + n, 255) for i, n in zip(first.tolist(), lengths.tolist(), strict=True)])
                lengths = np.diff(first, append=end - start)
            parts["runs"] = lengths.astype(np.uint8)
            parts |= {name: values[owner[start + first]] for name, values in about.items()}
        columns = [pa.array([values.tobytes()], pa.binary()) for values in parts.values()]
        yield pa.RecordBatch.from_arrays([pa.array([bucket[start]], pa.int32()), *columns], ["bucket", *parts])


def _joined(column: pa.ChunkedArray) -> memoryview:
    """The bytes of all rows of a binary column, which Arrow keeps one after the other."""
    array = column.combine_chunks()
    if not len(array):
        return memoryview(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[array.offset : array.offset + len(array) + 1]
    return memoryview(data)[offsets[0] : offsets[-1]]


def unpacked(table: pa.Table, about: dict[str, type] | None = None, **kinds: type) -> Pairs:
    """The arrays of all rows of a bucket, joined; those in ``about`` with a value for each pair again."""
    read = lambda name, kind: np.frombuffer(_joined(table.column(name)), kind)
    pairs = {name: read(name, kind) for name, kind in kinds.items()}
    if about:
        runs = read("runs", np.uint8)
        pairs |= {name: np.repeat(read(name, kind), runs) for name, kind in about.items()}
    return pairs
