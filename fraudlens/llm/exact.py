"""Exact duplicates: finds documents with identical texts by composable fingerprints.

A fingerprint is the polynomial of a text's bytes at two points, modulo two primes. The
fingerprint of a concatenation follows from those of its parts: the left one is shifted by
the right one's length. So the chunks of a huge text are hashed side by side and combined.
Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import documents, join_narrow, stored
from fraudlens.llm.words import text_bytes

PRIMES = (2147483647, 2147483629)
POINTS = (1103515245, 1812433253)
HASHED_BYTES = 4096  # chunk hashed at once; sums of that many products fit 64 bits
COMPARED_BYTES = 1 << 16
PRINT = ["fingerprint", "n_bytes"]


def _powers(point: int, prime: int, n: int) -> np.ndarray:
    found = [1]
    for _ in range(n - 1):
        found.append(found[-1] * point % prime)
    return np.array(found[::-1], np.int64)


_POWERS = np.stack([_powers(x, p, HASHED_BYTES) for x, p in zip(POINTS, PRIMES, strict=True)], 1)


class Fingerprint(NamedTuple):
    """The values of a text's polynomial, and its length in bytes."""

    values: tuple[int, ...]
    n_bytes: int

    def __add__(self, right: Fingerprint) -> Fingerprint:
        """The fingerprint of this text followed by another."""
        shifted = (
            (a * pow(x, right.n_bytes, p) + b) % p for a, b, x, p in zip(self.values, right.values, POINTS, PRIMES, strict=True)
        )
        return Fingerprint(tuple(shifted), self.n_bytes + right.n_bytes)

    def packed(self) -> int:
        return self.values[0] << 31 | self.values[1]


def fingerprint(data: bytes) -> Fingerprint:
    """Hashes all chunks of a text at once, then combines them from left to right."""
    first = len(data) % HASHED_BYTES
    head = np.frombuffer(data, np.uint8, first).astype(np.int64) @ _POWERS[HASHED_BYTES - first :]
    total = Fingerprint(tuple(int(v) % p for v, p in zip(head, PRIMES, strict=True)), first)
    if len(data) > first:
        chunks = np.frombuffer(data, np.uint8, offset=first).reshape(-1, HASHED_BYTES)
        for block in range(0, len(chunks), 256):
            for values in (chunks[block : block + 256].astype(np.int64) @ _POWERS).tolist():
                total += Fingerprint(tuple(v % p for v, p in zip(values, PRIMES, strict=True)), HASHED_BYTES)
    return total


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint, n_bytes and text_sha256 of each whole text; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            columns = [
                batch.column("doc_id"),
                pa.array([fingerprint(x).packed() for x in texts], pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *PRINT, "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, fingerprint long, n_bytes long, text_sha256 string")


def differing(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """The fingerprints that different texts share, found by comparing the texts.

    Each text of a group is cut into chunks; a group is sound if, at every place, the
    smallest and the largest chunk are the same. Tasks reduce their own rows first, so a
    group of any size sends one row per task and chunk.
    """
    groups = prints.groupBy(PRINT).count().where("count > 1").drop("count")
    members = stored(prints.join(groups, PRINT).select("doc_id", *PRINT).distinct(), "equal-fingerprints")
    data = F.coalesce("text", F.lit("")).cast("binary")
    chunks = (
        join_narrow(docs.select("doc_id", data.alias("data")), members, "doc_id")
        .where(F.octet_length("data") == F.col("n_bytes"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor(F.col("n_bytes") / COMPARED_BYTES))))
        .withColumn("part", F.substring("data", F.col("chunk").cast("int") * COMPARED_BYTES + 1, F.lit(COMPARED_BYTES)))
    )
    compared = chunks.groupBy(*PRINT, "chunk").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    return compared.where("least != most").select(PRINT).distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), which row of its group of equal texts stays.

    Texts are equal when their bytes are; null counts as empty. Of each group the row with
    the largest doc_id stays. Rows that repeat both id and text stay or go together, and a
    row without an id stays only if its whole group has none. Returns doc_id, keep_id,
    group_size, kept and text_sha256. The ids may be of any type that can be compared.
    """
    prints = stored(with_fingerprints(docs), "fingerprints")
    unsound = stored(differing(docs, prints), "differing-texts").withColumn("differs", F.lit(True))
    # Where texts with one fingerprint differ, their digests tell them apart.
    told_apart = F.when(F.col("differs"), F.col("text_sha256")).otherwise("")
    rows = prints.join(unsound, PRINT, "left").withColumn("told_apart", told_apart).drop("differs")
    key = [*PRINT, "told_apart"]
    groups = rows.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "groups-of-equal-texts")  # so that Spark can split the rows of a huge group in the join
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_duplicates(documents(spark, sf_dir, "doc_id", "text"))
