"""Text quality: histogram gradient-boosted trees over document statistics.

The statistics are taken from each whole text in parallel. The trees are grown on a bounded
sample of labelled documents and flattened into arrays, so a batch of documents walks down
all trees with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import documents
from fraudlens.llm.words import pieces, text_bytes

TRAINING_ROWS = 20_000  # labelled documents used at most, chosen by a hash of their id
ACCEPTED_SCORE = 0.3
BINS = 64
TREES = 60
DEPTH = 4
LEARNING_RATE = 0.15
MIN_LEAF_WEIGHT = 2.0
REGULARIZATION = 1.0

STATISTICS = (
    "log_bytes",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "bar_share",
    "newline_share",
    "non_ascii_share",
    "mean_word_length",
    "distinct_word_share",
    "top_word_share",
    "repeated_word_share",
    "symbol_end_share",
    "capital_word_share",
    "repeated_line_share",
    "mean_line_words",
)

_CLASSES = np.zeros((256, 7))
for _i, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{}~", b"|", b"\n", bytes(range(128, 256)))
):
    _CLASSES[list(_members), _i] = 1
_SYMBOLS = frozenset(b"!#$%&*+/<=>@[\\]^_`{}~|")


def statistics(data: bytes) -> list[float]:
    """The statistics of one text; an empty text has zeros."""
    if not data:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    counts: Counter[bytes] = Counter()
    repeated = symbol_ends = capitals = n = 0
    last = None
    for piece in pieces(data):
        words = piece.split()
        counts.update(words)
        n += len(words)
        for word in words:
            repeated += word == last
            symbol_ends += word[-1] in _SYMBOLS
            last = word
        capitals += sum(map(bytes.isupper, words))
    lines = [line for line in data.split(b"\n") if line]
    n = max(n, 1)
    return [
        float(np.log1p(len(data))),
        *shares.tolist(),
        (len(data) - n + 1) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        repeated / n,
        symbol_ends / n,
        capitals / n,
        1 - len(set(lines)) / max(len(lines), 1),
        float(np.log1p(n / max(len(lines), 1))),
    ]


@dataclass(frozen=True)
class Trees:
    """Full binary trees as arrays: node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # values above it go right
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            right = np.take_along_axis(rows, self.feature[trees, node], 1) > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the last bin that goes left which gain most.

    A node without a useful split sends every row left.
    """
    best_gain = np.full(nodes, 1e-9)
    best_feature = np.zeros(nodes, np.int64)
    best_bin = np.full(nodes, BINS - 1)
    for feature in range(bins.shape[1]):
        cell = node * BINS + bins[:, feature]
        g, h = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(1) for x in (gradient, weight))
        rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
        value = lambda a, b: a**2 / (b + REGULARIZATION)
        gain = value(g, h) + value(rest_g, rest_h) - value(g[:, -1:], h[:, -1:])
        gain[(h < MIN_LEAF_WEIGHT) | (rest_h < MIN_LEAF_WEIGHT)] = 0
        at = gain.argmax(1)
        better = gain[np.arange(nodes), at] > best_gain
        best_gain = np.where(better, gain[np.arange(nodes), at], best_gain)
        best_feature[better] = feature
        best_bin[better] = at[better]
    return best_feature, best_bin


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosts trees on histograms of the statistics; without rows every text scores 0.5."""
    inner = 2**DEPTH - 1
    if not len(rows):
        return Trees(np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)), 0.0)
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], 1)
    edges = np.vstack([edges, np.full(rows.shape[1], np.inf)])
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        feature, last_bin = np.zeros(inner, np.int64), np.zeros(inner, np.int64)
        node = np.zeros(len(rows), np.int64)
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            feature[first : first + nodes], last_bin[first : first + nodes] = _best_splits(bins, node - first, nodes, gradient, weight)
            node = 2 * node + 1 + (bins[np.arange(len(rows)), feature[node]] > last_bin[node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (gradient, weight))
        leaf = LEARNING_RATE * g / (h + REGULARIZATION)
        total += leaf[node - inner]
        features.append(feature)
        thresholds.append(edges[last_bin, feature])
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(x) for x in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Learns from labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    At most ``max_rows`` labels are used, those whose ids have the smallest hashes. Null
    labels and labels of missing documents are left out.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = with_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(chosen), "doc_id")
    found = rows.orderBy("doc_id").select("statistics", "quality").toPandas()
    return grow(np.array(found["statistics"].tolist()).reshape(-1, len(STATISTICS)), found["quality"].to_numpy(float))


def score_texts(docs: DataFrame, trees: Trees, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name``: the probability that the whole text is good.

    A null text counts as empty. All other columns are kept.
    """

    @F.pandas_udf("double")
    def score(texts):
        rows = [statistics((x or "").encode()) for x in texts]
        return pd.Series(trees.score(np.array(rows).reshape(-1, len(STATISTICS))))

    return docs.withColumn(name, score("text"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for checking: one id in five, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Trees:
    """The classifier learned from a data folder's labels, without the held-out ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    return train(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and whether it is accepted."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    scored = score_texts(docs, train_on_labels(spark, docs, sf_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
