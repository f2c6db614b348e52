"""Aligns the tokens that two tokenizers make of the same texts.

Both cut " " + text into byte strings. Where a token of either ends at the same byte, a group
ends: the smallest stretches that both cut the same way. Very long texts are cut into byte
ranges that different tasks align. What a range says by itself is a fragment: tokens up to the
first shared end, whole groups, and tokens after the last shared end. Fragments compose, and
the way they are bracketed doesn't matter, so they are put together in a tree.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fraudlens.llm.bpe import RANK_FILE, SPLIT_PATTERN, read_ranks
from fraudlens.llm.pieces import MODEL_FILE, SPACE
from fraudlens.llm.tables import documents, join_narrow, stored
from fraudlens.llm.words import text_bytes

RANGE_BYTES = 64 << 10  # longer texts are cut into ranges of at least this size
FAN = 16  # fragments that are put together at a time
BATCH_TEXTS = 256  # encoded at a time
PAIR_SHIFT = 32  # a pair of ids is one number: the first id, shifted, and the second
ALIGNED = "doc_id {}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class ByteTokens:
    """A byte-level BPE vocabulary of ranks; the space before a text is its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A piece model, which puts a space before a text by itself."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.vocab_size())
        plain = lambda i: b"" if self.pieces.is_control(i) else self.pieces.id_to_piece(i).replace(SPACE, " ").encode()
        self.tokens = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else plain(i) for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


class Tokens(NamedTuple):
    """Token ids of one tokenizer, and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray

    def join(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))

    def between(self, start: int, end: int) -> Tokens:
        """Those that end after ``start`` and at ``end`` at the latest."""
        i, j = np.searchsorted(self.ends, [start, end], "right")
        return Tokens(self.ids[i:j], self.ends[i:j])


class Span(NamedTuple):
    """The tokens of both tokenizers in a stretch of text."""

    a: Tokens
    b: Tokens

    def __add__(self, other: Span) -> Span:
        return Span(self.a.join(other.a), self.b.join(other.b))

    def between(self, start: int, end: int) -> Span:
        return Span(self.a.between(start, end), self.b.between(start, end))


class Groups(NamedTuple):
    """Whole groups: how they read, and how often each pair of ids overlaps in them."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n: int = 0
    pairs: np.ndarray = np.zeros(0, np.int64)
    times: np.ndarray = np.zeros(0, np.int64)

    def __add__(self, other: Groups) -> Groups:
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b, self.n + other.n, pairs, times)


class Writer:
    """Writes groups as 'a1,a2|b1;a3|b2,b3;': each id is written together with what follows it."""

    def __init__(self, n_a: int, n_b: int):
        self.first_b = 2 * n_a
        self.words = [f"{i}{sign}" for i in range(n_a) for sign in ",|"] + [f"{i}{sign}" for i in range(n_b) for sign in ",;"]

    def groups(self, span: Span) -> Groups:
        """The groups of a stretch that starts and ends where both tokenizers cut."""
        (a, a_ends), (b, b_ends) = span
        if not len(a) or not len(b):
            return Groups()
        start = min(a_ends[0], b_ends[0])
        marks = np.zeros(a_ends[-1] - start + 1, np.int8)
        marks[a_ends - start] = 1
        marks[b_ends - start] += 2
        marks = marks[np.flatnonzero(marks)]  # one for each end: 1 or 2 for one tokenizer, 3 for both
        of_a, of_b, shared = marks & 1, marks >> 1, marks == 3
        seen_a, seen_b, closed = np.cumsum(of_a), np.cumsum(of_b), np.cumsum(shared) - shared
        # Between two ends lies exactly one overlap: that of the tokens which are open there.
        links = a[seen_a - of_a] << PAIR_SHIFT | b[seen_b - of_b]
        pairs, times = np.unique(links, return_counts=True)
        is_a, is_b = of_a.astype(bool), of_b.astype(bool)
        before = np.concatenate([[0], seen_b[shared][:-1]])  # of the second tokenizer, before each group
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before[closed[is_a]]] = 2 * a + shared[is_a]
        order[np.arange(len(b)) + seen_a[shared][closed[is_b]]] = self.first_b + 2 * b + shared[is_b]
        text = "".join(map(self.words.__getitem__, order.tolist()))
        return Groups(text, len(a), len(b), len(before), pairs, times)


class Fragment(NamedTuple):
    """What a byte range tells: an open start, whole groups, and an open end.

    Without any shared end in it, everything is in ``head`` and there is no ``tail``.
    """

    head: Span
    groups: Groups
    tail: Span | None
    sound: bool = True  # whether both tokenizers give back the text

    @classmethod
    def of(cls, span: Span, writer: Writer, sound: bool = True) -> Fragment:
        shared = np.intersect1d(span.a.ends, span.b.ends, assume_unique=True)
        if not len(shared):
            return cls(span, Groups(), None, sound)
        first, last = int(shared[0]), int(shared[-1])
        return cls(span.between(-1, first), writer.groups(span.between(first, last)), span.between(last, 1 << 62), sound)

    def then(self, right: Fragment, writer: Writer) -> Fragment:
        """The fragment of this range and the next one together."""
        sound = self.sound and right.sound
        if self.tail is None:
            return Fragment(self.head + right.head, right.groups, right.tail, sound)
        if right.tail is None:
            return Fragment(self.head, self.groups, self.tail + right.head, sound)
        return Fragment(self.head, self.groups + writer.groups(self.tail + right.head) + right.groups, right.tail, sound)

    def whole(self, writer: Writer) -> Groups:
        """The groups of a whole text: where it starts and ends, both tokenizers cut."""
        return writer.groups(self.head) + self.groups if self.sound else Groups()


class Aligner:
    """Both tokenizers; built for each task, so that a worker keeps nothing of it afterwards."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.both = (ByteTokens(ranks), PieceTokens(model))
        self.sizes = [np.array([len(x) for x in t.tokens], np.int64) for t in self.both]
        self.writer = Writer(*map(len, self.sizes))

    def spans(self, texts: list[str], starts: list[int]) -> Iterator[tuple[Span, bool]]:
        """The tokens of each text, which begins at a byte of its document, and whether they give it back."""
        encoded = [t.encode(texts) for t in self.both]
        for text, start, *ids in zip(texts, starts, *encoded, strict=True):
            data = f" {text}".encode()
            sound = all(b"".join(map(t.tokens.__getitem__, x)) == data for t, x in zip(self.both, ids, strict=True))
            tokens = [np.array(x, np.int64) for x in ids]
            yield Span(*(Tokens(x, start + np.cumsum(n[x])) for x, n in zip(tokens, self.sizes, strict=True))), sound


_SEAM = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def byte_ranges(text: str, size: int = RANGE_BYTES) -> Iterator[tuple[int, str]]:
    """Cuts a text into parts of at least ``size`` bytes, each with the byte at which it starts.

    Cuts are made at single spaces, where both tokenizers start anew. That space is dropped,
    since encoding puts one before each part.
    """
    start = at = 0
    while seam := _SEAM.search(text, at + size):  # a character has at least one byte
        part = text[at : seam.start()]
        yield start, part
        start += 1 + len(part.encode())
        at = seam.end()
    yield start, text[at:]


def _result(doc_ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    columns = [
        doc_ids,
        *(pa.array([getattr(x, name) for x in found], pa.int64()) for name in ("n_a", "n_b", "n")),
        pa.array([x.text[:-1] for x in found], pa.string()),
        pa.array([x.pairs for x in found], pa.list_(pa.int64())),
        pa.array([x.times for x in found], pa.list_(pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def align_texts(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of a piece model (B) lie over each text.

    Returns doc_id, the numbers of tokens and groups, ``groups`` ("a1,a2|b1;a3|b2,b3": ids of A
    and of B in order), ``pairs`` (each pair of overlapping tokens, see ``PAIR_SHIFT``) and
    ``times`` (how often each does). One row per input row. Texts that are null or empty, and
    those that either tokenizer doesn't give back byte for byte, have no tokens.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        tokenizers = spark.sparkContext.broadcast((read_ranks(rank_file), file.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ALIGNED.format(kind)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = [x.decode() for x in text_bytes(part.column("text"))]
                spans = aligner.spans(texts, [0] * len(texts))
                found = [aligner.writer.groups(x) if text and sound else Groups() for text, (x, sound) in zip(texts, spans, strict=True)]
                yield _result(part.column("doc_id"), found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = [row | {"number": i, "start": start, "text": text} for i, (start, text) in enumerate(byte_ranges(row["text"]))]
                yield pa.RecordBatch.from_pylist(parts, _ranges(batch.schema))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers.value)
        for batch in batches:
            spans = aligner.spans(batch.column("text").to_pylist(), batch.column("start").to_pylist())
            packed = [pickle.dumps(Fragment.of(span, aligner.writer, sound)) for span, sound in spans]
            names = ["doc_id", "row", "number"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(packed, pa.binary())], [*names, "fragment"])

    def compose(table: pa.Table) -> pa.Table:
        writer = _writer(tokenizers.value)
        table = table.sort_by("number")
        total = reduce(lambda x, y: x.then(y, writer), map(pickle.loads, table.column("fragment").to_pylist()))
        number = pa.array([table.column("number")[0].as_py() // FAN], pa.int32())
        return pa.table([*(table.column(x)[:1] for x in ("doc_id", "row")), number, pa.array([pickle.dumps(total)], pa.binary())], names=table.column_names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            writer = writer or _writer(tokenizers.value)
            yield _result(batch.column("doc_id"), [pickle.loads(x).whole(writer) for x in batch.column("fragment").to_pylist()])

    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > RANGE_BYTES, F.lit(False))
    short = docs.where(~is_long).mapInArrow(align, schema)
    keyed = stored(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    ranges = keyed.mapInArrow(cut, f"doc_id {kind}, text string, row long, number int, start long")
    fragment_schema = f"doc_id {kind}, row long, number int, fragment binary"
    fragments = stored(ranges.repartition("row", "number").mapInArrow(measure, fragment_schema), "fragments")
    most = fragments.agg(F.max("number")).first()[0] or 0
    while most > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("number") / FAN)).applyInArrow(compose, fragment_schema)
        most //= FAN
    return short.unionByName(fragments.mapInArrow(finish, schema))


def _ranges(schema: pa.Schema) -> pa.Schema:
    return schema.append(pa.field("number", pa.int32())).append(pa.field("start", pa.int64()))


def _writer(tokenizers: tuple[dict[bytes, int], bytes]) -> Writer:
    ranks, model = tokenizers
    return Writer(max(ranks.values()) + 1, SentencePieceProcessor(model_proto=model).vocab_size())


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to stored rows of ``align_texts`` with a key ``row``.

    A pair of ids counts once for each row in which its tokens overlap. ``count_sum`` adds up
    the counts of a row's links; ``n_best`` are its links whose count no other pair with the same
    id of A exceeds. Pairs are counted within each task first, so common ones cost no more.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = stored(links.groupBy("pairs").agg(F.count("*").alias("rows")), "link-counts")
    a = F.shiftright("pairs", PAIR_SHIFT)
    most = counts.groupBy(a.alias("a")).agg(F.max("rows").alias("most"))
    rated = counts.withColumn("a", a).join(most, "a").select("pairs", "rows", (F.col("rows") == F.col("most")).alias("best"))
    sums = (
        join_narrow(links, stored(rated, "rated-links"), "pairs")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("rows")).alias("count_sum"),
        )
    )
    none = F.lit(0).cast("long")
    added = {name: F.coalesce(name, none) for name in ("n_links", "n_best", "count_sum")}
    return aligned.join(sums, "row", "left").withColumns(added)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of both vocabularies align in every document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_texts(documents(spark, sf_dir, "doc_id", "text"), os.path.join(folder, RANK_FILE), os.path.join(folder, MODEL_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = found.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times", F.monotonically_increasing_id().alias("row"))
    rated = rate_links(stored(kept, "aligned-tokens"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
