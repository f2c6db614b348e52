"""SentencePiece BPE: encodes texts with a piece model, and decodes the ids.

A text's spaces become "▁", one is put in front, and neighbouring parts merge into pieces, the
piece with the best score first. The encoder reaches the same pieces without merging: from the
left it takes the longest piece that fits its left neighbour, and steps back where none does.
Two pieces fit if merging the characters of both gives just these two. Places from which no
encoding goes on are marked in a bitfield, so none is tried twice and the work stays linear.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from fraudlens.llm.tables import documents
from fraudlens.llm.words import text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_WORDS = 100_000  # a task keeps up to twice as many
REMEMBERED_LENGTH = 64  # longer words are encoded each time
REMEMBERED_PAIRS = 200_000
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceModel(NamedTuple):
    """What a model file holds: the pieces that merging can make, and the ids around them."""

    pieces: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]  # of the 256 bytes, for characters that no piece has
    begin: int
    end: int
    surfaces: list[bytes]  # what each id decodes to
    spaced: frozenset[int]  # pieces that start with a space


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merges the characters of a text: the pair with the best score first, of equal ones the leftmost."""
    parts = list(text)
    while True:
        found = [(-scores[x], i) for i, x in enumerate(map(str.__add__, parts, parts[1:])) if x in scores]
        if not found:
            return parts
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def read_model(path: str) -> PieceModel:
    """Reads a BPE model with byte pieces and without text normalisation; others are refused."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kind = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    by_kind = {k: [i for i, x in enumerate(proto.pieces) if x.type == k] for k in kind.values()}
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    own_matches = by_kind[kind.Value("USER_DEFINED")] or by_kind[kind.Value("UNUSED")]
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or not plain or own_matches:
        raise ValueError(f"{path} is no BPE model with byte pieces and unchanged text")
    normal = by_kind[kind.Value("NORMAL")]
    scores = {proto.pieces[i].piece: proto.pieces[i].score for i in normal}
    surfaces = [b""] * len(proto.pieces)
    for i in normal:
        surfaces[i] = proto.pieces[i].piece.replace(SPACE, " ").encode()
    for i in by_kind[kind.Value("UNKNOWN")]:
        surfaces[i] = trainer.unk_surface.encode()
    byte_ids = sorted(by_kind[kind.Value("BYTE")], key=lambda i: int(proto.pieces[i].piece[3:5], 16))
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    pieces = {proto.pieces[i].piece: i for i in normal}
    spaced = frozenset(i for piece, i in pieces.items() if piece.startswith(SPACE))
    return PieceModel(pieces, scores, byte_ids, trainer.bos_id, trainer.eos_id, surfaces, spaced)


class Words(dict):
    """The ids of words, packed as 32-bit integers.

    New words are encoded when they are asked for, and the older half is forgotten at times.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        super().__init__()
        self.encode = encode
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word) or array("i", self.encode(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found


class Encoder:
    """Encodes texts; built for each task, so that a worker keeps nothing of it afterwards."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.pieces:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fitting: set[tuple[str, str]] = set()
        self.unfitting: set[tuple[str, str]] = set()
        self.shorter = lru_cache(maxsize=None)(self._shorter)  # at most one entry for each piece
        # Characters that no longer piece has never merge, and where no piece goes on with a space
        # after another character, words don't either. So such parts are encoded by themselves.
        joined = re.escape("".join(sorted({x for piece in model.pieces if len(piece) > 1 for x in piece} - {SPACE})))
        across_words = any(SPACE in piece.lstrip(SPACE) for piece in model.pieces)
        self.split = re.compile(f"[{SPACE}{joined}]+|[^{SPACE}{joined}]+" if across_words else f"{SPACE}*[{joined}]+|[^{SPACE}{joined}]+|{SPACE}+").findall
        self.words = Words(self._word)

    def _shorter(self, piece: str) -> str:
        """The next shorter piece that a piece begins with; a single character always counts."""
        starts = (piece[:size] for size in range(len(piece) - 1, 0, -1))
        return next((x for x in starts if len(x) == 1 or x in self.model.pieces), "")

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of both pieces gives these two; the first one may be empty."""
        if max(len(self.fitting), len(self.unfitting)) >= REMEMBERED_PAIRS:
            self.fitting.clear()
            self.unfitting.clear()
        fits = merged("".join(pair), self.model.scores) == [x for x in pair if x]
        (self.fitting if fits else self.unfitting).add(pair)
        return fits

    def walk(self, text: str) -> list[str]:
        """The pieces of a text, as merging would leave them."""
        fitting, unfitting, size = self.fitting, self.unfitting, len(text)
        longest = [1] * size
        for last, n in self.automaton.iter(text):  # by end, so the longest piece of a place comes last
            longest[last - n + 1] = n
        failed = bytearray(size // 8 + 1)  # a bit for each place from which no encoding goes on
        chosen: list[str] = []
        at, before, piece = 0, "", text[: longest[0]] if text else ""
        while at < size:
            if piece:
                end = at + len(piece)
                pair = (before, piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (pair in fitting or pair not in unfitting and self._fits(pair)):
                    chosen.append(piece)
                    if end == size:
                        break
                    at, before, piece = end, piece, text[end : end + longest[end]]
                else:
                    piece = self.shorter(piece)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = chosen.pop()
                at -= len(last)
                before = chosen[-1] if chosen else ""
                piece = self.shorter(last)
        return chosen

    def _word(self, word: str) -> list[int]:
        known, found = self.model.pieces, self.walk(word)
        try:
            return [known[piece] for piece in found]
        except KeyError:  # some character is in no piece
            return [i for piece in found for i in ([known[piece]] if piece in known else map(self.model.byte_ids.__getitem__, piece.encode()))]

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, without begin and end; an empty text has none."""
        words = self.split(f"{SPACE}{text}".replace(" ", SPACE)) if text else ()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        """The ids of a text as a list."""
        return np.frombuffer(self.packed(text), np.int32).tolist()


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """Replaces every byte that belongs to no character, not just every group of them."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


def decode(ids: list[int], model: PieceModel) -> str:
    """The text of some ids, without the space that encoding puts in front."""
    parts = list(map(model.surfaces.__getitem__, ids))
    # Begin and end have no text, but part the bytes on both sides.
    inner = (i for i, part in enumerate(parts) if not part) if b"" in parts[1:-1] else ()
    cuts = [-1, *inner, len(parts)]
    text = "".join(b"".join(parts[i + 1 : j]).decode("utf-8", "replace-each-byte") for i, j in pairwise(cuts))
    return text[next((i for i, part in zip(ids, parts, strict=True) if part), None) in model.spaced :]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids, the piece ids of each whole text between begin and end id; one row per input row.

    A null text counts as empty; an empty text has just the two ids. ``model_file`` is read where
    the job is started and sent to the workers (a vocabulary has a fixed size).
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        begin, end = (np.int32(i).tobytes() for i in (model.value.begin, model.value.end))
        for batch in batches:
            ids = [np.frombuffer(begin + encoder.packed(data.decode()) + end, np.int32) for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ids, to the rows (doc_id, ids) that ``encode_texts`` returns."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(row.values.to_pylist(), model.value) for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(read, f"doc_id {kind}, ids array<int>, text string")


def piece_digests(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decodes the ids that ``encode_texts`` returns and sums up each row.

    Returns doc_id, the number of ids, the SHA-256 of the ids as little-endian 32-bit integers
    and that of the decoded text.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column("ids")]
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, ids), pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(decode(x.tolist(), model.value).encode()).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(digest, DIGEST_SCHEMA)


def piece_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of pieces and the digests of its ids and of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return piece_digests(encode_texts(documents(spark, sf_dir, "doc_id", "text"), model_file), model_file)
