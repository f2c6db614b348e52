"""Byte-level BPE: encodes texts with a vocabulary of ranked byte strings, and decodes the ids.

An encoding is right exactly when each pair of neighbouring tokens is what the merge rules
make of that pair's bytes. So instead of merging, the encoder walks from the left, takes the
longest token that fits its left neighbour, and steps back where none does. Whether two
tokens fit is worked out once and remembered, which keeps the walk linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.pieces import Words
from fraudlens.llm.tables import documents
from fraudlens.llm.words import text_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of this vocabulary: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: one base64 byte string and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class LongestTokens(dict):
    """The longest token that a text begins with; -1 if there is none.

    Only paths in the trie of the tokens are asked for, so there are few different ones.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, start: str) -> int:
        data = start.encode("latin-1")
        starts = (data[:size] for size in range(len(data), 0, -1))
        found = self[start] = next((self.ranks[x] for x in starts if x in self.ranks), -1)
        return found


class Encoder:
    """Encodes texts; built for each task, so that a worker keeps nothing of it afterwards."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.longest_token = max(map(len, ranks))
        self.fits = lru_cache(maxsize=200_000)(self._fits)
        self.edges = lru_cache(maxsize=None)(self._edges)  # at most one entry for each token
        self.longest = LongestTokens(ranks)
        self.pieces = Words(self._piece)

    def _edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that stand at a token's left and at its right edge while it is merged.

        Each comes with the rank of the merge that takes it up; for the token itself, which
        nothing takes up, that is the number of ranks.
        """
        last = len(self.ranks)
        own = (token, last)
        if len(token) == 1:
            return [own], [own]
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], last), i) for i in range(len(parts) - 1))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        rank = self.ranks[token]
        taken = lambda edge: [own, (edge[0][0], rank), *edge[1:]]
        return taken(self.edges(parts[0])[0]), taken(self.edges(parts[1])[1])

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank ends in exactly these two.

        It does unless two parts that meet at the border would merge before either is taken
        up on its own side; of equal merges, the one further left comes first.
        """
        last = len(self.ranks)
        for a, a_taken in self.edges(self.tokens[left])[1]:
            for b, b_taken in self.edges(self.tokens[right])[0]:
                rank = self.ranks.get(a + b, last)
                if rank < a_taken and rank <= b_taken and rank < last:
                    return False
        return True

    def _walk(self, piece: bytes) -> list[int]:
        """The token ids of one piece that is no token itself."""
        text, end = piece.decode("latin-1"), len(piece)
        fits, longest, sizes, reach, path = self.fits, self.longest, self.sizes, self.longest_token, self.automaton.longest_prefix
        failed: set[int] = set()  # places where no encoding has a border
        chosen: list[int] = []
        at, before = 0, -1
        start = text[:reach]
        rank = longest[start[: path(start)]]
        while True:
            while rank >= 0 and (before >= 0 and not fits(before, rank) or failed and at + sizes[rank] in failed):
                rank = longest[text[at : at + sizes[rank] - 1]]
            if rank >= 0:
                chosen.append(rank)
                at += sizes[rank]
                if at == end:
                    return chosen
                before = rank
                start = text[at : at + reach]
                rank = longest[start[: path(start)]]
            else:
                failed.add(at)
                last = chosen.pop()
                at -= sizes[last]
                before = chosen[-1] if chosen else -1
                rank = longest[text[at : at + sizes[last] - 1]]

    def _piece(self, piece: str) -> list[int]:
        data = piece.encode()
        return [self.ranks[data]] if data in self.ranks else self._walk(data)

    def packed(self, text: str) -> bytes:
        """The ids of a text, as the merge rules give them, as 32-bit integers; special tokens are ordinary text."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> list[int]:
        """The ids of a text as a list."""
        return np.frombuffer(self.packed(text), np.int32).tolist()


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids, the token ids of each whole text; one row per input row.

    A null text counts as empty; an empty text has no tokens. ``rank_file`` is read where the
    job is started and sent to the workers (a vocabulary has a fixed size), so they need no
    access to it.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            ids = [np.frombuffer(encoder.packed(data.decode()), np.int32) for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def token_digests(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decodes the ids that ``encode_texts`` returns and sums up each row.

    Returns doc_id, the number of tokens, the SHA-256 of the ids as little-endian 32-bit
    integers and that of the decoded bytes.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(rank_file).items()})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column("ids")]
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, ids), pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(b"".join(map(token, x.tolist()))).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(digest, TOKEN_SCHEMA)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the decoded text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(encode_texts(documents(spark, sf_dir, "doc_id", "text"), rank_file), rank_file)
