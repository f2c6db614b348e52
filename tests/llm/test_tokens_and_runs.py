"""Piece encoding, token alignment and periodic runs against the public libraries and plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from fraudlens.llm import alignment, bpe, pieces, repetitions, tables
from test_corpus_jobs import SCHEMA, by_id, texts

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL_FILE, RANK_FILE = os.path.join(FOLDER, pieces.MODEL_FILE), os.path.join(FOLDER, bpe.RANK_FILE)


@pytest.fixture(scope="module")
def public():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def docs(spark):
    own = [*texts(), "a▁b", "<s> x </s>\0", "<|endoftext|>", " x ", "a b a b a b a b"]
    rows = [(i * 2 + 1 if i != 3 else None, text, "s", "clash", "clash") for i, text in enumerate(own)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def random_text(pick: random.Random) -> str:
    return "".join(pick.choices("aabcehinorstAB   \n\t19'éß漢字🙂-_=<|>\0▁", k=pick.randrange(70)))


def test_pieces_of_documents(docs, empty, public):
    encoded = pieces.encode_texts(docs, MODEL_FILE)
    ids, decoded, sums = by_id(encoded), by_id(pieces.decode_texts(encoded, MODEL_FILE)), by_id(pieces.piece_digests(encoded, MODEL_FILE))
    for row in docs.collect():
        expected = public.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert ids[row["doc_id"]]["ids"] == expected
        text = public.decode(expected)
        assert decoded[row["doc_id"]]["text"] == text
        digest = (len(expected), hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(sums[row["doc_id"]])[1:] == digest
    assert pieces.piece_digests(pieces.encode_texts(empty, MODEL_FILE), MODEL_FILE).count() == 0


def test_pieces_of_random_texts_and_ids(public):
    model, pick = pieces.read_model(MODEL_FILE), random.Random(4)
    encoder = pieces.Encoder(model)
    for _ in range(2_000):
        text = random_text(pick)
        assert encoder.encode(text) == public.encode(text)
        ids = [pick.choice([pick.randrange(3, 259), pick.randrange(32_000), 1, 259]) for _ in range(pick.randrange(9))]
        assert pieces.decode(ids, model) == public.decode(ids)


def test_stepping_back_finds_the_only_encoding():
    scores = {"ab": -1.0, "cd": -2.0, "abc": -3.0, "bcd": -4.0, "abcd": -5.0, "da": -6.0}
    model = pieces.PieceModel({x: i for i, x in enumerate(scores)}, scores, list(range(256)), 1, 2, [], frozenset())
    encoder, pick = pieces.Encoder(model), random.Random(5)
    for _ in range(500):
        text = "".join(pick.choices("abcd", k=pick.randrange(1, 14)))
        assert encoder.walk(text) == pieces.merged(text, scores)


def plain_alignment(a: list[int], b: list[int], sizes) -> tuple[str, Counter]:
    """Groups and links by comparing every token with every other one."""
    ends = [np.cumsum([0, *(n[i] for i in ids)]).tolist() for ids, n in zip((a, b), sizes, strict=True)]
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = []
    for start, end in zip(shared, shared[1:], strict=False):
        inside = lambda ids, e: ",".join(str(i) for i, x in zip(ids, e[1:], strict=True) if start < x <= end)
        groups.append(f"{inside(a, ends[0])}|{inside(b, ends[1])}")
    spans = [list(zip(ids, e, e[1:], strict=False)) for ids, e in zip((a, b), ends, strict=True)]
    return ";".join(groups), Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)


def test_alignment(spark, docs, empty, public, monkeypatch):
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    with open(MODEL_FILE, "rb") as file:
        aligner = alignment.Aligner(bpe.read_ranks(RANK_FILE), file.read())
    rows, expected = docs.where("text is null or length(text) < 5000").distinct().collect(), {}
    for row in rows:
        text = row["text"] or ""
        lossless = text and "▁" not in text
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, public.encode(text)) if lossless else ([], [])
        expected[row["doc_id"]] = (*map(len, ids), *plain_alignment(*ids, aligner.sizes))
    counts = Counter(pair for *_, links in expected.values() for pair in links)
    most: dict = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    short = spark.createDataFrame(rows, SCHEMA)
    for size in (alignment.RANGE_BYTES, 40):  # in one piece, and cut into many ranges
        monkeypatch.setattr(alignment, "RANGE_BYTES", size)
        monkeypatch.setattr(alignment.byte_ranges, "__defaults__", (size,))
        aligned = tables.stored(alignment.align_texts(short, RANK_FILE, MODEL_FILE).selectExpr("*", "monotonically_increasing_id() as row"), "test-aligned")
        got = by_id(alignment.rate_links(aligned))
        assert len(got) == len(expected)
        for doc_id, (n_a, n_b, groups, links) in expected.items():
            row = got[doc_id]
            assert (row["n_a"], row["n_b"], row["groups"], row["n_groups"]) == (n_a, n_b, groups, groups.count("|"))
            best = sum(n for pair, n in links.items() if counts[pair] == most[pair[0]])
            assert (row["n_links"], row["n_best"], row["count_sum"]) == (links.total(), best, sum(n * counts[pair] for pair, n in links.items()))
    assert alignment.align_texts(empty, RANK_FILE, MODEL_FILE).count() == 0


def test_very_long_texts_are_aligned_in_ranges(docs, monkeypatch):
    ranges = by_id(alignment.align_texts(docs, RANK_FILE, MODEL_FILE))
    monkeypatch.setattr(alignment, "RANGE_BYTES", 1 << 30)
    assert by_id(alignment.align_texts(docs, RANK_FILE, MODEL_FILE)) == ranges


def test_fragments_compose_in_any_order():
    with open(MODEL_FILE, "rb") as file:
        aligner = alignment.Aligner(bpe.read_ranks(RANK_FILE), file.read())
    pick = random.Random(6)
    for _ in range(300):
        text = random_text(pick).replace("▁", "x") or "x"
        (span, sound), = aligner.spans([text], [0])
        whole = aligner.writer.groups(span)
        end = int(span.a.ends[-1])
        cuts = sorted({-1, end, *(pick.randrange(end + 1) for _ in range(5))})
        parts = [alignment.Fragment.of(span.between(*x), aligner.writer, sound) for x in zip(cuts, cuts[1:], strict=False)]
        while len(parts) > 1:
            i = pick.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i].then(parts[i + 1], aligner.writer)]
        found = parts[0].whole(aligner.writer)
        assert all(np.array_equal(x, y) for x, y in zip(found, whole, strict=True))


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by extending every place for every period."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda x: (x[0], x[2]))


def test_runs_of_random_texts():
    pick = random.Random(7)
    for _ in range(150):
        group = []
        for _ in range(pick.randrange(1, 9)):
            size, letters = pick.choice([0, 1, 5, 20, 60, 200]), pick.choice([1, 2, 3, 9])
            words = [pick.randrange(letters) for _ in range(size)]
            start, period = pick.randrange(size + 1), pick.randrange(1, size // 3 + 2)
            group.append([words[i if i < start else start + (i - start) % period] for i in range(size)] if pick.random() < 0.6 else words)
        found = repetitions.find_runs([np.array(x, np.uint64) for x in group])
        assert [list(map(tuple, x.tolist())) for x in found] == list(map(plain_runs, group))


def test_candidates_come_in_parts(monkeypatch):
    whole = [np.concatenate(x) for x in zip(*repetitions.candidates(500), strict=True)]
    monkeypatch.setattr(repetitions, "CANDIDATES", 50)
    parts = list(repetitions.candidates(500))
    assert len(parts) > 5 and all((np.concatenate(x) == y).all() for x, y in zip(zip(*parts, strict=True), whole, strict=True))


def test_runs_of_documents(docs, empty):
    got = by_id(repetitions.periodic_runs(docs))
    for row in docs.where("text is null or length(text) < 20000").collect():
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words)
        cut = {i for start, length, period in runs for i in range(start + period, start + length)}
        found = got[row["doc_id"]]
        assert (found["n_words"], [tuple(x) for x in found["runs"]]) == (len(words), runs)
        assert found["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in cut).decode()
    assert len(got) > 20 and repetitions.periodic_runs(empty).count() == 0


def test_packed_ids_of_long_words(public):
    ranks, pick = bpe.read_ranks(RANK_FILE), random.Random(6)
    by_rank = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoders = [(bpe.Encoder(ranks), by_rank.encode_ordinary), (pieces.Encoder(pieces.read_model(MODEL_FILE)), public.encode)]
    for length in [*range(1, 200), 5_000]:
        text = "".join(pick.choices("aehinorst漢é", k=length))
        for encoder, expected in encoders:
            assert encoder.packed(text) == np.array(expected(text), np.int32).tobytes()
