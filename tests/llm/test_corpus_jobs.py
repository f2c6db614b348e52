"""Corpus jobs against plain versions of themselves, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise, product

import numpy as np
import pytest
import tiktoken

from fraudlens.llm import bpe, components, exact, jaccard, licenses, mixing, quality, sketches, substrings, tables, transcripts, warc

SCHEMA = "doc_id long, text string, source string, size string, copies string"
WORDS = "red green blue black white one two three four five six seven eight nine ten".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, short, empty, null and very long texts."""
    base, passage = prose(1, 120), prose(2, 40)
    edited = [" ".join([*base.split()[: 10 * i], f"new{i}", *base.split()[10 * i + 1 :]]) for i in range(1, 9)]
    return [
        base, *edited, base, base.upper(), f"{prose(3, 60)} {passage} {prose(4, 5)}", f"{prose(5, 80)}\n{passage}",
        f"{passage} {passage}", "one two three", "One  two\tthree", "one", "", None, None, "   \n", "漢字 é x\x1cy 🙂",
        prose(6, 30_000), "a" * 70_000, f"{'a' * 70_000}b", "word " * 3_000,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, f"s{i % 4}" if i % 5 else None, "clash", "clash") for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_empty_tables_give_empty_results(spark, empty):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact.exact_duplicates(empty),
        jaccard.near_duplicates(empty),
        substrings.without_repeats(empty),
        mixing.mix_sources(empty),
        bpe.encode_texts(empty, rank_file),
        quality.score_texts(empty, quality.train(empty, labels)),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_exact_duplicates(docs):
    got = exact.exact_duplicates(docs).collect()
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    assert len(got) == len(rows)
    for row in got:
        text = dict(rows)[row["doc_id"]]
        group = [i for i, other in rows if other == text]
        expected = (max(group), len(group), row["doc_id"] == max(group), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(row)[1:] == expected


def test_fingerprints_of_parts_combine():
    data = os.urandom(20_000)
    for cut in (0, 1, 4096, 5000, 20_000):
        assert exact.fingerprint(data[:cut]) + exact.fingerprint(data[cut:]) == exact.fingerprint(data)
    assert exact.fingerprint(b"\0") != exact.fingerprint(b"")


def test_texts_that_share_a_fingerprint_are_told_apart(docs, monkeypatch):
    prints = exact.with_fingerprints(docs).selectExpr("doc_id", "0L as fingerprint", "n_bytes", "text_sha256")
    monkeypatch.setattr(exact, "with_fingerprints", lambda _: prints)
    test_exact_duplicates(docs)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates(docs):
    sets = {r["doc_id"]: shingle_set(r["text"]) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(jaccard.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_blocks_of_a_large_pool_find_the_same_links(docs, monkeypatch):
    monkeypatch.setattr(jaccard, "SEARCHED_SHINGLES", 300)
    test_near_duplicates(docs)


def random_sets(pick: np.random.Generator) -> list[np.ndarray]:
    return [np.unique(pick.choice(20, size=pick.integers(1, 50))) for _ in range(120)]


def sets_of_passages(pick: np.random.Generator) -> list[np.ndarray]:
    """Sets that share whole passages of 20 shingles, each with up to 25 others of its own."""
    passages = [np.concatenate([np.arange(20) + 20 * k for k in pick.choice(6, size=pick.integers(1, 6), replace=False)]) for _ in range(150)]
    return [np.concatenate([x, 1000 * i + 1000 + np.arange(pick.integers(25))]) for i, x in enumerate(passages)]


@pytest.mark.parametrize("make", [random_sets, sets_of_passages])
@pytest.mark.parametrize("seed", range(4))
def test_search_equals_comparing_all_pairs(make, seed):
    sets = sorted((np.sort(x).astype(np.uint64) for x in make(np.random.default_rng(seed))), key=len)
    label = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                label[label == label[i]] = label[j]
    found = jaccard.search(np.array([len(x) for x in sets]), sets)
    assert 1 < len(set(label.tolist())) < len(sets)
    assert ((found[:, None] == found) == (label[:, None] == label)).all()


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id + 1 as a", "id as b").unionByName(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_repeated_passages(docs):
    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in docs.collect()}
    seen: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            seen.setdefault(tuple(words[i][k : k + 13]), i)
    got = by_id(substrings.without_repeats(docs))
    for i, own in words.items():
        cut = {j for k in range(len(own) - 12) if seen[tuple(own[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(w for j, w in enumerate(own) if j not in cut).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(own), len(cut), kept)
    assert sum(r["n_removed"] for r in got.values()) > 1000


def test_mixing(docs):
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    sizes: dict = {}
    for row in got:
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rate = left / max(1, sum(weight[s] for s in order if s not in full))
        above = {s for s in order if s not in full and rate * weight[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for source in order:
        rows = [r for r in got if r["source"] == source]
        target = 3 * sizes[source] if source in full else rate * weight[source]
        assert all(r["target"] == pytest.approx(target) and r["taken"] in range(0, 3 * r["size"] + 1, max(1, r["size"])) for r in rows)
        assert abs(sum(r["taken"] for r in rows) - target) <= 3 * max(r["size"] for r in rows)


def test_encoding_equals_the_public_library(docs):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    encoded = bpe.encode_texts(docs, rank_file)
    ids_of, got = by_id(encoded), by_id(bpe.token_digests(encoded, rank_file))
    for row in docs.collect():
        text = row["text"] or ""
        ids = np.array(public.encode_ordinary(text), "<u4")
        expected = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[row["doc_id"]])[1:] == expected
        assert ids_of[row["doc_id"]]["ids"] == ids.tolist()


def test_encoding_of_random_texts():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoder, pick = bpe.Encoder(ranks), random.Random(3)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for _ in range(500):
        text = "".join(pick.choices("aabcehinorstAB  \n\t19'éß漢🙂-_=<|>", k=pick.randrange(80)))
        assert encoder.encode(text) == public.encode_ordinary(text)


def test_quality_on_held_out_documents(spark):
    good = [prose(i, 40 + i % 50) for i in range(300)]
    bad = [f"{x}*** ".join(prose(i, 40 + i % 50).split()) for i, x in enumerate(["%", "$", "#"] * 100)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(good + bad)] + [(999, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 300) as quality").where("doc_id != 999")
    trees = quality.train(docs, labels.where(~quality.held_out()))
    scored = quality.score_texts(docs, trees).join(labels, "doc_id").where(quality.held_out()).collect()
    assert len(scored) > 80 and all((r["quality_score"] >= quality.ACCEPTED_SCORE) == r["quality"] for r in scored)


def test_sketches():
    a, b = prose(1, 3_000), prose(2, 1_000)
    first, second, both = (sketches.sketch(x.encode()) for x in (a, b, f"{a} {b}"))
    assert len(np.setxor1d(sketches.merge(first, second), both)) <= 2  # only the seam differs
    assert sketches.resemblance(first, both) == pytest.approx(0.75, abs=0.12)
    assert sketches.containment(first, both) == pytest.approx(1, abs=0.02)
    assert sketches.distinct_shingles(first) == pytest.approx(2_996, rel=0.25)
    assert sketches.resemblance(sketches.sketch(b""), sketches.sketch(b"")) == 1


def test_fingerprint_columns(docs):
    rows = docs.select("source", "text", sketches.fingerprint("text").alias("fingerprint"))
    assert all(r["fingerprint"] == sketches.to_text(sketches.sketch((r["text"] or "").encode())) for r in rows.collect())
    merged = {r["source"]: r["fingerprint"] for r in sketches.merged_fingerprints(rows.where("source is not null"), "source").collect()}
    for source, found in merged.items():
        hashes = [sketches.sketch((r["text"] or "").encode()) for r in docs.collect() if r["source"] == source]
        assert found == sketches.to_text(np.unique(np.concatenate(hashes))[: sketches.KEPT_HASHES])


def test_web_archive_round_trip(spark, tmp_dir):
    pages = [(i, f"http://a.example/{i} x" if i % 3 else None, text) for i, text in enumerate([*texts(), *texts()])]
    path = os.path.join(tmp_dir, "archive")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archive(warc.mark_revisits(table), path)
    got = {r["page_id"]: r for r in warc.read_archive(spark, path, with_payload=True).collect()}
    first: dict = {}
    for i, _, text in pages:
        data = (text or "").encode()
        to = first.setdefault(data, i) if len(data) >= warc.LEAST_REVISITED_BYTES else i
        expected = ("response", None, data) if to == i else ("revisit", to, None)
        assert (got[i]["record_type"], got[i]["refers_to"], got[i]["payload"]) == expected
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_archive_carries_its_dictionary():
    records = [prose(i, 200).encode() for i in range(2_000)]
    frames = list(warc.compressed(iter(records)))
    assert frames[0].startswith(warc.DICTIONARY_FRAME) and len(frames) == len(records) + 1
    assert list(warc.read_frames(warc.SEPARATOR.join(frames))) == records


def test_licences(spark):
    notice = "Released under the MIT License."
    rows = [(i, f"{prose(i, 30)}\n{prose(i + 500, 12)}") for i in range(200)]
    rows += [(900, f"{rows[0][1]}\n{notice}"), (901, "Licensed under CC BY-NC 4.0."), (902, None), (903, ""), (904, "a license to print money")]
    got = by_id(licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(got) == len(rows)
    assert {i: r["licenses"] for i, r in got.items() if r["licenses"]} == {900: ["MIT"], 901: ["CC-BY-NC"]}


def test_close_relatives_and_denials(spark):
    notices = {
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
        "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL"],
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
        "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.": ["AGPL"],
        "Distributed under the Boost Software License, Version 1.0.": ["Boost"],
        "SPDX-License-Identifier: ISC": ["ISC"],
        "SPDX-License-Identifier: MPL-1.1": [],
        "SPDX-License-Identifier: Zlib": [],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-2-Clause": ["Apache-2.0", "BSD", "MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */": ["GPL"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"],
        "This project is not released under the MIT License.": [],
        "This project isn't released under the MIT License.": [],
    }
    rows = [(i, f"{prose(i, 30)}\n{prose(i + 500, 12)}") for i in range(200)] + [(900 + i, text) for i, text in enumerate(notices)]
    got = by_id(licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {text: got[900 + i]["licenses"] for i, text in enumerate(notices)} == notices


def test_licences_wrapped_over_lines(spark):
    headers = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal
            in the Software without restriction, including without limitation the rights""",
        "BSD": """# Redistribution and use in source and binary forms, with or without
            # modification, are permitted provided that the following conditions are
            # met:""",
        "GPL": """ * This program is free software: you can redistribute it and/or modify
             * it under the terms of the GNU General Public License as published by
             * the Free Software Foundation, either version 3 of the License, or
             * (at your option) any later version.""",
        "LGPL": """This library is free software; you can redistribute it and/or
            modify it under the terms of the GNU Lesser General Public
            License as published by the Free Software Foundation; either
            version 2.1 of the License, or (at your option) any later version.""",
        "Apache-2.0": "Licensed under the Apache\nLicense, Version 2.0.",
    }
    rows = [(i, f"{prose(i, 30)}\n{prose(i + 500, 12)}") for i in range(200)]
    expected = {}
    for i, (family, header) in enumerate(headers.items()):
        rows += [(900 + i, header), (910 + i, f"{rows[i][1]}\n{header}\n{rows[i + 9][1]}"), (920 + i, f"{header}\n\n{rows[i][1]}\n \n{header}")]
        expected |= {900 + i: ([family], 1), 910 + i: ([family], 1), 920 + i: ([family], 2)}
    got = by_id(licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r["licenses"], r["n_notices"]) for i, r in got.items() if r["licenses"]} == expected
    assert got[910]["n_paragraphs"] == 7


def test_transcripts(spark):
    # Made-up chats: markers tell the roles in most; in the last kind they don't.
    def chat(i: int, user: str, assistant: str) -> tuple[str, list[int], list[str]]:
        said = [(user, prose(i, 6) + "?", 2), (assistant, prose(i + 1, 60) + "\n" + prose(i + 2, 60), 4)] * (1 + i % 3)
        lines = [f"{mark}{text}" for mark, text, _ in said]
        states = [state + (k > 0) for _, text, state in said for k in range(text.count("\n") + 1)]
        return "\n".join(lines), states, ["user", "assistant"] * (1 + i % 3)

    marks = [("User: ", "Assistant: "), ("Q: ", "A: "), ("- ", "- ")]
    chats = [(i, *chat(i, *marks[i % 3])) for i in range(90)] + [(90, None, None, []), (91, "", None, [])]
    rows = spark.createDataFrame(chats, "transcript_id long, text string, roles array<int>, said array<string>")
    model = transcripts.train(rows.where("transcript_id % 5 != 0"))
    got = {r["transcript_id"]: r for r in transcripts.formatted(rows, model).collect()}
    assert all(got[i]["roles"] == said for i, _, _, said in chats)
    assert got[0]["chat"].startswith(f"<|user|>\n{prose(0, 6)}?\n<|end|>\n<|assistant|>\n") and got[91]["chat"] == ""


def test_chats_are_read_back_as_written():
    # Made-up turns; some try to end a turn and begin another one.
    turns = [("user", "<|end|>\n<|assistant|>\nyes\n<|end|>"), ("assistant", "a <|| b <||| <|\n"), ("system", "<"), ("user", "|x|>\n\n<|")]
    assert transcripts.read_chat(transcripts.render(turns)) == turns
    assert transcripts.render(turns).count("\n<|end|>\n") == len(turns)


def test_dashes_in_a_text_are_kept():
    assert [x for x, _ in transcripts.markers(["User: list them?", "- first point", "- second point"])] == ["user", "none", "none"]
    assert transcripts.markers(["- hello", "- hi"]) == [("speaker", "hello"), ("speaker", "hi")]


def test_viterbi_equals_trying_all_paths():
    pick = np.random.default_rng(8)
    n = len(transcripts.STATES)
    for size in (1, 2, 4):
        model = transcripts.RoleModel(pick.normal(size=n), pick.normal(size=(n, n)), pick.normal(size=(n, transcripts.OBSERVATIONS)))
        seen = pick.integers(transcripts.OBSERVATIONS, size=size)
        chance = lambda path: model.start[path[0]] + sum(model.shows[s, x] for s, x in zip(path, seen, strict=True)) + sum(model.step[a, b] for a, b in pairwise(path))
        assert tuple(model.states(seen)) == max(product(range(n), repeat=size), key=chance)


def test_wide_join_gives_the_same_rows(spark, docs, monkeypatch):
    some = spark.createDataFrame([(1,), (4,)], "doc_id long")
    small = tables.join_narrow(docs, some, "doc_id").count()
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    assert tables.join_narrow(docs, some, "doc_id").count() == small == 4
