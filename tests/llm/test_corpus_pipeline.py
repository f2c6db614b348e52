"""Stages of the corpus pipeline on rows that share an id or have none; the texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from fraudlens.llm import jaccard, mixing, tables
from test_corpus_jobs import prose

BASE = prose(1, 120)


def edited(n: int) -> str:
    words = BASE.split()
    words[10 : 10 * n + 1 : 10] = [f"new{i}" for i in range(n)]
    return " ".join(words)


def rows_after(stage, spark, rows) -> Counter:
    docs = tables.stored(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), "test-documents")
    return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, "").collect())


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (prose(i, 30) for i in range(4))
    rows = [(1, a, "s"), (2, a, "s"), (2, a, "s"), (None, a, "s"), (1, b, "s"), (None, c, "s"), (None, c, "s"), (3, d, "s"), (3, d, "s")]
    assert rows_after(corpus_pipeline.drop_copies, spark, rows) == Counter([(2, a), (1, b), (None, c), (3, d)])


def test_one_row_of_each_group_of_near_copies_stays(spark):
    other, alone = prose(7, 90), prose(8, 90)
    rows = [(5, BASE, "s"), (5, BASE, "s"), (6, edited(1), "s"), (None, edited(2), "s"), (6, other, "s"), (None, alone, "s"), (None, alone, "s")]
    assert rows_after(corpus_pipeline.drop_near_copies, spark, rows) == Counter([(5, BASE), (6, other), (None, alone)])


def test_texts_without_an_id_link_others(spark):
    docs = spark.createDataFrame([(1, BASE), (None, edited(2)), (2, edited(4))], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard.near_duplicates(docs).collect()} == {1}
    assert {r["component_id"] for r in jaccard.near_duplicates(docs.where("doc_id > 0")).collect()} == {1, 2}


def test_mixed_rows_without_an_id_stay(spark):
    rows = [(i if i % 3 else None, prose(i, 20 + i), f"s{i % 2}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = Counter()
    for row in mixing.mix_sources(docs).collect():
        expected[row["doc_id"]] += row["taken"] // row["size"]
    got = Counter()
    for (doc_id, _), n in rows_after(corpus_pipeline.mix, spark, rows).items():
        got[doc_id] += n
    assert got == +expected and got[None]
