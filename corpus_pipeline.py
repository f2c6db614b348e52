"""Prepares a document corpus for training, stage by stage.

Every stage is written to shared storage and read again before the next one starts, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import bpe, exact, jaccard, mixing, quality
from fraudlens.llm.tables import free_name, join_narrow, stored, with_row_key

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    name = free_name(docs, "quality_score")
    scored = quality.score_texts(docs, quality.train_on_labels(spark, docs, sf_dir), name)
    return scored.where(F.col(name) >= quality.ACCEPTED_SCORE).drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group with identical texts: of those with the largest id, any one."""
    row = free_name(docs, "row_key")
    keyed = with_row_key(docs, row)
    found = exact.exact_duplicates(keyed.select(F.struct("doc_id", row).alias("doc_id"), "text")).where("not kept")
    dropped = stored(found.select(F.col("doc_id")[row].alias(row)), "dropped-copies")
    return join_narrow(keyed, dropped, row, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: of those with the smallest id, any one."""
    row = free_name(docs, "row_key")
    keyed = with_row_key(docs, row)
    ids = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)  # rows without an id come last
    found = jaccard.near_duplicates(keyed.select(ids.alias("doc_id"), "text")).where("doc_id != component_id")
    dropped = stored(found.select(F.col("doc_id")[row].alias(row)), "dropped-near-copies")
    return join_narrow(keyed, dropped, row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source weight; one that the mix takes several times is repeated."""
    row = free_name(docs, "row_key")
    keyed = with_row_key(docs, row)
    name = free_name(keyed, "copies")
    taken = mixing.mix_sources(keyed, row).where("taken > 0")
    times = stored(taken.select(row, F.sequence(F.lit(1), F.expr("taken div size")).alias(name)), "mix-repeats")
    return join_narrow(keyed, times, row).withColumn(name, F.explode(name)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("quality", accept_quality),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
