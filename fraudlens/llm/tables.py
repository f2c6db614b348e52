"""Small helpers shared by the corpus jobs: stored intermediate tables and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import scratch_path

BROADCAST_ROWS = 500_000  # a side with more rows than this is joined by a shuffle instead


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back.

    The table is computed once, its lineage is cut, and a lost executor costs nothing.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(narrow: DataFrame) -> DataFrame:
    """A join side of few short columns, which should already be stored.

    It is counted first: up to ``BROADCAST_ROWS`` rows it is broadcast, so the other side
    stays where it is; beyond that both sides are shuffled.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def join_narrow(df: DataFrame, narrow: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Joins ``df`` with a ``small_side`` by the columns ``key``."""
    return df.join(small_side(narrow), key, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Adds a key of its own to each row of a table read from Parquet files.

    It is made of the row's file and its place there, so every scan gives a row the same key.
    """
    return docs.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Columns of the documents table of a data folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet").select(*columns)
