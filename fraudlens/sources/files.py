"""File sources: text lines of CSV files, their line numbers, and count files read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.session import small_side, stored

COUNT_FILE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of a file or of every file in a folder, as ``value``; optionally its ``file_path``.

    Lines end at '\\n', '\\r\\n' or '\\r'; the terminator is not part of the value.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_path"), "value")
    return df


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its 0-based position in its file: file_path, line_no, value.

    Numbers are computed without moving lines: each file split is read in order by one task,
    so a line's position inside its split follows from ``monotonically_increasing_id``; the
    split's offset in its file is the sum of line counts of the earlier splits. Only one
    small row per split (count and first id) is aggregated, stored and joined back; as long
    as these rows are few, they are broadcast and the lines never move.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    splits = lines.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "block_start",
        "_first_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return lines.join(small_side(stored(offsets, "line-offsets")), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_offset") + F.col("_id") - F.col("_first_id")).alias("line_no"),
        "value",
    )


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads count files back: key is the text before the tab, exactly as written; count the integer after.

    Every line gives one row; nothing is dropped or merged. The count never holds a tab, so
    the key ends at the line's last tab, which is its only tab for any key without one.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    tab = F.length(F.col("value")) - F.locate("\t", F.reverse(F.col("value"))) + 1
    return lines.select(
        F.substring(F.col("value"), F.lit(1), tab - 1).alias("key"),
        F.substring(F.col("value"), tab + 1, F.lit(1 << 30)).try_cast("bigint").alias("count"),
    )
