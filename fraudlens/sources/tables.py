"""Readers for tables stored as Parquet under one data folder, one '<name>.parquet' each.

The line table holds raw CSV lines as files gave them (line_id, file_name, line_no, value);
the message table holds message-queue records; the history table typed transactions; the
change-log table the documents a streaming count job inserted. Readers select only the
columns a job needs, so the scan reads no other column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINES = "txn_lines"
MESSAGES = "txn_messages"
HISTORY = "txn_history"
CHANGE_LOG = "category_count_docs"
LIVE_MESSAGES = "live_messages"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Reads a table of a data folder, selecting only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def line_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("line_id", "file_name", "line_no", "value")
) -> DataFrame:
    """The raw lines."""
    return read_table(spark, data_dir, LINES, columns)


def message_table(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The stored message-queue records."""
    return read_table(spark, data_dir, MESSAGES, columns)


def history_table(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed transaction history table."""
    return read_table(spark, data_dir, HISTORY, columns)


def change_log_table(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The change-log documents of the streaming category count."""
    return read_table(spark, data_dir, CHANGE_LOG, columns)
