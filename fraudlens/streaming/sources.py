"""Streaming sources of transaction lines.

* ``socket_lines``: text lines from a TCP endpoint (host and port are parameters);
* ``queue_records``: records of message-queue topics through Spark's Kafka source, under a
  consumer group, from the latest offsets unless told otherwise;
* ``file_lines``: text files landing in a folder, each picked up once;
* ``table_stream``: Parquet files of a table (lines or messages) landing in a folder.

Queue records keep Kafka's column layout (key, value, topic, partition, offset, timestamp,
timestampType), so the same decoding serves live topics and landed copies of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudlens.operators.records import decode_message_values


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines (column ``value``) read from ``host:port``."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def queue_records(
    spark: SparkSession,
    servers: str,
    topics: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A stream of message-queue records from comma-separated ``topics``.

    ``min_partitions`` splits large topic partitions over more tasks per micro-batch, so
    a hot queue partition does not make one task decode a third of the lines.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.options(**(options or {})).load()


def queue_lines(records: DataFrame) -> DataFrame:
    """Message values as text lines; key and metadata dropped, null values dropped."""
    return decode_message_values(records)


def file_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of text files arriving under ``path``; each file is read once."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of a table at ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(path))


def _as_stream_path(path: str) -> str:
    """File streams need a folder or a glob; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and not any(c in path for c in "*?["):
        return f"{path[:-1]}[{path[-1]}]"
    return path
