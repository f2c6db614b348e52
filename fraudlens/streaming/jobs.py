"""Streaming jobs: running totals, change logs, landing and incremental file totals.

Production jobs read a socket, a message topic or a landing folder and run until stopped::

    python -m fraudlens.streaming.jobs socket-category --host H --port P
    python -m fraudlens.streaming.jobs socket-month-city --host H --port P
    python -m fraudlens.streaming.jobs queue-category --servers S --topics T --group-id G
    python -m fraudlens.streaming.jobs queue-month-city --servers S --topics T --group-id G
    python -m fraudlens.streaming.jobs queue-category-change-log --servers S --topics T \\
        --group-id G --checkpoint C --documents-format mongodb --option connection.uri=...
    python -m fraudlens.streaming.jobs queue-month-city-change-log ... (same options)
    python -m fraudlens.streaming.jobs files-category-totals --input LANDING --output TOTALS --checkpoint C
    python -m fraudlens.streaming.jobs queue-late-windows --servers S --topics T --output WINDOWS --checkpoint C
    python -m fraudlens.streaming.jobs queue-landing --servers S --topics T --output LINES --checkpoint C

The ``job(spark, data_dir)`` functions run the same streaming plans over the tables of a
data folder read as file streams (the line table standing in for a socket, the message
table for a topic) with an available-now trigger, and return the final result table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlens.operators.records import decode_records, with_message_records_sql, with_records_sql
from fraudlens.operators.reports import fraud_hourly_windows
from fraudlens.schema import LINE_TABLE_SCHEMA, MESSAGE_SCHEMA
from fraudlens.session import scratch_path, use_rocksdb_state
from fraudlens.sinks.documents import DocumentStore
from fraudlens.sources.tables import LINES, MESSAGES, table_path
from fraudlens.streaming import totals as st
from fraudlens.streaming import windows
from fraudlens.streaming.sources import file_lines, queue_lines, queue_records, socket_lines, table_stream

CHANGE_LOG_COLLECTION = "fraud_category_counts_stream"
LANDED_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
MONTH_CITY_CHANGE_LOG_COLLECTION = "fraud_date_city_counts_stream"


# Streams over the tables of a data folder.

def line_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table's text lines as a stream (column ``value``)."""
    return table_stream(spark, table_path(data_dir, LINES), LINE_TABLE_SCHEMA).select("value")


def message_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table as a stream of queue records."""
    return table_stream(spark, table_path(data_dir, MESSAGES), MESSAGE_SCHEMA)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str, enforce: bool = False) -> DataFrame:
    """The Parquet folder at ``path``; an empty result when the stream had nothing to write.

    With ``enforce`` the folder is read with ``schema`` rather than the schema it stores.
    """
    reader = spark.read.schema(schema) if enforce else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _final_snapshot(spark: SparkSession, totals: DataFrame, purpose: str) -> DataFrame:
    base = scratch_path(spark, purpose)
    q = st.start_snapshot(totals, f"{base}/totals", f"{base}/checkpoint", available_now=True)
    st.run_until_done(q)
    return st.read_snapshot(spark, f"{base}/totals", totals.schema)


def socket_category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running category totals over the line table streamed as lines; final totals."""
    return _final_snapshot(spark, st.category_totals(line_table_stream(spark, data_dir)), "socket-category")


def socket_month_city_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 'month,city' totals over the line table streamed as lines; final totals."""
    totals = st.month_city_key_totals(line_table_stream(spark, data_dir))
    return _final_snapshot(spark, totals, "socket-month-city")


def queue_category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running category totals over the message table streamed as queue records."""
    lines = queue_lines(message_table_stream(spark, data_dir))
    return _final_snapshot(spark, st.category_totals(lines), "queue-category")


def queue_month_city_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 'month,city' totals over the message table streamed as queue records."""
    lines = queue_lines(message_table_stream(spark, data_dir))
    return _final_snapshot(spark, st.month_city_key_totals(lines), "queue-month-city")


def _change_log_result(spark: SparkSession, totals: DataFrame, purpose: str, keys: list[str]) -> DataFrame:
    base = scratch_path(spark, purpose)
    q = st.start_change_log(totals, st.change_log_writer(f"{base}/log"), f"{base}/checkpoint", available_now=True)
    st.run_until_done(q)
    log_schema = StructType([*totals.schema.fields, StructField("batch_id", LongType())])
    log = _read_or_empty(spark, f"{base}/log", log_schema).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return st.latest_from_change_log(log, keys)


def queue_category_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of category totals; returns each category's latest cumulative count."""
    lines = queue_lines(message_table_stream(spark, data_dir))
    totals = st.category_totals(lines).withColumnRenamed("fraud_count", "count")
    return _change_log_result(spark, totals, "queue-category-log", ["category"])


def queue_month_city_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of month-city totals; returns each pair's latest cumulative count."""
    lines = queue_lines(message_table_stream(spark, data_dir))
    totals = st.month_city_totals(lines).withColumnRenamed("fraud_count", "count")
    return _change_log_result(spark, totals, "queue-month-city-log", ["month", "city"])


def land_queue_lines(records: DataFrame, path: str, checkpoint: str, available_now: bool = False):
    """Lands every queue record as a raw line in a Parquet folder table, exactly once.

    Spark's file sink commits each micro-batch in its log, so a retried batch or a restart
    from the checkpoint neither loses nor repeats records; readers see committed files only.
    """
    landed = records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
    writer = landed.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def queue_lines_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every queue record exactly once in a folder table; returns the table."""
    base = scratch_path(spark, "queue-landing")
    records = message_table_stream(spark, data_dir)
    q = land_queue_lines(records, f"{base}/lines", f"{base}/checkpoint", True)
    st.run_until_done(q)
    return _read_or_empty(spark, f"{base}/lines", LANDED_SCHEMA, enforce=True)


def stream_dedup_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fraudulent trans_num per category, each decided by its first delivery."""
    base = scratch_path(spark, "queue-dedup")
    lines = queue_lines_with_position(message_table_stream(spark, data_dir))
    records = decode_records(lines, ["category", "trans_num", "is_fraud"], keep=["partition", "offset"])
    winners = windows.first_delivery_categories(records)
    q = st.start_change_log(winners, st.change_log_writer(f"{base}/log"), f"{base}/checkpoint", available_now=True)
    st.run_until_done(q)
    return windows.distinct_frauds_by_category(st.read_change_log(spark, f"{base}/log"))


def queue_lines_with_position(records: DataFrame) -> DataFrame:
    """Message values as text lines with their queue position (partition, offset)."""
    return records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("value").cast("string").alias("value")
    )


def start_late_windows(
    records: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    interval: str | None = None,
    available_now: bool = False,
):
    """Appends each closed event-time hour of fraud counts to a Parquet folder table, once.

    A window closes when the watermark (latest event time seen minus ``lateness``) passes
    its end; records arriving later are dropped. The file sink's log makes each window land
    exactly once across retries and restarts.
    """
    writer = (
        windows.late_window_counts(records, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def stream_late_window_counts(spark: SparkSession, data_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly fraud counts closed by a watermark; windows still open at the end are not emitted."""
    base = scratch_path(spark, "late-windows")
    lines = queue_lines(message_table_stream(spark, data_dir))
    records = decode_records(lines, ["trans_date_trans_time", "is_fraud"])
    q = start_late_windows(records, f"{base}/windows", f"{base}/checkpoint", lateness, available_now=True)
    st.run_until_done(q)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, fraud_count bigint"
    return _read_or_empty(spark, f"{base}/windows", schema, enforce=True)


def run_incremental_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    report: str = "category",
    max_files_per_trigger: int | None = None,
) -> None:
    """Brings fraud totals up to date with every file landed under ``input_path``.

    ``report`` is "category" ([category, fraud_count]) or "month_city" ([monthYearCity,
    fraud_count]). Files already processed (recorded in the checkpoint) are skipped; totals
    kept in the checkpoint's state continue across stops and restarts; the current totals
    are written under ``output_path`` after each micro-batch, where ``read_incremental_totals``
    finds them, also while a run writes or after it failed. Run it on a schedule or after
    files land: each run processes what is new and stops.
    """
    lines = file_lines(spark, input_path, max_files_per_trigger)
    if report == "category":
        totals = st.category_totals(lines)
    elif report == "month_city":
        totals = st.month_city_key_totals(lines)
    else:
        raise ValueError("report must be 'category' or 'month_city'")
    q = st.start_snapshot(totals, output_path, checkpoint, available_now=True)
    st.run_until_done(q)


def read_incremental_totals(spark: SparkSession, output_path: str, report: str = "category") -> DataFrame:
    """The latest totals that ``run_incremental_totals`` wrote for a report."""
    key = "category" if report == "category" else "monthYearCity"
    return st.read_snapshot(spark, output_path, StructType().add(key, "string").add("fraud_count", "long"))


def run_incremental_category_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Category totals over newly landed files (see ``run_incremental_totals``)."""
    run_incremental_totals(spark, input_path, output_path, checkpoint, "category", max_files_per_trigger)


def stream_fraud_counts_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud per event-time hour computed as a stream over the line table; equals the batch report."""
    return _final_snapshot(spark, hourly_windows_stream(line_table_stream(spark, data_dir)), "hourly-windows")


def hourly_windows_stream(lines: DataFrame) -> DataFrame:
    """Fraud per event-time hour over a stream of lines; no watermark, so nothing is late."""
    return fraud_hourly_windows(decode_records(lines, ["trans_date_trans_time", "is_fraud"]))


# Production entry point.

def main(argv: list[str] | None = None) -> int:
    """Command line: run one streaming job until stopped."""
    parser = argparse.ArgumentParser(prog="fraudlens.streaming.jobs", description="Streaming fraud totals")
    parser.add_argument(
        "job",
        choices=[
            "socket-category",
            "socket-month-city",
            "queue-category",
            "queue-month-city",
            "queue-category-change-log",
            "queue-month-city-change-log",
            "files-category-totals",
            "files-month-city-totals",
            "queue-late-windows",
            "queue-landing",
        ],
    )
    parser.add_argument("--input", help="landing folder of CSV files (files-category-totals)")
    parser.add_argument("--output", help="folder for the current totals (files-category-totals)")
    parser.add_argument("--lateness", default="1 hour", help="how long an event-time window stays open")
    parser.add_argument("--host", default="localhost")
    parser.add_argument("--port", type=int, default=9999)
    parser.add_argument("--servers")
    parser.add_argument("--topics")
    parser.add_argument("--group-id")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--min-partitions", type=int, help="split topic partitions over at least this many tasks")
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        help="queue source option key=value, e.g. maxOffsetsPerTrigger=50000000 to bound micro-batches over a backlog",
    )
    parser.add_argument("--checkpoint")
    parser.add_argument("--interval", default=st.DEFAULT_INTERVAL)
    parser.add_argument(
        "--output-mode",
        default="complete",
        choices=["complete", "update"],
        help="console jobs: every total (complete) or only the totals that changed (update)",
    )
    parser.add_argument("--documents-format", default="mongodb")
    parser.add_argument("--documents-path")
    parser.add_argument("--database")
    parser.add_argument("--collection", help=f"change-log collection (category default: {CHANGE_LOG_COLLECTION})")
    parser.add_argument("--option", action="append", default=[], help="document store option key=value")
    args = parser.parse_args(argv)
    if (args.job.endswith("change-log") or args.job.startswith("files")) and not args.checkpoint:
        parser.error(f"{args.job} needs --checkpoint")
    if args.job.startswith("files") and not (args.input and args.output):
        parser.error(f"{args.job} needs --input and --output")
    if args.job in ("queue-late-windows", "queue-landing") and not (args.output and args.checkpoint):
        parser.error(f"{args.job} needs --output and --checkpoint")
    if args.job.startswith("queue") and not (args.servers and args.topics):
        parser.error("queue jobs need --servers and --topics")
    spark = SparkSession.builder.appName(f"fraudlens-{args.job}").getOrCreate()
    use_rocksdb_state(spark)
    if args.job.startswith("files"):
        report = "category" if "category" in args.job else "month_city"
        run_incremental_totals(spark, args.input, args.output, args.checkpoint, report)
        return 0
    if args.job.startswith("socket"):
        lines = socket_lines(spark, args.host, args.port)
    else:
        records = queue_records(
            spark,
            args.servers,
            args.topics,
            args.group_id,
            args.starting_offsets,
            options=dict(kv.split("=", 1) for kv in args.source_option),
            min_partitions=args.min_partitions,
        )
        if args.job == "queue-landing":
            land_queue_lines(records, args.output, args.checkpoint).awaitTermination()
            return 0
        lines = queue_lines(records)
    if args.job == "queue-late-windows":
        records = decode_records(lines, ["trans_date_trans_time", "is_fraud"])
        q = start_late_windows(records, args.output, args.checkpoint, args.lateness, args.interval)
        q.awaitTermination()
        return 0
    if args.job.endswith("change-log"):
        store = DocumentStore(
            args.documents_format, args.database, args.documents_path, dict(kv.split("=", 1) for kv in args.option)
        )
        if "category" in args.job:
            totals, keys = st.category_totals(lines), ("category",)
            collection = args.collection or CHANGE_LOG_COLLECTION
        else:
            totals, keys = st.month_city_totals(lines), ("month", "city")
            collection = args.collection or MONTH_CITY_CHANGE_LOG_COLLECTION
        totals = totals.withColumnRenamed("fraud_count", "count")
        writer = st.document_change_log_writer(store, collection, st.run_id_for(args.checkpoint), keys)
        q = st.start_change_log(totals, writer, args.checkpoint)
    else:
        totals = st.category_totals(lines) if "category" in args.job else st.month_city_key_totals(lines)
        q = st.start_console(totals, args.interval, output_mode=args.output_mode, checkpoint=args.checkpoint)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())


# Reference SQL (DuckDB) for the final results of the streaming jobs over a data folder.
_CATEGORY_BODY = "SELECT category, count(*) AS {n} FROM records WHERE is_fraud = '1' GROUP BY category"
_MONTH_CITY_KEY_BODY = (
    "SELECT substr(trans_date_trans_time, 1, 7) || ',' || city AS monthYearCity, count(*) AS fraud_count "
    "FROM records WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY 1"
)

SOCKET_CATEGORY_RUNNING_TOTALS_SQL = with_records_sql(_CATEGORY_BODY.format(n="fraud_count"))
SOCKET_MONTH_CITY_RUNNING_TOTALS_SQL = with_records_sql(_MONTH_CITY_KEY_BODY)
QUEUE_CATEGORY_RUNNING_TOTALS_SQL = with_message_records_sql(_CATEGORY_BODY.format(n="fraud_count"))
QUEUE_MONTH_CITY_RUNNING_TOTALS_SQL = with_message_records_sql(_MONTH_CITY_KEY_BODY)
QUEUE_CATEGORY_CHANGE_LOG_SQL = with_message_records_sql(_CATEGORY_BODY.format(n="count"))
QUEUE_MONTH_CITY_CHANGE_LOG_SQL = with_message_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS month, city, count(*) AS count FROM records "
    "WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY 1, 2"
)
QUEUE_LINES_LANDING_SQL = (
    'SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, '
    "timezone('UTC', timestamp) AS timestamp FROM txn_messages"
)
STREAM_DEDUP_FRAUD_BY_CATEGORY_SQL = with_message_records_sql(
    "SELECT category, count(*) AS distinct_frauds FROM (SELECT trans_num, "
    'arg_min(category, (partition, "offset")) AS category FROM records WHERE is_fraud = \'1\' '
    "GROUP BY trans_num) GROUP BY category"
)
