"""Jobs over the typed history store, the stream change log and the message topic.

``job(spark, data_dir)`` functions read the tables of a data folder (line table, history,
change log, messages) and return their result; the ``*_SQL`` constants restate results in
plain SQL (DuckDB dialect) as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import changelog, history
from fraudlens.operators.counts import fraud_by_category
from fraudlens.operators.records import decode_message_values as decode_values
from fraudlens.operators.records import decode_records, with_records_sql
from fraudlens.plans.reports import records_of
from fraudlens.session import scratch_path, stored
from fraudlens.sinks.queue import QueueTarget
from fraudlens.sinks.tables import TableStore
from fraudlens.sources.files import number_lines
from fraudlens.sources.tables import change_log_table, history_table, line_table, message_table

HISTORY_TABLE = "transaction_history"
TOPIC = "card-transactions"


# Typed history store.

def _typed_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.typed_records(records_of(spark, data_dir, None, keep=["line_id"]))


def fraud_history_store(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, mode: str = "append"
) -> DataFrame:
    """Loads every record of the line table as a typed history row; returns the table read back."""
    store = store or TableStore(HISTORY_TABLE, path=scratch_path(spark, "history-store"))
    store.write(_typed_line_records(spark, data_dir), mode)
    return store.read(spark)


def typed_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """[line_id, field, value]: record fields whose text would not convert to the history type."""
    return history.cast_rejects(records_of(spark, data_dir, history.CHECKED_FIELDS, keep=["line_id"]))


def append_history_store(spark: SparkSession, store: TableStore, lines: DataFrame) -> None:
    """Adds the records of ``lines`` (with file_name, line_no, value) to the store, one row per trans_num."""
    records = decode_records(lines, keep=["file_name", "line_no"])
    store.write(history.latest_typed_by_trans_num(records, F.localtimestamp()))


def upsert_history_store(spark: SparkSession, store: TableStore, lines: DataFrame) -> None:
    """Merges the records of ``lines`` (with file_name, line_no, value) into the store by trans_num."""
    upsert_history_records(spark, store, decode_records(lines, keep=["file_name", "line_no"]))


def upsert_history_records(spark: SparkSession, store: TableStore, records: DataFrame) -> None:
    """Merges decoded records (with file_name and line_no) into the store by trans_num.

    The merge needs the incoming rows twice, so they are stored once they are decoded.
    """
    incoming = stored(history.latest_typed_by_trans_num(records, F.localtimestamp()), "incoming-history")
    store.replace(history.merge_history(store.read(spark), incoming))


def working_history(spark: SparkSession, data_dir: str) -> TableStore:
    """A copy of the data folder's history table that may be changed.

    It is bucketed by trans_num, so merges read the history without shuffling it.
    """
    path = scratch_path(spark, "history-upsert")
    name = f"{HISTORY_TABLE}_{path.rsplit('-', 1)[-1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TableStore(name, path=path, bucket_by="trans_num", buckets=buckets)
    store.write(history_table(spark, data_dir).select(*history.HISTORY_COLUMNS), "errorifexists")
    return store


def transaction_history_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merges the line table's records into a history store; returns the updated table.

    Without a ``store``, the data folder's history table is first copied to a working table
    (the data folder itself is never written).
    """
    store = store or working_history(spark, data_dir)
    upsert_history_records(spark, store, records_of(spark, data_dir, None, keep=["file_name", "line_no"]))
    return store.read(spark).select(*history.HISTORY_COLUMNS)


def history_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """[trans_num, history_is_fraud, line_is_fraud] where newer lines disagree with the store."""
    records = records_of(spark, data_dir, ["trans_num", "is_fraud"])
    return history.label_corrections(history_table(spark, data_dir, ["trans_num", "is_fraud"]), records)


HISTORY_LABEL_CORRECTIONS_SQL = with_records_sql(
    """, l AS (SELECT trans_num, bool_or(is_fraud = '1') AS line_is_fraud FROM records GROUP BY trans_num)
SELECT h.trans_num, h.is_fraud AS history_is_fraud, l.line_is_fraud FROM txn_history h JOIN l USING (trans_num)
WHERE h.is_fraud IS NULL OR h.is_fraud <> l.line_is_fraud"""
)


def history_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, fraud_count] over stored rows labelled fraud."""
    return history.history_fraud_by_category(history_table(spark, data_dir, ["category", "is_fraud"]))


HISTORY_FRAUD_BY_CATEGORY_SQL = (
    "SELECT category, count(*) AS fraud_count FROM txn_history WHERE is_fraud GROUP BY category"
)


def history_monthly_fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """[month, fraud_count, fraud_amount] over stored fraud rows with a time."""
    cols = ["trans_date_trans_time", "amt", "is_fraud"]
    return history.history_monthly_fraud_amount(history_table(spark, data_dir, cols))


HISTORY_MONTHLY_FRAUD_AMOUNT_SQL = (
    "SELECT strftime(trans_date_trans_time, '%Y-%m') AS month, count(*) AS fraud_count, "
    "CAST(sum(amt) AS DECIMAL(22,2)) AS fraud_amount FROM txn_history "
    "WHERE is_fraud AND trans_date_trans_time IS NOT NULL GROUP BY 1"
)


# Stream change log.

def change_log_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """[run_id, category, count]: the latest cumulative count of each run and category."""
    return changelog.current_totals(change_log_table(spark, data_dir))


CHANGE_LOG_CURRENT_TOTALS_SQL = (
    "SELECT run_id, category, arg_max(count, (batch_id, inserted_at, doc_id)) AS count "
    "FROM category_count_docs GROUP BY run_id, category"
)


def change_log_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """[run_id, batch_id, category, copies] for documents written more than once."""
    return changelog.replay_duplicates(change_log_table(spark, data_dir, ["run_id", "batch_id", "category"]))


CHANGE_LOG_REPLAY_DUPLICATES_SQL = (
    "SELECT run_id, batch_id, category, count(*) AS copies FROM category_count_docs "
    "GROUP BY ALL HAVING count(*) > 1"
)


def change_log_totals_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, total]: final counts of all runs summed per category."""
    return changelog.totals_across_restarts(change_log_table(spark, data_dir))


CHANGE_LOG_TOTALS_ACROSS_RESTARTS_SQL = (
    "SELECT category, sum(count) AS total FROM (" + CHANGE_LOG_CURRENT_TOTALS_SQL + ") GROUP BY category"
)


def lambda_merged_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, batch_count, stream_count, total]: batch counts merged with stream totals."""
    records = records_of(spark, data_dir, ["category", "is_fraud"])
    return changelog.merged_category_totals(fraud_by_category(records), change_log_table(spark, data_dir))


LAMBDA_MERGED_CATEGORY_TOTALS_SQL = with_records_sql(
    """, b AS (SELECT category, count(*) AS n FROM records WHERE is_fraud = '1' GROUP BY category),
s AS (""" + CHANGE_LOG_TOTALS_ACROSS_RESTARTS_SQL + """)
SELECT coalesce(b.category, s.category) AS category, coalesce(b.n, 0) AS batch_count,
       CAST(coalesce(s.total, 0) AS BIGINT) AS stream_count,
       CAST(coalesce(b.n, 0) + coalesce(s.total, 0) AS BIGINT) AS total
FROM b FULL OUTER JOIN s ON b.category = s.category"""
)


# Message topic.

def decode_message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per record with a value."""
    return decode_values(message_table(spark, data_dir, ["partition", "offset", "value"]), keep=["partition", "offset"])


DECODE_MESSAGE_VALUES_SQL = (
    "SELECT partition, \"offset\", decode(value) AS value FROM txn_messages WHERE value IS NOT NULL"
)


def queue_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, distinct (key, value) payloads and re-sent copies.

    A producer that restarts re-sends lines it had already published; they land at later
    offsets with the same key and value. Payloads are first counted per (partition,
    key, value), so a partition is never gathered whole in one task.
    """
    msgs = message_table(spark, data_dir, ["topic", "partition", "key", "value"])
    per_payload = msgs.groupBy("topic", "partition", "key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_payload.groupBy("topic", "partition")
        .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_payloads"))
        .withColumn("resent_copies", F.col("records") - F.col("distinct_payloads"))
    )


QUEUE_RESEND_REPORT_SQL = (
    "SELECT topic, partition, sum(n) AS records, count(*) AS distinct_payloads, "
    "sum(n) - count(*) AS resent_copies FROM (SELECT topic, partition, key, value, count(*) AS n "
    "FROM txn_messages GROUP BY ALL) GROUP BY topic, partition"
)


def line_messages(lines: DataFrame) -> DataFrame:
    """Messages of numbered lines: key is the 0-based line number as text, value the line bytes.

    The source file travels in a ``file_name`` message header.
    """
    return lines.select(
        F.col("line_no").cast("string").cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.array(F.struct(F.lit("file_name").alias("key"), F.encode(F.col("file_name"), "UTF-8").alias("value"))).alias(
            "headers"
        ),
    )


def published_lines(messages: DataFrame) -> DataFrame:
    """[file_name, key, value] of published messages, the file taken from the header."""
    file_header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit("file_name"))
    return messages.select(F.decode(file_header[0]["value"], "UTF-8").alias("file_name"), "key", "value")


def publish_files(spark: SparkSession, path: str, target: QueueTarget) -> None:
    """Publishes every line of the files under ``path``, headers and malformed lines included."""
    numbered = number_lines(spark, path).withColumnRenamed("file_path", "file_name")
    target.publish(line_messages(numbered))


def publish_transaction_lines(spark: SparkSession, data_dir: str, target: QueueTarget | None = None) -> DataFrame:
    """Publishes every line of the line table keyed by its line number; returns the messages read back."""
    target = target or QueueTarget(TOPIC, format="parquet", path=scratch_path(spark, "topics"))
    target.publish(line_messages(line_table(spark, data_dir, ["file_name", "line_no", "value"])))
    return published_lines(target.read(spark))


PUBLISH_TRANSACTION_LINES_SQL = (
    "SELECT file_name, encode(CAST(line_no AS VARCHAR)) AS key, encode(value) AS value FROM txn_lines"
)


_INT = "'-?[0-9]+'"
_AMT = "'-?[0-9]+(\\.[0-9]{1,2})?'"
_DEC = "'-?[0-9]+(\\.[0-9]+)?'"
_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _conv(col: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {pattern}) THEN TRY_CAST({col} AS {sql_type}) END AS {col}"


FRAUD_HISTORY_STORE_SQL = with_records_sql(
    "SELECT line_id, "
    + ", ".join(
        [
            _conv("row_id", _INT, "BIGINT"),
            _conv("trans_date_trans_time", _TS, "TIMESTAMP"),
            "cc_num, merchant, category",
            _conv("amt", _AMT, "DECIMAL(12,2)"),
            "first, last, gender, street, city, state, zip",
            _conv("lat", _DEC, "DOUBLE"),
            _conv("long", _DEC, "DOUBLE"),
            _conv("city_pop", _INT, "BIGINT"),
            "job",
            _conv("dob", _DATE, "DATE"),
            "trans_num",
            _conv("unix_time", _INT, "BIGINT"),
            _conv("merch_lat", _DEC, "DOUBLE"),
            _conv("merch_long", _DEC, "DOUBLE"),
            "coalesce(is_fraud = '1', false) AS is_fraud",
        ]
    )
    + " FROM records"
)


def _reject(field: str, ok: str) -> str:
    return f"SELECT line_id, '{field}' AS field, {field} AS value FROM records WHERE NOT coalesce({ok}, false)"


TYPED_CAST_REJECTS_SQL = with_records_sql(
    "\nUNION ALL\n".join(
        [
            _reject("row_id", f"regexp_full_match(row_id, {_INT})"),
            _reject("city_pop", f"regexp_full_match(city_pop, {_INT})"),
            _reject("unix_time", f"regexp_full_match(unix_time, {_INT})"),
            _reject("amt", f"regexp_full_match(amt, {_AMT})"),
            _reject("lat", f"regexp_full_match(lat, {_DEC})"),
            _reject("long", f"regexp_full_match(long, {_DEC})"),
            _reject("merch_lat", f"regexp_full_match(merch_lat, {_DEC})"),
            _reject("merch_long", f"regexp_full_match(merch_long, {_DEC})"),
            _reject(
                "trans_date_trans_time",
                f"regexp_full_match(trans_date_trans_time, {_TS}) "
                "AND TRY_CAST(trans_date_trans_time AS TIMESTAMP) IS NOT NULL",
            ),
            _reject("dob", f"regexp_full_match(dob, {_DATE}) AND TRY_CAST(dob AS DATE) IS NOT NULL"),
            _reject("is_fraud", "is_fraud IN ('0', '1')"),
        ]
    )
)
