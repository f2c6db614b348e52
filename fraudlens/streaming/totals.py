"""Running fraud totals over streams of CSV lines, and the sinks that deliver them.

The transformations are the batch ones (``fraudlens.operators``) applied to a streaming
DataFrame, so batch and stream answers agree for any micro-batch split. Totals never
expire: the keys carry no event-time window, so late lines always count, and the state
store keeps one row per key.

Delivery:

* ``start_console``: every total after each micro-batch, printed (complete mode);
* ``start_snapshot``: the complete result table after each micro-batch, beside the ones before
  it, so that ``read_snapshot`` finds a whole table at any time;
* ``start_change_log``: per micro-batch, only the totals that changed (update mode),
  appended with their ``batch_id``. A replayed micro-batch rewrites its own slice instead of
  adding copies, and a failed write fails the query so it can be replayed.

A checkpoint location keeps offsets and totals, so a restart continues the totals.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from fraudlens.operators.counts import (
    RECORD_FIELDS_CATEGORY,
    RECORD_FIELDS_MONTH_CITY,
    add_month_city_key,
    fraud_by_category,
    fraud_by_month_city,
)
from fraudlens.operators.records import decode_records
from fraudlens.sinks.documents import FILE_FORMATS, DocumentStore

DEFAULT_INTERVAL = "1 second"
SNAPSHOTS_KEPT = 8  # a reader has so many micro-batches' time, less one, to read the table it found
WRITTEN_AT, ROWS_WRITTEN = "snapshot_written_at", "snapshot_rows"


def category_totals(lines: DataFrame) -> DataFrame:
    """[category, fraud_count] running over a stream of lines (column ``value``)."""
    return fraud_by_category(decode_records(lines, RECORD_FIELDS_CATEGORY))


def month_city_totals(lines: DataFrame) -> DataFrame:
    """[month, city, fraud_count] running over a stream of lines."""
    return fraud_by_month_city(decode_records(lines, RECORD_FIELDS_MONTH_CITY))


def month_city_key_totals(lines: DataFrame) -> DataFrame:
    """[monthYearCity, fraud_count]: the month-city totals under their joined key."""
    return add_month_city_key(month_city_totals(lines))


def _trigger(writer: DataStreamWriter, interval: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _with_checkpoint(writer: DataStreamWriter, checkpoint: str | None) -> DataStreamWriter:
    return writer.option("checkpointLocation", checkpoint) if checkpoint else writer


def start_console(
    totals: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
    num_rows: int = 20,
    output_mode: str = "complete",
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Prints the totals after each micro-batch, every ``interval`` (None: as fast as possible)."""
    writer = totals.writeStream.outputMode(output_mode).format("console").option("numRows", str(num_rows))
    writer = writer.option("truncate", "false")
    return _trigger(_with_checkpoint(writer, checkpoint), interval, False).start()


def start_snapshot(
    totals: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Writes the complete totals under ``path`` after each micro-batch, to be read by ``read_snapshot``.

    A run has a folder of its own with ``SNAPSHOTS_KEPT`` places, which it fills in turn. Each row
    tells how many rows its table has, so one that is being written, or whose micro-batch failed,
    is never taken for whole, and the one before it still stands.
    """
    run = f"{path.rstrip('/')}/run=r{uuid.uuid4().hex}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            marks = {WRITTEN_AT: F.lit(time.time_ns()), ROWS_WRITTEN: F.lit(batch.count()).cast("bigint")}
            place = f"{run}/place={batch_id % SNAPSHOTS_KEPT}"
            batch.withColumns(marks).write.mode("overwrite").format(fmt).save(place)
        finally:
            batch.unpersist()

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return _trigger(_with_checkpoint(writer, checkpoint), interval, available_now).start()


def read_snapshot(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The latest whole totals that ``start_snapshot`` wrote under ``path``; no rows before the first ones."""
    stored = StructType([*schema.fields]).add(WRITTEN_AT, LongType()).add(ROWS_WRITTEN, LongType())
    try:
        # Files may be replaced meanwhile: what is missing makes its table incomplete.
        found = spark.read.schema(stored).option("ignoreMissingFiles", "true").format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    whole = found.groupBy("run", "place", WRITTEN_AT, ROWS_WRITTEN).count().where(F.col("count") == F.col(ROWS_WRITTEN))
    latest = whole.orderBy(F.desc(WRITTEN_AT)).first()
    if latest is None:
        return spark.createDataFrame([], schema)
    place = f"{path.rstrip('/')}/run={latest['run']}/place={latest['place']}"
    return spark.read.schema(stored).format(fmt).load(place).drop(WRITTEN_AT, ROWS_WRITTEN)


def change_log_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that appends changed totals with their batch id, idempotently.

    Each batch owns the folder ``batch_id=<n>``; a replay overwrites it instead of adding
    documents. Any write error propagates and fails the query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def run_id_for(checkpoint: str) -> str:
    """A run id that stays the same across restarts from one checkpoint and changes with it."""
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def document_change_log_writer(
    store: DocumentStore, collection: str, run_id: str, keys: tuple[str, ...] = ("category",)
) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that inserts changed totals as documents, idempotently per batch.

    Every document carries ``run_id`` and ``batch_id``. File stores give each (run, batch)
    its own folder, overwritten on replay; a document database replaces documents matched
    on run_id, batch_id and the keys, so a replayed batch adds nothing. Errors propagate
    and fail the query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if store.format in FILE_FORMATS:
            docs.write.mode("overwrite").format(store.format).options(**store.options).save(
                f"{store.collection_path(collection)}/run={run_id}/batch={batch_id}"
            )
            return
        replace = DocumentStore(
            store.format,
            store.database,
            store.path,
            {
                "operationType": "replace",
                "upsertDocument": "true",
                "idFieldList": ",".join(["run_id", "batch_id", *keys]),
                **store.options,
            },
        )
        replace.write(docs, collection, "append")

    return write


def start_change_log(
    totals: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Runs the totals in update mode, handing each micro-batch's changed totals to ``writer``.

    With no interval the next micro-batch starts as soon as the previous one ends.
    """
    w = totals.writeStream.outputMode("update").foreachBatch(writer)
    return _trigger(_with_checkpoint(w, checkpoint), interval, available_now).start()


def read_change_log(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """All entries of a change log written by ``change_log_writer``, with their batch_id."""
    log = spark.read.format(fmt).load(path)
    return log.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_from_change_log(log: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Per key, the count of its entry with the highest batch_id (counts are cumulative)."""
    return log.groupBy(*keys).agg(F.max_by(count_col, "batch_id").alias(count_col))


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Waits for an available-now query to finish; raises its error, or on timeout stops it."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds}s")
    err = query.exception()
    if err is not None:
        raise err
