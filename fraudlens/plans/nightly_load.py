"""Nightly load: brings newly landed transaction files into the history table, each file once.

A load first writes, under a folder of its own progress, the rows it will merge, the lines it
rejects, and a report per file. Only then does it change the history table, and at last it notes
that it has finished. So a load that failed before its report was written counts for nothing,
and one that failed later is finished by the next run, which merges the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import history
from fraudlens.operators.records import KIND_RECORD, classify_lines, with_records_sql
from fraudlens.plans.store_jobs import working_history
from fraudlens.schema import FIELD_NAMES
from fraudlens.session import scratch_path, stored
from fraudlens.sinks.tables import TableStore
from fraudlens.sources.tables import line_table

REPORT = "file_name string, lines bigint, quarantined bigint, skipped bigint, inserted bigint, updated bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder of the progress; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _note(rows: DataFrame, path: str) -> None:
    """Adds rows in a single file, which other runs see whole or not at all."""
    rows.coalesce(1).write.mode("append").parquet(path)


def load_reports(spark: SparkSession, progress: str) -> DataFrame:
    """The report of every file that loads have taken, with its load_id."""
    return _read(spark, f"{progress}/reports", f"{REPORT}, load_id string")


def quarantined_lines(spark: SparkSession, progress: str) -> DataFrame:
    """[line_id, file_name, line_no, reason, load_id] of every line that loads have rejected."""
    rows = _read(spark, f"{progress}/quarantine", "line_id bigint, file_name string, line_no bigint, reason string, load_id string")
    return rows.join(load_reports(spark, progress).select("load_id").distinct(), "load_id", "left_semi").select(*rows.columns)


def _prepare(spark: SparkSession, lines: DataFrame, store: TableStore, progress: str, load_id: str) -> None:
    """Writes what one load will do with ``lines``, and at last its report."""
    known = load_reports(spark, progress).select("file_name").distinct()
    new = lines.join(known, "file_name", "left_anti")
    place = ["line_id", "file_name", "line_no"]
    parsed = stored(classify_lines(new, FIELD_NAMES, keep=place), "landed-lines")
    rejected = parsed.where(F.col("kind") != KIND_RECORD).select(*place, F.col("kind").alias("reason"))
    rejected.write.parquet(f"{progress}/quarantine/load_id={load_id}")

    payload = [x for x in FIELD_NAMES if x != "trans_num"]
    typed = parsed.where((F.col("kind") == KIND_RECORD) & (F.col("trans_num") != "")).select(*place, *map(history.typed_field, FIELD_NAMES))
    last = typed.groupBy("trans_num").agg(F.max(F.struct("file_name", "line_no", "line_id", *payload)).alias("last"))
    incoming = last.select("trans_num", "last.file_name", *(F.col(f"last.{x}") for x in payload), F.localtimestamp().alias("loaded_at"))
    incoming.write.parquet(f"{progress}/incoming/load_id={load_id}")

    incoming = spark.read.schema(incoming.schema).parquet(f"{progress}/incoming/load_id={load_id}")
    present = store.read(spark).select("trans_num", F.lit(True).alias("present"))
    loaded = incoming.select("trans_num", "file_name").join(present, "trans_num", "left").groupBy("file_name")
    loaded = loaded.agg(F.count_if(F.col("present").isNull()).alias("inserted"), F.count("present").alias("updated"))
    counts = parsed.groupBy("file_name").agg(F.count("*").alias("lines"), F.count_if(F.col("kind") != KIND_RECORD).alias("quarantined"))
    none = F.lit(0).cast("bigint")
    report = counts.join(loaded, "file_name", "left").withColumns({x: F.coalesce(x, none) for x in ("inserted", "updated")})
    report = report.withColumn("skipped", F.expr("lines - quarantined - inserted - updated"))
    _note(report.select(*(x.split()[0] for x in REPORT.split(", ")), F.lit(load_id).alias("load_id")), f"{progress}/reports")


def load_new_files(spark: SparkSession, lines: DataFrame, store: TableStore, progress: str) -> DataFrame:
    """Loads the files that no earlier run has loaded; returns the report of each file of this run.

    ``lines`` has line_id, file_name, line_no and value. Of the records that share a trans_num,
    the last by file name and place is merged into ``store``; lines that are no records are kept
    with the reason. A load that an earlier run left unfinished is finished first, and its files
    are reported, too. Only one run at a time may use a ``progress`` folder.
    """
    _prepare(spark, lines, store, progress, uuid.uuid4().hex)
    finished = _read(spark, f"{progress}/finished", "load_id string")
    reports = load_reports(spark, progress)
    unfinished = [x["load_id"] for x in reports.select("load_id").distinct().join(finished, "load_id", "left_anti").collect()]
    for load_id in unfinished:  # this run's own load, and at most one for each failed run
        incoming = spark.read.parquet(f"{progress}/incoming/load_id={load_id}")
        store.replace(history.merge_history(store.read(spark), incoming))
        _note(spark.createDataFrame([(load_id,)], "load_id string"), f"{progress}/finished")
    return reports.where(F.col("load_id").isin(unfinished)).drop("load_id")


def nightly_history_load(spark: SparkSession, data_dir: str, store: TableStore | None = None, progress: str | None = None) -> DataFrame:
    """[file_name, lines, quarantined, skipped, inserted, updated] of each newly landed file.

    Without a ``store``, the data folder's history is first copied to a working table.
    """
    store = store or working_history(spark, data_dir)
    return load_new_files(spark, line_table(spark, data_dir), store, progress or scratch_path(spark, "nightly-load"))


NIGHTLY_HISTORY_LOAD_SQL = with_records_sql(
    """, loaded AS (SELECT trans_num, arg_max(file_name, (encode(file_name), line_no, line_id)) AS file_name
            FROM records WHERE trans_num <> '' GROUP BY trans_num),
l AS (SELECT file_name, count(*) FILTER (WHERE h.trans_num IS NULL) AS inserted, count(h.trans_num) AS updated
      FROM loaded LEFT JOIN txn_history h USING (trans_num) GROUP BY file_name),
r AS (SELECT file_name, count(*) AS n FROM records GROUP BY file_name),
f AS (SELECT file_name, count(*) AS lines FROM txn_lines GROUP BY file_name)
SELECT file_name, lines, lines - coalesce(n, 0) AS quarantined,
       coalesce(n, 0) - coalesce(inserted, 0) - coalesce(updated, 0) AS skipped,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated
FROM f LEFT JOIN r USING (file_name) LEFT JOIN l USING (file_name)"""
)
