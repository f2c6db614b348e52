"""Batch fraud-count jobs: CSV lines in, sorted count files out, optionally loaded as documents.

Two reports, each a complete job:

* category job: fraud records per category, written as ``category<TAB>count`` lines;
* month-city job: fraud records per month and city, written as ``month,city<TAB>count``.

The document variants first write the count files, then (only once that succeeded) read
them back and append one document per line to a collection: ``{category, fraud_count}``
in ``fraud_category_counts`` or ``{date, city, count}`` in ``fraud_date_city_counts``.

Run from a shell (exit status 0 on success, 1 on failure)::

    python -m fraudlens.plans.count_jobs category <input-folder> <output-folder>
    python -m fraudlens.plans.count_jobs month-city <input-folder> <output-folder>
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.csv import BACKSLASH, DOUBLED
from fraudlens.functions.fields import MONTH_LENGTH, month_city_key
from fraudlens.operators.counts import (
    RECORD_FIELDS_CATEGORY,
    RECORD_FIELDS_MONTH_CITY,
    fraud_by_category,
    fraud_by_month_city,
    split_month_city_key,
)
from fraudlens.operators.records import decode_records, with_records_sql
from fraudlens.session import scratch_path
from fraudlens.sinks.count_files import write_count_files
from fraudlens.sinks.documents import DocumentStore
from fraudlens.sources.files import read_count_files, read_lines
from fraudlens.sources.tables import line_table

ESCAPES = {"doubled": DOUBLED, "backslash": BACKSLASH}

CATEGORY_COLLECTION = "fraud_category_counts"
MONTH_CITY_COLLECTION = "fraud_date_city_counts"


def category_counts(lines: DataFrame, escape: str = DOUBLED) -> DataFrame:
    """[category, fraud_count] from CSV lines (column ``value``)."""
    return fraud_by_category(decode_records(lines, RECORD_FIELDS_CATEGORY, escape=escape))


def month_city_counts(lines: DataFrame, escape: str = DOUBLED) -> DataFrame:
    """[month, city, fraud_count] from CSV lines (column ``value``)."""
    return fraud_by_month_city(decode_records(lines, RECORD_FIELDS_MONTH_CITY, escape=escape))


def write_category_count_files(lines: DataFrame, output_path: str, escape: str = DOUBLED) -> None:
    """Counts fraud per category in ``lines`` and writes the sorted count files."""
    write_count_files(category_counts(lines, escape), output_path, ["category"], "fraud_count")


def write_month_city_count_files(lines: DataFrame, output_path: str, escape: str = DOUBLED) -> None:
    """Counts fraud per month and city in ``lines`` and writes the sorted count files."""
    write_count_files(month_city_counts(lines, escape), output_path, ["month", "city"], "fraud_count")


def category_documents_from_files(spark: SparkSession, count_path: str) -> DataFrame:
    """Documents {category, fraud_count}, one per line of the category count files."""
    return read_count_files(spark, count_path).select(
        F.col("key").alias("category"), F.col("count").alias("fraud_count")
    )


def month_city_documents_from_files(spark: SparkSession, count_path: str) -> DataFrame:
    """Documents {date, city, count}, one per line of the month-city count files.

    A written month has seven characters, which may hold a comma themselves, so each key is
    split at the comma after them.
    """
    date, city = F.substring("key", 1, MONTH_LENGTH), F.substr("key", F.lit(MONTH_LENGTH + 2))
    return read_count_files(spark, count_path).select(date.alias("date"), city.alias("city"), "count")


def load_category_documents(
    spark: SparkSession,
    count_path: str,
    store: DocumentStore,
    collection: str = CATEGORY_COLLECTION,
    mode: str = "append",
) -> None:
    """Appends the documents of finished category count files (a rerun appends again)."""
    store.write(category_documents_from_files(spark, count_path), collection, mode)


def load_month_city_documents(
    spark: SparkSession,
    count_path: str,
    store: DocumentStore,
    collection: str = MONTH_CITY_COLLECTION,
    mode: str = "append",
) -> None:
    """Appends the documents of finished month-city count files (a rerun appends again)."""
    store.write(month_city_documents_from_files(spark, count_path), collection, mode)


# Jobs over a folder of text files, as run from the command line.

def run_category_job(spark: SparkSession, input_path: str, output_path: str, escape: str = DOUBLED) -> None:
    """The category program: text files under ``input_path`` to count files at ``output_path``."""
    write_category_count_files(read_lines(spark, input_path), output_path, escape)


def run_month_city_job(spark: SparkSession, input_path: str, output_path: str, escape: str = DOUBLED) -> None:
    """The month-city program: text files under ``input_path`` to count files at ``output_path``."""
    write_month_city_count_files(read_lines(spark, input_path), output_path, escape)


# Jobs over the line table of a data folder; each returns what it wrote, read back.

def category_fraud_count_files(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Category count files from the line table; returns [category, fraud_count] read back from the files."""
    out = output_path or scratch_path(spark, "category-counts")
    write_category_count_files(line_table(spark, data_dir, ["value"]), out)
    return category_documents_from_files(spark, out).orderBy("category")


def month_city_fraud_count_files(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Month-city count files from the line table; returns [month, city, fraud_count] read back."""
    out = output_path or scratch_path(spark, "month-city-counts")
    write_month_city_count_files(line_table(spark, data_dir, ["value"]), out)
    counted = month_city_documents_from_files(spark, out).toDF("month", "city", "fraud_count")
    return counted.orderBy(month_city_key("month", "city"))


def count_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the category count files, then reads every line back as [key, count]."""
    out = scratch_path(spark, "category-counts")
    write_category_count_files(line_table(spark, data_dir, ["value"]), out)
    return read_count_files(spark, out)


def month_city_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the month-city count files, then splits each stored key into month and city."""
    out = scratch_path(spark, "month-city-counts")
    write_month_city_count_files(line_table(spark, data_dir, ["value"]), out)
    return split_month_city_key(read_count_files(spark, out))


def _file_store(spark: SparkSession, store: DocumentStore | None) -> DocumentStore:
    return store or DocumentStore(format="json", path=scratch_path(spark, "documents"))


def category_fraud_documents(
    spark: SparkSession, data_dir: str, store: DocumentStore | None = None, mode: str = "append"
) -> DataFrame:
    """Count files first, then the documents {category, fraud_count}; returns the collection read back."""
    store = _file_store(spark, store)
    out = scratch_path(spark, "category-counts")
    write_category_count_files(line_table(spark, data_dir, ["value"]), out)
    load_category_documents(spark, out, store, mode=mode)
    return store.read(spark, CATEGORY_COLLECTION, "category string, fraud_count bigint")


def month_city_fraud_documents(
    spark: SparkSession, data_dir: str, store: DocumentStore | None = None, mode: str = "append"
) -> DataFrame:
    """Count files first, then the documents {date, city, count}; returns the collection read back."""
    store = _file_store(spark, store)
    out = scratch_path(spark, "month-city-counts")
    write_month_city_count_files(line_table(spark, data_dir, ["value"]), out)
    load_month_city_documents(spark, out, store, mode=mode)
    return store.read(spark, MONTH_CITY_COLLECTION, "date string, city string, count bigint")


def main(argv: list[str] | None = None) -> int:
    """Command line: run one count program, optionally load its documents; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fraudlens.plans.count_jobs", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=["category", "month-city"])
    parser.add_argument("input", help="file or folder of transaction CSV files")
    parser.add_argument("output", help="folder for the count files; must not exist")
    parser.add_argument("--documents-format", help="also load documents through this data source (e.g. mongodb)")
    parser.add_argument("--documents-path", help="base folder for file-based document stores")
    parser.add_argument("--database")
    parser.add_argument("--collection")
    parser.add_argument("--option", action="append", default=[], help="data source option key=value")
    parser.add_argument("--mode", default="append", choices=["append", "overwrite"])
    parser.add_argument(
        "--escape", default="doubled", choices=sorted(ESCAPES), help="how quotes are escaped in quoted fields"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fraudlens-{args.report}-counts").getOrCreate()
    try:
        if args.report == "category":
            run_category_job(spark, args.input, args.output, ESCAPES[args.escape])
        else:
            run_month_city_job(spark, args.input, args.output, ESCAPES[args.escape])
        if args.documents_format:
            options = dict(kv.split("=", 1) for kv in args.option)
            store = DocumentStore(args.documents_format, args.database, args.documents_path, options)
            if args.report == "category":
                load_category_documents(spark, args.output, store, args.collection or CATEGORY_COLLECTION, args.mode)
            else:
                collection = args.collection or MONTH_CITY_COLLECTION
                load_month_city_documents(spark, args.output, store, collection, args.mode)
    except Exception as exc:  # the exit status is the job's result
        print(f"job failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())


# Reference SQL (DuckDB) of what the count-file jobs return, over the line table.
MONTH_CITY_DOCUMENTS_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS date, city, count(*) AS count FROM records "
    "WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY ALL"
)

MONTH_CITY_KEY_SPLIT_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS month, city, count(*) AS count FROM records "
    "WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY ALL"
)

COUNT_FILES_READ_BACK_SQL = with_records_sql(
    "SELECT category AS key, count(*) AS count FROM records WHERE is_fraud = '1' GROUP BY category"
)
