"""Moves transaction files into a message topic or into the history table.

    python -m fraudlens.plans.transfer publish FILES --topic T --servers BROKERS
    python -m fraudlens.plans.transfer load-history FILES --table history --url jdbc:... --option user=...
    python -m fraudlens.plans.transfer upsert-history FILES --table history --bucket-by trans_num
    python -m fraudlens.plans.transfer load-new-files FOLDER --table history --bucket-by trans_num --progress P

``publish`` sends every line, keyed by its number in its file. ``load-history`` adds a typed row
for each transaction number; ``upsert-history`` also replaces the rows whose number arrives
again. ``load-new-files`` does so for files that no earlier run has taken, keeps their bad lines
under the ``--progress`` folder, and prints a report per file. A table is a database's (``--url``), a folder (``--path``) or the session catalog's.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.nightly_load import load_new_files
from fraudlens.plans.store_jobs import HISTORY_TABLE, TOPIC, append_history_store, publish_files, upsert_history_store
from fraudlens.sinks.queue import QueueTarget
from fraudlens.sinks.tables import TableStore
from fraudlens.sources.files import number_lines


def main(argv: list[str] | None = None) -> int:
    """Command line: run one transfer; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fraudlens.plans.transfer", description="Publish or store transaction files")
    parser.add_argument("job", choices=["publish", "load-history", "upsert-history", "load-new-files"])
    parser.add_argument("input", help="file or folder of CSV files")
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument("--servers", help="broker addresses")
    parser.add_argument("--table", default=HISTORY_TABLE)
    parser.add_argument("--url", help="JDBC address of the table's database")
    parser.add_argument("--bucket-by", help="column by which a catalog table is bucketed")
    parser.add_argument("--path", help="folder of the table, or of the topics with a file format")
    parser.add_argument("--progress", help="folder in which load-new-files keeps what it has loaded")
    parser.add_argument("--format", help="default: kafka for topics, parquet for tables")
    parser.add_argument("--option", action="append", default=[], help="producer or table option key=value")
    args = parser.parse_args(argv)
    options = dict(kv.split("=", 1) for kv in args.option)
    if args.job == "publish" and not (args.servers or args.path):
        parser.error("publish needs --servers, or --path with a file format")
    if args.job == "load-new-files" and not args.progress:
        parser.error("load-new-files needs --progress")
    spark = SparkSession.builder.appName(f"fraudlens-{args.job}").getOrCreate()
    if args.job == "publish":
        publish_files(spark, args.input, QueueTarget(args.topic, args.servers, args.format or "kafka", args.path, options))
        return 0
    store = TableStore(args.table, args.url, args.path, args.format or "parquet", options, args.bucket_by)
    lines = number_lines(spark, args.input).withColumnRenamed("file_path", "file_name")
    if args.job == "load-new-files":
        lines = lines.withColumn("line_id", F.col("line_no"))
        for row in load_new_files(spark, lines, store, args.progress).toLocalIterator():
            print(", ".join(f"{name} {value}" for name, value in row.asDict().items()))
        return 0
    (append_history_store if args.job == "load-history" else upsert_history_store)(spark, store, lines)
    return 0


if __name__ == "__main__":
    sys.exit(main())
