"""fraudlens: fraud reporting over labelled card-transaction CSV lines on Apache Spark.

The library decodes raw CSV transaction lines (from files, line tables, sockets or message
queues), drops headers and malformed lines, and counts fraudulent transactions by category,
month and city and many other keys, in batch jobs and in Structured Streaming jobs that share
the same DataFrame transformations.

Most used entry points::

    from fraudlens import decode_records, fraud_by_category, fraud_by_month_city, read_lines
    records = decode_records(read_lines(spark, "/landing/cards"), ["category", "is_fraud"])
    fraud_by_category(records).show()
"""

from fraudlens.operators.counts import fraud_by_category, fraud_by_month_city, fraud_by_year_city
from fraudlens.operators.records import classify_lines, decode_records, quarantine_lines
from fraudlens.session import build_session
from fraudlens.sources.files import read_count_files, read_lines

__version__ = "0.1.0"

__all__ = [
    "build_session",
    "classify_lines",
    "decode_records",
    "fraud_by_category",
    "fraud_by_month_city",
    "fraud_by_year_city",
    "quarantine_lines",
    "read_count_files",
    "read_lines",
]
