"""From raw CSV lines to transaction records.

A *record* is a line that is well-formed CSV (see ``fraudlens.functions.csv``), has at least
23 fields and is not a header (field 1 is not 'trans_date_trans_time', wherever the line
appears). Every other line is dropped by ``decode_records`` and explained by
``classify_lines``. These functions take a batch or a streaming DataFrame alike.

The line is parsed once: the parse runs inside a one-row generator (``inline``), so the
optimizer cannot copy the parse expression into the filter above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.csv import DOUBLED, csv_fields, is_blank
from fraudlens.functions.fields import fraud_filter
from fraudlens.schema import FIELD_COUNT, FIELD_INDEX, FIELD_NAMES, HEADER_MARKER

_FIELDS = "__fields"

# Reasons a line is not a record, in the order they are tested.
REASON_BLANK = "blank"
REASON_BAD_QUOTE = "bad_quote"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_HEADER = "header"
KIND_RECORD = "record"


def _parsed(lines: DataFrame, keep: Sequence[str], value_col: str, escape: str = DOUBLED) -> DataFrame:
    """keep columns plus the unquoted field array (null when the line is malformed)."""
    packed = F.struct(*[F.col(c) for c in keep], csv_fields(F.col(value_col), escape).alias(_FIELDS))
    return lines.select(F.inline(F.array(packed)))


def _field(fields: Column, i: int) -> Column:
    # get() is null past the end instead of an error, whatever order the optimizer picks.
    return F.get(fields, i)


def _is_record(fields: Column) -> Column:
    return (F.size(fields) >= FIELD_COUNT) & (_field(fields, 1) != F.lit(HEADER_MARKER))


def decode_records(
    lines: DataFrame,
    fields: Iterable[str] | None = None,
    keep: Sequence[str] = (),
    value_col: str = "value",
    escape: str = DOUBLED,
) -> DataFrame:
    """Keeps the records among ``lines`` and names their fields.

    ``fields`` picks which of the 23 named fields to return (all by default); naming only the
    ones a report needs keeps the rest out of every later stage. ``keep`` passes input
    columns through (for example line_id or file_name). Fields past the 23rd are ignored;
    values are exact text and an empty field is ''. ``escape`` is the input's quote escape
    style (see ``fraudlens.functions.csv.csv_fields``).
    """
    names = list(FIELD_NAMES if fields is None else fields)
    unknown = [n for n in names if n not in FIELD_INDEX]
    if unknown:
        raise ValueError(f"unknown transaction fields: {unknown}")
    parsed = _parsed(lines, keep, value_col, escape)
    return parsed.where(_is_record(F.col(_FIELDS))).select(
        *[F.col(c) for c in keep],
        *[_field(F.col(_FIELDS), FIELD_INDEX[n]).alias(n) for n in names],
    )


def line_kind(value: Column, fields: Column) -> Column:
    """'record' or the first reason that rejects the line."""
    return (
        F.when(is_blank(value), F.lit(REASON_BLANK))
        .when(fields.isNull(), F.lit(REASON_BAD_QUOTE))
        .when(F.size(fields) < FIELD_COUNT, F.lit(REASON_TOO_FEW_FIELDS))
        .when(_field(fields, 1) == F.lit(HEADER_MARKER), F.lit(REASON_HEADER))
        .otherwise(F.lit(KIND_RECORD))
    )


def classify_lines(
    lines: DataFrame,
    fields: Iterable[str] = (),
    keep: Sequence[str] = (),
    value_col: str = "value",
    escape: str = DOUBLED,
) -> DataFrame:
    """Every line with its ``kind``: 'record', 'blank', 'bad_quote', 'too_few_fields' or 'header'.

    Named ``fields`` are filled for records and null otherwise.
    """
    names = list(fields)
    carry = list(keep) if value_col in keep else [*keep, value_col]
    parsed = _parsed(lines, carry, value_col, escape)
    fields_col = F.col(_FIELDS)
    record = F.coalesce(_is_record(fields_col), F.lit(False))
    return parsed.select(
        *[F.col(c) for c in keep],
        line_kind(F.col(value_col), fields_col).alias("kind"),
        *[F.when(record, _field(fields_col, FIELD_INDEX[n])).alias(n) for n in names],
    )


def quarantine_lines(lines: DataFrame, keep: Sequence[str] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Every rejected line with the reason; records and rejects partition the input."""
    return (
        classify_lines(lines, keep=keep)
        .where(F.col("kind") != F.lit(KIND_RECORD))
        .select(*keep, F.col("kind").alias("reason"))
    )


def drop_malformed_lines(
    lines: DataFrame, on_error: str = "drop", value_col: str = "value", escape: str = DOUBLED
) -> DataFrame:
    """Keeps lines that are well-formed with at least 23 fields (headers included).

    With ``on_error="fail"`` the job instead fails on the first malformed line, naming it.
    """
    fields = csv_fields(F.col(value_col), escape)
    ok = F.coalesce(F.size(fields) >= FIELD_COUNT, F.lit(False))
    if on_error == "fail":
        return lines.where(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed transaction line: "), F.coalesce(F.col(value_col), F.lit(""))))
            )
        )
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return lines.where(ok)


def drop_header_rows(records: DataFrame, time_field: str = "trans_date_trans_time") -> DataFrame:
    """Removes header rows by value: field 1 equal to 'trans_date_trans_time'."""
    return records.where(~F.col(time_field).eqNullSafe(F.lit(HEADER_MARKER)))


def project_category(records: DataFrame) -> DataFrame:
    """The category of each record, '' when empty."""
    return records.select(F.coalesce(F.col("category"), F.lit("")).alias("category"))


def fraud_only(records: DataFrame, flag: str = "is_fraud") -> DataFrame:
    """Records labelled as fraud: the flag is exactly '1'."""
    return records.where(fraud_filter(flag))


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: rows sharing ``keys`` are copies of one record and appear once.

    Only the keys cross a shuffle to find which repeat; rows whose key is unique pass
    through without moving, and only the repeated ones are de-duplicated. When nothing
    repeats (the usual case) adaptive execution broadcasts the empty set of repeats.
    """
    keys = list(keys)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    singles = df.join(repeated, keys, "left_anti")
    copies = df.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return singles.unionByName(copies)


def decode_message_values(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message-queue records to text lines: the value bytes as UTF-8 text, null values dropped."""
    return records.where(F.col("value").isNotNull()).select(*keep, F.col("value").cast("string").alias("value"))


# Reference SQL (DuckDB) for the records of the line table ``txn_lines``, with every named
# field. Query checks build on it as a common table expression.
TRANSACTION_RECORDS_SQL = """
SELECT line_id, file_name, line_no, value,
       f[1] AS row_id, f[2] AS trans_date_trans_time, f[3] AS cc_num, f[4] AS merchant,
       f[5] AS category, f[6] AS amt, f[7] AS first, f[8] AS last, f[9] AS gender,
       f[10] AS street, f[11] AS city, f[12] AS state, f[13] AS zip, f[14] AS lat,
       f[15] AS long, f[16] AS city_pop, f[17] AS job, f[18] AS dob, f[19] AS trans_num,
       f[20] AS unix_time, f[21] AS merch_lat, f[22] AS merch_long, f[23] AS is_fraud
FROM (
  SELECT line_id, file_name, line_no, value,
         CASE WHEN regexp_full_match(value,
                '(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*))*')
              THEN list_transform(
                     regexp_extract_all(',' || value, ',("[^"]*(?:""[^"]*)*"|[^",]*)', 1),
                     lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
         END AS f
  FROM txn_lines
) parsed
WHERE len(f) >= 23 AND f[2] <> 'trans_date_trans_time'
"""


def with_records_sql(body: str) -> str:
    """Reference SQL for a query over ``records``, the decoded records of ``txn_lines``."""
    return f"WITH records AS ({TRANSACTION_RECORDS_SQL})\n{body}"


# The same records decoded from message values (null values dropped), with their queue
# position (partition, offset) in place of the line-table columns.
MESSAGE_RECORDS_SQL = TRANSACTION_RECORDS_SQL.replace(
    "SELECT line_id, file_name, line_no, value,", 'SELECT partition, "offset", value,'
).replace(
    "FROM txn_lines",
    'FROM (SELECT partition, "offset", decode(value) AS value FROM txn_messages WHERE value IS NOT NULL) m',
)


def with_message_records_sql(body: str) -> str:
    """Reference SQL for a query over ``records`` decoded from ``txn_messages``."""
    return f"WITH records AS ({MESSAGE_RECORDS_SQL})\n{body}"
