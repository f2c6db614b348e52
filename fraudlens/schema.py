"""Names and types of the 23-field transaction CSV layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 positional fields of a transaction line, in file order. Field 0 is unnamed in the
# file header; it holds the source row number.
FIELD_NAMES = (
    "row_id",
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "trans_num",
    "unix_time",
    "merch_lat",
    "merch_long",
    "is_fraud",
)

FIELD_COUNT = len(FIELD_NAMES)

FIELD_INDEX = {name: i for i, name in enumerate(FIELD_NAMES)}

# A header line carries this text in field 1; wherever it appears, the line is a header.
HEADER_MARKER = "trans_date_trans_time"

# The fraud label is exactly this text after unquoting.
FRAUD_FLAG = "1"

# Types of the typed history table, in CSV order (field 0 becomes row_id).
TYPED_FIELDS = {
    "row_id": T.LongType(),
    "trans_date_trans_time": T.TimestampNTZType(),
    "cc_num": T.StringType(),
    "merchant": T.StringType(),
    "category": T.StringType(),
    "amt": T.DecimalType(12, 2),
    "first": T.StringType(),
    "last": T.StringType(),
    "gender": T.StringType(),
    "street": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "zip": T.StringType(),
    "lat": T.DoubleType(),
    "long": T.DoubleType(),
    "city_pop": T.LongType(),
    "job": T.StringType(),
    "dob": T.DateType(),
    "trans_num": T.StringType(),
    "unix_time": T.LongType(),
    "merch_lat": T.DoubleType(),
    "merch_long": T.DoubleType(),
    "is_fraud": T.BooleanType(),
}

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
