"""Fraud counts where case, surrounding white space and Unicode form of a key do not matter.

Spark has no built-in Unicode normalisation, so the key is normalised in Python. To keep
Python off the hot path, records are first counted by their exact key text inside the JVM
(partial aggregation); only the distinct exact keys, a tiny fraction of the rows, go
through the vectorised (Arrow) normaliser, and their counts are then summed per
normalised key. The result therefore always sums to the exact-text counts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import fraud_filter, month_text


def normalize_text(value: str | None) -> str | None:
    """Trim white space, put in Unicode NFC form, lower-case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


def _normalize_key_udf():
    # Built as a closure over standard-library code only, so executors can run it without
    # importing this package.
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: None if v is None else ud.normalize("NFC", v.strip()).lower())

    return F.pandas_udf(normalize, "string")


def normalize_key(col: Column) -> Column:
    """Vectorised ``normalize_text`` over a string column."""
    return _normalize_key_udf()(col)


# Keys made only of ASCII characters are already in NFC form; for them trimming and
# lower-casing stay in the JVM. The trimmed set is what Python's str.strip() removes
# among ASCII characters: tab, line feed, vertical tab, form feed, carriage return,
# the four information separators (0x1C-0x1F) and space.
ASCII_ONLY = "^[\\x00-\\x7F]*\\z"
ASCII_WHITE_SPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"


def normalize_ascii_key(col: Column) -> Column:
    """``normalize_text`` for ASCII-only text, as built-in expressions."""
    trimmed = F.regexp_replace(col, f"^{ASCII_WHITE_SPACE}+|{ASCII_WHITE_SPACE}+\\z", "")
    return F.lower(trimmed)


def _count_then_normalize(records: DataFrame, exact_keys: list[Column], key: str, other_keys: list[str]) -> DataFrame:
    exact = (
        records.where(fraud_filter())
        .select(*exact_keys)
        .where(F.col(other_keys[0]).isNotNull() if other_keys else F.lit(True))
        .groupBy(*other_keys, key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ascii_only = F.col(key).rlike(ASCII_ONLY)
    plain = exact.where(ascii_only).select(*other_keys, normalize_ascii_key(F.col(key)).alias(key), "_n")
    other = exact.where(~ascii_only).select(*other_keys, normalize_key(F.col(key)).alias(key), "_n")
    return plain.unionByName(other).groupBy(*other_keys, key).agg(F.sum("_n").alias("fraud_count"))


def fraud_by_category_normalized(records: DataFrame) -> DataFrame:
    """[category, fraud_count] with the category trimmed, NFC-normalised and lower-cased."""
    return _count_then_normalize(records, [F.col("category")], "category", [])


def fraud_by_month_city_normalized(records: DataFrame) -> DataFrame:
    """[month, city, fraud_count] with the city normalised; month is the first seven characters."""
    return _count_then_normalize(
        records, [month_text().alias("month"), F.col("city")], "city", ["month"]
    ).select("month", "city", "fraud_count")
