"""Fraud counts by category and by month and city: the core reports.

Each function takes decoded records (batch or streaming) and returns a grouped count. Keys
are exact text: case, padding and Unicode form make separate groups, and an empty field is
the key ''. Spark plans each count as a partial aggregate before the shuffle, so a hot key
(one city holding a large share of all lines) is pre-summed inside every task and never
lands on one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import fraud_filter, month_city_key, month_text, year_text

RECORD_FIELDS_CATEGORY = ("category", "is_fraud")
RECORD_FIELDS_MONTH_CITY = ("trans_date_trans_time", "city", "is_fraud")


def with_month(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Adds ``month``, the first seven characters of the time text, unvalidated.

    Records whose time text is shorter have no month; they are dropped, or with
    ``on_error="fail"`` the job fails on the first one.
    """
    month = month_text("trans_date_trans_time")
    if on_error == "fail":
        month = F.when(month.isNotNull(), month).otherwise(
            F.raise_error(F.concat(F.lit("time text too short for a month: "), F.col("trans_date_trans_time")))
        )
        return records.withColumn("month", month)
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return records.withColumn("month", month).where(F.col("month").isNotNull())


def fraud_by_category(records: DataFrame, count_col: str = "fraud_count") -> DataFrame:
    """Number of fraud records per category; categories without fraud are absent."""
    return records.where(fraud_filter()).groupBy("category").agg(F.count(F.lit(1)).alias(count_col))


def fraud_by_month_city(records: DataFrame, count_col: str = "fraud_count", on_error: str = "drop") -> DataFrame:
    """Number of fraud records per (month, city); the state is ignored, so same-named cities merge."""
    fraud = records.where(fraud_filter())
    return with_month(fraud, on_error).groupBy("month", "city").agg(F.count(F.lit(1)).alias(count_col))


def fraud_by_year_city(records: DataFrame, count_col: str = "fraud_count") -> DataFrame:
    """Number of fraud records per (year, city); year is the first four characters of the time.

    Records whose time text is shorter than a month are left out, so this equals the
    month-city counts summed over months sharing their year.
    """
    return (
        records.where(fraud_filter())
        .select(year_text("trans_date_trans_time").alias("year"), "city")
        .where(F.col("year").isNotNull())
        .groupBy("year", "city")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def add_month_city_key(counts: DataFrame, key_col: str = "monthYearCity") -> DataFrame:
    """Replaces month and city with the joined 'month,city' key."""
    others = [c for c in counts.columns if c not in ("month", "city")]
    return counts.select(month_city_key("month", "city").alias(key_col), *others)


def split_month_city_key(counts: DataFrame, key_col: str = "key") -> DataFrame:
    """Recovers month and city from a stored 'month,city' key.

    The key is cut at its first comma only, so a city holding commas stays whole; a key
    with nothing after the comma gives the city ''.
    """
    parts = F.split(F.col(key_col), ",", 2)
    others = [c for c in counts.columns if c != key_col]
    return counts.select(
        parts[0].alias("month"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("city"),
        *others,
    )


def sort_by_key(counts: DataFrame, *keys: str) -> DataFrame:
    """Ascending order of the key bytes (Spark compares strings as unsigned bytes)."""
    return counts.orderBy(*[F.col(k).asc() for k in keys])
