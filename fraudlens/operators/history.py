"""Typed transaction history: conversion rules, rejects, merges and history reports.

Records are decoded as text; the history table stores them typed. Conversion is strict and
never fails a job: a value that does not follow its layout becomes null (and is listed by
``cast_rejects`` for review before loading).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import (
    AMOUNT_TEXT,
    DATE_TEXT,
    DECIMAL_TEXT,
    FLAG_TEXT,
    INTEGER_TEXT,
    TIMESTAMP_TEXT,
    is_fraud,
    to_amount,
    to_date,
    to_double,
    to_long,
    to_timestamp_ntz,
)
from fraudlens.schema import FIELD_NAMES, TYPED_FIELDS

# History table columns: trans_num first, then the CSV fields in file order, then loaded_at.
HISTORY_COLUMNS = ("trans_num", *[n for n in FIELD_NAMES if n != "trans_num"], "loaded_at")

_CONVERTERS = {
    "row_id": to_long,
    "city_pop": to_long,
    "unix_time": to_long,
    "amt": to_amount,
    "lat": to_double,
    "long": to_double,
    "merch_lat": to_double,
    "merch_long": to_double,
    "trans_date_trans_time": to_timestamp_ntz,
    "dob": to_date,
    "is_fraud": is_fraud,
}


def typed_field(name: str) -> Column:
    """The typed value of one decoded field (text fields pass unchanged)."""
    conv = _CONVERTERS.get(name)
    value = conv(F.col(name)) if conv else F.col(name)
    return value.cast(TYPED_FIELDS[name]).alias(name)


def typed_records(records: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Records with every field converted to its history type, in CSV order."""
    return records.select(*keep, *[typed_field(n) for n in FIELD_NAMES])


def _valid(name: str) -> Column:
    c = F.col(name)
    rules = {
        "row_id": c.rlike(INTEGER_TEXT),
        "city_pop": c.rlike(INTEGER_TEXT),
        "unix_time": c.rlike(INTEGER_TEXT),
        "amt": c.rlike(AMOUNT_TEXT),
        "lat": c.rlike(DECIMAL_TEXT),
        "long": c.rlike(DECIMAL_TEXT),
        "merch_lat": c.rlike(DECIMAL_TEXT),
        "merch_long": c.rlike(DECIMAL_TEXT),
        "trans_date_trans_time": c.rlike(TIMESTAMP_TEXT) & to_timestamp_ntz(c).isNotNull(),
        "dob": c.rlike(DATE_TEXT) & to_date(c).isNotNull(),
        "is_fraud": c.rlike(FLAG_TEXT),
    }
    return F.coalesce(rules[name], F.lit(False))


# Fields checked before loading, in the order they are reported.
CHECKED_FIELDS = (
    "row_id",
    "city_pop",
    "unix_time",
    "amt",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "trans_date_trans_time",
    "dob",
    "is_fraud",
)


def cast_rejects(records: DataFrame, id_col: str = "line_id") -> DataFrame:
    """[line_id, field, value]: one row per record and field whose text does not convert."""
    checks = F.array(
        *[
            F.struct(F.lit(n).alias("field"), F.col(n).alias("value"), _valid(n).alias("ok"))
            for n in CHECKED_FIELDS
        ]
    )
    return (
        records.select(id_col, F.inline(checks))
        .where(~F.col("ok"))
        .select(id_col, "field", "value")
    )


def latest_typed_by_trans_num(records: DataFrame, loaded_at: Column) -> DataFrame:
    """One typed history row per non-empty trans_num: the record last by (file_name, line_no).

    Chosen with a max over (file_name, line_no, row) structs, a partial aggregate, so a
    trans_num repeated in many records is reduced inside each task before the shuffle.
    """
    typed = records.where(F.col("trans_num") != "").select(
        "file_name", "line_no", *[typed_field(n) for n in FIELD_NAMES]
    )
    payload = [n for n in HISTORY_COLUMNS if n not in ("trans_num", "loaded_at")]
    latest = typed.groupBy("trans_num").agg(F.max(F.struct("file_name", "line_no", *payload)).alias("_r"))
    return latest.select("trans_num", *[F.col(f"_r.{n}").alias(n) for n in payload], loaded_at.alias("loaded_at"))


def merge_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """History rows without an incoming trans_num, plus every incoming row (replacing or new).

    Both sides hold one row per trans_num, so the anti join never meets a hot key.
    """
    kept = history.join(incoming.select("trans_num"), "trans_num", "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(incoming.select(*HISTORY_COLUMNS))


def label_corrections(history: DataFrame, records: DataFrame) -> DataFrame:
    """[trans_num, history_is_fraud, line_is_fraud] where the stored label is null or differs.

    line_is_fraud is true if any record with the trans_num is labelled fraud.
    """
    line_labels = records.groupBy("trans_num").agg(F.max(is_fraud()).alias("line_is_fraud"))
    return (
        history.select("trans_num", F.col("is_fraud").alias("history_is_fraud"))
        .join(line_labels, "trans_num")
        .where(F.col("history_is_fraud").isNull() | (F.col("history_is_fraud") != F.col("line_is_fraud")))
        .select("trans_num", "history_is_fraud", "line_is_fraud")
    )


def history_fraud_by_category(history: DataFrame) -> DataFrame:
    """[category, fraud_count] over stored rows with is_fraud true; a null category is its own group."""
    return history.where(F.col("is_fraud")).groupBy("category").agg(F.count(F.lit(1)).alias("fraud_count"))


def history_monthly_fraud_amount(history: DataFrame) -> DataFrame:
    """[month, fraud_count, fraud_amount] per 'yyyy-MM' of stored fraud rows with a time."""
    ts = F.col("trans_date_trans_time")
    return (
        history.where(F.col("is_fraud") & ts.isNotNull())
        .groupBy(F.date_format(ts, "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), F.sum("amt").cast("decimal(22,2)").alias("fraud_amount"))
    )
