"""Column expressions over decoded (string) transaction fields.

Every field is decoded as exact text; these helpers derive keys and typed values from that
text. Conversions are strict: text that does not follow the layout gives null, never a
guess, and never an error (so ANSI mode cannot fail a job on dirty data).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import FRAUD_FLAG

# Layout rules for typed conversion (no trimming).
INTEGER_TEXT = "^-?[0-9]+\\z"  # optional '-', digits
AMOUNT_TEXT = "^-?[0-9]+(?:\\.[0-9]{1,2})?\\z"  # optional '-', digits, optional 1-2 decimals
DECIMAL_TEXT = "^-?[0-9]+(?:\\.[0-9]+)?\\z"  # optional '-', digits, optional decimals
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"  # yyyy-MM-dd HH:mm:ss
DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"  # yyyy-MM-dd
FLAG_TEXT = "^[01]\\z"  # '0' or '1'
MONTH_PREFIX_TEXT = "^[0-9]{4}-[0-9]{2}"  # starts with yyyy-MM

MONTH_LENGTH = 7  # 'yyyy-MM'


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_fraud(flag: str | Column = "is_fraud") -> Column:
    """The fraud label: the field is exactly '1' after unquoting (no trim, no numeric reading)."""
    return F.coalesce(col_of(flag) == F.lit(FRAUD_FLAG), F.lit(False))


def fraud_filter(flag: str | Column = "is_fraud") -> Column:
    """``is_fraud`` for filters: a plain equality, so Parquet scans can apply it themselves.

    A null flag compares as null, which a filter treats as false, exactly like ``is_fraud``.
    """
    return col_of(flag) == F.lit(FRAUD_FLAG)


def month_text(time_field: str | Column = "trans_date_trans_time") -> Column:
    """First seven characters of the time text, unvalidated; null when it is shorter."""
    t = col_of(time_field)
    return F.when(F.length(t) >= MONTH_LENGTH, F.substring(t, 1, MONTH_LENGTH))


def year_text(time_field: str | Column = "trans_date_trans_time") -> Column:
    """First four characters of the time text, under the same length rule as the month."""
    t = col_of(time_field)
    return F.when(F.length(t) >= MONTH_LENGTH, F.substring(t, 1, 4))


def month_city_key(month: str | Column, city: str | Column) -> Column:
    """The joined 'month,city' key; the city is kept whole, commas included."""
    return F.concat(col_of(month), F.lit(","), F.coalesce(col_of(city), F.lit("")))


def to_long(text: str | Column) -> Column:
    """bigint from an optional '-' and digits; else null (also when out of range)."""
    t = col_of(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def to_amount(text: str | Column, digits: int = 12) -> Column:
    """decimal(digits,2) from an optional '-', digits and at most two decimals; else null."""
    t = col_of(text)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast(f"decimal({digits},2)"))


def to_amount_double(text: str | Column) -> Column:
    """double under the amount layout rule; else null."""
    t = col_of(text)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("double"))


def to_double(text: str | Column) -> Column:
    """double from a plain decimal number (optional '-', digits, optional decimals)."""
    t = col_of(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def to_timestamp_ntz(text: str | Column) -> Column:
    """timestamp_ntz from exactly 'yyyy-MM-dd HH:mm:ss' holding a valid calendar time.

    The layout is checked by pattern and the calendar by a try-cast, so no time zone is
    involved (no daylight-saving gaps) and invalid dates such as Feb 30 give null.
    """
    t = col_of(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def to_date(text: str | Column) -> Column:
    """date from exactly 'yyyy-MM-dd' holding a valid calendar date; else null."""
    t = col_of(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp (no daylight-saving shifts)."""
    return (
        F.unix_date(ts.cast("date")).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
