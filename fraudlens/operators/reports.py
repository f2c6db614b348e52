"""Fraud reports over decoded records: rates, trends, amounts, rankings and grids.

Every function takes records (string fields as decoded) and returns a small aggregate.
All of them are single grouped aggregations (partial aggregation in every task, then one
shuffle of per-task partial rows), so the shuffle carries one row per key and task, never
raw records, however skewed the keys are. Rankings use Spark's top-k operator, which keeps
only k rows per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.fields import (
    DECIMAL_TEXT,
    MONTH_LENGTH,
    MONTH_PREFIX_TEXT,
    TIMESTAMP_TEXT,
    col_of,
    fraud_filter,
    haversine_km,
    is_fraud,
    month_text,
    to_amount,
    to_timestamp_ntz,
)


def _fraud_n(alias: str = "fraud_count") -> Column:
    return F.count(F.when(is_fraud(), F.lit(1))).alias(alias)


def _records_n(alias: str = "records") -> Column:
    return F.count(F.lit(1)).alias(alias)


def fraud_rate_by(records: DataFrame, key: str) -> DataFrame:
    """[key, records, fraud_count, fraud_rate] over all records of each key."""
    return (
        records.groupBy(key)
        .agg(_records_n(), _fraud_n())
        .withColumn("fraud_rate", F.col("fraud_count").cast("double") / F.col("records"))
    )


def fraud_and_total_by(records: DataFrame, key: str | Column, alias: str | None = None) -> DataFrame:
    """[key, records, fraud_count]."""
    k = col_of(key).alias(alias) if alias else col_of(key)
    return records.groupBy(k).agg(_records_n(), _fraud_n())


def fraud_count_by(records: DataFrame, *keys: str) -> DataFrame:
    """[keys..., fraud_count] over fraud records only; keys without fraud are absent."""
    return records.where(fraud_filter()).groupBy(*keys).agg(F.count(F.lit(1)).alias("fraud_count"))


def fraud_by_hour_of_day(records: DataFrame) -> DataFrame:
    """[hour, records, fraud_count] for records whose time is laid out 'yyyy-MM-dd HH:mm:ss'."""
    t = F.col("trans_date_trans_time")
    hour = F.substring(t, 12, 2).try_cast("int")
    return (
        records.where(t.rlike(TIMESTAMP_TEXT))
        .select(hour.alias("hour"), "is_fraud")
        .where(F.col("hour") <= 23)
        .groupBy("hour")
        .agg(_records_n(), _fraud_n())
    )


def fraud_by_month(records: DataFrame) -> DataFrame:
    """[month, records, fraud_count]; month is the first seven characters of the time text."""
    return (
        records.select(month_text().alias("month"), "is_fraud")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(_records_n(), _fraud_n())
    )


def _month_number(month: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' text; null for a month outside 01 to 12."""
    number = F.substring(month, 6, 2).try_cast("int")
    return F.when(number.between(1, 12), F.substring(month, 1, 4).try_cast("int") * 12 + number)


def fraud_month_over_month_by_category(records: DataFrame) -> DataFrame:
    """[category, month, fraud_count, prev_count, change]; prev_count is the calendar month before.

    Uses only records whose time starts 'yyyy-MM'. The previous month is looked up in the
    per-category series (a few dozen rows per category after aggregation), so a category
    with no fraud last month gets prev_count 0.
    """
    t = F.col("trans_date_trans_time")
    monthly = (
        records.where(fraud_filter() & t.rlike(MONTH_PREFIX_TEXT))
        .select("category", F.substring(t, 1, 7).alias("month"))
        .groupBy("category", "month")
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )
    number = _month_number(F.col("month"))
    before = Window.partitionBy("category", number.isNull()).orderBy(number).rangeBetween(-1, -1)
    prev_count = F.when(number.isNotNull(), F.sum("fraud_count").over(before))
    return monthly.select(
        "category",
        "month",
        "fraud_count",
        F.coalesce(prev_count, F.lit(0)).cast("bigint").alias("prev_count"),
    ).withColumn("change", F.col("fraud_count") - F.col("prev_count"))


def fraud_amount_by_category(records: DataFrame) -> DataFrame:
    """[category, fraud_count, fraud_amount decimal(22,2), avg_amount double] over fraud records.

    Amounts that are not an optional '-', digits and at most two decimals are ignored in
    the sum and the average, but the record still counts.
    """
    amt = to_amount("amt", digits=28)
    return (
        records.where(fraud_filter())
        .select("category", amt.alias("amt"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("fraud_count"),
            F.sum("amt").alias("fraud_amount"),
            F.count("amt").alias("_n_amt"),
        )
        .select(
            "category",
            "fraud_count",
            F.col("fraud_amount").try_cast("decimal(22,2)").alias("fraud_amount"),
            (F.col("fraud_amount").cast("double") / F.when(F.col("_n_amt") > 0, F.col("_n_amt"))).alias("avg_amount"),
        )
    )


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "fraud_count") -> DataFrame:
    """[rank, key, count]: the first k rows by count descending, then key ascending by bytes."""
    order = [F.col(count_col).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition holds them all.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, count_col)


def top_fraud_categories(records: DataFrame, k: int = 3) -> DataFrame:
    """[rank, category, fraud_count]: the k categories with most fraud."""
    return top_k(fraud_count_by(records, "category"), "category", k)


def top_fraud_cities_in_month(records: DataFrame, month: str = "2019-01", k: int = 2) -> DataFrame:
    """Cities ranked by fraud among records whose time text starts with ``month``."""
    in_month = records.where(F.col("trans_date_trans_time").startswith(month))
    return top_k(fraud_count_by(in_month, "city"), "city", k)


def top_fraud_merchants(records: DataFrame, k: int = 10) -> DataFrame:
    """[rank, merchant, fraud_count]: the k merchants with most fraud."""
    return top_k(fraud_count_by(records, "merchant"), "merchant", k)


def fraud_distance_bands(records: DataFrame, band_km: int = 25, radius_km: float = 6371.0) -> DataFrame:
    """[band_km, records, fraud_count]: home-to-merchant great-circle distance in bands."""
    coords = ["lat", "long", "merch_lat", "merch_long"]
    valid = F.lit(True)
    for c in coords:
        valid = valid & F.col(c).rlike(DECIMAL_TEXT)
    d = haversine_km(*[F.col(c).try_cast("double") for c in coords], radius_km=radius_km)
    band = (F.floor(d / band_km) * band_km).cast("int")
    banded = records.where(valid).select(band.alias("band_km"), "is_fraud")
    return banded.groupBy("band_km").agg(_records_n(), _fraud_n())


def fraud_weekday_hour_grid(records: DataFrame) -> DataFrame:
    """[weekday (1 Monday .. 7 Sunday), hour, fraud_count] over fraud records with a valid time."""
    ts = to_timestamp_ntz("trans_date_trans_time")
    return (
        records.where(fraud_filter())
        .select(ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .select((F.weekday("ts") + 1).cast("int").alias("weekday"), F.hour("ts").cast("int").alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )


def fraud_hourly_windows(records: DataFrame) -> DataFrame:
    """[window_start, window_end, fraud_count] per clock hour of event time (timestamp_ntz).

    Works unchanged on a stream; without a watermark no line is ever too late.
    """
    ts = to_timestamp_ntz("trans_date_trans_time")
    return (
        records.where(fraud_filter())
        .select(ts.alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "fraud_count",
        )
    )


def cards_with_repeated_fraud(records: DataFrame, minimum: int = 2) -> DataFrame:
    """[cc_num, fraud_transactions]: distinct fraudulent trans_num per card, at least ``minimum``.

    Distinct pairs are formed first (shuffled by card and transaction, so a hot card is
    spread over many tasks), then counted per card with partial aggregation.
    """
    pairs = records.where(fraud_filter()).select("cc_num", "trans_num").distinct()
    return (
        pairs.groupBy("cc_num")
        .agg(F.count(F.lit(1)).alias("fraud_transactions"))
        .where(F.col("fraud_transactions") >= minimum)
    )


def duplicate_transactions(records: DataFrame, value_col: str = "value") -> DataFrame:
    """[trans_num, copies, distinct_lines] for trans_num found in two or more records.

    Lines are compared by their SHA-256, so no line text crosses a shuffle. They are first
    summed per (trans_num, digest), which spreads a trans_num that a third of all records
    have over many tasks.
    """
    line = F.unhex(F.sha2(value_col, 256)).alias("_line")
    return (
        records.groupBy("trans_num", line)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("trans_num")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_lines"))
        .where(F.col("copies") >= 2)
    )


def file_line_summary(classified: DataFrame) -> DataFrame:
    """[file_name, lines, headers, records, rejected, fraud_records] from classified lines."""
    kind = F.col("kind")
    return (
        classified.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(kind == "header", F.lit(1))).alias("headers"),
            F.count(F.when(kind == "record", F.lit(1))).alias("records"),
            F.count(F.when((kind == "record") & is_fraud(), F.lit(1))).alias("fraud_records"),
        )
        .select(
            "file_name",
            "lines",
            "headers",
            "records",
            (F.col("lines") - F.col("records") - F.col("headers")).alias("rejected"),
            "fraud_records",
        )
    )


# Amount bands in USD, as lower bounds: [0, 10), [10, 50), ..., [1000, infinity).
AMOUNT_BAND_EDGES = (0, 10, 50, 100, 250, 500, 1000)


def fraud_rate_by_amount_band(records: DataFrame, edges: tuple[int, ...] = AMOUNT_BAND_EDGES) -> DataFrame:
    """[band_from, band_to, records, fraud_count, fraud_rate] per amount band.

    Only valid amounts (optional '-', digits, at most two decimals) are used; a negative
    amount falls in the band from null to 0. band_to is null for the top band.
    """
    amt = to_amount("amt", digits=28)
    lower = F.lit(None).cast("int")
    upper = F.lit(edges[0])
    for lo, hi in zip(edges, [*edges[1:], None]):
        lower = F.when(amt >= lo, F.lit(lo)).otherwise(lower)
        upper = F.when(amt >= lo, F.lit(hi).cast("int")).otherwise(upper)
    return (
        records.select(amt.alias("_amt"), lower.alias("band_from"), upper.alias("band_to"), "is_fraud")
        .where(F.col("_amt").isNotNull())
        .groupBy("band_from", "band_to")
        .agg(_records_n(), _fraud_n())
        .withColumn("fraud_rate", F.col("fraud_count").cast("double") / F.col("records"))
    )


def fraud_by_merchant_category_month(records: DataFrame) -> DataFrame:
    """[merchant, category, month, records, fraud_count] where a merchant had fraud in a month."""
    return (
        records.select("merchant", "category", month_text().alias("month"), "is_fraud")
        .where(F.col("month").isNotNull())
        .groupBy("merchant", "category", "month")
        .agg(_records_n(), _fraud_n())
        .where(F.col("fraud_count") > 0)
    )


def fraud_trend_cube(records: DataFrame) -> DataFrame:
    """[month, city, category, fraud_count] with every subtotal; null in a column means all its values.

    The finest counts are made first, so the subtotals copy counts and not records.
    """
    month = F.substring("trans_date_trans_time", 1, MONTH_LENGTH).alias("month")
    counts = fraud_count_by(records.select(month, "city", "category", "is_fraud"), "month", "city", "category")
    return counts.cube("month", "city", "category").agg(F.sum("fraud_count").alias("fraud_count"))
