"""Report jobs over the records of a data folder: ``job(spark, data_dir) -> DataFrame``.

Each job decodes only the fields it needs from the raw lines of ``txn_lines.parquet``. To
decode once for many reports, write a records table (``write_records_table``) and hand it to
the functions of ``fraudlens.operators`` yourself. The ``*_SQL`` constants state the same
reports in plain SQL (DuckDB dialect) over the tables, as an independent check of the
Spark plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import behaviour, cards, counts, lateness, normalized, reports, sketches
from fraudlens.operators.records import (
    TRANSACTION_RECORDS_SQL,
    classify_lines,
    decode_message_values,
    decode_records,
    quarantine_lines,
    with_records_sql,
)
from fraudlens.session import scratch_path, stored
from fraudlens.sources.tables import LIVE_MESSAGES, history_table, line_table, read_table


RECORD_TABLE_KEEP = ("line_id", "file_name", "line_no", "value")


def transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the line table: line_id, file_name, line_no, the line text and the 23 fields.

    Once stored (see ``write_records_table``), any report function of ``fraudlens.operators``
    takes it: each then scans only the columns it uses instead of decoding every line again,
    which is the dominant cost of a report over raw lines.
    """
    return decode_records(line_table(spark, data_dir), keep=list(RECORD_TABLE_KEEP))


TRANSACTION_RECORDS_TABLE_SQL = with_records_sql("SELECT * FROM records")


def write_records_table(spark: SparkSession, data_dir: str, output_path: str, mode: str = "errorifexists") -> None:
    """Decodes the line table once and writes the records table at ``output_path``.

    Each file is sorted by the time text (lines arrive mostly in time order, so the local
    sort is cheap); row groups then cover narrow time ranges and a month filter such as
    the top cities of one month skips the others using Parquet statistics.
    """
    records = transaction_records(spark, data_dir).sortWithinPartitions("trans_date_trans_time")
    records.write.mode(mode).parquet(output_path)


def records_of(spark: SparkSession, data_dir: str, fields: Sequence[str] | None, keep: Sequence[str] = ()) -> DataFrame:
    """Records with the named fields (and line-table columns ``keep``), decoded from the lines."""
    cols = list(dict.fromkeys([*keep, "value"]))
    return decode_records(line_table(spark, data_dir, cols), fields, keep=keep)


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, fraud_count]: fraud records per exact category."""
    return counts.fraud_by_category(records_of(spark, data_dir, ["category", "is_fraud"]))


FRAUD_BY_CATEGORY_SQL = with_records_sql(
    "SELECT category, count(*) AS fraud_count FROM records WHERE is_fraud = '1' GROUP BY category"
)


def fraud_by_month_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """[month, city, fraud_count]: fraud records per month text and exact city."""
    return counts.fraud_by_month_city(records_of(spark, data_dir, ["trans_date_trans_time", "city", "is_fraud"]))


FRAUD_BY_MONTH_CITY_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS month, city, count(*) AS fraud_count FROM records "
    "WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY ALL"
)


def fraud_by_year_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """[year, city, fraud_count]: fraud records per year text and exact city."""
    return counts.fraud_by_year_city(records_of(spark, data_dir, ["trans_date_trans_time", "city", "is_fraud"]))


FRAUD_BY_YEAR_CITY_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 4) AS year, city, count(*) AS fraud_count FROM records "
    "WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY ALL"
)


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """[line_id, 23 fields]: every record, fields as exact text."""
    return records_of(spark, data_dir, None, keep=["line_id"])


DECODE_TRANSACTIONS_SQL = with_records_sql(
    "SELECT * EXCLUDE (file_name, line_no, value) FROM records"
)


def top_fraud_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """[rank, category, fraud_count]: the k categories with most fraud, ties by name."""
    return reports.top_fraud_categories(records_of(spark, data_dir, ["category", "is_fraud"]), k)


TOP_FRAUD_CATEGORIES_SQL = with_records_sql(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, "
    "count(*) AS fraud_count FROM records WHERE is_fraud = '1' GROUP BY category "
    "ORDER BY rank LIMIT 3"
)


def top_fraud_cities_in_month(spark: SparkSession, data_dir: str, month: str = "2019-01", k: int = 2) -> DataFrame:
    """[rank, city, fraud_count]: the k cities with most fraud in one month, ties by name."""
    recs = records_of(spark, data_dir, ["trans_date_trans_time", "city", "is_fraud"])
    return reports.top_fraud_cities_in_month(recs, month, k)


TOP_FRAUD_CITIES_IN_MONTH_SQL = with_records_sql(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS INTEGER) AS rank, city, "
    "count(*) AS fraud_count FROM records WHERE is_fraud = '1' AND starts_with(trans_date_trans_time, '2019-01') "
    "GROUP BY city ORDER BY rank LIMIT 2"
)


def top_fraud_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """[rank, merchant, fraud_count]: the k merchants with most fraud, ties by name."""
    return reports.top_fraud_merchants(records_of(spark, data_dir, ["merchant", "is_fraud"]), k)


TOP_FRAUD_MERCHANTS_SQL = with_records_sql(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant) AS INTEGER) AS rank, merchant, "
    "count(*) AS fraud_count FROM records WHERE is_fraud = '1' GROUP BY merchant ORDER BY rank LIMIT 10"
)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, records, fraud_count, fraud_rate] over all records."""
    return reports.fraud_rate_by(records_of(spark, data_dir, ["category", "is_fraud"]), "category")


FRAUD_RATE_BY_CATEGORY_SQL = with_records_sql(
    "SELECT category, count(*) AS records, count(*) FILTER (WHERE is_fraud = '1') AS fraud_count, "
    "CAST(count(*) FILTER (WHERE is_fraud = '1') AS DOUBLE) / count(*) AS fraud_rate FROM records GROUP BY category"
)


def fraud_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """[city, records, fraud_count, fraud_rate] over all records; state ignored."""
    return reports.fraud_rate_by(records_of(spark, data_dir, ["city", "is_fraud"]), "city")


FRAUD_RATE_BY_CITY_SQL = with_records_sql(
    "SELECT city, count(*) AS records, count(*) FILTER (WHERE is_fraud = '1') AS fraud_count, "
    "CAST(count(*) FILTER (WHERE is_fraud = '1') AS DOUBLE) / count(*) AS fraud_rate FROM records GROUP BY city"
)


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """[state, fraud_count]: fraud records per cardholder state."""
    return reports.fraud_count_by(records_of(spark, data_dir, ["state", "is_fraud"]), "state")


FRAUD_BY_STATE_SQL = with_records_sql(
    "SELECT state, count(*) AS fraud_count FROM records WHERE is_fraud = '1' GROUP BY state"
)


def fraud_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """[gender, records, fraud_count] over all records."""
    return reports.fraud_and_total_by(records_of(spark, data_dir, ["gender", "is_fraud"]), "gender")


FRAUD_BY_GENDER_SQL = with_records_sql(
    "SELECT gender, count(*) AS records, count(*) FILTER (WHERE is_fraud = '1') AS fraud_count "
    "FROM records GROUP BY gender"
)


def fraud_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """[hour, records, fraud_count] for records with a 'yyyy-MM-dd HH:mm:ss' time."""
    return reports.fraud_by_hour_of_day(records_of(spark, data_dir, ["trans_date_trans_time", "is_fraud"]))


FRAUD_BY_HOUR_OF_DAY_SQL = with_records_sql(
    "SELECT CAST(substr(trans_date_trans_time, 12, 2) AS INTEGER) AS hour, count(*) AS records, "
    "count(*) FILTER (WHERE is_fraud = '1') AS fraud_count FROM records "
    "WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND CAST(substr(trans_date_trans_time, 12, 2) AS INTEGER) <= 23 GROUP BY 1"
)


def fraud_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """[month, records, fraud_count]: the monthly trend."""
    return reports.fraud_by_month(records_of(spark, data_dir, ["trans_date_trans_time", "is_fraud"]))


FRAUD_BY_MONTH_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS month, count(*) AS records, "
    "count(*) FILTER (WHERE is_fraud = '1') AS fraud_count FROM records "
    "WHERE length(trans_date_trans_time) >= 7 GROUP BY 1"
)


def fraud_month_over_month_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, month, fraud_count, prev_count, change] per category and month."""
    recs = records_of(spark, data_dir, ["trans_date_trans_time", "category", "is_fraud"])
    return reports.fraud_month_over_month_by_category(recs)


FRAUD_MONTH_OVER_MONTH_BY_CATEGORY_SQL = with_records_sql(
    """, m AS (
  SELECT category, substr(trans_date_trans_time, 1, 7) AS month, count(*) AS fraud_count FROM records
  WHERE is_fraud = '1' AND regexp_matches(trans_date_trans_time, '^[0-9]{4}-[0-9]{2}') GROUP BY ALL)
SELECT c.category, c.month, c.fraud_count, coalesce(p.fraud_count, 0) AS prev_count,
       c.fraud_count - coalesce(p.fraud_count, 0) AS change
FROM m c LEFT JOIN m p ON p.category = c.category
 AND p.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""
)


def fraud_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, fraud_count, fraud_amount, avg_amount] over fraud records."""
    return reports.fraud_amount_by_category(records_of(spark, data_dir, ["category", "amt", "is_fraud"]))


FRAUD_AMOUNT_BY_CATEGORY_SQL = with_records_sql(
    """, a AS (SELECT category, CASE WHEN regexp_full_match(amt, '-?[0-9]+(\\.[0-9]{1,2})?')
                THEN CAST(amt AS DECIMAL(28,2)) END AS amt FROM records WHERE is_fraud = '1')
SELECT category, count(*) AS fraud_count, CAST(sum(amt) AS DECIMAL(22,2)) AS fraud_amount,
       CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_amount FROM a GROUP BY category"""
)


def cards_with_repeated_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """[cc_num, fraud_transactions]: cards with two or more distinct fraudulent transactions."""
    return reports.cards_with_repeated_fraud(records_of(spark, data_dir, ["cc_num", "trans_num", "is_fraud"]))


CARDS_WITH_REPEATED_FRAUD_SQL = with_records_sql(
    "SELECT cc_num, count(DISTINCT trans_num) AS fraud_transactions FROM records WHERE is_fraud = '1' "
    "GROUP BY cc_num HAVING count(DISTINCT trans_num) >= 2"
)


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """[trans_num, copies, distinct_lines] for transaction numbers found in several records."""
    return reports.duplicate_transactions(records_of(spark, data_dir, ["trans_num"], keep=["value"]))


DUPLICATE_TRANSACTION_REPORT_SQL = with_records_sql(
    "SELECT trans_num, count(*) AS copies, count(DISTINCT value) AS distinct_lines FROM records "
    "GROUP BY trans_num HAVING count(*) >= 2"
)


def fraud_by_category_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, fraud_count] with case, padding and Unicode form ignored."""
    return normalized.fraud_by_category_normalized(records_of(spark, data_dir, ["category", "is_fraud"]))


FRAUD_BY_CATEGORY_NORMALIZED_SQL = with_records_sql(
    "SELECT lower(nfc_normalize(trim(category, ' \t\n\r\u000b\u000c'))) AS category, count(*) AS fraud_count "
    "FROM records WHERE is_fraud = '1' GROUP BY 1"
)


def fraud_by_month_city_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """[month, city, fraud_count] with the city's case, padding and Unicode form ignored."""
    recs = records_of(spark, data_dir, ["trans_date_trans_time", "city", "is_fraud"])
    return normalized.fraud_by_month_city_normalized(recs)


FRAUD_BY_MONTH_CITY_NORMALIZED_SQL = with_records_sql(
    "SELECT substr(trans_date_trans_time, 1, 7) AS month, lower(nfc_normalize(trim(city, ' \t\n\r\u000b\u000c'))) AS city, "
    "count(*) AS fraud_count FROM records WHERE is_fraud = '1' AND length(trans_date_trans_time) >= 7 GROUP BY 1, 2"
)


def fraud_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """[band_km, records, fraud_count]: home-to-merchant distance in 25 km bands."""
    recs = records_of(spark, data_dir, ["lat", "long", "merch_lat", "merch_long", "is_fraud"])
    return reports.fraud_distance_bands(recs)


FRAUD_DISTANCE_BANDS_SQL = with_records_sql(
    """, v AS (SELECT CAST(lat AS DOUBLE) AS a1, CAST(long AS DOUBLE) AS o1, CAST(merch_lat AS DOUBLE) AS a2,
                  CAST(merch_long AS DOUBLE) AS o2, is_fraud FROM records
           WHERE regexp_full_match(lat, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(long, '-?[0-9]+(\\.[0-9]+)?')
             AND regexp_full_match(merch_lat, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(merch_long, '-?[0-9]+(\\.[0-9]+)?')),
d AS (SELECT 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(a2 - a1) / 2), 2)
          + cos(radians(a1)) * cos(radians(a2)) * pow(sin(radians(o2 - o1) / 2), 2)))) AS km, is_fraud FROM v)
SELECT CAST(25 * floor(km / 25) AS INTEGER) AS band_km, count(*) AS records,
       count(*) FILTER (WHERE is_fraud = '1') AS fraud_count FROM d GROUP BY 1"""
)


def fraud_weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """[weekday, hour, fraud_count]: the weekday-by-hour heat map of fraud."""
    return reports.fraud_weekday_hour_grid(records_of(spark, data_dir, ["trans_date_trans_time", "is_fraud"]))


FRAUD_WEEKDAY_HOUR_GRID_SQL = with_records_sql(
    """, t AS (SELECT TRY_CAST(trans_date_trans_time AS TIMESTAMP) AS ts FROM records
           WHERE is_fraud = '1' AND regexp_full_match(trans_date_trans_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS fraud_count
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""
)


def fraud_counts_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """[window_start, window_end, fraud_count] per event-time hour (also runs on streams)."""
    return reports.fraud_hourly_windows(records_of(spark, data_dir, ["trans_date_trans_time", "is_fraud"]))


FRAUD_COUNTS_HOURLY_WINDOWS_SQL = with_records_sql(
    """, t AS (SELECT TRY_CAST(trans_date_trans_time AS TIMESTAMP) AS ts FROM records
           WHERE is_fraud = '1' AND regexp_full_match(trans_date_trans_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS fraud_count FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""
)


def file_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """[file_name, lines, headers, records, rejected, fraud_records] per input file."""
    classified = classify_lines(line_table(spark, data_dir, ["file_name", "value"]), ["is_fraud"], keep=["file_name"])
    return reports.file_line_summary(classified)


FILE_LINE_SUMMARY_SQL = """
WITH p AS (
  SELECT file_name, CASE WHEN regexp_full_match(value,
                '(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*))*')
              THEN list_transform(
                     regexp_extract_all(',' || value, ',("[^"]*(?:""[^"]*)*"|[^",]*)', 1),
                     lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
         END AS f FROM txn_lines),
k AS (SELECT file_name, len(f) >= 23 AND f[2] = 'trans_date_trans_time' AS is_header,
             len(f) >= 23 AND f[2] <> 'trans_date_trans_time' AS is_record, f[23] = '1' AS fraud FROM p)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_header) AS headers,
       count(*) FILTER (WHERE is_record) AS records,
       count(*) - count(*) FILTER (WHERE is_record) - count(*) FILTER (WHERE is_header) AS rejected,
       count(*) FILTER (WHERE is_record AND fraud) AS fraud_records
FROM k GROUP BY file_name
"""


def card_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """[line_id, cc_num, amt, card_mean, card_std, is_fraud]: amounts above mean + 3 std of the card."""
    recs = records_of(spark, data_dir, ["cc_num", "amt", "is_fraud"], keep=["line_id"])
    return cards.card_amount_anomalies(stored(recs, "card-amounts"))


CARD_AMOUNT_ANOMALIES_SQL = with_records_sql(
    """, u AS (SELECT line_id, cc_num, CAST(amt AS DOUBLE) AS amt, is_fraud = '1' AS is_fraud FROM records
           WHERE regexp_full_match(amt, '-?[0-9]+(\\.[0-9]{1,2})?')),
s AS (SELECT cc_num, avg(amt) AS card_mean, stddev_pop(amt) AS card_std FROM u GROUP BY cc_num)
SELECT u.line_id, u.cc_num, u.amt, s.card_mean, s.card_std, u.is_fraud FROM u JOIN s USING (cc_num)
WHERE s.card_std > 0 AND u.amt > s.card_mean + 3 * s.card_std"""
)


def card_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[cc_num, bursts, fraud_in_bursts]: cards with three or more transactions within ten minutes."""
    recs = records_of(spark, data_dir, ["cc_num", "trans_num", "trans_date_trans_time", "is_fraud"])
    return cards.card_velocity_bursts(recs)


CARD_VELOCITY_BURSTS_SQL = with_records_sql(
    """, t AS (SELECT cc_num, trans_num, min(TRY_CAST(trans_date_trans_time AS TIMESTAMP)) AS ts,
                  bool_or(is_fraud = '1') AS fraud FROM records
           WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND TRY_CAST(trans_date_trans_time AS TIMESTAMP) IS NOT NULL
           GROUP BY cc_num, trans_num),
w AS (SELECT cc_num, fraud, count(*) OVER (PARTITION BY cc_num ORDER BY epoch(ts)
             RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING) AS n FROM t)
SELECT cc_num, count(*) AS bursts, count(*) FILTER (WHERE fraud) AS fraud_in_bursts FROM w
WHERE n >= 3 GROUP BY cc_num"""
)


def approx_distinct_fraud_cards_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, fraud_cards]: estimated distinct fraud cards per category."""
    recs = records_of(spark, data_dir, ["category", "cc_num", "is_fraud"])
    return sketches.approx_distinct_fraud_cards_by_category(recs)


def approx_fraud_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """[category, n, p50, p95]: approximate quantiles of fraud amounts."""
    recs = records_of(spark, data_dir, ["category", "amt", "is_fraud"])
    return sketches.approx_fraud_amount_quantiles(recs)


def approx_top_fraud_cities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """[city, fraud_count]: the k cities with most fraud, for a dashboard."""
    return sketches.approx_top_fraud_cities(records_of(spark, data_dir, ["city", "is_fraud"]), k)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Writes every rejected line with its reason to a quarantine folder; returns the folder read back."""
    out = quarantine_path or scratch_path(spark, "quarantine")
    rejects = quarantine_lines(line_table(spark, data_dir))
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("line_id", "file_name", "line_no", "reason")


QUARANTINE_MALFORMED_LINES_SQL = """
WITH p AS (
  SELECT line_id, file_name, line_no, value, CASE WHEN regexp_full_match(value,
                '(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*))*')
              THEN list_transform(
                     regexp_extract_all(',' || value, ',("[^"]*(?:""[^"]*)*"|[^",]*)', 1),
                     lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
         END AS f FROM txn_lines),
r AS (SELECT line_id, file_name, line_no,
        CASE WHEN regexp_full_match(value, '\\s*') THEN 'blank'
             WHEN f IS NULL THEN 'bad_quote'
             WHEN len(f) < 23 THEN 'too_few_fields'
             WHEN f[2] = 'trans_date_trans_time' THEN 'header' END AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def line_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """[file_name, timed_records, late_records, max_lateness_seconds, p99_lateness_seconds] per file."""
    recs = records_of(spark, data_dir, ["trans_date_trans_time"], keep=["file_name", "line_no"])
    return lateness.lateness_report(stored(recs, "line-times"))


# The report without its approximate quantile, stated directly with a running maximum.
LINE_LATENESS_SQL = with_records_sql(
    """, t AS (SELECT file_name, line_no, epoch(TRY_CAST(trans_date_trans_time AS TIMESTAMP))::BIGINT AS s
           FROM records WHERE regexp_full_match(trans_date_trans_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND TRY_CAST(trans_date_trans_time AS TIMESTAMP) IS NOT NULL),
r AS (SELECT file_name, greatest(coalesce(max(s) OVER (PARTITION BY file_name ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - s, 0), 0) AS late FROM t)
SELECT file_name, count(*) AS timed_records, count(*) FILTER (WHERE late > 0) AS late_records,
       max(late) AS max_lateness_seconds FROM r GROUP BY file_name"""
)


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """[band_from, band_to, records, fraud_count, fraud_rate]: fraud share by amount band."""
    return reports.fraud_rate_by_amount_band(records_of(spark, data_dir, ["amt", "is_fraud"]))


FRAUD_RATE_BY_AMOUNT_BAND_SQL = with_records_sql(
    """, a AS (SELECT CAST(amt AS DECIMAL(12,2)) AS amt, is_fraud FROM records
           WHERE regexp_full_match(amt, '-?[0-9]+(\\.[0-9]{1,2})?')),
b AS (SELECT CASE WHEN amt >= 1000 THEN 1000 WHEN amt >= 500 THEN 500 WHEN amt >= 250 THEN 250
                  WHEN amt >= 100 THEN 100 WHEN amt >= 50 THEN 50 WHEN amt >= 10 THEN 10
                  WHEN amt >= 0 THEN 0 END AS band_from,
             CASE WHEN amt >= 1000 THEN NULL WHEN amt >= 500 THEN 1000 WHEN amt >= 250 THEN 500
                  WHEN amt >= 100 THEN 250 WHEN amt >= 50 THEN 100 WHEN amt >= 10 THEN 50
                  WHEN amt >= 0 THEN 10 ELSE 0 END AS band_to, is_fraud FROM a)
SELECT CAST(band_from AS INTEGER) AS band_from, CAST(band_to AS INTEGER) AS band_to, count(*) AS records,
       count(*) FILTER (WHERE is_fraud = '1') AS fraud_count,
       CAST(count(*) FILTER (WHERE is_fraud = '1') AS DOUBLE) / count(*) AS fraud_rate FROM b GROUP BY 1, 2"""
)



def fraud_by_merchant_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """[merchant, category, month, records, fraud_count] for merchant risk reviews."""
    fields = ["trans_date_trans_time", "merchant", "category", "is_fraud"]
    return reports.fraud_by_merchant_category_month(records_of(spark, data_dir, fields))


FRAUD_BY_MERCHANT_CATEGORY_MONTH_SQL = with_records_sql(
    "SELECT merchant, category, substr(trans_date_trans_time, 1, 7) AS month, count(*) AS records, "
    "count(*) FILTER (WHERE is_fraud = '1') AS fraud_count FROM records "
    "WHERE length(trans_date_trans_time) >= 7 GROUP BY ALL HAVING fraud_count > 0"
)


def fraud_trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """[month, city, category, fraud_count] with every subtotal, as one table for all charts of a dashboard."""
    return reports.fraud_trend_cube(records_of(spark, data_dir, ["trans_date_trans_time", "city", "category", "is_fraud"]))


FRAUD_TREND_CUBE_SQL = with_records_sql(
    """, f AS (SELECT substr(trans_date_trans_time, 1, 7) AS month, city, category FROM records WHERE is_fraud = '1')
SELECT month, city, category, count(*) AS fraud_count FROM f GROUP BY CUBE (month, city, category) HAVING count(*) > 0"""
)


def card_travel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[cc_num, trans_num, previous_trans_num, seconds, km]: purchases no traveller could have made in time."""
    fields = ["cc_num", "trans_num", "trans_date_trans_time", "merch_lat", "merch_long"]
    return cards.card_travel_conflicts(records_of(spark, data_dir, fields, keep=["line_id"]))


CARD_TRAVEL_CONFLICTS_SQL = with_records_sql(
    """, u AS (SELECT cc_num, trans_num, line_id, epoch(TRY_CAST(trans_date_trans_time AS TIMESTAMP))::BIGINT AS t,
                  CAST(merch_lat AS DOUBLE) AS a, CAST(merch_long AS DOUBLE) AS o FROM records
           WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND TRY_CAST(trans_date_trans_time AS TIMESTAMP) IS NOT NULL
             AND regexp_full_match(merch_lat, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(merch_long, '-?[0-9]+(\\.[0-9]+)?')),
d AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY cc_num, trans_num ORDER BY line_id) = 1),
p AS (SELECT *, lag(trans_num) OVER w AS previous_trans_num, t - lag(t) OVER w AS seconds, lag(a) OVER w AS a0, lag(o) OVER w AS o0
      FROM d WINDOW w AS (PARTITION BY cc_num ORDER BY t, trans_num)),
k AS (SELECT cc_num, trans_num, previous_trans_num, seconds, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(a - a0) / 2), 2)
          + cos(radians(a0)) * cos(radians(a)) * pow(sin(radians(o - o0) / 2), 2)))) AS km FROM p WHERE previous_trans_num IS NOT NULL)
SELECT * FROM k WHERE km > 900.0 * seconds / 3600"""
)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """[merchant, cards, compromised_cards, share]: likely places where card data was stolen."""
    recs = records_of(spark, data_dir, ["cc_num", "merchant", "trans_date_trans_time", "is_fraud"])
    return cards.common_purchase_points(stored(cards.timed_purchases(recs), "timed-purchases"))


COMMON_PURCHASE_POINTS_SQL = with_records_sql(
    """, u AS (SELECT cc_num, merchant, TRY_CAST(trans_date_trans_time AS TIMESTAMP) AS ts, is_fraud = '1' AS fraud FROM records
           WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
f AS (SELECT cc_num, min(ts) AS first_fraud FROM u WHERE fraud GROUP BY cc_num),
c AS (SELECT u.merchant, count(DISTINCT u.cc_num) AS cards, count(DISTINCT CASE WHEN u.ts < f.first_fraud
             AND u.ts >= f.first_fraud - INTERVAL 720 HOUR THEN u.cc_num END) AS compromised_cards
      FROM u LEFT JOIN f USING (cc_num) WHERE u.ts IS NOT NULL AND NOT u.fraud GROUP BY u.merchant)
SELECT *, compromised_cards / cards AS share FROM c WHERE compromised_cards > 0"""
)


def card_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input table of fraud models: for every transaction, what its card had done before it."""
    fields = ["cc_num", "trans_num", "trans_date_trans_time", "merchant", "amt", "is_fraud"]
    txns = behaviour.card_transactions(records_of(spark, data_dir, fields, keep=["line_id"]))
    return behaviour.card_behaviour(stored(txns, "card-transactions"))


CARD_BEHAVIOUR_FEATURES_SQL = with_records_sql(
    """, u AS (SELECT cc_num, trans_num, arg_min({ts: TRY_CAST(trans_date_trans_time AS TIMESTAMP), merchant: merchant, fraud: is_fraud = '1',
                 amt: CASE WHEN regexp_full_match(amt, '-?[0-9]+(\\.[0-9]{1,2})?') THEN CAST(amt AS DOUBLE) END}, line_id) AS x FROM records
           WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND TRY_CAST(trans_date_trans_time AS TIMESTAMP) IS NOT NULL GROUP BY cc_num, trans_num)
SELECT a.cc_num, a.trans_num, date_diff('second', max(b.x.ts), any_value(a.x.ts)) AS seconds_since_previous,
       count(*) FILTER (WHERE b.x.ts >= a.x.ts - INTERVAL 24 HOUR) AS count_1d,
       count(*) FILTER (WHERE b.x.ts >= a.x.ts - INTERVAL 720 HOUR) AS count_30d,
       avg(b.x.amt) FILTER (WHERE b.x.ts >= a.x.ts - INTERVAL 720 HOUR) AS mean_amt_30d,
       coalesce(bool_or(b.x.merchant = a.x.merchant), false) AS known_merchant, any_value(a.x.fraud) AS is_fraud
FROM u a LEFT JOIN u b ON b.cc_num = a.cc_num AND b.x.ts < a.x.ts GROUP BY a.cc_num, a.trans_num"""
)


def live_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """[field, history_values, live_values, drift]: how far live records have moved from the stored history."""
    names = [*behaviour.TEXT_FIELDS, "amt", "trans_date_trans_time"]
    live = decode_records(decode_message_values(read_table(spark, data_dir, LIVE_MESSAGES, ["value"])), names)
    return behaviour.value_drift(history_table(spark, data_dir, names), live)


LIVE_HISTORY_DRIFT_SQL = f"""
WITH txn_lines AS (SELECT message_id AS line_id, '' AS file_name, 0 AS line_no, decode(value) AS value
                   FROM live_messages WHERE value IS NOT NULL),
records AS ({TRANSACTION_RECORDS_SQL}),
v AS (UNPIVOT (SELECT 0 AS live, merchant, category, gender, state, CAST(amt AS VARCHAR) AS amt,
                      CAST(hour(trans_date_trans_time) AS VARCHAR) AS hour FROM txn_history)
      ON merchant, category, gender, state, amt, hour INTO NAME field VALUE x
      UNION ALL BY NAME
      UNPIVOT (SELECT 1 AS live, merchant, category, gender, state,
                      CASE WHEN regexp_full_match(amt, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN CAST(CAST(amt AS DECIMAL(38,2)) AS VARCHAR) END AS amt,
                      CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                           THEN CAST(hour(TRY_CAST(trans_date_trans_time AS TIMESTAMP)) AS VARCHAR) END AS hour FROM records)
      ON merchant, category, gender, state, amt, hour INTO NAME field VALUE x),
c AS (SELECT field, x, count(*) FILTER (WHERE live = 0) AS h, count(*) FILTER (WHERE live = 1) AS l FROM v WHERE x <> '' GROUP BY ALL),
s AS (SELECT field, x, h, l, sum(h) OVER w AS all_h, sum(l) OVER w AS all_l FROM c WINDOW w AS (PARTITION BY field)),
a AS (SELECT field, all_h, all_l, abs(sum(h) OVER o / all_h - sum(l) OVER o / all_l) AS d FROM s WHERE field = 'amt'
      WINDOW o AS (ORDER BY CAST(x AS DECIMAL(38,2))))
SELECT field, CAST(any_value(all_h) AS BIGINT) AS history_values, CAST(any_value(all_l) AS BIGINT) AS live_values,
       sum(abs(h / all_h - l / all_l)) / 2 AS drift FROM s WHERE field <> 'amt' GROUP BY field
UNION ALL SELECT field, CAST(any_value(all_h) AS BIGINT), CAST(any_value(all_l) AS BIGINT), max(d) FROM a GROUP BY field
"""
