"""Every table-level job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from fraudlens.plans import count_jobs, nightly_load, reports, store_jobs
from fraudlens.streaming import jobs as stream_jobs

from oracle import assert_same

CASES = {
    "category_fraud_count_files": (count_jobs.category_fraud_count_files, reports.FRAUD_BY_CATEGORY_SQL),
    "month_city_fraud_count_files": (count_jobs.month_city_fraud_count_files, reports.FRAUD_BY_MONTH_CITY_SQL),
    "category_fraud_documents": (count_jobs.category_fraud_documents, reports.FRAUD_BY_CATEGORY_SQL),
    "month_city_fraud_documents": (count_jobs.month_city_fraud_documents, count_jobs.MONTH_CITY_DOCUMENTS_SQL),
    "count_files_read_back": (count_jobs.count_files_read_back, count_jobs.COUNT_FILES_READ_BACK_SQL),
    "month_city_key_split": (count_jobs.month_city_key_split, count_jobs.MONTH_CITY_KEY_SPLIT_SQL),
    "fraud_by_year_city": (reports.fraud_by_year_city, reports.FRAUD_BY_YEAR_CITY_SQL),
    "decode_transactions": (reports.decode_transactions, reports.DECODE_TRANSACTIONS_SQL),
    "transaction_records": (reports.transaction_records, reports.TRANSACTION_RECORDS_TABLE_SQL),
    "quarantine_malformed_lines": (reports.quarantine_malformed_lines, reports.QUARANTINE_MALFORMED_LINES_SQL),
    "top_fraud_categories": (reports.top_fraud_categories, reports.TOP_FRAUD_CATEGORIES_SQL),
    "top_fraud_cities_in_month": (reports.top_fraud_cities_in_month, reports.TOP_FRAUD_CITIES_IN_MONTH_SQL),
    "top_fraud_merchants": (reports.top_fraud_merchants, reports.TOP_FRAUD_MERCHANTS_SQL),
    "fraud_rate_by_category": (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    "fraud_rate_by_city": (reports.fraud_rate_by_city, reports.FRAUD_RATE_BY_CITY_SQL),
    "fraud_by_state": (reports.fraud_by_state, reports.FRAUD_BY_STATE_SQL),
    "fraud_by_gender": (reports.fraud_by_gender, reports.FRAUD_BY_GENDER_SQL),
    "fraud_by_hour_of_day": (reports.fraud_by_hour_of_day, reports.FRAUD_BY_HOUR_OF_DAY_SQL),
    "fraud_by_month": (reports.fraud_by_month, reports.FRAUD_BY_MONTH_SQL),
    "fraud_month_over_month_by_category": (
        reports.fraud_month_over_month_by_category,
        reports.FRAUD_MONTH_OVER_MONTH_BY_CATEGORY_SQL,
    ),
    "fraud_amount_by_category": (reports.fraud_amount_by_category, reports.FRAUD_AMOUNT_BY_CATEGORY_SQL),
    "cards_with_repeated_fraud": (reports.cards_with_repeated_fraud, reports.CARDS_WITH_REPEATED_FRAUD_SQL),
    "duplicate_transaction_report": (reports.duplicate_transaction_report, reports.DUPLICATE_TRANSACTION_REPORT_SQL),
    "file_line_summary": (reports.file_line_summary, reports.FILE_LINE_SUMMARY_SQL),
    "fraud_by_category_normalized": (reports.fraud_by_category_normalized, reports.FRAUD_BY_CATEGORY_NORMALIZED_SQL),
    "fraud_by_month_city_normalized": (
        reports.fraud_by_month_city_normalized,
        reports.FRAUD_BY_MONTH_CITY_NORMALIZED_SQL,
    ),
    "fraud_distance_bands": (reports.fraud_distance_bands, reports.FRAUD_DISTANCE_BANDS_SQL),
    "fraud_rate_by_amount_band": (reports.fraud_rate_by_amount_band, reports.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    "fraud_by_merchant_category_month": (reports.fraud_by_merchant_category_month, reports.FRAUD_BY_MERCHANT_CATEGORY_MONTH_SQL),
    "fraud_trend_cube": (reports.fraud_trend_cube, reports.FRAUD_TREND_CUBE_SQL),
    "card_travel_conflicts": (reports.card_travel_conflicts, reports.CARD_TRAVEL_CONFLICTS_SQL),
    "common_purchase_points": (reports.common_purchase_points, reports.COMMON_PURCHASE_POINTS_SQL),
    "card_behaviour_features": (reports.card_behaviour_features, reports.CARD_BEHAVIOUR_FEATURES_SQL),
    "live_history_drift": (reports.live_history_drift, reports.LIVE_HISTORY_DRIFT_SQL),
    "nightly_history_load": (nightly_load.nightly_history_load, nightly_load.NIGHTLY_HISTORY_LOAD_SQL),
    "fraud_weekday_hour_grid": (reports.fraud_weekday_hour_grid, reports.FRAUD_WEEKDAY_HOUR_GRID_SQL),
    "fraud_counts_hourly_windows": (reports.fraud_counts_hourly_windows, reports.FRAUD_COUNTS_HOURLY_WINDOWS_SQL),
    "card_amount_anomalies": (reports.card_amount_anomalies, reports.CARD_AMOUNT_ANOMALIES_SQL),
    "card_velocity_bursts": (reports.card_velocity_bursts, reports.CARD_VELOCITY_BURSTS_SQL),
    "fraud_history_store": (store_jobs.fraud_history_store, store_jobs.FRAUD_HISTORY_STORE_SQL),
    "typed_cast_rejects": (store_jobs.typed_cast_rejects, store_jobs.TYPED_CAST_REJECTS_SQL),
    "history_label_corrections": (store_jobs.history_label_corrections, store_jobs.HISTORY_LABEL_CORRECTIONS_SQL),
    "history_fraud_by_category": (store_jobs.history_fraud_by_category, store_jobs.HISTORY_FRAUD_BY_CATEGORY_SQL),
    "history_monthly_fraud_amount": (
        store_jobs.history_monthly_fraud_amount,
        store_jobs.HISTORY_MONTHLY_FRAUD_AMOUNT_SQL,
    ),
    "change_log_current_totals": (store_jobs.change_log_current_totals, store_jobs.CHANGE_LOG_CURRENT_TOTALS_SQL),
    "change_log_replay_duplicates": (
        store_jobs.change_log_replay_duplicates,
        store_jobs.CHANGE_LOG_REPLAY_DUPLICATES_SQL,
    ),
    "change_log_totals_across_restarts": (
        store_jobs.change_log_totals_across_restarts,
        store_jobs.CHANGE_LOG_TOTALS_ACROSS_RESTARTS_SQL,
    ),
    "lambda_merged_category_totals": (
        store_jobs.lambda_merged_category_totals,
        store_jobs.LAMBDA_MERGED_CATEGORY_TOTALS_SQL,
    ),
    "decode_message_values": (store_jobs.decode_message_values, store_jobs.DECODE_MESSAGE_VALUES_SQL),
    "publish_transaction_lines": (store_jobs.publish_transaction_lines, store_jobs.PUBLISH_TRANSACTION_LINES_SQL),
    "queue_resend_report": (store_jobs.queue_resend_report, store_jobs.QUEUE_RESEND_REPORT_SQL),
    "socket_category_running_totals": (
        stream_jobs.socket_category_running_totals,
        stream_jobs.SOCKET_CATEGORY_RUNNING_TOTALS_SQL,
    ),
    "socket_month_city_running_totals": (
        stream_jobs.socket_month_city_running_totals,
        stream_jobs.SOCKET_MONTH_CITY_RUNNING_TOTALS_SQL,
    ),
    "queue_category_running_totals": (
        stream_jobs.queue_category_running_totals,
        stream_jobs.QUEUE_CATEGORY_RUNNING_TOTALS_SQL,
    ),
    "queue_month_city_running_totals": (
        stream_jobs.queue_month_city_running_totals,
        stream_jobs.QUEUE_MONTH_CITY_RUNNING_TOTALS_SQL,
    ),
    "queue_category_change_log": (stream_jobs.queue_category_change_log, stream_jobs.QUEUE_CATEGORY_CHANGE_LOG_SQL),
    "queue_month_city_change_log": (
        stream_jobs.queue_month_city_change_log,
        stream_jobs.QUEUE_MONTH_CITY_CHANGE_LOG_SQL,
    ),
    "queue_lines_landing": (stream_jobs.queue_lines_landing, stream_jobs.QUEUE_LINES_LANDING_SQL),
    "stream_fraud_counts_hourly_windows": (
        stream_jobs.stream_fraud_counts_hourly_windows,
        reports.FRAUD_COUNTS_HOURLY_WINDOWS_SQL,
    ),
    "stream_dedup_fraud_by_category": (
        stream_jobs.stream_dedup_fraud_by_category,
        stream_jobs.STREAM_DEDUP_FRAUD_BY_CATEGORY_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
