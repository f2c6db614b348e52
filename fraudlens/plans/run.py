"""Runs one report over a data folder and writes its result.

    python -m fraudlens.plans.run fraud_rate_by_category /data/cards /reports/rate --format parquet
    python -m fraudlens.plans.run top_fraud_cities_in_month /data/cards /reports/top --param month=2020-06 --param k=5
    python -m fraudlens.plans.run --list

A data folder holds the tables as ``<name>.parquet`` (txn_lines, txn_messages, txn_history,
category_count_docs). The output folder must not exist unless ``--mode overwrite``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import count_jobs, model_jobs, nightly_load, reports, store_jobs
from fraudlens.streaming import alerts
from fraudlens.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Count files and documents.
    "category_fraud_count_files": count_jobs.category_fraud_count_files,
    "month_city_fraud_count_files": count_jobs.month_city_fraud_count_files,
    "category_fraud_documents": count_jobs.category_fraud_documents,
    "month_city_fraud_documents": count_jobs.month_city_fraud_documents,
    "count_files_read_back": count_jobs.count_files_read_back,
    "month_city_key_split": count_jobs.month_city_key_split,
    # Decoded records, to be stored once for many reports.
    "transaction_records": reports.transaction_records,
    # Reports over records.
    "fraud_by_category": reports.fraud_by_category,
    "fraud_by_month_city": reports.fraud_by_month_city,
    "fraud_by_year_city": reports.fraud_by_year_city,
    "decode_transactions": reports.decode_transactions,
    "quarantine_malformed_lines": reports.quarantine_malformed_lines,
    "top_fraud_categories": reports.top_fraud_categories,
    "top_fraud_cities_in_month": reports.top_fraud_cities_in_month,
    "top_fraud_merchants": reports.top_fraud_merchants,
    "fraud_rate_by_category": reports.fraud_rate_by_category,
    "fraud_rate_by_city": reports.fraud_rate_by_city,
    "fraud_by_state": reports.fraud_by_state,
    "fraud_by_gender": reports.fraud_by_gender,
    "fraud_by_hour_of_day": reports.fraud_by_hour_of_day,
    "fraud_by_month": reports.fraud_by_month,
    "fraud_month_over_month_by_category": reports.fraud_month_over_month_by_category,
    "fraud_amount_by_category": reports.fraud_amount_by_category,
    "cards_with_repeated_fraud": reports.cards_with_repeated_fraud,
    "duplicate_transaction_report": reports.duplicate_transaction_report,
    "file_line_summary": reports.file_line_summary,
    "fraud_by_category_normalized": reports.fraud_by_category_normalized,
    "fraud_by_month_city_normalized": reports.fraud_by_month_city_normalized,
    "fraud_distance_bands": reports.fraud_distance_bands,
    "fraud_weekday_hour_grid": reports.fraud_weekday_hour_grid,
    "fraud_counts_hourly_windows": reports.fraud_counts_hourly_windows,
    "card_amount_anomalies": reports.card_amount_anomalies,
    "card_velocity_bursts": reports.card_velocity_bursts,
    "approx_distinct_fraud_cards_by_category": reports.approx_distinct_fraud_cards_by_category,
    "approx_fraud_amount_quantiles": reports.approx_fraud_amount_quantiles,
    "approx_top_fraud_cities": reports.approx_top_fraud_cities,
    "line_lateness_report": reports.line_lateness_report,
    "fraud_rate_by_amount_band": reports.fraud_rate_by_amount_band,
    "fraud_by_merchant_category_month": reports.fraud_by_merchant_category_month,
    "fraud_trend_cube": reports.fraud_trend_cube,
    "card_travel_conflicts": reports.card_travel_conflicts,
    "common_purchase_points": reports.common_purchase_points,
    "card_velocity_bursts_stream": alerts.card_velocity_bursts_stream,
    "live_fraud_alerts": alerts.live_fraud_alerts,
    "live_alert_topic": alerts.live_alert_topic,
    "card_behaviour_features": reports.card_behaviour_features,
    "live_history_drift": reports.live_history_drift,
    # History store, change log and message topic.
    "fraud_history_store": store_jobs.fraud_history_store,
    "typed_cast_rejects": store_jobs.typed_cast_rejects,
    "transaction_history_upsert": store_jobs.transaction_history_upsert,
    "nightly_history_load": nightly_load.nightly_history_load,
    "history_label_corrections": store_jobs.history_label_corrections,
    "history_fraud_by_category": store_jobs.history_fraud_by_category,
    "history_monthly_fraud_amount": store_jobs.history_monthly_fraud_amount,
    "change_log_current_totals": store_jobs.change_log_current_totals,
    "change_log_replay_duplicates": store_jobs.change_log_replay_duplicates,
    "change_log_totals_across_restarts": store_jobs.change_log_totals_across_restarts,
    "lambda_merged_category_totals": store_jobs.lambda_merged_category_totals,
    "decode_message_values": store_jobs.decode_message_values,
    "publish_transaction_lines": store_jobs.publish_transaction_lines,
    "queue_resend_report": store_jobs.queue_resend_report,
    # Streams over the data folder's tables, run to completion.
    "socket_category_running_totals": stream_jobs.socket_category_running_totals,
    "socket_month_city_running_totals": stream_jobs.socket_month_city_running_totals,
    "queue_category_running_totals": stream_jobs.queue_category_running_totals,
    "queue_month_city_running_totals": stream_jobs.queue_month_city_running_totals,
    "queue_category_change_log": stream_jobs.queue_category_change_log,
    "queue_month_city_change_log": stream_jobs.queue_month_city_change_log,
    "queue_lines_landing": stream_jobs.queue_lines_landing,
    "stream_dedup_fraud_by_category": stream_jobs.stream_dedup_fraud_by_category,
    "stream_late_window_counts": stream_jobs.stream_late_window_counts,
    "stream_fraud_counts_hourly_windows": stream_jobs.stream_fraud_counts_hourly_windows,
    # Models.
    "fraud_scoring": model_jobs.fraud_scoring,
    "fraud_classifier_training": model_jobs.fraud_classifier_training,
    "fraud_location_clusters": model_jobs.fraud_location_clusters,
}


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> int:
    """Command line: run one report over a data folder and write it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fraudlens.plans.run", description="Run one report over a data folder")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value (integers are read as such)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    params = dict(_parameter(p) for p in args.param)
    spark = SparkSession.builder.appName(f"fraudlens-{args.job}").getOrCreate()
    try:
        JOBS[args.job](spark, args.data_dir, **params).write.mode(args.mode).format(args.format).save(args.output)
    except Exception as exc:  # the exit status is the job's result
        print(f"job failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
