"""Physical plans: JVM-side decoding, partial aggregation, pruned scans."""

from fraudlens.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_count_plan_is_jvm_side_with_partial_aggregation(spark, sf001):
    plan = _plan(reports.fraud_by_category(spark, sf001))
    assert "Python" not in plan
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")
    assert "ReadSchema: struct<value:string>" in plan


def test_line_is_parsed_once(spark, sf001):
    plan = _plan(reports.fraud_by_month_city(spark, sf001))
    assert plan.count("regexp_extract_all") == 1


def test_reports_prune_to_the_columns_they_use(spark, sf001):
    plan = _plan(reports.records_of(spark, sf001, ["cc_num", "amt"], keep=["line_id"]))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    plan = _plan(reports.fraud_by_merchant_category_month(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_reports_that_need_records_twice_decode_them_once(spark, sf001):
    assert _plan(reports.duplicate_transaction_report(spark, sf001)).count("regexp_extract_all") == 1
    for report in (reports.card_amount_anomalies, reports.line_lateness_report, reports.common_purchase_points):
        plan = _plan(report(spark, sf001))  # reads the decoded fields that it stored
        assert "regexp_extract_all" not in plan and "value:string" not in plan, report.__name__
    travel = reports.card_travel_conflicts(spark, sf001)
    travel.collect()
    assert "ReusedExchange" in _plan(travel).split("Initial Plan")[0]


JVM_ONLY = [
    "fraud_by_category", "fraud_by_month_city", "fraud_by_year_city", "decode_transactions",
    "top_fraud_categories", "top_fraud_cities_in_month", "top_fraud_merchants", "fraud_rate_by_category",
    "fraud_rate_by_city", "fraud_by_state", "fraud_by_gender", "fraud_by_hour_of_day", "fraud_by_month",
    "fraud_month_over_month_by_category", "fraud_amount_by_category", "cards_with_repeated_fraud",
    "duplicate_transaction_report", "file_line_summary", "fraud_distance_bands", "fraud_weekday_hour_grid",
    "fraud_counts_hourly_windows", "card_amount_anomalies", "card_velocity_bursts",
    "approx_distinct_fraud_cards_by_category", "approx_fraud_amount_quantiles", "approx_top_fraud_cities",
]


def test_reports_run_without_python_evaluation(spark, sf001):
    for name in JVM_ONLY:
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
