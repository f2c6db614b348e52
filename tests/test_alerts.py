"""Alerts on live records: bursts against reference SQL, fraud alerts by their precision and reach."""

import os

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.records import decode_records
from fraudlens.sources.tables import read_table
from fraudlens.streaming import alerts

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bursts_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(alerts.card_velocity_bursts_stream(spark, data_dir), data_dir, alerts.LIVE_CARD_BURSTS_SQL)


def test_alerts_find_much_fraud_among_few_records(spark, sf001):
    found = alerts.live_fraud_alerts(spark, sf001).select("message_id", "fraud_probability")
    messages = read_table(spark, sf001, "live_messages").where("value is not null")
    lines = messages.select("message_id", F.col("value").cast("string").alias("value"))
    records = decode_records(lines, ["is_fraud"], keep=["message_id"]).join(found, "message_id", "left")
    fraud, caught = F.col("is_fraud") == "1", F.col("fraud_probability").isNotNull()
    n, flagged, frauds, hits = records.agg(
        F.count("*"), F.count_if(caught), F.count_if(fraud), F.count_if(caught & fraud)
    ).first()
    assert found.count() == found.distinct().count() == flagged
    assert flagged <= 0.1 * n
    assert hits >= 0.4 * frauds, (hits, frauds)


def test_unusual_rows_and_a_past_without_fraud_do_not_stop_alerts(spark, odd_dir, tmp_dir):
    assert alerts.live_fraud_alerts(spark, odd_dir).columns == ["message_id", "trans_num", "fraud_probability"]
    past = read_table(spark, odd_dir, "txn_history").withColumn("label", F.lit(False)).drop("is_fraud")
    query = alerts.start_fraud_alerts(alerts.live_lines(spark, odd_dir), past, f"{tmp_dir}/a", f"{tmp_dir}/c", True)
    query.awaitTermination()
    assert spark.read.schema("message_id long").parquet(f"{tmp_dir}/a").count() == 0


def test_both_kinds_of_alert_reach_one_topic(spark, odd_dir, sf001):
    got = alerts.live_alert_topic(spark, sf001).collect()
    frauds = {(r["message_id"], r["fraud_probability"]) for r in got if r["kind"] == "model"}
    bursts = {(r["cc_num"], r["burst_start"]) for r in got if r["kind"] == "burst"}
    assert frauds == {(r["message_id"], r["fraud_probability"]) for r in alerts.live_fraud_alerts(spark, sf001).collect()}
    assert bursts == set(map(tuple, alerts.card_velocity_bursts_stream(spark, sf001).collect()))
    assert frauds and bursts and len(got) == len(frauds) + len(bursts)
    assert alerts.live_alert_topic(spark, odd_dir).columns == [x.split()[0] for x in alerts.ALERT_FIELDS.split(", ")]


def test_a_restart_keeps_the_model(spark, sf001, tmp_dir):
    past = read_table(spark, sf001, "txn_history").where("is_fraud is not null").withColumnRenamed("is_fraud", "label")
    first = alerts.alert_model(past.limit(2000), f"{tmp_dir}/model")
    again = alerts.alert_model(past.withColumn("label", ~F.col("label")), f"{tmp_dir}/model")
    assert first.limit == again.limit and first.classifier.stages[-1].toDebugString == again.classifier.stages[-1].toDebugString


def test_positions_in_a_topic_are_unique(spark):
    records = spark.createDataFrame([(0, 5, b"a"), (1, 5, b"b"), (1, 6, None)], "partition int, offset bigint, value binary")
    assert {r["value"]: r["message_id"] for r in alerts.queue_positions(records).collect()} == {"a": 5, "b": (1 << 44) + 5}
