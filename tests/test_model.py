import random

from pyspark.sql import functions as F

from fraudlens.functions.fields import DECIMAL_TEXT
from fraudlens.operators import model
from fraudlens.plans import model_jobs, reports


def test_scores_reach_the_quality_bar_on_held_out_records(spark, sf001):
    scored = model_jobs.fraud_scoring(spark, sf001)
    recs = reports.records_of(spark, sf001, ["trans_num", "is_fraud"], keep=["line_id"])
    assert scored.count() == recs.count()
    held = (
        scored.join(recs, "line_id")
        .where(model.held_out(F.col("trans_num")))
        .withColumn("label", F.col("is_fraud") == "1")
    )
    assert model.area_under_roc(held) >= 0.80
    bounds = scored.agg(F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_location_clusters_cover_every_fraud_point(spark, sf001):
    clusters = model_jobs.fraud_location_clusters(spark, sf001, k=5)
    rows = clusters.collect()
    assert len(rows) == 5
    recs = reports.records_of(spark, sf001, ["merch_lat", "merch_long", "is_fraud"]).where(F.col("is_fraud") == "1")
    valid = recs.where(F.col("merch_lat").rlike(DECIMAL_TEXT) & F.col("merch_long").rlike(DECIMAL_TEXT))
    valid = valid.where(F.col("merch_lat").cast("double").between(-90, 90))
    valid = valid.where(F.col("merch_long").cast("double").between(-180, 180))
    assert sum(r.fraud_count for r in rows) == valid.count() > 0
    assert all(-90 <= r.center_lat <= 90 and -180 <= r.center_long <= 180 for r in rows)


def test_training_report_has_quality_and_importances(spark, sf001):
    rows = {r.metric: r.value for r in model_jobs.fraud_classifier_training(spark, sf001).collect()}
    assert rows["training_rows"] > 0 and rows["held_out_rows"] > 0
    assert rows["held_out_auc"] >= 0.8
    weights = [v for k, v in rows.items() if k.startswith("importance:")]
    assert len(weights) == 9 and abs(sum(weights) - 1.0) < 1e-6


def test_models_without_anything_to_learn(spark, sf001, tmp_dir):
    for name in ("txn_lines", "txn_history"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert model_jobs.fraud_scoring(spark, tmp_dir).collect() == []
    assert {r["value"] for r in model_jobs.fraud_classifier_training(spark, tmp_dir).collect()} == {0.0}
