"""Model jobs over a data folder: fraud scoring, classifier training and location hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.fields import DECIMAL_TEXT
from fraudlens.operators import history, model
from fraudlens.operators.records import decode_records, fraud_only
from fraudlens.plans.reports import records_of
from fraudlens.session import scratch_path, stored
from fraudlens.sources.tables import history_table


def score_lines(lines: DataFrame) -> DataFrame:
    """[line_id, fraud_score] for every record of ``lines`` (columns line_id, value)."""
    return score_records(decode_records(lines, keep=["line_id"]))


def score_records(records: DataFrame) -> DataFrame:
    """[line_id, fraud_score] for every record (line_id and the 23 decoded fields).

    The classifier trains only on records that are not held out (trans_num not ending in
    'f'); held-out labels are never read. Scores depend only on a record's fields, so
    identical lines get identical scores. Training reads its rows many times, so the records
    are decoded and stored first. Where all of them have the same label, that is the score.
    """
    typed = stored(history.typed_records(records), "typed-records")
    training = typed.where(~model.held_out(F.col("trans_num"))).withColumnRenamed("is_fraud", "label")
    share = training.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    if share in (0.0, 1.0):
        return typed.select("line_id", F.lit(share).alias("fraud_score"))
    fitted = model.train_classifier(training)
    return model.score(fitted, typed.drop("is_fraud"))


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every record of the data folder with a fraud probability (see ``score_records``)."""
    return score_records(records_of(spark, data_dir, None, keep=["line_id"]))


def fraud_classifier_training(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains the classifier on the labelled history and reports its quality.

    Labels are the history's, corrected by newer line records of the same trans_num (a
    fraud confirmed after loading). Rows whose trans_num is held out (last hex digit 'f')
    are kept for evaluation. The fitted model is saved at ``model_path``. Returns
    [metric, value]: row counts, areas under the ROC curve on training and held-out rows, and
    the importance of each feature (``importance:<feature>``). Without both frauds and other
    transactions to learn from, there is no model, and only the row counts are returned.
    """
    hist = history_table(spark, data_dir)
    lines = records_of(spark, data_dir, ["trans_num", "is_fraud"])
    corrections = history.label_corrections(hist.select("trans_num", "is_fraud"), lines).select(
        "trans_num", F.col("line_is_fraud").alias("_corrected")
    )
    labelled = (
        hist.join(corrections, "trans_num", "left")
        .withColumn("label", F.coalesce("_corrected", "is_fraud"))
        .where(F.col("label").isNotNull())
    )
    labelled = stored(labelled, "labelled-history")
    test_mask = model.held_out(F.col("trans_num"))
    training = labelled.where(~test_mask)
    if training.select("label").distinct().count() < 2:
        rows = [("training_rows", float(training.count())), ("held_out_rows", float(labelled.where(test_mask).count()))]
        return spark.createDataFrame(rows, "metric string, value double")
    fitted = model.train_classifier(training)
    path = model_path or scratch_path(spark, "fraud-classifier")
    fitted.write().overwrite().save(path)
    train_scored = model.score(fitted, labelled.where(~test_mask), keep=("label",))
    test_scored = model.score(fitted, labelled.where(test_mask), keep=("label",))
    metrics = [
        ("training_rows", float(train_scored.count())),
        ("held_out_rows", float(test_scored.count())),
        ("training_auc", model.area_under_roc(train_scored)),
        ("held_out_auc", model.area_under_roc(test_scored)),
        *[(f"importance:{name}", weight) for name, weight in model.feature_importances(fitted)],
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def fraud_location_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Geographic hot spots of fraud by merchant coordinates (k-means on the sphere)."""
    recs = fraud_only(records_of(spark, data_dir, ["merch_lat", "merch_long", "is_fraud"]))
    points = recs.where(F.col("merch_lat").rlike(DECIMAL_TEXT) & F.col("merch_long").rlike(DECIMAL_TEXT)).select(
        F.col("merch_lat").cast("double").alias("lat"), F.col("merch_long").cast("double").alias("long")
    )
    points = points.where(F.col("lat").between(-90, 90) & F.col("long").between(-180, 180))
    return model.location_clusters(points, k=k)
