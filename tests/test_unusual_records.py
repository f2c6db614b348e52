"""Reports over records that the usual tables don't hold; all records are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import model
from fraudlens.operators.records import decode_records
from fraudlens.streaming import jobs


def records(spark, *texts):
    return decode_records(spark.createDataFrame([(x,) for x in texts], "value string"))


def line_folder(spark, folder, texts, partitions=1):
    rows = [(i, "a.csv", i, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")
    frame.repartition(partitions).write.parquet(os.path.join(folder, "txn_lines.parquet"))
    return folder


def test_classifier_takes_any_number_of_categories(spark):
    rows = spark.range(280).select(
        F.expr("timestamp_ntz'2019-01-01 10:00:00'").alias("trans_date_trans_time"),
        F.concat(F.lit("c"), F.col("id") % 70).alias("category"),
        (F.col("id") % 90).cast("decimal(12,2)").alias("amt"),
        F.lit("F").alias("gender"),
        F.lit(5000).cast("long").alias("city_pop"),
        F.expr("date'1990-01-01'").alias("dob"),
        *(F.lit(40.0).alias(c) for c in ("lat", "long", "merch_lat", "merch_long")),
        (F.col("id") % 70 < 9).alias("label"),
    )
    scored = model.score(model.train_classifier(rows, max_iter=2), rows, keep=("label",))
    assert model.area_under_roc(scored) > 0.8


def test_a_broken_output_folder_is_an_error(spark, tmp_dir):
    missing, broken = os.path.join(tmp_dir, "missing"), os.path.join(tmp_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("not a table")
    assert jobs._read_or_empty(spark, missing, "n long").count() == 0
    with pytest.raises(Exception, match="broken"):
        jobs._read_or_empty(spark, broken, "n long").collect()
