import os

from fraudlens.plans.run import JOBS, main


def test_runner_writes_a_report(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "rates")
    assert main(["fraud_rate_by_category", sf001, out]) == 0
    rows = spark.read.parquet(out)
    assert rows.columns == ["category", "records", "fraud_count", "fraud_rate"] and rows.count() > 0
    assert main(["fraud_rate_by_category", sf001, out]) == 1


def test_runner_lists_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runner_passes_job_parameters(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    assert main(["top_fraud_categories", sf001, out, "--param", "k=2"]) == 0
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2]
