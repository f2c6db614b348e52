import os

from pyspark.sql import functions as F

from fraudlens.operators.counts import add_month_city_key, split_month_city_key, with_month
from fraudlens.operators.reports import fraud_month_over_month_by_category, top_k
from fraudlens.sources.files import read_lines

from golden import write_text


def test_read_lines_with_their_file(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    write_text(os.path.join(folder, "a.csv"), ["x", "y"])
    write_text(os.path.join(folder, "b.csv"), ["z"], final_newline=True)
    rows = sorted((os.path.basename(r.file_path), r.value) for r in read_lines(spark, folder, with_file=True).collect())
    assert rows == [("a.csv", "x"), ("a.csv", "y"), ("b.csv", "z")]


def test_month_city_key_round_trip(spark):
    counts = spark.createDataFrame(
        [("2019-01", "Washington, DC", 2), ("2019-02", "", 1), ("01/02/2", "Sula", 3)],
        "month string, city string, fraud_count long",
    )
    keyed = add_month_city_key(counts)
    assert sorted(r.monthYearCity for r in keyed.collect()) == ["01/02/2,Sula", "2019-01,Washington, DC", "2019-02,"]
    back = split_month_city_key(keyed, "monthYearCity")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    no_comma = split_month_city_key(spark.createDataFrame([("2019-01", 1)], "key string, count long"))
    assert [tuple(r) for r in no_comma.collect()] == [("2019-01", "", 1)]


def test_with_month_drops_short_times(spark):
    df = spark.createDataFrame([("2019-01-01 00:00:00",), ("2019",)], "trans_date_trans_time string")
    assert [r.month for r in with_month(df).collect()] == ["2019-01"]


def test_top_k_ties_break_by_key_bytes(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("é", 2), ("Z", 2)], "key string, fraud_count long")
    got = [tuple(r) for r in top_k(counts, "key", 4).collect()]
    assert got == [(1, "c", 5), (2, "Z", 2), (3, "a", 2), (4, "b", 2)]
    assert top_k(counts, "key", 10).count() == 5
    assert top_k(counts.where(F.lit(False)), "key", 3).count() == 0
