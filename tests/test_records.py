from fraudlens.operators.records import decode_records, quarantine_lines


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_real_line_table_records_and_rejects_partition_the_lines(spark, odd_dir):
    from fraudlens.sources.tables import line_table

    lines = line_table(spark, odd_dir)
    n_lines = lines.count()
    n_records = decode_records(lines, ["is_fraud"]).count()
    n_rejects = quarantine_lines(lines).count()
    assert n_records + n_rejects == n_lines


def test_grammar_check_on_single_lines(spark):
    from pyspark.sql import functions as F

    from fraudlens.functions.csv import is_well_formed

    cases = {'a,"b,c",d': True, 'a,"b""c"': True, 'a,b"c': False, '"a': False, 'a,"b"c': False, "": True}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.ok for r in df.select("value", is_well_formed(F.col("value")).alias("ok")).collect()}
    assert got == cases


def test_drop_copies_keeps_one_row_per_key(spark):
    from fraudlens.operators.records import drop_copies

    rows = [("t", 0, 1, "a"), ("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 1, 1, "c"), ("t", 1, 1, "c")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    got = sorted(tuple(r) for r in drop_copies(df, ["topic", "partition", "offset"]).collect())
    assert got == [("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 1, 1, "c")]
