import os

import pytest
from pyspark.sql import functions as F

from fraudlens import session
from fraudlens.plans.store_jobs import line_messages, publish_files, published_lines
from fraudlens.sinks.queue import QueueTarget
from fraudlens.sources.files import number_lines, read_count_files
from fraudlens.streaming.sources import queue_lines

from golden import write_text


@pytest.mark.parametrize("broadcast_rows", [session.BROADCAST_ROWS, 0])
def test_number_lines_across_many_splits(spark, tmp_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 37) for i in range(2000 + f * 500)]
        write_text(os.path.join(folder, f"f{f}.csv"), lines, final_newline=(f != 1))
        expected.update({(f"f{f}.csv", i): v for i, v in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {
            (os.path.basename(r.file_path), r.line_no): r.value
            for r in number_lines(spark, folder).collect()
        }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_publish_files_round_trip(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    lines = ["header", 'a,"b, c",d', "", "  ", "é,ü"]
    write_text(os.path.join(folder, "t.csv"), lines)
    target = QueueTarget("topic", format="parquet", path=os.path.join(tmp_dir, "topics"))
    publish_files(spark, folder, target)
    back = published_lines(target.read(spark)).select(
        "file_name", F.col("key").cast("string").cast("int").alias("n"), F.col("value").cast("string").alias("v")
    )
    got = sorted((r.n, r.v) for r in back.collect())
    assert got == list(enumerate(lines))
    assert {os.path.basename(r.file_name) for r in back.collect()} == {"t.csv"}


def test_message_values_decode_and_null_values_drop(spark):
    rows = [(b"0", b"header", "t", 0, 0), (None, None, "t", 0, 1), (b"2", "é,x".encode(), "t", 1, 0)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert [r.value for r in queue_lines(records).orderBy("value").collect()] == ["header", "é,x"]
    msgs = line_messages(spark.createDataFrame([("f", 3, "x")], "file_name string, line_no long, value string"))
    r = msgs.collect()[0]
    assert (bytes(r.key), bytes(r.value)) == (b"3", b"x")


def test_count_files_keep_keys_exactly(spark, tmp_dir):
    path = os.path.join(tmp_dir, "counts")
    os.makedirs(path)
    write_text(os.path.join(path, "part-00000"), ["\t3", ' a "q", b \t12', "2019-01,Washington, DC\t1"], True)
    got = sorted(tuple(r) for r in read_count_files(spark, path).collect())
    assert got == [("", 3), (' a "q", b ', 12), ("2019-01,Washington, DC", 1)]


def test_connector_paths_run_through_a_data_source(spark):
    # The noop data source accepts any options and discards the rows, standing in for the
    # document-database and message-queue connectors.
    from fraudlens.sinks.documents import DocumentStore
    from fraudlens.streaming.totals import document_change_log_writer

    batch = spark.createDataFrame([("a", 2)], "category string, count long")
    store = DocumentStore(format="noop", database="fraud", options={"connection.uri": "placeholder"})
    store.write(batch, "fraud_category_counts")
    document_change_log_writer(store, "fraud_category_counts_stream", "run1")(batch, 0)
    target = QueueTarget("card-transactions", servers="broker:9092", format="noop")
    target.publish(line_messages(spark.createDataFrame([("f", 0, "x")], "file_name string, line_no long, value string")))


def test_queue_target_needs_brokers(spark):
    import pytest

    msgs = line_messages(spark.createDataFrame([("f", 0, "x")], "file_name string, line_no long, value string"))
    with pytest.raises(ValueError):
        QueueTarget("card-transactions", format="noop").publish(msgs)
