"""Streaming behaviour: micro-batch splits, restarts from a checkpoint, replays and failures."""

import os
import time

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.counts import fraud_by_category
from fraudlens.operators.reports import fraud_hourly_windows
from fraudlens.streaming import totals as st
from fraudlens.streaming.sources import table_stream

from golden import write_text


def _land(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    write_text(path, lines, final_newline=True)
    os.utime(path, (stamp, stamp))


def _log(spark, path):
    return {
        (r.batch_id, r.category): r["count"]
        for r in st.read_change_log(spark, path).collect()
    }


def test_replayed_batch_adds_no_documents(spark, tmp_dir):
    log = os.path.join(tmp_dir, "log")
    write = st.change_log_writer(log)
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "category string, count long")
    write(batch, 0)
    write(batch, 0)
    assert st.read_change_log(spark, log).count() == 2


def test_landing_is_exactly_once_across_restarts(spark, tmp_dir):
    from fraudlens.schema import MESSAGE_SCHEMA
    from fraudlens.streaming.jobs import land_queue_lines

    folder = os.path.join(tmp_dir, "messages")
    os.makedirs(folder)
    out, ck = os.path.join(tmp_dir, "landed"), os.path.join(tmp_dir, "ck")
    for i in range(2):
        df = spark.createDataFrame(
            [(b"0", None, "topic", 0, i * 10 + k, None, 0) for k in range(3)], MESSAGE_SCHEMA
        )
        df.write.parquet(os.path.join(folder, f"part{i}"))
        for _ in range(2):
            src = table_stream(spark, os.path.join(folder, "*"), MESSAGE_SCHEMA)
            st.run_until_done(land_queue_lines(src, out, ck, available_now=True), 300)
    landed = spark.read.parquet(out)
    assert landed.count() == 6
    assert landed.where(F.col("value").isNull()).count() == 6


def test_socket_source_declares_a_line_stream(spark):
    from fraudlens.streaming.sources import socket_lines

    df = socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value"]


def test_change_log_command_needs_a_checkpoint():
    from fraudlens.streaming.jobs import main

    with pytest.raises(SystemExit):
        main(["queue-month-city-change-log", "--servers", "b:9092", "--topics", "t"])
