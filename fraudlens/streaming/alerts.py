"""Alerts on card transactions while they arrive: bursts on one card, and likely fraud by a learned model.

``start_*`` functions take a stream of queue records and run until stopped. The
``job(spark, data_dir)`` functions run them over the ``live_messages`` table and return all alerts.
From the command line, both kinds of alert on a live topic go to one alert topic::

    python -m fraudlens.streaming.alerts --servers B --topic card-transactions --alert-topic card-alerts \\
        --group-id fraud-team --history /data/history --checkpoint C
"""

from __future__ import annotations

import argparse
import sys
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators import history, model
from fraudlens.operators.records import TRANSACTION_RECORDS_SQL, decode_message_values, decode_records
from fraudlens.session import scratch_path, stored, use_rocksdb_state
from fraudlens.sinks.queue import QueueTarget
from fraudlens.sinks.tables import TableStore
from fraudlens.sources.tables import LIVE_MESSAGES, history_table, table_path
from fraudlens.streaming import totals as st
from fraudlens.streaming.sources import queue_records, table_stream
from fraudlens.streaming.windows import event_instant, wall_clock

ALERT_SHARE = 0.08  # of the stored transactions lie above the threshold, so about as many live ones raise an alert


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """[message_id, value]: the live queue records of a data folder as a stream of text lines."""
    records = table_stream(spark, table_path(data_dir, LIVE_MESSAGES), "message_id bigint, value binary")
    return decode_message_values(records, keep=["message_id"])


def card_bursts(records: DataFrame, seconds: int = 600, minimum: int = 3, lateness: str = "1 hour") -> DataFrame:
    """[cc_num, burst_start]: times from which a card has ``minimum`` transactions within ``seconds``.

    Transactions are kept per card in overlapping windows of twice that length; each
    looks for bursts that start in its first half. So a busy card is spread over its windows,
    and one is forgotten once it lies ``lateness`` behind the latest event time. In update
    mode a burst is reported as soon as it is complete, and again when its window changes.
    """
    event = event_instant(F.col("trans_date_trans_time"))
    windows = F.window("event_time", f"{2 * seconds + 2} seconds", f"{seconds + 1} seconds")
    kept = (
        records.select("cc_num", "trans_num", event.alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy("cc_num", windows)
        .agg(F.collect_set(F.struct(F.unix_seconds("event_time").alias("t"), "trans_num")).alias("found"))
        .where(F.size("found") >= minimum)
    )

    def starts_burst(t):
        within = F.filter("found", lambda x: x["t"].between(t, t + seconds))
        return (t <= F.unix_seconds("window.start") + seconds) & (F.size(F.array_distinct(within["trans_num"])) >= minimum)

    starts = F.filter(F.array_distinct(F.col("found.t")), starts_burst)
    return kept.select("cc_num", F.explode(starts).alias("t")).select("cc_num", wall_clock(F.timestamp_seconds("t")).alias("burst_start"))


def card_velocity_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """[cc_num, burst_start]: cards with at least three transactions within ten minutes, from a stream."""
    base = scratch_path(spark, "card-bursts")
    bursts = card_bursts(decode_records(live_lines(spark, data_dir), ["cc_num", "trans_num", "trans_date_trans_time"]))
    query = st.start_change_log(bursts, st.change_log_writer(f"{base}/alerts"), f"{base}/checkpoint", available_now=True)
    st.run_until_done(query)
    return st.read_change_log(spark, f"{base}/alerts").select("cc_num", "burst_start").distinct()


# The bursts among all live records, late ones included, stated for DuckDB.
LIVE_CARD_BURSTS_SQL = f"""
WITH txn_lines AS (SELECT message_id AS line_id, '' AS file_name, 0 AS line_no, decode(value) AS value
                   FROM live_messages WHERE value IS NOT NULL),
records AS ({TRANSACTION_RECORDS_SQL}),
u AS (SELECT DISTINCT cc_num, trans_num, TRY_CAST(trans_date_trans_time AS TIMESTAMP) AS ts FROM records
      WHERE regexp_full_match(trans_date_trans_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT a.cc_num, a.ts AS burst_start FROM u a JOIN u b ON b.cc_num = a.cc_num AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 600 SECOND
GROUP BY a.cc_num, a.ts HAVING count(DISTINCT b.trans_num) >= 3
"""


class AlertModel(NamedTuple):
    """A fitted classifier and the score above which it raises an alert; neither, if there was nothing to learn."""

    classifier: PipelineModel | None
    limit: float | None


def alert_model(past: DataFrame, folder: str) -> AlertModel:
    """The model saved under ``folder``; the first time, it is learned from ``past`` and saved there.

    So a restarted job decides as before, whatever has happened to the history meanwhile. ``past``
    has typed transactions with a known ``label``. A past without any fraud, or with nothing
    else, teaches nothing. The row that names the classifier is written last, so one that was
    only half saved is never used.
    """
    spark = past.sparkSession
    try:
        saved = spark.read.schema("classifier string, score_limit double").parquet(f"{folder}/chosen").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = None
    if saved is None:
        past, path, limit = stored(past, "labelled-history"), None, None
        if past.select("label").distinct().count() == 2:
            path, fitted = f"{folder}/classifier-{uuid.uuid4().hex}", model.train_classifier(past)
            fitted.save(path)
            limit = model.score(fitted, past, keep=()).approxQuantile("fraud_score", [1 - ALERT_SHARE], 0.001)[0]
        saved = {"classifier": path, "score_limit": limit}
        chosen = spark.createDataFrame([(path, limit)], "classifier string, score_limit double")
        chosen.coalesce(1).write.mode("append").parquet(f"{folder}/chosen")
    return AlertModel(PipelineModel.load(saved["classifier"]) if saved["classifier"] else None, saved["score_limit"])


def likely_frauds(records: DataFrame, found: AlertModel) -> DataFrame:
    """[message_id, trans_num, cc_num, fraud_probability] of the decoded records that raise an alert.

    The label field of the records is never read.
    """
    typed = history.typed_records(records, keep=("message_id",)).drop("is_fraud")
    keep = ("message_id", "trans_num", "cc_num")
    if found.classifier is None:
        return typed.select(*keep, F.lit(0.0).alias("fraud_probability")).where(F.lit(False))
    scored = model.score(found.classifier, typed, keep=keep).where(F.col("fraud_score") > found.limit)
    return scored.withColumnRenamed("fraud_score", "fraud_probability")


def start_fraud_alerts(lines: DataFrame, past: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends [message_id, trans_num, fraud_probability] of likely frauds to the folder ``path``, each once.

    The model is learned from ``past`` and kept beside the checkpoint's own files (see ``alert_model``).
    """
    found = alert_model(past, f"{checkpoint}/alert-model")
    alerts = likely_frauds(decode_records(lines, keep=["message_id"]), found).drop("cc_num")
    writer = alerts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[message_id, trans_num, fraud_probability]: alerts on the live records, learned from the stored history."""
    base = scratch_path(spark, "fraud-alerts")
    past = history_table(spark, data_dir).where("is_fraud is not null").withColumnRenamed("is_fraud", "label")
    query = start_fraud_alerts(live_lines(spark, data_dir), past, f"{base}/alerts", f"{base}/checkpoint", True)
    st.run_until_done(query)
    return spark.read.schema("message_id bigint, trans_num string, fraud_probability double").parquet(f"{base}/alerts")


ALERT_FIELDS = "kind string, cc_num string, message_id bigint, burst_start timestamp_ntz, fraud_probability double"


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as queue messages: the card is the key, so one card's alerts keep their order."""
    value = F.to_json(F.struct(*[x.split()[0] for x in ALERT_FIELDS.split(", ")]))
    return alerts.select(F.encode("cc_num", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def published_alerts(messages: DataFrame) -> DataFrame:
    """The distinct alerts of an alert topic; a repeated micro-batch publishes the same ones again."""
    return messages.select(F.inline(F.array(F.from_json(F.decode("value", "UTF-8"), ALERT_FIELDS)))).distinct()


def start_alert_topic(
    lines: DataFrame, past: DataFrame, target: QueueTarget, checkpoint: str, lateness: str = "1 hour", available_now: bool = False
) -> StreamingQuery:
    """Publishes likely frauds (kind 'model') and bursts on a card (kind 'burst') to one topic.

    ``lines`` has message_id and value. One query reads them, so both kinds see the same records.
    The model is learned once and kept beside the checkpoint; each burst is published as soon as
    it is complete. After a failure the last micro-batch is published again, with the same alerts.
    """
    records = decode_records(lines, keep=["message_id"])
    none = lambda kind: F.lit(None).cast(kind)
    frauds = likely_frauds(records, alert_model(past, f"{checkpoint}/alert-model")).select(
        F.lit("model").alias("kind"), "cc_num", "message_id", none("timestamp_ntz").alias("burst_start"), "fraud_probability"
    )
    bursts = card_bursts(records, lateness=lateness).select(
        F.lit("burst").alias("kind"), "cc_num", none("bigint").alias("message_id"), "burst_start", none("double").alias("fraud_probability")
    )
    return st.start_change_log(
        frauds.unionByName(bursts), lambda batch, _: target.publish(alert_messages(batch)), checkpoint, available_now=available_now
    )


def live_alert_topic(spark: SparkSession, data_dir: str, target: QueueTarget | None = None) -> DataFrame:
    """[kind, cc_num, message_id, burst_start, fraud_probability]: every alert published on the live records."""
    base = scratch_path(spark, "alert-topic")
    target = target or QueueTarget("card-alerts", format="parquet", path=f"{base}/topics")
    past = history_table(spark, data_dir).where("is_fraud is not null").withColumnRenamed("is_fraud", "label")
    st.run_until_done(start_alert_topic(live_lines(spark, data_dir), past, target, f"{base}/checkpoint", available_now=True))
    return published_alerts(target.read(spark))


def queue_positions(records: DataFrame) -> DataFrame:
    """[message_id, value]: the records of one topic as text lines, numbered by partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), 44) + F.col("offset")
    return decode_message_values(records.withColumn("message_id", message_id), keep=["message_id"])


def main(argv: list[str] | None = None) -> int:
    """Command line: watch a topic of card transactions and publish alerts until stopped."""
    parser = argparse.ArgumentParser(prog="fraudlens.streaming.alerts", description="Publish alerts on a live topic")
    parser.add_argument("--servers", required=True, help="broker addresses")
    parser.add_argument("--topic", required=True, help="topic of the card transactions")
    parser.add_argument("--alert-topic", required=True)
    parser.add_argument("--group-id", help="consumer group")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--history", required=True, help="folder of typed transactions to learn from, or a catalog table's name")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress and the model")
    parser.add_argument("--lateness", default="1 hour", help="how long after later transactions one can still join a burst")
    parser.add_argument("--min-partitions", type=int, help="split topic partitions over at least this many tasks")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fraudlens-alerts").getOrCreate()
    use_rocksdb_state(spark)
    past = TableStore(args.history, path=args.history if "/" in args.history else None).read(spark)
    past = past.where("is_fraud is not null").withColumnRenamed("is_fraud", "label")
    records = queue_records(spark, args.servers, args.topic, args.group_id, args.starting_offsets, min_partitions=args.min_partitions)
    target = QueueTarget(args.alert_topic, args.servers)
    start_alert_topic(queue_positions(records), past, target, args.checkpoint, args.lateness).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
