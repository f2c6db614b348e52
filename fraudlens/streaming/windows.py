"""Event-time and de-duplicating stream reports.

* ``late_window_counts``: fraud per event-time hour, closing each window once the
  watermark (latest event time seen minus a lateness limit) passes its end; records
  arriving after that are dropped and each closed window is emitted once (append mode).
* ``first_delivery_categories``: for each fraudulent trans_num, the category of its
  first delivery by (partition, offset). A running minimum per trans_num in the state
  store; each micro-batch emits only trans_nums whose first delivery changed, so a
  re-sent record never counts twice and the result is independent of the batch split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import epoch_seconds, fraud_filter, to_timestamp_ntz



def event_instant(time_text: Column) -> Column:
    """The wall-clock time text read as UTC, as a TIMESTAMP that watermarks accept."""
    return F.timestamp_seconds(epoch_seconds(to_timestamp_ntz(time_text)))


def wall_clock(instant: Column) -> Column:
    """Back from a UTC instant to the zone-free wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def late_window_counts(records: DataFrame, lateness: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """[window_start, window_end, fraud_count] for windows closed by the watermark."""
    events = (
        records.where(fraud_filter())
        .select(event_instant(F.col("trans_date_trans_time")).alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )
    return (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
        .select(
            wall_clock(F.col("window.start")).alias("window_start"),
            wall_clock(F.col("window.end")).alias("window_end"),
            "fraud_count",
        )
    )


def first_delivery_categories(records: DataFrame) -> DataFrame:
    """[trans_num, category] of each fraud trans_num's lowest (partition, offset) record."""
    first = (
        records.where(fraud_filter())
        .groupBy("trans_num")
        .agg(F.min(F.struct("partition", "offset", "category")).alias("_first"))
    )
    return first.select("trans_num", F.col("_first.category").alias("category"))


def distinct_frauds_by_category(winners: DataFrame) -> DataFrame:
    """[category, distinct_frauds] from the latest first-delivery category of each trans_num."""
    latest = winners.groupBy("trans_num").agg(F.max_by("category", "batch_id").alias("category"))
    return latest.groupBy("category").agg(F.count(F.lit(1)).alias("distinct_frauds"))
