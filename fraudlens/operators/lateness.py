"""How late lines arrive: the evidence for choosing a stream's lateness limit.

A line is late when its event time is earlier than the latest event time among the lines
before it in its file. Its lateness is that gap in seconds. Streams that close event-time
windows with a watermark drop lines later than the limit, so the distribution of lateness
per source tells how long windows must stay open.

The running maximum is computed without gathering a file in one task: lines are cut into
blocks of consecutive line numbers; a window gives each line the running maximum inside
its block, a small per-block table gives the maximum of all earlier blocks, and the larger
of the two is the maximum before the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.fields import epoch_seconds, to_timestamp_ntz

DEFAULT_BLOCK_LINES = 100_000


def line_lateness(records: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """[file_name, line_no, event_seconds, lateness_seconds] for records with a valid time.

    ``records`` carry file_name, line_no and the time text; lateness is 0 for a line that
    is not behind any earlier line of its file.
    """
    timed = (
        records.select(
            "file_name",
            "line_no",
            epoch_seconds(to_timestamp_ntz("trans_date_trans_time")).alias("event_seconds"),
        )
        .where(F.col("event_seconds").isNotNull())
        .withColumn("_block", F.floor(F.col("line_no") / block_lines))
    )
    block_max = timed.groupBy("file_name", "_block").agg(F.max("event_seconds").alias("_block_max"))
    earlier_blocks = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select(
        "file_name", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    earlier_lines = (
        Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running = timed.withColumn("_before_line", F.max("event_seconds").over(earlier_lines)).join(
        before_block, ["file_name", "_block"], "left"
    )
    latest_before = F.greatest(F.col("_before_line"), F.col("_before_block"))
    lateness = F.greatest(F.coalesce(latest_before - F.col("event_seconds"), F.lit(0)), F.lit(0))
    return with_running.select(
        "file_name", "line_no", "event_seconds", lateness.cast("bigint").alias("lateness_seconds")
    )


def lateness_report(records: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """[file_name, timed_records, late_records, max_lateness_seconds, p99_lateness_seconds] per file.

    p99 is over the late lines only (null when none is late), from Spark's quantile summary.
    """
    late = line_lateness(records, block_lines)
    is_late = F.col("lateness_seconds") > 0
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("timed_records"),
        F.count(F.when(is_late, F.lit(1))).alias("late_records"),
        F.max("lateness_seconds").alias("max_lateness_seconds"),
        F.percentile_approx(F.when(is_late, F.col("lateness_seconds")), 0.99, 10000).alias("p99_lateness_seconds"),
    )
