"""Compaction of the streaming change log and the batch/stream serving view.

The streaming category job appends, per micro-batch, one document per category whose
cumulative count changed: {category, count, run_id, batch_id}. Counts are cumulative within
a run, so the current total of a run is its latest document, never a sum of documents; a
restart without saved state starts a new run at zero, so totals over all runs add up the
final count of each run. Replayed micro-batches write the same documents again.

Every step is a grouped aggregation with partial aggregation (``max_by`` over an ordering
struct), so no (run, category) history is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_totals(docs: DataFrame) -> DataFrame:
    """[run_id, category, count]: each pair's count at its highest batch_id.

    Ties (replays of one batch) resolve to the latest inserted_at, then the highest doc_id.
    """
    latest = F.struct("batch_id", "inserted_at", "doc_id")
    return docs.groupBy("run_id", "category").agg(F.max_by("count", latest).alias("count"))


def replay_duplicates(docs: DataFrame) -> DataFrame:
    """[run_id, batch_id, category, copies] for documents written more than once."""
    return (
        docs.groupBy("run_id", "batch_id", "category")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def totals_across_restarts(docs: DataFrame) -> DataFrame:
    """[category, total]: the final counts of all runs, summed per category."""
    return current_totals(docs).groupBy("category").agg(F.sum("count").alias("total"))


def merged_category_totals(batch_counts: DataFrame, docs: DataFrame) -> DataFrame:
    """[category, batch_count, stream_count, total] over categories of either side.

    Both sides are already one row per category, so the full outer join is small.
    """
    stream = totals_across_restarts(docs).select("category", F.col("total").alias("stream_count"))
    batch = batch_counts.select("category", F.col("fraud_count").alias("batch_count"))
    joined = batch.join(stream, "category", "full_outer")
    return joined.select(
        "category",
        F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"),
        F.coalesce("stream_count", F.lit(0)).cast("bigint").alias("stream_count"),
    ).withColumn("total", F.col("batch_count") + F.col("stream_count"))
