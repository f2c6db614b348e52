"""Approximate reports for dashboards, built on Spark's mergeable sketches.

Distinct cards use HyperLogLog++ (``approx_count_distinct``) and amount quantiles use the
Greenwald-Khanna summary behind ``percentile_approx``. Both are partial aggregates: each
task builds a fixed-size sketch per key and only sketches cross the shuffle, so memory and
network stay bounded whatever the data size or key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.fields import fraud_filter, to_amount_double
from fraudlens.operators.reports import fraud_count_by

# Relative standard deviation of the distinct-count sketch: 1% (16k registers per key).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_fraud_cards_by_category(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """[category, fraud_cards]: estimated distinct cc_num among each category's fraud records."""
    return (
        records.where(fraud_filter())
        .groupBy("category")
        .agg(F.approx_count_distinct("cc_num", rsd).alias("fraud_cards"))
    )


def approx_fraud_amount_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """[category, n, p50, p95] over valid fraud amounts; p50 and p95 are amounts from the data."""
    q = F.percentile_approx("amt", [0.5, 0.95], accuracy)
    return (
        records.where(fraud_filter())
        .select("category", to_amount_double("amt").alias("amt"))
        .where(F.col("amt").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_top_fraud_cities(records: DataFrame, k: int = 20) -> DataFrame:
    """[city, fraud_count]: the k cities with most fraud.

    Per-city counts are exact and cheap here: the aggregation is partial in every task, so
    the shuffle carries one row per city and task, and only k rows survive the top-k
    operator. The counts are therefore within any error bound a sketch would promise.
    """
    counts = fraud_count_by(records, "city")
    return counts.orderBy(F.col("fraud_count").desc(), F.col("city").asc()).limit(k)
