"""Card-level behaviour: amount outliers, bursts, impossible travel and common purchase points.

The reports group by card, and one card may carry a large share of all records. None
ever gathers a card's records into one task:

* amount outliers aggregate per-card statistics with partial aggregation and join them
  back to the records; the statistics have one row per card and are stored first, so that
  adaptive execution can split an oversized card partition on the record side of the join;
* bursts are counted in (card, hour) slices, each slice also seeing the first ten minutes
  of the next hour, so a busy card spreads over as many tasks as it has active hours;
* travel is followed within (card, day) slices, each opened by the last transaction before it;
* purchase points join each card's first fraud, stored first as well, to its purchases, which
  are then spread by merchant and card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.fields import AMOUNT_TEXT, epoch_seconds, haversine_km, is_fraud, to_double, to_timestamp_ntz
from fraudlens.session import stored


def card_amount_anomalies(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """[line_id, cc_num, amt, card_mean, card_std, is_fraud]: amounts above mean + sigmas * std.

    Statistics use the records of the card with a valid amount (optional '-', digits, up
    to two decimals); the standard deviation is the population one.
    """
    amt = F.col("amt")
    used = records.where(amt.rlike(AMOUNT_TEXT)).select(
        "line_id", "cc_num", amt.try_cast("double").alias("amt"), is_fraud().alias("is_fraud")
    )
    stats = (
        used.groupBy("cc_num")
        .agg(F.avg("amt").alias("card_mean"), F.stddev_pop("amt").alias("card_std"))
        .where(F.col("card_std") > 0)
    )
    return (
        used.join(stored(stats, "card-statistics"), "cc_num")
        .where(F.col("amt") > F.col("card_mean") + F.lit(sigmas) * F.col("card_std"))
        .select("line_id", "cc_num", "amt", "card_mean", "card_std", "is_fraud")
    )


def card_velocity_bursts(
    records: DataFrame,
    window_seconds: int = 600,
    min_transactions: int = 3,
    slice_seconds: int = 3600,
) -> DataFrame:
    """[cc_num, bursts, fraud_in_bursts] for cards with at least one burst.

    A transaction starts a burst when its card has at least ``min_transactions - 1`` other
    transactions in [start, start + window_seconds]. Each distinct (cc_num, trans_num) pair
    counts once; only times laid out 'yyyy-MM-dd HH:mm:ss' are used.

    Windows are counted in (card, time slice) groups of ``slice_seconds``; transactions in
    the first ``window_seconds`` of a slice are copied into the previous slice as look-ahead
    only. A card holding a large share of all transactions is thus spread over one task
    per active slice, at the cost of window_seconds / slice_seconds extra rows.
    """
    if window_seconds >= slice_seconds:
        raise ValueError("the window must be shorter than a slice")
    ts = to_timestamp_ntz("trans_date_trans_time")
    txns = (
        records.select("cc_num", "trans_num", ts.alias("ts"), is_fraud().alias("fraud"))
        .where(F.col("ts").isNotNull())
        .groupBy("cc_num", "trans_num")
        .agg(F.min("ts").alias("ts"), F.max("fraud").alias("fraud"))
        .select("cc_num", epoch_seconds(F.col("ts")).alias("t"), "fraud")
    )
    piece = F.floor(F.col("t") / slice_seconds)
    own = F.struct(piece.alias("slice"), F.lit(True).alias("starts"))
    ahead = F.struct((piece - 1).alias("slice"), F.lit(False).alias("starts"))
    early = F.col("t") - piece * slice_seconds <= window_seconds
    slices = F.when(early, F.array(own, ahead)).otherwise(F.array(own))
    sliced = txns.select("cc_num", "t", "fraud", F.inline(slices))
    w = Window.partitionBy("cc_num", "slice").orderBy("t").rangeBetween(0, window_seconds)
    counted = sliced.withColumn("_in_window", F.count(F.lit(1)).over(w))
    starts = counted.where(F.col("starts") & (F.col("_in_window") >= min_transactions))
    return starts.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("bursts"),
        F.count(F.when(F.col("fraud"), F.lit(1))).alias("fraud_in_bursts"),
    )


def card_travel_conflicts(records: DataFrame, max_kmh: float = 900.0, slice_seconds: int = 86400) -> DataFrame:
    """[cc_num, trans_num, previous_trans_num, seconds, km]: purchases too far from the card's previous one.

    Each distinct (cc_num, trans_num) counts once, as its record with the lowest line_id
    among those with a valid time and merchant position. A row is returned where reaching the
    merchant from the one before takes more than ``max_kmh``.
    """
    ts = to_timestamp_ntz("trans_date_trans_time")
    used = records.select(
        "line_id", "cc_num", "trans_num", ts.alias("ts"), to_double("merch_lat").alias("lat"), to_double("merch_long").alias("long")
    ).dropna(subset=["ts", "lat", "long"])
    txns = (
        used.groupBy("cc_num", "trans_num")
        .agg(F.min(F.struct("line_id", "ts", "lat", "long")).alias("first"))
        .select("cc_num", F.struct(epoch_seconds(F.col("first.ts")).alias("t"), "trans_num", "first.lat", "first.long").alias("txn"))
        .withColumn("slice", F.floor(F.col("txn.t") / slice_seconds))
    )
    # The last transaction of a card's active slice opens its next one.
    by_slice = Window.partitionBy("cc_num").orderBy("slice")
    openers = (
        txns.groupBy("cc_num", "slice")
        .agg(F.max("txn").alias("txn"))
        .select("cc_num", F.lag("txn").over(by_slice).alias("txn"), "slice")
        .where(F.col("txn").isNotNull())
    )
    before = F.lag("txn").over(Window.partitionBy("cc_num", "slice").orderBy("txn"))
    followed = (
        txns.withColumn("own", F.lit(True))
        .unionByName(openers.withColumn("own", F.lit(False)))
        .withColumn("before", before)
        .where(F.col("own") & F.col("before").isNotNull())
    )
    km = haversine_km(F.col("before.lat"), F.col("before.long"), F.col("txn.lat"), F.col("txn.long"))
    return followed.select(
        "cc_num",
        "txn.trans_num",
        F.col("before.trans_num").alias("previous_trans_num"),
        (F.col("txn.t") - F.col("before.t")).alias("seconds"),
        km.alias("km"),
    ).where(F.col("km") > F.lit(max_kmh) * F.col("seconds") / 3600)


def timed_purchases(records: DataFrame) -> DataFrame:
    """[cc_num, merchant, t, fraud] of records with a valid time, t in seconds."""
    ts = to_timestamp_ntz("trans_date_trans_time")
    timed = records.select("cc_num", "merchant", ts.alias("ts"), is_fraud().alias("fraud")).where(F.col("ts").isNotNull())
    return timed.select("cc_num", "merchant", epoch_seconds(F.col("ts")).alias("t"), "fraud")


def common_purchase_points(timed: DataFrame, days: int = 30) -> DataFrame:
    """[merchant, cards, compromised_cards, share]: where cards had shopped before their first fraud.

    ``timed`` comes from ``timed_purchases`` and is read twice. A card is compromised at a merchant if it
    bought there, without fraud, in the ``days`` before its first fraud. Merchants without a compromised
    card are left out.
    """
    first_fraud = stored(timed.where("fraud").groupBy("cc_num").agg(F.min("t").alias("first_fraud")), "first-frauds")
    before = F.col("first_fraud") - F.col("t")
    compromised = F.coalesce((before > 0) & (before <= days * 86400), F.lit(False))
    return (
        timed.where("not fraud")
        .join(first_fraud, "cc_num", "left")
        .select("merchant", "cc_num", compromised.alias("compromised"))
        .repartition("merchant", "cc_num")
        .groupBy("merchant", "cc_num")
        .agg(F.max("compromised").alias("compromised"))
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("cards"), F.count(F.when(F.col("compromised"), 1)).alias("compromised_cards"))
        .where("compromised_cards > 0")
        .withColumn("share", F.col("compromised_cards") / F.col("cards"))
    )
