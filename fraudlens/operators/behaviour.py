"""What a card had done before each of its transactions, and how far live values have moved from stored ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.fields import AMOUNT_TEXT, epoch_seconds, is_fraud, to_timestamp_ntz
from fraudlens.session import small_side, stored

DAY = 86400
AMOUNT = "decimal(38,2)"
TEXT_FIELDS = ("merchant", "category", "gender", "state")


def card_transactions(records: DataFrame) -> DataFrame:
    """[cc_num, trans_num, t, merchant, amt, fraud]: each transaction once, as its timed record with the lowest line_id."""
    amt = F.when(F.col("amt").rlike(AMOUNT_TEXT), F.col("amt").try_cast(AMOUNT))
    timed = records.withColumn("ts", to_timestamp_ntz("trans_date_trans_time")).where(F.col("ts").isNotNull())
    first = F.min(F.struct("line_id", epoch_seconds(F.col("ts")).alias("t"), "merchant", amt.alias("amt"), is_fraud().alias("fraud")))
    return timed.groupBy("cc_num", "trans_num").agg(first.alias("first")).select("cc_num", "trans_num", "first.*").drop("line_id")


def card_behaviour(txns: DataFrame, days: int = 30) -> DataFrame:
    """For every row of ``card_transactions``, what its card had done at strictly earlier times.

    ``txns`` should be stored, since it is read several times. No card is gathered in one task.
    The time up to a transaction is made of whole days, which are summed up once for each card
    and day, and of parts of three days: the transaction's own day up to its time of day, and
    from that time of day on, the days that lie one and ``days`` days back. So each transaction
    is copied into the groups of three days of its card.
    """
    txns = txns.withColumns({"day": F.floor(F.col("t") / DAY), "at": F.col("t") % DAY})
    amounts = [F.count("amt").alias("n_amt"), F.sum("amt").alias("sum_amt")]
    daily = txns.groupBy("cc_num", "day").agg(F.count("*").alias("n"), *amounts, F.max("t").alias("last"))
    by_day = Window.partitionBy("cc_num").orderBy("day")
    between = by_day.rangeBetween(1 - days, -1)
    whole_days = daily.select(
        "cc_num",
        "day",
        *[F.coalesce(F.sum(x).over(between), F.lit(0)).alias(f"days_{x}") for x in ("n", "n_amt", "sum_amt")],
        F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("days_last"),
    )

    back = F.explode(F.array(F.lit(0), F.lit(1), F.lit(days)))
    copies = txns.select("*", back.alias("back")).withColumn("day", F.col("day") + F.col("back"))
    group = Window.partitionBy("cc_num", "day").orderBy("at")
    before, after = group.rangeBetween(Window.unboundedPreceding, -1), group.rangeBetween(0, Window.unboundedFollowing)
    today, a_day_ago, first_day = (F.col("back") == x for x in (0, 1, days))

    def total(measure, value: Column) -> Column:
        """Over the first day's end and today's start."""
        parts = measure(F.when(first_day, value)).over(after), measure(F.when(today, value)).over(before)
        return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    one = F.lit(1)
    seen = copies.select(
        *txns.columns,
        "back",
        (F.count(F.when(today, one)).over(before) + F.count(F.when(a_day_ago, one)).over(after)).alias("count_1d"),
        total(F.count, one).alias("n"),
        total(F.count, F.col("amt")).alias("n_amt"),
        total(F.sum, F.col("amt")).alias("sum_amt"),
        F.max(F.when(today, F.col("t"))).over(before).alias("last"),
    ).where("back = 0")

    known = stored(txns.groupBy("cc_num", "merchant").agg(F.min("t").alias("first_there")), "known-merchants")
    rows = seen.join(whole_days, ["cc_num", "day"]).join(known, ["cc_num", "merchant"], "left")
    n_amt = F.col("n_amt") + F.col("days_n_amt")
    return rows.select(
        "cc_num",
        "trans_num",
        (F.col("t") - F.coalesce("last", "days_last")).alias("seconds_since_previous"),
        "count_1d",
        (F.col("n") + F.col("days_n")).alias("count_30d"),
        F.when(n_amt > 0, (F.col("sum_amt") + F.col("days_sum_amt")).cast("double") / n_amt).alias("mean_amt_30d"),
        F.coalesce(F.col("first_there") < F.col("t"), F.lit(False)).alias("known_merchant"),
        F.col("fraud").alias("is_fraud"),
    )


def _values(rows: DataFrame, amt: Column, ts: Column) -> DataFrame:
    """[field, value] of every value that is there; amounts as such, all else as text."""
    fields = [(name, F.col(name), F.lit(None)) for name in TEXT_FIELDS]
    fields += [("hour", F.hour(ts).cast("string"), F.lit(None)), ("amt", F.lit(None), amt)]
    kinds = lambda name, text, number: F.struct(F.lit(name).alias("field"), text.cast("string").alias("text"), number.cast(AMOUNT).alias("amount"))
    return rows.select(F.inline(F.array(*(kinds(*x) for x in fields)))).where("text != '' or amount is not null")


def value_drift(history: DataFrame, records: DataFrame) -> DataFrame:
    """[field, history_values, live_values, drift]: how differently values are spread, from 0 (alike) to 1.

    ``history`` has typed transactions, ``records`` decoded ones. For texts and hours the drift is
    half the sum of the differences between a value's shares in both; for amounts, the largest
    difference between the shares of values up to any amount. Missing and unreadable values
    are left out. Amounts are first added up for each whole dollar, and only these sums are
    put in one order.
    """
    amt = F.when(F.col("amt").rlike(AMOUNT_TEXT), F.col("amt").try_cast(AMOUNT))
    past = _values(history, F.col("amt"), F.col("trans_date_trans_time")).withColumn("live", F.lit(0))
    live = _values(records, amt, to_timestamp_ntz("trans_date_trans_time")).withColumn("live", F.lit(1))
    counts = past.unionByName(live).groupBy("field", "text", "amount").agg(F.count_if(F.col("live") == 0).alias("h"), F.sum("live").alias("l"))
    counts = stored(counts, "value-counts")
    fields = history.sparkSession.createDataFrame([(x,) for x in (*TEXT_FIELDS, "amt", "hour")], "field string")
    sums = counts.groupBy("field").agg(F.sum("h").alias("all_h"), F.sum("l").alias("all_l"))
    shares = counts.join(small_side(stored(sums, "value-sums")), "field").where("all_h > 0 and all_l > 0")
    difference = F.col("h") / F.col("all_h") - F.col("l") / F.col("all_l")
    spread = shares.where("field != 'amt'").groupBy("field").agg((F.sum(F.abs(difference)) / 2).alias("drift"))

    amounts = shares.where("field = 'amt'").withColumn("dollars", F.floor("amount"))
    in_order = Window.orderBy("dollars").rowsBetween(Window.unboundedPreceding, -1)
    whole = amounts.groupBy("dollars").agg(F.sum("h").alias("dollar_h"), F.sum("l").alias("dollar_l"))
    lower = [F.coalesce(F.sum(f"dollar_{x}").over(in_order), F.lit(0)).alias(f"lower_{x}") for x in "hl"]
    within = Window.partitionBy("dollars").orderBy("amount")
    up_to = amounts.join(whole.select("dollars", *lower), "dollars").withColumns({x: F.col(f"lower_{x}") + F.sum(x).over(within) for x in "hl"})
    steps = up_to.groupBy("field").agg(F.max(F.abs(difference)).alias("drift"))
    none = F.lit(0).cast("bigint")
    return fields.join(sums, "field", "left").join(spread.unionByName(steps), "field", "left").select(
        "field", F.coalesce("all_h", none).alias("history_values"), F.coalesce("all_l", none).alias("live_values"), "drift"
    )
