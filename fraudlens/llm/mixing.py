"""Mixes sources to target weights, in whole documents, without sorting them.

Every document gets a fixed place on a line from a hash. A source's documents are taken from
the start of the line up to a threshold. The threshold comes from histograms: tokens are
summed by source and stretch of the line, the stretch in which the budget runs out is cut
again, and so on down to a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.tables import documents, small_side, stored

WEIGHTS = (1, 2, 3)  # given to the sources in order, over and over
MOST_REPEATS = 3
LEVELS = (12, 14, 14)  # bits of the place that each histogram resolves
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text, null counting as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target: how many words each source should give.

    The sources share as many words as there are by weight, but none gives more than
    ``MOST_REPEATS`` times what it has; what it can't give goes to the others by weight.
    That is one common rate per unit of weight, at which only the poorest sources are full.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    most = F.col("source_size") * float(MOST_REPEATS)
    everything = Window.partitionBy()
    poorest_first = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = poorest_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(poorest_first.rowsBetween(0, Window.unboundedFollowing))
    # The rate rises while full sources are set aside and falls once others would be.
    return (
        by_source.withColumns({"weight": weight, "most": most})
        .withColumn("rate", left / sharing)
        .withColumn("rate", F.max("rate").over(everything))
        .select("source", "source_size", F.least("most", F.col("rate") * F.col("weight")).alias("target"))
    )


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, how often all of it is taken, and the place up to which once more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = targets.withColumn("whole", F.floor(rate)).withColumns(
        {"budget": F.col("target") - F.col("whole") * F.col("source_size"), "start": F.lit(0).cast("long")}
    )
    bits = sum(LEVELS)
    for level in LEVELS:
        span, bits = 1 << bits, bits - level
        step = 1 << bits
        open_stretch = state.select(F.col("source").alias("of"), "start", "budget")
        cells = (
            sizes.join(open_stretch, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + span))
            .groupBy("of", "start", "budget", F.expr(f"(place - start) div {step}").alias("cell"))
            .agg(F.sum("size").alias("size"))
            .withColumn("sum", F.sum("size").over(Window.partitionBy("of").orderBy("cell")))
        )
        over = F.when(F.col("sum") > F.col("budget"), F.struct("cell", "sum", "size"))
        found = cells.groupBy("of").agg(F.min(over).alias("over"), F.max("sum").alias("all"))
        before = F.when(F.col("over").isNull(), F.coalesce("all", F.lit(0))).otherwise(F.col("over.sum") - F.col("over.size"))
        state = (
            state.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("start", F.col("start") + F.coalesce("over.cell", F.lit(span // step)) * step)
            .withColumn("budget", F.col("budget") - before)
            .withColumn("last", F.col("over.size"))
            .drop("of", "over", "all")
        )
        state = stored(state, "mix-thresholds") if bits else state
    # The last place is a single document as a rule: it is taken if that comes nearer.
    nearer = F.coalesce(F.col("last") - F.col("budget") <= F.col("budget"), F.lit(False))
    return state.select("source", "source_size", "target", "whole", (F.col("start") + nearer.cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, *carried: str) -> DataFrame:
    """``taken`` for each row of ``docs`` (doc_id, source, text): the words the mix takes of it.

    A document is taken whole, up to ``MOST_REPEATS`` times; reruns take the same ones. A
    null text has no words, a null source is a source of its own, and rows that repeat an
    id and a text are taken alike. Returns doc_id, source, size, source_size, target, taken
    and the columns ``carried``.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - sum(LEVELS))
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), place.alias("place"), *carried), "mix-sizes")
    found = thresholds(sizes, stored(source_targets(sizes), "mix-targets")).withColumnRenamed("source", "of")
    found = small_side(stored(found, "mix-shares"))
    once_more = (F.col("place") < F.col("threshold")).cast("long")
    return sizes.join(found, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("whole") + once_more)).alias("taken"), *carried
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(documents(spark, sf_dir, "doc_id", "source", "text")).drop("source")
