import datetime
import random

from pyspark.sql import functions as F

from fraudlens.operators.cards import card_amount_anomalies, card_velocity_bursts
from fraudlens.operators.normalized import fraud_by_category_normalized, normalize_text
from fraudlens.operators.counts import fraud_by_category
from fraudlens.operators.records import decode_records
from fraudlens.plans import reports
from fraudlens.operators import sketches


def _records(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    return decode_records(df, keep=["line_id"])


def _bursts_brute_force(txns, window=600, minimum=3):
    by_card = {}
    for cc, tn, t, fraud in txns:
        by_card.setdefault(cc, {}).setdefault(tn, (t, fraud))
    out = {}
    for cc, d in by_card.items():
        times = [v[0] for v in d.values()]
        starts = [(t, f) for t, f in d.values() if sum(1 for u in times if t <= u <= t + window) >= minimum]
        if starts:
            out[cc] = (len(starts), sum(1 for _, f in starts if f))
    return out


def test_normalized_counts_sum_to_exact_counts(spark, odd_dir):
    recs = reports.records_of(spark, odd_dir, ["category", "is_fraud"])
    norm = fraud_by_category_normalized(recs)
    exact = fraud_by_category(recs)
    assert norm.agg(F.sum("fraud_count")).first()[0] == exact.agg(F.sum("fraud_count")).first()[0]
    keys = [r.category for r in norm.collect()]
    assert len(keys) == len(set(keys))
    assert all(k == normalize_text(k) for k in keys)


def test_normalization_rules():
    assert normalize_text("  Café ") == "café"
    assert normalize_text("GROCERY_POS") == "grocery_pos"
    assert normalize_text("") == ""


def test_sketches_within_their_bounds(spark, sf001):
    recs = reports.records_of(spark, sf001, ["category", "cc_num", "amt", "city", "is_fraud"]).cache()
    fraud = recs.where(F.col("is_fraud") == "1")
    exact = {r.category: r.n for r in fraud.groupBy("category").agg(F.countDistinct("cc_num").alias("n")).collect()}
    approx = {r.category: r.fraud_cards for r in sketches.approx_distinct_fraud_cards_by_category(recs).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2 if n < 40 else 0)
    q = {r.category: r for r in sketches.approx_fraud_amount_quantiles(recs).collect()}
    amts = {}
    for r in fraud.select("category", "amt").collect():
        try:
            if r.amt and r.amt.lstrip("-").replace(".", "", 1).isdigit() and len(r.amt.split(".")[-1]) <= 2:
                amts.setdefault(r.category, []).append(float(r.amt))
        except ValueError:
            pass
    for cat, values in amts.items():
        values.sort()
        n = len(values)
        assert q[cat].n == n
        for p, got in ((0.5, q[cat].p50), (0.95, q[cat].p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)
    cities = {r.city: r["count"] for r in fraud.groupBy("city").count().collect()}
    top = {r.city: r.fraud_count for r in sketches.approx_top_fraud_cities(recs, 20).collect()}
    total, last = sum(cities.values()), sorted(cities.values(), reverse=True)[:20][-1]
    assert len(top) == min(20, len(cities)) and all(abs(n - cities[city]) <= 0.005 * total for city, n in top.items())
    assert {city for city, n in cities.items() if n > last + 0.01 * total} <= set(top)
    recs.unpersist()


def test_ascii_path_matches_python_normalization(spark):
    from fraudlens.operators.normalized import normalize_ascii_key

    samples = ["  Misc_Net\t", "\x1cgas\x1f", "GROCERY", "", "a b", "\x0bX\x0c"]
    df = spark.createDataFrame([(s,) for s in samples], "k string")
    got = [r.n for r in df.select(normalize_ascii_key(F.col("k")).alias("n")).collect()]
    assert got == [normalize_text(s) for s in samples]
