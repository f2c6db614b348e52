"""Round trip: any 23+ fields, written as CSV with doubled quotes, decode back exactly."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fraudlens.operators.records import decode_records
from fraudlens.schema import FIELD_NAMES

field_text = st.text(alphabet=st.sampled_from(list('ab ,"é\t1-.')), max_size=12)


def encode(fields):
    out = []
    for f in fields:
        if any(c in f for c in ',"'):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field_text, min_size=23, max_size=26), min_size=1, max_size=60))
def test_encoded_fields_decode_back(spark, rows):
    rows = [r for r in rows if r[1] != "trans_date_trans_time"]
    df = spark.createDataFrame([(i, encode(r)) for i, r in enumerate(rows)], "line_id long, value string")
    got = {r[0]: list(r[1:]) for r in decode_records(df, keep=["line_id"]).collect()}
    assert got == {i: r[: len(FIELD_NAMES)] for i, r in enumerate(rows)}


key_text = st.text(alphabet=st.sampled_from(list('ab ,"é -_Z')), max_size=10)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(key_text, st.integers(min_value=0, max_value=10**12), min_size=1, max_size=30))
def test_count_files_round_trip_exactly(spark, counts):
    import tempfile

    from fraudlens.sinks.count_files import write_count_files
    from fraudlens.sources.files import read_count_files

    path = tempfile.mkdtemp(prefix="fraudlens-counts-") + "/out"
    df = spark.createDataFrame(list(counts.items()), "category string, fraud_count long")
    write_count_files(df, path, ["category"], "fraud_count")
    back = {r.key: r["count"] for r in read_count_files(spark, path).collect()}
    assert back == counts
    import os

    parts = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    text = b"".join(open(os.path.join(path, n), "rb").read() for n in parts).decode("utf-8")
    ordered = [ln.rsplit("\t", 1)[0] for ln in text.splitlines()]
    assert ordered == sorted(ordered, key=lambda k: k.encode("utf-8"))
