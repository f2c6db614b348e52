import datetime
import random
from fraudlens.plans import reports
from oracle import duck


def _brute(rows):
    out, latest = {}, {}
    for f, n, t in sorted(rows):
        before = latest.get(f)
        out[(f, n)] = max(before - t, 0) if before is not None else 0
        latest[f] = t if before is None else max(before, t)
    return out


def test_lateness_report_matches_reference_sql(spark, sf001):
    got = {r.file_name: (r.timed_records, r.late_records, r.max_lateness_seconds)
           for r in reports.line_lateness_report(spark, sf001).collect()}
    _, rows = duck(sf001, reports.LINE_LATENESS_SQL)
    assert got == {r[0]: tuple(r[1:]) for r in rows}
