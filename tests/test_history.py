import datetime
import decimal
import os
import uuid

import pytest

from fraudlens.operators import history
from fraudlens.sinks.tables import TableStore


def _lines(spark, values):
    return spark.createDataFrame(
        [("f1.csv", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string"
    )


def test_failed_replacement_leaves_the_old_table(spark, tmp_dir):
    store = TableStore(f"kept_{uuid.uuid4().hex[:8]}", path=os.path.join(tmp_dir, "kept"), bucket_by="n", buckets=2)
    store.write(spark.range(10).withColumnRenamed("id", "n"))
    store.replace(store.read(spark).where("n > 0"))
    broken = store.read(spark).selectExpr("if(n = 7, raise_error('made up for the test'), n) as n")
    with pytest.raises(Exception, match="made up for the test"):
        store.replace(broken.selectExpr("cast(n as bigint) as n"))
    store.replace(store.read(spark).where("n > 1"))
    assert sorted(r.n for r in store.read(spark).collect()) == list(range(2, 10))


def test_upsert_on_real_tables_keeps_one_row_per_trans_num(spark, odd_dir):
    from fraudlens.plans.store_jobs import transaction_history_upsert

    merged = transaction_history_upsert(spark, odd_dir)
    assert merged.count() == merged.select("trans_num").distinct().count()
