"""Erasing customers from a stored warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import erasure
from martlet.plans.store import VERSIONS, WarehouseStore
from martlet.session import new_run_dir


def test_erased_ids_are_gone_and_all_else_stays(spark, data_root):
    path = f"{data_root}/sf0.001"
    before = jobs._published(spark, path, None)
    gone = [r[0] for r in before.read("dim_customer").orderBy("customer_id").limit(3).collect()]
    # An id that no customer has, a null and a repeated one are harmless.
    ids = spark.createDataFrame([(i,) for i in (*gone, gone[0], -5, None)], "customer_id long")
    first, second = (WarehouseStore(spark, new_run_dir(spark, "erasure_test")) for _ in range(2))
    report = {r.table_name: r for r in erasure.erase_customers(before, ids, first).collect()}
    assert report["dim_customer"].rows_deleted == report["customers"].rows_deleted == 3 and len(report) == 7

    for table in (*erasure.DELETED, *erasure.MASKED):
        old, new = before.read(table), first.read(table)
        assert new.where(F.col("customer_id").isin(gone)).count() == 0
        kept = F.when(~F.col("customer_id").isin(gone), F.col("customer_id"))
        expected = old.where(~F.col("customer_id").isin(gone)) if table in erasure.DELETED else old.withColumn("customer_id", kept)
        assert expected.exceptAll(new).count() == 0 and new.count() == expected.count()
    for table in ("fact_monthly_kpis", "dim_product", f"{VERSIONS}/payments"):
        old, new = before.read(table), first.read(table)
        assert old.exceptAll(new).count() == 0 and old.count() == new.count()

    again = erasure.erase_customers(first, ids, second).collect()
    assert all(r.rows_deleted == r.rows_masked == 0 and r.row_count == report[r.table_name].row_count for r in again)
