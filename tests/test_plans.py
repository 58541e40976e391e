"""Plan checks: no Python in the hot path, and nothing read that a query does not need."""

from __future__ import annotations

import io
import re
import tempfile
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import metrics, store
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import read_feeds


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def scanned_feeds(text: str) -> set[str]:
    return set(re.findall(r"/(\w+)\.parquet", text))


@pytest.mark.parametrize(
    "job",
    [
        jobs.fact_daily_kpis,
        jobs.metric_fact_breakdown,
        jobs.metric_multi_dimension,
        jobs.report_best_selling_products,
        jobs.audit_label_variants,
        jobs.kpi_completed_orders_approx,
        jobs.star_drilldown,
    ],
)
def test_no_python_in_plans(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)


def test_one_kpi_reads_only_its_sources(spark, sf_dir):
    feeds = scanned_feeds(plan_text(jobs.kpi_new_customers(spark, sf_dir)))
    assert "order_items" not in feeds and "payments" not in feeds and "support_tickets" not in feeds
    feeds = scanned_feeds(plan_text(jobs.kpi_tickets_by_type(spark, sf_dir)))
    assert "order_items" not in feeds and "payments" not in feeds


def test_projection_reaches_the_scan(spark, sf_dir):
    text = plan_text(jobs.kpi_ticket_count(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    customer_schemas = [s for s in schemas if "signup_date" in s]
    assert customer_schemas and all("product_name" not in s for s in schemas)


def test_stored_facts_prune_months(spark, data_root):
    raw = read_feeds(spark, f"{data_root}/sf0.001")
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="prune-"))
    store.refresh(spark, raw, st)
    wh = Warehouse.from_store(st)
    recent = metrics.fact_query(wh, metrics.MetricRequest("net_revenue", dimensions=("brand",), trailing_days=7))
    filters = re.findall(r"PartitionFilters: \[([^\n]*)", plan_text(recent))
    assert any("month_key" in f and ">=" in f and "<=" in f for f in filters)
    assert recent.count() > 0
    assert "month_key" not in wh.fact_order_items.columns


def test_calendar_frames_are_the_only_explicit_broadcasts(spark, sf_dir):
    wh = Warehouse.from_feeds(spark, sf_dir)
    text = plan_text(wh.fact_order_items, "extended")
    # Entity dimensions are joined without a broadcast hint; adaptive
    # execution decides from measured sizes.
    assert "broadcast" not in text.split("== Optimized Logical Plan ==")[0].lower()


def test_lines_are_shuffled_by_order_once(spark, sf_dir):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.fact_order_items(spark, sf_dir), "simple")
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", text)
    assert "order_item_id" not in keys
    # Lines once; orders for their current version, back from the customers, and for the calendar's end.
    assert keys.count("order_id") == 4 and keys.count("product_id") <= 2


def test_new_products_read_three_columns(spark, sf_dir):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(jobs.kpi_new_products(spark, sf_dir)))
    products = [s for s in schemas if "product_id" in s]
    assert products and all(set(re.findall(r"(\w+):", s)) == {"product_id", "created_date", "updated_at"} for s in products)


def test_kpi_history_joins_lines_with_orders_once(spark, sf_dir):
    text = plan_text(Warehouse.from_feeds(spark, sf_dir).kpi_history, "extended").split("== Optimized Logical Plan ==")[1]
    scans = re.findall(r"Relation \[[^\]]*order_item_id[^\]]*\]", text.split("== Physical Plan ==")[0])
    assert len(scans) == 1
