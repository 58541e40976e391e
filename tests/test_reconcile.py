"""Reconciliations find mismatches that were planted in stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import ingest
from martlet.plans import reconcile
from martlet.plans.store import WarehouseStore
from martlet.plans.warehouse import Warehouse, reference_sql
from martlet.sources.feeds import FEEDS, read_feeds
from tests.conftest import assert_frames_match, duck_over


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def store_root(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    jobs.warehouse_refresh(spark, small_dir, root=root)
    return root


@pytest.fixture
def stored(spark, store_root):
    return Warehouse.from_store(WarehouseStore(spark, store_root))


def raised(df, kpi: str, where):
    """``df`` with 1 added to the values of a KPI where a condition holds."""
    hit = (F.col("kpi_name") == kpi) & where
    return df.withColumn("kpi_value", F.when(hit, F.col("kpi_value") + 1).otherwise(F.col("kpi_value")))


def test_grains_disagree_after_a_change_of_the_weekly_table(spark, small_dir, store_root, stored):
    assert all(r.agrees for r in jobs.reconcile_grains(spark, small_dir, root=store_root).collect())
    weekly = stored.stored["fact_weekly_kpis"]
    stored.stored["fact_weekly_kpis"] = raised(weekly, "items_sold", F.col("week_start_date_key") == 20240603)
    found = {r.kpi_name: r.weekly_total - r.daily_total for r in reconcile.reconcile_grains(stored).collect() if not r.agrees}
    assert found == {"items_sold": 1}


def test_a_changed_member_is_found_in_its_period(stored):
    history = stored.stored["kpi_history"]
    where = (F.col("grain") == "month") & (F.col("period_start") == "2024-06-01") & (F.col("channel") == "webshop")
    stored.stored["kpi_history"] = raised(history, "revenue_by_channel", where).withColumn(
        "kpi_value", F.col("kpi_value").cast("decimal(38,10)")
    )
    rows = reconcile.reconcile_kpi_slices(stored).collect()
    assert len(rows) == 18
    assert [(r.grain, r.kpi_name, r.mismatched_periods) for r in rows if r.mismatched_periods] == [("month", "revenue_by_channel", 1)]


def test_a_changed_day_is_found_against_the_base_tables(stored):
    where = F.col("date_key").isin(20240603, 20240604) & (F.col("country") == "all")
    stored.stored["fact_daily_kpis"] = raised(stored.stored["fact_daily_kpis"], "ticket_count", where)
    rows = reconcile.reconcile_kpi_sources(stored).collect()
    assert len(rows) == 11 and len({r.days for r in rows}) == 1
    assert [(r.kpi_name, r.mismatched_days) for r in rows if r.mismatched_days] == [("ticket_count", 2)]


@pytest.mark.parametrize("table", ["fact_daily_kpis", "fact_weekly_kpis", "fact_monthly_kpis"])
def test_stored_kpi_facts_match_duckdb(small_dir, stored, table):
    expected = duck_over(small_dir).sql(reference_sql(f"SELECT * FROM {table}")).df()
    assert_frames_match(getattr(stored, table), expected)


def test_ingest_writes_clean_and_quarantined_rows(spark, odd_dir, tmp_path):
    out = ingest.write_ingest(read_feeds(spark, odd_dir), str(tmp_path))
    con = duck_over(odd_dir)
    for name in FEEDS:
        kept = con.sql(reference_sql(f"SELECT count(*), count(DISTINCT {FEEDS[name].key}) FROM kept_{name}")).fetchall()[0]
        bad = con.sql(reference_sql(f"SELECT count(*) FROM bad_{name} WHERE bad")).fetchall()[0]
        written, quarantined = spark.read.parquet(out.kept(name)), spark.read.parquet(out.quarantine(name))
        assert (written.count(), written.select(FEEDS[name].key).dropna().distinct().count()) == kept
        assert (quarantined.count(),) == bad and quarantined.where(F.size("broken_rules") == 0).isEmpty()


SALES_SQL = """
SELECT count(*), sum(f.net_revenue), sum(year(f.order_date)), sum(p.base_price), count(c.customer_status)
FROM fact_order_items f JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)"""
PAYMENTS_SQL = """
SELECT count(*), sum(f.payment_amount), sum(year(f.payment_date)), count(c.country), count(c.customer_status)
FROM fact_payments f JOIN dim_customer c USING (customer_id)"""
TICKETS_SQL = """
SELECT count(*), sum(f.ticket_id), sum(year(f.created_date)), count(f.country), count(c.customer_status)
FROM fact_support_tickets f JOIN dim_customer c USING (customer_id)"""
KPIS_SQL = "SELECT count(*), round(sum(kpi_value), 2), sum(date_key // 10000), count(kpi_name), count(kpi_name) FROM fact_daily_kpis"


@pytest.mark.parametrize(
    "subject,sums,sql",
    [
        ("sales", ["sum(net_revenue)", "sum(order_year)", "sum(base_price)", "count(customer_status)"], SALES_SQL),
        ("payments", ["sum(payment_amount)", "sum(payment_year)", "count(country)", "count(customer_status)"], PAYMENTS_SQL),
        ("tickets", ["sum(ticket_id)", "sum(created_year)", "count(country)", "count(customer_status)"], TICKETS_SQL),
        ("kpis", ["round(sum(kpi_value), 2)", "sum(kpi_year)", "count(kpi_key)", "count(description)"], KPIS_SQL),
    ],
)
def test_drilldown_subjects_match_duckdb(spark, small_dir, subject, sums, sql):
    got = jobs.star_drilldown(spark, small_dir, subject).selectExpr("count(*)", *sums).first()
    expected = duck_over(small_dir).sql(reference_sql(sql)).fetchall()[0]
    assert [float(x) for x in got] == pytest.approx([float(x) for x in expected], rel=1e-12)
