"""Star schema and KPI history against independent DuckDB statements."""

from __future__ import annotations

import pytest

from martlet import jobs
from martlet.operators import calendar, ingest, kpis, star
from martlet.plans.warehouse import reference_sql
from tests.conftest import assert_frames_match

CASES = [
    ("dim_date", jobs.dim_date, calendar.DIM_DATE_SQL),
    ("period_calendar", jobs.period_calendar, calendar.PERIOD_CALENDAR_SQL),
    ("dim_customer", jobs.dim_customer, star.DIM_CUSTOMER_SQL),
    ("dim_product", jobs.dim_product, star.DIM_PRODUCT_SQL),
    ("fact_order_items", jobs.fact_order_items, star.FACT_ORDER_ITEMS_SQL),
    ("fact_payments", jobs.fact_payments, star.FACT_PAYMENTS_SQL),
    ("fact_support_tickets", jobs.fact_support_tickets, star.FACT_SUPPORT_TICKETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_table_matches_duckdb_statement(spark, sf_dir, duck, name, job, sql):
    expected = duck.sql(reference_sql(sql)).df()
    assert_frames_match(job(spark, sf_dir), expected)


def test_ingest_report_matches_duckdb_statement(spark, sf_dir, duck):
    expected = duck.sql(reference_sql(ingest.INGEST_REPORT_SQL)).df()
    got = jobs.ingest_summary(spark, sf_dir)
    assert_frames_match(got, expected)
    pdf = got.toPandas()
    parts = pdf[["copies_dropped", "versions_superseded", "rows_quarantined", "rows_kept"]].sum(axis=1)
    assert (parts == pdf["rows_read"]).all()


@pytest.mark.parametrize("kpi", list(kpis.SCALAR_KPIS))
def test_scalar_kpi_matches_brute_force(spark, sf_dir, duck, kpi):
    expected = duck.sql(reference_sql(kpis.kpi_series_sql(kpi))).df()
    assert_frames_match(jobs.kpi(spark, sf_dir, kpi), expected, rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("kpi", list(kpis.SLICED_KPIS))
def test_sliced_kpi_matches_brute_force(spark, sf_dir, duck, kpi):
    expected = duck.sql(reference_sql(kpis.kpi_slice_series_sql(kpi))).df()
    assert_frames_match(jobs.kpi(spark, sf_dir, kpi), expected, rel=1e-9, abs_=1e-6)
