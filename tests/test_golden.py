"""A hand-checked seven-day business that pins the subtle rules.

The rows below are made up for the test.  The calendar runs from Wednesday
2025-01-29 to the latest order date, Tuesday 2025-02-04.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.operators import kpis
from martlet.plans import metrics, reports
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import FEEDS

D = dt.date.fromisoformat
LOADED = dt.datetime(2025, 2, 5, tzinfo=dt.timezone.utc)


def _rows():
    customers = [
        (1, D("2025-01-29"), "US", "consumer", "active", LOADED),
        (2, D("2025-02-01"), "DE", "enterprise", "inactive", LOADED),
        (3, D("2025-01-20"), "US", "consumer", "active", LOADED),  # signed up before the calendar
    ]
    products = [
        (1, D("2025-01-29"), "widget", "hardware", "nova", Decimal("100.00"), "active", LOADED),
        (2, D("2025-01-29"), "widget", "software", "atlas", Decimal("50.00"), "active", LOADED),
        (3, D("2025-02-03"), "cable", "accessories", "nova", Decimal("10.00"), "active", LOADED),
    ]
    orders = [
        (1, 1, D("2025-01-29"), "web", "standard", "completed", LOADED),
        (2, 2, D("2025-02-01"), "sales", "express", "completed", LOADED),
        (3, 1, D("2025-02-03"), "web", "pickup", "completed", LOADED),
        (4, 2, D("2025-02-03"), "partner", "standard", "returned", LOADED),
        (5, 1, D("2025-02-04"), "web", "standard", "cancelled", LOADED),
        (6, 3, D("2025-02-03"), "web", "standard", "completed", LOADED),
    ]
    items = [
        (1, 1, 1, 2, Decimal("100.00"), Decimal("0.10"), LOADED),
        (2, 1, 2, 1, Decimal("50.00"), Decimal("0.00"), LOADED),
        (3, 2, 2, 4, Decimal("50.00"), Decimal("0.05"), LOADED),
        (4, 3, 3, 7, Decimal("10.00"), Decimal("0.00"), LOADED),
        (5, 4, 1, 1, Decimal("100.00"), Decimal("0.00"), LOADED),
        (6, 5, 3, 1, Decimal("10.00"), Decimal("0.00"), LOADED),
        (7, 6, 1, 9, Decimal("100.00"), Decimal("0.00"), LOADED),
    ]
    payments = [
        (1, 1, D("2025-01-29"), "card", Decimal("230.00"), "paid", LOADED),
        (2, 2, D("2025-02-01"), "paypal", Decimal("190.00"), "paid", LOADED),
        (3, 3, D("2025-02-03"), "card", Decimal("70.00"), "paid", LOADED),
        (4, 4, D("2025-02-03"), "card", Decimal("100.00"), "refunded", LOADED),
        (5, 5, D("2025-02-04"), "paypal", Decimal("0.00"), "failed", LOADED),
        (6, 6, D("2025-02-03"), "card", Decimal("900.00"), "paid", LOADED),
    ]
    tickets = [
        (1, 1, 1, D("2025-01-30"), "delivery_issue", "high", "open", LOADED),
        (2, 2, None, D("2025-02-03"), "billing_issue", "low", "resolved", LOADED),
        (3, 2, 4, D("2025-02-03"), "return_request", "medium", "open", LOADED),
    ]
    return {
        "customers": customers,
        "products": products,
        "shop_orders": orders,
        "order_items": items,
        "payments": payments,
        "support_tickets": tickets,
    }


@pytest.fixture(scope="module")
def wh(spark):
    raw = {name: spark.createDataFrame(rows, FEEDS[name].schema) for name, rows in _rows().items()}
    return Warehouse.from_raw(raw, start=dt.date(2025, 1, 29))


def _series(wh, kpi, grain):
    rows = kpis.kpi_series(wh.history(kpi), kpi).where(F.col("grain") == grain).orderBy("period_start")
    return [r["value"] for r in rows.collect()]


def test_row_counts_drop_what_falls_outside(wh):
    assert wh.dim_customer.count() == 2
    assert wh.fact_order_items.count() == 6
    assert wh.fact_payments.count() == 5
    assert wh.fact_support_tickets.count() == 3


def test_country_keys_reserve_all(wh):
    rows = wh.lookup_table("country").orderBy("country_key").collect()
    assert [(r.country_key, r.country_code) for r in rows] == [(1, "all"), (2, "DE"), (3, "US")]


def test_periods_are_clipped(wh):
    cal = wh.period_calendar
    weeks = [(r.period_start, r.period_end) for r in cal.where("grain = 'week'").orderBy("period_start").collect()]
    months = [(r.period_start, r.period_end) for r in cal.where("grain = 'month'").orderBy("period_start").collect()]
    assert weeks == [(D("2025-01-29"), D("2025-02-02")), (D("2025-02-03"), D("2025-02-04"))]
    assert months == [(D("2025-01-29"), D("2025-01-31")), (D("2025-02-01"), D("2025-02-04"))]


def test_net_revenue_at_each_grain(wh):
    assert _series(wh, "net_revenue", "day") == [230, 0, 0, 190, 0, 70, 0]
    assert _series(wh, "net_revenue", "week") == [420, 70]
    assert _series(wh, "net_revenue", "month") == [230, 260]


def test_totals(wh):
    assert sum(_series(wh, "gross_revenue", "day")) == 520
    assert sum(_series(wh, "payments_collected", "day")) == 490
    assert sum(_series(wh, "refund_amount", "day")) == 100
    assert sum(_series(wh, "ticket_count", "day")) == 3
    assert sum(_series(wh, "open_ticket_count", "day")) == 2


def test_completed_orders_do_not_add_over_categories(wh):
    assert sum(_series(wh, "completed_orders", "day")) == 3
    by_category = metrics.fact_query(
        wh, metrics.MetricRequest("completed_orders", dimensions=("category",), aggregate_over_time=True)
    )
    assert sum(r.value for r in by_category.collect()) == 4


def test_average_order_value_uses_its_own_period(wh):
    assert _series(wh, "avg_order_value", "week") == [210, 70]
    total = metrics.kpi_query(wh, metrics.MetricRequest("avg_order_value", aggregate_over_time=True))
    assert total.collect()[0].value == pytest.approx(163.33)


def test_best_sellers_break_ties_by_name(wh):
    rows = reports.best_selling_products(wh).collect()
    assert [(r.product_name, r.value) for r in rows] == [("cable", 7), ("widget", 7)]


def test_window_tests_period_start_on_kpis_and_row_date_on_facts(wh):
    req = metrics.MetricRequest("net_revenue", grain="week", trailing_days=4, aggregate_over_time=True)
    assert metrics.kpi_query(wh, req).collect()[0].value == 70
    assert metrics.fact_query(wh, req).collect()[0].value == 260


def test_period_comparisons(wh):
    week = metrics.compare_periods(wh, "net_revenue", "week").collect()[0]
    assert (week.current_value, week.previous_value, week.delta_value, week.delta_pct) == (70, 420, -350, -83.33)
    month = metrics.compare_periods(wh, "net_revenue", "month").collect()[0]
    assert (month.current_value, month.previous_value, month.delta_value, month.delta_pct) == (260, 230, 30, 13.04)
    day = metrics.compare_periods(wh, "new_customers", "day").collect()[0]
    assert (day.current_value, day.previous_value, day.delta_pct) == (0, 0, None)


def test_payments_by_method_yesterday(wh):
    rows = reports.payments_by_method_yesterday(wh).collect()
    assert [(r.payment_method_name, r.payments_collected) for r in rows] == [("card", 70.0)]


def test_empty_window_total_is_null(wh):
    req = metrics.MetricRequest("net_revenue", trailing_days=3, aggregate_over_time=True, as_of=dt.date(2020, 1, 1))
    assert metrics.kpi_query(wh, req).collect()[0].value is None
