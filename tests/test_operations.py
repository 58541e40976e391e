"""Ticket backlog and payment settlement against brute force in pandas."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from martlet import jobs
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import read_feed
from tests.conftest import assert_frames_match


def test_ticket_backlog_matches_day_by_day_replay(spark, sf_dir):
    got = jobs.ticket_backlog(spark, sf_dir).toPandas()
    raw = read_feed(spark, sf_dir, "support_tickets").toPandas().drop_duplicates(["ticket_id", "updated_at"])
    raw["day"] = pd.to_datetime(raw["updated_at"], utc=True).dt.date
    raw = raw.sort_values(["ticket_id", "updated_at"])
    days = sorted(Warehouse.from_feeds(spark, sf_dir).dim_date.toPandas()["full_date"])
    rows = []
    for d in days:
        seen = raw[raw["day"] <= d]
        last = seen.groupby("ticket_id").tail(1)
        rows.append((d, int(last["ticket_status"].isin(["open", "pending_customer"]).sum())))
    expected = pd.DataFrame(rows, columns=["kpi_date", "open_tickets"])
    assert_frames_match(got, expected)


def test_payment_reconciliation_matches_per_order_sums(spark, sf_dir):
    got = jobs.payment_reconciliation(spark, sf_dir).toPandas()
    wh = Warehouse.from_feeds(spark, sf_dir)
    lines = wh.fact_order_items.toPandas()
    lines = lines[lines["order_status"] == "completed"]
    due = lines.groupby(["order_id", "order_date"])["net_revenue"].sum().reset_index()
    due["due"] = due["net_revenue"].map(lambda v: Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP))
    pays = wh.kept["payments"].toPandas()
    paid = pays[pays["payment_status"] == "paid"].groupby("order_id")["payment_amount"].sum()
    refunded = pays[pays["payment_status"] == "refunded"].groupby("order_id")["payment_amount"].sum()
    due["paid"] = due["order_id"].map(paid)
    due["collected"] = due["paid"].fillna(Decimal(0)) - due["order_id"].map(refunded).fillna(Decimal(0))
    due["month"] = due["order_date"].map(lambda d: d.replace(day=1))
    has_paid = due["paid"].notna()
    rows = []
    for month, g in due.groupby("month"):
        hp = g["paid"].notna()
        rows.append(
            (
                month,
                len(g),
                int((hp & (g["collected"] == g["due"])).sum()),
                int((hp & (g["collected"] < g["due"])).sum()),
                int((hp & (g["collected"] > g["due"])).sum()),
                int((~hp).sum()),
                float(sum(g["due"])),
                float(sum(g["collected"])),
                float(sum(g["collected"]) - sum(g["due"])),
            )
        )
    expected = pd.DataFrame(
        rows,
        columns=["month", "orders", "settled", "short", "over", "unpaid", "net_revenue", "collected", "difference"],
    )
    assert has_paid.any()
    assert_frames_match(got, expected, abs_=0.0051)


def test_customer_cohorts_match_pandas(spark, sf_dir):
    got = jobs.customer_cohort_revenue(spark, sf_dir).toPandas()
    wh = Warehouse.from_feeds(spark, sf_dir)
    lines = wh.fact_order_items.toPandas()
    lines = lines[lines["order_status"] == "completed"]
    cust = wh.dim_customer.toPandas()[["customer_id", "signup_date"]]
    df = lines.merge(cust, on="customer_id")
    df["cohort_month"] = df["signup_date"].map(lambda d: d.replace(day=1))
    df["order_month"] = df["order_date"].map(lambda d: d.replace(day=1))
    rows = []
    for (cohort, month), g in df.groupby(["cohort_month", "order_month"]):
        months = (month.year - cohort.year) * 12 + month.month - cohort.month
        total = sum(g["net_revenue"])
        rows.append((cohort, month, months, g["customer_id"].nunique(), g["order_id"].nunique(), float(total)))
    expected = pd.DataFrame(
        rows, columns=["cohort_month", "order_month", "months_since_signup", "customers", "orders", "net_revenue"]
    )
    assert_frames_match(got, expected, abs_=0.0051)
