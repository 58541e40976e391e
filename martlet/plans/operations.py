"""Operational follow-ups: ticket backlog, payment settlement and customer cohorts.

* :func:`ticket_backlog` - tickets still waiting at the end of each calendar
  day, from the ticket change log.  Unlike ``open_ticket_count`` (tickets
  opened in a period that are open *now*), this is the backlog as it stood on
  each day.
* :func:`payment_reconciliation` - per order month, how many completed orders
  were paid exactly, short, over or not at all, and the amounts involved.
* :func:`customer_cohort_revenue` - revenue, buyers and orders per signup
  cohort and order month.

All three reduce rows to small per-day, per-order or per-customer aggregates
before anything global happens; the only un-partitioned window runs over one
row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.values import cents
from martlet.operators import kpis
from martlet.operators.audits import utc_date
from martlet.plans.warehouse import Warehouse

# Ticket statuses that count as waiting for the support team or the customer.
BACKLOG_STATUSES = ("open", "pending_customer")


def ticket_backlog(raw_tickets: DataFrame, days: DataFrame) -> DataFrame:
    """Tickets in a backlog status at the end of each day of ``days``.

    Each delivered version of a ticket (copies once) holds from its update
    day until the ticket's next version.  A version in a backlog status adds
    one on its first day and removes one on the day the next version takes
    over; the running sum of those changes is the backlog.  Versions are
    ordered within each ticket only, so no task sees more than one ticket's
    history.
    """
    versions = raw_tickets.select("ticket_id", "updated_at", "ticket_status").dropDuplicates(
        ["ticket_id", "updated_at"]
    )
    w = Window.partitionBy("ticket_id").orderBy("updated_at")
    spans = versions.select(
        utc_date(F.col("updated_at")).alias("start_day"),
        utc_date(F.lead("updated_at").over(w)).alias("end_day"),
        F.col("ticket_status").isin(*BACKLOG_STATUSES).alias("waiting"),
    ).where("waiting")
    changes = spans.select(F.col("start_day").alias("day"), F.lit(1).alias("change")).unionByName(
        spans.where(F.col("end_day").isNotNull()).select(F.col("end_day").alias("day"), F.lit(-1).alias("change"))
    )
    calendar_days = days.select(F.col("full_date").alias("day"), F.lit(0).alias("change"))
    per_day = changes.unionByName(calendar_days).groupBy("day").agg(F.sum("change").alias("change"))
    # One row per day: the running total needs a single ordered pass.
    running = per_day.select(
        "day",
        F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("backlog"),
    )
    return running.join(calendar_days.select("day"), "day", "left_semi").select(
        F.col("day").alias("kpi_date"), F.col("backlog").cast("bigint").alias("open_tickets")
    )


def payment_reconciliation(wh: Warehouse) -> DataFrame:
    """Settlement of completed orders per order month.

    An order's due amount is its completed net revenue rounded to cents; its
    settled amount is paid minus refunded over all its kept payments, of any
    date.  Columns: month, orders, settled (paid exactly), short, over,
    unpaid (no paid payment), net_revenue, collected and difference
    (collected - net revenue).
    """
    due = (
        kpis.completed_lines(wh.fact_order_items)
        .groupBy("order_id", "order_date")
        .agg(F.round(F.sum("net_revenue"), 2).alias("due"))
    )
    status = F.col("payment_status")
    paid = wh.kept["payments"].groupBy("order_id").agg(
        F.sum(F.when(status == "paid", F.col("payment_amount"))).alias("paid"),
        F.sum(F.when(status == "refunded", F.col("payment_amount"))).alias("refunded"),
    )
    orders = due.join(paid, "order_id", "left").select(
        F.trunc("order_date", "month").alias("month"),
        "due",
        F.col("paid"),
        (F.coalesce(F.col("paid"), F.lit(0)) - F.coalesce(F.col("refunded"), F.lit(0))).alias("collected"),
    )
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("paid").isNotNull() & (F.col("collected") == F.col("due"))).alias("settled"),
        F.count_if(F.col("paid").isNotNull() & (F.col("collected") < F.col("due"))).alias("short"),
        F.count_if(F.col("paid").isNotNull() & (F.col("collected") > F.col("due"))).alias("over"),
        F.count_if(F.col("paid").isNull()).alias("unpaid"),
        cents(F.sum("due")).alias("net_revenue"),
        cents(F.sum("collected")).alias("collected"),
        cents(F.sum("collected") - F.sum("due")).alias("difference"),
    )


def customer_cohort_revenue(wh: Warehouse) -> DataFrame:
    """Completed net revenue per signup-month cohort and order month.

    Lines are first reduced to one row per (customer, order month), so a customer
    with a very large share of orders is a handful of rows by the time it meets the
    customer dimension.  One line of each order is marked, so orders are summed up too.
    Columns: cohort_month, order_month, months_since_signup, customers
    (distinct buyers), orders, net_revenue.
    """
    lines = kpis.with_order_marks(wh.lines_by_order)
    per_customer = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum(kpis.ORDER_MARK).alias("orders"), F.sum("net_revenue").alias("net_revenue")
    )
    cohorts = wh.dim_customer.select("customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    joined = per_customer.join(cohorts, "customer_id")
    out = joined.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return out.select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_signup"),
        "customers",
        "orders",
        cents(F.col("net_revenue")).alias("net_revenue"),
    )
