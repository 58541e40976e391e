"""Drill-down views: fact rows with their keys resolved to labels and dates.

Each view starts from one fact and adds the calendar attributes of its
business date and the descriptive attributes of the entities it refers to, so
an analyst can slice and filter without writing the joins.  The calendar and
KPI dimensions are bounded (days, seventeen KPIs) and broadcast; entity
dimensions are joined by key and left to adaptive execution, which
broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import star
from martlet.plans.warehouse import Warehouse

SUBJECTS = ("sales", "payments", "tickets", "kpis")


def _dates(wh: Warehouse, prefix: str) -> DataFrame:
    return wh.dim_date.select(
        F.col("full_date").alias(f"{prefix}_date"),
        F.col("date_key").alias(f"{prefix}_date_key"),
        F.col("year").alias(f"{prefix}_year"),
        F.col("month").alias(f"{prefix}_month"),
        F.col("day").alias(f"{prefix}_day"),
    )


def sales(wh: Warehouse) -> DataFrame:
    """Order lines with date parts, product and customer attributes.

    Lines travel to their customers and products without what these bring along and
    without what can be worked out at the end.
    """
    dates, keys = _dates(wh, "order"), ["customer_id", "product_id", "order_date"]
    fact = [c for c in wh.fact_order_items.columns if c not in keys]
    from_dims = ("country", "segment", "category", "brand", "gross_revenue", "net_revenue")
    lines = wh.fact_order_items.drop(*from_dims)
    lines = lines.join(wh.dim_customer, "customer_id").join(wh.dim_product.drop("created_date"), "product_id")
    attributes = ("product_name", "base_price", "product_status", "signup_date", "customer_status")
    return star.with_revenue(lines).join(dates, "order_date").select(*keys, *fact, *dates.columns[1:], *attributes)


def payments(wh: Warehouse) -> DataFrame:
    """Payments with date parts and the paying customer's attributes."""
    customers = wh.dim_customer.select("customer_id", "country", "segment", "customer_status")
    return wh.fact_payments.join(_dates(wh, "payment"), "payment_date").join(customers, "customer_id")


def tickets(wh: Warehouse) -> DataFrame:
    """Tickets with date parts and the opening customer's status."""
    customers = wh.dim_customer.select("customer_id", "customer_status")
    return wh.fact_support_tickets.join(_dates(wh, "created"), "created_date").join(
        customers, "customer_id"
    )


def kpis(wh: Warehouse) -> DataFrame:
    """Daily KPI rows with the KPI's key and description and date parts."""
    daily = wh.fact_daily_kpis
    dates = _dates(wh, "kpi").withColumnRenamed("kpi_date_key", "date_key")
    return daily.join(dates, "date_key").join(F.broadcast(wh.dim_kpi), "kpi_name")


def drilldown(wh: Warehouse, subject: str = "sales") -> DataFrame:
    if subject not in SUBJECTS:
        raise ValueError(f"subject must be one of {SUBJECTS}")
    return {"sales": sales, "payments": payments, "tickets": tickets, "kpis": kpis}[subject](wh)
