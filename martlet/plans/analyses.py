"""Analyst questions over completed sales, answered from ``fact_order_items``.

All revenue here is completed net revenue; labels are byte exact and a null
label is its own group.  Ranked results sort on exact sums and break ties on
the label, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.values import cents
from martlet.operators import kpis
from martlet.plans.warehouse import Warehouse


def revenue_by_category_ranked(wh: Warehouse) -> DataFrame:
    """All-time net revenue per category, with rank 1 for the largest."""
    sums = kpis.completed_lines(wh.fact_order_items).groupBy(
        F.col("category").alias("category_name")
    ).agg(cents(F.sum("net_revenue")).alias("net_revenue"))
    # One row per category: the ranking window sees only the grouped result.
    w = Window.orderBy(F.desc("net_revenue"), F.asc_nulls_last("category_name"))
    return sums.select(
        "category_name", "net_revenue", F.row_number().over(w).cast("int").alias("rank")
    )


def revenue_by_shipment_mode(wh: Warehouse) -> DataFrame:
    """All-time net revenue per shipment mode; digital orders form the null group."""
    return kpis.completed_lines(wh.fact_order_items).groupBy(
        F.col("shipment_mode").alias("shipment_mode_name")
    ).agg(cents(F.sum("net_revenue")).alias("net_revenue"))


def top_customers_by_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most net revenue, ranked 1 to n."""
    sums = kpis.completed_lines(wh.fact_order_items).groupBy("customer_id").agg(
        F.sum("net_revenue").alias("total")
    )
    top = sums.orderBy(F.desc("total"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("total"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        cents(F.col("total")).alias("net_revenue"),
    )


def avg_discount_by_category(wh: Warehouse) -> DataFrame:
    """Unweighted mean discount rate per category over completed lines."""
    return kpis.completed_lines(wh.fact_order_items).groupBy(
        F.col("category").alias("category_name")
    ).agg(
        (F.sum("discount_rate").cast("double") / F.count("discount_rate")).alias("avg_discount_rate"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_brand_this_month(wh: Warehouse) -> DataFrame:
    """The brand with the most net revenue from the anchor month's first day to the anchor."""
    first = F.trunc(wh.anchor, "month")
    lines = kpis.completed_lines(wh.dated("fact_order_items", first, wh.anchor)).where(
        F.col("order_date").between(first, wh.anchor)
        & F.col("brand").isNotNull()
    )
    sums = lines.groupBy(F.col("brand").alias("brand_name")).agg(F.sum("net_revenue").alias("total"))
    return (
        sums.orderBy(F.desc("total"), F.asc("brand_name"))
        .limit(1)
        .select("brand_name", cents(F.col("total")).alias("net_revenue"))
    )


# Reference SQL (DuckDB) for the analyst questions, over the warehouse's
# reference expressions.
REVENUE_BY_CATEGORY_RANKED_SQL = """
SELECT category AS category_name, round(sum(net_revenue), 2)::DOUBLE AS net_revenue,
       CAST(row_number() OVER (ORDER BY round(sum(net_revenue), 2) DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM fact_order_items WHERE order_status = 'completed' GROUP BY category
"""

REVENUE_BY_SHIPMENT_MODE_SQL = """
SELECT shipment_mode AS shipment_mode_name, round(sum(net_revenue), 2)::DOUBLE AS net_revenue
FROM fact_order_items WHERE order_status = 'completed' GROUP BY shipment_mode
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id,
       round(total, 2)::DOUBLE AS net_revenue
FROM (SELECT customer_id, sum(net_revenue) AS total FROM fact_order_items WHERE order_status = 'completed'
      GROUP BY customer_id ORDER BY total DESC, customer_id LIMIT 10)
"""

AVG_DISCOUNT_BY_CATEGORY_SQL = """
SELECT category AS category_name, avg(CAST(discount_rate AS DOUBLE)) AS avg_discount_rate, count(*) AS lines
FROM fact_order_items WHERE order_status = 'completed' GROUP BY category
"""

TOP_BRAND_THIS_MONTH_SQL = """
SELECT brand AS brand_name, round(sum(net_revenue), 2)::DOUBLE AS net_revenue
FROM fact_order_items
WHERE order_status = 'completed' AND brand IS NOT NULL
  AND order_date BETWEEN CAST(date_trunc('month', (SELECT cal_end FROM cal)) AS DATE) AND (SELECT cal_end FROM cal)
GROUP BY brand ORDER BY sum(net_revenue) DESC, brand LIMIT 1
"""
