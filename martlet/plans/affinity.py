"""Products bought together in one order, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import kpis

#: Products of one order that one task pairs with the rest of it; larger orders are split.
PART_PRODUCTS = 500


def product_affinity(fact_items: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """One row per pair of different products that some completed order holds together.

    Returns product_a < product_b, orders_together, orders_a, orders_b and lift:
    how many times more often they meet than if orders were filled by chance.  All
    pairs count exactly.  Only orders with two products or more are paired, and the
    first side of a very large order is dealt to several tasks.
    """
    baskets = kpis.completed_lines(fact_items).select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("products"))
    single = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    parts = F.ceil(F.col("products") / part_products).cast("int")
    paired = baskets.join(sizes.where("products > 1"), "order_id").withColumn("parts", parts)

    a = paired.select("order_id", F.pmod(F.hash("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    b = paired.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    together = a.join(b, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together")
    )
    total = sizes.agg(F.count("*")).scalar()
    return (
        together.join(single.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


PRODUCT_AFFINITY_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM fact_order_items WHERE order_status = 'completed')
         / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE order_status = 'completed') a
JOIN (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE order_status = 'completed') b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM fact_order_items WHERE order_status = 'completed' GROUP BY 1) na ON na.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM fact_order_items WHERE order_status = 'completed' GROUP BY 1) nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
