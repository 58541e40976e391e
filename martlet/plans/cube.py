"""Monthly sales for every combination of country, segment, category and channel.

Sums add up over all dimensions, distinct orders and customers do not.  The cube
is still computed without a distinct count over lines, because of what an order
fixes: it has one customer, and thereby one country and segment, and one channel.

1. Lines are shuffled once, by month and customer, so that all lines of an order and
   of a buyer lie together.  There one line stands for each order and each buyer, for
   every way to keep or drop category and channel (``_firsts``).
2. From then on everything is additive: lines are summed up per combination of the
   four labels, and these few rows per subset of the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators import kpis

DIMENSIONS = ("country", "segment", "category", "channel")
SUMS = ("gross_revenue", "net_revenue", "items_sold")
COUNTS = ("completed_orders", "buyers")


def _levels(rows: DataFrame, dims: tuple[str, str]) -> DataFrame:
    """Every row four times: with both ``dims``, either one, or none of them.

    ``by_<dim>`` tells whether a dimension is kept; one that is dropped is null.
    """
    masks = F.array(*[F.struct(*[F.lit(bool(m >> i & 1)).alias(f"by_{d}") for i, d in enumerate(dims)]) for m in range(4)])
    out = rows.select("*", F.inline(masks))
    return out.withColumns({d: F.when(F.col(f"by_{d}"), F.col(d)) for d in dims})


# What is counted -> labels within which it counts once.  An order has one channel.
FIRSTS = {
    "orders": ("order_id",),
    "orders_by_category": ("order_id", "category"),
    "buyers_all": (),
    "buyers_by_category": ("category",),
    "buyers_by_both": ("category", "channel"),
    "buyers_by_channel": ("channel",),
}


def _firsts(lines: DataFrame) -> DataFrame:
    """``lines`` with a 1 in each column of FIRSTS on one line of what it counts, and 0 on the others."""
    order = {"orders": ("category",), "buyers_all": ("category", "channel"), "buyers_by_category": ("channel",)}
    for name, labels in FIRSTS.items():
        same = Window.partitionBy("month", "customer_id", *labels).orderBy(*order.get(name, labels[-1:]))
        lines = lines.withColumn(name, (F.row_number().over(same) == 1).cast("int"))
    return lines


def _label(dim: str) -> Column:
    return F.when(F.col(f"by_{dim}"), F.col(dim)).otherwise("all").alias(dim)


def sales_cube(fact_items: DataFrame) -> DataFrame:
    """Completed sales per month and each of the 16 subsets of the four dimensions.

    ``grouped_by`` names the subset, comma-joined; dimensions outside it read 'all'.
    So a label that really is 'all' or null stays apart from a subtotal.
    """
    lines = kpis.completed_lines(fact_items).withColumn("month", F.trunc("order_date", "month"))
    placed = _firsts(lines.repartition("month", "customer_id"))
    names = {"gross_revenue": "gross_revenue", "net_revenue": "net_revenue", "quantity": "items_sold"} | {c: c for c in FIRSTS}
    combined = placed.groupBy("month", *DIMENSIONS).agg(*[F.sum(c).alias(n) for c, n in names.items()])

    kept = ["month", "country", "segment", "category", "channel", "by_category", "by_channel"]
    category, channel = F.col("by_category"), F.col("by_channel")
    orders = F.when(category, F.col("orders_by_category")).otherwise(F.col("orders"))
    buyers = F.when(category & channel, F.col("buyers_by_both")).when(category, F.col("buyers_by_category"))
    buyers = buyers.when(channel, F.col("buyers_by_channel")).otherwise(F.col("buyers_all"))
    groups = _levels(combined, ("category", "channel")).select(*kept, *SUMS, orders.alias("completed_orders"), buyers.alias("buyers"))

    by = [*kept, "by_country", "by_segment"]
    cube = _levels(groups, ("country", "segment")).groupBy(*by).agg(*[F.sum(c).alias(c) for c in (*SUMS, *COUNTS)])
    return cube.select(
        "month",
        F.concat_ws(",", *[F.when(F.col(f"by_{d}"), F.lit(d)) for d in DIMENSIONS]).alias("grouped_by"),
        *map(_label, DIMENSIONS),
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        *[F.col(c).cast("bigint").alias(c) for c in ("items_sold", *COUNTS)],
    )


# Reference SQL (DuckDB): distinct counts straight from the lines at every level.
SALES_CUBE_SQL = """
SELECT month,
       concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS grouped_by,
       CASE WHEN grouping(country) = 0 THEN country ELSE 'all' END AS country,
       CASE WHEN grouping(segment) = 0 THEN segment ELSE 'all' END AS segment,
       CASE WHEN grouping(category) = 0 THEN category ELSE 'all' END AS category,
       CASE WHEN grouping(channel) = 0 THEN channel ELSE 'all' END AS channel,
       CAST(sum(gross_revenue) AS DOUBLE) AS gross_revenue, CAST(sum(net_revenue) AS DOUBLE) AS net_revenue,
       CAST(sum(quantity) AS BIGINT) AS items_sold, count(DISTINCT order_id) AS completed_orders, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_order_items WHERE order_status = 'completed')
GROUP BY month, CUBE (country, segment, category, channel)
"""
