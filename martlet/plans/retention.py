"""How likely each customer is to order within the next 90 days.

Customers with as many orders and as long a membership form a group, and a group's
probability is the share of it that ordered in the 90 days after earlier dates.
Four such dates, 90 days apart, cover a year, so that every season counts.

Order lines become one row per order, and these one row per customer with counts for
each date, so a customer with very many orders is summed up before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import kpis
from martlet.plans.warehouse import Warehouse

HORIZON = 90  # days that a probability is for
LEARN_FROM = 4  # earlier dates that it is learned from
MAX_ORDERS = 15  # customers with more orders form one group
PRIOR = 20  # customers' worth of the overall share that each group starts with


def _customers_at_dates(wh: Warehouse) -> DataFrame:
    """Each customer at the anchor and at dates 90, 180, ... days before it, from the signup on.

    ``step`` numbers the dates from 0, the anchor; ``bought`` tells whether an order
    followed within the horizon (null at the anchor).
    """
    steps = range(LEARN_FROM + 2)
    orders = kpis.completed_lines(wh.fact_order_items).select("customer_id", "order_id", "order_date").distinct()
    # An order made i spans before the anchor is known at every step up to i.
    orders = orders.withColumn("span", F.floor(F.datediff(wh.anchor, "order_date") / HORIZON))
    counts = orders.groupBy("customer_id").agg(*[F.count_if(F.col("span") >= i).alias(f"by_{i}") for i in steps])
    known = [F.coalesce(F.col(f"by_{i}"), F.lit(0)) for i in steps]
    at_step = [
        F.struct(F.lit(i).alias("step"), known[i].alias("orders"), (known[i - 1] > known[i] if i else F.lit(None).cast("boolean")).alias("bought"))
        for i in steps
    ]
    rows = wh.dim_customer.select("customer_id", "signup_date").join(counts, "customer_id", "left")
    rows = rows.select("customer_id", "signup_date", F.inline(F.array(*at_step)))
    return rows.withColumn("as_of", F.date_sub(wh.anchor, F.col("step") * HORIZON)).where(F.col("signup_date") <= F.col("as_of"))


def purchase_forecast(wh: Warehouse) -> DataFrame:
    """as_of, customer_id, probability and what happened, for the anchor and for 90 days before it.

    Probabilities use only what was known at ``as_of``.  Without any earlier customer they are 0.5.
    """
    # Memberships of up to 90 days, 180 days, 360 days and so on.
    spans = F.greatest(F.datediff("as_of", "signup_date"), F.lit(1)) / HORIZON
    tenure = F.greatest(F.ceil(F.log2(spans)), F.lit(0)).cast("int")
    rows = _customers_at_dates(wh).withColumns({"tenure": tenure, "group_orders": F.least("orders", F.lit(MAX_ORDERS))})
    group = ["step", "tenure", "group_orders"]

    seen = rows.where("step > 0").groupBy(*group).agg(F.count_if("bought").alias("buyers"), F.count("*").alias("customers"))
    # What a date learns from are the dates before it, whose horizon had passed by then.
    taught = seen.withColumn("step", F.explode(F.sequence(F.col("step") - LEARN_FROM, F.col("step") - 1))).where("step in (0, 1)")
    overall = taught.groupBy("step").agg((F.sum("buyers") / F.sum("customers")).alias("share"))
    groups = taught.groupBy(*group).agg(F.sum("buyers").alias("buyers"), F.sum("customers").alias("customers"))

    asked = rows.where("step <= 1").join(groups, group, "left").join(overall, "step", "left")
    share = F.coalesce("share", F.lit(0.5))
    buyers, customers = (F.coalesce(c, F.lit(0)) for c in ("buyers", "customers"))
    return asked.select("as_of", "customer_id", ((buyers + PRIOR * share) / (customers + PRIOR)).alias("probability"), "bought")
