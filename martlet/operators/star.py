"""Entity dimensions and transaction facts of the star schema.

All inputs are kept current rows (see :mod:`martlet.operators.ingest`).  Labels
are carried byte for byte: this layer never trims or re-cases a value, so a
dirty label stays visible in every breakdown (and in the label-variant audit).

Joins and scale:

* Orders are joined to customers *before* lines are joined to orders.  The hot
  reseller account then meets the customer table once per order instead of
  once per line.
* Lines and payments meet orders on ``order_id``.  They are already partitioned
  on it from the removal of copies, so only the orders are shuffled.
* Lines meet products on ``product_id`` (one product holds a large share of
  lines).  The product side is the catalogue; adaptive execution broadcasts
  it when its measured size is under the broadcast threshold and otherwise
  splits the hot product's partition (skew join).
* ``order_last`` lets lines meet products first, while they are still narrow: a
  build reads lines back from storage, where no earlier shuffle by order helps.
  The lines of an order then also end up side by side, for whoever counts orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.calendar import in_calendar

REVENUE = T.DecimalType(24, 4)


def dim_customer(kept_customers: DataFrame, start: Column, end: Column) -> DataFrame:
    """Customers whose signup date lies in the calendar, current state only."""
    return kept_customers.where(in_calendar(F.col("signup_date"), start, end)).select(
        "customer_id",
        "signup_date",
        "country",
        "segment",
        F.col("status").alias("customer_status"),
    )


def dim_product(kept_products: DataFrame, start: Column, end: Column) -> DataFrame:
    """Products whose creation date lies in the calendar, current state only."""
    return kept_products.where(in_calendar(F.col("created_date"), start, end)).select(
        "product_id",
        "created_date",
        "product_name",
        "category",
        "brand",
        "base_price",
        "product_status",
    )


def gross_revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity * unit_price, exact (null when the price is null)."""
    return (quantity.cast("decimal(10,0)") * unit_price).cast(REVENUE)


def net_revenue(gross: Column, discount_rate: Column) -> Column:
    """gross * (1 - discount_rate), exact to the fourth decimal."""
    return (gross * (F.lit(1).cast("decimal(1,0)") - discount_rate)).cast(REVENUE)


def with_revenue(lines: DataFrame) -> DataFrame:
    """``lines`` with their gross and net revenue as last columns."""
    gross = gross_revenue(F.col("quantity"), F.col("unit_price"))
    return lines.select("*", gross.alias("gross_revenue"), net_revenue(gross, F.col("discount_rate")).alias("net_revenue"))


def fact_order_items(
    kept_items: DataFrame,
    kept_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start: Column,
    end: Column,
    order_last: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per valid order line, with order, customer and product attributes.

    A line is valid when its order is a kept order dated in the calendar, the
    order's customer is in ``customers`` (dim_customer) and its product is in
    ``products`` (dim_product).  Every order status is kept.  Lines meet orders in
    ``partitions`` tasks, by default as many as the session sets.
    """
    orders = kept_orders.where(in_calendar(F.col("order_date"), start, end)).select(
        "order_id", "customer_id", "order_date", "channel", "shipment_mode", "order_status"
    )
    orders = orders.join(customers.select("customer_id", "country", "segment"), "customer_id")
    orders = orders.repartition(partitions, "order_id") if partitions else orders
    lines = kept_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_rate"
    )
    sides = [(orders, "order_id"), (products.select("product_id", "category", "brand"), "product_id")]
    for side, key in reversed(sides) if order_last else sides:
        lines = lines.join(side, key)
    lines = lines.select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "country",
        "segment",
        "category",
        "brand",
        "channel",
        "shipment_mode",
        "order_status",
        "quantity",
        "unit_price",
        "discount_rate",
    )
    return with_revenue(lines)


def fact_payments(
    kept_payments: DataFrame,
    kept_orders: DataFrame,
    customers: DataFrame,
    start: Column,
    end: Column,
) -> DataFrame:
    """One row per valid payment dated in the calendar, with the paying customer.

    The payment's order must be a kept order (dated anywhere) whose customer
    is in dim_customer.  Failed attempts are kept as their own rows.
    """
    orders = kept_orders.select("order_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    pays = kept_payments.where(in_calendar(F.col("payment_date"), start, end))
    return pays.join(orders, "order_id").select(
        "payment_id",
        "order_id",
        "payment_date",
        "customer_id",
        "payment_method",
        "payment_amount",
        "payment_status",
    )


def fact_support_tickets(
    kept_tickets: DataFrame, customers: DataFrame, start: Column, end: Column
) -> DataFrame:
    """One row per current ticket opened in the calendar by a dim_customer customer.

    ``order_id`` passes through unchecked: it may be null, dangling, or belong
    to another customer.
    """
    tickets = kept_tickets.where(in_calendar(F.col("created_date"), start, end))
    return tickets.join(customers.select("customer_id", "country", "segment"), "customer_id").select(
        "ticket_id",
        "created_date",
        "customer_id",
        "order_id",
        "country",
        "segment",
        "ticket_type",
        "priority",
        "ticket_status",
    )


# Reference SQL (DuckDB): entity dimensions and transaction facts as common
# table expressions over the kept current rows and the calendar.
STAR_SQL = """
dim_customer AS (
  SELECT customer_id, signup_date, country, segment, status AS customer_status
  FROM kept_customers WHERE signup_date BETWEEN (SELECT cal_start FROM cal) AND (SELECT cal_end FROM cal)),
dim_product AS (
  SELECT product_id, created_date, product_name, category, brand, base_price, product_status
  FROM kept_products WHERE created_date BETWEEN (SELECT cal_start FROM cal) AND (SELECT cal_end FROM cal)),
fact_order_items AS (
  SELECT i.order_item_id, i.order_id, o.order_date, o.customer_id, i.product_id, c.country, c.segment,
         p.category, p.brand, o.channel, o.shipment_mode, o.order_status, i.quantity, i.unit_price,
         i.discount_rate,
         CAST(i.quantity * i.unit_price AS DECIMAL(24,4)) AS gross_revenue,
         CAST(i.quantity * i.unit_price * (1 - i.discount_rate) AS DECIMAL(24,4)) AS net_revenue
  FROM kept_order_items i
  JOIN kept_shop_orders o ON o.order_id = i.order_id AND o.order_date BETWEEN (SELECT cal_start FROM cal) AND (SELECT cal_end FROM cal)
  JOIN dim_customer c ON c.customer_id = o.customer_id
  JOIN dim_product p ON p.product_id = i.product_id),
fact_payments AS (
  SELECT p.payment_id, p.order_id, p.payment_date, o.customer_id, p.payment_method, p.payment_amount,
         p.payment_status
  FROM kept_payments p
  JOIN kept_shop_orders o ON o.order_id = p.order_id
  WHERE p.payment_date BETWEEN (SELECT cal_start FROM cal) AND (SELECT cal_end FROM cal)
    AND o.customer_id IN (SELECT customer_id FROM dim_customer)),
fact_support_tickets AS (
  SELECT t.ticket_id, t.created_date, t.customer_id, t.order_id, c.country, c.segment, t.ticket_type,
         t.priority, t.ticket_status
  FROM kept_support_tickets t
  JOIN dim_customer c ON c.customer_id = t.customer_id
  WHERE t.created_date BETWEEN (SELECT cal_start FROM cal) AND (SELECT cal_end FROM cal))
"""

DIM_CUSTOMER_SQL = "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = "SELECT * FROM dim_product"
FACT_ORDER_ITEMS_SQL = "SELECT * FROM fact_order_items"
FACT_PAYMENTS_SQL = "SELECT * FROM fact_payments"
FACT_SUPPORT_TICKETS_SQL = "SELECT * FROM fact_support_tickets"
