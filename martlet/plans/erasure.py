"""Erase customers from a stored warehouse while revenue and KPI history stay as reported.

The customers' own records go; orders, tickets and facts stay and lose only the
reference to them.  The outcome is a store of its own that holds a single, whole
build: readers who switch to it see every table erased at once, and no earlier build
with the erased ids comes along.  The old store is left alone.  Whoever owns its
folder removes it after the switch, together with the raw feeds' rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import ingest
from martlet.plans.store import FACT_MONTHS, HISTORY, VERSIONS, WarehouseStore, write_all
from martlet.plans.warehouse import WAREHOUSE_TABLES
from martlet.sources.feeds import FEEDS

# Tables whose rows describe a customer, and tables whose rows refer to one.
DELETED = (f"{VERSIONS}/customers", "dim_customer")
MASKED = (f"{VERSIONS}/shop_orders", f"{VERSIONS}/support_tickets", *FACT_MONTHS)


# A list of up to so many ids (about 200 MB) goes whole to every executor, and no table is shuffled to look for them.
SENT_WHOLE = 5_000_000


def suspended_customers(customers: DataFrame) -> DataFrame:
    """The ids of customers whose status is exactly 'suspended'."""
    return customers.where(F.col("status") == "suspended").select("customer_id")


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``erased``, true where their customer is one of ``ids``."""
    return rows.join(ids.withColumn("erased", F.lit(True)), "customer_id", "left").select(
        *rows.columns, F.coalesce("erased", F.lit(False)).alias("erased")
    )


def _feed_of(table: str) -> str | None:
    return table.removeprefix(f"{VERSIONS}/") if table.startswith(VERSIONS) else None


def _report(table: str, marked: DataFrame) -> DataFrame:
    """What the erasure does to one table; of a feed's versions, the clean ones count."""
    feed = _feed_of(table)
    rows = marked.where(ingest.is_valid(FEEDS[feed])) if feed else marked
    hit, none = F.count_if("erased"), F.lit(0).cast("bigint")
    deletes = table in DELETED
    return rows.agg(
        F.lit(feed or table).alias("table_name"),
        (hit if deletes else none).alias("rows_deleted"),
        (none if deletes else hit).alias("rows_masked"),
        (F.count("*") - (hit if deletes else none)).alias("row_count"),
    )


def erase_customers(store: WarehouseStore, ids: DataFrame, target: WarehouseStore) -> DataFrame:
    """Publish the current build of ``store`` without the customers ``ids`` as a build of ``target``.

    Quarantined records are erased like clean ones.  Returns one row per changed
    table: rows deleted, rows whose customer_id became null, and rows left.  Ids that
    occur nowhere are no error, and neither are null or repeated ones.  ``ids`` is read
    anew for each table, as a written list would keep what is to be forgotten, so it
    must give the same rows each time.
    """
    source = store.current()
    if source is None:
        raise FileNotFoundError(f"no published build under {store.root}")
    build_id, cutoff = source
    ids = ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ids = F.broadcast(ids) if ids.count() <= SENT_WHOLE else ids
    new_build = target.new_build_id()

    marked = {t: _marked(store.read(t, build_id), ids) for t in (*DELETED, *MASKED)}
    keep = F.when(~F.col("erased"), F.col("customer_id"))
    stored = (*WAREHOUSE_TABLES, "_lookups", HISTORY, *(f"{VERSIONS}/{n}" for n in FEEDS))
    tables = {t: store.read(t, build_id) for t in stored if t not in marked}
    tables |= {t: marked[t].where(~F.col("erased")).drop("erased") for t in DELETED}
    tables |= {t: marked[t].withColumn("customer_id", keep).drop("erased") for t in MASKED}
    write_all(target, new_build, tables)
    report = target.write(new_build, "erasure_report", reduce(DataFrame.unionByName, [_report(t, m) for t, m in marked.items()]))
    target.publish(new_build, cutoff=cutoff)
    return report


# Reference SQL (DuckDB): what erasing all suspended customers does to each table.
SUSPENDED_ERASURE_SQL = """
SELECT table_name, count(*) FILTER (WHERE hit AND deletes) AS rows_deleted, count(*) FILTER (WHERE hit AND NOT deletes) AS rows_masked,
       count(*) FILTER (WHERE NOT (hit AND deletes)) AS row_count
FROM (
  SELECT table_name, deletes, customer_id IN (SELECT customer_id FROM kept_customers WHERE status = 'suspended') AS hit
  FROM (
    SELECT 'customers' AS table_name, true AS deletes, customer_id FROM kept_customers
    UNION ALL SELECT 'dim_customer', true, customer_id FROM dim_customer
    UNION ALL SELECT 'shop_orders', false, customer_id FROM kept_shop_orders
    UNION ALL SELECT 'support_tickets', false, customer_id FROM kept_support_tickets
    UNION ALL SELECT 'fact_order_items', false, customer_id FROM fact_order_items
    UNION ALL SELECT 'fact_payments', false, customer_id FROM fact_payments
    UNION ALL SELECT 'fact_support_tickets', false, customer_id FROM fact_support_tickets))
GROUP BY ALL
"""
