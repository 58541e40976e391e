"""Current-state ingest: keep each record's newest version and quarantine bad rows.

A feed row is identified by the feed's key (its first column).  The current
version of a key is the row with the latest version timestamp; copies of one
delivery are identical, so any of them stands for the version.  A current row
is *bad* when it breaks one of the validation rules below; bad rows are
quarantined with the names of the rules they broke and every other current row
is *kept*.  All later tables are built from kept current rows.

Scale: rows are shuffled once as they are, and one sort then puts the newest version
of each key first.  So a task holds its rows once and can spill them, where an
aggregation would carry a load timestamp beside every column.  Order lines and payments
are shuffled and sorted by order, which also serves their join with orders.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from martlet.sources.feeds import FEEDS, Feed

# Dates before this day are treated as placeholders (such as 1900-01-01).
EARLIEST_VALID_DATE = dt.date(1901, 1, 1)

# Columns a current row must carry, per feed.
REQUIRED_COLUMNS = {
    "products": ("created_date",),
    "customers": ("signup_date",),
    "shop_orders": ("order_date", "order_status"),
    "order_items": ("unit_price",),
    "payments": ("payment_date", "payment_amount"),
    "support_tickets": ("created_date",),
}

REPORT_COLUMNS = [
    "table_name",
    "rows_read",
    "copies_dropped",
    "versions_superseded",
    "rows_quarantined",
    "rows_kept",
]


def validation_rules(feed: Feed) -> list[tuple[str, Column]]:
    """(rule name, condition that marks a row bad) for one feed."""
    rules: list[tuple[str, Column]] = []
    for name in REQUIRED_COLUMNS[feed.name]:
        rules.append((f"missing_{name}", F.col(name).isNull()))
    for name in feed.date_columns:
        rules.append((f"{name}_before_1901", F.col(name) < F.lit(EARLIEST_VALID_DATE)))
    cols = set(feed.column_names)
    if "quantity" in cols:
        rules.append(("quantity_not_positive", F.col("quantity") <= 0))
    for money in ("unit_price", "payment_amount"):
        if money in cols:
            rules.append((f"negative_{money}", F.col(money) < 0))
    if "discount_rate" in cols:
        rules.append(
            ("discount_rate_out_of_range", ~F.col("discount_rate").between(0, 1))
        )
    return rules


def is_valid(feed: Feed) -> Column:
    """True for a row that breaks no rule; reads the columns of the rules only."""
    return reduce(Column.__and__, [~F.coalesce(bad, F.lit(False)) for _, bad in validation_rules(feed)])


def _newest(feed: Feed) -> list[Column]:
    """Every column of the newest version of a key.

    Rows with the same key and version are identical, so each column can be
    picked on its own; the optimizer then drops the columns a caller does not use.
    """
    others = [c for c in feed.column_names if c not in (feed.key, feed.home)]
    return [F.max_by(c, feed.version).alias(c) for c in others]


def _by_record(raw: DataFrame, feed: Feed) -> GroupedData:
    """Rows grouped by record, shuffled by the feed's ``home`` column if it has one."""
    if feed.home is None:
        return raw.groupBy(feed.key)
    return raw.repartition(feed.home).groupBy(feed.home, feed.key)


def broken_rules(feed: Feed) -> Column:
    """Array of the names of the rules a row breaks (empty when it is valid)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in validation_rules(feed)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def version_summary(raw: DataFrame, feed: Feed) -> DataFrame:
    """One row per key: delivered rows, distinct versions and the current row.

    Columns: the feed's columns of the current version, ``delivered_rows``,
    ``distinct_versions`` and ``broken_rules``.  Unused aggregates are pruned
    by the optimizer, so callers that only need the current rows pay for the
    newest-version choice alone.
    """
    cols = feed.column_names
    per_key = _by_record(raw, feed).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct(feed.version).alias("distinct_versions"),
        *_newest(feed),
    )
    return per_key.select(*cols, "delivered_rows", "distinct_versions").withColumn("broken_rules", broken_rules(feed))


def current_versions(raw: DataFrame, feed: Feed, partitions: int | None = None) -> DataFrame:
    """The newest version of every key, valid or not, in the feed's columns.

    ``partitions`` are those of the shuffle, by default as many as the session sets.
    """
    record = [c for c in (feed.home, feed.key) if c]
    nth = F.row_number().over(Window.partitionBy(*record).orderBy(F.desc(feed.version)))
    dealt = raw.repartition(partitions, record[0]) if partitions else raw.repartition(record[0])
    return dealt.withColumn("nth", nth).where("nth = 1").select(*feed.column_names)


def kept_current(raw: DataFrame, feed: Feed, partitions: int | None = None) -> DataFrame:
    """Current versions that pass validation: the input of every later table."""
    return current_versions(raw, feed, partitions).where(is_valid(feed))


def quarantined_current(raw: DataFrame, feed: Feed) -> DataFrame:
    """Current versions that fail validation, with the rules each broke."""
    return (
        current_versions(raw, feed)
        .withColumn("broken_rules", broken_rules(feed))
        .where(F.size("broken_rules") > 0)
    )


def ingest_counts(summary: DataFrame, feed: Feed) -> DataFrame:
    """One report row for a feed from its :func:`version_summary`."""
    bad = F.size("broken_rules") > 0
    agg = summary.agg(
        F.coalesce(F.sum("delivered_rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("distinct_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(bad).alias("rows_quarantined"),
        F.count_if(~bad).alias("rows_kept"),
    )
    return agg.select(
        F.lit(feed.name).alias("table_name"),
        "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("copies_dropped"),
        (F.col("distinct_rows") - F.col("distinct_keys")).alias("versions_superseded"),
        "rows_quarantined",
        "rows_kept",
    )


def ingest_report(raw: dict[str, DataFrame]) -> DataFrame:
    """The ingest report over all six feeds (one row per feed)."""
    parts = [ingest_counts(version_summary(raw[name], feed), feed) for name, feed in FEEDS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class IngestOutput:
    """Where one ingest run wrote its tables."""

    root: str

    def kept(self, name: str) -> str:
        return f"{self.root}/current/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    @property
    def report(self) -> str:
        return f"{self.root}/report"


def write_ingest(raw: dict[str, DataFrame], root: str) -> IngestOutput:
    """Write clean current-state tables, quarantined rows and the report.

    Each feed's per-key summary is persisted while its outputs are written,
    so the feed is shuffled once; persistence is lineage-backed, so a lost
    executor only costs recomputation of its blocks.  The six feeds are
    independent and run as concurrent Spark jobs.
    """
    out = IngestOutput(root)

    def one(name: str):
        feed = FEEDS[name]
        summary = version_summary(raw[name], feed).persist()
        try:
            bad = F.size("broken_rules") > 0
            summary.where(~bad).select(*feed.column_names).write.mode("overwrite").parquet(out.kept(name))
            summary.where(bad).select(*feed.column_names, "broken_rules").write.mode("overwrite").parquet(
                out.quarantine(name)
            )
            return ingest_counts(summary, feed).collect()[0]
        finally:
            summary.unpersist()

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        reports = list(pool.map(one, list(FEEDS)))
    spark = next(iter(raw.values())).sparkSession
    spark.createDataFrame(reports, schema=_REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out.report)
    return out


_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, copies_dropped bigint, "
    "versions_superseded bigint, rows_quarantined bigint, rows_kept bigint"
)


# Reference SQL (DuckDB) for the kept current rows of each feed, as common
# table expressions over the raw feeds.  Used by tests as an independent
# statement of the ingest rules.
KEPT_CURRENT_SQL = """
current_products AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
current_customers AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
current_shop_orders AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
current_order_items AS (
  SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1),
current_payments AS (
  SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1),
current_support_tickets AS (
  SELECT * FROM support_tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1),
bad_products AS (SELECT product_id, coalesce(created_date IS NULL OR created_date < DATE '1901-01-01', true) AS bad FROM current_products),
bad_customers AS (SELECT customer_id, coalesce(signup_date IS NULL OR signup_date < DATE '1901-01-01', true) AS bad FROM current_customers),
bad_shop_orders AS (SELECT order_id, coalesce(order_date IS NULL OR order_status IS NULL OR order_date < DATE '1901-01-01', true) AS bad FROM current_shop_orders),
bad_order_items AS (SELECT order_item_id, coalesce(unit_price IS NULL OR quantity <= 0 OR unit_price < 0 OR discount_rate < 0 OR discount_rate > 1, false) AS bad FROM current_order_items),
bad_payments AS (SELECT payment_id, coalesce(payment_date IS NULL OR payment_amount IS NULL OR payment_amount < 0 OR payment_date < DATE '1901-01-01', true) AS bad FROM current_payments),
bad_support_tickets AS (SELECT ticket_id, coalesce(created_date IS NULL OR created_date < DATE '1901-01-01', true) AS bad FROM current_support_tickets),
kept_products AS (SELECT c.* FROM current_products c JOIN bad_products b USING (product_id) WHERE NOT b.bad),
kept_customers AS (SELECT c.* FROM current_customers c JOIN bad_customers b USING (customer_id) WHERE NOT b.bad),
kept_shop_orders AS (SELECT c.* FROM current_shop_orders c JOIN bad_shop_orders b USING (order_id) WHERE NOT b.bad),
kept_order_items AS (SELECT c.* FROM current_order_items c JOIN bad_order_items b USING (order_item_id) WHERE NOT b.bad),
kept_payments AS (SELECT c.* FROM current_payments c JOIN bad_payments b USING (payment_id) WHERE NOT b.bad),
kept_support_tickets AS (SELECT c.* FROM current_support_tickets c JOIN bad_support_tickets b USING (ticket_id) WHERE NOT b.bad)
"""

# Reference SQL (DuckDB) for the ingest report.
INGEST_REPORT_SQL = """
SELECT table_name, rows_read, rows_read - distinct_rows AS copies_dropped,
       distinct_rows - distinct_keys AS versions_superseded, rows_quarantined,
       distinct_keys - rows_quarantined AS rows_kept
FROM (
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
         (SELECT count(*) FROM bad_products) AS distinct_keys,
         (SELECT count(*) FROM bad_products WHERE bad) AS rows_quarantined
  UNION ALL
  SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)),
         (SELECT count(*) FROM bad_customers), (SELECT count(*) FROM bad_customers WHERE bad)
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT count(*) FROM bad_shop_orders), (SELECT count(*) FROM bad_shop_orders WHERE bad)
  UNION ALL
  SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
         (SELECT count(*) FROM bad_order_items), (SELECT count(*) FROM bad_order_items WHERE bad)
  UNION ALL
  SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
         (SELECT count(*) FROM bad_payments), (SELECT count(*) FROM bad_payments WHERE bad)
  UNION ALL
  SELECT 'support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)),
         (SELECT count(*) FROM bad_support_tickets), (SELECT count(*) FROM bad_support_tickets WHERE bad)
)
"""
