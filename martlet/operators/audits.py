"""Data-quality audits over the raw feeds and the kept current rows.

Parquet enforces no keys, so the audits report what a database would have
refused: repeated keys, nulls in required columns and references that point
nowhere.  Two more audits size data problems that affect KPI history: late
deliveries (which restate old periods) and label spelling variants (which
split one member into several).

Scale: every audit reduces rows to small aggregates before any join.  The
foreign-key audit first counts child rows per distinct reference, so a hot
parent (such as one reseller with a large share of orders) is a single row by
the time it meets the parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.sources.feeds import FEEDS, OPTIONAL_COLUMNS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and nulls in required columns over all raw rows.

    One row per (table_name, check_name): ``duplicate_key`` counts distinct
    keys held by more than one row (violations) and the rows holding them
    (rows_affected); ``null:<column>`` counts rows with that column null.
    """
    parts = []
    for name, feed in FEEDS.items():
        df = raw[name]
        per_key = df.groupBy(feed.key).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(
            F.count_if(F.col("n") > 1).alias("violations"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_affected"),
        ).select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"), "violations", "rows_affected")
        parts.append(dup)
        required = [c for c in feed.column_names if (name, c) not in OPTIONAL_COLUMNS]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = nulls.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"null:{c}").alias("check_name"), F.col(c).alias("n")) for c in required])
            ).alias("s")
        ).select(
            F.lit(name).alias("table_name"),
            "s.check_name",
            F.col("s.n").alias("violations"),
            F.col("s.n").alias("rows_affected"),
        )
        parts.append(stacked)
    return _union(parts)


def audit_foreign_keys(kept: dict[str, DataFrame]) -> DataFrame:
    """References in kept current rows that match no kept current parent.

    One row per relation, zeros included: child_table, child_column,
    parent_table, orphan_rows and orphan_keys (distinct dangling values).
    Null references are not violations.
    """
    parts = []
    for name, feed in FEEDS.items():
        for column, parent in feed.references:
            refs = (
                kept[name]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("ref"))
                .agg(F.count(F.lit(1)).alias("n"))
            )
            parent_keys = kept[parent].select(F.col(FEEDS[parent].key).alias("ref"))
            orphans = refs.join(parent_keys, "ref", "left_anti")
            parts.append(
                orphans.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.count(F.lit(1)).alias("orphan_keys"),
                ).select(
                    F.lit(name).alias("child_table"),
                    F.lit(column).alias("child_column"),
                    F.lit(parent).alias("parent_table"),
                    "orphan_rows",
                    "orphan_keys",
                )
            )
    return _union(parts)


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# Feeds audited for late arrival: (feed, business date column, columns that
# identify one delivered copy).
LATE_ROW_FEEDS = (
    ("shop_orders", "order_date", ("order_id", "loaded_at")),
    ("payments", "payment_date", ("payment_id",)),
)

LATE_AFTER_DAYS = 1


def audit_late_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Lateness of orders and payments per business month.

    Lateness is the UTC load date minus the business date, over distinct
    delivered rows (copies count once).  One row per table and month with
    rows, late_rows (later than one day) and max_lateness_days.
    """
    parts = []
    for name, day_col, identity in LATE_ROW_FEEDS:
        rows = raw[name].dropDuplicates(list(identity)).where(F.col(day_col).isNotNull())
        late = F.datediff(utc_date(F.col("loaded_at")), F.col(day_col))
        parts.append(
            rows.groupBy(F.trunc(day_col, "month").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late > LATE_AFTER_DAYS).alias("late_rows"),
                F.max(late).cast("int").alias("max_lateness_days"),
            )
            .select(F.lit(name).alias("table_name"), "month", "rows", "late_rows", "max_lateness_days")
        )
    return _union(parts)


def canonical_label(label) -> F.Column:
    """Label without surrounding white space (any Unicode space), lower-cased."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def audit_label_variants(kept: dict[str, DataFrame]) -> DataFrame:
    """Labels that differ from another label of the same column only in case or spacing.

    One row per (column_name, label) whose canonical form is shared by at
    least two distinct non-null labels: column_name (table.column), label,
    canonical and rows (current rows with exactly that label).
    """
    parts = []
    for name, feed in FEEDS.items():
        for column in feed.labels:
            counts = (
                kept[name]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("label"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(f"{name}.{column}").alias("column_name"), "label", "rows")
            )
            parts.append(counts)
    labels = _union(parts).withColumn("canonical", canonical_label(F.col("label")))
    # The window spans the distinct labels of one canonical form only.
    w = Window.partitionBy("column_name", "canonical")
    return (
        labels.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("column_name", "label", "canonical", "rows")
    )


# Reference SQL (DuckDB) for the audits.  AUDIT_LATE_ROWS_SQL runs over the raw
# feeds; the others also need the kept current rows in scope.
AUDIT_FOREIGN_KEYS_SQL = """
SELECT * FROM (
  SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
         count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys
  FROM kept_shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM kept_customers)
  UNION ALL
  SELECT 'order_items', 'order_id', 'shop_orders', count(*), count(DISTINCT order_id)
  FROM kept_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM kept_shop_orders)
  UNION ALL
  SELECT 'order_items', 'product_id', 'products', count(*), count(DISTINCT product_id)
  FROM kept_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM kept_products)
  UNION ALL
  SELECT 'payments', 'order_id', 'shop_orders', count(*), count(DISTINCT order_id)
  FROM kept_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM kept_shop_orders)
  UNION ALL
  SELECT 'support_tickets', 'customer_id', 'customers', count(*), count(DISTINCT customer_id)
  FROM kept_support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM kept_customers)
  UNION ALL
  SELECT 'support_tickets', 'order_id', 'shop_orders', count(*), count(DISTINCT order_id)
  FROM kept_support_tickets WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM kept_shop_orders))
"""

AUDIT_LATE_ROWS_SQL = """
SELECT table_name, month, count(*) AS rows, count(*) FILTER (WHERE late > 1) AS late_rows,
       CAST(max(late) AS INTEGER) AS max_lateness_days
FROM (
  SELECT 'shop_orders' AS table_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS late
  FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL
  SELECT 'payments', CAST(date_trunc('month', payment_date) AS DATE),
         CAST(timezone('UTC', loaded_at) AS DATE) - payment_date
  FROM (SELECT DISTINCT * FROM payments))
GROUP BY ALL
"""
