"""Ready-made reports and snapshots over the warehouse.

Each report answers one recurring business question with a small result.
Relative windows count back from the anchor (the last calendar day).  The
"latest" snapshots find their period with a scalar subquery over KPI history,
so the whole report stays one lazy plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.values import cents, whole
from martlet.operators import kpis
from martlet.plans import metrics
from martlet.plans.warehouse import OPERATIONAL_TABLES, WAREHOUSE_TABLES, Warehouse

SNAPSHOT_KPIS = ("net_revenue", "payments_collected", "ticket_count")


def week_over_week_revenue(wh: Warehouse) -> DataFrame:
    """Net revenue of the latest stored week against the week before."""
    return metrics.compare_periods(wh, "net_revenue", "week")


def _latest_lines(wh: Warehouse, days: int) -> DataFrame:
    """Completed lines of the last ``days`` days; of a stored fact, only their months are read."""
    first = F.date_sub(wh.anchor, days - 1)
    return kpis.completed_lines(wh.dated("fact_order_items", first, wh.anchor)).where(F.col("order_date").between(first, wh.anchor))


def best_selling_products(wh: Warehouse, top_n: int = 10, days: int = 30) -> DataFrame:
    """Product names ranked by completed units over the last ``days`` days.

    Products sharing a name are one group; ties rank by name.
    """
    lines = _latest_lines(wh, days)
    named = lines.join(wh.dim_product.select("product_id", "product_name"), "product_id")
    units = named.groupBy("product_name").agg(F.sum("quantity").alias("value"))
    return units.orderBy(F.desc("value"), F.asc_nulls_last("product_name")).limit(top_n).select(
        "product_name", whole(F.col("value")).alias("value")
    )


def net_revenue_last_days(wh: Warehouse, days: int = 7) -> DataFrame:
    """Completed net revenue over the last ``days`` days (0 when none); one row."""
    lines = _latest_lines(wh, days)
    return lines.agg(cents(F.coalesce(F.sum("net_revenue"), F.lit(0))).alias("value"))


def _yesterday_slice(wh: Warehouse, kpi: str, label: str, value: str, count: bool) -> DataFrame:
    col, _ = kpis.SLICED_KPIS[kpi]
    day = F.date_sub(wh.anchor, 1)
    rows = wh.history(kpi).where((F.col("grain") == "day") & (F.col("period_start") == day))
    measure = whole(F.col("kpi_value")) if count else cents(F.col("kpi_value"))
    return rows.select(
        F.col("period_start").alias("kpi_date"), F.col(col).alias(label), measure.alias(value)
    ).orderBy(F.asc_nulls_last(label))


def payments_by_method_yesterday(wh: Warehouse) -> DataFrame:
    """Yesterday's paid amount per payment method, in label order."""
    return _yesterday_slice(wh, "payments_by_method", "payment_method_name", "payments_collected", False)


def tickets_by_type_yesterday(wh: Warehouse) -> DataFrame:
    """Yesterday's opened tickets per type, in label order."""
    return _yesterday_slice(wh, "tickets_by_type", "ticket_type_name", "ticket_count", True)


def daily_trend(wh: Warehouse, metric: str = "net_revenue", days: int = 14) -> DataFrame:
    """Whole-business daily values over the last ``days`` days, in date order."""
    req = metrics.MetricRequest(metric, trailing_days=days)
    return metrics.kpi_query(wh, req)


def business_report(wh: Warehouse) -> DataFrame:
    """The six standard questions answered in one table: report, item, measure, value.

    One row per row and numeric column of each answer; ``item`` is the row's label,
    or its day in the daily trend.
    """
    answers = {
        "report_week_over_week_revenue": (week_over_week_revenue(wh), None),
        "report_best_selling_products": (best_selling_products(wh), "product_name"),
        "report_net_revenue_7d": (net_revenue_last_days(wh), None),
        "report_payments_by_method": (payments_by_method_yesterday(wh), "payment_method_name"),
        "report_tickets_by_type": (tickets_by_type_yesterday(wh), "ticket_type_name"),
        "report_daily_trend": (daily_trend(wh), "kpi_date"),
    }
    parts = []
    for name, (rows, item) in answers.items():
        numbers = [f.name for f in rows.schema if isinstance(f.dataType, T.NumericType)]
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
        label = F.col(item) if item else F.lit(None)
        parts.append(rows.select(F.lit(name).alias("report"), label.cast("string").alias("item"), F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)


def _latest(wh: Warehouse, grain: str) -> DataFrame:
    rows = wh.scalar_history.where(F.col("grain") == grain)
    latest = rows.agg(F.max("period_start")).scalar()
    return rows.where(F.col("period_start") == latest)


def snapshot_latest_day(wh: Warehouse) -> DataFrame:
    """The eleven whole-business KPIs on the latest stored day, by name."""
    return (
        _latest(wh, "day")
        .select(F.col("period_start").alias("kpi_date"), "kpi_name", cents(F.col("kpi_value")).alias("value"))
        .orderBy("kpi_name")
    )


def _snapshot_period(wh: Warehouse, grain: str) -> DataFrame:
    rows = _latest(wh, grain).where(F.col("kpi_name").isin(*SNAPSHOT_KPIS))
    return rows.select(
        F.col("period_start").alias(f"{grain}_start"),
        F.col("period_end").alias(f"{grain}_end"),
        "kpi_name",
        cents(F.col("kpi_value")).alias("value"),
    ).orderBy("kpi_name")


def snapshot_latest_week(wh: Warehouse) -> DataFrame:
    """Net revenue, payments collected and tickets of the latest stored week."""
    return _snapshot_period(wh, "week")


def snapshot_latest_month(wh: Warehouse) -> DataFrame:
    """Net revenue, payments collected and tickets of the latest stored month."""
    return _snapshot_period(wh, "month")


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Rows of the six kept operational tables and the nineteen warehouse tables.

    Comparing the two layers shows the rows lost on the way into the star
    (orders outside the calendar, customers and products filtered out, and
    everything that depended on them).
    """
    parts = [
        wh.kept[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("operational").alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for name in OPERATIONAL_TABLES
    ]
    parts += [
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("warehouse").alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for name in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the reports, over the warehouse's reference
# expressions (see ``reference_sql``).
_WHOLE = (
    "country = 'all' AND segment = 'all' AND category = 'all' AND channel = 'all' "
    "AND payment_method = 'all' AND ticket_type = 'all'"
)

BEST_SELLING_PRODUCTS_30D_SQL = """
SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS value
FROM fact_order_items f JOIN dim_product p USING (product_id)
WHERE f.order_status = 'completed' AND f.order_date BETWEEN (SELECT cal_end FROM cal) - 29 AND (SELECT cal_end FROM cal)
GROUP BY p.product_name ORDER BY value DESC, p.product_name LIMIT 10
"""

NET_REVENUE_7D_SQL = """
SELECT CAST(round(coalesce(sum(net_revenue), 0), 2) AS DOUBLE) AS value FROM fact_order_items
WHERE order_status = 'completed' AND order_date BETWEEN (SELECT cal_end FROM cal) - 6 AND (SELECT cal_end FROM cal)
"""

PAYMENTS_BY_METHOD_YESTERDAY_SQL = """
SELECT period_start AS kpi_date, payment_method AS payment_method_name,
       CAST(round(kpi_value, 2) AS DOUBLE) AS payments_collected
FROM kpi_history WHERE grain = 'day' AND kpi_name = 'payments_by_method' AND period_start = (SELECT cal_end FROM cal) - 1
ORDER BY payment_method_name
"""

TICKETS_BY_TYPE_YESTERDAY_SQL = """
SELECT period_start AS kpi_date, ticket_type AS ticket_type_name, CAST(kpi_value AS BIGINT) AS ticket_count
FROM kpi_history WHERE grain = 'day' AND kpi_name = 'tickets_by_type' AND period_start = (SELECT cal_end FROM cal) - 1
ORDER BY ticket_type_name
"""

NET_REVENUE_TREND_14D_SQL = f"""
SELECT period_start AS kpi_date, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND kpi_name = 'net_revenue' AND {_WHOLE} AND period_start BETWEEN (SELECT cal_end FROM cal) - 13 AND (SELECT cal_end FROM cal)
ORDER BY kpi_date
"""

SNAPSHOT_LATEST_DAY_SQL = f"""
SELECT period_start AS kpi_date, kpi_name, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND {_WHOLE}
  AND period_start = (SELECT max(period_start) FROM kpi_history WHERE grain = 'day')
ORDER BY kpi_name
"""

SNAPSHOT_LATEST_WEEK_SQL = f"""
SELECT period_start AS week_start, period_end AS week_end, kpi_name, CAST(round(kpi_value, 2) AS DOUBLE) AS value
FROM kpi_history WHERE grain = 'week' AND {_WHOLE}
  AND kpi_name IN ('net_revenue', 'payments_collected', 'ticket_count')
  AND period_start = (SELECT max(period_start) FROM kpi_history WHERE grain = 'week')
ORDER BY kpi_name
"""

SNAPSHOT_LATEST_MONTH_SQL = f"""
SELECT period_start AS month_start, period_end AS month_end, kpi_name, CAST(round(kpi_value, 2) AS DOUBLE) AS value
FROM kpi_history WHERE grain = 'month' AND {_WHOLE}
  AND kpi_name IN ('net_revenue', 'payments_collected', 'ticket_count')
  AND period_start = (SELECT max(period_start) FROM kpi_history WHERE grain = 'month')
ORDER BY kpi_name
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'operational' AS layer, 'products' AS table_name, count(*) AS row_count FROM kept_products
UNION ALL SELECT 'operational', 'customers', count(*) FROM kept_customers
UNION ALL SELECT 'operational', 'shop_orders', count(*) FROM kept_shop_orders
UNION ALL SELECT 'operational', 'order_items', count(*) FROM kept_order_items
UNION ALL SELECT 'operational', 'payments', count(*) FROM kept_payments
UNION ALL SELECT 'operational', 'support_tickets', count(*) FROM kept_support_tickets
UNION ALL SELECT 'warehouse', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'warehouse', 'dim_' || dimension, count(*) FROM dim_lookups GROUP BY dimension
UNION ALL SELECT 'warehouse', 'dim_kpi', 17
UNION ALL SELECT 'warehouse', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'warehouse', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'warehouse', 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'warehouse', 'fact_payments', count(*) FROM fact_payments
UNION ALL SELECT 'warehouse', 'fact_support_tickets', count(*) FROM fact_support_tickets
UNION ALL SELECT 'warehouse', 'fact_daily_kpis', count(*) FROM fact_daily_kpis
UNION ALL SELECT 'warehouse', 'fact_weekly_kpis', count(*) FROM fact_weekly_kpis
UNION ALL SELECT 'warehouse', 'fact_monthly_kpis', count(*) FROM fact_monthly_kpis
"""
