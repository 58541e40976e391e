"""Monthly KPIs against the same month a year earlier, like for like.

A month that is still running is compared with the same days of the earlier month.
Both come from stored KPI history: whole months from its monthly rows, and the one
month that is cut short from its daily rows.  No fact is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.values import cents, percent_change
from martlet.operators import kpis
from martlet.plans.warehouse import Warehouse

AVERAGE = "avg_order_value"


def _summed(days: DataFrame) -> DataFrame:
    """Daily KPI rows of one ``month`` as one value per KPI and label; the average is taken anew."""
    name, value = F.col("kpi_name"), F.col("kpi_value")
    sums = days.where(name != AVERAGE).groupBy("month", "kpi_name", *kpis.SLICE_COLUMNS).agg(F.sum(value).cast(kpis.VALUE).alias("kpi_value"))
    net, orders = (F.sum(F.when(name == k, value)) for k in kpis.measures_of(AVERAGE))
    average = days.where(kpis.whole_business()).groupBy("month", F.lit(AVERAGE).alias("kpi_name"), *kpis.SLICE_COLUMNS)
    return sums.unionByName(average.agg(kpis.average_order_value(net, orders).cast(kpis.VALUE).alias("kpi_value")))


def year_over_year(wh: Warehouse) -> DataFrame:
    """One row per month and KPI row that the month or its earlier counterpart has; a missing one counts as 0.

    Months whose counterpart begins before the calendar are left out.
    """
    first, last = F.trunc("period_start", "month"), F.last_day("period_end")
    counterpart = F.when(F.col("period_end") == last, F.last_day(F.add_months(first, -12))).otherwise(F.add_months("period_end", -12))
    months = wh.period_calendar.where("grain = 'month'").select(
        first.alias("month"), "period_start", "period_end", F.add_months(first, -12).alias("previous_start"), counterpart.alias("previous_end")
    ).where(F.col("previous_start") >= wh.start)

    history = wh.kpi_history
    keys = ["month", "kpi_name", *kpis.SLICE_COLUMNS]
    by_month = history.where("grain = 'month'").withColumn("month", first)
    running, this_month = wh.end != F.last_day(wh.end), F.trunc(wh.end, "month")
    later = by_month.withColumn("month", F.add_months("month", 12)).where(~running | (F.col("month") != this_month))
    same_days = F.col("period_start").between(F.add_months(this_month, -12), F.add_months(wh.end, -12))
    cut_short = _summed(history.where((F.col("grain") == "day") & running & same_days).withColumn("month", this_month))

    none = F.lit(None).cast(kpis.VALUE)
    current = by_month.select(*keys, F.col("kpi_value").alias("current"), none.alias("previous"))
    previous = later.select(*keys, "kpi_value").unionByName(cut_short).select(*keys, none.alias("current"), F.col("kpi_value").alias("previous"))
    both = current.unionByName(previous).groupBy(*keys).agg(
        *[F.round(F.coalesce(F.max(c), F.lit(0)), 2).alias(c) for c in ("current", "previous")]
    )
    return both.join(months, "month").select(
        "period_start",
        "period_end",
        "previous_start",
        "previous_end",
        "kpi_name",
        *kpis.SLICE_COLUMNS,
        cents(F.col("current")).alias("current_value"),
        cents(F.col("previous")).alias("previous_value"),
        percent_change(F.col("current"), F.col("previous")).alias("delta_pct"),
    )


# Reference SQL (DuckDB): both sides of every month summed from daily KPI rows.
YEAR_OVER_YEAR_SQL = """
SELECT period_start, period_end, previous_start, previous_end, kpi_name, country, segment, category, channel, payment_method, ticket_type,
       CAST(round(cur, 2) AS DOUBLE) AS current_value, CAST(round(prev, 2) AS DOUBLE) AS previous_value,
       CASE WHEN round(prev, 2) <> 0 THEN round(CAST(round(cur, 2) - round(prev, 2) AS DOUBLE) * 100 / CAST(round(prev, 2) AS DOUBLE), 2) END AS delta_pct
FROM (
  WITH months AS (
    SELECT period_start, period_end, CAST(date_trunc('month', period_start) - INTERVAL 1 YEAR AS DATE) AS previous_start,
           CAST(CASE WHEN period_end = last_day(period_end) THEN last_day(period_end - INTERVAL 1 YEAR)
                     ELSE period_end - INTERVAL 1 YEAR END AS DATE) AS previous_end
    FROM period_calendar WHERE grain = 'month'),
  sums AS (
    SELECT m.*, k.kpi_name, country, segment, category, channel, payment_method, ticket_type,
           sum(CASE WHEN k.period_start >= m.period_start THEN kpi_value ELSE 0 END) AS cur,
           sum(CASE WHEN k.period_start <= m.previous_end THEN kpi_value ELSE 0 END) AS prev
    FROM months m JOIN kpi_history k
      ON k.period_start BETWEEN m.previous_start AND m.period_end AND (k.period_start <= m.previous_end OR k.period_start >= m.period_start)
    WHERE k.grain = 'day' AND k.kpi_name <> 'avg_order_value' AND m.previous_start >= (SELECT cal_start FROM cal)
    GROUP BY ALL)
  SELECT * FROM sums
  UNION ALL
  SELECT n.* REPLACE ('avg_order_value' AS kpi_name, CAST(CASE WHEN o.cur > 0 THEN n.cur / o.cur ELSE 0 END AS DECIMAL(38,10)) AS cur,
                      CAST(CASE WHEN o.prev > 0 THEN n.prev / o.prev ELSE 0 END AS DECIMAL(38,10)) AS prev)
  FROM sums n JOIN sums o ON o.period_start = n.period_start AND n.kpi_name = 'net_revenue' AND o.kpi_name = 'completed_orders')
"""
