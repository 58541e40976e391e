"""Warehouse calendar: the day dimension and the day/week/month periods.

The calendar runs from a start date to an end date, both included.  By default
the end is the latest order date among kept current orders, which makes it the
*anchor* ("today") of every relative window.  The calendar bounds the facts:
rows dated outside it are dropped.

Weeks run Monday to Sunday and months are calendar months; the first and last
period of each grain are clipped to the calendar, so a period never starts
before the first calendar day or ends after the last.

Scale: calendar frames hold one row per day, so their size depends on the time
span, never on the data volume.  Adaptive execution broadcasts them while their
measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2018, 1, 1)

GRAINS = ("day", "week", "month")

# Stored facts are partitioned by the month of their business date, under this name.
MONTH_KEY = "month_key"


def as_date_column(value: dt.date | str | Column) -> Column:
    """A literal date, a 'yyyy-mm-dd' string or an existing date column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def latest_order_date(kept_orders: DataFrame) -> Column:
    """The default calendar end, as a scalar subquery over kept current orders."""
    return kept_orders.agg(F.max("order_date").alias("calendar_end")).scalar()


def date_key(day: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_key(day: Column) -> Column:
    """Integer ``yyyymm`` key of a date's month."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def in_calendar(day: Column, start: Column, end: Column) -> Column:
    """True when ``day`` lies in the calendar (null dates are outside)."""
    return day.isNotNull() & (day >= start) & (day <= end)


def _days(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end``; none if the calendar has no end or ends before it starts."""
    days = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    return F.when(end.isNull() | (end < start), F.array().cast("array<date>")).otherwise(days)


def dim_date(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    """One row per calendar day: date_key, full_date, year, month, day."""
    days = spark.range(1).select(F.explode(_days(start, end)).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def week_start(day: Column, start: Column) -> Column:
    return F.greatest(F.trunc(day, "week"), start)


def week_end(day: Column, end: Column) -> Column:
    return F.least(F.date_add(F.trunc(day, "week"), 6), end)


def month_start(day: Column, start: Column) -> Column:
    return F.greatest(F.trunc(day, "month"), start)


def month_end(day: Column, end: Column) -> Column:
    return F.least(F.last_day(day), end)


def periods_of(day: Column, start: Column, end: Column) -> Column:
    """Array of the three clipped periods (day, week, month) containing ``day``."""
    return F.array(
        F.struct(F.lit("day").alias("grain"), day.alias("period_start"), day.alias("period_end")),
        F.struct(
            F.lit("week").alias("grain"),
            week_start(day, start).alias("period_start"),
            week_end(day, end).alias("period_end"),
        ),
        F.struct(
            F.lit("month").alias("grain"),
            month_start(day, start).alias("period_start"),
            month_end(day, end).alias("period_end"),
        ),
    )


def with_periods(df: DataFrame, day_col: str, start: Column, end: Column) -> DataFrame:
    """Repeat each row once per grain with its clipped ``grain, period_start, period_end``."""
    others = [c for c in df.columns]
    return df.select(*others, F.explode(periods_of(F.col(day_col), start, end)).alias("_p")).select(
        *others, "_p.grain", "_p.period_start", "_p.period_end"
    )


def period_calendar(dim_date_df: DataFrame, start: Column, end: Column) -> DataFrame:
    """All periods of the three grains: grain, period_start, period_end, days.

    A period is emitted by its first calendar day, so no aggregation (and no
    shuffle) is needed.
    """
    day = F.col("full_date")
    firsts = dim_date_df.select("full_date", F.explode(periods_of(day, start, end)).alias("p")).where(
        F.col("p.period_start") == day
    )
    return firsts.select(
        "p.grain",
        "p.period_start",
        "p.period_end",
        (F.datediff("p.period_end", "p.period_start") + 1).cast("int").alias("days"),
    )


# Reference SQL (DuckDB): the calendar bounds, days and clipped periods, as
# common table expressions over the kept current rows.
CALENDAR_SQL = """
cal AS (SELECT DATE '2018-01-01' AS cal_start, (SELECT max(order_date) FROM kept_shop_orders) AS cal_end),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT CAST(unnest(generate_series(CAST(cal_start AS TIMESTAMP), CAST(cal_end AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM cal)),
period_calendar AS (
  SELECT grain, period_start, period_end, CAST(count(*) AS INTEGER) AS days FROM (
    SELECT 'day' AS grain, full_date AS period_start, full_date AS period_end FROM dim_date
    UNION ALL
    SELECT 'week', greatest(CAST(date_trunc('week', full_date) AS DATE), (SELECT cal_start FROM cal)),
           least(CAST(date_trunc('week', full_date) AS DATE) + 6, (SELECT cal_end FROM cal)) FROM dim_date
    UNION ALL
    SELECT 'month', greatest(CAST(date_trunc('month', full_date) AS DATE), (SELECT cal_start FROM cal)),
           least(last_day(full_date), (SELECT cal_end FROM cal)) FROM dim_date)
  GROUP BY ALL)
"""

DIM_DATE_SQL = "SELECT * FROM dim_date"

PERIOD_CALENDAR_SQL = "SELECT * FROM period_calendar"
