"""Approximate buyers and orders of any span of days, from small stored daily summaries.

A summary is one HyperLogLog sketch of the buyers and one of the completed orders of
a day and category.  Sketches of several days or categories merge without counting
anyone twice, so weeks, months and rolling windows are answered from them alone: the
order lines are read once per build, when the summaries are made.  With 2^14
registers the standard error is about 0.8%; small counts are practically exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators import kpis
from martlet.operators.calendar import with_periods

LG_REGISTERS = 14

# Tasks that merge rolling windows; their input is bounded by days x categories.
MERGING_TASKS = 32


def daily_sketches(fact_items: DataFrame) -> DataFrame:
    """day, category and the sketches ``buyers`` and ``orders`` of its completed lines.

    Lines are summed up into sketches before the shuffle, so its size depends on
    days and categories, not on lines.
    """
    return (
        kpis.completed_lines(fact_items)
        .groupBy(F.col("order_date").alias("day"), "category")
        .agg(
            F.hll_sketch_agg("customer_id", LG_REGISTERS).alias("buyers"),
            F.hll_sketch_agg("order_id", LG_REGISTERS).alias("orders"),
        )
    )


def completed_orders_approx(periods: DataFrame, sketches: DataFrame, start: Column, end: Column) -> DataFrame:
    """Approximate distinct completed orders per day, week and month; 0 where there are none."""
    rolled = with_periods(sketches.select("day", "orders"), "day", start, end)
    counts = rolled.groupBy("grain", "period_start", "period_end").agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("value"))
    return kpis.dense(periods, counts).withColumn("value", F.col("value").cast("double"))


def active_buyers(sketches: DataFrame, end: Column, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Buyers and completed orders of the ``windows`` (lengths in days) that end on each calendar day.

    One row per day, window and category that sold something in it, and one for all
    categories together, marked by ``all_categories``.  A null category is one of its own.
    """
    merged = [F.hll_union_agg(c).alias(c) for c in ("buyers", "orders")]
    joint = sketches.groupBy("day").agg(*merged).select("*", F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category"))
    days = sketches.withColumn("all_categories", F.lit(False)).unionByName(joint)
    # Dealt by category before a sketch is repeated for each day whose window it is in, so each moves once.
    days = days.repartition(MERGING_TASKS, "all_categories", "category")
    spans = days.select("*", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    last = F.least(F.date_add("day", F.col("window_days") - 1), end)
    ends = spans.select("*", F.explode(F.sequence("day", last)).alias("kpi_date"))
    return (
        ends.groupBy("kpi_date", "window_days", "all_categories", "category")
        .agg(*merged)
        .select(
            "kpi_date",
            "window_days",
            "all_categories",
            "category",
            F.hll_sketch_estimate("buyers").cast("double").alias("buyers"),
            F.hll_sketch_estimate("orders").cast("double").alias("completed_orders"),
        )
    )
