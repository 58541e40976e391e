"""Cube, affinity and forecast over small made-up tables with hot members, odd labels and late changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import affinity, cube, forecast

LINE = (
    "order_id long, order_date date, customer_id long, product_id long, country string, segment string, category string, channel string,"
    "order_status string, quantity int, gross_revenue decimal(24,4), net_revenue decimal(24,4)"
)
DAY = dt.date(2024, 3, 5)


def lines(spark, rows):
    """Order lines from (order, customer, product, country, category)."""
    one = Decimal("1.0000")
    full = [(o, DAY, c, p, country, "smb", category, "phone", "completed", 1, one, one) for o, c, p, country, category in rows]
    return spark.createDataFrame(full, LINE)


def test_cube_tells_a_label_from_a_subtotal(spark):
    rows = [(1, 1, 1, "all", "a"), (1, 1, 2, "all", "b"), (2, 2, 1, None, "a"), (3, 2, 1, None, None)]
    got = {(r.grouped_by, r.country, r.category): (r.completed_orders, r.buyers, r.items_sold) for r in cube.sales_cube(lines(spark, rows)).collect()}
    assert got["country", "all", "all"] == (1, 1, 2)
    assert got["", "all", "all"] == (3, 2, 4)
    assert got["country", None, "all"] == (2, 1, 2)
    assert got["category", "all", "a"] == (2, 2, 2) and got["category", "all", None] == (1, 1, 1)
    assert len({r[0] for r in got}) == 16


@pytest.mark.parametrize("part_products", [3, 500])
def test_large_orders_are_split_without_losing_pairs(spark, part_products):
    baskets = {1: range(40), 2: [0, 1], 3: [0, 1, 1, 2], 4: [0]}
    rows = [(o, 1, p, "DE", "a") for o, products in baskets.items() for p in products]
    got = affinity.product_affinity(lines(spark, rows), part_products).collect()
    sets = [set(b) for b in baskets.values()]
    expected = {pair: sum(set(pair) <= s for s in sets) for pair in combinations(range(40), 2)}
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == expected and len(got) == len(expected)
    best = next(r for r in got if (r.product_a, r.product_b) == (0, 1))
    assert (best.orders_a, best.orders_b, best.lift) == (4, 3, 3 * 4 / (4 * 3))


def test_backtest_is_honest_and_beats_repeating_the_last_week(spark, sf_dir):
    wh = jobs._stored(spark, sf_dir)
    rows = forecast.category_revenue_forecast(wh).toPandas()
    anchor = wh.dim_date.agg(F.max("full_date")).first()[0]
    past = rows[rows.kpi_date <= anchor]
    assert (rows.groupby("category").size() == 56).all() and (rows.forecast >= 0).all()
    assert past.actual.notna().all() and rows[rows.kpi_date > anchor].actual.isna().all()

    sold = wh.fact_order_items.where("order_status = 'completed'").groupBy("category", "order_date").agg(F.sum("net_revenue").cast("double").alias("v"))
    known = {(r.category, r.order_date): r.v for r in sold.collect()}
    naive = [known.get((c, anchor - dt.timedelta(34 - (27 - (anchor - d).days) % 7)), 0.0) for c, d in zip(past.category, past.kpi_date, strict=True)]
    assert (past.forecast - past.actual).abs().sum() <= (past.actual - naive).abs().sum()

    # Lines of the last four weeks change; the forecasts for these weeks must not.
    changed = F.when(F.col("order_date") > F.date_sub(F.lit(anchor), 28), F.col("net_revenue") * 100).otherwise(F.col("net_revenue"))
    wh.stored["fact_order_items"] = wh.stored["fact_order_items"].withColumn("net_revenue", changed)
    del wh.fact_order_items
    again = forecast.category_revenue_forecast(wh).toPandas()
    both = rows.merge(again, on=["category", "kpi_date"])
    same = (both.forecast_x - both.forecast_y).abs() < 1e-6
    assert same[both.kpi_date <= anchor].all() and not same[both.kpi_date > anchor].all()
