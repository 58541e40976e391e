"""Rolling buyers, purchase forecasts, yearly comparison and label spellings over small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import sketches, spellings
from martlet.operators.kpis import SLICE_COLUMNS
from martlet.plans import retention, yearly
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import FEEDS

END = dt.date(2020, 2, 28)  # in a leap year, so that February is still running


def test_a_buyer_of_many_days_and_categories_counts_once(spark):
    rows = [(1, 1, 1, "a"), (1, 1, 1, "b"), (2, 1, 3, "a"), (2, 1, 3, "a"), (3, 2, 4, None), (4, None, 9, "a")]
    lines = [(o, c, dt.date(2024, 3, d), cat, "completed") for o, c, d, cat in rows] + [(9, 9, dt.date(2024, 3, 1), "a", "cancelled")]
    fact = spark.createDataFrame(lines, "order_id long, customer_id long, order_date date, category string, order_status string")
    got = sketches.active_buyers(sketches.daily_sketches(fact), F.lit(dt.date(2024, 3, 9)), (3, 7)).collect()
    found = {(r.kpi_date.day, r.window_days, r.all_categories, r.category): (r.buyers, r.completed_orders) for r in got}
    assert len(found) == len(got)
    assert found[3, 3, True, None] == (1, 2) and found[3, 3, False, "a"] == (1, 2) and found[3, 3, False, "b"] == (1, 1)
    assert found[4, 7, True, None] == (2, 3) and found[4, 7, False, None] == (1, 1)
    assert (4, 3, False, "b") not in found and (7, 3, True, None) not in found and max(k[0] for k in found) == 9


def test_rolling_buyers_lie_near_exact_counts(spark, sf_dir):
    got = jobs.active_buyers_rolling(spark, sf_dir).toPandas()
    lines = jobs._stored(spark, sf_dir).fact_order_items.where("order_status = 'completed'").select("order_date", "customer_id", "order_id", "category").toPandas()
    days = jobs._stored(spark, sf_dir).dim_date.select("full_date").toPandas()
    assert len(lines) and len(days)
    exact = duckdb.sql("""
        SELECT d.full_date AS kpi_date, w AS window_days, grouping(category) = 1 AS all_categories, category,
               count(DISTINCT customer_id) AS exact_buyers, count(DISTINCT order_id) AS exact_orders
        FROM days d, (SELECT unnest([7, 30]) AS w) JOIN lines l ON l.order_date BETWEEN d.full_date - (w - 1) * INTERVAL 1 DAY AND d.full_date
        GROUP BY GROUPING SETS ((1, 2, category), (1, 2))""")
    both = duckdb.sql("""
        SELECT count(*) AS n, max(abs(buyers / exact_buyers - 1)) AS buyers, max(abs(completed_orders / exact_orders - 1)) AS orders
        FROM got g JOIN exact e ON CAST(g.kpi_date AS DATE) = CAST(e.kpi_date AS DATE) AND g.window_days = e.window_days
         AND g.all_categories = e.all_categories AND g.category IS NOT DISTINCT FROM e.category""").fetchall()[0]
    assert both[0] == len(got) == len(exact.df()) and both[1] <= 0.05 and both[2] <= 0.05


def test_purchase_forecast_beats_one_share_for_all_and_sees_no_later_orders(spark, sf_dir):
    wh = jobs._stored(spark, sf_dir)
    rows = retention.purchase_forecast(wh).toPandas()
    anchor = wh.dim_date.agg(F.max("full_date")).first()[0]
    past = rows[rows.as_of == anchor - dt.timedelta(90)]
    assert rows.probability.between(0, 1).all() and not rows.duplicated(["as_of", "customer_id"]).any()
    assert rows[rows.as_of == anchor].bought.isna().all() and len(past) >= 1000
    bought = past.bought.astype(float)
    assert ((past.probability - bought) ** 2).mean() < bought.mean() * (1 - bought.mean())

    # Orders of the last 90 days vanish; probabilities of the backtest must not change.
    wh.stored["fact_order_items"] = wh.stored["fact_order_items"].where(F.col("order_date") <= F.date_sub(F.lit(anchor), 90))
    del wh.fact_order_items
    again = retention.purchase_forecast(wh).where(F.col("as_of") < F.lit(anchor)).toPandas()
    both = past.merge(again, on="customer_id")
    assert len(both) == len(past) == len(again)
    assert (both.probability_x - both.probability_y).abs().max() < 1e-12 and not both.bought_y.any()


@pytest.fixture()
def leap_year(spark):
    """Stored KPI history of net revenue 1 a day and one order every other day, from 2018-12-15 on."""
    start, one = dt.date(2018, 12, 15), Decimal(1)
    days = [start + dt.timedelta(i) for i in range((END - start).days + 1)]
    alls = ["all"] * len(SLICE_COLUMNS)
    rows = []
    for d in days:
        orders = Decimal(d.toordinal() % 2)
        rows += [("day", d, d, "net_revenue", *alls, one), ("day", d, d, "completed_orders", *alls, orders)]
        rows += [("day", d, d, "avg_order_value", *alls, orders)]
    for first in sorted({d.replace(day=1) for d in days}):
        own = [d for d in days if d.replace(day=1) == first]
        rows.append(("month", own[0], own[-1], "net_revenue", *alls, Decimal(len(own))))
    rows.append(("month", dt.date(2020, 2, 1), END, "revenue_by_channel", *alls[:3], None, *alls[4:], Decimal(5)))
    columns = ", ".join(f"{c} string" for c in SLICE_COLUMNS)
    history = spark.createDataFrame(rows, f"grain string, period_start date, period_end date, kpi_name string, {columns}, kpi_value decimal(38,10)")
    kept = {n: spark.createDataFrame([], f.schema) for n, f in FEEDS.items()}
    return Warehouse(spark, kept, start=start, end=END, stored={"kpi_history": history})


def test_a_running_month_is_compared_with_the_same_days(leap_year):
    got = {(r.period_start, r.kpi_name): r for r in yearly.year_over_year(leap_year).collect()}
    february = got[dt.date(2020, 2, 1), "net_revenue"]
    assert (february.previous_start, february.previous_end) == (dt.date(2019, 2, 1), dt.date(2019, 2, 28))
    assert (february.current_value, february.previous_value, february.delta_pct) == (28, 28, 0)
    # 14 orders in 28 days: the average comes from the days' sums, not from their averages.
    assert got[dt.date(2020, 2, 1), "avg_order_value"].previous_value == 2
    new = got[dt.date(2020, 2, 1), "revenue_by_channel"]
    assert (new.channel, new.current_value, new.previous_value, new.delta_pct) == (None, 5, 0, None)
    # December 2018 begins before the calendar, so December 2019 has nothing to compare with.
    assert {k[0] for k in got} == {dt.date(2020, 1, 1), dt.date(2020, 2, 1)}


def test_the_most_frequent_spelling_wins(spark):
    kept = {n: spark.createDataFrame([], f.schema) for n, f in FEEDS.items()}
    labels = ["DE", "de", "de", " De ", "fr", "FR", None]
    rows = [(i, END, c, "smb", "active", dt.datetime(2020, 1, 1)) for i, c in enumerate(labels)]
    kept["customers"] = spark.createDataFrame(rows, FEEDS["customers"].schema)
    found = {r.label: r.spelling for r in spellings.label_spellings(kept).where("column_name = 'country'").collect()}
    assert found == {"DE": "de", "de": "de", " De ": "de", "fr": "FR", "FR": "FR"}
