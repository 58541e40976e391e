"""Daily revenue per category for the coming weeks, with a backtest on the latest ones.

The forecast for a day is the median of the days before the origin, over some weeks
back, of all days or of the same weekday only.  Revenue has rare very large orders,
which a median ignores and a mean would spread over every day.  Each category takes
the model that was best at forecasting earlier weeks from those before them.  Only
daily totals enter, so the lines are read once and everything after that is as
small as days times categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators import kpis
from martlet.plans.warehouse import Warehouse

HORIZON = 28  # days forecast, and days of the backtest
TRIALS = 6  # earlier four-week spans that the models are tried on
#: Weeks that a model looks back, and whether it looks at the same weekday only.
MODELS = ((4, False), (8, False), (26, False), (8, True), (26, True))


def _forecast(days: DataFrame, anchor: Column, back_to: range) -> DataFrame:
    """category, origin, model, kpi_date and forecast for the days after each origin, from ``days`` up to it.

    ``days`` has category, day and value; origins lie ``back_to`` days before ``anchor``.
    """
    models = F.array(*[F.struct(F.lit(i).alias("model"), F.lit(w).alias("weeks"), F.lit(same).alias("same")) for i, (w, same) in enumerate(MODELS)])
    seen = days.withColumn("origin", F.explode(F.array(*[F.date_sub(anchor, n) for n in back_to])))
    seen = seen.withColumn("age", F.datediff("origin", "day")).where("age >= 0").select("*", F.inline(models))
    # Days a multiple of seven before the target share its weekday; the first such target is 1 to 7 days ahead.
    first = F.when(F.col("same"), 7 - F.pmod("age", F.lit(7))).otherwise(1)
    # No forecast is below the poorest of the last four weeks' days, so steady sellers never get zero.
    level = F.greatest(F.median("value"), F.min(F.when(F.col("age") < 28, F.col("value"))))
    made = seen.where(F.col("age") < 7 * F.col("weeks")).groupBy("category", "origin", "model", "same", first.alias("first")).agg(level.alias("forecast"))
    ahead = F.sequence("first", F.lit(HORIZON), F.when(F.col("same"), 7).otherwise(1))
    return made.select("category", "origin", "model", F.explode(ahead).alias("ahead"), "forecast").select(
        "category", "origin", "model", F.date_add("origin", F.col("ahead")).alias("kpi_date"), "forecast"
    )


def category_revenue_forecast(wh: Warehouse) -> DataFrame:
    """One row per category and day from 27 days before the anchor to 28 days after it.

    ``actual`` is the day's completed net revenue, null after the anchor.  Forecasts
    up to the anchor use nothing of the 28 days they are for, neither as values
    nor for choosing the model; later ones use everything.
    """
    sold = kpis.completed_lines(wh.fact_order_items).groupBy("category", F.col("order_date").alias("day")).agg(F.sum("net_revenue").alias("value"))
    dates = F.sequence(wh.start, wh.anchor, F.expr("INTERVAL 1 DAY"))
    days = sold.select("category").distinct().select("category", F.explode(dates).alias("day")).join(sold, ["category", "day"], "left")
    days = days.select("category", "day", F.coalesce("value", F.lit(0)).cast("double").alias("value"))

    # Two origins to answer for, each with trials that end before it.
    ends = range(0, HORIZON * (TRIALS + 2), HORIZON)
    made = _forecast(days, wh.anchor, ends)
    errors = made.join(days.withColumnRenamed("day", "kpi_date"), ["category", "kpi_date"]).groupBy("category", "origin", "model").agg(
        F.sum(F.abs(F.col("forecast") - F.col("value"))).alias("error")
    )
    # Errors of an origin are known one horizon later, so each origin learns from those before it.
    known = Window.partitionBy("category", "model").orderBy("origin").rowsBetween(-TRIALS, -1)
    spans = made.select("category", "origin", "model").distinct().join(errors, ["category", "origin", "model"], "left")
    past = spans.withColumn("past", F.coalesce(F.sum("error").over(known), F.lit(0.0)))
    chosen = past.groupBy("category", "origin").agg(F.min_by("model", F.struct("past", "model")).alias("model"))
    answers = made.where(F.col("origin") >= F.date_sub(wh.anchor, HORIZON)).join(chosen, ["category", "origin", "model"])
    return answers.join(days.withColumnRenamed("day", "kpi_date"), ["category", "kpi_date"], "left").select(
        "category", "kpi_date", F.col("value").alias("actual"), F.greatest("forecast", F.lit(0.0)).alias("forecast")
    )
