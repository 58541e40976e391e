"""Values that a second rounding or a wrong window would put a cent or a day off."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martlet.operators import calendar
from martlet.plans import metrics, sql
from martlet.plans.warehouse import Warehouse


def test_percent_change_is_rounded_once(spark):
    rows = [("week", dt.date(2024, 1, 8), Decimal("1134.68")), ("week", dt.date(2024, 1, 1), Decimal("1192.83"))]
    history = spark.createDataFrame(rows, "grain string, period_start date, kpi_value decimal(38,10)")
    for column in ("country", "segment", "category", "channel", "payment_method", "ticket_type"):
        history = history.withColumn(column, F.lit("all"))
    wh = SimpleNamespace(history=lambda *names: history, scalar_history=history)
    assert metrics.compare_periods(wh, "net_revenue", "week").first().delta_pct == -4.87


def test_average_of_decimals_is_rounded_once(spark):
    # The mean is just under half a cent: 4,999 in 1,000,004.
    rows = spark.range(1_000_000).select(
        F.lit(dt.date(2024, 1, 1)).alias("order_date"), F.when(F.col("id") < 4_999, 1).otherwise(0).cast("decimal(4,2)").alias("discount_rate"),
    )
    rows = rows.unionByName(spark.range(4).select(F.lit(dt.date(2024, 1, 1)).alias("order_date"), F.lit(0).cast("decimal(4,2)").alias("discount_rate")))
    wh = Warehouse(spark, {}, end="2024-01-01", stored={"fact_order_items": rows})
    assert metrics.custom_metric(wh, "fact_order_items", "avg", "discount_rate").first().value == 0.0


def test_day_offset_counts_from_as_of(spark, sf_dir):
    wh = Warehouse.from_feeds(spark, sf_dir)
    request = metrics.MetricRequest("net_revenue", day_offset=1, as_of=dt.date(2024, 3, 1))
    assert [r.kpi_date for r in metrics.metric_query(wh, request).collect()] == [dt.date(2024, 2, 29)]


def test_calendar_may_be_long(spark):
    days = calendar.dim_date(spark, F.lit(dt.date(1901, 1, 1)), F.lit(dt.date(2200, 12, 31)))
    assert days.count() == (dt.date(2200, 12, 31) - dt.date(1901, 1, 1)).days + 1


@pytest.mark.parametrize(
    "text",
    [
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '/nowhere' USING parquet SELECT * FROM x",
        "FROM range(1) INSERT OVERWRITE DIRECTORY '/nowhere' USING parquet SELECT *",
        "SELECT r'\\' ; DROP TABLE x",
        "SELECT 1 -- note\r; DROP TABLE x",
    ],
)
def test_writes_are_refused(spark, text):
    with pytest.raises(sql.ReadOnlySqlError):
        sql.run_query(spark, text)


def test_keywords_in_strings_are_text(spark):
    assert sql.run_query(spark, "SELECT 'insert; it' AS a, 1 AS `update` -- delete").first().a == "insert; it"
