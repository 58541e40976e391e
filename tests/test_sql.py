"""Read-only SQL over warehouse tables registered by name."""

from __future__ import annotations

import pytest

from martlet.plans import sql
from martlet.plans.warehouse import Warehouse


@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE fact_order_items",
        "INSERT INTO dim_date VALUES (1)",
        "SELECT 1; DROP TABLE dim_date",
        "CREATE TABLE x AS SELECT 1",
    ],
)
def test_statements_that_change_anything_are_refused(spark, text):
    with pytest.raises(sql.ReadOnlySqlError):
        sql.run_query(spark, text)


def test_monthly_sales_over_registered_tables(spark, data_root):
    wh = Warehouse.from_feeds(spark, f"{data_root}/sf0.001")
    names = sql.expose_warehouse(wh)
    assert "fact_order_items" in names and len(names) == 19
    rows = sql.run_query(spark, "-- months with sales\n" + sql.MONTHLY_SALES_SQL).collect()
    assert rows and all(r.completed_orders > 0 for r in rows)
    one = sql.run_query(spark, "SELECT count(*) AS n FROM dim_date WHERE year = :y", {"y": 2024}).collect()
    assert one[0].n == wh.dim_date.where("year = 2024").count() > 0
