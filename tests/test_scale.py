"""Plans of the heavy steps: how often order lines are shuffled, and by what."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from martlet import session
from martlet.operators import ingest, kpis, sketches
from martlet.plans import cube, drilldown, erasure, incremental, operations, store
from martlet.plans.store import WarehouseStore
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import FEEDS

LINE = (
    "order_item_id long, order_id long, order_date date, customer_id long, country string, segment string, category string, "
    "channel string, order_status string, quantity int, gross_revenue decimal(24,4), net_revenue decimal(24,4)"
)


@pytest.fixture
def plan(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_newest_versions_are_chosen_by_one_sort(spark, plan):
    for feed in FEEDS.values():
        text = plan(ingest.current_versions(spark.createDataFrame([], feed.schema), feed))
        assert (text.count("Exchange"), text.count(" Sort "), text.count("Aggregate")) == (1, 1, 0)


def test_kpi_history_shuffles_sums_not_lines(spark, plan):
    names = ("completed_orders", "revenue_by_country", "revenue_by_category")
    text = plan(kpis.daily_members("fact_items", spark.createDataFrame([], LINE), names))
    assert "Window" not in text and "hashpartitioning(order_id" not in text


def test_sales_cube_shuffles_lines_once(spark, plan):
    text = plan(cube.sales_cube(spark.createDataFrame([], LINE)))
    dealt = [row for row in text.splitlines() if "hashpartitioning(" in row]
    assert sum("customer_id" in row or "order_id" in row for row in dealt) == 1


def test_rolling_windows_move_each_sketch_once(spark, plan):
    daily = sketches.daily_sketches(spark.createDataFrame([], LINE))
    assert "hashpartitioning(kpi_date" not in plan(sketches.active_buyers(daily, F.current_date()))


@pytest.fixture
def large_dimensions(spark):
    """Joins as they are planned where no side can be sent to every task."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for key, value in saved.items():
        spark.conf.set(key, value)


def _empty_warehouse(spark, **stored):
    kept = {n: spark.createDataFrame([], f.schema) for n, f in FEEDS.items()}
    return Warehouse(spark, kept, end="2024-01-31", stored=stored)


def test_lines_of_a_build_meet_products_before_orders(spark, plan, large_dimensions):
    text = plan(_empty_warehouse(spark).to_store("fact_order_items"))
    by_product = [row for row in text.splitlines() if "hashpartitioning(product_id" in row]
    assert by_product and text.index("SortMergeJoin [order_id") < text.index("SortMergeJoin [product_id")


def test_cohorts_count_orders_without_a_row_for_each(spark, plan, large_dimensions):
    text = plan(operations.customer_cohort_revenue(_empty_warehouse(spark)))
    assert not [row for row in text.splitlines() if "Aggregate(keys=" in row and "order_id" in row]
    # The join has sorted the lines by order already.
    assert "Sort" not in text[text.index("Window [min(") :].splitlines()[1]


def test_kpi_history_counts_orders_without_a_row_for_each(spark, plan, large_dimensions):
    text = plan(_empty_warehouse(spark).kpi_history)
    assert not [row for row in text.splitlines() if "Aggregate(keys=" in row and ("order_id" in row or "placed" in row)]


def test_an_order_is_marked_once_even_if_a_line_has_no_id(spark):
    rows = [(None, 1, "completed"), (7, 1, "completed"), (8, 2, "completed"), (9, 2, "completed"), (None, 3, "completed"), (5, 4, "open")]
    marked = kpis.with_order_marks(spark.createDataFrame(rows, "order_item_id long, order_id long, order_status string"))
    assert {r.order_id: r.n for r in marked.groupBy("order_id").agg(F.sum(kpis.ORDER_MARK).alias("n")).collect()} == {1: 1, 2: 1, 3: 1}


def test_stored_lines_travel_without_derived_amounts(spark, plan, large_dimensions):
    fact = spark.createDataFrame([], LINE + ", product_id long, brand string, shipment_mode string, unit_price decimal(12,2), discount_rate decimal(5,4)")
    text = plan(drilldown.sales(_empty_warehouse(spark, fact_order_items=fact)))
    rows = text.splitlines()
    scan = next(i for i, row in enumerate(rows) if "Scan" in row and "order_item_id" in row)
    moved = next(row for row in reversed(rows[:scan]) if "Project [" in row)
    assert "order_item_id" in moved and not any(c in moved for c in ("revenue", "country", "category"))


def test_erasure_looks_for_listed_ids_without_a_shuffle(spark, plan, large_dimensions, tmp_path, monkeypatch):
    marks = []
    monkeypatch.setattr(erasure, "_marked", lambda rows, ids: marks.append(ids) or 1 / 0)
    store = WarehouseStore(spark, str(tmp_path))
    store.write("b", "dim_customer", spark.range(3).withColumnRenamed("id", "customer_id"))
    store.write("b", "_versions/customers", spark.range(3).withColumnRenamed("id", "customer_id"))
    store.publish("b")
    with pytest.raises(ZeroDivisionError):
        erasure.erase_customers(store, store.read("dim_customer"), WarehouseStore(spark, f"{tmp_path}/new"))
    assert "BroadcastHashJoin" in plan(spark.range(9).join(marks[0], F.col("id") == F.col("customer_id"), "left"))


@pytest.fixture
def twenty_lines(spark, monkeypatch):
    """Feeds whose largest has 20 rows, where a task should get one row."""
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 1)
    raw = {n: spark.createDataFrame([], f.schema) for n, f in FEEDS.items()}
    return raw | {"order_items": spark.range(20).select(*[F.col("id").cast(t).alias(n) if t.typeName() != "timestamp" else F.current_timestamp().alias(n) for n, t in FEEDS["order_items"].columns])}


@pytest.mark.parametrize("grain", ["weekly", "monthly"])
def test_kpi_history_deals_lines_to_more_tasks_the_more_there_are(spark, plan, large_dimensions, twenty_lines, grain):
    text = plan(getattr(Warehouse.from_raw(twenty_lines, end="2024-01-31"), f"fact_{grain}_kpis"))
    assert set(re.findall(r"hashpartitioning\((?:order|product)_id#\d+L, (\d+)\)", text)) == {"20"}


@pytest.mark.parametrize("build", [
    lambda spark, raw, to: store.refresh(spark, raw, to),
    lambda spark, raw, to: incremental.load_batch(spark, raw, to, dt.datetime(2024, 1, 1)),
], ids=["refresh", "batch"])
def test_builds_deal_rows_to_more_tasks_the_more_there_are(spark, twenty_lines, tmp_path, monkeypatch, build):
    before, seen = spark.conf.get(session.SHUFFLE_PARTITIONS), []

    def stop(*_):
        seen.append(spark.conf.get(session.SHUFFLE_PARTITIONS))
        raise InterruptedError

    for module in (store, incremental):
        monkeypatch.setattr(module, "write_versions", stop)
    with pytest.raises(InterruptedError):
        build(spark, twenty_lines, WarehouseStore(spark, str(tmp_path)))
    assert seen == ["20"] and spark.conf.get(session.SHUFFLE_PARTITIONS) == before


def test_orders_are_counted_in_several_tasks(spark, tmp_path, monkeypatch):
    """Identifiers take few bytes, so all of them would be joined in one task, which has to hold each."""
    target, before, seen = WarehouseStore(spark, str(tmp_path)), spark.conf.get(session.JOINED_SIZE), []
    ids = spark.range(0, 2_000_000, 1, 4).groupBy(F.xxhash64("id")).count()

    def write(build_id, name, df):
        seen.append(df.groupBy(F.spark_partition_id()).count().count())
        raise InterruptedError

    monkeypatch.setattr(target, "write", write)
    with pytest.raises(InterruptedError):
        store.write_kpi_facts(target, "build", ids)
    assert seen[0] > 1 and spark.conf.get(session.JOINED_SIZE) == before
