"""Stored builds, incremental loads and their round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans import incremental, metrics, reconcile, reports, store
from martlet.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from martlet.sources.feeds import FEEDS, loaded_by, read_feeds

UTC = dt.timezone.utc
CUTOFFS = [dt.datetime(2023, 9, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC), dt.datetime(2100, 1, 1, tzinfo=UTC)]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _same_rows(a, b):
    cols = sorted(a.columns)
    both = a.select(*cols, F.lit(1).alias("_n")).union(b.select(*cols, F.lit(-1).alias("_n")))
    return sorted(b.columns) == cols and both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def _refreshed(spark, raw, cutoff):
    """A store refreshed from the rows loaded by ``cutoff``."""
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.refresh(spark, {n: loaded_by(raw[n], FEEDS[n], F.lit(cutoff)) for n in FEEDS}, st)
    return st


def test_refresh_stores_the_lazy_warehouse(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    build_id = store.refresh(spark, raw, st)
    assert st.current()[0] == build_id
    lazy = Warehouse.from_raw(raw)
    for name in WAREHOUSE_TABLES:
        assert _same_rows(st.read(name), lazy.table(name)), name
    counts = {r.table_name: r.row_count for r in st.row_counts().collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)


def test_unpublished_build_is_invisible(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.refresh(spark, raw, st)
    # A build that stopped before publishing: tables written, no manifest row.
    half = st.new_build_id()
    st.write(half, "dim_date", spark.range(1).select(F.current_date().alias("full_date")))
    assert st.current()[0] == first


def test_incremental_equals_refresh_and_resumes(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    root = tempfile.mkdtemp(prefix="incr-")
    st = store.WarehouseStore(spark, root)
    # Stop after the first two cutoffs, then restart with the whole list.
    incremental.incremental_load(spark, raw, st, CUTOFFS[:2])
    assert st.current()[1] == CUTOFFS[1]
    mid_build = st.current()[0]

    # After cutoff c the store equals a refresh over the rows loaded by c.
    expected_mid = _refreshed(spark, raw, CUTOFFS[1])
    for name in WAREHOUSE_TABLES:
        assert _same_rows(st.read(name, mid_build), expected_mid.read(name)), name

    result = incremental.incremental_load(spark, raw, store.WarehouseStore(spark, root), CUTOFFS)
    rows = result.collect()
    assert {r.table_name for r in rows} == set(WAREHOUSE_TABLES)
    assert all(r.last_cutoff is not None for r in rows)
    final = st.current()[0]
    expected = _refreshed(spark, raw, CUTOFFS[2])
    for name in WAREHOUSE_TABLES:
        assert _same_rows(st.read(name, final), expected.read(name)), name

    # Repeating committed cutoffs changes nothing.
    incremental.incremental_load(spark, raw, st, CUTOFFS)
    assert st.current()[0] == final

    # A batch of one payment (made up, for a known order) changes the month of that payment and no other.
    late = CUTOFFS[2] + dt.timedelta(days=1)
    order = st.read("fact_payments").first().order_id
    row = {"payment_id": -5, "order_id": order, "payment_date": dt.date(2024, 3, 5), "payment_method": "wallet", "payment_status": "paid",
           "payment_amount": decimal.Decimal("7.50"), "loaded_at": late}
    extra = spark.createDataFrame([row], FEEDS["payments"].schema)
    raw["payments"] = raw["payments"].unionByName(extra)
    incremental.incremental_load(spark, raw, st, [late])
    newest = st.current()[0]
    assert newest != final
    for name in ("fact_order_items", "fact_support_tickets"):
        assert _same_rows(st.read(name), expected.read(name)), name
    added = st.read("fact_payments").exceptAll(expected.read("fact_payments")).collect()
    assert [r.payment_id for r in added] == [-5] and st.read("fact_payments").count() == expected.read("fact_payments").count() + 1
    monthly = [s.read("fact_monthly_kpis").where("kpi_name = 'payments_collected' and month_start_date_key = 20240301").first().kpi_value
               for s in (expected, st)]
    assert round(monthly[1] - monthly[0], 2) == 7.5


def test_a_stopped_run_can_be_retried_with_a_smaller_cutoff(spark, small_dir, monkeypatch):
    raw = read_feeds(spark, small_dir)
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    early, late = dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as m:
        m.setattr(store.WarehouseStore, "publish", stop)
        with pytest.raises(RuntimeError):
            incremental.incremental_load(spark, raw, st, [late])
    incremental.incremental_load(spark, raw, st, [early])
    for cutoff in (early, late):
        incremental.incremental_load(spark, raw, st, [cutoff])
        expected = _refreshed(spark, raw, cutoff)
        for name in ("fact_order_items", "dim_customer", "fact_monthly_kpis"):
            assert _same_rows(st.read(name), expected.read(name)), (cutoff, name)


def test_a_second_refresh_replaces_the_first_for_readers(spark, small_dir, tmp_path):
    root = str(tmp_path)
    jobs.warehouse_refresh(spark, small_dir, root)
    first = store.WarehouseStore(spark, root).current()[0]
    jobs.warehouse_refresh(spark, small_dir, root)
    assert store.WarehouseStore(spark, root).current()[0] != first
    orders = jobs.warehouse_sql(spark, small_dir, "SELECT count(*) AS n, ';' AS s FROM fact_order_items", root).first()
    assert orders.n == Warehouse.from_raw(read_feeds(spark, small_dir)).fact_order_items.count() and orders.s == ";"


def test_queries_over_a_stored_build_match_the_lazy_warehouse(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.refresh(spark, raw, st)
    stored, lazy = Warehouse.from_store(st), Warehouse.from_raw(raw)
    checks = [
        lambda wh: metrics.kpi_query(wh, metrics.MetricRequest("net_revenue", grain="week")),
        lambda wh: metrics.kpi_query(wh, metrics.MetricRequest("payments_collected", dimensions=("payment_method",))),
        lambda wh: metrics.fact_query(wh, metrics.MetricRequest("items_sold", dimensions=("product",))),
        lambda wh: metrics.compare_periods(wh, "net_revenue", "month"),
        lambda wh: reports.snapshot_latest_day(wh),
        lambda wh: reports.best_selling_products(wh),
    ]
    for check in checks:
        assert _same_rows(check(stored), check(lazy))


def test_stored_answers_follow_the_feed_files(spark, small_dir, tmp_path):
    """Half of the order lines go from the same folder, as if a delivery had been taken back."""
    feeds, root = tmp_path / "feeds", str(tmp_path / "store")
    shutil.copytree(small_dir, feeds)

    def revenue():
        by_sql = jobs.warehouse_sql(spark, str(feeds), "SELECT sum(net_revenue) AS n FROM fact_order_items WHERE order_status = 'completed'", root)
        grains = jobs.reconcile_grains(spark, str(feeds), root).where("kpi_name = 'net_revenue'").first()
        return round(float(by_sql.first().n), 2), grains.monthly_total

    before, build = revenue(), store.WarehouseStore(spark, root).current()[0]
    assert revenue() == before and store.WarehouseStore(spark, root).current()[0] == build
    rows = pq.read_table(f"{small_dir}/order_items.parquet")
    (feeds / "order_items.parquet").chmod(0o644)
    pq.write_table(rows.slice(0, len(rows) // 2), feeds / "order_items.parquet")
    after = revenue()
    direct = Warehouse.from_feeds(spark, str(feeds)).fact_order_items.where("order_status = 'completed'").agg(F.sum("net_revenue")).first()[0]
    assert after[0] == after[1] == round(float(direct), 2) < before[0]


def test_report_is_published_with_its_build(spark, small_dir, tmp_path):
    feeds, root = tmp_path / "feeds", str(tmp_path / "store")
    shutil.copytree(small_dir, feeds)
    # Tickets made up for the test, opened on the day before the last one, so that each of the six questions has an answer.
    eve = Warehouse.from_feeds(spark, small_dir).dim_date.agg(F.date_sub(F.max("full_date"), 1)).first()[0]
    tickets = pq.read_table(f"{small_dir}/support_tickets.parquet")
    made = tickets.slice(0, 20).to_pylist()
    made = [row | {"ticket_id": -1 - i, "created_date": eve} for i, row in enumerate(made)]
    (feeds / "support_tickets.parquet").chmod(0o644)
    pq.write_table(pa.concat_tables([tickets, pa.Table.from_pylist(made, tickets.schema)]), feeds / "support_tickets.parquet")
    rows = jobs.business_report_run(spark, str(feeds), root).collect()
    st = store.WarehouseStore(spark, root)
    assert st.read("business_report").count() == len(rows)
    wh = Warehouse.from_store(st)
    week = reports.week_over_week_revenue(wh).first()
    got = {(r.report, r.item, r.measure): r.value for r in rows}
    assert got["report_week_over_week_revenue", None, "delta_value"] == week.delta_value
    trend = {str(r.kpi_date): r.value for r in reports.daily_trend(wh).collect()}
    assert {i: v for (name, i, _), v in got.items() if name == "report_daily_trend"} == trend
    assert len({name for name, _, _ in got}) == 6


def test_restated_kpis_of_incremental_builds(spark, small_dir):
    raw = read_feeds(spark, small_dir)
    st = store.WarehouseStore(spark, tempfile.mkdtemp(prefix="restated-"))
    old, new = (st.read(store.HISTORY, incremental.load_batch(spark, raw, st, c)).toPandas() for c in CUTOFFS[:2])
    keys = [c for c in old.columns if c not in ("kpi_value", "period_end")]
    both = old.merge(new, on=keys, how="outer", suffixes=("_old", "_new"))
    bounds = {tuple(r) for r in old[["grain", "period_start", "period_end"]].values} & {tuple(r) for r in new[["grain", "period_start", "period_end"]].values}
    expected = {}
    for r in both.itertuples(index=False):
        end = r.period_end_old if isinstance(r.period_end_old, dt.date) else r.period_end_new
        values = [None if v is None or v != v else decimal.Decimal(v).quantize(decimal.Decimal("0.01"), "ROUND_HALF_UP") for v in (r.kpi_value_old, r.kpi_value_new)]
        if (r.grain, r.period_start, end) in bounds and values[0] != values[1]:
            expected[tuple(None if getattr(r, k) != getattr(r, k) else getattr(r, k) for k in keys)] = float((values[1] or 0) - (values[0] or 0))
    frames = [spark.createDataFrame(f, st.read(store.HISTORY).schema) for f in (old, new)]
    got = {tuple(r[k] for k in keys): r.change for r in reconcile.restated_kpis(*frames).collect()}
    assert got == pytest.approx(expected) and len(got) > 10
    assert reconcile.restated_kpis(frames[0], frames[0]).isEmpty()
