"""Named jobs: one function per job, each taking ``(spark, path)``.

``path`` is a folder holding the six raw feeds as Parquet datasets
(``products``, ``customers``, ``shop_orders``, ``order_items``, ``payments``,
``support_tickets``).  Each job returns a lazy DataFrame; jobs that store
tables write them under the session's shared work folder
(``spark.checkpoint.dir``) before returning a summary.

The functions here only pick defaults and wire the warehouse to an operator;
the work itself lives in :mod:`martlet.operators` and :mod:`martlet.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import audits, ingest, kpis, lookups, sketches, spellings
from martlet.plans import (
    affinity,
    analyses,
    cube,
    customers,
    drilldown,
    erasure,
    forecast,
    incremental,
    metrics,
    operations,
    reconcile,
    reports,
    retention,
    sql,
    yearly,
)
from martlet.plans import store as store_mod
from martlet.plans.store import WarehouseStore
from martlet.plans.warehouse import Warehouse
from martlet.session import lasting_dir, new_run_dir
from martlet.sources.feeds import FEEDS, feed_state, loaded_by, read_feed, read_feeds
from martlet.streaming import jobs as streaming
from martlet.streaming.sources import state_root


def _warehouse(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse.from_feeds(spark, path)


def _stored(spark: SparkSession, path: str, root: str | None = None) -> Warehouse:
    """The published build of a feed folder; see :func:`_published`."""
    return Warehouse.from_store(_published(spark, path, root))


# ---------------------------------------------------------------- ingest


def ingest_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows read, copies dropped, versions superseded, quarantined and kept, per feed."""
    return ingest.ingest_report(read_feeds(spark, path))


# ------------------------------------------------------------ star schema


def dim_date(spark: SparkSession, path: str) -> DataFrame:
    """Calendar days from 2018-01-01 to the latest kept order date."""
    return _warehouse(spark, path).dim_date


def period_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Clipped day, week and month periods of the calendar."""
    return _warehouse(spark, path).period_calendar


def dim_lookups(spark: SparkSession, path: str) -> DataFrame:
    """The nine label dimensions in long form."""
    return _warehouse(spark, path).lookups


def dim_customer(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).dim_customer


def dim_product(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).dim_product


def fact_order_items(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_order_items


def fact_payments(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_payments


def fact_support_tickets(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_support_tickets


def fact_daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_daily_kpis


def fact_weekly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_weekly_kpis


def fact_monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return _warehouse(spark, path).fact_monthly_kpis


# ------------------------------------------------------------ single KPIs


def kpi(spark: SparkSession, path: str, name: str) -> DataFrame:
    """History of one KPI at all grains (sliced KPIs carry their member column)."""
    wh = _warehouse(spark, path)
    if name in kpis.SLICED_KPIS:
        return kpis.kpi_slice_series(wh.history(name), name)
    return kpis.kpi_series(wh.history(name), name)


def kpi_new_customers(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "new_customers")


def kpi_new_products(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "new_products")


def kpi_gross_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "gross_revenue")


def kpi_net_revenue(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "net_revenue")


def kpi_items_sold(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "items_sold")


def kpi_completed_orders(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "completed_orders")


def kpi_avg_order_value(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "avg_order_value")


def kpi_payments_collected(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "payments_collected")


def kpi_refund_amount(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "refund_amount")


def kpi_ticket_count(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "ticket_count")


def kpi_open_ticket_count(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "open_ticket_count")


def kpi_revenue_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "revenue_by_segment")


def kpi_revenue_by_country(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "revenue_by_country")


def kpi_revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "revenue_by_category")


def kpi_revenue_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "revenue_by_channel")


def kpi_payments_by_method(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "payments_by_method")


def kpi_tickets_by_type(spark: SparkSession, path: str) -> DataFrame:
    return kpi(spark, path, "tickets_by_type")


def kpi_completed_orders_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct completed orders per period, from the daily sketches stored beside the build."""
    wh, daily = _sketched(spark, path)
    return sketches.completed_orders_approx(wh.period_calendar, daily, wh.start, wh.end)


def _sketched(spark: SparkSession, path: str, root: str | None = None) -> tuple[Warehouse, DataFrame]:
    """The published build and its daily sketches of buyers and orders, made on first use."""
    store = _published(spark, path, root)
    build_id = store.current()[0]
    wh = Warehouse.from_store(store, build_id)
    return wh, store.derived(build_id, "daily_sketches", lambda: sketches.daily_sketches(wh.fact_order_items))


def active_buyers_rolling(spark: SparkSession, path: str, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Approximate buyers and orders of the ``windows`` (in days) ending on each day, per category and overall."""
    wh, daily = _sketched(spark, path)
    return sketches.active_buyers(daily, wh.end, windows)


def kpi_conformed_labels(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The six KPI breakdowns with one spelling per label.

    They are stored beside the build, and so is the spelling chosen for each label (``label_spellings``).
    """
    store = _published(spark, path, root)
    build_id = store.current()[0]
    wh = Warehouse.from_store(store, build_id)
    chosen = store.derived(build_id, "label_spellings", lambda: spellings.label_spellings(wh.kept))
    return store.derived(build_id, "conformed_kpis", lambda: spellings.conformed_breakdowns(wh.sliced_history, chosen))


def kpi_year_over_year(spark: SparkSession, path: str) -> DataFrame:
    """Every monthly KPI and breakdown against the same month, or the same days of it, a year earlier."""
    return yearly.year_over_year(_stored(spark, path))


# ---------------------------------------------------------------- metrics


def metric_daily_series(spark: SparkSession, path: str, metric: str = "net_revenue") -> DataFrame:
    """Whole-business value of one metric per calendar day, in date order."""
    return metrics.kpi_query(_stored(spark, path), metrics.MetricRequest(metric))


def metric_total(
    spark: SparkSession, path: str, metric: str = "net_revenue", grain: str = "day", trailing_days: int | None = 30
) -> DataFrame:
    """One metric collapsed over the stored periods of a trailing window."""
    req = metrics.MetricRequest(metric, grain=grain, trailing_days=trailing_days, aggregate_over_time=True)
    return metrics.kpi_query(_stored(spark, path), req)


def metric_by_period(spark: SparkSession, path: str, metric: str = "net_revenue", grain: str = "week") -> DataFrame:
    """One metric per stored week or month."""
    return metrics.kpi_query(_stored(spark, path), metrics.MetricRequest(metric, grain=grain))


def metric_kpi_slice(
    spark: SparkSession, path: str, metric: str = "net_revenue", dimension: str = "channel", grain: str = "day"
) -> DataFrame:
    """A stored breakdown (default net revenue by channel) per period."""
    req = metrics.MetricRequest(metric, grain=grain, dimensions=(dimension,))
    return metrics.kpi_query(_stored(spark, path), req)


def metric_fact_breakdown(
    spark: SparkSession, path: str, metric: str = "items_sold", dimension: str = "product"
) -> DataFrame:
    """Any allowed metric and dimension per day, from the base fact."""
    req = metrics.MetricRequest(metric, dimensions=(dimension,))
    return metrics.fact_query(_stored(spark, path), req)


def metric_multi_dimension(
    spark: SparkSession,
    path: str,
    metric: str = "net_revenue",
    dimensions: tuple[str, ...] = ("country", "channel"),
    aggregate_over_time: bool = False,
) -> DataFrame:
    """One metric grouped by several dimensions, per day or over the whole calendar."""
    req = metrics.MetricRequest(metric, dimensions=dimensions, aggregate_over_time=aggregate_over_time)
    return metrics.fact_query(_stored(spark, path), req)


def metric_trailing_days(
    spark: SparkSession, path: str, metric: str = "net_revenue", days: int = 7, as_of=None
) -> DataFrame:
    """Daily values over the last ``days`` days up to ``as_of`` (default the anchor)."""
    req = metrics.MetricRequest(metric, trailing_days=days, as_of=as_of)
    return metrics.kpi_query(_stored(spark, path), req)


def metric_day_offset(spark: SparkSession, path: str, metric: str = "payments_collected", k: int = 1) -> DataFrame:
    """One metric on the day ``k`` days before the anchor."""
    return metrics.kpi_query(_stored(spark, path), metrics.MetricRequest(metric, day_offset=k))


def metric_top_k(
    spark: SparkSession,
    path: str,
    metric: str = "net_revenue",
    dimension: str = "brand",
    direction: str = "desc",
    n: int = 5,
) -> DataFrame:
    """Top (or bottom) ``n`` members of a dimension over the whole calendar."""
    req = metrics.MetricRequest(
        metric,
        dimensions=(dimension,),
        aggregate_over_time=True,
        order_by_metric=metric,
        order_direction=direction,
        limit=n,
    )
    return metrics.fact_query(_stored(spark, path), req)


def metric_period_comparison(spark: SparkSession, path: str, metric: str = "net_revenue", grain: str = "week") -> DataFrame:
    """The latest stored period against the one before."""
    return metrics.compare_periods(_stored(spark, path), metric, grain)


def metric_custom(
    spark: SparkSession,
    path: str,
    table: str = "fact_order_items",
    aggregate: str = "avg",
    column: str | None = "discount_rate",
    filters: dict | None = None,
    **request,
) -> DataFrame:
    """A user-defined metric (default: mean discount of completed webshop lines per day).

    ``request`` may give a grain, dimensions, a window, ranking and a limit.
    """
    if filters is None:
        filters = {"channel": "webshop", "order_status": "completed"}
    return metrics.custom_metric(_stored(spark, path), table, aggregate, column, filters, **request)


def metric_custom_breakdown(
    spark: SparkSession,
    path: str,
    table: str = "fact_order_items",
    aggregate: str = "count_distinct",
    column: str | None = "customer_id",
    filters: dict | None = None,
    **request,
) -> DataFrame:
    """A whole request for a user-defined metric.

    By default: the 100 largest groups of buyers per month, country and category over the last 365 days.
    """
    if filters is None:
        filters = {"order_status": "completed"}
    if not request:
        request = dict(
            dimensions=("country", "category"), grain="month", trailing_days=365, order_by_metric="custom", order_direction="desc", limit=100
        )
    return metrics.custom_metric(_stored(spark, path), table, aggregate, column, filters, **request)


def semantic_metric_query(spark: SparkSession, path: str, **request) -> DataFrame:
    """Validate a metric request and answer it from KPI history or base facts.

    Without arguments: net revenue by channel and segment over the last 30
    days, ranked, top 10 - a request that KPI history cannot answer, so it is
    routed to the base fact.
    """
    if not request:
        request = dict(
            metric="net_revenue",
            dimensions=("channel", "segment"),
            trailing_days=30,
            aggregate_over_time=True,
            order_by_metric="net_revenue",
            limit=10,
        )
    return metrics.metric_query(_stored(spark, path), metrics.MetricRequest(**request))


# ---------------------------------------------------------------- reports


def report_week_over_week_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.week_over_week_revenue(_stored(spark, path))


def report_best_selling_products(spark: SparkSession, path: str, top_n: int = 10, days: int = 30) -> DataFrame:
    return reports.best_selling_products(_stored(spark, path), top_n, days)


def report_net_revenue_7d(spark: SparkSession, path: str) -> DataFrame:
    return reports.net_revenue_last_days(_stored(spark, path), 7)


def report_payments_by_method(spark: SparkSession, path: str) -> DataFrame:
    return reports.payments_by_method_yesterday(_stored(spark, path))


def report_tickets_by_type(spark: SparkSession, path: str) -> DataFrame:
    return reports.tickets_by_type_yesterday(_stored(spark, path))


def report_daily_trend(spark: SparkSession, path: str, metric: str = "net_revenue", days: int = 14) -> DataFrame:
    return reports.daily_trend(_stored(spark, path), metric, days)


def snapshot_latest_day(spark: SparkSession, path: str) -> DataFrame:
    return reports.snapshot_latest_day(_stored(spark, path))


def snapshot_latest_week(spark: SparkSession, path: str) -> DataFrame:
    return reports.snapshot_latest_week(_stored(spark, path))


def snapshot_latest_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.snapshot_latest_month(_stored(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.table_row_counts(_stored(spark, path))


# --------------------------------------------------------------- analyses


def revenue_by_category_ranked(spark: SparkSession, path: str) -> DataFrame:
    return analyses.revenue_by_category_ranked(_stored(spark, path))


def revenue_by_shipment_mode(spark: SparkSession, path: str) -> DataFrame:
    return analyses.revenue_by_shipment_mode(_stored(spark, path))


def top_customers_by_revenue(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return analyses.top_customers_by_revenue(_stored(spark, path), n)


def avg_discount_by_category(spark: SparkSession, path: str) -> DataFrame:
    return analyses.avg_discount_by_category(_stored(spark, path))


def top_brand_this_month(spark: SparkSession, path: str) -> DataFrame:
    return analyses.top_brand_this_month(_stored(spark, path))


def sales_cube(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Monthly sales for every combination of country, segment, category and channel, stored beside its build."""
    store = _published(spark, path, root)
    build_id = store.current()[0]
    return store.derived(build_id, "sales_cube", lambda: cube.sales_cube(store.read("fact_order_items", build_id)))


def customer_profile(spark: SparkSession, path: str) -> DataFrame:
    """One current profile per customer: orders, revenue, favourite category, refunds and tickets."""
    return customers.customer_profile(_stored(spark, path))


def revenue_as_sold(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Monthly revenue by the country customers had when ordering and their country now.

    The dated history of all customer versions is stored beside the build as ``customer_history``.
    """
    store = _published(spark, path, root)
    build_id = store.current()[0]
    history = store.derived(build_id, "customer_history", lambda: customers.customer_history(read_feed(spark, path, "customers")))
    return customers.revenue_as_sold(store.read("fact_order_items", build_id), history)


def product_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of products bought in one order, with their lift."""
    return affinity.product_affinity(_stored(spark, path).fact_order_items)


def category_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Daily revenue per category for the next four weeks, with a backtest on the last four."""
    return forecast.category_revenue_forecast(_stored(spark, path))


def customer_purchase_forecast(spark: SparkSession, path: str) -> DataFrame:
    """How likely each customer orders within 90 days, with a backtest on the last 90."""
    return retention.purchase_forecast(_stored(spark, path))


# ------------------------------------------------------------------ audits


def audit_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_keys(read_feeds(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_foreign_keys(_warehouse(spark, path).kept)


def audit_late_rows(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_late_rows(read_feeds(spark, path))


def audit_label_variants(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_label_variants(_warehouse(spark, path).kept)


def reconcile_grains(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    return reconcile.reconcile_grains(_stored(spark, path, root))


def reconcile_kpi_slices(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    return reconcile.reconcile_kpi_slices(_stored(spark, path, root))


def reconcile_kpi_sources(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    return reconcile.reconcile_kpi_sources(_stored(spark, path, root))


# ------------------------------------------------- stored and streamed jobs

# Load cutoffs of the incremental job before its last one, the latest delivery.
DEFAULT_CUTOFFS = (
    dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
)

# Default cutoff between the first and the second load of the lookup reload.
DEFAULT_RELOAD_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def operational_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Write clean current-state tables and quarantined rows; return the report."""
    out = ingest.write_ingest(read_feeds(spark, path), new_run_dir(spark, "operational_ingest"))
    return spark.read.parquet(out.report)


def _store(spark: SparkSession, path: str, root: str | None) -> WarehouseStore:
    return WarehouseStore(spark, root or lasting_dir(spark, "warehouse", path))


def _refresh(spark: SparkSession, path: str, store: WarehouseStore, **options) -> str:
    # Taken first: a file that changes while the build runs makes the build outdated.
    state = feed_state(spark, path)
    return store_mod.refresh(spark, read_feeds(spark, path), store, feeds=state, **options)


def _published(spark: SparkSession, path: str, root: str | None) -> WarehouseStore:
    """The store of a feed folder, refreshed first unless its build was made from the files that lie there now."""
    store = _store(spark, path, root)
    if store.current_from(feed_state(spark, path)) is None:
        _refresh(spark, path, store)
    return store


def warehouse_refresh(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Build the whole warehouse and publish it in place of the last build; return stored row counts.

    ``root`` names the store; by default each feed folder has one of its own.
    """
    store = _store(spark, path, root)
    return store.row_counts(_refresh(spark, path, store))


def customer_erasure(spark: SparkSession, path: str, ids: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Publish the warehouse without the customers ``ids`` (default: suspended ones) in a store of its own.

    ``root`` names that store; return the rows deleted, masked and left per changed table.
    """
    store = _published(spark, path, None)
    if ids is None:
        ids = erasure.suspended_customers(Warehouse.from_store(store).kept["customers"])
    return erasure.erase_customers(store, ids, WarehouseStore(spark, root or new_run_dir(spark, "customer_erasure")))


def business_report_run(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Build and publish the warehouse together with the answers to the six standard questions; return these."""
    store = _store(spark, path, root)
    return store.read("business_report", _refresh(spark, path, store, extras={"business_report": reports.business_report}))


def latest_load(spark: SparkSession, path: str) -> dt.datetime:
    """The latest load timestamp in the feeds."""
    last = max(filter(None, (df.agg(F.max(FEEDS[n].version)).first()[0] for n, df in read_feeds(spark, path).items())))
    return last.astimezone(dt.timezone.utc)


def kpi_history_restatement(
    spark: SparkSession, path: str, earlier: dt.datetime | None = None, later: dt.datetime | None = None
) -> DataFrame:
    """KPI rows whose value changed between the incremental builds at two load cutoffs.

    By default: the last of :data:`DEFAULT_CUTOFFS` and the latest load timestamp in the feeds.
    """
    store, raw = WarehouseStore(spark, new_run_dir(spark, "kpi_restatement")), read_feeds(spark, path)
    cutoffs = sorted({earlier or DEFAULT_CUTOFFS[-1], later or latest_load(spark, path)})
    builds = [incremental.load_batch(spark, raw, store, cutoff) for cutoff in cutoffs]
    return reconcile.restated_kpis(*(store.read(store_mod.HISTORY, b) for b in (builds[0], builds[-1])))


def warehouse_incremental_load(spark: SparkSession, path: str, cutoffs=None, root: str | None = None) -> DataFrame:
    """Apply the feeds in load-time batches to a stored warehouse.

    ``root`` names the store to continue; by default a new one is started.  The
    default cutoffs end with the latest load timestamp in the feeds, so a later
    run takes up what has been delivered since.
    """
    if cutoffs is None:
        last = latest_load(spark, path)
        cutoffs = [*(c for c in DEFAULT_CUTOFFS if c < last), last]
    store = WarehouseStore(spark, root or new_run_dir(spark, "warehouse_incremental"))
    return incremental.incremental_load(spark, read_feeds(spark, path), store, list(cutoffs))


def warehouse_sql(spark: SparkSession, path: str, text: str = sql.MONTHLY_SALES_SQL, root: str | None = None) -> DataFrame:
    """Register the published warehouse tables by name and run one read-only query.

    A store without a build is refreshed first.
    """
    sql.expose_build(_published(spark, path, root))
    return sql.run_query(spark, text)


def stream_daily_revenue(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Daily net revenue and completed orders maintained from streamed orders and lines.

    State and progress stay under ``root``, so a restarted job goes on where the last one ended.
    A feed that is a single file is streamed anew once it has been rewritten.
    """
    root = root or lasting_dir(spark, "stream_daily_revenue", path)
    return streaming.daily_revenue_stream(spark, path, state_root(spark, path, ("shop_orders", "order_items"), root))


def stream_ticket_status(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Ticket counts by type and current status from the ticket stream; ``root`` as above."""
    root = root or lasting_dir(spark, "stream_ticket_status", path)
    return streaming.ticket_status_stream(spark, path, state_root(spark, path, ("support_tickets",), root))


def dim_append_new(spark: SparkSession, path: str, cutoff: dt.datetime = DEFAULT_RELOAD_CUTOFF) -> DataFrame:
    """Lookups after a first load up to ``cutoff`` and a second load of everything."""
    raw = read_feeds(spark, path)
    first = {
        name: ingest.kept_current(loaded_by(raw[name], feed, F.lit(cutoff)), feed) for name, feed in FEEDS.items()
    }
    second = {name: ingest.kept_current(raw[name], feed) for name, feed in FEEDS.items()}
    return lookups.dim_append_new(first, second)


def star_drilldown(spark: SparkSession, path: str, subject: str = "sales") -> DataFrame:
    """Fact rows with labels, date parts and entity attributes for drill-down."""
    return drilldown.drilldown(_stored(spark, path), subject)


# ------------------------------------------------------ operational follow-ups


def ticket_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Tickets waiting (open or pending the customer) at the end of each calendar day."""
    wh = _warehouse(spark, path)
    return operations.ticket_backlog(read_feeds(spark, path)["support_tickets"], wh.dim_date)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Per order month, completed orders paid exactly, short, over or not at all."""
    return operations.payment_reconciliation(_warehouse(spark, path))


def customer_cohort_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Completed net revenue, buyers and orders per signup-month cohort and order month."""
    return operations.customer_cohort_revenue(_warehouse(spark, path))
