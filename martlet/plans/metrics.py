"""Business metrics: a catalog and three query functions over the warehouse.

* :func:`kpi_query` answers from stored KPI history (whole business, or one
  of the six stored breakdowns).  A time window keeps whole periods: a period
  is in when its *start* lies in the window.
* :func:`fact_query` answers from the base fact with the metric's filter and
  any allowed combination of dimensions.  A window tests each row's date.
* :func:`compare_periods` compares the latest stored period with the one
  before.

:func:`metric_query` validates a request and routes it: stored history when
there is no dimension or exactly one stored breakdown, the base fact
otherwise.  Every result has ``kpi_date`` (the period start) unless the
request collapses time, the label columns of the requested dimensions and a
``value`` rounded half up to cents.

Scale: base-fact queries filter before they join, join labels only for the
requested dimensions, and aggregate with partial aggregation; ranking uses
``orderBy().limit()``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.values import cents, percent_change
from martlet.operators import calendar as cal
from martlet.operators import kpis
from martlet.plans.warehouse import Warehouse


class MetricRequestError(ValueError):
    """A metric request breaks one of the request rules."""


@dataclass(frozen=True)
class Dimension:
    """A label a metric can be broken down by."""

    name: str
    column: str  # column on the base table (after label joins)
    output: str  # column name in results


DIMENSIONS = {
    d.name: d
    for d in (
        Dimension("country", "country", "country_code"),
        Dimension("segment", "segment", "segment_name"),
        Dimension("category", "category", "category_name"),
        Dimension("brand", "brand", "brand_name"),
        Dimension("product", "product_name", "product_name"),
        Dimension("channel", "channel", "channel_name"),
        Dimension("shipment_mode", "shipment_mode", "shipment_mode_name"),
        Dimension("payment_method", "payment_method", "payment_method_name"),
        Dimension("ticket_type", "ticket_type", "ticket_type_name"),
        Dimension("priority", "priority", "priority_name"),
    )
}

SALES_DIMENSIONS = ("country", "segment", "category", "channel", "brand", "product")
TICKET_DIMENSIONS = ("ticket_type", "country", "segment", "priority")


@dataclass(frozen=True)
class Metric:
    """A metric: base table, date column, filters, measure and allowed dimensions.

    ``measure`` is one of ``sum:<column>``, ``avg:<column>``, ``count`` or
    ``count_distinct:<column>``; ``ratio`` metrics divide two sums.
    """

    name: str
    table: str
    date_column: str
    measure: str
    filters: tuple[tuple[str, object], ...] = ()
    dimensions: tuple[str, ...] = ()
    grains: tuple[str, ...] = cal.GRAINS
    description: str = ""


CATALOG: dict[str, Metric] = {
    m.name: m
    for m in (
        Metric("net_revenue", "fact_order_items", "order_date", "sum:net_revenue",
               (("order_status", "completed"),), SALES_DIMENSIONS,
               description="Post-discount revenue of completed order lines."),
        Metric("gross_revenue", "fact_order_items", "order_date", "sum:gross_revenue",
               (("order_status", "completed"),), SALES_DIMENSIONS,
               description="Pre-discount revenue of completed order lines."),
        Metric("items_sold", "fact_order_items", "order_date", "sum:quantity",
               (("order_status", "completed"),), SALES_DIMENSIONS,
               description="Units on completed order lines."),
        Metric("completed_orders", "fact_order_items", "order_date", "count_distinct:order_id",
               (("order_status", "completed"),), SALES_DIMENSIONS,
               description="Distinct completed orders with at least one line."),
        Metric("avg_order_value", "fact_order_items", "order_date", "ratio:net_revenue/order_id",
               (("order_status", "completed"),), (),
               description="Net revenue over completed orders."),
        Metric("payments_collected", "fact_payments", "payment_date", "sum:payment_amount",
               (("payment_status", "paid"),), ("payment_method",),
               description="Amount of paid payments."),
        Metric("refund_amount", "fact_payments", "payment_date", "sum:payment_amount",
               (("payment_status", "refunded"),), ("payment_method",),
               description="Amount of refunded payments."),
        Metric("ticket_count", "fact_support_tickets", "created_date", "count",
               (), TICKET_DIMENSIONS, description="Tickets opened."),
        Metric("open_ticket_count", "fact_support_tickets", "created_date", "count",
               (("ticket_status", "open"),), TICKET_DIMENSIONS,
               description="Tickets opened whose current status is open."),
        Metric("new_customers", "dim_customer", "signup_date", "count", (), (),
               description="Customers who signed up."),
        Metric("new_products", "dim_product", "created_date", "count", (), ("category", "brand"),
               description="Products listed."),
    )
}

# Breakdowns stored in KPI history: (metric, dimension) -> sliced KPI name.
STORED_BREAKDOWNS = {
    ("net_revenue", "country"): "revenue_by_country",
    ("net_revenue", "segment"): "revenue_by_segment",
    ("net_revenue", "category"): "revenue_by_category",
    ("net_revenue", "channel"): "revenue_by_channel",
    ("payments_collected", "payment_method"): "payments_by_method",
    ("ticket_count", "ticket_type"): "tickets_by_type",
}


@dataclass(frozen=True)
class MetricRequest:
    """A metric request.  See :func:`validate` for the rules."""

    metric: str
    grain: str = "day"
    dimensions: tuple[str, ...] = ()
    trailing_days: int | None = None
    day_offset: int | None = None
    aggregate_over_time: bool = False
    compare_to: str | None = None
    order_by_metric: str | None = None
    order_direction: str = "desc"
    limit: int | None = None
    as_of: dt.date | None = None


def validate(req: MetricRequest, metric: Metric | None = None) -> Metric:
    """Check a request against its metric, by default that of the catalog; return the metric."""
    metric = metric or CATALOG.get(req.metric)
    if metric is None:
        raise MetricRequestError(f"unknown metric {req.metric!r}")
    if req.grain not in metric.grains:
        raise MetricRequestError(f"grain {req.grain!r} is not allowed for {req.metric}")
    for d in req.dimensions:
        if d not in metric.dimensions:
            raise MetricRequestError(f"dimension {d!r} is not allowed for {req.metric}")
    if len(set(req.dimensions)) != len(req.dimensions):
        raise MetricRequestError("a dimension is repeated")
    if req.trailing_days is not None and req.trailing_days <= 0:
        raise MetricRequestError("trailing_days must be greater than 0")
    if req.day_offset is not None and req.day_offset < 0:
        raise MetricRequestError("day_offset must be 0 or more")
    if req.compare_to is not None:
        if req.compare_to != "previous_period":
            raise MetricRequestError("compare_to must be 'previous_period'")
        if req.dimensions or req.trailing_days or req.day_offset is not None or req.limit or req.order_by_metric:
            raise MetricRequestError(
                "a comparison takes no dimensions, window, ranking or limit"
            )
    if req.order_direction not in ("asc", "desc"):
        raise MetricRequestError("order_direction must be 'asc' or 'desc'")
    if req.order_by_metric is not None and req.order_by_metric != req.metric:
        raise MetricRequestError("order_by_metric must equal the metric")
    if req.limit is not None and req.limit <= 0:
        raise MetricRequestError("limit must be greater than 0")
    return metric


# ------------------------------------------------------------------ helpers


def _window_upper(wh: Warehouse, as_of: dt.date | None) -> Column:
    return cal.as_date_column(as_of) if as_of is not None else wh.anchor


def _window(wh: Warehouse, req: MetricRequest) -> tuple[Column | None, Column | None]:
    """First and last date of a request, None for an open side (trailing days win over a day offset)."""
    upper = _window_upper(wh, req.as_of)
    if req.trailing_days is not None:
        return F.date_sub(upper, req.trailing_days - 1), upper
    if req.day_offset is not None:
        return F.date_sub(upper, req.day_offset), F.date_sub(upper, req.day_offset)
    return None, upper if req.as_of is not None else None


def _date_filter(day: Column, wh: Warehouse, req: MetricRequest) -> Column:
    first, last = _window(wh, req)
    since = day >= first if first is not None else F.lit(True)
    return since & (day <= last) if last is not None else since


def _order(df: DataFrame, group_cols: list[str], req: MetricRequest) -> DataFrame:
    """Rank by value when asked (ties on the group columns), else by group columns."""
    ties = [F.col(c).asc_nulls_last() for c in group_cols]
    if req.order_by_metric or req.limit:
        first = F.col("value").asc_nulls_last() if req.order_direction == "asc" else F.col("value").desc_nulls_last()
        df = df.orderBy(first, *ties)
        return df.limit(req.limit) if req.limit else df
    return df.orderBy(*ties) if ties else df


# --------------------------------------------------------------- KPI source


def kpi_query(wh: Warehouse, req: MetricRequest) -> DataFrame:
    """Answer from stored KPI history (no dimension or one stored breakdown)."""
    validate(req)
    if len(req.dimensions) > 1 or (
        req.dimensions and (req.metric, req.dimensions[0]) not in STORED_BREAKDOWNS
    ):
        raise MetricRequestError("KPI history stores no such breakdown; use fact_query")
    dim = DIMENSIONS[req.dimensions[0]] if req.dimensions else None
    if dim is not None:
        kpi_name = STORED_BREAKDOWNS[(req.metric, dim.name)]
        rows = wh.history(kpi_name).where(F.col("grain") == req.grain)
        label_cols = [F.col(dim.column).alias(dim.output)]
        group_cols = [dim.output]
    else:
        kpi_name = req.metric
        rows = wh.history(kpi_name).where((F.col("grain") == req.grain) & kpis.whole_business())
        label_cols, group_cols = [], []
    rows = rows.where(_date_filter(F.col("period_start"), wh, req))
    if req.aggregate_over_time:
        if req.metric == "avg_order_value":
            return _order(_aov_over_periods(wh, req, rows), group_cols, req)
        keyed = rows.select(*label_cols, "kpi_value")
        out = keyed.groupBy(*group_cols).agg(F.sum("kpi_value").alias("value")) if group_cols else keyed.agg(
            F.sum("kpi_value").alias("value")
        )
        return _order(out.select(*group_cols, cents(F.col("value")).alias("value")), group_cols, req)
    out = rows.select(
        F.col("period_start").alias("kpi_date"), *label_cols, cents(F.col("kpi_value")).alias("value")
    )
    return _order(out, ["kpi_date", *group_cols], req)


def _aov_over_periods(wh: Warehouse, req: MetricRequest, aov_rows: DataFrame) -> DataFrame:
    """Average order value over several stored periods: total net / total orders."""
    periods = aov_rows.select("period_start")
    parts = (
        wh.history("net_revenue", "completed_orders")
        .where((F.col("grain") == req.grain) & kpis.whole_business())
        .join(periods, "period_start", "left_semi")
    )
    totals = parts.agg(
        F.sum(F.when(F.col("kpi_name") == "net_revenue", F.col("kpi_value"))).alias("net"),
        F.sum(F.when(F.col("kpi_name") == "completed_orders", F.col("kpi_value"))).alias("orders"),
        F.count(F.lit(1)).alias("n"),
    )
    value = F.when(F.col("n") == 0, F.lit(None)).when(F.col("orders") > 0, kpis.exact_ratio(F.col("net"), F.col("orders"))).otherwise(
        F.lit(0)
    )
    return totals.select(cents(value).alias("value"))


# -------------------------------------------------------------- fact source


def base_table(
    wh: Warehouse, metric: Metric, dimensions: tuple[str, ...], first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """The metric's base rows with its filters applied and labels joined.

    Months outside the dates ``first`` to ``last`` may be left out.
    """
    df = wh.dated(metric.table, first, last)
    for col, value in metric.filters:
        df = df.where(F.col(col) == value)
    if "product" in dimensions and "product_name" not in df.columns:
        df = df.join(wh.dim_product.select("product_id", "product_name"), "product_id")
    return df


def measure_of(metric: Metric, df: DataFrame, rows: Column | None = None) -> Column:
    """The metric's aggregate over ``df``, or over those of its rows where ``rows`` is true."""

    def col(name: str) -> Column:
        return F.col(name) if rows is None else F.when(rows, F.col(name))

    kind, _, arg = metric.measure.partition(":")
    if kind == "sum":
        return F.sum(col(arg))
    if kind == "avg":
        return _average(col(arg), df.schema[arg].dataType)
    if kind == "count":
        return F.count(F.lit(1)) if rows is None else F.count_if(rows)
    if kind == "count_distinct":
        return F.count_distinct(col(arg))
    if kind == "ratio":
        num, den = arg.split("/")
        orders = F.count_distinct(col(den))
        return F.when(orders > 0, kpis.exact_ratio(F.sum(col(num)), orders))
    raise MetricRequestError(f"unknown measure {metric.measure!r}")


def period_start_of(day: Column, grain: str, wh: Warehouse) -> Column:
    if grain == "day":
        return day
    if grain == "week":
        return cal.week_start(day, wh.start)
    return cal.month_start(day, wh.start)


def fact_query(wh: Warehouse, req: MetricRequest) -> DataFrame:
    """Answer from the base fact: any allowed dimensions, row-level windows."""
    return _from_base(wh, validate(req), req)


def _from_base(wh: Warehouse, metric: Metric, req: MetricRequest) -> DataFrame:
    df = base_table(wh, metric, req.dimensions, *_window(wh, req))
    day = F.col(metric.date_column)
    df = df.where(_date_filter(day, wh, req))
    dims = [DIMENSIONS[d] for d in req.dimensions]
    keys = [F.col(d.column).alias(d.output) for d in dims]
    group_cols = [d.output for d in dims]
    if not req.aggregate_over_time:
        keys = [period_start_of(day, req.grain, wh).alias("kpi_date"), *keys]
        group_cols = ["kpi_date", *group_cols]
    if group_cols:
        out = df.groupBy(*keys).agg(measure_of(metric, df).alias("value"))
    else:
        out = df.agg(measure_of(metric, df).alias("value"))
    return _order(out.select(*group_cols, cents(F.col("value")).alias("value")), group_cols, req)


# --------------------------------------------------------------- comparison


def compare_periods(wh: Warehouse, metric: str, grain: str = "week") -> DataFrame:
    """The latest stored period of ``grain`` against the one before.

    One row (none when fewer than two periods exist): current_period_start,
    previous_period_start, current_value, previous_value, delta_value and
    delta_pct (null when the previous value is 0).  Values are rounded to
    cents before the change is computed.
    """
    validate(MetricRequest(metric, grain=grain, compare_to="previous_period"))
    hist = wh.history(metric)
    rows = hist.where((F.col("grain") == grain) & kpis.whole_business()).select(
        "period_start", F.round("kpi_value", 2).alias("v")
    )
    last_two = rows.orderBy(F.desc("period_start")).limit(2)
    pair = last_two.agg(
        F.max("period_start").alias("current_period_start"),
        F.min("period_start").alias("previous_period_start"),
        F.max_by("v", "period_start").alias("cur"),
        F.min_by("v", "period_start").alias("prev"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") == 2)
    delta = F.col("cur") - F.col("prev")
    return pair.select(
        "current_period_start",
        "previous_period_start",
        F.col("cur").cast("double").alias("current_value"),
        F.col("prev").cast("double").alias("previous_value"),
        F.round(delta, 2).cast("double").alias("delta_value"),
        percent_change(F.col("cur"), F.col("prev")).alias("delta_pct"),
    )


# ------------------------------------------------------------------ routing


def metric_query(wh: Warehouse, req: MetricRequest) -> DataFrame:
    """Validate a request and answer it from the cheapest correct source."""
    validate(req)
    if req.compare_to == "previous_period":
        return compare_periods(wh, req.metric, req.grain)
    stored = not req.dimensions or (
        len(req.dimensions) == 1 and (req.metric, req.dimensions[0]) in STORED_BREAKDOWNS
    )
    return kpi_query(wh, req) if stored else fact_query(wh, req)


# -------------------------------------------------------- custom metrics


CUSTOM_TABLES = {
    "fact_order_items": "order_date",
    "fact_payments": "payment_date",
    "fact_support_tickets": "created_date",
    "dim_customer": "signup_date",
    "dim_product": "created_date",
}

AGGREGATES = ("sum", "avg", "count", "count_distinct")


def _average(values: Column, kind: T.DataType) -> Column:
    """Mean of a column; of decimals with enough digits to be rounded once."""
    if not isinstance(kind, T.DecimalType):
        return F.avg(values)
    return F.when(F.count(values) > 0, kpis.exact_ratio(F.sum(values), F.count(values), kind.scale))


def custom_metric(
    wh: Warehouse,
    table: str,
    aggregate: str,
    column: str | None = None,
    filters: dict[str, object] | None = None,
    **request,
) -> DataFrame:
    """A user-defined metric: kpi_date, labels of the dimensions, value (rounded to cents).

    ``aggregate`` is ``sum``, ``avg``, ``count`` (rows) or ``count_distinct``
    of ``column`` over ``table``'s rows matching every equality filter.
    ``request`` takes the fields of :class:`MetricRequest` that a catalog metric
    takes on its base table: grain, dimensions, windows, ranking and limit.  Any
    dimension whose label the table carries is allowed; ranking is by ``"custom"``.
    """
    if table not in CUSTOM_TABLES:
        raise MetricRequestError(f"unknown base table {table!r}")
    if aggregate not in AGGREGATES:
        raise MetricRequestError(f"unknown aggregate {aggregate!r}")
    if request.get("compare_to") is not None:
        raise MetricRequestError("a custom metric has no stored periods to compare")
    columns = wh.table(table).columns
    if aggregate != "count" and (column is None or column not in columns):
        raise MetricRequestError(f"unknown column {column!r} of {table}")
    for name in filters or {}:
        if name not in columns:
            raise MetricRequestError(f"unknown filter column {name!r} of {table}")
    labels = tuple(d.name for d in DIMENSIONS.values() if d.column in columns or (d.name == "product" and "product_id" in columns))
    measure = aggregate if aggregate == "count" else f"{aggregate}:{column}"
    metric = Metric("custom", table, CUSTOM_TABLES[table], measure, tuple((filters or {}).items()), labels)
    req = MetricRequest("custom", **request)
    return _from_base(wh, validate(req, metric), req)


# Reference SQL (DuckDB) for the metric queries at their default parameters,
# over the warehouse's reference expressions (see ``reference_sql``).
_WHOLE = (
    "country = 'all' AND segment = 'all' AND category = 'all' AND channel = 'all' "
    "AND payment_method = 'all' AND ticket_type = 'all'"
)

NET_REVENUE_DAILY_SERIES_SQL = f"""
SELECT period_start AS kpi_date, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND kpi_name = 'net_revenue' AND {_WHOLE} ORDER BY kpi_date
"""

NET_REVENUE_LAST_30_DAYS_TOTAL_SQL = f"""
SELECT CAST(round(sum(kpi_value), 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND kpi_name = 'net_revenue' AND {_WHOLE} AND period_start >= (SELECT cal_end FROM cal) - 29
"""

NET_REVENUE_BY_WEEK_SQL = f"""
SELECT period_start AS kpi_date, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'week' AND kpi_name = 'net_revenue' AND {_WHOLE} ORDER BY kpi_date
"""

NET_REVENUE_BY_CHANNEL_DAILY_SQL = """
SELECT period_start AS kpi_date, channel AS channel_name, CAST(round(kpi_value, 2) AS DOUBLE) AS value
FROM kpi_history WHERE grain = 'day' AND kpi_name = 'revenue_by_channel'
"""

ITEMS_SOLD_BY_PRODUCT_DAILY_SQL = """
SELECT f.order_date AS kpi_date, p.product_name, CAST(round(sum(f.quantity), 2) AS DOUBLE) AS value
FROM fact_order_items f JOIN dim_product p USING (product_id)
WHERE f.order_status = 'completed' GROUP BY ALL
"""

NET_REVENUE_BY_COUNTRY_AND_CHANNEL_DAILY_SQL = """
SELECT order_date AS kpi_date, country AS country_code, channel AS channel_name,
       CAST(round(sum(net_revenue), 2) AS DOUBLE) AS value
FROM fact_order_items WHERE order_status = 'completed' GROUP BY ALL ORDER BY ALL
"""

NET_REVENUE_LAST_7_DAYS_SQL = f"""
SELECT period_start AS kpi_date, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND kpi_name = 'net_revenue' AND {_WHOLE} AND period_start BETWEEN (SELECT cal_end FROM cal) - 6 AND (SELECT cal_end FROM cal)
ORDER BY kpi_date
"""

PAYMENTS_COLLECTED_YESTERDAY_SQL = f"""
SELECT period_start AS kpi_date, CAST(round(kpi_value, 2) AS DOUBLE) AS value FROM kpi_history
WHERE grain = 'day' AND kpi_name = 'payments_collected' AND {_WHOLE} AND period_start = (SELECT cal_end FROM cal) - 1
"""

TOP_5_BRANDS_BY_NET_REVENUE_SQL = """
SELECT brand AS brand_name, CAST(round(sum(net_revenue), 2) AS DOUBLE) AS value
FROM fact_order_items WHERE order_status = 'completed'
GROUP BY brand ORDER BY round(sum(net_revenue), 2) DESC, brand ASC NULLS LAST LIMIT 5
"""

WEEK_OVER_WEEK_NET_REVENUE_SQL = f"""
SELECT max(period_start) AS current_period_start, min(period_start) AS previous_period_start,
       CAST(arg_max(v, period_start) AS DOUBLE) AS current_value,
       CAST(arg_min(v, period_start) AS DOUBLE) AS previous_value,
       CAST(round(arg_max(v, period_start) - arg_min(v, period_start), 2) AS DOUBLE) AS delta_value,
       CAST(CASE WHEN arg_min(v, period_start) <> 0 THEN round(
            (arg_max(v, period_start) - arg_min(v, period_start)) / arg_min(v, period_start) * 100, 2) END
            AS DOUBLE) AS delta_pct
FROM (SELECT period_start, round(kpi_value, 2) AS v FROM kpi_history
      WHERE grain = 'week' AND kpi_name = 'net_revenue' AND {_WHOLE}
      ORDER BY period_start DESC LIMIT 2)
HAVING count(*) = 2
"""

WEBSHOP_AVG_DISCOUNT_DAILY_SQL = """
SELECT order_date AS kpi_date, CAST(round(avg(discount_rate), 2) AS DOUBLE) AS value
FROM fact_order_items WHERE channel = 'webshop' AND order_status = 'completed' GROUP BY order_date
"""

TOP_10_CHANNEL_SEGMENTS_LAST_30_DAYS_SQL = """
SELECT channel AS channel_name, segment AS segment_name, CAST(round(sum(net_revenue), 2) AS DOUBLE) AS value
FROM fact_order_items
WHERE order_status = 'completed' AND order_date BETWEEN (SELECT cal_end FROM cal) - 29 AND (SELECT cal_end FROM cal)
GROUP BY ALL ORDER BY value DESC, channel_name NULLS LAST, segment_name NULLS LAST LIMIT 10
"""

TOP_100_BUYER_GROUPS_SQL = """
SELECT p.period_start AS kpi_date, f.country AS country_code, f.category AS category_name, CAST(count(DISTINCT f.customer_id) AS DOUBLE) AS value
FROM fact_order_items f JOIN period_calendar p ON p.grain = 'month' AND f.order_date BETWEEN p.period_start AND p.period_end
WHERE f.order_status = 'completed' AND f.order_date >= (SELECT cal_end FROM cal) - 364
GROUP BY ALL ORDER BY value DESC, kpi_date, country_code NULLS LAST, category_name NULLS LAST LIMIT 100
"""
