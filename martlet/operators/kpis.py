"""KPI history: seventeen KPIs per day, week and month.

Eleven KPIs describe the whole business and are *dense*: every period has a
row, 0 when nothing happened.  Six KPIs are breakdowns by one slice column and
are *sparse*: only members with qualifying rows appear.

Plan shape (no job per period):

1. Each fact is read once and summed up per day, for the whole business and for
   each member of every breakdown (``daily_members``).  This is the heavy step; it
   aggregates partially before the shuffle, so hot customers or products never
   concentrate rows in one task, and days x members are left of all the lines.
2. The daily rows of all facts are stacked.  Sums and counts add up over days,
   and so does the number of completed orders, as an order has a single date.
3. One empty row per calendar day makes the whole-business KPIs dense, without a
   join.  Days are then rolled up to their clipped day, week and month.  The
   input of this step is bounded by days x members, not by row volume.
4. The average order value is derived last, from the period's own net revenue
   and completed orders.

Values are exact decimals until they leave the library: ``kpi_value`` is
``DECIMAL(38,10)`` in :func:`period_history` and is cast to double only in the
published tables, so rounding to cents is done on exact numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.calendar import date_key, with_periods
from martlet.operators.lookups import ALL_MEMBER

VALUE = T.DecimalType(38, 10)

# The seventeen KPIs with their descriptions, in declaration order (the order
# gives their keys in dim_kpi).
KPI_DEFINITIONS = {
    "new_customers": "How many customers signed up, whatever their status is now.",
    "new_products": "How many catalogue entries were listed, drafts and discontinued ones included.",
    "gross_revenue": "Sum over lines of completed orders of price times quantity, before discounts.",
    "net_revenue": "Sum over lines of completed orders of price times quantity, less discounts.",
    "items_sold": "Sum of the quantities on lines of completed orders.",
    "completed_orders": "How many different completed orders have at least one line.",
    "avg_order_value": "Net revenue divided by the number of completed orders; 0 without any.",
    "payments_collected": "Sum of payments with status paid, by settlement date.",
    "refund_amount": "Sum of payments with status refunded, as a positive amount.",
    "ticket_count": "How many support tickets were opened, whatever became of them.",
    "open_ticket_count": "How many of the tickets opened then are still open now; not a backlog.",
    "revenue_by_segment": "Net revenue split by the segment of the buyer.",
    "revenue_by_country": "Net revenue split by the country of the buyer.",
    "revenue_by_category": "Net revenue split by the category of the product sold.",
    "revenue_by_channel": "Net revenue split by the channel that took the order.",
    "payments_by_method": "Sum of payments with status paid, split by the way of paying.",
    "tickets_by_type": "Tickets opened, split by what they are about.",
}

SCALAR_KPIS = tuple(list(KPI_DEFINITIONS)[:11])

# Sliced KPI -> (slice column, whole-business KPI its members add up to).
SLICED_KPIS = {
    "revenue_by_segment": ("segment", "net_revenue"),
    "revenue_by_country": ("country", "net_revenue"),
    "revenue_by_category": ("category", "net_revenue"),
    "revenue_by_channel": ("channel", "net_revenue"),
    "payments_by_method": ("payment_method", "payments_collected"),
    "tickets_by_type": ("ticket_type", "ticket_count"),
}

# KPIs whose values add up over time (all but the average order value).
ADDITIVE_KPIS = tuple(k for k in SCALAR_KPIS if k != "avg_order_value")

SLICE_COLUMNS = ("country", "segment", "category", "channel", "payment_method", "ticket_type")

HISTORY_COLUMNS = ["grain", "period_start", "period_end", "kpi_name", *SLICE_COLUMNS, "kpi_value"]

# Column that is 1 on a single line of each completed order.
ORDER_MARK = "opens_order"

COMPLETED = "completed"
PAID = "paid"
REFUNDED = "refunded"
OPEN = "open"


def dim_kpi(spark) -> DataFrame:
    """The KPI dimension: kpi_key (declaration order), kpi_name, description."""
    rows = [(i + 1, name, desc) for i, (name, desc) in enumerate(KPI_DEFINITIONS.items())]
    return spark.createDataFrame(rows, "kpi_key int, kpi_name string, description string")


# ---------------------------------------------------------------- daily level


def completed_lines(fact_items: DataFrame) -> DataFrame:
    return fact_items.where(F.col("order_status") == COMPLETED)


def with_order_marks(fact_items: DataFrame) -> DataFrame:
    """Completed lines with ``opens_order``: 1 on a single line of each order and 0 on the others.

    Orders can then be summed up like amounts, and no task has to remember which ones it
    has seen.  Worth it where the lines of an order lie side by side already, as elsewhere
    the marks cost a shuffle.
    """
    line = F.struct("order_item_id")  # unlike its bare id, never null
    first = F.min(line).over(Window.partitionBy("order_id"))
    return completed_lines(fact_items).withColumn(ORDER_MARK, (line == first).cast("int"))


def daily_sales(fact_items: DataFrame, measures: list[str]) -> DataFrame:
    """Per order date, measures of completed lines."""
    marked = ORDER_MARK in fact_items.columns
    values = {
        "gross_revenue": F.sum("gross_revenue"),
        "net_revenue": F.sum("net_revenue"),
        "items_sold": F.sum("quantity"),
        "completed_orders": F.sum(ORDER_MARK) if marked else F.count_distinct("order_id"),
    }
    return _per_day(completed_lines(fact_items), "order_date", values, measures, [])


def member_sales(fact_items: DataFrame, measures: list[str], parts: list[Column]) -> DataFrame:
    """Per order date and each of the ``parts`` (sliced, member) that a completed line counts for, its measures.

    Summing up per part at once leaves few rows; combinations of all labels would be
    nearly as many as lines.  Without marks (:func:`with_order_marks`), an order is a part of
    its own without amounts, so that it counts once for the whole business however many lines it has.
    """
    columns = {"gross_revenue": "gross_revenue", "net_revenue": "net_revenue", "items_sold": "quantity"}
    if ORDER_MARK in fact_items.columns:
        columns["completed_orders"] = ORDER_MARK
        rows = completed_lines(fact_items).select(F.col("order_date").alias("day"), *dict.fromkeys(columns[m] for m in measures), F.explode(F.array(*parts)).alias("part"))
        return rows.groupBy("day", "part.sliced", "part.member").agg(*[F.sum(columns[m]).alias(m) for m in measures])
    sums = {m: columns[m] for m in measures if m in columns}
    none = F.lit(None).cast("long")
    entries = [F.struct(p["sliced"].alias("sliced"), p["member"].alias("member"), none.alias("placed")) for p in parts]
    if "completed_orders" in measures:
        label = F.lit(None).cast("string")
        entries.append(F.struct(label.alias("sliced"), label.alias("member"), F.col("order_id").alias("placed")))
    rows = completed_lines(fact_items).select(F.col("order_date").alias("day"), *sums.values(), F.explode(F.array(*entries)).alias("part"))
    rows = rows.select("day", "part.*", *[F.when(F.col("part.placed").isNull(), F.col(c)).alias(m) for m, c in sums.items()])
    each = rows.groupBy("day", "sliced", "member", "placed").agg(*[F.sum(m).alias(m) for m in sums])
    totals = {m: F.sum(m) for m in sums} | {"completed_orders": F.count("placed")}
    return each.groupBy("day", "sliced", "member").agg(*[totals[m].alias(m) for m in measures])


def daily_payments(fact_payments: DataFrame, measures: list[str], labels: list[str]) -> DataFrame:
    """Per payment date and labels: paid amount and refunded amount (null without such payments)."""
    status, amount = F.col("payment_status"), F.col("payment_amount")
    values = {
        "payments_collected": F.sum(F.when(status == PAID, amount)),
        "refund_amount": F.sum(F.when(status == REFUNDED, amount)),
    }
    return _per_day(fact_payments, "payment_date", values, measures, labels)


def daily_tickets(fact_tickets: DataFrame, measures: list[str], labels: list[str]) -> DataFrame:
    """Per creation date and labels: tickets opened, and those whose current status is open."""
    values = {"ticket_count": F.count(F.lit(1)), "open_ticket_count": F.count_if(F.col("ticket_status") == OPEN)}
    return _per_day(fact_tickets, "created_date", values, measures, labels)


def _per_day(df: DataFrame, date_col: str, values: dict[str, Column], measures: list[str], labels: list[str]) -> DataFrame:
    return df.groupBy(F.col(date_col).alias("day"), *labels).agg(*[values[m].alias(m) for m in measures])


# Measures that each source frame gives.
SOURCE_MEASURES = {
    "customers": ("new_customers",),
    "products": ("new_products",),
    "fact_items": ("gross_revenue", "net_revenue", "items_sold", "completed_orders"),
    "fact_payments": ("payments_collected", "refund_amount"),
    "fact_tickets": ("ticket_count", "open_ticket_count"),
}


def measures_of(kpi: str) -> tuple[str, ...]:
    """The additive measures a KPI is made of."""
    if kpi == "avg_order_value":
        return ("net_revenue", "completed_orders")
    return (SLICED_KPIS[kpi][1] if kpi in SLICED_KPIS else kpi,)


def _daily_source(source: str, frame: DataFrame, measures: list[str], labels: list[str]) -> DataFrame:
    return {
        "customers": lambda: _per_day(frame, "signup_date", {"new_customers": F.count(F.lit(1))}, measures, labels),
        "products": lambda: _per_day(frame, "created_date", {"new_products": F.count(F.lit(1))}, measures, labels),
        "fact_items": lambda: daily_sales(frame, measures),
        "fact_payments": lambda: daily_payments(frame, measures, labels),
        "fact_tickets": lambda: daily_tickets(frame, measures, labels),
    }[source]()


def daily_members(source: str, frame: DataFrame, names: tuple[str, ...]) -> DataFrame | None:
    """Daily measures of one source for the KPIs ``names``; None if none of them needs it.

    Each row belongs to a member of the breakdown ``sliced``, or to the whole
    business where ``sliced`` is null.
    """
    own = SOURCE_MEASURES[source]
    mine = [k for k in names if set(measures_of(k)) <= set(own)]
    if not mine:
        return None
    measures = [m for m in own if any(m in measures_of(k) for k in mine)]
    splits = {k: SLICED_KPIS[k][0] for k in mine if k in SLICED_KPIS}
    parts = [F.struct(F.lit(k).alias("sliced"), F.col(label).alias("member")) for k, label in splits.items()]
    if len(splits) < len(mine):
        parts.append(F.struct(F.lit(None).cast("string").alias("sliced"), F.lit(None).cast("string").alias("member")))
    if splits and source == "fact_items":
        return member_sales(frame, measures, parts)
    daily = _daily_source(source, frame, measures, list(splits.values()))
    rows = daily.select("day", F.explode(F.array(*parts)).alias("part"), *measures).select(
        "day", "part.sliced", "part.member", *measures
    )
    if source == "fact_payments":  # a method that only failed or refunded payments used has no paid row
        rows = rows.where(F.col("sliced").isNull() | F.col("payments_collected").isNotNull()) if splits else rows
    return rows.groupBy("day", "sliced", "member").agg(*[F.sum(m).alias(m) for m in measures]) if splits else rows


# -------------------------------------------------------------- period level


def rollup(daily: DataFrame, start: Column, end: Column, keys: list[str] | None = None) -> DataFrame:
    """Sum every measure of a daily frame over the clipped day, week and month."""
    keys = keys or []
    measures = [c for c in daily.columns if c != "day" and c not in keys]
    expanded = with_periods(daily, "day", start, end)
    return expanded.groupBy("grain", "period_start", "period_end", *keys).agg(
        *[F.sum(m).alias(m) for m in measures]
    )


def dense(periods: DataFrame, rolled: DataFrame) -> DataFrame:
    """Every period of the calendar, with missing measures as 0."""
    measures = [c for c in rolled.columns if c not in ("grain", "period_start", "period_end")]
    joined = periods.join(rolled.drop("period_end"), ["grain", "period_start"], "left")
    return joined.select(
        "grain",
        "period_start",
        "period_end",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures],
    )


def exact_ratio(total: Column, count: Column, scale: int = 4) -> Column:
    """``total`` (at most ``scale`` decimals) over a whole number, with ``scale`` + 13 decimals.

    Wider types would leave a quotient with few decimals, and rounding that
    again for a report can end a cent off.
    """
    return total.cast(T.DecimalType(24, scale)) / count.cast(T.DecimalType(12, 0))


def average_order_value(net: Column, orders: Column) -> Column:
    """Net revenue over completed orders; 0 when there is no completed order."""
    return F.when(orders > 0, exact_ratio(net, orders)).otherwise(F.lit(0))


def period_history(names: tuple[str, ...], days: DataFrame, start: Column, end: Column, **sources: DataFrame) -> DataFrame:
    """History of the KPIs ``names`` in long form: one row per period, KPI and member.

    ``days`` has the calendar's dates in ``day``; ``sources`` are the frames of
    SOURCE_MEASURES, of which only those that the KPIs need are read, each once.
    A breakdown's member stands in its slice column; all other slice columns
    read 'all'.
    """
    whole = [k for k in names if k not in SLICED_KPIS]
    slices = [k for k in names if k in SLICED_KPIS]
    frames = [f for f in (daily_members(s, sources[s], names) for s in SOURCE_MEASURES) if f is not None]
    if whole:
        none = F.lit(None).cast("string")
        frames.append(days.select("day", none.alias("sliced"), none.alias("member")))
    daily = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    rolled = rollup(daily, start, end, keys=["sliced", "member"])

    def entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("kpi_name"), value.cast(VALUE).alias("kpi_value"))

    def total(measure: str) -> Column:
        return F.coalesce(F.col(measure), F.lit(0))

    sliced = F.col("sliced")
    totals = [
        entry(F.lit(k), average_order_value(*map(total, measures_of(k))) if k == "avg_order_value" else total(k)) for k in whole
    ]
    value = F.coalesce(*[F.when(sliced == k, F.col(measures_of(k)[0]).cast(VALUE)) for k in slices]) if slices else F.lit(None)
    members = F.array(entry(sliced, value))
    entries = F.when(sliced.isNull(), F.array(*totals)).otherwise(members) if whole else members
    member = F.when(
        F.col("member") == ALL_MEMBER,
        F.raise_error(F.lit("a member label 'all' collides with the unsliced member")),
    ).otherwise(F.col("member"))
    kpi_of = {col: kpi for kpi, (col, _) in SLICED_KPIS.items()}
    return rolled.withColumn("k", F.explode(entries)).select(
        "grain",
        "period_start",
        "period_end",
        "k.kpi_name",
        *[F.when(sliced == kpi_of[c], member).otherwise(F.lit(ALL_MEMBER)).alias(c) for c in SLICE_COLUMNS],
        "k.kpi_value",
    )


def whole_business() -> Column:
    """True on rows that are not sliced by any column."""
    cond = F.lit(True)
    for c in SLICE_COLUMNS:
        cond = cond & (F.col(c) == ALL_MEMBER)
    return cond


# ------------------------------------------------------------ published shape


def kpi_series(history: DataFrame, kpi: str) -> DataFrame:
    """One whole-business KPI: grain, period_start, period_end, value (double)."""
    return history.where((F.col("kpi_name") == kpi) & whole_business()).select(
        "grain", "period_start", "period_end", F.col("kpi_value").cast("double").alias("value")
    )


def kpi_slice_series(history: DataFrame, kpi: str) -> DataFrame:
    """One sliced KPI: grain, period_start, period_end, <slice column>, value."""
    col, _ = SLICED_KPIS[kpi]
    return history.where(F.col("kpi_name") == kpi).select(
        "grain",
        "period_start",
        "period_end",
        col,
        F.col("kpi_value").cast("double").alias("value"),
    )


def kpi_fact(history: DataFrame, grain: str) -> DataFrame:
    """The stored KPI fact of one grain, in long form with a double kpi_value."""
    rows = history.where(F.col("grain") == grain)
    if grain == "day":
        keys = [date_key(F.col("period_start")).alias("date_key")]
    else:
        keys = [
            date_key(F.col("period_start")).alias(f"{grain}_start_date_key"),
            date_key(F.col("period_end")).alias(f"{grain}_end_date_key"),
        ]
    return rows.select(
        *keys,
        "kpi_name",
        *SLICE_COLUMNS,
        F.col("kpi_value").cast("double").alias("kpi_value"),
    )


# Reference SQL (DuckDB): KPI history by brute force, joining every period to
# the base rows dated inside it.  An independent statement of the KPI rules,
# used by tests; it needs the calendar and star expressions in scope.
KPI_HISTORY_SQL = """
completed_lines AS (SELECT * FROM fact_order_items WHERE order_status = 'completed'),
sales_periods AS (
  SELECT p.grain, p.period_start, p.period_end,
         coalesce(sum(f.gross_revenue), 0) AS gross_revenue, coalesce(sum(f.net_revenue), 0) AS net_revenue,
         coalesce(sum(f.quantity), 0) AS items_sold, count(DISTINCT f.order_id) AS completed_orders
  FROM period_calendar p LEFT JOIN completed_lines f ON f.order_date BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
pay_periods AS (
  SELECT p.grain, p.period_start, p.period_end,
         coalesce(sum(f.payment_amount) FILTER (WHERE f.payment_status = 'paid'), 0) AS payments_collected,
         coalesce(sum(f.payment_amount) FILTER (WHERE f.payment_status = 'refunded'), 0) AS refund_amount
  FROM period_calendar p LEFT JOIN fact_payments f ON f.payment_date BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
ticket_periods AS (
  SELECT p.grain, p.period_start, p.period_end, count(f.ticket_id) AS ticket_count,
         count(f.ticket_id) FILTER (WHERE f.ticket_status = 'open') AS open_ticket_count
  FROM period_calendar p LEFT JOIN fact_support_tickets f ON f.created_date BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
customer_periods AS (
  SELECT p.grain, p.period_start, p.period_end, count(f.customer_id) AS new_customers
  FROM period_calendar p LEFT JOIN dim_customer f ON f.signup_date BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
product_periods AS (
  SELECT p.grain, p.period_start, p.period_end, count(f.product_id) AS new_products
  FROM period_calendar p LEFT JOIN dim_product f ON f.created_date BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
scalar_wide AS (
  SELECT * FROM sales_periods JOIN pay_periods USING (grain, period_start, period_end)
  JOIN ticket_periods USING (grain, period_start, period_end)
  JOIN customer_periods USING (grain, period_start, period_end)
  JOIN product_periods USING (grain, period_start, period_end)),
scalar_long AS (
  SELECT grain, period_start, period_end, kpi_name, kpi_value FROM (
    SELECT grain, period_start, period_end,
           CAST(new_customers AS DECIMAL(38,10)) AS new_customers, CAST(new_products AS DECIMAL(38,10)) AS new_products,
           CAST(gross_revenue AS DECIMAL(38,10)) AS gross_revenue, CAST(net_revenue AS DECIMAL(38,10)) AS net_revenue,
           CAST(items_sold AS DECIMAL(38,10)) AS items_sold, CAST(completed_orders AS DECIMAL(38,10)) AS completed_orders,
           CAST(CASE WHEN completed_orders > 0 THEN net_revenue / completed_orders ELSE 0 END AS DECIMAL(38,10)) AS avg_order_value,
           CAST(payments_collected AS DECIMAL(38,10)) AS payments_collected, CAST(refund_amount AS DECIMAL(38,10)) AS refund_amount,
           CAST(ticket_count AS DECIMAL(38,10)) AS ticket_count, CAST(open_ticket_count AS DECIMAL(38,10)) AS open_ticket_count
    FROM scalar_wide)
  UNPIVOT (kpi_value FOR kpi_name IN (new_customers, new_products, gross_revenue, net_revenue, items_sold,
           completed_orders, avg_order_value, payments_collected, refund_amount, ticket_count, open_ticket_count))),
sliced_long AS (
  SELECT p.grain, p.period_start, p.period_end, s.kpi_name, s.member, CAST(sum(s.value) AS DECIMAL(38,10)) AS kpi_value
  FROM period_calendar p JOIN (
    SELECT order_date AS d, 'revenue_by_segment' AS kpi_name, segment AS member, net_revenue AS value FROM completed_lines
    UNION ALL SELECT order_date, 'revenue_by_country', country, net_revenue FROM completed_lines
    UNION ALL SELECT order_date, 'revenue_by_category', category, net_revenue FROM completed_lines
    UNION ALL SELECT order_date, 'revenue_by_channel', channel, net_revenue FROM completed_lines
    UNION ALL SELECT payment_date, 'payments_by_method', payment_method, payment_amount FROM fact_payments WHERE payment_status = 'paid'
    UNION ALL SELECT created_date, 'tickets_by_type', ticket_type, 1 FROM fact_support_tickets
  ) s ON s.d BETWEEN p.period_start AND p.period_end
  GROUP BY ALL),
kpi_history AS (
  SELECT grain, period_start, period_end, kpi_name, 'all' AS country, 'all' AS segment, 'all' AS category,
         'all' AS channel, 'all' AS payment_method, 'all' AS ticket_type, kpi_value FROM scalar_long
  UNION ALL
  SELECT grain, period_start, period_end, kpi_name,
         CASE WHEN kpi_name = 'revenue_by_country' THEN member ELSE 'all' END,
         CASE WHEN kpi_name = 'revenue_by_segment' THEN member ELSE 'all' END,
         CASE WHEN kpi_name = 'revenue_by_category' THEN member ELSE 'all' END,
         CASE WHEN kpi_name = 'revenue_by_channel' THEN member ELSE 'all' END,
         CASE WHEN kpi_name = 'payments_by_method' THEN member ELSE 'all' END,
         CASE WHEN kpi_name = 'tickets_by_type' THEN member ELSE 'all' END,
         kpi_value FROM sliced_long),
fact_daily_kpis AS (
  SELECT CAST(strftime(period_start, '%Y%m%d') AS INTEGER) AS date_key, kpi_name, country, segment, category,
         channel, payment_method, ticket_type, CAST(kpi_value AS DOUBLE) AS kpi_value FROM kpi_history WHERE grain = 'day'),
fact_weekly_kpis AS (
  SELECT CAST(strftime(period_start, '%Y%m%d') AS INTEGER) AS week_start_date_key,
         CAST(strftime(period_end, '%Y%m%d') AS INTEGER) AS week_end_date_key, kpi_name, country, segment,
         category, channel, payment_method, ticket_type, CAST(kpi_value AS DOUBLE) AS kpi_value FROM kpi_history WHERE grain = 'week'),
fact_monthly_kpis AS (
  SELECT CAST(strftime(period_start, '%Y%m%d') AS INTEGER) AS month_start_date_key,
         CAST(strftime(period_end, '%Y%m%d') AS INTEGER) AS month_end_date_key, kpi_name, country, segment,
         category, channel, payment_method, ticket_type, CAST(kpi_value AS DOUBLE) AS kpi_value FROM kpi_history WHERE grain = 'month')
"""


def kpi_series_sql(kpi: str) -> str:
    """Reference SQL body for one whole-business KPI at all grains."""
    return (
        "SELECT grain, period_start, period_end, CAST(kpi_value AS DOUBLE) AS value FROM kpi_history "
        f"WHERE kpi_name = '{kpi}' AND country = 'all' AND segment = 'all' AND category = 'all' "
        "AND channel = 'all' AND payment_method = 'all' AND ticket_type = 'all'"
    )


def kpi_slice_series_sql(kpi: str) -> str:
    """Reference SQL body for one sliced KPI at all grains."""
    col, _ = SLICED_KPIS[kpi]
    return (
        f"SELECT grain, period_start, period_end, {col}, CAST(kpi_value AS DOUBLE) AS value FROM kpi_history "
        f"WHERE kpi_name = '{kpi}'"
    )
