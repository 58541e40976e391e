"""Incremental warehouse loads in load-time batches.

A load applies the feed rows delivered after the last committed cutoff and at
most the next cutoff:

1. **Take up versions.**  Each build stores the current version of every record.
   A batch's rows are merged with those of the previous build: the newest load
   timestamp wins, copies change nothing.
2. **Find the touched months.**  The batch's own keys, and the customers and
   products whose rows differ from the previous build, tell which business
   months of each fact may change (:func:`touched_months`).
3. **Rebuild those months** from the kept current versions (validation applies
   to the current version only, exactly as in a full refresh).  The rows of all
   other months are taken over from the previous build without any join.
4. **Restate touched periods.**  Days in touched months, dates of changed
   customers and products and the days around a moved calendar end mark the
   periods (day, week and month) to recompute, from the months these cover.  KPI
   rows of all other periods are carried over.
5. **Commit** by publishing the build with its cutoff.  The manifest row is
   the commit record: a stopped run leaves an unpublished build that is never
   read, and the next run resumes from the last committed cutoff.  Cutoffs at
   or before the last committed one are skipped, so repeating one changes
   nothing.

After committing cutoff ``c`` the stored tables equal a full refresh over the
rows loaded at or before ``c``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import calendar, ingest
from martlet.plans.store import (
    FACT_MONTHS,
    HISTORY,
    VERSIONS,
    WarehouseStore,
    from_micros,
    to_micros,
    write_all,
    write_kpi_facts,
    write_star,
    write_versions,
)
from martlet.plans.warehouse import Warehouse
from martlet.session import enough_partitions
from martlet.sources.feeds import FEEDS, loaded_by

# Date of each dimension by which its members enter KPI periods.
MEMBER_DATES = {"dim_customer": "signup_date", "dim_product": "created_date"}


def changed_members(before: DataFrame, after: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of ``cols`` that occur in only one of two versions of a dimension."""
    both = before.select(*cols, F.lit(1).alias("side")).union(after.select(*cols, F.lit(2).alias("side")))
    return both.groupBy(*cols).agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b").select(*cols)


def moved_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days (day) between the ends of two calendars, where periods are new, gone or clipped otherwise.

    None if the ends are equal; all days if one of the calendars has none.
    """
    spans = [tuple(df.agg(F.min("full_date"), F.max("full_date")).first()) for df in (before, after)]
    if spans[0][1] == spans[1][1]:
        ends = []
    elif None in spans[0] + spans[1]:
        ends = [s for s in spans if None not in s]
    else:
        ends = [tuple(sorted(s[1] for s in spans))]
    return before.sparkSession.createDataFrame(ends, "a date, b date").select(F.explode(F.sequence("a", "b")).alias("day"))


def touched_months(old: dict[str, DataFrame], wh: Warehouse, batch: dict[str, DataFrame], ends: DataFrame) -> dict[str, list[int]]:
    """Months of each fact that may differ from the previous build.

    ``old`` are the previous build's tables, ``wh`` holds the new dimensions and
    kept versions, ``batch`` the versions that the batch brought and ``ends``
    (day) the dates around a moved calendar end.  An order, payment
    or ticket touches the month that it had and the one that it has now.
    """
    people = changed_members(old["dim_customer"], wh.dim_customer, ["customer_id", "country", "segment"])
    goods = changed_members(old["dim_product"], wh.dim_product, ["product_id", "category", "brand"])
    orders, lines = wh.kept["shop_orders"], wh.kept["order_items"]
    pays, tickets = wh.kept["payments"], wh.kept["support_tickets"]
    new_orders = batch["shop_orders"].select("order_id")
    theirs = orders.join(people, "customer_id", "left_semi").select("order_id")
    sold = lines.join(goods, "product_id", "left_semi").select("order_id")
    restated = new_orders.union(theirs)

    def had(fact: str, rows: DataFrame, key: str) -> DataFrame:
        return old[fact].join(rows, key, "left_semi")

    dates = {
        "fact_order_items": [
            orders.join(restated.union(sold).union(batch["order_items"].select("order_id")), "order_id", "left_semi"),
            had("fact_order_items", new_orders, "order_id"),
        ],
        "fact_payments": [
            pays.join(restated, "order_id", "left_semi"),
            batch["payments"],
            had("fact_payments", batch["payments"], "payment_id"),
        ],
        "fact_support_tickets": [
            tickets.join(people, "customer_id", "left_semi"),
            batch["support_tickets"],
            had("fact_support_tickets", batch["support_tickets"], "ticket_id"),
        ],
    }
    months = [
        df.select(F.lit(fact).alias("fact"), calendar.month_key(F.col(col)).alias("month"))
        for fact, frames in dates.items()
        for df, col in [*((f, FACT_MONTHS[fact]) for f in frames), (ends, "day")]
    ]
    found = reduce(DataFrame.union, months).where("month is not null").distinct().collect()  # one row per fact and month
    return {fact: sorted(r.month for r in found if r.fact == fact) for fact in FACT_MONTHS}


def with_months(old: DataFrame, new: DataFrame, fact: str, months: list[int]) -> DataFrame:
    """A fact of the previous build with the rows of ``months`` taken from ``new``."""
    kept = old.where(~F.col(calendar.MONTH_KEY).isin(months)).drop(calendar.MONTH_KEY)
    return kept.unionByName(new.where(calendar.month_key(F.col(FACT_MONTHS[fact])).isin(months)))


def restated_history(previous_history: DataFrame, wh: Warehouse, days: DataFrame) -> DataFrame:
    """KPI history with every period containing one of ``days`` recomputed."""
    periods = calendar.with_periods(days, "day", wh.start, wh.end).select("grain", "period_start").distinct()
    all_days = calendar.with_periods(wh.dim_date.select(F.col("full_date").alias("day")), "day", wh.start, wh.end)
    span = all_days.join(periods, ["grain", "period_start"], "left_semi").select("day").distinct()
    months = [r[0] for r in span.select(calendar.month_key(F.col("day"))).distinct().collect()]

    def limit(name: str, col: str) -> DataFrame:
        rows = wh.stored[name]
        if name in FACT_MONTHS:
            rows = rows.where(F.col(calendar.MONTH_KEY).isin(months))
        return rows.join(span, F.col(col) == F.col("day"), "left_semi")

    limited = {name: limit(name, col) for name, col in (FACT_MONTHS | MEMBER_DATES).items()}
    partial = Warehouse(wh.spark, wh.kept, start=wh.start, end=wh.end, stored={"dim_date": wh.dim_date} | limited)
    fresh = partial.kpi_history.join(periods, ["grain", "period_start"], "left_semi")
    kept = previous_history.where(F.col("period_start") <= wh.end).join(
        periods, ["grain", "period_start"], "left_anti"
    )
    return kept.unionByName(fresh)


def load_batch(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: WarehouseStore,
    cutoff: dt.datetime,
    start=calendar.DEFAULT_START,
) -> str:
    """Apply the rows loaded in (last committed cutoff, ``cutoff``] and commit."""
    current = store.current()
    prev_id, prev_cutoff = current if current else (None, None)
    build_id = store.new_build_id()
    upper = F.timestamp_micros(F.lit(to_micros(cutoff)))
    lower = F.timestamp_micros(F.lit(to_micros(prev_cutoff))) if prev_cutoff else None
    batch = {name: loaded_by(raw[name], feed, upper, lower).select(*feed.column_names) for name, feed in FEEDS.items()}
    with enough_partitions(spark, raw.values()):
        versions = {
            name: ingest.current_versions(
                batch[name] if prev_id is None else store.read(f"{VERSIONS}/{name}", prev_id).unionByName(batch[name]), feed
            )
            for name, feed in FEEDS.items()
        }
        kept = write_versions(store, build_id, versions)
        wh = Warehouse(spark, kept, start=start)
        if prev_id is None:
            history = write_star(store, build_id, wh).kpi_history
        else:
            wh = write_star(store, build_id, wh, facts=())
            old = {name: store.read(name, prev_id) for name in ("dim_date", *MEMBER_DATES, *FACT_MONTHS)}
            months = touched_months(old, wh, batch, moved_days(old["dim_date"], wh.dim_date))
            facts = write_all(store, build_id, {n: with_months(store.read(n, prev_id, True), wh.to_store(n), n, months[n]) for n in FACT_MONTHS})
            wh = Warehouse(spark, kept, start=wh.start, end=wh.end, stored=wh.stored | facts)
            touched = sorted(set().union(*months.values()))
            days = wh.dim_date.select(F.col("full_date").alias("day"))
            days = days.where(calendar.month_key(F.col("day")).isin(touched))
            for name, col in MEMBER_DATES.items():
                key = wh.stored[name].columns[0]
                days = days.union(changed_members(old[name], wh.stored[name], [key, col]).select(col))
            # Written first: every source of the KPI history is limited to these days.
            days = days.where(F.col("day").isNotNull() & (F.col("day") <= wh.end)).distinct()
            history = restated_history(store.read(HISTORY, prev_id), wh, store.write(build_id, "_changed_days", days))
        write_kpi_facts(store, build_id, history)
    store.publish(build_id, cutoff)
    return build_id


def incremental_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: WarehouseStore,
    cutoffs: list[dt.datetime],
    start=calendar.DEFAULT_START,
) -> DataFrame:
    """Apply each cutoff after the last committed one, in order.

    Returns one row per stored table: table_name, row_count, last_cutoff.
    """
    cutoffs = [from_micros(to_micros(c)) for c in cutoffs]
    ordered = sorted(cutoffs)
    if ordered != cutoffs:
        raise ValueError("cutoffs must be ascending")
    for cutoff in ordered:
        current = store.current()
        if current and current[1] is not None and cutoff <= current[1]:
            continue
        load_batch(spark, raw, store, cutoff, start=start)
    found = store.current()
    if found is None:
        raise ValueError("no cutoff was given")
    build_id, last = found
    return store.row_counts(build_id).withColumn("last_cutoff", F.timestamp_micros(F.lit(to_micros(last))))
