"""Streaming jobs over the operational feeds.

* :func:`daily_revenue_stream` keeps daily completed net revenue and completed
  order counts while orders and order lines stream in - late lines, lines before
  their order, copies, and orders revised from completed to returned included.
* :func:`ticket_status_stream` keeps live ticket counts by type and current
  status from the ticket change stream.

Spark's own state store holds the current version of every order and ticket, dealt
by key over :data:`BUCKETS` groups: one call of a state function handles all the rows
that a micro-batch brings for many keys, not one key at a time.  Each micro-batch emits
only by how much it changes the result, so the result is a small sum over changes at any
time.  Progress, state and emitted changes are committed together by the stream's
checkpoint and file sink: a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martlet.operators import calendar, ingest, kpis, star
from martlet.sources.feeds import FEEDS, read_feed
from martlet.streaming.sources import stream_feed

TICKET_CHANGES = "ticket_type string, ticket_status string, tickets long"
#: Days count from 1970-01-01 and revenue is in 1/10000; ``known`` is the day from which customer and product exist.
REVENUE_CHANGES = "day int, known int, revenue long, orders long, all_orders long"

#: Groups that keys are dealt over.
BUCKETS = 512

#: Stands for a missing key, as state has whole numbers only.
NO_KEY = -(2**63)


def _state(root: str) -> str:
    """Where state dealt over this number of groups lies; other state can't be continued, so all files are streamed anew."""
    return f"{root}/buckets-{BUCKETS}"


def _run(events: DataFrame, key: str, change: Callable, schema: str, state: str, root: str) -> None:
    """Feed ``events`` to the state function ``change``, grouped by a hash of ``key``; its output goes to ``changes`` beside the state."""
    dealt = events.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS))).groupBy("bucket")
    changes = dealt.applyInPandasWithState(change, schema, state, "append", GroupStateTimeout.NoTimeout)
    sink = changes.writeStream.format("parquet").option("path", f"{_state(root)}/changes").option("checkpointLocation", f"{_state(root)}/checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()


def _pack(rows: pd.DataFrame) -> bytes:
    """Rows as one compressed value of the state store."""
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpack(value: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(value)).read_pandas()


def _newest(before: pd.DataFrame | None, rows: pd.DataFrame, key: str) -> pd.DataFrame:
    """One row per ``key``, its newest version; a copy of a version that is there already changes nothing."""
    both = rows if before is None else pd.concat([rows, before], ignore_index=True)
    return both.sort_values("version", kind="stable").drop_duplicates(key, keep="last")


def _difference(after: pd.DataFrame, before: pd.DataFrame | None, keys: list[str]) -> pd.DataFrame:
    """By how much sums per ``keys`` changed; rows without a change are left out."""
    parts = [after] if before is None else [after, before.assign(**{c: -before[c] for c in before.columns if c not in keys})]
    change = pd.concat(parts, ignore_index=True).groupby(keys, dropna=False, as_index=False).sum()
    return change[(change.drop(columns=keys) != 0).any(axis=1)]


def _changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The changes committed so far; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(f"{_state(root)}/changes")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- tickets


def _ticket_counts(tickets: pd.DataFrame) -> pd.DataFrame:
    return tickets.groupby(["ticket_type", "ticket_status"], dropna=False, as_index=False).agg(tickets=("ticket_id", "size"))


def ticket_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move tickets from the type and status they had to those of their newest version."""
    before = _unpack(state.get[0]) if state.exists else None
    rows = pd.concat(frames, ignore_index=True)[["ticket_id", "version", "ticket_type", "ticket_status"]]
    after = _newest(before, rows, "ticket_id")
    state.update((_pack(after),))
    yield _difference(_ticket_counts(after), None if before is None else _ticket_counts(before), ["ticket_type", "ticket_status"])


def ticket_status_stream(
    spark: SparkSession, path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ticket versions, with state under ``root``; return counts by type and status.

    :func:`live_ticket_counts` can be asked at any time while the stream runs.
    """
    tickets = stream_feed(spark, path, "support_tickets", max_files_per_trigger)
    key = F.coalesce("ticket_id", F.lit(NO_KEY)).alias("ticket_id")
    events = tickets.select(key, F.unix_micros("updated_at").alias("version"), "ticket_type", "ticket_status")
    _run(events, "ticket_id", ticket_changes, TICKET_CHANGES, "tickets binary", root)
    return live_ticket_counts(spark, root)


def live_ticket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per (ticket_type, ticket_status) after the batches so far."""
    counts = _changes(spark, root, TICKET_CHANGES).groupBy("ticket_type", "ticket_status").agg(F.sum("tickets").alias("tickets"))
    return counts.where("tickets > 0")


# ---------------------------------------------------------------- revenue


def _order_events(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Versions of orders and valid lines as one stream of rows without nulls, keyed by order_id.

    Customers and products are read anew for every micro-batch.
    """
    first = F.lit(calendar.DEFAULT_START).cast("date")
    people, goods = (ingest.kept_current(read_feed(spark, path, n), FEEDS[n]) for n in ("customers", "products"))
    people = people.where(F.col("signup_date") >= first).select("customer_id", "signup_date")
    goods = goods.where(F.col("created_date") >= first).select("product_id", "created_date")

    orders = stream_feed(spark, path, "shop_orders", max_files).join(people, "customer_id", "left")
    kept = ingest.is_valid(FEEDS["shop_orders"])
    counted = kept & (F.col("order_status") == kpis.COMPLETED) & F.col("signup_date").isNotNull()
    none = F.lit(0).cast("long")
    orders = orders.select(
        F.coalesce("order_id", F.lit(NO_KEY)).alias("order_id"), F.lit(False).alias("is_line"), none.alias("item"),
        F.unix_micros("loaded_at").alias("version"), F.coalesce(F.unix_date("order_date"), F.lit(0)).alias("day"),
        F.coalesce(F.unix_date("signup_date"), F.lit(0)).alias("known"), none.alias("revenue"),
        F.coalesce(kept, F.lit(False)).alias("kept"), F.coalesce(counted, F.lit(False)).alias("counted"),
    )
    lines = stream_feed(spark, path, "order_items", max_files).where(ingest.is_valid(FEEDS["order_items"]) & F.col("order_id").isNotNull())
    net = star.net_revenue(star.gross_revenue(F.col("quantity"), F.col("unit_price")), F.col("discount_rate"))
    lines = lines.join(goods, "product_id").select(
        "order_id", F.lit(True).alias("is_line"), F.coalesce("order_item_id", F.lit(NO_KEY)).alias("item"),
        F.unix_micros("loaded_at").alias("version"), F.lit(0).alias("day"), F.unix_date("created_date").alias("known"),
        F.coalesce((net * 10_000).cast("long"), none).alias("revenue"), F.lit(True).alias("kept"), F.lit(True).alias("counted"),
    )
    return orders.unionByName(lines)


def order_effects(orders: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """What orders add to the result: revenue and numbers of orders by day and known."""
    kept = orders[orders["kept"]]
    sold = lines.merge(kept.loc[kept["counted"], ["order_id", "day", "known"]], on="order_id", suffixes=("_line", ""))
    sold["known"] = np.maximum(sold["known"], sold["known_line"])
    # An order counts from the day on which the first of its lines does.
    sold = sold.sort_values("known", kind="stable")
    sold["orders"] = (~sold["order_id"].duplicated()).astype("int64")
    effects = pd.concat([sold[["day", "known", "revenue", "orders"]].assign(all_orders=0), kept[["day"]].assign(known=0, revenue=0, orders=0, all_orders=1)])
    return effects.groupby(["day", "known"], as_index=False).sum()


def revenue_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take up new versions and lines of orders and emit how their effect changes."""
    before = [_unpack(value) for value in state.get] if state.exists else None
    rows = pd.concat(frames, ignore_index=True)
    orders = rows.loc[~rows["is_line"], ["order_id", "version", "day", "known", "kept", "counted"]]
    lines = rows.loc[rows["is_line"], ["order_id", "item", "known", "revenue"]]
    if before:
        lines = pd.concat([before[1], lines], ignore_index=True)
    after = [_newest(before and before[0], orders, "order_id"), lines.drop_duplicates(["order_id", "item"], keep="last")]
    state.update(tuple(map(_pack, after)))
    yield _difference(order_effects(*after), before and order_effects(*before), ["day", "known"])


def daily_revenue_stream(
    spark: SparkSession,
    path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream orders and lines, with state under ``root``; return the daily result.

    :func:`live_daily_revenue` can be asked at any time while the stream runs.
    Customers and products count as they are when an order or line arrives.
    """
    _run(_order_events(spark, path, max_files_per_trigger), "order_id", revenue_changes, REVENUE_CHANGES, "orders binary, lines binary", root)
    return live_daily_revenue(spark, root)


def live_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """kpi_date, net_revenue (rounded to cents) and completed_orders per calendar day after the batches so far.

    The calendar ends with the latest order date; customers and products from after it do not count.
    """
    sums = [F.sum(c).alias(c) for c in ("revenue", "orders", "all_orders")]
    changes = _changes(spark, root, REVENUE_CHANGES).groupBy("day", "known").agg(*sums)
    last = changes.where("all_orders > 0").agg(F.max("day")).scalar()
    days = changes.where(F.col("known") <= last).groupBy(F.date_from_unix_date("day").alias("full_date")).agg(*sums)
    dates = calendar.dim_date(spark, calendar.as_date_column(calendar.DEFAULT_START), F.date_from_unix_date(last))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,4)") / 10_000
    return dates.join(days, "full_date", "left").select(
        F.col("full_date").alias("kpi_date"),
        F.round(revenue, 2).cast("double").alias("net_revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("completed_orders"),
    )
