"""Streaming jobs end in the same state as the batch computation, also after a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from martlet import jobs
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import FEEDS, read_feed
from martlet.streaming import jobs as streaming
from tests.conftest import assert_frames_match


def _batch_daily(spark, path):
    wh = Warehouse.from_feeds(spark, path)
    net = wh.history("net_revenue").where("grain = 'day'").select(
        F.col("period_start").alias("kpi_date"), F.round("kpi_value", 2).cast("double").alias("net_revenue")
    )
    orders = wh.history("completed_orders").where("grain = 'day'").select(
        F.col("period_start").alias("kpi_date"), F.col("kpi_value").cast("bigint").alias("completed_orders")
    )
    return net.join(orders, "kpi_date").toPandas()


def test_daily_revenue_stream_equals_batch(spark, sf_dir):
    got = streaming.daily_revenue_stream(spark, sf_dir, tempfile.mkdtemp(prefix="stream-"))
    assert_frames_match(got, _batch_daily(spark, sf_dir)[["kpi_date", "net_revenue", "completed_orders"]])


def test_stream_in_small_batches_with_restart(spark, data_root, tmp_path):
    """Feed order and line files in small batches and in two runs; nothing is lost or doubled."""
    src = tmp_path / "feeds"
    small = os.path.join(data_root, "sf0.001")
    # Split each streamed feed into one file per load month, so versions of
    # one order arrive in different micro-batches.
    for name in ("shop_orders", "order_items"):
        df = read_feed(spark, small, name)
        month = F.date_format("loaded_at", "yyyyMM")
        for (m,) in df.select(month).distinct().orderBy(1).collect():
            df.where(month == m).coalesce(1).write.mode("append").parquet(str(src / f"{name}.parquet"))
    for name in ("customers", "products", "payments", "support_tickets"):
        read_feed(spark, small, name).write.parquet(str(src / f"{name}.parquet"))

    root, late = str(tmp_path / "state"), tmp_path / "late"
    # Every second file arrives after the first run, so older versions follow newer ones.
    for name in ("shop_orders", "order_items"):
        (late / name).mkdir(parents=True)
        for file in sorted((src / f"{name}.parquet").glob("part-*.parquet"))[::2]:
            file.rename(late / name / file.name)
    streaming.daily_revenue_stream(spark, str(src), root, max_files_per_trigger=4)
    for name in ("shop_orders", "order_items"):
        for file in (late / name).iterdir():
            file.rename(src / f"{name}.parquet" / file.name)
    got = streaming.daily_revenue_stream(spark, str(src), root, max_files_per_trigger=4)
    expected = _batch_daily(spark, small)[["kpi_date", "net_revenue", "completed_orders"]]
    assert_frames_match(got, expected)
    assert_frames_match(streaming.daily_revenue_stream(spark, str(src), root), expected)


def test_ticket_status_stream_counts_current_versions(spark, sf_dir):
    got = streaming.ticket_status_stream(spark, sf_dir, tempfile.mkdtemp(prefix="tickets-"))
    raw = read_feed(spark, sf_dir, "support_tickets").toPandas()
    latest = raw.sort_values("updated_at").groupby("ticket_id").tail(1)
    expected = latest.groupby(["ticket_type", "ticket_status"], dropna=False).size().reset_index(name="tickets")
    assert_frames_match(got, expected)
    assert got.agg(F.sum("tickets")).collect()[0][0] == raw["ticket_id"].nunique()


def test_ticket_counts_follow_every_batch(spark, tmp_path):
    """Made-up tickets in files that arrive one by one; the second run goes on where the first ended."""
    feed, day, root = FEEDS["support_tickets"], dt.date(2024, 1, 1), str(tmp_path / "state")

    def deliver(*tickets):
        rows = [(key, 5, None, day, "other", "low", status, dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)) for key, status, n in tickets]
        spark.createDataFrame(rows, feed.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "support_tickets.parquet"))

    def counts():
        return {r.ticket_status: r.tickets for r in streaming.ticket_status_stream(spark, str(tmp_path), root, 1).collect()}

    deliver((1, "open", 1), (2, "open", 1), (2, "open", 1))
    deliver((1, "closed", 3))
    assert counts() == {"open": 1, "closed": 1}
    deliver((1, "resolved", 2), (2, "closed", 4), (3, None, 4))  # the first of them is late
    assert counts() == {"closed": 2, None: 1}
    assert counts() == {"closed": 2, None: 1}


def test_a_rewritten_file_is_streamed_anew(spark, tmp_path):
    """Made-up tickets in one file that each delivery replaces, then in a folder that grows."""
    feed, day = FEEDS["support_tickets"], dt.date(2024, 1, 1)
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def tickets(*keys):
        return spark.createDataFrame([(k, 5, None, day, "other", "low", "open", at) for k in keys], feed.schema).coalesce(1)

    def count(folder):
        return [r.tickets for r in jobs.stream_ticket_status(spark, str(tmp_path / folder)).collect()]

    (tmp_path / "one").mkdir()
    for n in (2, 5):
        tickets(*range(n)).write.parquet(str(tmp_path / f"delivery{n}"))
        (part,) = (tmp_path / f"delivery{n}").glob("part-*.parquet")
        shutil.copy(part, tmp_path / "one" / "support_tickets.parquet")
        assert count("one") == [n]
        assert count("one") == [n]
    for keys, n in (((1, 2), 2), ((3,), 3)):
        tickets(*keys).write.mode("append").parquet(str(tmp_path / "many" / "support_tickets.parquet"))
        assert count("many") == [n]


def test_one_call_takes_up_many_orders():
    """Made-up orders and lines: state functions work on groups of keys, and emit only what changed."""
    state = _State()

    def change(*rows):
        names = ["order_id", "is_line", "item", "version", "day", "known", "revenue", "kept", "counted"]
        (out,) = streaming.revenue_changes((0,), iter([pd.DataFrame(rows, columns=names)]), state)
        return sorted(out[["day", "known", "revenue", "orders", "all_orders"]].itertuples(index=False, name=None))

    def order(key, version, day, counted=True):
        return (key, False, 0, version, day, 3, 0, True, counted)

    def line(key, item, known, revenue):
        return (key, True, item, 1, 0, known, revenue, True, True)

    first = change(order(1, 1, 10), order(2, 1, 10), line(1, 1, 2, 50), line(1, 1, 2, 50), line(2, 2, 5, 70), line(3, 3, 2, 90))
    assert first == [(10, 0, 0, 0, 2), (10, 3, 50, 1, 0), (10, 5, 70, 1, 0)]
    assert change(order(1, 1, 10), line(2, 2, 5, 70)) == []
    assert change(order(1, 2, 10, counted=False), order(3, 1, 11)) == [(10, 3, -50, -1, 0), (11, 0, 0, 0, 1), (11, 3, 90, 1, 0)]


class _State:
    """Keeps what a state function stores between its calls."""

    exists, get = False, ()

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_takes_up_many_tickets():
    """Made-up tickets: late and repeated versions change nothing, a missing status is one of its own."""
    state = _State()

    def change(*rows):
        names = ["ticket_id", "version", "ticket_type", "ticket_status"]
        (out,) = streaming.ticket_changes((0,), iter([pd.DataFrame(rows, columns=names)]), state)
        return {(kind, None if pd.isna(status) else status): n for kind, status, n in out.itertuples(index=False, name=None)}

    assert change((1, 5, "other", "open"), (2, 5, "other", "open"), (3, 5, "other", None)) == {("other", "open"): 2, ("other", None): 1}
    assert change((1, 4, "other", "closed"), (2, 5, "other", "open")) == {}
    assert change((2, 6, "other", "closed"), (3, 6, "other", "closed")) == {("other", "open"): -1, ("other", None): -1, ("other", "closed"): 2}
