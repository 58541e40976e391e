"""Audits, lookups, approximate counts and request checks against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import audits, ingest, lookups
from martlet.plans import metrics
from martlet.plans.warehouse import Warehouse
from martlet.sources.feeds import FEEDS, OPTIONAL_COLUMNS, read_feed, read_feeds
from tests.conftest import assert_frames_match


def test_audit_keys_matches_pandas(spark, odd_dir):
    got = jobs.audit_keys(spark, odd_dir)
    rows = []
    for name, feed in FEEDS.items():
        pdf = read_feed(spark, odd_dir, name).toPandas()
        counts = pdf[feed.key].value_counts(dropna=True)
        dup = counts[counts > 1]
        rows.append((name, "duplicate_key", int(len(dup)), int(dup.sum())))
        for col in feed.column_names:
            if (name, col) in OPTIONAL_COLUMNS:
                continue
            n = int(pdf[col].isna().sum())
            rows.append((name, f"null:{col}", n, n))
    expected = pd.DataFrame(rows, columns=["table_name", "check_name", "violations", "rows_affected"])
    assert_frames_match(got, expected)


def test_audit_keys_finds_planted_violations(spark):
    feed = FEEDS["payments"]
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up payments: id 7 is delivered three times, one row lacks its date.
    rows = [
        (7, 1, dt.date(2024, 1, 1), "wallet", 1, "paid", ts),
        (7, 1, dt.date(2024, 1, 1), "wallet", 1, "paid", ts),
        (7, 1, dt.date(2024, 1, 1), "wallet", 1, "paid", ts),
        (8, 2, None, None, 2, "paid", ts),
    ]
    raw = {n: spark.createDataFrame([], FEEDS[n].schema) for n in FEEDS}
    raw["payments"] = spark.createDataFrame(
        [(a, b, c, d, Decimal(e), f, g) for a, b, c, d, e, f, g in rows], feed.schema
    )
    got = {(r.table_name, r.check_name): (r.violations, r.rows_affected) for r in audits.audit_keys(raw).collect()}
    assert got[("payments", "duplicate_key")] == (1, 3)
    assert got[("payments", "null:payment_date")] == (1, 1)
    assert got[("payments", "null:payment_method")] == (1, 1)
    assert got[("shop_orders", "duplicate_key")] == (0, 0)


def test_label_variants_match_brute_force(spark, odd_dir):
    raw = read_feeds(spark, odd_dir)
    kept = {n: ingest.kept_current(raw[n], f) for n, f in FEEDS.items()}
    got = audits.audit_label_variants(kept).toPandas()
    expected = []
    for name, feed in FEEDS.items():
        pdf = kept[name].toPandas()
        for col in feed.labels:
            counts = pdf[col].dropna().value_counts()
            canon = {lab: lab.strip().lower() for lab in counts.index}
            groups = {}
            for lab, c in canon.items():
                groups.setdefault(c, []).append(lab)
            for c, labs in groups.items():
                if len(labs) >= 2:
                    expected += [(f"{name}.{col}", lab, c, int(counts[lab])) for lab in labs]
    exp = pd.DataFrame(expected, columns=["column_name", "label", "canonical", "rows"])
    assert_frames_match(got, exp)
    assert len(got) > 0


def test_lookup_reload_keeps_keys(spark, sf_dir):
    got = jobs.dim_append_new(spark, sf_dir).toPandas()
    first = lookups.dim_lookups(
        {
            n: ingest.kept_current(read_feed(spark, sf_dir, n).where(F.col(f.version) <= F.lit(jobs.DEFAULT_RELOAD_CUTOFF)), f)
            for n, f in FEEDS.items()
        }
    ).toPandas()
    merged = first.merge(got, on=["dimension", "label"], suffixes=("_first", "_after"))
    assert len(merged) == len(first)
    assert (merged["key_first"] == merged["key_after"]).all()
    assert merged["first_load"].all()
    for _, grp in got.groupby("dimension"):
        assert grp["key"].is_unique and grp["label"].is_unique
        new = grp[~grp["first_load"]].sort_values("key")
        old_max = grp[grp["first_load"]]["key"].max() if grp["first_load"].any() else 0
        assert list(new["key"]) == list(range(int(old_max) + 1, int(old_max) + 1 + len(new)))
        assert list(new["label"]) == sorted(new["label"], key=lambda s: s.encode())


def test_real_all_label_fails(spark):
    feed = FEEDS["customers"]
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    kept = {n: spark.createDataFrame([], FEEDS[n].schema) for n in FEEDS}
    # A made-up customer whose country label collides with the reserved member.
    kept["customers"] = spark.createDataFrame([(1, dt.date(2024, 1, 1), "all", "smb", "active", ts)], feed.schema)
    with pytest.raises(Exception, match="collides"):
        lookups.dim_lookups(kept).collect()


def test_approximate_orders_within_five_percent(spark, sf_dir):
    approx = jobs.kpi_completed_orders_approx(spark, sf_dir).toPandas()
    exact = jobs.kpi_completed_orders(spark, sf_dir).toPandas()
    both = approx.merge(exact, on=["grain", "period_start", "period_end"], suffixes=("_a", "_e"))
    assert len(both) == len(exact) == len(approx)
    zero = both["value_e"] == 0
    assert (both.loc[zero, "value_a"] == 0).all()
    rel = (both.loc[~zero, "value_a"] - both.loc[~zero, "value_e"]).abs() / both.loc[~zero, "value_e"]
    assert rel.max() <= 0.05


def test_reconciliations_agree(spark, sf_dir):
    assert all(r.agrees for r in jobs.reconcile_grains(spark, sf_dir).collect())
    slices = jobs.reconcile_kpi_slices(spark, sf_dir).collect()
    assert len(slices) == 18 and all(r.mismatched_periods == 0 and r.periods > 0 for r in slices)
    sources = jobs.reconcile_kpi_sources(spark, sf_dir).collect()
    assert len(sources) == 11 and all(r.mismatched_days == 0 for r in sources)


@pytest.mark.parametrize(
    "request_kwargs",
    [
        dict(metric="no_such_metric"),
        dict(metric="net_revenue", grain="year"),
        dict(metric="net_revenue", dimensions=("priority",)),
        dict(metric="net_revenue", trailing_days=0),
        dict(metric="net_revenue", day_offset=-1),
        dict(metric="net_revenue", compare_to="last_year"),
        dict(metric="net_revenue", compare_to="previous_period", dimensions=("country",)),
        dict(metric="net_revenue", order_by_metric="items_sold"),
        dict(metric="net_revenue", order_direction="up"),
        dict(metric="net_revenue", limit=0),
    ],
)
def test_invalid_requests_are_refused(request_kwargs):
    with pytest.raises(metrics.MetricRequestError):
        metrics.validate(metrics.MetricRequest(**request_kwargs))


def test_kpi_and_fact_sources_agree_per_day(spark, sf_dir):
    wh = Warehouse.from_feeds(spark, sf_dir)
    for name in ("net_revenue", "payments_collected", "ticket_count", "avg_order_value"):
        stored = metrics.kpi_query(wh, metrics.MetricRequest(name)).where("value <> 0")
        base = metrics.fact_query(wh, metrics.MetricRequest(name)).where("value <> 0")
        assert stored.exceptAll(base).count() == 0 and base.exceptAll(stored).count() == 0, name


def test_custom_metrics_take_the_fields_of_a_request(spark, sf_dir):
    wh = Warehouse.from_feeds(spark, sf_dir)
    fields = dict(grain="month", dimensions=("channel", "product"), trailing_days=90)
    custom = metrics.custom_metric(wh, "fact_order_items", "sum", "quantity", {"order_status": "completed"}, **fields)
    known = metrics.fact_query(wh, metrics.MetricRequest("items_sold", **(fields | {"dimensions": ("product",)})))
    assert custom.columns == ["kpi_date", "channel_name", "product_name", "value"]
    summed = custom.groupBy("kpi_date", "product_name").agg(F.sum("value").alias("value"))
    assert summed.exceptAll(known).isEmpty() and known.exceptAll(summed).isEmpty()
    top = metrics.custom_metric(
        wh, "fact_payments", "count", dimensions=("payment_method",), aggregate_over_time=True, order_by_metric="custom", limit=2
    ).collect()
    counts = wh.fact_payments.groupBy("payment_method").count().orderBy(F.desc("count")).limit(2).collect()
    assert [(r.payment_method_name, r.value) for r in top] == [(r["payment_method"], r["count"]) for r in counts]
    with pytest.raises(metrics.MetricRequestError):
        metrics.custom_metric(wh, "fact_payments", "count", dimensions=("channel",))
