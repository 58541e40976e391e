"""Consistency checks of KPI history.

* :func:`reconcile_grains` - daily, weekly and monthly history agree on the
  all-time total of every additive KPI.
* :func:`reconcile_kpi_slices` - in every period the members of a stored
  breakdown add up to the whole-business KPI.
* :func:`reconcile_kpi_sources` - stored daily KPIs equal the same metrics
  computed straight from the base facts.

* :func:`restated_kpis` - which KPI values differ between two builds.

Values are compared after rounding half up to cents.  The checks are meant for a
published build (:meth:`martlet.plans.warehouse.Warehouse.from_store`), where the
compared tables were written apart and can disagree.  They work on
KPI-history-sized data (periods x KPIs), never on fact rows, except the source
check, which aggregates each base table once per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.values import cents
from martlet.operators import kpis
from martlet.plans import metrics
from martlet.plans.warehouse import Warehouse


def reconcile_grains(wh: Warehouse) -> DataFrame:
    """Per additive KPI: all-time totals at day, week and month grain, and whether they agree."""
    stored = {"daily": wh.fact_daily_kpis, "weekly": wh.fact_weekly_kpis, "monthly": wh.fact_monthly_kpis}
    rows = reduce(
        DataFrame.unionByName,
        [
            # Additive KPIs have four decimals at most, so this gives back the exact value of a double.
            df.where(F.col("kpi_name").isin(*kpis.ADDITIVE_KPIS) & kpis.whole_business()).select(
                "kpi_name", F.lit(label).alias("grain"), F.col("kpi_value").cast("decimal(28,4)").alias("kpi_value")
            )
            for label, df in stored.items()
        ],
    )
    totals = rows.groupBy("kpi_name").agg(
        *[F.round(F.sum(F.when(F.col("grain") == g, F.col("kpi_value"))), 2).alias(f"{g}_total") for g in stored]
    )
    agrees = (F.col("daily_total") == F.col("weekly_total")) & (F.col("weekly_total") == F.col("monthly_total"))
    return totals.select(
        "kpi_name",
        F.col("daily_total").cast("double").alias("daily_total"),
        F.col("weekly_total").cast("double").alias("weekly_total"),
        F.col("monthly_total").cast("double").alias("monthly_total"),
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def reconcile_kpi_slices(wh: Warehouse) -> DataFrame:
    """Per grain and sliced KPI: periods, and periods whose members miss the total."""
    members = wh.sliced_history.groupBy("grain", "period_start", "kpi_name").agg(
        F.sum("kpi_value").alias("member_sum")
    )
    totals = wh.scalar_history.where(kpis.whole_business()).select(
        "grain", "period_start", F.col("kpi_name").alias("total_kpi"), F.col("kpi_value").alias("total")
    )
    pairs = wh.spark.createDataFrame(
        [(k, total) for k, (_, total) in kpis.SLICED_KPIS.items()], "kpi_name string, total_kpi string"
    )
    expected = totals.join(F.broadcast(pairs), "total_kpi")
    joined = expected.join(members, ["grain", "period_start", "kpi_name"], "left")
    mismatch = F.round(F.coalesce(F.col("member_sum"), F.lit(0)), 2) != F.round(F.col("total"), 2)
    return joined.groupBy("grain", "kpi_name").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(mismatch).alias("mismatched_periods"),
    )


def base_values(wh: Warehouse) -> DataFrame:
    """kpi_date, kpi_name, base_value: every catalog metric per day, each base table read once."""
    parts = []
    for table in dict.fromkeys(m.table for m in metrics.CATALOG.values()):
        df = wh.table(table)
        mine = [m for m in metrics.CATALOG.values() if m.table == table]
        values = []
        for m in mine:
            rows = reduce(Column.__and__, [F.col(c) == v for c, v in m.filters], F.lit(True))
            values.append(cents(metrics.measure_of(m, df, rows)).alias(m.name))
        daily = df.groupBy(F.col(mine[0].date_column).alias("kpi_date")).agg(*values)
        parts.append(daily.unpivot("kpi_date", [m.name for m in mine], "kpi_name", "base_value"))
    return reduce(DataFrame.unionByName, parts)


def reconcile_kpi_sources(wh: Warehouse) -> DataFrame:
    """Per whole-business KPI: calendar days compared and days where the stored
    daily value differs from the value computed from the base tables."""
    names = F.explode(F.array(*map(F.lit, kpis.SCALAR_KPIS)))
    days = wh.dim_date.select("date_key", F.col("full_date").alias("kpi_date"), names.alias("kpi_name"))
    stored = wh.fact_daily_kpis.where(kpis.whole_business()).select(
        "date_key", "kpi_name", F.round(F.col("kpi_value").cast("decimal(38,10)"), 2).cast("double").alias("stored")
    )
    both = days.join(stored, ["date_key", "kpi_name"], "left").join(base_values(wh), ["kpi_date", "kpi_name"], "left")
    differs = F.coalesce("stored", F.lit(0.0)) != F.coalesce("base_value", F.lit(0.0))
    return both.groupBy("kpi_name").agg(F.count(F.lit(1)).alias("days"), F.count_if(differs).alias("mismatched_days"))


def restated_kpis(previous: DataFrame, current: DataFrame) -> DataFrame:
    """KPI rows that differ between the KPI histories of two builds, in periods with equal bounds in both.

    A row that only one build holds counts as a difference; its other value is null.
    """
    period = ["grain", "period_start", "period_end"]
    row = [*period, "kpi_name", *kpis.SLICE_COLUMNS]
    both = previous.select(*row, "kpi_value", F.lit(1).alias("build")).unionByName(current.select(*row, "kpi_value", F.lit(2).alias("build")))
    shared = both.groupBy(*period).agg(F.count_distinct("build").alias("builds")).where("builds = 2").select(*period)
    # Grouping takes null labels as equal, which a join would not.
    values = [F.round(F.max(F.when(F.col("build") == i, F.col("kpi_value"))), 2).alias(n) for i, n in ((1, "before"), (2, "after"))]
    changed = both.join(shared, period, "left_semi").groupBy(*row).agg(*values).where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    return changed.select(*row, cents(F.col("before")).alias("previous_value"), cents(F.col("after")).alias("current_value"), cents(change).alias("change"))
