"""The warehouse as one lazily composed object.

:class:`Warehouse` wires ingest, calendar, dimensions, facts and KPI history
together.  Every attribute is a lazy DataFrame built on first use; but for a count of
the feeds' rows, nothing runs until an action.  Because the plan is declared whole, Catalyst prunes what a
query does not need (for example, asking for one KPI drops the union branches
of all other KPIs) and reuses identical shuffles within a query.

A warehouse is built either from raw feeds (the current versions are chosen on
the fly) or from current-state tables that an ingest run wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import calendar, ingest, kpis, lookups, star
from martlet.session import partitions_for
from martlet.sources.feeds import FEEDS, read_feeds

WAREHOUSE_TABLES = (
    "dim_date",
    "dim_country",
    "dim_segment",
    "dim_category",
    "dim_brand",
    "dim_channel",
    "dim_shipment_mode",
    "dim_payment_method",
    "dim_ticket_type",
    "dim_priority",
    "dim_kpi",
    "dim_customer",
    "dim_product",
    "fact_order_items",
    "fact_payments",
    "fact_support_tickets",
    "fact_daily_kpis",
    "fact_weekly_kpis",
    "fact_monthly_kpis",
)

OPERATIONAL_TABLES = tuple(FEEDS)


class Warehouse:
    """Star schema and KPI history over kept current operational rows.

    ``kept`` maps each feed name to its kept current rows.  ``start`` and
    ``end`` bound the calendar; ``end=None`` means the latest order date among
    kept orders (computed inside the plan as a scalar subquery).
    """

    def __init__(
        self,
        spark: SparkSession,
        kept: dict[str, DataFrame],
        start: dt.date | str | Column = calendar.DEFAULT_START,
        end: dt.date | str | Column | None = None,
        stored: dict[str, DataFrame] | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.kept = kept
        # Tasks in which order lines are joined, if the session sets too few.
        self.partitions = partitions
        # Tables already written by a build; they replace the lazily derived
        # ones, which cuts the lineage of everything computed from them.
        self.stored = dict(stored or {})
        self.start = calendar.as_date_column(start)
        self.end = (
            calendar.as_date_column(end)
            if end is not None
            else calendar.latest_order_date(kept["shop_orders"])
        )

    # ------------------------------------------------------------- builders

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame], **kwargs) -> "Warehouse":
        """Warehouse over raw feeds, whose rows are counted first so that no task gets too many of them."""
        spark = next(iter(raw.values())).sparkSession
        partitions = partitions_for(spark, raw.values())
        kept = {name: ingest.kept_current(raw[name], feed, partitions) for name, feed in FEEDS.items()}
        return cls(spark, kept, partitions=partitions, **kwargs)

    @classmethod
    def from_feeds(cls, spark: SparkSession, path: str, **kwargs) -> "Warehouse":
        """Warehouse over the raw feeds stored under ``path``."""
        return cls.from_raw(read_feeds(spark, path), **kwargs)

    @classmethod
    def from_current_tables(cls, spark: SparkSession, root: str, **kwargs) -> "Warehouse":
        """Warehouse over the clean current-state tables of an ingest run."""
        out = ingest.IngestOutput(root)
        kept = {name: spark.read.parquet(out.kept(name)) for name in FEEDS}
        return cls(spark, kept, **kwargs)

    @classmethod
    def from_store(cls, store, build_id: str | None = None) -> "Warehouse":
        """Warehouse over a published build: every table is read from storage.

        Metric queries then read the stored KPI history instead of computing
        it; the anchor is the last day of the stored calendar.
        """
        from martlet.plans.store import HISTORY, VERSIONS

        if build_id is None:
            found = store.current()
            if found is None:
                raise FileNotFoundError(f"no published build under {store.root}")
            build_id = found[0]
        versions = {n: store.read(f"{VERSIONS}/{n}", build_id) for n in FEEDS}
        kept = {n: v.where(ingest.is_valid(FEEDS[n])) for n, v in versions.items()}
        stored = {
            name: store.read(name, build_id, with_month=True)
            for name in ("dim_date", "dim_customer", "dim_product", "fact_order_items", "fact_payments",
                         "fact_support_tickets", "fact_daily_kpis", "fact_weekly_kpis", "fact_monthly_kpis")
        }
        stored["lookups"] = store.read("_lookups", build_id)
        stored["kpi_history"] = store.read(HISTORY, build_id)
        end = stored["dim_date"].agg(F.max("full_date")).scalar()
        start = stored["dim_date"].agg(F.min("full_date")).scalar()
        return cls(store.spark, kept, start=start, end=end, stored=stored)

    # ------------------------------------------------------------- calendar

    @property
    def anchor(self) -> Column:
        """The last calendar day ("today" for relative windows)."""
        return self.end

    @cached_property
    def dim_date(self) -> DataFrame:
        if "dim_date" in self.stored:
            return self.stored["dim_date"]
        return calendar.dim_date(self.spark, self.start, self.end)

    @cached_property
    def period_calendar(self) -> DataFrame:
        return calendar.period_calendar(self.dim_date, self.start, self.end)

    # ----------------------------------------------------------- dimensions

    @cached_property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" in self.stored:
            return self.stored["dim_customer"]
        return star.dim_customer(self.kept["customers"], self.start, self.end)

    @cached_property
    def dim_product(self) -> DataFrame:
        if "dim_product" in self.stored:
            return self.stored["dim_product"]
        return star.dim_product(self.kept["products"], self.start, self.end)

    @cached_property
    def lookups(self) -> DataFrame:
        if "lookups" in self.stored:
            return self.stored["lookups"]
        return lookups.dim_lookups(self.kept)

    def lookup_table(self, dimension: str) -> DataFrame:
        return lookups.lookup_table(self.lookups, dimension)

    @cached_property
    def dim_kpi(self) -> DataFrame:
        return kpis.dim_kpi(self.spark)

    # ---------------------------------------------------------------- facts

    @cached_property
    def fact_order_items(self) -> DataFrame:
        if "fact_order_items" in self.stored:
            return self.stored["fact_order_items"].drop(calendar.MONTH_KEY)
        return star.fact_order_items(
            self.kept["order_items"],
            self.kept["shop_orders"],
            self.dim_customer,
            self.dim_product,
            self.start,
            self.end,
            partitions=self.partitions,
        )

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """The rows of ``fact_order_items``; unless they are stored, the lines of an order lie side by side."""
        if "fact_order_items" in self.stored:
            return self.fact_order_items
        return star.fact_order_items(
            self.kept["order_items"],
            self.kept["shop_orders"],
            self.dim_customer,
            self.dim_product,
            self.start,
            self.end,
            order_last=True,
            partitions=self.partitions,
        )

    @cached_property
    def fact_payments(self) -> DataFrame:
        if "fact_payments" in self.stored:
            return self.stored["fact_payments"].drop(calendar.MONTH_KEY)
        return star.fact_payments(
            self.kept["payments"], self.kept["shop_orders"], self.dim_customer, self.start, self.end
        )

    @cached_property
    def fact_support_tickets(self) -> DataFrame:
        if "fact_support_tickets" in self.stored:
            return self.stored["fact_support_tickets"].drop(calendar.MONTH_KEY)
        return star.fact_support_tickets(
            self.kept["support_tickets"], self.dim_customer, self.start, self.end
        )

    def dated(self, name: str, first: Column | None, last: Column | None) -> DataFrame:
        """A fact for use between two dates: of a stored one, only the months from ``first`` to ``last`` are read.

        None leaves that side open.  Rows of those months outside the dates stay.
        """
        if calendar.MONTH_KEY not in getattr(self.stored.get(name), "columns", ()):
            return self.table(name)
        rows, month = self.stored[name], F.col(calendar.MONTH_KEY)
        if first is not None:
            rows = rows.where(month >= calendar.month_key(first))
        if last is not None:
            rows = rows.where(month <= calendar.month_key(last))
        return rows.drop(calendar.MONTH_KEY)

    # ---------------------------------------------------------- KPI history

    def _facts(self) -> dict[str, DataFrame]:
        lines = self.lines_by_order
        return dict(
            customers=self.dim_customer,
            products=self.dim_product,
            fact_items=lines if "fact_order_items" in self.stored else kpis.with_order_marks(lines),
            fact_payments=self.fact_payments,
            fact_tickets=self.fact_support_tickets,
        )

    @cached_property
    def _histories(self) -> dict[tuple[str, ...], DataFrame]:
        return {}

    def history(self, *names: str) -> DataFrame:
        """History of the KPIs ``names`` only; nothing else is computed.

        Columns: grain, period_start, period_end, kpi_name, six slice columns
        and an exact ``kpi_value``.
        """
        if "kpi_history" in self.stored:
            return self.stored["kpi_history"].where(F.col("kpi_name").isin(*names))
        if names not in self._histories:
            days = self.dim_date.select(F.col("full_date").alias("day"))
            self._histories[names] = kpis.period_history(names, days, self.start, self.end, **self._facts())
        return self._histories[names]

    @property
    def scalar_history(self) -> DataFrame:
        """The eleven whole-business KPIs."""
        return self.history(*kpis.SCALAR_KPIS)

    @property
    def sliced_history(self) -> DataFrame:
        """The six breakdowns."""
        return self.history(*kpis.SLICED_KPIS)

    @property
    def kpi_history(self) -> DataFrame:
        """All KPIs of all grains."""
        return self.history(*kpis.KPI_DEFINITIONS)

    @cached_property
    def fact_daily_kpis(self) -> DataFrame:
        if "fact_daily_kpis" in self.stored:
            return self.stored["fact_daily_kpis"]
        return kpis.kpi_fact(self.kpi_history, "day")

    @cached_property
    def fact_weekly_kpis(self) -> DataFrame:
        if "fact_weekly_kpis" in self.stored:
            return self.stored["fact_weekly_kpis"]
        return kpis.kpi_fact(self.kpi_history, "week")

    @cached_property
    def fact_monthly_kpis(self) -> DataFrame:
        if "fact_monthly_kpis" in self.stored:
            return self.stored["fact_monthly_kpis"]
        return kpis.kpi_fact(self.kpi_history, "month")

    # ---------------------------------------------------------------- tables

    def table(self, name: str) -> DataFrame:
        """Any of the nineteen warehouse tables by name."""
        for dim, (table, _, _) in lookups.LOOKUP_TABLES.items():
            if table == name:
                return self.lookup_table(dim)
        if name not in WAREHOUSE_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return getattr(self, name)

    def to_store(self, name: str) -> DataFrame:
        """A calendar, dimension or fact table as a build best computes it: the same rows as :meth:`table`."""
        return self.lines_by_order if name == "fact_order_items" else self.table(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}


def reference_sql(body: str) -> str:
    """A complete DuckDB statement: the warehouse's reference expressions
    (kept rows, calendar, star, KPI history) followed by ``body``.

    It runs over the six raw feeds registered as views under their names and
    is the independent statement tests compare the Spark plans with.
    """
    ctes = [
        ingest.KEPT_CURRENT_SQL,
        calendar.CALENDAR_SQL,
        star.STAR_SQL,
        lookups.DIM_LOOKUPS_SQL_CTE,
        kpis.KPI_HISTORY_SQL,
    ]
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
