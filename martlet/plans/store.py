"""Stored warehouse builds, published as one unit.

A build writes every warehouse table into its own new folder
``<root>/builds/<build_id>/<table>``; nothing in an existing build is ever
overwritten.  When every table of a build is written, one row is appended to
the ``<root>/manifests`` table.  That append is the commit: readers resolve the
newest manifest row and read that build, so they see the previous build or
the new one whole, never a mix.  A build that stops midway leaves only an
unpublished folder that no reader can reach.

The store lives in a shared folder (by default under ``spark.checkpoint.dir``)
so any executor can read and write it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import calendar, ingest, kpis, lookups, star
from martlet.operators.calendar import MONTH_KEY, month_key
from martlet.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from martlet.session import enough_partitions, narrow_rows
from martlet.sources.feeds import FEEDS

# Transaction facts are partitioned by the month of their business date, so
# date-bounded reads touch only the months they need.
FACT_MONTHS = {
    "fact_order_items": "order_date",
    "fact_payments": "payment_date",
    "fact_support_tickets": "created_date",
}

# Columns of a fact that follow from its others, and what adds them.
ADDED_LAST = {"fact_order_items": (("gross_revenue", "net_revenue"), star.with_revenue)}

# Independent table writes submitted to the scheduler at the same time.
MAX_CONCURRENT_WRITES = 8

# The cutoff is kept as UTC epoch microseconds, free of any time zone setting;
# ``feeds`` tells which feed files a build was made from.
MANIFEST_SCHEMA = "build_id string, published_at timestamp, cutoff_micros bigint, feeds string"

# A folder without rows that keeps a fact's columns, as a fact may have no month at all.
COLUMNS = "_columns"

# Internal tables kept next to the published ones: the exact KPI history the
# three KPI facts are cut from, and each feed's current versions (used by
# incremental loads to apply the next batch).
HISTORY = "_kpi_history"
VERSIONS = "_versions"


def to_micros(ts: dt.datetime | None) -> int | None:
    """UTC epoch microseconds of a timestamp (naive values are taken as UTC)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


class WarehouseStore:
    """A folder of immutable builds plus an append-only manifest table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifests(self) -> str:
        return f"{self.root}/manifests"

    def build_path(self, build_id: str) -> str:
        return f"{self.root}/builds/{build_id}"

    def table_path(self, build_id: str, name: str) -> str:
        return f"{self.build_path(build_id)}/{name}"

    def new_build_id(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def publish(self, build_id: str, cutoff: dt.datetime | None = None, feeds: str | None = None) -> None:
        """Make ``build_id`` the current build (a one-row append)."""
        row = [(build_id, dt.datetime.now(dt.timezone.utc), to_micros(cutoff), feeds)]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifests
        )

    def _manifest_rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifests)
        except Exception as err:  # no build was ever published
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _newest(self):
        rows = self._manifest_rows()
        latest = rows.orderBy(F.desc("published_at"), F.desc("build_id")).limit(1).collect() if rows is not None else []
        return latest[0] if latest else None

    def current(self) -> tuple[str, dt.datetime | None] | None:
        """(build_id, cutoff) of the newest published build, or None."""
        latest = self._newest()
        return (latest["build_id"], from_micros(latest["cutoff_micros"])) if latest else None

    def current_from(self, feeds: str) -> str | None:
        """The newest published build if it was made from the feed files that ``feeds`` stands for."""
        latest = self._newest()
        return latest["build_id"] if latest and latest["feeds"] == feeds else None

    def read(self, name: str, build_id: str | None = None, with_month: bool = False) -> DataFrame:
        """A table of the current (or the given) build.

        ``with_month`` adds the month key to facts; a filter on it decides which months are read.
        """
        if build_id is None:
            found = self.current()
            if found is None:
                raise FileNotFoundError(f"no published build under {self.root}")
            build_id = found[0]
        path = self.table_path(build_id, name)
        if name not in FACT_MONTHS:
            return self.spark.read.parquet(path)
        rows = self.spark.read.schema(self.spark.read.parquet(f"{path}/{COLUMNS}").schema).parquet(path)
        return rows if with_month else rows.drop(MONTH_KEY)

    def derived(self, build_id: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table computed from a build and stored beside it; ``make`` runs only if it is not there yet."""
        path = self.table_path(build_id, name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        return self.write(build_id, name, make())

    def tables(self, build_id: str | None = None) -> dict[str, DataFrame]:
        return {name: self.read(name, build_id) for name in WAREHOUSE_TABLES}

    def row_counts(self, build_id: str | None = None) -> DataFrame:
        """table_name, row_count for the nineteen tables of a build."""
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in self.tables(build_id).items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ----------------------------------------------------------------- writing

    def write(self, build_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a build and return it read back from storage, facts with their month key."""
        path = self.table_path(build_id, name)
        if name not in FACT_MONTHS:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        month = month_key(F.col(FACT_MONTHS[name])).alias(MONTH_KEY)
        # Each month goes to few tasks, so it has few files; large months are
        # split by size.  Sorting there clusters rows by date, so Parquet
        # statistics let date filters skip row groups.  What follows from other
        # columns is left out on the way and worked out again as rows are written.
        added = ADDED_LAST.get(name)
        narrow = df.drop(*added[0]) if added else df
        rows = narrow.select("*", month).hint("rebalance", MONTH_KEY).sortWithinPartitions(MONTH_KEY, FACT_MONTHS[name])
        rows = added[1](rows) if added else rows
        rows.write.mode("overwrite").partitionBy(MONTH_KEY).parquet(path)
        rows.limit(0).write.parquet(f"{path}/{COLUMNS}")
        return self.read(name, build_id, with_month=True)


def write_all(store: WarehouseStore, build_id: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables of a build as concurrent Spark jobs.

    Each table is its own job; submitting them together lets the scheduler
    fill the cluster with the tasks of several small writes at once.  Returns
    every table read back from storage.
    """
    names = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_WRITES, len(names)))) as pool:
        written = list(pool.map(lambda n: store.write(build_id, n, tables[n]), names))
    return dict(zip(names, written))


def write_star(store: WarehouseStore, build_id: str, wh: Warehouse, facts: tuple[str, ...] = tuple(FACT_MONTHS)) -> Warehouse:
    """Write calendar, lookups, entity dimensions and the named facts of ``wh``.

    Returns a warehouse whose dimensions and facts are the written tables, so KPI
    history is computed from storage instead of re-running the joins.
    """
    names = ("dim_date", "dim_kpi", "dim_customer", "dim_product", *facts)
    stored = write_all(store, build_id, {"_lookups": wh.lookups, **{n: wh.to_store(n) for n in names}})
    stored["lookups"] = stored.pop("_lookups")
    write_all(
        store,
        build_id,
        {table: lookups.lookup_table(stored["lookups"], dim) for dim, (table, _, _) in lookups.LOOKUP_TABLES.items()},
    )
    stored.pop("dim_kpi")
    # The end is read off the written calendar, so later steps need not look through the orders again.
    end = stored["dim_date"].agg(F.max("full_date")).scalar()
    return Warehouse(wh.spark, wh.kept, start=wh.start, end=end, stored=stored)


def write_kpi_facts(store: WarehouseStore, build_id: str, history: DataFrame) -> None:
    """Write the exact KPI history once and cut the three KPI facts from it."""
    with narrow_rows(store.spark):  # orders are counted by their identifiers
        hist = store.write(build_id, HISTORY, history)
    write_all(
        store,
        build_id,
        {
            name: kpis.kpi_fact(hist, grain)
            for grain, name in (("day", "fact_daily_kpis"), ("week", "fact_weekly_kpis"), ("month", "fact_monthly_kpis"))
        },
    )


def write_versions(
    store: WarehouseStore, build_id: str, versions: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each feed's current versions; return the kept (valid) ones."""
    written = write_all(store, build_id, {f"{VERSIONS}/{n}": df for n, df in versions.items()})
    return {
        n: written[f"{VERSIONS}/{n}"].where(ingest.is_valid(FEEDS[n])) for n in versions
    }


def refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: WarehouseStore,
    start=calendar.DEFAULT_START,
    end=None,
    feeds: str | None = None,
    extras: dict[str, Callable[[Warehouse], DataFrame]] | None = None,
) -> str:
    """Build the whole warehouse from raw feeds into a new build and publish it.

    Steps: write each feed's current versions; keep the valid ones; write the
    star; compute KPI history from the written facts; publish.  ``feeds`` names the
    state of the feed files (:func:`martlet.sources.feeds.feed_state`).  ``extras``
    are further tables, computed from the stored ones and published with them.
    Returns the build id.
    """
    build_id = store.new_build_id()
    with enough_partitions(spark, raw.values()):
        kept = write_versions(
            store, build_id, {name: ingest.current_versions(raw[name], feed) for name, feed in FEEDS.items()}
        )
        wh = write_star(store, build_id, Warehouse(spark, kept, start=start, end=end))
        write_kpi_facts(store, build_id, wh.kpi_history)
        if extras:
            stored = Warehouse.from_store(store, build_id)
            write_all(store, build_id, {name: make(stored) for name, make in extras.items()})
    store.publish(build_id, feeds=feeds)
    return build_id
