"""Ad hoc, read-only SQL over warehouse tables by name.

Tables are registered as temporary views of the session, so analysts write
plain Spark SQL against ``fact_order_items``, ``dim_date``, ``fact_daily_kpis``
and the rest, and Catalyst optimizes the query like any other plan.  Only
queries are accepted: statements that create, change or drop anything are
refused before they reach Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martlet.plans.store import WarehouseStore
from martlet.plans.warehouse import Warehouse

_QUERY_START = re.compile(r"^\s*(?:--[^\n]*\n\s*|/\*.*?\*/\s*)*\(*\s*(select|with|values|table|from)\b", re.I | re.S)

# A monthly sales overview: completed net revenue and orders per calendar month.
MONTHLY_SALES_SQL = """
SELECT d.year, d.month,
       round(sum(f.net_revenue), 2) AS net_revenue,
       count(DISTINCT f.order_id) AS completed_orders
FROM fact_order_items f
JOIN dim_date d ON d.full_date = f.order_date
WHERE f.order_status = 'completed'
GROUP BY d.year, d.month
ORDER BY d.year, d.month
"""


# What a keyword cannot be in: strings, quoted names and comments.
_QUOTED = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\r\n]*|/\*.*?\*/""", re.S
)
# A query that begins with WITH or FROM can still end in a write.
_WRITES = re.compile(r"\b(insert|update|delete|merge)\b", re.I)


class ReadOnlySqlError(ValueError):
    """The statement is not a read-only query."""


def register_tables(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def expose_warehouse(wh: Warehouse) -> list[str]:
    """Register the nineteen tables of a (lazy) warehouse."""
    return register_tables(wh.tables())


def expose_build(store: WarehouseStore, build_id: str | None = None) -> list[str]:
    """Register the nineteen tables of the current stored build."""
    return register_tables(store.tables(build_id))


def run_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one read-only query (named parameters as ``:name``).

    A column named like a writing statement, such as ``update``, needs backticks.
    """
    bare = _QUOTED.sub(" '' ", text).strip().rstrip(";")
    if ";" in bare:
        raise ReadOnlySqlError("one statement at a time")
    if not _QUERY_START.match(text) or _WRITES.search(bare):
        raise ReadOnlySqlError("only queries (SELECT, WITH, VALUES, TABLE) are allowed")
    return spark.sql(text.strip().rstrip(";"), args=args or None)
