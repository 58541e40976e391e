"""One spelling per label: breakdowns that neither letter case nor white space splits.

Facts keep every label byte for byte.  Here labels that differ only in case or
surrounding white space become the spelling that most records use.  Sales, payments
and tickets per label add up, so the breakdowns are rebuilt from stored KPI history
and no order line is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.audits import canonical_label
from martlet.operators.kpis import SLICED_KPIS

# Breakdown column -> feed whose records carry the label.
LABEL_FEEDS = {
    "country": "customers",
    "segment": "customers",
    "category": "products",
    "channel": "shop_orders",
    "payment_method": "payments",
    "ticket_type": "support_tickets",
}


def label_spellings(kept: dict[str, DataFrame]) -> DataFrame:
    """The spelling that stands for each label: column_name, label, spelling and the label's records.

    The most frequent spelling wins, and the first in binary order among equals.
    """
    counts = [
        kept[feed].where(F.col(c).isNotNull()).groupBy(F.lit(c).alias("column_name"), F.col(c).alias("label")).agg(F.count("*").alias("records"))
        for c, feed in LABEL_FEEDS.items()
    ]
    # A window holds the spellings of one label, not its records.
    same = Window.partitionBy("column_name", canonical_label(F.col("label")))
    spelling = F.min_by("label", F.struct(-F.col("records"), F.col("label"))).over(same)
    return reduce(DataFrame.unionByName, counts).select("column_name", "label", spelling.alias("spelling"), "records")


def conformed_breakdowns(history: DataFrame, spellings: DataFrame) -> DataFrame:
    """The six KPI breakdowns of every period with one row per spelling.

    ``raw_value`` is what the spelling itself had before others joined it.  Null
    stays a member of its own.
    """
    members = F.coalesce(*[F.when(F.col("kpi_name") == k, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))) for k, (c, _) in SLICED_KPIS.items()])
    rows = history.where(F.col("kpi_name").isin(*SLICED_KPIS)).select("grain", "period_start", "period_end", "kpi_name", members.alias("m"), "kpi_value")
    rows = rows.select("*", "m.*").join(spellings.drop("records"), ["column_name", "label"], "left")
    own = F.when(F.col("label").eqNullSafe(F.col("spelling")), F.col("kpi_value"))
    return rows.groupBy("grain", "period_start", "period_end", "kpi_name", F.col("spelling").alias("label")).agg(
        F.sum("kpi_value").cast("double").alias("kpi_value"), F.coalesce(F.sum(own), F.lit(0)).cast("double").alias("raw_value")
    )


# Reference SQL (DuckDB): spellings by rank, joined to brute-force KPI history.
CONFORMED_BREAKDOWNS_SQL = r"""
SELECT grain, period_start, period_end, kpi_name, spelling AS label, CAST(sum(kpi_value) AS DOUBLE) AS kpi_value,
       CAST(coalesce(sum(kpi_value) FILTER (WHERE member IS NOT DISTINCT FROM spelling), 0) AS DOUBLE) AS raw_value
FROM (SELECT * FROM sliced_long) LEFT JOIN (
  SELECT kpi_name, label AS member, first_value(label) OVER (
           PARTITION BY kpi_name, lower(regexp_replace(label, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')) ORDER BY records DESC, label) AS spelling
  FROM (SELECT kpi_name, label, count(*) AS records FROM (
    SELECT 'revenue_by_country' AS kpi_name, country AS label FROM kept_customers
    UNION ALL SELECT 'revenue_by_segment', segment FROM kept_customers
    UNION ALL SELECT 'revenue_by_category', category FROM kept_products
    UNION ALL SELECT 'revenue_by_channel', channel FROM kept_shop_orders
    UNION ALL SELECT 'payments_by_method', payment_method FROM kept_payments
    UNION ALL SELECT 'tickets_by_type', ticket_type FROM kept_support_tickets) WHERE label IS NOT NULL GROUP BY ALL)
) USING (kpi_name, member)
GROUP BY ALL
"""
