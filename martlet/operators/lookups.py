"""Label (lookup) dimensions: integer keys for the distinct labels of nine columns.

Keys follow ascending binary string order of the labels, which is Spark's
default string ordering.  In the six dimensions that KPI history slices by,
key 1 is reserved for the member ``'all'`` that stands for "not sliced"; a real
label ``'all'`` there would be ambiguous, so building such a dimension fails.

Reloading keeps existing keys stable: labels seen before keep their keys, new
labels are numbered after the largest existing key, and nothing is removed.

Scale: each source column is reduced to its distinct labels with a partial
aggregation before anything is shuffled; key numbering then sorts only the
distinct labels of one dimension, whose count is independent of row volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_MEMBER = "all"

# (dimension = source column, source feed, reserves key 1 for 'all').
LOOKUP_SOURCES = (
    ("country", "customers", True),
    ("segment", "customers", True),
    ("category", "products", True),
    ("brand", "products", False),
    ("channel", "shop_orders", True),
    ("shipment_mode", "shop_orders", False),
    ("payment_method", "payments", True),
    ("ticket_type", "support_tickets", True),
    ("priority", "support_tickets", False),
)

SLICE_DIMENSIONS = tuple(d for d, _, reserved in LOOKUP_SOURCES if reserved)

# Stored table name, key column and label column of each lookup dimension.
LOOKUP_TABLES = {
    "country": ("dim_country", "country_key", "country_code"),
    "segment": ("dim_segment", "segment_key", "segment_name"),
    "category": ("dim_category", "category_key", "category_name"),
    "brand": ("dim_brand", "brand_key", "brand_name"),
    "channel": ("dim_channel", "channel_key", "channel_name"),
    "shipment_mode": ("dim_shipment_mode", "shipment_mode_key", "shipment_mode_name"),
    "payment_method": ("dim_payment_method", "payment_method_key", "payment_method_name"),
    "ticket_type": ("dim_ticket_type", "ticket_type_key", "ticket_type_name"),
    "priority": ("dim_priority", "priority_key", "priority_name"),
}



def is_slice_dimension(dimension: Column) -> Column:
    return dimension.isin(*SLICE_DIMENSIONS)


def distinct_labels(kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null labels per dimension: (dimension, label)."""
    parts = [
        kept[feed]
        .where(F.col(dim).isNotNull())
        .select(F.lit(dim).alias("dimension"), F.col(dim).alias("label"))
        .distinct()
        for dim, feed, _ in LOOKUP_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    reserved = is_slice_dimension(F.col("dimension"))
    checked = F.when(
        reserved & (F.col("label") == ALL_MEMBER),
        F.raise_error(F.lit("a label 'all' collides with the reserved slice member")),
    ).otherwise(F.col("label"))
    return out.select("dimension", checked.alias("label"))


def _all_members(spark) -> DataFrame:
    return spark.createDataFrame(
        [(d, 1, ALL_MEMBER) for d in SLICE_DIMENSIONS], "dimension string, key int, label string"
    )


def number_labels(labels: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Key ``labels`` in label order, after ``base``'s largest key per dimension.

    Without ``base`` keys start after 1 in slice dimensions (key 1 is 'all')
    and at 1 elsewhere.
    """
    if base is None:
        offset = F.when(is_slice_dimension(F.col("dimension")), 1).otherwise(0)
        numbered = labels.withColumn("_offset", offset)
    else:
        top = base.groupBy("dimension").agg(F.max("key").alias("_offset"))
        numbered = labels.join(F.broadcast(top), "dimension", "left").withColumn(
            "_offset", F.coalesce(F.col("_offset"), F.lit(0))
        )
    w = Window.partitionBy("dimension").orderBy("label")
    return numbered.select(
        "dimension",
        (F.row_number().over(w) + F.col("_offset")).cast("int").alias("key"),
        "label",
    )


def dim_lookups(kept: dict[str, DataFrame]) -> DataFrame:
    """All nine lookup dimensions in long form: (dimension, key, label)."""
    labels = distinct_labels(kept)
    keyed = number_labels(labels)
    return _all_members(labels.sparkSession).unionByName(keyed)


def dim_append_new(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Lookups after a reload: (dimension, key, label, first_load).

    ``first`` and ``second`` are the kept current rows of the two loads.
    Labels of the first load keep their keys; labels first seen in the second
    load are numbered after the dimension's largest key; none are dropped.
    """
    before = dim_lookups(first)
    fresh = distinct_labels(second).join(before, ["dimension", "label"], "left_anti")
    added = number_labels(fresh, base=before)
    return before.withColumn("first_load", F.lit(True)).unionByName(
        added.withColumn("first_load", F.lit(False))
    )


def lookup_table(lookups: DataFrame, dimension: str) -> DataFrame:
    """One stored lookup table, e.g. dim_country(country_key, country_code)."""
    _, key_col, label_col = LOOKUP_TABLES[dimension]
    return lookups.where(F.col("dimension") == dimension).select(
        F.col("key").alias(key_col), F.col("label").alias(label_col)
    )


# Reference SQL (DuckDB): the lookup dimensions as a common table expression
# over the kept current rows.
DIM_LOOKUPS_SQL_CTE = """
lookup_labels AS (
  SELECT DISTINCT 'country' AS dimension, country AS label FROM kept_customers WHERE country IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment', segment FROM kept_customers WHERE segment IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category FROM kept_products WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'brand', brand FROM kept_products WHERE brand IS NOT NULL
  UNION ALL SELECT DISTINCT 'channel', channel FROM kept_shop_orders WHERE channel IS NOT NULL
  UNION ALL SELECT DISTINCT 'shipment_mode', shipment_mode FROM kept_shop_orders WHERE shipment_mode IS NOT NULL
  UNION ALL SELECT DISTINCT 'payment_method', payment_method FROM kept_payments WHERE payment_method IS NOT NULL
  UNION ALL SELECT DISTINCT 'ticket_type', ticket_type FROM kept_support_tickets WHERE ticket_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'priority', priority FROM kept_support_tickets WHERE priority IS NOT NULL),
dim_lookups AS (
  SELECT dimension, 1 AS key, 'all' AS label
  FROM (VALUES ('country'), ('segment'), ('category'), ('channel'), ('payment_method'), ('ticket_type')) t(dimension)
  UNION ALL
  SELECT dimension,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY label)
              + CASE WHEN dimension IN ('country', 'segment', 'category', 'channel', 'payment_method', 'ticket_type')
                     THEN 1 ELSE 0 END AS INTEGER) AS key,
         label
  FROM lookup_labels)
"""

DIM_LOOKUPS_SQL = "SELECT * FROM dim_lookups"
