"""Connected components of a distributed edge list.

Alternating large-star and small-star steps shrink every component to a star
around its smallest node.  Each step is a grouped minimum and a join, so no
component is ever gathered in one task or on the driver; a hub's edges are
split by adaptive skew handling.  Every round is written to the shared work
folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(least.select("node", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that has an edge.

    ``edges`` has two long columns; direction, repeats, self-loops and null
    ends do not matter.  ``component`` is the smallest node that can be reached.
    """
    spark = edges.sparkSession
    root = new_run_dir(spark, "components")
    a, b = edges.columns[:2]
    current = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    seen, step = None, 0
    while True:
        _small_star(_large_star(current) if step else current).write.parquet(f"{root}/{step}")
        current = spark.read.schema("a long, b long").parquet(f"{root}/{step}")
        # Stars no longer change once two rounds hold the same set of edges.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.toDF("node", "component")
        seen, step = state, step + 1
