"""martlet: a commerce star schema, KPI history and business metrics on Spark.

The library turns six raw operational change-log feeds (products, customers,
orders, order lines, payments and support tickets) into current-state tables,
a star schema, day/week/month KPI history and metric queries.  Every operator
is a function from Spark DataFrames to a lazy Spark DataFrame; the work runs on
the cluster, never on the driver.

Layout:

* ``martlet.sources``   - feed schemas and readers.
* ``martlet.operators`` - ingest, dimensions, facts, KPI history, audits.
* ``martlet.plans``     - the warehouse as one lazily composed object, metric
  queries, reports, refresh and incremental load.
* ``martlet.streaming`` - Structured Streaming jobs over the feeds.
* ``martlet.functions`` - small column helpers shared by the operators.
* ``martlet.jobs``      - one function per named job, taking (spark, path).
"""

__version__ = "0.1.0"
