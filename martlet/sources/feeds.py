"""The six raw operational feeds: declared schemas and readers.

Each feed is a change log exported by an operational system.  A record may be
delivered several times (exact copies) and may change over time (versions);
the version column says which delivery is the newest.  Reading applies the
declared column types so later operators never depend on what a file happened
to contain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(4, 2)


@dataclass(frozen=True)
class Feed:
    """A raw feed: its columns, record key and version (load time) column."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    version: str
    # Columns whose label values are audited for spelling variants.
    labels: tuple[str, ...] = ()
    # References to other feeds: (column, parent feed).
    references: tuple[tuple[str, str], ...] = ()
    # A column that all deliveries of a record share and that later joins use.
    # Rows are shuffled by it alone, which serves removing copies and the join.
    home: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def date_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, T.DateType)]


PRODUCTS = Feed(
    "products",
    (
        ("product_id", T.LongType()),
        ("created_date", T.DateType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("base_price", MONEY),
        ("product_status", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    key="product_id",
    version="updated_at",
    labels=("category", "brand", "product_status"),
)

CUSTOMERS = Feed(
    "customers",
    (
        ("customer_id", T.LongType()),
        ("signup_date", T.DateType()),
        ("country", T.StringType()),
        ("segment", T.StringType()),
        ("status", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    key="customer_id",
    version="updated_at",
    labels=("country", "segment", "status"),
)

SHOP_ORDERS = Feed(
    "shop_orders",
    (
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("channel", T.StringType()),
        ("shipment_mode", T.StringType()),
        ("order_status", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
    key="order_id",
    version="loaded_at",
    labels=("channel", "shipment_mode", "order_status"),
    references=(("customer_id", "customers"),),
)

ORDER_ITEMS = Feed(
    "order_items",
    (
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount_rate", RATE),
        ("loaded_at", T.TimestampType()),
    ),
    key="order_item_id",
    version="loaded_at",
    references=(("order_id", "shop_orders"), ("product_id", "products")),
    home="order_id",
)

PAYMENTS = Feed(
    "payments",
    (
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("payment_method", T.StringType()),
        ("payment_amount", MONEY),
        ("payment_status", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
    key="payment_id",
    version="loaded_at",
    labels=("payment_method", "payment_status"),
    references=(("order_id", "shop_orders"),),
    home="order_id",
)

SUPPORT_TICKETS = Feed(
    "support_tickets",
    (
        ("ticket_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_id", T.LongType()),
        ("created_date", T.DateType()),
        ("ticket_type", T.StringType()),
        ("priority", T.StringType()),
        ("ticket_status", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    key="ticket_id",
    version="updated_at",
    labels=("ticket_type", "priority", "ticket_status"),
    references=(("customer_id", "customers"), ("order_id", "shop_orders")),
)

FEEDS: dict[str, Feed] = {
    f.name: f for f in (PRODUCTS, CUSTOMERS, SHOP_ORDERS, ORDER_ITEMS, PAYMENTS, SUPPORT_TICKETS)
}

# Columns that may legitimately be null in a raw row (everything else is
# required and audited for nulls): a ticket need not refer to an order.
OPTIONAL_COLUMNS = {("support_tickets", "order_id")}


def conform(df: DataFrame, feed: Feed) -> DataFrame:
    """Project ``df`` onto the feed's declared columns and types."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in feed.columns])


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one feed from ``{path}/{name}.parquet`` under its declared schema."""
    feed = FEEDS[name]
    return conform(spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet"), feed)


def read_feeds(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read all six feeds from a folder holding one Parquet dataset per feed."""
    return {name: read_feed(spark, path, name) for name in FEEDS}


def feed_state(spark: SparkSession, path: str) -> str:
    """A digest of path, size and modification time of every feed file under ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{path.rstrip('/')}/{n}.parquet" for n in FEEDS])
    each = F.xxhash64("path", F.unix_micros("modificationTime"), "length").cast("decimal(38,0)")
    found = files.agg(F.count("*").alias("n"), F.sum(each).alias("digest")).first()
    return f"{found.n}:{found.digest}"


def loaded_by(df: DataFrame, feed: Feed, cutoff: Column | None, after: Column | None = None) -> DataFrame:
    """Rows delivered in the load window ``(after, cutoff]`` of the version column."""
    cond = F.lit(True)
    if cutoff is not None:
        cond = cond & (F.col(feed.version) <= cutoff)
    if after is not None:
        cond = cond & (F.col(feed.version) > after)
    return df.where(cond)
