"""Spark session settings and the shared work folder.

Jobs that write (ingest, refresh, incremental load, streams) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so written tables and checkpoints survive the loss of
any executor.  Only in local mode, where one process does all work, a folder of
this machine is made if the setting is missing.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that matter at scale.  AQE re-plans joins and partition counts at
# run time from exact shuffle statistics: it turns a sort-merge join into a
# broadcast join only when the measured side is under the threshold, splits
# skewed partitions of hot keys, and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Rows of the largest input per shuffle partition: a task sorts them in a few hundred MB.
ROWS_PER_PARTITION = 500_000

# Size up to which adaptive execution joins shuffle partitions, and one for narrow rows: bare
# identifiers are packed so well that millions of them fit into a partition of the usual size.
JOINED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NARROW_SIZE = "8m"


def build_session(
    master: str | None = None,
    app_name: str = "martlet",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``shuffle_partitions`` should be sized so one partition holds roughly
    128-256 MB of shuffle data at the target scale; AQE coalesces the excess.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings[SHUFFLE_PARTITIONS] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(spark: SparkSession, tables: Iterable[DataFrame]) -> int | None:
    """Shuffle partitions that keep tasks small for the largest of ``tables``; None if the session's are enough.

    Rows are counted without reading any column, which Parquet answers from its footers.
    """
    counts = [df.agg(F.count("*").alias("n")) for df in tables]
    rows = reduce(DataFrame.union, counts).agg(F.max("n")).first()[0]
    needed = math.ceil(rows / ROWS_PER_PARTITION)
    return needed if needed > int(spark.conf.get(SHUFFLE_PARTITIONS)) else None


@contextmanager
def enough_partitions(spark: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Run the jobs of the block with :func:`partitions_for` ``tables``; adaptive execution joins small ones again."""
    saved = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, partitions_for(spark, tables) or saved)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, saved)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Run the jobs of the block, which shuffle narrow rows, without joining too many of them in one task."""
    saved = spark.conf.get(JOINED_SIZE)
    spark.conf.set(JOINED_SIZE, NARROW_SIZE)
    try:
        yield
    finally:
        spark.conf.set(JOINED_SIZE, saved)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing jobs need a folder every
    executor can reach, and guessing a local one would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs every executor in this one process, so a folder of
        # this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-work-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/martlet/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, path: str) -> str:
    """The folder in which ``job`` keeps its state for the feeds of ``path`` from run to run."""
    return f"{checkpoint_root(spark)}/martlet/{job}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
