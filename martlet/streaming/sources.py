"""Reading the operational feeds as streams."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.feeds import FEEDS


def file_version(spark: SparkSession, path: str, name: str) -> list[tuple[int, int]]:
    """Modification time and size of a feed that is a single file; nothing for a folder of files."""
    files = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{name}.parquet")
    single = files.where(F.col("path").endswith(f"/{name}.parquet"))
    return [tuple(r) for r in single.select(F.unix_micros("modificationTime"), "length").collect()]


def stream_feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a streaming DataFrame under its declared schema.

    ``path`` holds the feed as ``<name>.parquet`` - either a folder that new
    files are added to, or a single file.
    """
    feed = FEEDS[name]
    target = f"{path.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(feed.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_version(spark, path, name):
        # A single file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
    return reader.parquet(target)


def state_root(spark: SparkSession, path: str, names: tuple[str, ...], root: str) -> str:
    """The folder under ``root`` for state streamed from the feeds ``names`` of ``path``.

    A stream reads each file once, by its path.  Feeds that grow by new files
    therefore go on in ``root``; a feed that is a single file can only change by
    being rewritten, so every version of it is streamed whole into new state.
    """
    versions = [(name, *version) for name in names for version in file_version(spark, path, name)]
    return f"{root}/{hashlib.sha256(repr(versions).encode()).hexdigest()[:16]}" if versions else root
