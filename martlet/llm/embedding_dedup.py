"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine.

Every vector gets one sign code per hash table: a bit tells on which side of a
random hyperplane it lies.  Vectors with equal codes in a table share a bucket
and are compared there by their exact cosine in double precision.  Code length
grows with the logarithm of the number of vectors, so a bucket holds few
unrelated ones at any size, and the number of tables follows from the recall
wanted for pairs right at the threshold (closer pairs are found more surely).

Exact copies are compared once and weighted.  Buckets beyond ``BLOCK`` vectors
are dealt out as pairs of blocks, so no bucket lands whole in one task.  A cell
returns one row per vector, with its links and its local component, never the
pairs; a pair that meets in several tables counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import group_starts, sorted_groups
from martlet.llm.components import connected_components
from martlet.session import new_run_dir

BLOCK = 2048  # vectors of a bucket compared as one block
CHUNK = 256  # rows of a block held against the other side at once


def table_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per code and number of tables for so many vectors.

    Two vectors at ``threshold`` agree in one bit with probability
    ``1 - angle / pi``; they must agree in all bits of at least one table.
    """
    bits = min(62, max(8, math.ceil(math.log2(max(vectors, 1))) - 3))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-same))) if same < 1 else 1


def sign_codes(matrix: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One integer per row and table; hyperplanes depend on the seed and the dimension."""
    planes = np.random.default_rng([seed, matrix.shape[1]]).standard_normal((matrix.shape[1], tables * bits))
    signs = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    matrix = np.array(column.to_pylist(), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cell_links(
    unit: np.ndarray, ids: np.ndarray, copies: np.ndarray, codes: np.ndarray, side: np.ndarray, table: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector first met in this table, and its smallest id within the cell.

    ``side`` holds the block of each row; if there are two, only pairs across
    them are compared, as each block also has a cell of its own.
    """
    n = len(ids)
    links, close = np.zeros(n, np.int64), np.zeros((n, n), bool)
    across = side.min() != side.max()
    for at in range(0, n, CHUNK):
        rows = slice(at, min(n, at + CHUNK))
        near = unit[rows] @ unit.T >= threshold
        if across:
            near &= side[rows, None] != side[None, :]
        near[np.arange(near.shape[0]), np.arange(rows.start, rows.stop)] = False
        close[rows] = near
        if not near.any():
            continue
        for earlier in range(table):
            near = near & (codes[rows, earlier, None] != codes[None, :, earlier])
        links[rows] = near @ copies
    least = ids.copy()
    while close.any():
        new = np.minimum(least, np.where(close, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == least).all():
            break
        least = new
    return links, least


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999, seed: int = 7
) -> DataFrame:
    """Links and components of (vec_id, embedding) rows by cosine >= ``threshold``.

    Returns one row per vec_id: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable over links, itself included) and
    kept (vec_id = component_id).  A vec_id that comes with several embeddings
    counts with the least usable one.  Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, nor do vectors of
    different length.  Rows without a vec_id give one row with no links and a
    null component.  Other columns are not read.
    """
    spark = vectors.sparkSession
    root = new_run_dir(spark, "embedding-dedup")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors group together.
    rows = rows.withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    usable = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.forall("v", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
        & F.exists("v", lambda x: x != 0),
        F.lit(False),
    )
    pick = F.min(F.struct((~usable).alias("spoilt"), "v")).alias("pick")
    rows = rows.groupBy("vec_id").agg(pick).select("vec_id", "pick.v", (~F.col("pick.spoilt")).alias("usable"))
    grouped = rows.where("usable").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    grouped.withColumn("dims", F.size("v")).write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    bits, tables = table_plan(classes.count(), threshold, recall)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                codes = sign_codes(_unit_rows(part.column(2)), bits, tables, seed)
                yield pa.record_batch([part.column(0), pa.array(list(codes), pa.list_(pa.int64()))], ["id", "codes"])

    classes.select("id", "dims", "v").mapInArrow(encode, "id long, codes array<long>").write.parquet(f"{root}/codes")
    codes = spark.read.parquet(f"{root}/codes")

    spots = codes.select("id", F.posexplode("codes").alias("tab", "code")).join(classes.select("id", "dims"), "id")
    spots = spots.select("id", "tab", F.xxhash64("code", "dims").alias("bucket"))
    sizes = spots.groupBy("tab", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket of several blocks has a cell for every pair of blocks; a vector goes to those of its own block.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (
        spots.join(sizes, ["tab", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "id", "tab", "block",
            F.xxhash64("tab", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, 1):
            starts = group_starts(table, 1)
            ends = np.append(starts[1:], table.num_rows)
            unit = _unit_rows(table.column("v"))
            tab, ids, side, copies = (table.column(c).to_numpy() for c in ("tab", "id", "block", "copies"))
            code = np.array(table.column("codes").to_pylist(), np.int64)
            found = []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if b - a > 1:
                    links, least = _cell_links(unit[a:b], ids[a:b], copies[a:b], code[a:b], side[a:b], int(tab[a]), threshold)
                    hit = np.flatnonzero((links > 0) | (least != ids[a:b]))
                    found.append(np.stack([ids[a:b][hit], links[hit], least[hit]]))
            if found:
                yield pa.record_batch([pa.array(x) for x in np.concatenate(found, axis=1)], ["id", "links", "least"])

    full = cells.join(classes, "id").join(codes, "id").select("cell", "dims", "tab", "id", "block", "copies", "v", "codes")
    met = full.repartition("cell").sortWithinPartitions("cell", "dims").drop("dims")
    met.mapInArrow(compare, "id long, links long, least long").write.parquet(f"{root}/met")
    met = spark.read.schema("id long, links long, least long").parquet(f"{root}/met")

    degrees = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("id", "least"))
    named = (
        classes.join(degrees, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(named, "v").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate links and components of the table ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
