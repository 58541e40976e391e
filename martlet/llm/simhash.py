"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits; two documents link when theirs differ in at most
``max_bits`` bits.  Comparing all fingerprints would be quadratic, so they meet
at *anchors*, the words of a covering code:

* Of two fingerprints within ``max_bits``, one half differs in at most
  ``max_bits // 2`` bits.
* The words of the Hamming code of 31 bits cover every 31-bit value within one
  bit.  Each half (less its top bit) has a home anchor at distance 0 or 1, and
  is also copied to every anchor within ``1 + max_bits // 2``.
* If x and y are close in a half, y is therefore copied to x's home anchor, so
  comparing homes with copies anchor by anchor misses no pair.

Only different fingerprints are compared, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.session import new_run_dir

CODE_BITS = 31  # length of the Hamming code that covers one half
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    # On bytes, lower() and split() know the ASCII letters and white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[i:j], HASH_SEED) for i, j in zip(starts.tolist(), (ends[k - 1 :] - 1).tolist(), strict=False)),
        np.uint64,
        len(words) - k + 1,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _flips(spark: SparkSession, radius: int) -> DataFrame:
    """Per syndrome, the masks of at most ``radius`` flips that lead to a code word.

    Bit i of a code word counts with position i + 1; the positions of its set
    bits have exclusive-or 0.  The table depends on ``radius`` alone.
    """
    rows = [
        (reduce(int.__xor__, at, 0), sum(1 << (i - 1) for i in at), n)
        for n in range(radius + 1)
        for at in combinations(range(1, CODE_BITS + 1), n)
    ]
    return spark.createDataFrame(rows, "syndrome int, mask long, flips int")


def _syndrome(half: Column) -> Column:
    """Exclusive-or of the positions of the set bits, one parity check per bit."""
    checks = [sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> j & 1) for j in range(5)]
    return reduce(Column.__add__, [(F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(checks)]).cast("int")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): ids of ``prints`` (id, fp; each fp once) that differ in at most ``max_bits`` bits."""
    code_mask = (1 << CODE_BITS) - 1
    halves = prints.select("id", "fp", F.explode(F.array(F.lit(0), F.lit(32))).alias("shift")).withColumn(
        "half", F.expr("shiftrightunsigned(fp, shift)").bitwiseAND(F.lit(code_mask))
    )
    # At most a few thousand rows, fixed by max_bits: always small enough to send to every task.
    flips = F.broadcast(_flips(prints.sparkSession, 1 + max_bits // 2))
    copies = halves.withColumn("syndrome", _syndrome(F.col("half"))).join(flips, "syndrome").select(
        "id", "fp", "flips", (F.col("half").bitwiseXOR(F.col("mask")) * 64 + F.col("shift")).alias("anchor")
    )
    home, near = copies.where("flips <= 1").alias("x"), copies.alias("y")
    close = (F.col("x.fp") < F.col("y.fp")) & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)
    return home.join(near, (F.col("x.anchor") == F.col("y.anchor")) & close).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per row of ``docs``: doc_id, fp (signed 64 bits) and
    component_id, the smallest doc_id reachable over links.  Only ``doc_id``
    and ``text`` are read.  Null and empty texts have fingerprint 0 and link
    like any other; repeated rows stay repeated.  Rows without a doc_id take the
    component of equal fingerprints, or null if no document there has an id.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.schema("doc_id long, fp long").parquet(folder)
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    groups = connected_components(close_pairs(classes.where("id is not null"), max_bits))
    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row for each near-duplicate group: that of the smallest doc_id.

    Of rows that share a doc_id, one stays.  Rows without a doc_id all stay.
    """
    spark = docs.sparkSession
    groups = simhash_groups(docs, shingle_words, max_bits).where("doc_id is not null")
    # Only ids that need a decision are listed.  The list is written first, so Spark knows its
    # size: if it is short it goes to the tasks, and no text is shuffled.
    listed = groups.groupBy("doc_id").agg((F.min("component_id") < F.col("doc_id")).alias("gone"), F.count("*").alias("n"))
    folder = new_run_dir(spark, "simhash-decisions")
    listed.where("gone or n > 1").select("doc_id", "gone").write.parquet(folder)
    listed = spark.read.schema("doc_id long, gone boolean").parquet(folder)
    repeated = docs.join(listed.where("not gone"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(listed, "doc_id", "left_anti").unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_fingerprint_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash groups of the table ``documents``: doc_id, fingerprint (16 hex digits), component_id."""
    groups = simhash_groups(spark.read.parquet(f"{path}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
