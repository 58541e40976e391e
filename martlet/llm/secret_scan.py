"""Incremental secret scanning over every version of a set of texts.

A text is known by its SHA-256 (its *blob*), so copies under many paths and
unchanged versions are scanned once.  A ledger in shared storage remembers
which rule versions have seen which blob; a run scans only the pairs that are
missing and appends them, then findings are joined back to all paths.  A rule
that changes gets a new version and is run again; the others are not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import replace_spans
from martlet.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.least, self.group)).encode()).hexdigest()[:12]}"


RULES = (
    # A quick look at the first letter halves the time of the scan.
    Rule(
        "assign",
        r"(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    # Shorter runs are no findings; asking for the length in the pattern finds the same long ones faster.
    Rule("hex", "[0-9a-f]{32,}", 32),
)

SPANS = "array<struct<start: bigint, rank: int, kind: string, stop: bigint>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def find_spans(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, str, int]]:
    """(start, kind, stop) of every finding, in code points, ``stop`` exclusive."""
    return [
        (m.start(), r.kind, m.end())
        for r in rules
        for m in re.compile(r.pattern, re.ASCII).finditer(text)
        if m.end(r.group) - m.start(r.group) >= r.least
    ]


def _read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException:  # the first run finds no ledger
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return its findings.

    ``versions`` has path (any type), blob (hex SHA-256 of the text) and text.
    Returns blob and spans (array of start, rank, kind, stop; by start, then
    order of the rules) for every blob of the ledger with a finding.
    """
    spark = versions.sparkSession
    current = {r.version: (i, r) for i, r in enumerate(rules)}
    wanted = F.array(*[F.lit(v) for v in current])
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set("rule").alias("rules"))
    # One path carries each blob to the scanner.  The list is written first, so Spark knows its
    # size: a short one is sent to the tasks, and texts are shuffled only if many are new.
    todo = (
        versions.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(seen, "blob", "left")
        .withColumn("missing", F.array_except(wanted, F.coalesce("rules", F.array().cast("array<string>"))))
        .where(F.size("missing") > 0)
        .select("blob", "path", "missing")
    )
    folder = new_run_dir(spark, "secret-todo")
    todo.write.parquet(folder)
    todo = spark.read.parquet(folder)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int64(), "rank": pa.int32(), "kind": pa.string(), "stop": pa.int64()}))
        for batch in batches:
            done = []
            for blob, missing, text in zip(*batch.columns, strict=True):
                for version in missing.as_py():
                    rank, rule = current[version]
                    spans = find_spans(text.as_py() or "", (rule,))
                    done.append((blob.as_py(), version, [{"start": a, "rank": rank, "kind": k, "stop": b} for a, k, b in spans]))
            blobs, versions_done, found = zip(*done, strict=True) if done else ((), (), ())
            yield pa.record_batch(
                [pa.array(blobs, pa.string()), pa.array(versions_done, pa.string()), pa.array(found, kind)],
                ["blob", "rule", "spans"],
            )

    fresh = versions.alias("v").join(
        todo.alias("t"), F.col("v.path").eqNullSafe(F.col("t.path")) & (F.col("v.blob") == F.col("t.blob"))
    )
    fresh.select("t.blob", "missing", "text").mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)
    # Older versions of a rule are left out; a scan that was repeated after a failure left equal spans.
    found = _read_ledger(spark, ledger).where((F.size("spans") > 0) & F.array_contains(wanted, F.col("rule")))
    spans = F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans"))))
    return found.groupBy("blob").agg(spans.alias("spans"))


def text_blob(text: Column) -> Column:
    """SHA-256 of a text in hex; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def with_blob(docs: DataFrame) -> DataFrame:
    return docs.withColumn("blob", text_blob(F.col("text")))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Findings of every row of ``docs`` (doc_id, text), copies included.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (hash of ``spans``)
    and spans, written kind:start:end by start and joined by commas.  Null and
    empty texts have no findings; repeated rows stay repeated.  Without
    ``ledger`` a new one is begun in the shared work folder.
    """
    ledger = ledger or new_run_dir(docs.sparkSession, "secret-ledger")
    rows = with_blob(docs.select("doc_id", "text"))
    found = scan_versions(rows.select(F.col("doc_id").alias("path"), "blob", "text"), ledger)
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
    known = found.select("blob", *[_count(r.kind) for r in RULES], F.array_join(spans, ",").alias("spans"))
    counts = [F.coalesce(f"n_{r.kind}", F.lit(0).cast("long")).alias(f"n_{r.kind}") for r in RULES]
    text = F.coalesce("spans", F.lit(""))
    return rows.select("doc_id", "blob").join(known, "blob", "left").select(
        "doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans")
    )


def redact_secrets(docs: DataFrame, ledger: str | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; overlapping ones get one mask.

    All rows and columns stay.  ``n_chars``, if there, follows the new text.
    """
    ledger = ledger or new_run_dir(docs.sparkSession, "secret-ledger")
    rows = with_blob(docs.select("doc_id", "text"))
    found = scan_versions(rows.select(F.col("doc_id").alias("path"), "blob", "text"), ledger).alias("f")
    text, spans = F.col("d.text"), F.col("f.spans")
    clean = replace_spans(text, spans, mask)
    columns = {c: F.col(f"d.`{c}`") for c in docs.columns} | {"text": clean}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(spans.isNull(), F.col("d.n_chars")).otherwise(F.length(clean))
    joined = docs.alias("d").join(found, text_blob(text) == F.col("f.blob"), "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets found in the table ``documents``."""
    return secret_report(spark.read.parquet(f"{path}/documents.parquet"))
