"""Benchmark passages in training texts, found with a suffix automaton.

All test items go into one generalised suffix automaton over words.  Streaming
a text through it yields, at each word, the longest run ending there that some
item contains.  A run of ``window`` words is a hit, as is a whole item that is
shorter than that.  Texts are only streamed where enough adjacent words occur
in the items at all.

The automaton is sent to every task.  Its size is bounded: items beyond
``SHARD_WORDS`` words are dealt into several automata, applied one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.spans import replace_spans
from martlet.session import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_WORDS = 200_000
#: Bytes that are no part of a word become spaces; those of other scripts stay.
_GAPS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Words of ``text``: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().translate(_GAPS).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that own each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.length, self.link, self.steps = [0], [-1], [{}]
        self.owners: dict[tuple[int, int], set[str]] = {}
        items = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        for item, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.steps[state][word]
                if i + 1 >= size:
                    state = self._holder(state, size)
                    self.owners.setdefault((state, size), set()).add(item)
        self.sizes = sorted({size for _, size in self.owners})
        self.found: dict[tuple[int, int], list[tuple[int, set[str]]]] = {}

    def _new(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.length) - 1

    def _split(self, source: int, word: int) -> int:
        """The state of ``source`` plus ``word`` alone, cut out of a longer one if need be."""
        target = self.steps[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._new(self.length[source] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while source >= 0 and self.steps[source].get(word) == target:
            self.steps[source][word] = copy
            source = self.link[source]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        state, source = self._new(self.length[last] + 1, 0, {}), last
        while source >= 0 and word not in self.steps[source]:
            self.steps[source][word] = state
            source = self.link[source]
        if source >= 0:
            self.link[state] = self._split(source, word)
        return state

    def _holder(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _windows(self, state: int, matched: int) -> list[tuple[int, set[str]]]:
        """Windows that end here, given the longest match: their sizes and items."""
        key = (state, min(matched, self.window))
        if key not in self.found:
            ends = [(n, self.owners.get((self._holder(state, n), n))) for n in self.sizes if n <= matched]
            self.found[key] = [(n, items) for n, items in ends if items]
        return self.found[key]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, merged and in order, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.sizes or len(words) < self.sizes[0]:
            return spans, items
        ids = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.sizes[0]].tolist():
            state = matched = 0
            for i, word in enumerate(ids[start:stop].tolist(), start):
                while state and word not in self.steps[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.steps[state]:
                    state, matched = self.steps[state][word], matched + 1
                if matched >= self.sizes[0]:
                    for size, owners in self._windows(state, matched):
                        items |= owners
                        begin = i + 1 - size
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append((begin, i + 1))
        return spans, items


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ItemAutomaton:
    return ItemAutomaton([(item, split_words(text)) for item, text in items], window)


def _places(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character ranges of word ranges."""
    if not ranges:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    return [{"start": words[a][0], "stop": words[b - 1][1]} for a, b in ranges]


def find_passages(rows: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark windows in the texts of ``rows`` (kept, text), which are passed through.

    ``benchmark`` has item_id and text.  Returns kept, text, n_words, spans
    (word ranges hit, end exclusive), places (the same in characters) and items
    (ids as strings).  Ranges of different automata may overlap.  Null and empty texts have no words; items without words or id
    match nothing.
    """
    spark = rows.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).dropna().distinct()
    words = items.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    shards = max(1, math.ceil(words / 5 / SHARD_WORDS))
    kinds = [
        pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        pa.list_(pa.string()),
    ]
    rows = rows.select(
        "kept", F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"),
        F.array().cast("array<struct<start: bigint, stop: bigint>>").alias("places"), F.array().cast("array<string>").alias("items"),
    )
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(shards)) == shard)
        shared = spark.sparkContext.broadcast(tuple(sorted(tuple(r) for r in part.collect())))  # about SHARD_WORDS words

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value, window)
            for batch in batches:
                sizes, spans, places, found = [], *(batch.column(i).to_pylist() for i in (3, 4, 5))
                for i, text in enumerate(batch.column(1)):
                    words = split_words(text.as_py())
                    ranges, owners = automaton.hits(words)
                    sizes.append(len(words))
                    spans[i] = spans[i] + [list(r) for r in ranges]
                    places[i] = places[i] + (_places(text.as_py(), ranges) if ranges else [])
                    found[i] = sorted({*found[i], *owners})
                new = [pa.array(x, k) for x, k in zip((sizes, spans, places, found), kinds, strict=True)]
                yield pa.record_batch([batch.column(0), batch.column(1), *new], batch.schema.names)

        rows = rows.mapInArrow(run, rows.schema)
        if shard < shards - 1:  # so that a task holds one automaton at a time
            folder = new_run_dir(spark, "passages")
            rows.write.parquet(folder)
            rows = spark.read.schema(rows.schema).parquet(folder)
    return rows


def covered_words() -> Column:
    """Number of words inside the column ``spans``, those under several ranges counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(span[1] - F.greatest(span[0], done["upto"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["upto"], span[1]).alias("upto"))

    return F.aggregate(F.array_sort("spans"), start, add, lambda done: done["n"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages are cut out of ``text``, and ``n_chars``, if there, follows.  A
    document that consists of them by more than ``max_coverage`` goes as a whole.
    Clean documents stay as they are, null texts included.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = find_passages(docs.select(F.struct(*others).alias("kept"), "text"), benchmark, window)
    clean = replace_spans(F.col("text"), F.array_sort("places"), "\n")
    rows = found.where(covered_words() <= max_coverage * F.col("n_words")).withColumn("clean", clean)
    columns = {c: F.col(f"kept.`{c}`") for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.size("places") > 0, F.length("clean")).otherwise(F.col("kept.n_chars"))
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def document_passages(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark contamination of every row of ``documents``.

    Returns doc_id, n_words, n_hit (words inside a window), n_items,
    items_sha256 (hash of the item ids, sorted as strings, comma-joined) and
    contaminated.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet").select(F.col("doc_id").alias("kept"), "text")
    found = find_passages(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return found.select(
        F.col("kept").alias("doc_id"), "n_words", covered_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )
