"""Align two tokenizers over a corpus and count which tokens stand for each other.

Both encode the same text, so their tokens cut the same bytes.  A token of one
side is *linked* to every token of the other whose bytes overlap its own, and a
pair of identifiers counts once for each document that holds it linked.  Counts
are gathered as an external sort would do it:

1. Tasks align documents and, after every ``RUN_CHARS`` characters, write a *run*:
   pair and document records in the order of the first side's identifier, dealt
   by that identifier to ``RADIX`` parts and compressed, one row for each part.
2. Some runs of one part meet in a task.  A k-way heap merge counts every pair,
   and Spark adds up the counts of all merges.  The highest count of an identifier
   is taken over its partners, of which the vocabulary bounds the number.
3. The same runs meet the totals of their pairs and stream back what each pair
   contributes to each document.

A task holds a bounded number of bounded runs, however frequent a pair is and
however large the corpus; everything between the steps is in the shared folder.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.token_count import byte_symbols
from martlet.session import new_run_dir

RUN_CHARS = 6_000_000  # characters aligned before a run is written
LEARN_CHARS = 1_000_000  # characters whose new stretches are looked for together
TOGETHER = 300  # new stretches that are encoded by one call
RADIX = 16  # parts of a run
MERGE_RUNS = 16  # runs that meet in one merge, on average
MEMO_CHUNKS = 600_000  # stretches of text that a Python worker remembers before it starts afresh
SIDE_BITS = 20  # bits of an identifier in a packed pair
SPACES = re.compile(r" (?:\s|\Z)")
ROW = "run long, place int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, radix int, body binary"


class Aligner(dict):
    """Aligns texts; as a dict, remembers the number of every stretch of text seen.

    Both tokenizers cut before a lone space that a word follows, so a text can be
    taken in such stretches, and each needs to be encoded once.  Stretches stand
    here without their first space.
    """

    def __init__(self, a_json: str, b_model: bytes) -> None:
        super().__init__()
        self.a = tokenizers.Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.a_bytes = {i: bytes(value[c] for c in token) for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        n_a = max(self.a_bytes) + 1
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(n_a)], np.int64)
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        # Identifiers as written in groups, with what may follow: one list for each side and mark.
        self.names = [b"%d%c" % (i, mark) for n, marks in ((n_a, b",|"), (len(pieces), b",;")) for mark in marks for i in range(n)]
        self.name_sizes = np.array(list(map(len, self.names)), np.int64)
        # A piece with a space after another character would join stretches.
        self.stretches = not any("▁" in p.lstrip("▁") for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.sizes = array("q")  # four for each stretch: tokens of both sides, groups, links
        self.groups: list[bytes] = []  # each group ends in a semicolon
        self.pairs = array("q")  # those of all stretches, one after the other
        self.broken: set[int] = set()

    def learn(self, stretches: Iterable[str]) -> None:
        """Encode and align stretches that are not known yet; in bulk, as single calls cost more than they do."""
        together, alone = [], []
        for w in dict.fromkeys(stretches):
            if w not in self:
                # White space at an end would join that of the next stretch.
                (alone if not self.stretches or w[0].isspace() or w[-1].isspace() else together).append(w)
        for new in (together, alone):
            for i in range(0, len(new), TOGETHER):
                some = new[i : i + TOGETHER]
                if not self._add(some, new is alone):
                    kept = [w for w in some if self._unchanged(w)]
                    self._add(kept, new is alone)
                    self._add_broken(set(some).difference(kept))

    def _unchanged(self, stretch: str) -> bool:
        """Whether both sides keep a stretch byte for byte."""
        a, b = self.a.encode(" " + stretch, add_special_tokens=False).ids, self.b.encode(stretch)
        return b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == f" {stretch}".encode("utf-8", "replace")

    def _add_broken(self, stretches: Iterable[str]) -> None:
        for w in stretches:
            self[w] = number = len(self.groups)
            self.broken.add(number)
            self.groups.append(b"")
            self.sizes.extend((0, 0, 0, 0))

    def _add(self, stretches: list[str], alone: bool) -> bool:
        """Align new stretches, encoded ``alone`` or as one text; False, and nothing done, if a side changes any."""
        if not stretches:
            return True
        spaced = [" " + w for w in stretches]
        # The piece library adds the space again.
        parts = self.b.encode(stretches, num_threads=1)
        a = [i for text in (spaced if alone else ["".join(spaced)]) for i in self.a.encode(text, add_special_tokens=False).ids]
        b = list(chain.from_iterable(parts))
        encoded = [w.encode("utf-8", "replace") for w in spaced]
        if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b"".join(encoded):
            return False
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last = np.cumsum(list(map(len, encoded)))  # where stretches end
        n_a, n_b = (np.diff(np.searchsorted(ends, last, "right"), prepend=0) for ends in (a_ends, b_ends))
        if n_b.tolist() != list(map(len, parts)):
            return False

        # Between two neighbouring ends of either side lies one token of each: a link.
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        common = ends[(a_ends[in_a] == ends) & (b_ends[in_b] == ends)]
        n_links, n_groups = (np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (ends, common))
        # A group's tokens of the first side stand before those of the second.
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        name = np.empty(len(a) + len(b), np.int64)
        at = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        name[at] = a + len(self.a_sizes) * (common[a_group] == a_ends)
        at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        name[at] = b + 2 * len(self.a_sizes) + len(self.b_sizes) * (common[b_group] == b_ends)
        text = b"".join(map(self.names.__getitem__, name.tolist()))
        cuts = np.cumsum(self.name_sizes[name])[np.cumsum(n_a + n_b) - 1].tolist()

        self.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches)), strict=True))
        self.groups += [text[i:j] for i, j in zip([0, *cuts], cuts, strict=False)]
        self.sizes.frombytes(np.stack((n_a, n_b, n_groups, n_links), axis=1).tobytes())
        self.pairs.frombytes((a[in_a] << SIDE_BITS | b[in_b]).tobytes())
        return True

    def cut(self, text: str) -> list[str]:
        """``text`` with a space before it, in stretches that can be encoded one by one."""
        if not self.stretches:
            return [text]
        words = text.split(" ")
        if not text[0].isspace() and not SPACES.search(text):
            return words
        out, before = [], ""
        for i, word in enumerate(words):
            if i and (not before or not word or word[0].isspace()):
                out[-1] += " " + word
            else:
                out.append(word)
            before = word
        return out

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        """For each text, numbers of its stretches and the digest of its groups; nothing if a side changes the text."""
        cut = [self.cut(text) if text else [] for text in texts]
        self.learn(chain.from_iterable(cut))
        for stretches in cut:
            found = list(map(self.__getitem__, stretches))
            if not found or (self.broken and not self.broken.isdisjoint(found)):
                yield np.zeros(0, np.int64), ""
            else:
                groups = b"".join(map(self.groups.__getitem__, found))
                yield np.array(found, np.int64), hashlib.sha256(memoryview(groups)[:-1]).hexdigest()

    def records(self, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair, document and number of links, sorted by pair and document, for documents given by their stretches."""
        place = np.repeat(np.arange(len(found)), list(map(len, found)))
        keys, times = np.unique(place << 32 | np.concatenate(found), return_counts=True)
        place, chunk = keys >> 32, keys & 0xFFFFFFFF
        sizes = np.array(self.sizes, np.int64)[3::4]
        starts, n = np.cumsum(sizes) - sizes, sizes[chunk]
        at = np.repeat(starts[chunk] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pair = np.array(self.pairs, np.int64)[at]
        place, times = np.repeat(place, n), np.repeat(times, n)
        order = np.lexsort((place, pair))
        pair, place, times = pair[order], place[order], times[order]
        new = np.ones(len(pair), bool)
        new[1:] = (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])
        first = np.flatnonzero(new)
        return pair[first], place[first], np.add.reduceat(times, first) if len(first) else times


def packed(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed block."""
    sizes = struct.pack(f"<{len(arrays)}q", *map(len, arrays))
    return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(a.astype("<i8" if a.dtype == np.int64 else "<u4").tobytes() for a in arrays))


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs, documents of each pair, and the documents and link numbers of all records."""
    data = zstandard.ZstdDecompressor().decompress(block)
    sizes, at, out = struct.unpack_from("<4q", data), 32, []
    for size, kind in zip(sizes, ("<i8", "<u4", "<u4", "<u4"), strict=True):
        out.append(np.frombuffer(data, kind, size, at))
        at += out[-1].nbytes
    return tuple(out)


def run_parts(pair: np.ndarray, place: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Radix and compressed records of every part of a run that holds any."""
    radix = (pair >> SIDE_BITS) % RADIX
    for r in np.unique(radix).tolist():
        mine = radix == r
        pairs, docs = np.unique(pair[mine], return_counts=True)
        yield r, packed(pairs, *(x.astype(np.uint32) for x in (docs, place[mine], times[mine])))


@lru_cache(maxsize=1)
def _aligner(a_json: str, b_model: bytes) -> Aligner:
    return Aligner(a_json, b_model)


def write_runs(docs: DataFrame, a_file: str, b_file: str, folder: str) -> DataFrame:
    """Align ``docs`` and store a row per document and one per part of a run under ``folder``."""
    spark = docs.sparkSession
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    schema = ROW.format(kind=docs.schema["doc_id"].dataType.simpleString())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple[object, str]]]]:
        """Identifiers and texts, as many at a time as are learned together."""
        for batch in batches:
            some, chars = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                some.append((doc_id, text.as_py() or ""))
                chars += len(some[-1][1]) + 100
                if chars >= min(LEARN_CHARS, RUN_CHARS):
                    yield batch.schema.field(0).type, some
                    some, chars = [], 0
            if some:
                yield batch.schema.field(0).type, some

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        number, ids, found, digests, chars, kind = TaskContext.get().partitionId() << 32, [], [], [], 0, None

        def rows() -> Iterator[pa.RecordBatch]:
            sizes = np.array(aligner.sizes, np.int64).reshape(-1, 4)
            sums = np.array([sizes[f].sum(axis=0) for f in found], np.int64)
            n = len(ids)
            columns = [pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(ids, kind)]
            columns += [pa.array(sums[:, i]) for i in range(4)]
            columns += [pa.array(digests, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.record_batch(columns, names)
            for radix, body in run_parts(*aligner.records(found)):
                part = [pa.nulls(1, c.type) for c in columns]
                part[0], part[8], part[9] = pa.array([number], pa.int64()), pa.array([radix], pa.int32()), pa.array([body], pa.binary())
                yield pa.record_batch(part, names)

        for kind, some in read(batches):
            for (doc_id, text), (stretches, digest) in zip(some, aligner.align([text for _, text in some]), strict=True):
                ids.append(doc_id)
                found.append(stretches)
                digests.append(digest)
                chars += len(text) + 100
            if chars >= RUN_CHARS or len(aligner.groups) >= MEMO_CHUNKS:
                yield from rows()
                number, ids, found, digests, chars = number + 1, [], [], [], 0
                if len(aligner.groups) >= MEMO_CHUNKS:
                    aligner.forget()
        if ids:
            yield from rows()

    docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def merge_runs(group: pa.Table) -> pa.Table:
    """Number of documents of every pair over some runs of one part, by a k-way heap merge."""
    runs = [unpacked(body.as_py())[:2] for body in group.column("body")]
    merged = heapq.merge(*(zip(pairs.tolist(), docs.tolist(), strict=True) for pairs, docs in runs))
    counted = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(merged, itemgetter(0))]
    pairs, docs = zip(*counted, strict=True) if counted else ((), ())
    where = [pa.array([group.column(c)[0].as_py()] * len(pairs), pa.int32()) for c in ("radix", "merge")]
    return pa.table([*where, pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], ["radix", "merge", "pair", "docs"])


def contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What the pairs of some runs add to each document: links of the highest count, and the sum of counts."""
    pairs = totals.column("pair").to_numpy()
    order = np.argsort(pairs)
    pairs, count = pairs[order], totals.column("count").to_numpy()[order]
    best = totals.column("best").to_numpy(zero_copy_only=False)[order].astype(np.int64)
    out = []
    for number, body in zip(runs.column("run").to_pylist(), runs.column("body"), strict=True):
        mine, docs, place, times = unpacked(body.as_py())
        at = np.repeat(np.searchsorted(pairs, mine), docs)
        sums = np.zeros((3, int(place.max()) + 1), np.int64)
        for row, values in enumerate((times, best[at] * times, count[at] * times)):
            np.add.at(sums[row], place, values.astype(np.int64))
        some = np.flatnonzero(sums[0])
        out.append(pa.table([np.full(len(some), number), some.astype(np.int32), sums[1][some], sums[2][some]], ["run", "place", "n_best", "count_sum"]))
    return pa.concat_tables(out)


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Alignment of a byte-level BPE (``tokenizers`` JSON) with a piece model (``sentencepiece``) over ``docs``.

    Returns one row per row of ``docs`` (doc_id, text): doc_id; n_a and n_b, the tokens
    of each side; n_groups, the stretches between bytes where tokens of both sides end;
    n_links; n_best, the links whose pair has the highest count of all pairs with the
    same first identifier; count_sum, the counts of all links added up; and
    groups_sha256, a digest of the groups written ``a1,a2|b1;a3|b2,b3``.  Texts that are
    null or empty, or that a side does not keep byte for byte, have zeros and ''.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    stored = write_runs(docs, a_file, b_file, f"{folder}/runs")
    parts = stored.where("radix is not null")
    merges = -(-parts.select("run").distinct().count() // MERGE_RUNS) or 1
    parts = parts.select("run", "radix", F.pmod(F.hash("run"), F.lit(merges)).alias("merge"), "body")

    counted = parts.groupBy("radix", "merge").applyInArrow(merge_runs, "radix int, merge int, pair long, docs long")
    counted.write.parquet(f"{folder}/merged")
    counted = spark.read.parquet(f"{folder}/merged")
    side = F.shiftright("pair", SIDE_BITS)
    totals = counted.groupBy("pair").agg(F.sum("docs").alias("count"))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(side)))
    needed = counted.select("radix", "merge", "pair").join(totals, "pair")

    sums = parts.groupBy("radix", "merge").cogroup(needed.groupBy("radix", "merge")).applyInArrow(
        contributions, "run long, place int, n_best long, count_sum long"
    )
    sums = sums.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return stored.where("radix is null").drop("radix", "body").join(sums, ["run", "place"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )


def document_alignment(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public tokenizers over the table ``documents``; their folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
