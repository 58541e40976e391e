"""Language-model scores of texts by prediction by partial matching (PPM).

The model counts which byte follows each context of up to ``ORDER`` bytes.  A
byte is predicted by its longest known context; if it never followed that one,
the model pays for an escape and asks the next shorter context, where the bytes
just ruled out no longer compete (symbol exclusion).  Escapes are estimated by
the number of different bytes seen in a context (method C).

The trie of contexts is kept as sorted arrays of byte strings: a context's
followers are neighbours there, so one search finds a byte with its context.
Counts come from all training texts, summed up in Spark.  A model with many
strings is sent to the tasks in parts, one at a time, and the partial scores of a
text are added up.  A part has all strings with certain two bytes before the last
one, so it holds every context of two or more bytes that its strings need; the
shorter contexts have few followers, which go with every part.

Next to it stands a plain baseline, an additive unigram model over words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import new_run_dir

ORDER = 4
MOST_STRINGS = 1 << 22  # strings in a part of a model, unless one pair of bytes has more (at most 1 << 24)
PAIRS = 1 << 16  # pairs of bytes before the last one, by which a model is parted
COMMON_WORDS = 500_000  # most words whose counts are sent to all tasks
EDGE = 0xFF  # stands before and after a text; no UTF-8 text holds this byte
HELD = 1 << 20  # different words or strings that a task sums up before it hands them on
WORD, STRING = 0, 1
SMOOTH = 0.1


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 of ``text`` with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower()


def word_key(word: bytes) -> int:
    """64-bit hash that stands for a word; the end of a text is the empty word."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def byte_strings(data: bytes, order: int) -> np.ndarray:
    """For each byte of ``data`` and its end: the byte after its ``order`` predecessors, as one integer."""
    padded = np.frombuffer(bytes([EDGE]) * order + data + bytes([EDGE]), np.uint8)
    n = len(data) + 1
    keys = np.zeros(n, np.int64)
    for i in range(order + 1):
        keys = keys << 8 | padded[i : i + n]
    return keys


class ByteModel:
    """Code lengths from counts of byte strings of ``order`` + 1 bytes.

    A part of a model has the strings whose pair of bytes before the last one is
    in ``pairs``, and scores only those; ``short`` has the keys and counts of the
    last two bytes of all strings.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, order: int,
        pairs: range = range(PAIRS), short: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> None:
        at = np.argsort(keys)
        keys, counts = keys[at], counts[at].astype(np.float64)
        self.order, self.pairs = order, pairs
        #: Per order from the longest down: strings in order, and their counts.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = [(keys, counts)]
        for size in range(order, 0, -1):
            whole, n = short if short and size <= 2 else (keys, counts)
            ends, back = np.unique(whole & ((1 << 8 * size) - 1), return_inverse=True)
            self.levels.append((ends, np.bincount(back, n)))
        contexts, back = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(back, counts) + np.bincount(back)
        self.logs = np.log10(counts) - np.log10(total[back]) if len(contexts) else counts
        self.memo: dict[int, float] = {}
        #: Place of most strings by a hash; those that share a slot with another are searched for.
        self.slots = np.zeros(1 << max(10, len(keys).bit_length() + 3), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(-7046029254386353131) >> np.int64(20)) & (len(self.slots) - 1)

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each string in the longest level, and whether it is there."""
        keys = self.levels[0][0]
        if not len(keys):
            return np.zeros(len(strings), np.int64), np.zeros(len(strings), bool)
        spot = self.slots[self._slot(strings)]
        known = keys[spot] == strings
        rest = np.flatnonzero(~known)
        spot[rest] = np.minimum(np.searchsorted(keys, strings[rest]), len(keys) - 1)
        known[rest] = keys[spot[rest]] == strings[rest]
        return spot, known

    def escaped(self, key: int) -> float:
        """log10 probability of a string's last byte when its full context never saw it."""
        if key in self.memo:
            return self.memo[key]
        symbol, log, ruled_out = key & 255, 0.0, np.zeros(256, bool)
        for level, (keys, counts) in enumerate(self.levels):
            context = (key & ((1 << 8 * (self.order + 1 - level)) - 1)) >> 8 << 8
            a, b = np.searchsorted(keys, (context, context + 256))
            followers, seen = (keys[a:b] & 255).astype(int), counts[a:b]
            fresh = ~ruled_out[followers]
            followers, seen = followers[fresh], seen[fresh]
            if not len(followers):
                continue
            total = seen.sum() + len(followers)
            if (hit := seen[followers == symbol]).size:
                log += math.log10(hit[0] / total)
                break
            log += math.log10(len(followers) / total)
            ruled_out[followers] = True
        else:
            log -= math.log10(256 - ruled_out.sum())
        if len(self.memo) >= HELD:
            self.memo.clear()
        self.memo[key] = log
        return log

    def score(self, data: bytes) -> float:
        """log10 probability of ``data`` and its end, or the share of it that this part has."""
        total = 0.0
        for at in range(0, len(data) + 1, HELD):
            # Long texts go in pieces; each starts with the bytes before it.
            piece = byte_strings(data[max(0, at - self.order) : at + HELD], self.order)
            piece = piece[min(at, self.order) :] if at + HELD > len(data) else piece[min(at, self.order) : -1]
            if len(self.pairs) < PAIRS:
                pair = piece >> 8 & (PAIRS - 1)
                piece = piece[(pair >= self.pairs.start) & (pair < self.pairs.stop)]
            spot, known = self.find(piece)
            total += float(self.logs[spot[known]].sum()) + sum(map(self.escaped, piece[~known].tolist()))
        return total


def count_corpus(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(kind, key, n): how often each word and each byte string occurs in ``texts`` (text)."""

    def batch(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        kinds = np.full(len(keys), kind, np.int32)
        return pa.record_batch([pa.array(kinds), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["kind", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        keys, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate(waiting or [keys[:0]]), return_counts=True)
            both, back = np.unique(np.concatenate([keys, new]), return_inverse=True)
            return both, np.bincount(back, np.concatenate([counts, n]), len(both)).astype(np.int64)

        for part in batches:
            for text in part.column(0):
                data = lower_bytes(text.as_py())
                words.update(data.split())
                words[b""] += 1
                waiting.append(byte_strings(data, order))
                size += len(data)
                if size >= 4 * HELD:
                    (keys, counts), waiting, size = merged(), [], 0
                if len(words) >= HELD:
                    yield batch(WORD, np.array([word_key(w) for w in words]), np.array(list(words.values())))
                    words.clear()
                if len(keys) >= 4 * HELD:
                    yield batch(STRING, keys, counts)
                    keys, counts = keys[:0], counts[:0]
        if words:
            yield batch(WORD, np.array([word_key(w) for w in words]), np.array(list(words.values())))
        yield batch(STRING, *merged())

    parts = texts.select(F.col("text").cast("string")).mapInArrow(run, "kind int, key long, n long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def fit_bytes(counts: DataFrame, order: int = ORDER) -> Iterator[ByteModel]:
    """The model of ``counts`` in parts of about ``MOST_STRINGS`` strings; their scores add up to the model's."""

    def arrays(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = table.select("key", "n").toArrow()
        return found.column("key").to_numpy(), found.column("n").to_numpy()

    strings = counts.where(F.col("kind") == STRING)
    pair = F.shiftright("key", 8).bitwiseAND(F.lit(PAIRS - 1))
    sizes = np.zeros(PAIRS, np.int64)
    at, n = arrays(strings.groupBy(pair.alias("key")).agg(F.count("*").alias("n")))
    sizes[at] = n
    starts, held = [0], 0
    for at, n in enumerate(sizes.tolist()):
        if held and held + n > MOST_STRINGS:
            starts.append(at)
            held = 0
        held += n
    if len(starts) == 1:
        yield ByteModel(*arrays(strings), order)
        return
    short = arrays(strings.groupBy(F.col("key").bitwiseAND(F.lit(PAIRS - 1)).alias("key")).agg(F.sum("n").alias("n")))
    for start, stop in zip(starts, [*starts[1:], PAIRS], strict=True):
        yield ByteModel(*arrays(strings.where((pair >= start) & (pair < stop))), order, range(start, stop), short)


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` (kept, text) with models of ``training`` (text).

    Returns kept, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (unigram baseline) and score (PPM), both
    log10 probabilities.  A null text counts as empty and has its end only.
    Without training texts, bytes are equally likely and the baseline is that of
    unseen words.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "ppm")
    count_corpus(training, order).write.parquet(f"{root}/counts")
    counts = spark.read.schema("kind int, key long, n long").parquet(f"{root}/counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most COMMON_WORDS words can occur this often.  Their counts go to every task; others are joined.
    often = max(1, math.ceil(tokens / COMMON_WORDS))
    common = words.where(F.col("n") >= often).orderBy("key").toArrow()
    models = fit_bytes(counts, order)
    model = next(models)
    parted = len(model.pairs) < PAIRS
    shared = spark.sparkContext.broadcast((common.column("key").to_numpy(), common.column("n").to_numpy(), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, model = shared.value
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column(1):
                data = lower_bytes(text.as_py())
                found = Counter(data.split())
                found[b""] += 1
                mine = np.fromiter(map(word_key, found), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                spot = np.minimum(np.searchsorted(keys, mine), max(len(keys) - 1, 0))
                known = keys[spot] == mine if len(keys) else np.zeros(len(mine), bool)
                base = float((times[known] * np.log10(seen[spot[known]] + SMOOTH)).sum())
                row = (int(times.sum()), int(times[known].sum()), base, model.score(data), mine[~known], times[~known])
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            new = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            new.append(batch.column(1) if parted else pa.nulls(len(batch), batch.column(1).type))  # for the other parts
            yield pa.record_batch([batch.column(0), *new], ["kept", "n_tokens", "n_known", "base", "part", "rare", "times", "text"])

    kind = docs.schema["kept"].dataType.simpleString()
    shape = f"kept {kind}, n_tokens long, n_known long, base double, part double, rare array<long>, times array<long>, text string"
    scored = docs.select("kept", F.col("text").cast("string")).mapInArrow(run, shape)
    # The row number is written with the row, so it stays the same when a task is repeated later.
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/scored")
    scored = spark.read.schema(f"{shape}, row long").parquet(f"{root}/scored")

    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    # Unseen words all add the same, so only those that training knows need to come back.
    met = rare.join(words.where(F.col("n") < often), F.col("rare") == F.col("key"))
    sums = met.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + SMOOTH)).alias("more")
    )
    score = F.col("part")
    if parted:
        shared.destroy()
        folders = [add_part(scored.select("row", "text"), part, f"{root}/parts/{part.pairs.start}") for part in models]
        others = spark.read.schema("row long, part double").parquet(*folders).groupBy("row").agg(F.sum("part").alias("others"))
        scored, score = scored.join(others, "row"), score + F.col("others")
    known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    unseen = (F.col("n_tokens") - known) * math.log10(SMOOTH)
    space = math.log10(tokens + SMOOTH * (distinct + 1))
    base = F.col("base") + F.coalesce("more", F.lit(0.0)) + unseen - F.col("n_tokens") * space
    return scored.drop("rare", "times", "text").join(sums, "row", "left").select(
        "kept", "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), score.alias("score"),
    )


def add_part(texts: DataFrame, part: ByteModel, folder: str) -> str:
    """Write what ``part`` adds to the score of each of ``texts`` (row, text) to ``folder``: row, part."""
    shared = texts.sparkSession.sparkContext.broadcast(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(lower_bytes(text.as_py())) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["row", "part"])

    texts.mapInArrow(run, "row long, part double").write.parquet(folder)
    shared.destroy()
    return folder


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of the table ``documents``, learnt from nine tenths of it; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    found = score_texts(docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("kept"), "text"), docs.where(~held_out))
    return found.select("kept.doc_id", "kept.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
