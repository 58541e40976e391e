"""Token counts of whole texts by byte-pair merging, without making tokens.

A word starts as a linked list of symbols.  A heap holds the adjacent pairs
that the vocabulary can merge, lowest rank first, leftmost first among equals;
popping and merging them one by one ends in the word's tokens.  Their number is
that of the symbols less that of the merges, so no identifier is looked up.

The vocabulary file is one of word-level BPE (``tokenizers`` JSON): texts are
normalised (NFC, white space, lower case), cut into words by a pattern, and the
last symbol of a word carries a suffix.  Counts equal those of that library,
but for code points that only one of the two engines' Unicode versions assigns.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMO_WORDS = 500_000  # words whose count a Python worker remembers before it starts afresh


def byte_symbols() -> list[str]:
    """Character that stands for each byte: itself if printable in Latin-1, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens left when all merges of ``ranks`` are made, lowest rank first."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i] if symbols[i] else n
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (pair := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[pair], a, *pair))
    return n - merges


class TokenCounter(dict):
    """Counts tokens of texts; as a dict, remembers the count of each word."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        spec = json.loads(vocabulary)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(pairs)}
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # White space as the library's engine has it: without the separators 1C to 1F.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = count = count_merged(symbols, self.ranks)
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``; strings of special tokens in it are one token each."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            # Sigma has one lower-case form here; str.lower() would pick another at the end of a word.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            total += sum(map(self.__getitem__, self.words.findall(plain.lower())))
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Size of every text in UTF-8 bytes and in tokens.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_tokens and
    over_limit (n_tokens > ``limit``).  Null and empty texts have size 0.  Only
    doc_id and text are read; begin and end tokens are not counted.  The
    vocabulary file (1 to 2 MB) is read once and sent to the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py() or "") for t in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the table ``documents``; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{path}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
