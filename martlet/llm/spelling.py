"""Group spelling variants of words: which rare word is a slip of which common one.

Two words are *near* if one inserted, deleted or replaced letter turns one into
the other.  Seen as a binary vector, with one place for every letter and
occurrence number ("second e"), near words differ in at most two places.  The
places are dealt to ``PARTS`` parts, so near words agree in all parts but two at
most.  Every word therefore gets one signature for each way to leave out two
parts, near words share at least one, and an equality join on signatures finds
them all; the edit itself is then verified.

A word's *form* is its most frequent near word, if that is much more frequent.
Forms of forms lead to the *root* in a few doubling steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import new_run_dir

PARTS = 7
LEFT_OUT = list(combinations(range(PARTS), 2))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row (doc_id, word) per word of ``docs``: whole runs of Latin letters, A-Z lower-cased.

    Only runs of at least ``min_chars`` letters count.  Null texts have none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


@lru_cache(maxsize=100_000)
def _place(letter: str, nth: int) -> tuple[int, int]:
    """Part and hash of the vector's place for the ``nth`` occurrence of a letter."""
    value = xxhash.xxh64_intdigest(f"{letter}{nth}".encode("utf-8", "replace"))
    return value % PARTS, value >> 1


def signatures(word: str) -> list[int]:
    """One hash for each pair of parts left out, over all the other places that the word holds."""
    parts, seen = [0] * PARTS, Counter()
    for letter in word:
        seen[letter] += 1
        part, value = _place(letter, seen[letter])
        parts[part] ^= value
    whole = 0
    for value in parts:
        whole ^= value
    # The pair itself belongs to the signature; multiples of an odd number keep them apart.
    return [whole ^ parts[i] ^ parts[j] ^ (n * 0x1E3779B97F4A7C15 & (1 << 63) - 1) for n, (i, j) in enumerate(LEFT_OUT)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for every near pair of ``words`` (word, n; each word once), in both directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([signatures(w) for w in batch.column(0).to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns, signed], ["word", "n", "signed"])

    signed = words.select("word", "n").mapInArrow(run, "word string, n long, signed array<long>")
    rows = signed.select("word", "n", F.explode("signed").alias("signature"))
    a, b = rows.alias("a"), rows.alias("b")
    one_edit = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & one_edit)
    pairs = pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")),
    )
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of ``forms`` (word, form): the end of the chain that starts with the word.

    Chains must not be circular.  Each step doubles the distance covered and is
    written to the shared work folder.
    """
    spark = forms.sparkSession
    folder = new_run_dir(spark, "word-roots")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    step, known = 0, spark.read.parquet(f"{folder}/0")
    while known.where("moved").limit(1).count():
        on = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        known.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/{step}")
        known = spark.read.parquet(f"{folder}/{step}")
    return known.select("word", "root")


def spelling_variants(occurrences: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Form and root of every word in ``occurrences`` (word; one row each time it occurs).

    Words are those of at least ``min_chars`` letters and ``min_count`` occurrences.
    Returns word, form, root, n (occurrences), n_near (near words) and form_n.  The
    form is the near word of largest n, the first in code-point order among equals,
    if its n is at least ``ratio`` (2 or more) times that of the word; otherwise form
    and form_n are null.  A word without a form is its own root.  Null words do not count.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could be circular")
    spark = occurrences.sparkSession
    folder = new_run_dir(spark, "spelling")
    counted = occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(much, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(much, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    ends = roots(forms.where("form is not null"))
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
