"""Language identification by nearest centroid.

A text becomes a unit vector of hashed character n-grams (one to three letters,
runs of other characters counting as one gap), weighted by TF-IDF.  Each
language has several centroids, found by spherical k-means on a bounded sample,
and the nearest centroid by cosine decides.  A text that is much further from it
than that language's texts of like length usually are is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from martlet.session import new_run_dir

DIMS = 4096
UNKNOWN = "und"
LENGTH_CLASSES = 40  # by doubling number of n-grams
FEWEST_TEXTS = 10  # sampled texts of a language and length class that tell their usual cosine
FALL = 0.85  # by which the usual cosine falls for texts half as long as any class with enough texts


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids, the language and usual cosines per length class of each, and weights of the dimensions."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    usual: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other code points."""
    fold = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            fold[code] = ord(char.lower()[0])
    return fold


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of one to three adjacent letters or gaps; None if ``text`` has no letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]  # one gap between words
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (one[1:] >> np.uint32(5))) * np.uint32(2246822519)
    three = (two[:-1] ^ (one[2:] >> np.uint32(7))) * np.uint32(3266489917)
    shift = np.uint32(32 - DIMS.bit_length() + 1)
    return sum(np.bincount(x >> shift, minlength=DIMS) for x in (one[codes > 0], two, three)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def cluster(vectors: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters of unit vectors."""
    start = np.random.default_rng(seed).choice(len(vectors), min(k, len(vectors)), replace=False)
    centroids = vectors[start]
    for _ in range(rounds):
        near = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[near == i].sum(axis=0) if (near == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def usual_cosines(vectors: np.ndarray, sizes: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Median cosine of one language's texts to its centroids, for each length class.

    Each half of the texts is measured against centroids of the other half, so
    no text is compared with itself.  Classes with too few texts take the value of
    the next shorter one that has enough; those shorter than all of these, a
    share of the shortest one's.  A language with too few texts of every length gets zeros.
    """
    near, even = np.zeros(len(vectors)), np.arange(len(vectors)) % 2 == 0
    for half in (even, ~even):
        if half.any() and not half.all():
            near[half] = (vectors[half] @ cluster(vectors[~half], k, seed).T).max(axis=1)
    filled = [i for i in range(LENGTH_CLASSES) if (sizes == i).sum() >= FEWEST_TEXTS]
    usual = np.zeros(LENGTH_CLASSES)
    for i in range(LENGTH_CLASSES if filled else 0):
        source = max((f for f in filled if f <= i), default=filled[0])
        usual[i] = np.median(near[sizes == source]) * FALL ** max(0, source - i)
    return usual


def fit_languages(labelled: DataFrame, per_language: int = 1000, centroids: int = 4, seed: int = 5) -> LanguageModel:
    """Learn from (doc_id, text, lang); rows without a language or a letter teach nothing.

    About ``per_language`` texts of each language are used, chosen by a hash of
    doc_id, so the cost of fitting does not grow with the table.  The driver
    gets a few rows per language.
    """
    spark = labelled.sparkSession
    known = labelled.where("lang is not null").select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    shares = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in sizes.items()], "lang string, share double")
    chance = F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5
    folder = new_run_dir(spark, "language-sample")
    known.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text").write.parquet(folder)
    sample = spark.read.schema("lang string, text string").parquet(folder)

    def counts_of(texts: pd.Series) -> np.ndarray:
        found = [c for c in map(ngram_counts, texts) if c is not None]
        return np.stack(found) if found else np.zeros((0, DIMS), np.float32)

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(group["text"])
        return pd.DataFrame({"n": [len(counts)], "df": [(counts > 0).sum(axis=0).tolist()]})

    parts = sample.groupBy("lang").applyInPandas(frequencies, "n long, df array<long>").collect()
    total, df = sum(r.n for r in parts), sum((np.array(r.df) for r in parts), np.zeros(DIMS))
    idf = (np.log((1 + total) / (1 + df)) + 1).astype(np.float32)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(group["text"])
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "usual": []})
        vectors = _weigh(counts, idf)
        found = cluster(vectors, centroids, seed)
        usual = usual_cosines(vectors, _length_class(counts), centroids, seed).tolist()
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": found.tolist(), "usual": [usual] * len(found)})

    rows = sample.groupBy("lang").applyInPandas(centres, "lang string, centroid array<float>, usual array<double>").collect()
    rows.sort(key=lambda r: (r.lang, r.centroid))
    centres_found = np.array([r.centroid for r in rows], np.float32).reshape(-1, DIMS)
    return LanguageModel([r.lang for r in rows], centres_found, idf, np.array([r.usual for r in rows]).reshape(-1, LENGTH_CLASSES))


def classify(texts: list[str | None], model: LanguageModel, slack: float = 0.4) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and rejection of each text: a cosine under ``slack`` times the usual one is rejected."""
    languages, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    for at in range(0, len(texts), 256):
        counts = [(at + i, c) for i, t in enumerate(texts[at : at + 256]) if (c := ngram_counts(t)) is not None]
        if not counts:
            continue
        rows, matrix = np.array([i for i, _ in counts]), np.stack([c for _, c in counts])
        if not model.languages:
            rejected[rows] = False
            continue
        near = _weigh(matrix, model.idf) @ model.centroids.T
        best = near.argmax(axis=1)
        scores[rows] = np.clip(near.max(axis=1), 0, 1)
        rejected[rows] = scores[rows] < slack * model.usual[best, _length_class(matrix)]
        for row, i in zip(rows, best, strict=True):
            languages[row] = model.languages[i]
    return languages, scores, rejected


def identify_languages(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text of ``rows`` (kept, text), which are passed through.

    Returns kept, text, lang_pred, score (cosine, 0 to 1) and rejected.  A text that is
    null or has no letter is ``und``, score 0 and rejected.  A rejected text with
    letters still names its nearest language.  Ties go to the first by name.  A
    model that was fitted without labelled texts names and rejects none with letters.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # a few centroids per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, rejected = classify(batch.column(1).to_pylist(), shared.value)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)],
                ["kept", "text", "lang_pred", "score", "rejected"],
            )

    extra = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    rows = rows.select("kept", F.col("text").cast("string"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *extra]))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) without texts that have no letter or resemble none of its languages.

    Learns from the labelled rows of ``docs``.  All columns stay as they are.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(F.struct(*others).alias("kept"), "text"), fit_languages(docs))
    return found.where("not rejected").select(*["text" if c == "text" else F.col(f"kept.`{c}`").alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every row of ``documents``, learnt from three quarters of the labelled ones.

    Returns doc_id, held_out (not learnt from), lang_pred, score and rejected.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("kept"), "text"), model)
    return found.select("kept.doc_id", "kept.held_out", "lang_pred", "score", "rejected")
