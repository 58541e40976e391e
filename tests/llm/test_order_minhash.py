"""Order MinHash against a plain restatement, and what its likeness reacts to."""

import random

import pytest
from pyspark.sql import functions as F

from martlet.llm.order_minhash import SIZE, as_hex, fingerprint, fingerprint_documents, likeness

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS)


@pytest.fixture(scope="module")
def near(spark):
    """Likeness of BASE to other texts."""

    def run(*texts):
        frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
        got = frame.select("i", likeness(fingerprint(F.lit(BASE)), fingerprint(F.col("text"))).alias("near")).collect()
        return [r.near for r in sorted(got)]

    return run


def test_likeness_falls_with_edits_and_moved_passages(near):
    shuffled = random.Random(7).sample(WORDS, len(WORDS))
    pairs = [w for i in range(398, -1, -2) for w in WORDS[i : i + 2]]  # every second pair kept, their order turned round
    few = [w if i % 40 else "new" for i, w in enumerate(WORDS)]
    same, small, half, turned, other = near(BASE, " ".join(few), " ".join(WORDS[:200]), " ".join(pairs), " ".join(shuffled))
    assert same == 1.0
    assert 0.6 < small < 1.0
    assert 0.05 < half < small
    assert turned < 0.1 and other < 0.05


def test_occurrences_count(spark):
    """A repeated passage differs from the passage, though both have the same set of k-mers."""
    frame = spark.createDataFrame([("a b c a b c a b c a b c a b", "a b c a b")], "x string, y string")
    row = frame.select(likeness(fingerprint(F.col("x")), fingerprint(F.col("y"))).alias("near")).first()
    assert row.near < 1.0


def test_runs_of_equal_kmers_are_numbered_from_one_end(spark):
    """Numbers of 1,000 equal k-mers are all different, so every rank is, too."""
    from martlet.llm.order_minhash import _numbered

    ranked = spark.range(1).select(_numbered(F.array_repeat(F.lit(5), 1000)).alias("r")).first().r
    assert sorted(x & 0xFFFFFFFF for x in ranked) == list(range(1000))
    assert len({x >> 32 for x in ranked}) > 990


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (None, "x" * 300_000), (5, "é🙂 ñ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    got = fingerprint_documents(docs).withColumn("hex", as_hex(F.col("fingerprint"))).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 2, 3, 3, 4, 300_000]
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].hex == by_id[2].hex == by_id[3].hex == "0" * 4 * SIZE
    assert len({r.hex for r in got if r.doc_id == 4}) == 1 and len({r.hex for r in got}) == 4
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert "Python" not in fingerprint_documents(docs)._jdf.queryExecution().toString()
