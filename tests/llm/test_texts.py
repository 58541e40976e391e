"""Operators on texts: scans, counts, languages, passages, scores and the mix."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm import decontaminate, language_id, mixing, ppm, secret_scan, token_count

DOCS = "doc_id long, text string"
# Made up for the test; none of these is a real credential.
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def test_secrets_are_found_scanned_once_and_masked(spark, tmp_path):
    docs = [(1, f"é token: 'abcdefgh1' {KEY}"), (2, f"x{HEX}y"), (3, f"x{HEX}y"), (4, None), (5, ""), (6, "token: secret: abcdefghij AKIA12")]
    frame = spark.createDataFrame(docs, DOCS).withColumn("spans", F.lit(1))
    ledger = str(tmp_path / "ledger")
    got = {r.doc_id: r.spans for r in secret_scan.secret_report(frame, ledger).collect()}
    assert got == {1: "assign:2:19,access:21:41", 2: "hex:1:33", 3: "hex:1:33", 4: "", 5: "", 6: ""}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 3 * 4  # three rules; equal texts and the empty ones count once
    assert secret_scan.secret_report(frame, ledger).count() == 6
    assert spark.read.parquet(ledger).count() == scanned
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame, ledger).collect()}
    assert masked == {1: "é [secret]' [secret]", 2: "x[secret]y", 3: "x[secret]y", 4: None, 5: "", 6: docs[5][1]}


def test_a_changed_rule_alone_is_scanned_again(spark, tmp_path):
    frame = secret_scan.with_blob(spark.createDataFrame([(1, "aa bb")], DOCS)).withColumnRenamed("doc_id", "path")
    old, other = secret_scan.Rule("a", "a+", 1), secret_scan.Rule("b", "b+", 1)
    secret_scan.scan_versions(frame, str(tmp_path / "l"), (old, other)).collect()
    found = secret_scan.scan_versions(frame, str(tmp_path / "l"), (secret_scan.Rule("a", "a", 1), other)).first()
    assert [(s.kind, s.start) for s in found.spans] == [("a", 0), ("a", 1), ("b", 3)]
    assert spark.read.parquet(str(tmp_path / "l")).count() == 3


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    texts = ["Hello  World's 12 tests!", "ΑΣ ß É", "<|endoftext|>x", "漢字🙂", "a" * 5000, "", None, "don't we'LL"]
    got = token_count.count_tokens(spark.createDataFrame(list(enumerate(texts)), DOCS), file, 100).collect()
    assert {r.doc_id: (r.n_tokens, r.n_bytes) for r in got} == {
        i: (len(library.encode(t or "", add_special_tokens=False).ids), len((t or "").encode())) for i, t in enumerate(texts)
    }
    assert [r.doc_id for r in got if r.over_limit] == [4]


def test_held_out_languages(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("unlearnt", ["es", "de"])
def test_texts_in_an_unlearnt_language_are_rejected(spark, data_root, unlearnt):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    model = language_id.fit_languages(docs.where((F.col("lang") != unlearnt) & (F.col("doc_id") % 3 > 0)))
    unseen = docs.where((F.col("lang") == unlearnt) | (F.col("doc_id") % 3 == 0))
    # A clean text longer than any sampled one is measured by what the longest ones showed.
    longest = docs.where("lang = 'en'").agg(F.lit("en").alias("kept"), F.array_join(F.collect_list("text"), " ").alias("text"))
    rows = language_id.identify_languages(unseen.select(F.col("lang").alias("kept"), "text").union(longest), model)
    gone = {r.strange: r.share for r in rows.groupBy((F.col("kept") == unlearnt).alias("strange")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert gone[True] >= 0.9 and gone[False] <= 0.005
    assert not rows.where(F.length("text") > 1_000_000).where("rejected").count()


def test_texts_without_letters_are_rejected(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 %", None), (5, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("kept", F.lit(0))
    assert sorted(r.doc_id for r in language_id.keep_known_languages(docs).collect()) == [1, 2, 5]


def test_windows_are_hit_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    words = list("abcdefg")
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate([3, 5, 8, 12, 12, 20, 0])] + [(7, None), (8, "a, B; a")]
    docs = [(i, " ".join(rng.choice([*words, "zz"], 400)).upper()) for i in range(6)] + [(6, None), (7, ""), (8, items[5][1])]
    windows = {}
    for i, text in items:
        tokens = [w.decode() for w in decontaminate.split_words(text)]
        for j in range(max(1, len(tokens) - 4) if tokens else 0):
            windows.setdefault(tuple(tokens[j : j + 5]), set()).add(str(i))
    found = decontaminate.find_passages(
        spark.createDataFrame(docs, DOCS).select(F.col("doc_id").alias("kept"), "text"), spark.createDataFrame(items, "item_id long, text string"), 5
    ).withColumn("n", decontaminate.covered_words())
    for r in found.collect():
        tokens, hit, owners = (r.text or "").lower().split(), set(), set()
        for window, ids in windows.items():
            for j in range(len(tokens) - len(window) + 1):
                if tuple(tokens[j : j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    owners |= ids
        assert (r.n_words, r.n, r["items"]) == (len(tokens), len(hit), sorted(owners))


def test_passages_are_cut_and_copies_dropped(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = [(1, f"Before. {passage.upper()}, after " + "more " * 20), (2, passage), (3, None), (4, "clean")]
    left = decontaminate.remove_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "Before. \n, after " + "more " * 20, 3: None, 4: "clean"}


@pytest.mark.parametrize("sizes, expected", [([100, 100], [100 * 2 / 3, 100 * 4 / 3]), ([1, 99], [3.0, 97.0]), ([0, 5], [0.0, 5.0]), ([], [])])
def test_targets(sizes, expected):
    assert mixing.water_fill(sizes, [1, 2][: len(sizes)] if sizes != [1, 99] else [2, 1]) == pytest.approx(expected)


def test_flow_prefers_fresh_words_of_shared_documents():
    # Source 0 has only the shared pattern, source 1 also one of its own: that one serves it.
    assert mixing.route([10, 10], [[0, 1], [1]], [10, 10]) == [{0: 10}, {1: 10}]


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(6)
    docs = [(i, "w " * int(rng.integers(1, 60)), ["a", "b", None][i % 3] if i % 7 else "b") for i in range(900)] + [(900, None, "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    first = mixing.mix_by_source(frame).toPandas()
    assert len(first) == len(docs) and (first.taken <= 3 * first["size"]).all()
    taken = first.groupby("target").taken.sum()
    assert all(abs(taken[t] - t) < 30 for t in taken.index)
    again = mixing.mix_by_source(frame.repartition(5)).toPandas()
    assert dict(zip(first.doc_id, first.taken)) == dict(zip(again.doc_id, again.taken))


def test_probabilities_of_next_bytes_sum_to_one():
    strings = np.concatenate([ppm.byte_strings(x, 2) for x in (b"abracadabra", b"banana")])
    model = ppm.ByteModel(*np.unique(strings, return_counts=True), 2)
    for context in (b"ab", b"na", b"zz", b"az"):
        keys = (int.from_bytes(context, "big") << 8) + np.arange(256)
        spot, known = model.find(keys)
        logs = [model.logs[s] if k else model.escaped(int(key)) for key, s, k in zip(keys, spot, known)]
        assert sum(10**x for x in logs) == pytest.approx(1)


def test_unigram_scores_and_odd_texts(spark):
    train = ["the cat sat", "The dog", None, "the the rare"]
    docs = [(1, "the cat flew"), (2, None), (3, ""), (4, "xyz " * 500)]
    frame = spark.createDataFrame(docs, DOCS).select(F.col("doc_id").alias("kept"), "text")
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    rows = {r.kept: r for r in ppm.score_texts(frame, spark.createDataFrame([(t,) for t in train], "text string")).collect()}
    for i, text in docs:
        tokens = [*(text or "").split(), ""]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert ppm.score_texts(frame, spark.createDataFrame([], "text string")).count() == 4


def test_models_in_parts_score_like_whole_ones(spark, monkeypatch):
    train = ["the cat sat on the mat", "The dog, a cat and é", None, "banana bandana", "日本語の本"]
    docs = [(1, "the cat sat on a banana"), (2, None), (3, ""), (4, "xyz 日本 the " * 50), (5, "qé")]
    frame = spark.createDataFrame(docs, DOCS).select(F.col("doc_id").alias("kept"), "text")
    texts = spark.createDataFrame([(t,) for t in train], "text string")
    whole = {r.kept: r for r in ppm.score_texts(frame, texts).collect()}
    monkeypatch.setattr(ppm, "MOST_STRINGS", 25)
    parts = {r.kept: r for r in ppm.score_texts(frame, texts).collect()}
    assert parts.keys() == whole.keys() == {1, 2, 3, 4, 5}
    for i, row in whole.items():
        assert parts[i].score == pytest.approx(row.score, rel=1e-12)
        assert parts[i][:-1] == pytest.approx(row[:-1])
