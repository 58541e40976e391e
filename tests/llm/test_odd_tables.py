"""Every operator and pipeline stage over odd tables: empty, null in any column, repeated rows, long texts, clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm import chat, decontaminate, embedding_dedup, language_id, mixing, ppm, secret_scan, simhash, token_count, warc

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"item{i}" for i in range(14))
LONG = "the cat sat on the old mat " * 40_000  # a million characters
ROWS = [
    (1, "the cat and the dog went home", "en", "web", 29),
    (1, "the cat and the dog went home", "en", "web", 29),
    (2, "der Hund und die Katze gehen heim", "de", None, None),
    (3, None, None, None, None),
    (4, "", "en", "web", 0),
    (5, " \n\t", None, "books", 3),
    (6, LONG, "en", "books", len(LONG)),
    (None, "the dog has no number", "en", "web", 21),
    (7, "the dog said " + PASSAGE + " and then the cat went home with the others to eat and sleep", "en", "web", 0),
]
# Names that the operators use for columns of their own.
CLASHING = [
    "kept", "spans", "places", "items", "blob", "rule", "path", "size", "sources", "pattern", "range", "repeats", "taken", "n", "fp",
    "id", "gone", "component_id", "rejected", "lang_pred", "score", "clean", "n_words", "row", "key", "v", "links", "a.b",
]


def with_clashes(frame):
    return frame.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    items = [(1, PASSAGE), (2, None), (None, "nobody owns this"), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_pass_other_columns_through(spark, folder, name, stage):
    docs = with_clashes(spark.createDataFrame(ROWS, SHAPE))
    left = stage(spark, docs, folder)
    assert [c for c in left.columns if c != "mix_repeats"] == docs.columns
    rows = left.collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in rows)
    assert ids == {
        "known_languages": [-1, 1, 1, 2, 6, 7],  # texts without letters go
        "near_duplicates": [-1, 1, 2, 3, 6, 7],  # 3, 4 and 5 have no words, so they are alike
        "decontamination": [-1, 1, 1, 2, 3, 4, 5, 6, 7],
        "secrets": [-1, 1, 1, 2, 3, 4, 5, 6, 7],
    }.get(name, ids)
    if name == "decontamination":
        assert not any("item5" in (r.text or "") for r in rows)
    empty = stage(spark, docs.limit(0), folder)
    assert empty.columns == left.columns and empty.count() == 0


def test_pipeline_over_odd_rows(spark, tmp_path, folder):
    for name, rows in (("some", ROWS), ("none", [])):
        spark.createDataFrame(rows, SHAPE).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() > 0) == bool(rows)


def kept_text(docs):
    return docs.select(F.col("doc_id").alias("kept"), "text")


OPERATORS = {
    "secrets": lambda docs, folder: secret_scan.secret_report(docs),
    "mix": lambda docs, folder: mixing.mix_by_source(docs),
    "tokens": lambda docs, folder: token_count.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "languages": lambda docs, folder: language_id.identify_languages(kept_text(docs), language_id.fit_languages(docs)),
    "passages": lambda docs, folder: decontaminate.find_passages(kept_text(docs), docs.sparkSession.read.parquet(f"{folder}/benchmark.parquet")),
    "scores": lambda docs, folder: ppm.score_texts(kept_text(docs), docs),
    "fingerprints": lambda docs, folder: simhash.simhash_groups(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_a_row_per_row(spark, folder, name):
    docs = with_clashes(spark.createDataFrame(ROWS, SHAPE)).drop("kept")
    assert OPERATORS[name](docs, folder).count() == len(ROWS)
    assert OPERATORS[name](docs.limit(0), folder).count() == 0


def test_vectors_pages_and_chats_over_odd_rows(spark, tmp_path):
    vectors = with_clashes(spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (3, None)], "vec_id long, embedding array<double>"))
    links = embedding_dedup.near_duplicate_vectors
    assert {r.vec_id: (r.n_links, r.component_id) for r in links(vectors).collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3), None: (0, None)}
    assert links(vectors.limit(0)).count() == 0

    pages = with_clashes(spark.createDataFrame([(1, None, LONG), (None, "u", "x"), (2, "u", LONG), (3, "u", None)], "page_id long, url string, html string"))
    for name, frame, n in (("some", pages, 4), ("none", pages.limit(0), 0)):
        assert warc.read_archives(warc.write_archives(frame, f"{tmp_path}/{name}"), f"{tmp_path}/{name}").count() == n

    # Made-up turns.
    turns = [(1, 0, "user", LONG), (1, 1, "assistant", ""), (2, None, None, None), (None, 0, "user", "x"), (3, 0, "assistant", "y"), (3, 0, "assistant", "y")]
    chats = with_clashes(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r.n_turns for r in chat.format_and_read_back(chats, os.environ["TOKENIZER_DIR"]).collect()}
    assert got == {1: 2, 2: 1, None: 1, 3: 2}
    assert chat.format_and_read_back(chats.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
