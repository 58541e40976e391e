"""Tokenizer alignment against whole-text encoding and pair-by-pair counting."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from martlet.llm import alignment

# Made-up texts with white space, marks and letters that tokenizers treat in ways of their own.
TEXTS = [
    "The stations of the line are closed; the others aren't.", "The stations, the lines", " ", "  a  b \n\n c\n d ", "a\tb  \t c",
    "<s>[INST] <|endoftext|> x <0x41>", "日本 語　テキスト 🙂🙂 x́", "x" * 3000 + " y", "\n a", "it's  we'll can't", "the the the the", "a▁b c", "", None,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    return list(zip([0, *ends], ends, strict=False))


def brute_force(texts, files):
    a_side = tokenizers.Tokenizer.from_file(files[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        known = alignment.Aligner(a.read(), b.read())
    found, count = [], Counter()
    for text in texts:
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        a_parts, b_parts = [known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            found.append(None)
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links = [(x, y) for x, (i, j) in zip(a, a_spans, strict=True) for y, (k, m) in zip(b, b_spans, strict=True) if i < m and k < j]
        cuts = [0, *sorted({j for _, j in a_spans} & {j for _, j in b_spans})]
        groups = [
            "|".join(",".join(str(x) for x, (i, j) in zip(ids, at, strict=True) if lo <= i and j <= hi) for ids, at in ((a, a_spans), (b, b_spans)))
            for lo, hi in zip(cuts, cuts[1:], strict=False)
        ]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        count.update(set(links))
    most = {x: max(n for (a, _), n in count.items() if a == x) for x, _ in count}
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None else (*f[:3], len(f[3]), sum(count[p] == most[p[0]] for p in f[3]), sum(count[p] for p in f[3]), f[4])
        for f in found
    ]


@pytest.mark.parametrize("run_chars", [1, 6_000_000])
def test_alignment_matches_brute_force(spark, files, monkeypatch, run_chars):
    """With runs of one document each, counts come from many merges."""
    monkeypatch.setattr(alignment, "RUN_CHARS", run_chars)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("run", F.lit("own")).repartition(2)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files).collect()}
    assert got == dict(enumerate(brute_force(TEXTS, files)))


def test_repeated_and_missing_rows(spark, files):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    got = alignment.align_tokenizers(docs, *files).collect()
    assert len(got) == 3 and {r.count_sum for r in got} == {3 * r.n_links for r in got}
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_new_words_are_encoded_together(files):
    """A call for each new word would cost more than the encoding itself."""
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())

    class Counted:
        calls = 0

        def encode(self, *args, **kwargs):
            Counted.calls += 1
            return real.encode(*args, **kwargs)

    real, aligner.a = aligner.a, Counted()
    texts = [f"word{i} and word{i + 1}" for i in range(200)]
    assert all(digest for _, digest in aligner.align(texts))
    assert Counted.calls == 1


def test_changed_words_leave_the_others_of_their_call_whole(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    aligner.b_bytes[aligner.b.encode("lines")[0]] = b"?"  # as if the piece model wrote this word in another way
    digests = [digest for _, digest in aligner.align(["the stations", "the lines", "stations"])]
    assert digests[0] and not digests[1] and digests[2]
