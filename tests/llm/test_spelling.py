"""Spelling variants against brute force over made-up words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from martlet.llm.spelling import document_words, near_words, roots, signatures, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    rng = random.Random(3)
    base = ["".join(rng.choices("abceé", k=rng.randint(7, 9))) for _ in range(60)]
    words = []
    for i, word in enumerate(base):
        words += [word] * (1 + (i % 5) * 12)
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abceéß")
            words += [rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] * rng.randint(1, 3)
    return words


def test_variants_match_brute_force(spark):
    words = made_up_words()
    count = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in count if one_edit(w, o)] for w in count}
    best = {w: min(others, key=lambda o: (-count[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if count[o] >= 10 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}
    frame = spark.createDataFrame([(w, "own") for w in [*words, None, "short", "short"]], "word string, n string")
    got = [tuple(r) for r in spelling_variants(frame).collect()]
    assert len(form) > 10 and set(got) == expected and len(got) == len(expected)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_near_words_share_a_signature():
    for a, b in [("aaaaaaa", "aaaaaaab"), ("station", "statiom"), ("letters", "leters"), ("ÿabcdef", "abcdef")]:
        assert set(signatures(a)) & set(signatures(b))


def test_very_long_words(spark):
    long = "ab" * 20_000
    got = near_words(spark.createDataFrame([(long, 9), (long + "c", 2), ("x" * 30_000, 2)], "word string, n long")).collect()
    assert {(len(r.word), len(r.other), r.other_n) for r in got} == {(40_000, 40_001, 2), (40_001, 40_000, 9)}


def test_roots_follow_chains_to_their_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)] + [("a", "b")], "word string, form string")
    assert {tuple(r) for r in roots(forms).collect()} == {(f"w{i}", "w13") for i in range(13)} | {("a", "b")}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Été, naïve-ÀB x7y ZZ"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in document_words(docs).collect()) == sorted(["Été", "naïve", "Àb", "x", "y", "zz"])
    assert [r.word for r in document_words(docs.where(F.col("doc_id") == 1), 4).collect()] == ["naïve"]
