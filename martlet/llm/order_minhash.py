"""Document fingerprints by Order MinHash, in Spark's own functions only.

A text is a sequence of short word pieces and a *k-mer* is ``k`` of them in a
row.  The n-th occurrence of a k-mer is an element of its own and gets a
pseudo-random rank.  For each of ``size`` rankings the ``picks`` elements of
lowest rank are taken, put back into the order they have in the text, and hashed
together.  Two texts agree in such a hash only if they share these k-mers *and*
their order, so moving passages around costs likeness, as it costs edits.

The rankings are rotations of one: ranks lie on a ring, and ranking ``j`` starts
at the ``j``-th of ``size`` equal steps.  Each rotation is as random as the first,
so one sort of the elements serves all of them, for short texts as for long ones.
Every step is linear or a sort in the length of the text, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 64  # hashes in a fingerprint
LOW = (1 << 32) - 1  # a long holds a rank in its upper half and a place in the text in its lower half


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _packed(rank: Column, place: Column) -> Column:
    return F.shiftleft(rank.cast("long"), 32).bitwiseOR(place.cast("long"))


def _numbered(kmers: Column) -> Column:
    """Elements in order of rank: every k-mer ranked together with its occurrence number."""

    steps = F.array(*[F.lit(1 << b) for b in reversed(range(31))])

    def by_rank(order: Column) -> Column:
        def equal(x: Column, at: Column) -> Column:
            return F.shiftright(F.get(order, at), 32).eqNullSafe(F.shiftright(x, 32))

        def earlier(x: Column, i: Column) -> Column:
            # Equal k-mers are neighbours here: halving steps find how far the run reaches back.
            reach = F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(equal(x, i - n - step), step).otherwise(0))
            return F.when(equal(x, i - 1), reach).otherwise(0)

        def rank(x: Column, i: Column) -> Column:
            return _packed(F.hash(F.shiftright(x, 32), earlier(x, i)), x.bitwiseAND(F.lit(LOW)))

        return F.sort_array(F.transform(order, rank))

    return _let(F.sort_array(F.transform(kmers, _packed)), by_rank)


def fingerprint(text: Column, k: int = 2, picks: int = 2, size: int = SIZE, piece_chars: int = 8) -> Column:
    """Order MinHash of ``text``: an array of ``size`` small integers.

    Pieces are words, cut after every ``piece_chars`` characters.  Texts with fewer
    than ``k`` pieces are one k-mer.  Null, empty and blank texts have zeros only.
    """
    marks = F.array(*[F.lit(((j << 32) // size - (1 << 31) << 32) | LOW) for j in range(size)])

    def of_pieces(pieces: Column) -> Column:
        count = F.greatest(F.size(pieces) - (k - 1), F.least(F.size(pieces), F.lit(1)))
        kmers = F.transform(F.slice(pieces, 1, count), lambda p, i: F.hash(p, *[F.get(pieces, i + j) for j in range(1, k)]))
        return _let(kmers, lambda hashes: _let(_numbered(hashes), lambda ranked: chosen(hashes, ranked)))

    def chosen(hashes: Column, ranked: Column) -> Column:
        def at(merged: Column, i: Column) -> Column:
            return F.when(merged.bitwiseAND(F.lit(LOW)) == LOW, i)

        # The j-th mark in the merged order has that many elements before it, less j marks.
        places = F.filter(F.transform(F.sort_array(F.concat(ranked, marks)), at), lambda i: i.isNotNull())

        def pick(place: Column, j: Column) -> Column:
            lowest = [F.get(ranked, F.pmod(place - j + i, F.size(ranked))).bitwiseAND(F.lit(LOW)) for i in range(picks)]
            in_text_order = F.transform(F.sort_array(F.array(*lowest)), lambda p: F.get(hashes, p.cast("int")))
            return F.shiftright(F.hash(in_text_order), 16).cast("smallint")

        return F.transform(places, pick)

    pieces = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(rf"\S{{1,{piece_chars}}}"), F.lit(0))
    nothing = F.array_repeat(F.lit(0).cast("smallint"), size)
    return _let(pieces, lambda p: F.when(F.size(p) > 0, of_pieces(p)).otherwise(nothing))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1; equal texts have 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.size(a)


def as_hex(print_: Column) -> Column:
    """A fingerprint as a string of four hexadecimal digits for each hash."""
    digits = F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x.cast("int").bitwiseAND(F.lit(0xFFFF)))), 4, "0"))
    return F.array_join(digits, "")


def fingerprint_documents(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_chars (code points) and fingerprint, one row per row.

    ``settings`` are those of :func:`fingerprint`.  Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint(text, **settings).alias("fingerprint"))
