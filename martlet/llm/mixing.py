"""Mixing overlapping sources to target sizes by min-cost flow.

Documents are summed up by *membership pattern*, the set of sources they belong
to.  Each pattern can give its words once, twice, up to ``max_repeats`` times,
at a cost that grows with every repetition.  A min-cost flow from patterns to
source quotas therefore uses fresh words first and spreads repetitions evenly.
It runs on the driver over the patterns alone: the caller lists the sources, so
their number, not that of the documents, bounds it.

Each pattern then lays its documents out in seeded order, and takes as many
whole documents as its flow asks for.  The order is cut into ranges sorted
apart, so no source is sorted in one task.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.session import new_run_dir

RANGE_ROWS = 5_000  # documents of a pattern sorted in one task
WORDS = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: list[int], weights: list[float], max_repeats: int = 3) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others.
    """
    left, targets, active = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while active:
        total = sum(weights[i] for i in active)
        shares = {i: left * weights[i] / total for i in active}
        full = {i for i in active if shares[i] > max_repeats * sizes[i]}
        for i in full or active:
            targets[i] = float(max_repeats * sizes[i]) if full else shares[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        active -= full
    return targets


def route(capacity: list[int], members: list[list[int]], quotas: list[int], max_repeats: int = 3) -> list[dict[int, int]]:
    """Min-cost flow from patterns to quotas: words that each pattern gives to each source.

    ``members`` lists the sources of each pattern.  The k-th use of a pattern's
    words costs 2k - 1 each, so k uses cost k squared in all.
    """
    n, sink = len(capacity), len(capacity) + len(quotas) + 1
    ends: list[list[int]] = []  # from, to, room left, cost; each arc is followed by its reverse
    at: list[list[int]] = [[] for _ in range(sink + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for x in ([a, b, room, cost], [b, a, 0, -cost]):
            at[x[0]].append(len(ends))
            ends.append(x)

    for p, words in enumerate(capacity):
        for k in range(1, max_repeats + 1):
            arc(0, p + 1, words, 2 * k - 1)
        for s in members[p]:
            arc(p + 1, n + 1 + s, max_repeats * words, 0)
    for s, quota in enumerate(quotas):
        arc(n + 1 + s, sink, quota, 0)
    while True:
        cost, via, queue = {0: 0}, {}, [0]
        while queue:  # cheapest path with room, over arcs that may have negative cost
            a = queue.pop(0)
            for e in at[a]:
                _, b, room, c = ends[e]
                if room > 0 and cost[a] + c < cost.get(b, math.inf):
                    cost[b], via[b] = cost[a] + c, e
                    queue.append(b)
        if sink not in via:
            break
        path, b = [], sink
        while b:
            path.append(via[b])
            b = ends[via[b]][0]
        room = min(ends[e][2] for e in path)
        for e in path:
            ends[e][2] -= room
            ends[e ^ 1][2] += room
    flows: list[dict[int, int]] = [{} for _ in capacity]
    for e in range(0, len(ends), 2):
        a, b, _, _ = ends[e]
        if 0 < a <= n and ends[e + 1][2] > 0:
            flows[a - 1][b - n - 1] = ends[e + 1][2]
    return flows


def select_mix(docs: DataFrame, targets: dict[str | None, float], max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """Choose how often the mix takes each document.

    ``docs`` has doc_id, size (words) and sources (array<string>; null is a
    source of its own).  Returns doc_id, size, sources, repeats (0 to
    ``max_repeats``) and used_for, the source that each use counts for.
    Patterns without a target are not taken.  The seeded order misses a pattern's
    flow by half a document at most; changing the use of one document that has
    about the missing size closes most of that gap.  Reruns agree.
    """
    spark = docs.sparkSession
    names = list(targets)
    rows = docs.select("doc_id", "size", "sources", F.to_json(F.array_sort(F.array_distinct("sources"))).alias("pattern"))
    stats = rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("n")).orderBy("pattern").collect()
    members = [[names.index(s) for s in json.loads(r.pattern or "[]") if s in targets] for r in stats]
    flows = route([int(r.words or 0) for r in stats], members, [round(targets[s]) for s in names], max_repeats)
    plan = []
    for r, flow in zip(stats, flows, strict=True):
        upto, cuts = 0, []
        for s, words in sorted(flow.items()):
            upto += words
            cuts.append((names[s], float(upto)))
        plan.append((r.pattern, int(r.words or 0), math.ceil(r.n / RANGE_ROWS), cuts))
    shape = "pattern string, words long, ranges long, cuts array<struct<source: string, upto: double>>"
    plan = F.broadcast(spark.createDataFrame(plan, shape))  # one row per pattern, as collected above

    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = rows.join(plan, rows["pattern"].eqNullSafe(plan["pattern"])).select(
        "doc_id", "size", "sources", plan["pattern"], "words", "cuts", order.alias("key"),
        F.floor((order / F.lit(2.0**64) + 0.5) * F.col("ranges")).alias("range"),
    )
    sums = placed.groupBy("pattern", "range").agg(F.sum("size").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("pattern").orderBy("range")) - F.col("sum")
    offsets = sums.select(F.col("pattern").alias("p"), F.col("range").alias("r"), before.alias("before"))
    inside = Window.partitionBy("pattern", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = placed.withColumn("upto", F.sum("size").over(inside)).join(
        offsets, F.col("pattern").eqNullSafe(F.col("p")) & (F.col("range") == F.col("r"))
    )
    # Pass k of a pattern lies behind the k passes before it; a use counts if its middle is within the flow.
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda k: F.get(F.filter("cuts", lambda c: k * F.col("words") + middle < c["upto"]), 0),
    )
    taken = F.transform(F.filter(uses, lambda c: c.isNotNull()), lambda c: c["source"])
    folder = new_run_dir(spark, "mix-draft")
    ordered.withColumn("used_for", taken).withColumn("place", F.col("before") + F.col("upto")).select(
        "doc_id", "size", "sources", "pattern", "place", "used_for"
    ).write.parquet(folder)
    return _settle(spark.read.parquet(folder), plan, max_repeats)


def _settle(draft: DataFrame, plan: DataFrame, max_repeats: int) -> DataFrame:
    """Use one document of each pattern once more or once less, if that brings it nearer to its flow."""
    used = F.size("used_for")
    gaps = draft.groupBy("pattern").agg(F.sum(F.col("size") * used).alias("taken")).join(
        plan.withColumnRenamed("pattern", "p"), F.col("pattern").eqNullSafe(F.col("p"))
    ).where(F.size("cuts") > 0)
    last = F.element_at("cuts", -1)
    gaps = F.broadcast(gaps.select("p", (last["upto"] - F.col("taken")).alias("gap"), last["source"].alias("last")))
    both = draft.join(gaps, F.col("pattern").eqNullSafe(F.col("p")))
    fits = (F.col("size") > 0) & F.when(F.col("gap") > 0, used < max_repeats).otherwise(used > 0)
    rest = F.abs(F.abs("gap") - F.col("size"))
    change = (
        both.where(fits & (rest < F.abs("gap")))
        .groupBy("p", "gap", "last")
        .agg(F.min(F.struct(rest.alias("rest"), "place")).alias("best"))
        .select("p", "gap", "last", F.col("best.place").alias("spot"))
    )
    here = F.col("pattern").eqNullSafe(F.col("p")) & (F.col("place") == F.col("spot")) & (F.col("size") > 0)
    more = F.concat("used_for", F.array("last"))
    less = F.slice("used_for", 1, F.greatest(used - 1, F.lit(0)))
    settled = F.when(F.col("spot").isNull(), F.col("used_for")).when(F.col("gap") > 0, more).otherwise(less)
    # One row per pattern at most, like the plan.
    return draft.join(F.broadcast(change), here, "left").withColumn("used_for", settled).select(
        "doc_id", "size", "sources", F.size("used_for").alias("repeats"), "used_for"
    )


def mix_by_source(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Mix documents (doc_id, text, source) with source weights 1, 2, 3, repeating by name.

    The targets share all words of ``docs``; see ``water_fill``.  Returns
    doc_id, size, source_size, target (of the document's source), taken (words
    the mix takes, repeats counted) and repeats.  Null texts have size 0; a null
    source comes last in the order of names; repeated rows count each.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "mix-sizes")
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")
    docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sums = {r.source: int(r.words) for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(sums, key=lambda s: (s is None, s or ""))
    shares = water_fill([sums[s] for s in names], [1 + i % 3 for i in range(len(names))])
    chosen = select_mix(rows.withColumn("sources", F.array("source")), dict(zip(names, shares, strict=True)))
    table = spark.createDataFrame(
        [(s, sums[s], t) for s, t in zip(names, shares, strict=True)], "source string, source_size long, target double"
    )
    source = F.col("sources")[0]
    return chosen.join(F.broadcast(table), source.eqNullSafe(table["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the mix by source takes, with ``mix_repeats``, how often each is to be used.

    Rows that share a doc_id are used as often as the most used of them.
    """
    chosen = mix_by_source(docs).groupBy("doc_id").agg(F.max("repeats").alias("mix_repeats")).where("mix_repeats > 0")
    both = docs.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return both.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "mix_repeats"], "c.mix_repeats")


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """Mix of the table ``documents`` by source."""
    return mix_by_source(spark.read.parquet(f"{path}/documents.parquet"))
