"""Near-duplicate operators against brute force on small rows."""

import numpy as np
import xxhash

from martlet.llm.components import connected_components
from martlet.llm.embedding_dedup import near_duplicate_vectors
from martlet.llm.simhash import drop_near_duplicates, simhash_groups

DOCS = "doc_id long, text string"


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert {n: c for n, c in got if n != c} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * 0.05).tolist()) for i in range(90)]
    rows += [(200, rows[0][1]), (201, rows[0][1])]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [1.0, 2.0])]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = lambda a, b: a != b and unit[a] @ unit[b] >= 0.95
    label = components(list(unit), linked)
    assert {i: (got[i].n_links, got[i].component_id) for i in unit} == {
        i: (sum(linked(i, j) for j in unit), label[i]) for i in unit
    }
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_fingerprints_link_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(8)]
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += [(10 + i, t.replace(" ", "\t\n", 9).lower()) for i, t in enumerate(texts)]
    docs += [(30 + i, t + " one") for i, t in enumerate(texts)] + [(50, None), (51, ""), (52, " \n"), (53, "a"), (54, "b c")]

    def brute(text):
        tokens = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]), 42) for i in range(max(1, len(tokens) - 2))] if tokens else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in docs}
    label = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash_groups(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {i: (prints[i], label[i]) for i in prints}


def test_one_document_of_a_group_stays(spark):
    docs = [(1, "one two three four"), (2, "one two three four"), (2, "one two three four"), (3, "else"), (3, "else"), (None, "else")]
    kept = drop_near_duplicates(spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as gone", "2 as component_id"))
    assert kept.columns == ["doc_id", "text", "gone", "component_id"]
    assert sorted(kept.toPandas().doc_id.fillna(-1)) == [-1, 1, 3]
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
