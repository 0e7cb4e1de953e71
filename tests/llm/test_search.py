"""Lexical and vector search against brute force. All texts and vectors are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeatlas.llm import cluster_tree, document_tree


def brute_force_ranking(docs, items, top):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    rows = []
    for item, terms in asked.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // length if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if c[t])
            if score:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def ranking(spark, docs, items, top=50):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = document_tree.search(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(300)]  # a large group of copies
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)]
    return docs, items


def test_ranking_equals_brute_force(spark, corpus):
    assert ranking(spark, *corpus) == brute_force_ranking(*corpus, 50)


def test_small_neighbours_end_the_descent():
    lists = [np.array([0])] * 63 + [np.array([1])] * 2
    tree = document_tree.DocumentTree(np.arange(65), np.full(65, 100), lists, [np.array([1])] * 65)
    assert tree.children(0, 65) == []


def test_ranking_in_blocks_of_items(spark, corpus, monkeypatch):
    monkeypatch.setattr(document_tree, "BLOCK_ITEMS", 7)
    assert ranking(spark, *corpus, top=3) == brute_force_ranking(*corpus, 3)


def test_ranking_of_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "Été_été ÉTÉ x"), (4, "a-b a"), (4, "a-b a"), (5, "b " * 50_000 + "rare"), (6, "\x1c\x7f"), (7, "A1\x85b")]
    items = [(1, "été a"), (1, "été a"), (2, None), (3, "nowhere"), (None, "B rare"), (4, "a"), (4, "b"), (5, "a1\x85b")]
    assert ranking(spark, docs, items) == brute_force_ranking(docs, items, 50)
    assert ranking(spark, [], items) == [] and ranking(spark, docs, []) == []


def brute_force_neighbours(rows, k=10, every=100):
    usable = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for q, a in usable:
        if q % every == 0:
            near = sorted((math.sqrt(((a - b) ** 2).sum()), i) for i, b in usable if i != q and len(a) == len(b))
            found[q] = near[:k]
    return found


def neighbours(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in cluster_tree.nearest(table, table.where("vec_id % 100 = 0"), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.4 * rng.standard_normal(16)).tolist()) for i in range(6000)]
    want, got = brute_force_neighbours(rows), neighbours(spark, rows, leaf_rows=100)
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.93 * sum(map(len, want.values()))


def test_neighbours_with_every_leaf_visited_are_exact(spark, monkeypatch):
    monkeypatch.setattr(cluster_tree, "BLOCK_ROWS", 50)
    monkeypatch.setattr(cluster_tree, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(900)]
    rows += [(1000 + i, [1.0, 1.0, 1.0]) for i in range(500)]  # a third of all rows are one vector
    rows += [(2000, None), (2001, []), (2100, [0.0] * 3), (2200, [1.0, None, 1.0]), (2300, [math.nan, 1.0, 1.0]), (2400, [math.inf, 1.0, 1.0]),
             (2500, [1.0, 2.0]), (2501, [1.0, 3.0]), (2600, [5.0]), rows[0]]
    want, got = brute_force_neighbours(dict(rows).items()), neighbours(spark, rows, leaf_rows=60, recall=1.0)
    assert got.keys() == {q for q, near in want.items() if near}
    for q in got:
        assert [i for _, i in got[q]] == [i for _, i in want[q]]
        assert np.allclose([s for s, _ in got[q]], [s for s, _ in want[q]])


def test_no_vectors(spark):
    assert neighbours(spark, []) == {} and neighbours(spark, [(100, None), (200, [0.0])]) == {}
