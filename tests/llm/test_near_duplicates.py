"""Near-duplicate documents and vectors, and components, against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from chargeatlas.llm.components import components
from chargeatlas.llm.pivot_simhash import file_masks, linked_groups, near_duplicates
from chargeatlas.llm.projection_forest import near_vectors


def _groups(nodes, linked):
    """Smallest reachable node of each node."""
    found = {}
    for start in sorted(nodes):
        if start not in found:
            found[start], todo = start, [start]
            while todo:
                a = todo.pop()
                for b in nodes:
                    if b not in found and linked(a, b):
                        found[b] = start
                        todo.append(b)
    return found


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 4), (4, 3), (3, 4), (259, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 300, *range(200, 260)]} | {3: 3, 4: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents_equal_brute_force(spark):
    pick = random.Random(4)
    words = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "ONE two", "a b c d", "A b  c\td"]
    for _ in range(25):
        base = [pick.choice(words) for _ in range(pick.choice([30, 150, 400]))]
        texts.append(" ".join(base))
        for _ in range(pick.randint(0, 4)):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int").repartition(4)
    bits = [_simhash(t) for t in texts]
    want = _groups(range(len(texts)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert len(set(want.values())) < len(texts) - 10
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", want[i]) for i in want}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_every_close_pair_of_fingerprints_shares_a_file():
    pick = random.Random(6)
    for n in (10, 10**7, 10**11):
        masks = file_masks(n, 4)
        for _ in range(300):
            change = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(change & m == 0 for m in masks)


def test_groups_within_a_file_equal_brute_force():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (12, 20, 3), dtype=np.uint64)
    bits = np.unique(base[:, None] ^ flips[..., 0] ^ flips[..., 1] ^ flips[..., 2])
    want = _groups(range(len(bits)), lambda a, b: (int(bits[a]) ^ int(bits[b])).bit_count() <= 4)
    got = {int(i): int(min(g)) for g in linked_groups(bits, 4) for i in g}
    assert {i: got.get(i, i) for i in want} == want


def test_near_vectors_find_the_links_of_brute_force(spark):
    pick = np.random.default_rng(8)
    centres = pick.standard_normal((700, 32))
    points = [c + 0.03 * pick.standard_normal(32) * pick.integers(0, 4) for c in centres for _ in range(pick.integers(1, 5))]
    rows = [(i, [float(x) for x in p], int(i % 7 == 0)) for i, p in enumerate(points)]
    rows += [(10_000 + i, rows[i][1], rows[i][2]) for i in range(40)]  # exact copies
    odd = [(20_000, None, 1), (20_001, [0.0] * 32, 1), (20_002, [None] + [1.0] * 31, 1), (20_003, [float("nan")] * 32, 0),
           (20_004, rows[0][1], None), (20_005, [1.0], 1), (20_006, [float("inf")] * 32, 1), (20_007, [float("inf")] * 32, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, links string")
    got = {r["vec_id"]: r for r in near_vectors(frame, leaf_rows=150).collect()}
    assert len(got) == len(rows) + len(odd)

    unit = np.array([np.float32(r[1]) for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([got[r[0]]["n_links"] for r in rows])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum() > 0
    want = _groups(range(len(rows)), lambda a, b: linked[a, b])
    same = [got[r[0]]["component_id"] == rows[want[i]][0] for i, r in enumerate(rows)]
    assert np.mean(same) > 0.97
    assert all((r["n_links"], r["component_id"], r["kept"]) == (0, i, True) for i, r in got.items() if i >= 20_000)
    assert near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_of_several_lengths_and_text_labels(spark):
    pick = np.random.default_rng(9)
    rows = []
    for size, n in ((6, 40), (16, 700), (3, 1)):
        for _ in range(n):
            v = pick.standard_normal(size)
            rows += [(len(rows) + i, (v * (1 + i)).tolist(), "ab"[n % 2]) for i in range(2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    for options in ({"leaf_rows": 100}, {"leaf_rows": 100, "sample_rows": 300}, {"sample_rows": 1}):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame, **options).collect()}
        first = {i: i - i % 2 for i, v, _ in rows if len(v) > 3}
        assert all(got[i][0] >= 1 and got[i][1] <= c for i, c in first.items())
        assert [got[i] for i, v, _ in rows if len(v) == 16] == [(1, first[i]) for i, v, _ in rows if len(v) == 16]
