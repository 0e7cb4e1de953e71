"""Spelling variants against a comparison of all pairs of words. All words and texts are made up for the test."""

import random
from collections import Counter
from itertools import product

from chargeatlas.llm import word_trie


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) if near[w] else None for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), form[w] and counts[form[w]]))
    return sorted(rows)


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    return sorted(tuple(r) for r in word_trie.variants(words).collect())


def test_random_words_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(400)}
    counts = {w: rng.choice([2, 3, 20, 200, 2000, 30000]) for w in words}
    assert found(spark, counts) == brute_force(counts)


def test_runs_of_one_letter_ties_and_long_words(spark):
    long = "ab" * 5000
    counts = {"aaaa": 2, "aaaaa": 2, "aaaaaa": 20, "aaaba": 20, "a": 3, "": 2, "é": 3, long: 2, long[:-1]: 40, long[1:] + "x": 2}
    assert found(spark, counts) == brute_force(counts)


def test_every_letter_in_one_place(spark):
    counts = {f"w{a}{b}rd": 2 + i for i, (a, b) in enumerate(product("abcdefghijklmnopqrstuvwxyz", repeat=2))}
    assert found(spark, counts) == brute_force(counts)


def test_word_counts_of_whole_texts(spark):
    texts = [None, "", "Straßen straßen STRAßEN", "ÉCOLIERS écoliers ecoliers", "x" * 30_000 + " " + "x" * 30_000, "seven77seven", "Letters letters"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(6, texts[6])], "doc_id long, text string")
    got = {r.word: r.n for r in word_trie.word_counts(docs).collect()}
    assert got == {"straßen": 3 - 1 + 1, "x" * 30_000: 2, "letters": 4}


def test_planted_typos(spark):
    docs = [(i, f"Lanterns and {'harbours ' * (i % 3)}") for i in range(500)]
    want = Counter()
    for doc_id, text in docs:
        for word, n in Counter(text.lower().split()).items():
            want[word_trie.damaged(doc_id, word, 31)] += n
    got = {r.word: r.n for r in word_trie.word_counts(spark.createDataFrame(docs, "doc_id long, text string"), typo_every=31).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    rows = {r.word: r for r in word_trie.variants(spark.createDataFrame(list(got.items()), "word string, n long")).collect()}
    assert len(rows) > 2 and all(r.root in ("lanterns", "harbours") for r in rows.values())


def test_no_words(spark):
    assert word_trie.variants(spark.createDataFrame([], "word string, n long")).collect() == []
