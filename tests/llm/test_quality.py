"""Rule statistics and quality verdicts: brute force for counts, held-out labels for verdicts. Texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from chargeatlas.llm.rule_forest import judge
from chargeatlas.llm.text_statistics import text_statistics
from chargeatlas.llm.weak_quality import classify

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_statistics_equal_brute_force():
    pick = random.Random(1)
    texts = [None, "", "\n \n", "a", "a a a a", "a b c a b c", "é\xa0x\x85y é\xa0x\x85y", "x|\n\nx|\n x|\nx|", "漢字 <b> 漢字"]
    texts += ["".join(pick.choice(["a", "b", "é", " ", "  ", "\n", "\t", "#", "\x0b", " "]) for _ in range(pick.randint(0, 60))) for _ in range(400)]
    for text in texts:
        assert text_statistics(text)[:5] == _counts(text), text


def _corpus():
    pick = random.Random(9)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su", "ke", "no") for b in ("ra", "den", "sil", "mor", "ta", "vi")]
    texts, labels = [], []
    for i in range(900):
        words = [pick.choice(plain) for _ in range(pick.randint(60, 200))]
        kind = i % 10
        if kind == 0:
            words = [w + pick.choice(["&&&", "###", "%%%"]) for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        elif kind == 2:
            words = words[:4] * 30
        elif kind == 3:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), pick.choice(["zxcarg", "zxcalo", "zxcami"]))  # stands for an insult
        texts.append(" ".join(words))
        labels.append((i, int(kind > 2), int(kind == 3)))
    return texts, labels


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = _corpus()
    docs = [(i, t, "en", 5) for i, t in enumerate(texts)] + [(1000, None, None, None), (1001, "", None, None), (1002, "short one", None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, kept string, quality int").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (q, t) for i, q, t in labels})


def test_rule_forest_on_held_out_labels(spark, corpus):
    docs, labels, truth = corpus
    got = {r["doc_id"]: r for r in judge(docs, labels.where("doc_id % 20 < 10")).collect()}
    assert len(got) == 903
    held_out = [i for i in truth if i % 20 >= 10]
    bad = [got[i]["kept"] for i in held_out if truth[i][0] == 0]
    good = [got[i]["kept"] for i in held_out if truth[i][0] == 1]
    assert sum(bad) <= 0.1 * len(bad) and sum(good) >= 0.97 * len(good)
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (1000, 1001, 1002))
    assert all(got[i]["base_failed"] == (c[0] < 50 or 100 * c[4] > 50 * c[0]) for i in range(0, 900, 9) for c in [_counts(_corpus()[0][i])])


def test_rule_forest_without_rows_or_labels(spark, corpus):
    docs, labels, _ = corpus
    assert judge(docs.limit(0), labels).count() == 0
    assert judge(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_weak_labels_on_held_out_labels(spark, corpus):
    docs, labels, truth = corpus
    got = {r["doc_id"]: r["kept"] for r in classify(docs, labels.where("doc_id % 20 < 10")).collect()}
    assert len(got) == 903
    clean = [got[i] for i, (quality, toxic) in truth.items() if i % 20 >= 10 and quality and not toxic]
    other = [got[i] for i, (quality, toxic) in truth.items() if i % 20 >= 10 and (toxic or not quality)]
    assert sum(clean) >= 0.98 * len(clean) and sum(other) <= 0.05 * len(other)
    assert got[1000] and got[1001] and got[1002]
    assert classify(docs.limit(0), labels).count() == 0
