"""Secret scans against a plain regular-expression scan, line templates, and the whole pipeline. All secrets are made up."""

from __future__ import annotations

import random
import re

import pytest

from chargeatlas.llm.blob_ledger import BASE_RULES, RULES, redact, scan_versions
from chargeatlas.llm.template_lines import drop_boilerplate

# Made up for the tests.
PIECES = ["password", "Token", "api_key", "APIKEY", "secret", " = ", ":", "=", '"', "'", "abc", "hunter2xyz", "deadbeef", "0123456789", "AKIA", "ABCDEFGHIJ1234567890",
          " ", "\n", "é", "\U0001f600", "zz", "f" * 30]


def _texts():
    pick = random.Random(3)
    return [None, "", "token=token:secret123", "AKIAAKIA" + "Z" * 20, "a" * 50_000 + " password=" + "b" * 9, "password: x" * 40,
            *("".join(pick.choice(PIECES) for _ in range(pick.randint(1, 25))) for _ in range(250))]


def _plain_scan(text):
    """All runs, then those that are long enough."""
    patterns = [(BASE_RULES[0].pattern, 1, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    return sorted((m.start(), rank, m.end(), BASE_RULES[rank].name) for rank, (pattern, group, least) in enumerate(patterns)
                  for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, spans string, blob long").repartition(3)


def test_spans_equal_a_plain_scan(spark):
    texts = _texts()
    findings, _ = scan_versions(_docs(spark, texts + texts[:60]))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["rule"] in ("assign", "access", "hex")] for r in findings.collect()}
    assert got == {i: _plain_scan(t) for i, t in enumerate(texts + texts[:60])}
    assert scan_versions(_docs(spark, texts).limit(0))[0].count() == 0


def test_ledger_scans_only_new_contents_and_rule_versions(spark):
    first, second = ["password=abcdefg", "clean", "clean"], ["clean", "password=abcdefg", "token: 12345678", None]
    _, ledger = scan_versions(_docs(spark, first))
    assert ledger.count() == 2
    findings, new = scan_versions(_docs(spark, second), ledger)
    assert new.count() == 2
    assert {r["doc_id"]: len(r["spans"]) for r in findings.collect()} == {0: 0, 1: 1, 2: 1, 3: 0}
    raised = (RULES[0]._replace(version=2), *RULES[1:])
    findings, new = scan_versions(_docs(spark, second), ledger.union(new), raised)
    assert {tuple(r["rules"]) for r in new.collect()} == {("assign@2",)} and new.count() == 4
    assert {r["doc_id"]: len(r["spans"]) for r in findings.collect()} == {0: 0, 1: 1, 2: 1, 3: 0}


def test_redaction_masks_secrets_and_leaves_the_rest(spark):
    texts = ["a é password=abcdefg1 b", "clean", None, "x " + "0123456789abcdef" * 2 + " y token=" + "f" * 30]
    got = {r["doc_id"]: r["text"] for r in redact(_docs(spark, texts)).collect()}
    assert got == {0: "a é [secret] b", 1: "clean", 2: None, 3: "x [secret] y [secret]"}


def test_versions_of_a_document_keep_their_own_spans(spark):
    # Made up for the test: two versions of one document, one of them delivered twice.
    rows = [(1, "password=abcdefg1 first"), (1, "a longer start, then token=hijklmn2"), (1, "password=abcdefg1 first"), (2, "clean"), (2, "clean")]
    versions = spark.createDataFrame(rows, "doc_id long, text string")
    findings, ledger = scan_versions(versions)
    assert sorted((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in findings.collect()) == sorted((i, _plain_scan(t)) for i, t in rows)
    assert ledger.count() == 3
    assert sorted(r["text"] for r in redact(versions).collect()) == [
        "[secret] first", "[secret] first", "a longer start, then [secret]", "clean", "clean"]


def test_boilerplate_goes_and_copied_prose_stays(spark):
    pick = random.Random(2)
    prose = lambda: " ".join(pick.choice(["lora", "miden", "tasil", "remor", "suta"]) for _ in range(12))
    texts = [f"{prose()}\nPage {i} of 99 for user{i}@example.org\n{prose()}\n\nx" for i in range(30)]
    copied = "\n".join(prose() for _ in range(5))
    texts += [copied] * 40 + [None, "", "\n", "one\none\none"]
    got = {r["doc_id"]: r for r in drop_boilerplate(_docs(spark, texts)).collect()}
    assert got[0]["text"] == texts[0]
    for i in range(1, 30):
        lines = texts[i].split("\n")
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(lines[:1] + lines[2:]), 5, 1)
    assert all(got[i]["text"] == t and got[i]["n_dropped"] == 0 for i, t in enumerate(texts) if i >= 30)
    assert drop_boilerplate(_docs(spark, texts).limit(0)).count() == 0


def test_boilerplate_goes_wherever_it_stands(spark):
    pick = random.Random(4)
    prose = lambda: " ".join(pick.choice(["lora", "miden", "tasil", "remor", "suta"]) for _ in range(12))
    footer = "\n\nAll rights reserved.\n\nFirst of two.\nLast of two."
    own = [prose() for _ in range(12)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(_docs(spark, [t + footer for t in own])).collect()}
    assert got == {0: own[0] + footer} | {i: own[i] + "\n\n" for i in range(1, 12)}


def test_fields_of_plain_words_are_generalised(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(8))
    own = [" ".join(word() for _ in range(12)) for _ in range(40)]
    bylines = [f"Posted by {word()} in {word()}" for _ in own]
    sentences = [f"It was {word()} {word()} {word()}" for _ in own]
    texts = ["\n".join(t) for t in zip(own, bylines, sentences)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(_docs(spark, texts)).collect()}
    assert got == {0: texts[0]} | {i: f"{own[i]}\n{sentences[i]}" for i in range(1, 40)}


def test_prose_of_near_copies_stays(spark):
    pick = random.Random(5)
    words = [f"{pick.choice('bdfgk')}{pick.choice('aeiou')}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = []
    for i in range(30):
        changed = words[:i * 20] + ["other"] + words[i * 20 + 1:]
        texts.append("\n".join(" ".join(changed[k:k + 60]) for k in range(0, 600, 60)))
    assert all(r["text"] == texts[r["doc_id"]] for r in drop_boilerplate(_docs(spark, texts)).collect())


def test_pipeline_runs_on_odd_rows(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    prose = [" ".join(f"w{(i * k) % 97}x" for k in range(1, 80)) for i in range(1, 40)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*prose, prose[0], None, "", prose[3] + " password=abcdefg1"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert set(range(39)) <= kept and 39 not in kept


def test_lines_of_documents_with_clashing_columns(spark):
    footer = "Printed by the harbour office"
    rows = [(i, f"{' '.join(f'w{i}x{k}' for k in range(30))}\n{footer}\nlast line {'abcdefghijklmnop'[i]}" * (i != 3), 5, "a", 7) for i in range(14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped int, line_at string, n_lines int")
    got = {r.doc_id: r for r in drop_boilerplate(docs).collect()}
    assert len(got) == 14 and all((r.dropped, r.line_at) == (5, "a") for r in got.values())
    assert [i for i, r in got.items() if footer in r.text] == [0]
    assert (got[5].n_lines, got[5].n_dropped, got[3].text, got[3].n_lines, got[0].n_dropped) == (3, 1, "", 1, 0)
