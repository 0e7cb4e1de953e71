"""Removed repeats against a brute-force search over all 50-byte strings. Texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chargeatlas.llm import repeat_index
from chargeatlas.llm.repeat_index import remove_repeats


def _brute_force(docs):
    first, found = {}, {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("block_bytes", [3_000, 2_000_000])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeat_index, "BLOCK_BYTES", block_bytes)
    pick = random.Random(7)
    prose = lambda n: "".join(pick.choice(["the", "er", "ti", "on", " ", "é", "a", "\0", ".\n"]) for _ in range(n))
    shared = [prose(pick.randint(15, 90)) for _ in range(12)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 3000, "a" * 51, "ab" * 700, "ab" * 30, "This " * 400, "This " * 90]
    for _ in range(150):
        texts.append("".join(pick.choice([prose(pick.randint(0, 60)), pick.choice(shared)]) for _ in range(pick.randint(1, 7))))
    texts += [texts[20]] * 30 + [texts[21][:-3] + "x" + texts[21][-3:], "x" + texts[22]]
    ids = list(range(-5, len(texts) - 5))
    pick.shuffle(ids)
    docs = list(zip(ids, texts))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block long").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(frame).collect()}
    assert got == _brute_force(docs)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_of_keys_hold_the_same_text_in_larger_tables():
    assert repeat_index.group_count(100_000) == 100 * repeat_index.group_count(1_000)


def test_bits_of_windows_that_earlier_documents_have(monkeypatch):
    pick = random.Random(3)
    texts = [bytes(pick.choice(b"ab") for _ in range(60))]
    texts += [texts[0][:50] + b"x" * 10, b"y" * 5 + texts[0][:55], texts[0], b"z" * 60]
    records = np.zeros((len(texts), repeat_index.RECORD), np.uint8)
    for record, text in zip(records, texts):
        record[:60], record[repeat_index.WIDTH] = np.frombuffer(text, np.uint8), 11
    docs = np.array([4, 5, 6, 7, 1])
    expected = [0, 1, 0b11111100000, 0b11111111111, 0]
    bits = lambda: (repeat_index.earlier_windows(records, docs) & 0b11111111111).tolist()
    assert bits() == expected
    monkeypatch.setattr(repeat_index, "_LETTERS", np.zeros(256, np.uint64))  # all records share a hash
    assert bits() == expected
