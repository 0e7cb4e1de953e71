"""Token encoders, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chargeatlas.llm.packing import PackingPlan, pack
from chargeatlas.llm.speculative_bpe import SpeculativeBpe, decode_ids, encode_texts, round_trip_digests
from chargeatlas.llm.token_codes import DirectCodes, read_token_files, write_token_files
from chargeatlas.llm.word_tokens import WordTokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the tests: odd spacing, special-token strings, separators, other scripts, very long words.
ODD = [None, "", " ", "\n\n  x", "don't I'LL we'll  ", "a<|endoftext|>b", "<|startoftext|> x", "\x1c\x1d a \x85b\xa0c", "ΣΑΣ ΟΔΟΣ İ", "é ﬁ ½² 漢字 😀",
       "a" * 5000, " " * 3000, "thethethe" * 200, "ab\x00c"]


def _random_texts(n):
    pick = random.Random(5)
    pieces = ["the", "tion", "er", "in", "aa", "a", " ", "  ", "\n", "'s", "1", "½", "é", ".", "!!", "ß", "\t", "漢", "\U0001f600"]
    return ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 40))) for _ in range(n)]


def _docs(spark, texts):
    rows = [(3 * i + 1, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@functools.lru_cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


def _library(path, text):
    return np.array(_tokenizer(path).encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_encoders_equal_the_library():
    texts = [t or "" for t in ODD] + _random_texts(1500)
    for path, encode in ((BYTES, SpeculativeBpe(BYTES).encode_batch), (WORDS, lambda xs, w=WordTokens(WORDS): [w.encode(x) for x in xs])):
        want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        assert encode(texts) == [np.array(w.ids, "<u4").tobytes() for w in want]


def test_small_caches_change_nothing():
    texts = _random_texts(200)
    small, large = WordTokens(WORDS, room=5), WordTokens(WORDS)
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]
    small = SpeculativeBpe(BYTES, room=5)
    assert [small.encode_batch([t])[0] for t in texts] == SpeculativeBpe(BYTES).encode_batch(texts)


def test_pair_check_finds_words_where_the_guess_is_wrong():
    codec = SpeculativeBpe(BYTES)
    codec.encode_batch(_random_texts(500))
    assert 0 < codec.n_merged < codec.n_guessed


def test_round_trip_digests(spark):
    texts = ODD + _random_texts(40)
    got = {r["doc_id"]: r for r in round_trip_digests(_docs(spark, texts), BYTES).collect()}
    for i, text in enumerate(texts):
        row, ids = got[3 * i + 1], _library(BYTES, text)
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    decoded = decode_ids(encode_texts(_docs(spark, texts), BYTES), BYTES)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {3 * i + 1: t or "" for i, t in enumerate(texts)}


def test_direct_codes_give_any_token_and_any_run():
    pick = np.random.default_rng(1)
    ids = np.where(pick.random(5000) < 0.5, pick.integers(0, 300, 5000), pick.integers(0, 2**31, 5000)).astype("<u4")
    codes = DirectCodes(*DirectCodes.encode(ids))
    assert [codes[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for start, end in [(0, 5000), (511, 513), (512, 512), (4999, 5000), (17, 3001)]:
        assert codes.slice(start, end).tolist() == ids[start:end].tolist()
    assert DirectCodes(*DirectCodes.encode(ids[:0])).slice(0, 0).tolist() == []


@pytest.mark.parametrize("texts", [ODD + _random_texts(60), []])
def test_token_files_round_trip(spark, scratch, texts):
    write_token_files(_docs(spark, texts), WORDS, f"{scratch}/tokens")
    start = 0
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = _library(WORDS, text) + b"\x01\0\0\0"
        assert (row["start"], row["n_tokens"], row["ids_crc32"], row["ids"]) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4


@pytest.mark.parametrize("texts", [ODD + _random_texts(80), []])
def test_packing_places_every_token_once(spark, texts):
    size, filled, pieces = 16, {}, {}
    for row in pack(_docs(spark, texts), WORDS, size=size, end_id=0).collect():
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        pieces.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["length"], row["ids_crc32"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    for i, text in enumerate(texts):
        ids = _library(WORDS, text) + b"\0\0\0\0"
        parts = [ids[a:a + 4 * size] for a in range(0, len(ids), 4 * size)]
        assert sorted(pieces[3 * i + 1]) == [(k, k * size, len(p) // 4, zlib.crc32(p)) for k, p in enumerate(parts)]


def _fewest(lengths, size):
    """Fewest sequences by trying every assignment of the longest piece first."""
    def fits(bins, rest):
        if not rest:
            return True
        return any(fits(bins[:i] + [b - rest[0]] + bins[i + 1:], rest[1:]) for i, b in enumerate(bins) if b >= rest[0] and b not in bins[:i])
    return next(n for n in range(len(lengths) + 1) if fits([size] * n, sorted(lengths, reverse=True)))


def test_packing_plan_is_close_to_the_fewest_sequences():
    pick = random.Random(2)
    for _ in range(150):
        size = pick.randint(5, 20)
        lengths = [pick.randint(1, size) for _ in range(pick.randint(0, 9))]
        plan = PackingPlan({x: lengths.count(x) for x in set(lengths)}, size)
        fewest = _fewest(lengths, size)
        assert fewest <= plan.n_sequences <= fewest + 1
        assert plan.n_fixed <= fewest


def test_packing_plan_handles_huge_counts():
    plan = PackingPlan({1500: 10**12, 548: 10**12, 700: 3 * 10**11, 2048: 5}, 2048)
    assert plan.n_sequences == 10**12 + 5 + -(-3 * 10**11 // 2)
