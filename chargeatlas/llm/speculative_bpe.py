"""Byte-pair encoding by speculation: guess a word's tokens, check every adjacent pair, merge only failures.

A word's guess is the greedy longest match over the vocabulary. Byte-pair encoding gives exactly that
guess if each token encodes to itself and each adjacent pair is *compatible*: replaying the merges that
built the two tokens, none would have joined the bytes across their border first. Compatibility depends
on the pair alone, so it is tested for all new pairs of a batch at once with NumPy. Words with a failing
pair are merged step by step.

Texts: null counts as empty (no tokens). Special-token strings in a text become their special id.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeatlas.llm.common import batch_of, latin_classes, whole_texts

NEVER = np.int64(1) << 40
NO_MERGE = 1 << 60
HEAD = 4  # first bytes of a token by which its longest match is bounded

_ENCODED = "doc_id long, ids binary"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _latin_words() -> re.Pattern:
    """The split into words for texts below U+0180: contractions, then runs of letters, digits or signs, then space."""
    letters, digits, space = latin_classes()
    return re.compile(f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


class SpeculativeBpe:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str, room: int = 400_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_alphabet()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        self._left, self._right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._born = np.full(size, -1, np.int64)
        self._code: dict[int, int] = {}  # pair -> (rank + 1) * size + merged token
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            i, j, k = vocab[a], vocab[b], vocab[a + b]
            if self._born[k] >= 0:
                raise ValueError(f"token {a + b!r} has two merges; such vocabularies can't be checked pair by pair")
            self._left[k], self._right[k], self._born[k] = i, j, rank
            self._code[i * size + j] = (rank + 1) * size + k
        self._size = size
        keys = np.fromiter(self._code, np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = keys[order], np.arange(len(keys))[order]

        made = np.flatnonzero(self._born >= 0)
        made = made[np.argsort(self._born[made])]
        whole = self.compatible(self._left[made], self._right[made], self._born[made])
        stable = self._born < 0
        for k, ok in zip(made.tolist(), whole.tolist()):
            stable[k] = ok and stable[self._left[k]] and stable[self._right[k]]
        self._ids = {self.token_bytes[i]: i for i in vocab.values() if stable[i]}
        self._single = [self._ids[bytes([b])] for b in range(256)]
        self._reach: dict[bytes, int] = {}  # length of the longest token that starts with these ``HEAD`` bytes; others are shorter
        for token in self._ids:
            if len(token) >= HEAD:
                self._reach[token[:HEAD]] = max(self._reach.get(token[:HEAD], HEAD), len(token))

        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self._special.items():
            self.token_bytes[i] = token.encode()
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        self._to_byte = to_byte
        self._latin, self._beyond = _latin_words(), re.compile("[^\x00-ſ]")
        self._known: dict[str, bytes] = {}
        self._good_pairs, self._bad_pairs, self._room = np.empty(0, np.int64), np.empty(0, np.int64), room
        self.n_guessed = self.n_merged = 0

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair, whether no merge ranked under ``before`` joins bytes across the border of ``a`` and ``b``.

        Walks back in time: the token made last is taken apart, and the two parts that then touch must
        not have had a merge that comes before the one that used up either of them. Of two equal merges
        the left one comes first.
        """
        a, b = a.copy(), b.copy()
        before = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self._size + y
            at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
            rank = np.where(self._pair_keys[at] == key, self._pair_ranks[at], NEVER)
            broken = rank < before[open_]
            good[open_[broken]] = False
            born_x, born_y = self._born[x], self._born[y]
            left_last = born_x > born_y
            a[open_] = np.where(left_last, self._right[x], x)
            b[open_] = np.where(left_last, y, self._left[y])
            before[open_] = np.where(left_last, born_x, born_y + 1)
            open_ = open_[~broken & (np.maximum(born_x, born_y) >= 0)]
        return good

    def guess(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        ids, reach, found, at, n = self._ids, self._reach, [], 0, len(word)
        while at < n:
            end = min(n, at + reach.get(word[at:at + HEAD], HEAD - 1))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the lowest-ranked pair, the leftmost of equals."""
        if len(word) > 200:
            return self._merge_long(word)
        size, code = self._size, self._code
        ids = [self._single[b] for b in word]
        codes = [code.get(a * size + b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while codes and (least := min(codes)) != NO_MERGE:
            i = codes.index(least)
            made = least % size
            ids[i:i + 2] = [made]
            del codes[i]
            if i:
                codes[i - 1] = code.get(ids[i - 1] * size + made, NO_MERGE)
            if i < len(codes):
                codes[i] = code.get(made * size + ids[i + 1], NO_MERGE)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue of pairs, for words of any length."""
        size, code = self._size, self._code
        ids = [self._single[b] for b in word]
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = [(c, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (c := code.get(a * size + b))]
        heapq.heapify(queue)
        while queue:
            c, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = c % size, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (c := code.get(ids[x] * size + ids[y])):
                    heapq.heappush(queue, (c, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def _words(self, text: str) -> list[str]:
        if not self._beyond.search(text):
            return self._latin.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def _learn(self, words: list[str]) -> None:
        distinct = set(words)
        if len(self._known) + len(distinct) > self._room:
            self._known = {}
        new = [w for w in distinct if w not in self._known]
        if not new:
            return
        raw = [w.encode("utf-8") for w in new]
        guesses = [self.guess(w) for w in raw]
        flat = np.fromiter((i for g in guesses for i in g), np.int64)
        ends = np.cumsum([len(g) for g in guesses])
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False
        first = np.flatnonzero(inner)
        pairs, where = np.unique(flat[first] * self._size + flat[first + 1], return_inverse=True)
        failed = ~self._pairs_fit(pairs)[where]
        wrong = set(np.searchsorted(ends, first[failed], side="right").tolist())
        self.n_guessed, self.n_merged = self.n_guessed + len(new), self.n_merged + len(wrong)
        packed = flat.astype("<u4").tobytes()
        start = 0
        for k, (word, end) in enumerate(zip(new, ends.tolist())):
            self._known[word] = np.array(self.merge(raw[k]), "<u4").tobytes() if k in wrong else packed[4 * start:4 * end]
            start = end

    def _pairs_fit(self, pairs: np.ndarray) -> np.ndarray:
        """Compatibility of sorted distinct pair keys; pairs seen earlier aren't tested again."""
        fit = np.isin(pairs, self._good_pairs, assume_unique=True)
        new = ~fit & ~np.isin(pairs, self._bad_pairs, assume_unique=True)
        tested = self.compatible(pairs[new] // self._size, pairs[new] % self._size)
        fit[new] = tested
        if len(self._good_pairs) + len(self._bad_pairs) > 2 * self._room:
            self._good_pairs = self._bad_pairs = np.empty(0, np.int64)
        self._good_pairs = np.union1d(self._good_pairs, pairs[new][tested])
        self._bad_pairs = np.union1d(self._bad_pairs, pairs[new][~tested])
        return fit

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts are taken in groups of about a million characters, so that new words are checked together.
        """
        found: list[bytes] = []
        group: list[list] = []
        length = 0
        for text in texts:
            parts = self._special_split.split(text) if self._special_split else [text]
            group.append([p if k % 2 else self._words(p) for k, p in enumerate(parts)])
            length += len(text)
            if length > 1_000_000:
                found += self._encode_group(group)
                group, length = [], 0
        return found + self._encode_group(group)

    def _encode_group(self, group: list[list]) -> list[bytes]:
        words = [w for parts in group for p in parts[::2] for w in p]
        if words:
            self._learn(words)
        known = self._known
        return [b"".join([b"".join(map(known.__getitem__, p)) if k % 2 == 0 else self._special[p].to_bytes(4, "little")
                          for k, p in enumerate(parts)]) for parts in group]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(path: str) -> SpeculativeBpe:
    return SpeculativeBpe(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of each document's whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(schema, [batch["doc_id"], _codec(tokenizer).encode_batch(batch["text"].to_pylist())])

    return whole_texts(docs).mapInArrow(encode, _ENCODED)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``text`` that each row of ``ids`` stands for."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(schema, [batch["doc_id"], [_codec(tokenizer).decode(i) for i in batch["ids"].to_pylist()]])

    return encoded.mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes and decodes each text; per document ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Both steps run in one pass, so neither ids nor texts leave the task.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            ids = codec.encode_batch(batch["text"].to_pylist())
            yield batch_of(schema, [
                batch["doc_id"], [len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                [hashlib.sha256(codec.decode(i).encode("utf-8")).hexdigest() for i in ids]])

    return whole_texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
