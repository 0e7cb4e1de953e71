"""Removes passages that an earlier document already has, byte by byte, with run-compressed text indexes.

A byte goes if a string of ``WINDOW`` bytes that covers it also starts in a document with a smaller id.

Documents are stored in compressed blocks of a few megabytes. Every window is filed under its smallest
hashed seed (a substring), so equal windows have equal keys wherever they stand, and neighbouring windows
mostly share one and travel as one short string. Keys that only one document has are dropped first. For
the rest, each group of keys gets indexes of its distinct strings:

* a Burrows-Wheeler transform, stored as runs that end where the letter or the 50-byte context changes;
* at each run's end a sample: the smallest document among the run's suffixes.

Every string is then streamed backwards through the index. Each step is a jump from run to run and gives the
context at that place, so whether a match of full length exists in an earlier document.

A block and a group of keys exchange one small piece each way: strings there, a bit for each of their windows
back. Both hold a fixed amount of text, so a larger table has more of them and not larger ones.

Null texts count as empty; texts shorter than a window lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, stored, whole_texts

WINDOW, SEED, LONGEST = 50, 24, 32  # bytes in a window and a seed, windows in a string
BLOCK_BYTES = 4_000_000
BLOCKS_A_GROUP = 2  # text whose strings one group of keys holds, in blocks
PIECE = 1 << 14
WIDTH = WINDOW + LONGEST - 1
RECORD = -(-(WIDTH + 5) // 8) * 8  # a string, its number of windows, zeros up to whole words, 4 bytes of its key

_RANDOM = np.random.default_rng(2024)
_LETTERS = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_INSIDE = np.where(np.arange(RECORD) < np.arange(LONGEST + 1)[:, None] + WINDOW - 1, 255, 0).astype(np.uint8).view("<u8")
_ALL = ((1 << np.arange(LONGEST + 1)) - 1).astype("<u4")  # a bit for each window of a string, by their number


def pack(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=4).compress(np.ascontiguousarray(array).tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def distinct_records(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of each distinct record, in order of the 32-bit keys, and for each row which of them it is."""
    words = records.view("<u8")
    hashes = ((words ^ words >> np.uint64(29)) * _LETTERS[:words.shape[1]]).sum(axis=1, dtype=np.uint64)
    hashes = keys.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
    order = np.argsort(hashes)
    new = changes(hashes[order])
    one, which = order[new], np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    if not (words[one][which] == words).all():  # two records share a hash
        whole = np.hstack([keys.astype(">u4").view(np.uint8).reshape(-1, 4), records])
        _, one, which = np.unique(whole.view(f"V{RECORD + 4}").ravel(), return_index=True, return_inverse=True)
    return one, which


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` bytes at each place, from the 8 bytes at each place."""
    whole = words[:len(words) - SEED + 8] * _FACTORS[0]
    for k in range(8, SEED, 8):
        whole += words[k:k + len(whole)] * _FACTORS[k // 8]
    whole ^= whole >> np.uint64(31)
    whole *= _FACTORS[3]
    return whole


def window_keys(data: np.ndarray) -> np.ndarray:
    """The smallest seed hash of the window at each place; worked out in pieces that fit a processor's cache."""
    least = np.empty(len(data) - WINDOW + 1, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for start in range(0, len(least), PIECE):
        found = seed_hashes(words[start:start + PIECE + WINDOW - 8].copy())
        for gap in (1, 2, 4, 8, WINDOW - SEED + 1 - 16):
            found = np.minimum(found[:-gap], found[gap:])
        least[start:start + PIECE] = found
    return least


class Block:
    """The documents of one stored row, cut into strings of windows with the same key, in order of keys."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes):
        self.ids, self.sizes, self.data = unpack(ids, "<i8"), unpack(sizes, "<i8"), unpack(data, "u1")
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        n = len(self.data) - WINDOW + 1
        if n <= 0:
            self.first = self.count = np.empty(0, np.int64)
            self.keys = np.empty(0, np.uint64)
            return
        least = window_keys(self.data)
        inside = np.ones(n, bool)  # windows that cross into the next document don't count
        for end in self.bounds[1:-1]:
            inside[max(0, end - WINDOW + 1):end] = False
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
        starts = np.flatnonzero(new)
        together = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
        parts = -(-together // LONGEST)
        done = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST
        first = np.repeat(starts, parts) + done
        keys = least[first] * _FACTORS[4]  # the smallest hashes, spread evenly again
        order = np.argsort(keys)
        self.first, self.keys = first[order], keys[order]
        self.count = np.minimum(np.repeat(together, parts) - done, LONGEST)[order]

    def codes(self, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """4 bytes of each distinct key, and how many of them each group has."""
        keys = self.keys[changes(self.keys)]
        return keys.astype("<u4"), np.bincount(group_of(keys, groups), minlength=groups)

    def choose(self, groups: int, repeated: dict[int, bytes]) -> None:
        """Keeps the strings whose key another document has, here or (``repeated``, bits by group) elsewhere; finds the distinct ones."""
        doc = np.searchsorted(self.bounds, self.first, side="right") - 1
        new = changes(self.keys)
        starts = np.flatnonzero(new)
        if len(starts):
            n = self.codes(groups)[1]
            room = -(-n // 8) * 8  # each group's bits fill whole bytes
            bits = np.unpackbits(np.frombuffer(b"".join(repeated[g] for g in sorted(repeated)), np.uint8))
            wanted = bits[np.arange(len(starts)) + np.repeat(np.cumsum(room - n) - (room - n), n)] > 0
            wanted |= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            chosen = wanted[np.cumsum(new) - 1]
            self.first, self.count, self.keys, doc = (x[chosen] for x in (self.first, self.count, self.keys, doc))
        padded = np.concatenate([self.data, np.zeros(RECORD, np.uint8)])
        records = np.ndarray(len(self.data) + 1, f"V{RECORD}", padded, strides=(1,))[self.first].view("<u8").reshape(-1, RECORD // 8)
        records &= _INSIDE[self.count]
        records = records.view(np.uint8)
        records[:, WIDTH] = self.count
        records.view("<u4")[:, -1] = self.keys.astype("<u4")
        one, self.string = distinct_records((self.keys >> np.uint64(32)).astype("<u4"), records)
        self.records, self.doc_ids = records[one], self.ids[doc]
        self.string_docs = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(self.string_docs, self.string, self.doc_ids)
        self.string_groups = np.bincount(group_of(self.keys[one], groups), minlength=groups)

    def results(self, earlier: np.ndarray) -> pa.RecordBatch:
        """What is left of each document. ``earlier``: for each distinct string, which windows a document before its first one has."""
        again = self.doc_ids > self.string_docs[self.string]  # the whole string stands in an earlier document of this block
        windows = np.where(again, _ALL[-1], earlier[self.string]) & _ALL[self.count]
        found = np.zeros(len(self.data) + 1, np.int32)
        for nth in range(LONGEST):
            found[1 + nth + self.first[(windows >> np.uint32(nth) & np.uint32(1)).astype(bool)]] = 1
        np.cumsum(found, out=found)
        gone = found[1:] > np.concatenate([np.zeros(WINDOW - 1, np.int32), found])[:len(self.data)]
        rows = []
        for doc_id, a, b in zip(self.ids.tolist(), self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            out, data = gone[a:b], self.data[a:b]
            removed = int(np.count_nonzero(out))
            spans = int(out[0]) + int(np.count_nonzero(out[1:] & ~out[:-1])) if removed else 0
            rows.append((doc_id, b - a, removed, spans, hashlib.sha256(data[~out] if removed else data).hexdigest()))
        return batch_of(_RESULTS, zip(*rows))


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """Which group each key is in; groups are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def cut(data: np.ndarray, counts: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The groups that have rows, and the rows of each."""
    ends = np.cumsum(counts).tolist()
    groups = np.flatnonzero(counts).tolist()
    return groups, [data[ends[g - 1] if g else 0:ends[g]] for g in groups]


_RESULTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string())])


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys in ascending order, and the rank of each of these, equal for equal keys."""
    order = np.argsort(keys)
    return order, np.cumsum(changes(keys[order]))


class RunIndex:
    """A run-length Burrows-Wheeler index of short strings; ``docs`` has each string's smallest document."""

    def __init__(self, strings: np.ndarray, sizes: np.ndarray, docs: np.ndarray):
        width = np.arange(strings.shape[1] + 1)
        here = width <= sizes[:, None]
        text = here[:, 1:]
        alphabet = np.zeros(256, np.int64)
        alphabet[strings[text]] = 1
        letters = np.zeros(here.shape, np.int64)
        letters[:, :-1] = np.where(text, np.cumsum(alphabet)[strings], 0)
        letters = letters[here]  # each string, then its end sign 0
        rest = (sizes[:, None] - width)[here]
        self.ends, self.sizes = np.cumsum(sizes + 1) - 1, sizes

        def joined(x: np.ndarray, base: int, gap: int, times: int) -> np.ndarray:
            """Numbers that sort as ``times`` values of ``x`` do, ``gap`` places apart; past a string's end there are zeros."""
            key = x
            for k in range(gap, gap * times, gap):
                key = key * base
                key[:-k] += np.where(rest[:-k] >= k, x[k:], 0)
            return key

        base = int(alphabet.sum()) + 1
        length = min(16, int(63 / np.log2(base)))
        order, ranks = in_order(joined(letters, base, 1, length))
        while length < WIDTH:
            rank = np.empty(len(order), np.int64)
            rank[order] = ranks
            if length <= WINDOW:
                part, whole = length, rank
            base = int(ranks[-1]) + 1
            times = 3 if base < 1 << 21 else 2
            order, ranks = in_order(joined(rank, base, length, times))
            length *= times
        order = np.sort(ranks << 32 | order) & 0xFFFFFFFF  # equal suffixes stay in the order of their strings
        before = np.where(order > 0, letters[order - 1], 0)
        turn = rest[order] < WINDOW  # elsewhere the context changes if any part of it does
        turn[0] = True
        for gap in (*range(0, WINDOW - part, part), WINDOW - part):
            turn |= changes(whole[np.minimum(order + gap, len(order) - 1)])
        self.starts = np.flatnonzero(turn | changes(before))
        lengths = np.diff(np.append(self.starts, len(order)))
        self.run = np.repeat(np.arange(len(self.starts)), lengths)
        by_letter = np.argsort(before[self.starts].astype(np.uint16), kind="stable")
        self.jumps = np.empty(len(self.starts), np.int64)
        self.jumps[by_letter] = np.cumsum(lengths[by_letter]) - lengths[by_letter]
        self.jumps -= self.starts
        samples = np.minimum.reduceat(np.repeat(docs, sizes + 1)[order], self.starts)
        first_run = np.flatnonzero(turn[self.starts])
        self.earliest = np.repeat(np.minimum.reduceat(samples, first_run), np.diff(np.append(first_run, len(samples))))

    def stream(self) -> np.ndarray:
        """For every place of every string (with its end sign), the smallest document with the same context."""
        found = np.zeros(int(self.ends[-1]) + 1, np.int64)
        place, at, left = np.arange(len(self.ends)), self.ends.copy(), self.sizes.copy()
        while len(place):
            if not left.all():
                place, at, left = (x[left > 0] for x in (place, at, left))
            at, left = at - 1, left - 1
            place = self.jumps[self.run[place]] + place
            found[at] = self.earliest[self.run[place]]
        return found


def earlier_windows(records: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each record, a bit for each window that a record of an earlier document with the same key has."""
    keys = records.view("<u4")[:, -1]
    one, string = distinct_records(keys, records)
    first = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(first, string, docs)
    found = np.where(first[string] < docs, _ALL[-1], np.uint32(0))
    new = np.append(changes(keys[one]), True)
    shared = np.flatnonzero(~(new[1:] & new[:-1]))  # a key with one string needs no index
    nth_shared = np.full(len(one), -1)
    nth_shared[shared] = np.arange(len(shared))
    rows = np.flatnonzero(nth_shared[string] >= 0)
    rows = rows[np.argsort(nth_shared[string[rows]])]
    string = nth_shared[string[rows]]
    cuts = np.flatnonzero(new[shared])
    part = 0
    for end in [*cuts[1:].tolist(), len(shared)]:
        if end - part < 2_000 and end < len(shared) or end == part:  # an index fits a processor's cache; a key is never divided
            continue
        strings = records[one[shared[part:end]]]
        index = RunIndex(strings[:, :WIDTH], strings[:, WIDTH].astype(np.int64) + WINDOW - 1, first[shared[part:end]])
        streamed, starts = index.stream(), index.ends - index.sizes
        a, b = np.searchsorted(string, [part, end])
        at, own, bits = string[a:b] - part, docs[rows[a:b]], np.zeros(b - a, np.uint32)
        for nth in range(LONGEST):  # those past a string's last window are left out where the bits are read
            bits |= (streamed[np.minimum(starts + nth, index.ends)][at] < own).astype(np.uint32) << np.uint32(nth)
        found[rows[a:b]] = bits
        part = end
    return found


def _blocks(docs: DataFrame) -> DataFrame:
    schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        row = lambda: batch_of(schema, [[number], [pack(np.array(ids, "<i8"))], [pack(np.array([len(t) for t in texts], "<i8"))],
                                        [pack(np.frombuffer(b"".join(texts), np.uint8))]])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py().encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    return stored(whole_texts(docs).mapInArrow(fill, "block long, ids binary, sizes binary, data binary"), "blocks")


def group_count(blocks: int) -> int:
    """Groups of keys for so many blocks: a group holds the same amount of text however large the table is."""
    return max(16, blocks // BLOCKS_A_GROUP)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes left."""
    blocks = _blocks(docs)
    groups = group_count(blocks.count())
    block_of = lambda batch, i: Block(*(batch[c][i].as_py() for c in ("ids", "sizes", "data")))
    pieces_schema = pa.schema([("group", pa.int32()), ("block", pa.int64()), ("piece", pa.binary())])

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, codes = cut(*block_of(batch, i).codes(groups))
                yield batch_of(pieces_schema, [found, [batch["block"][i].as_py()] * len(found), [c.tobytes() for c in codes]])

    def find_repeated(table: pa.Table) -> pa.Table:
        pieces = table["piece"].to_pylist()
        codes = np.frombuffer(b"".join(pieces), "<u4")
        order = np.sort(codes.astype(np.uint64) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64))
        new = np.append(changes(order >> np.uint64(32)), True)
        repeated = np.empty(len(codes), bool)
        repeated[order & np.uint64(0xFFFFFFFF)] = ~(new[1:] & new[:-1])
        ends = np.cumsum([len(p) // 4 for p in pieces]).tolist()
        return table.set_column(2, "piece", pa.array([np.packbits(repeated[a:b]).tobytes() for a, b in zip([0, *ends], ends)], pa.binary()))

    pieces = "group int, block long, piece binary"
    by_block = lambda found, name: found.groupBy("block").agg(F.collect_list(F.struct("group", "piece")).alias(name))
    repeated = blocks.mapInArrow(send_keys, pieces).groupBy("group").applyInArrow(find_repeated, pieces)
    flagged = blocks.join(stored(by_block(repeated, "repeated"), "repeated-keys"), "block", "left")

    def chosen(batch: pa.RecordBatch, i: int) -> Block:
        block = block_of(batch, i)
        block.choose(groups, {r["group"]: r["piece"] for r in batch["repeated"][i].as_py() or []})
        return block

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for i in range(batch.num_rows):
                block = chosen(batch, i)
                found, records = cut(block.records, block.string_groups)
                _, docs_ = cut(block.string_docs, block.string_groups)
                yield batch_of(pieces_schema, [found, [batch["block"][i].as_py()] * len(found),
                                               [compress(r.tobytes() + d.tobytes()) for r, d in zip(records, docs_)]])

    def search(table: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        pieces = [decompress(p) for p in table["piece"].to_pylist()]
        sizes = [len(p) // (RECORD + 8) for p in pieces]
        records = np.frombuffer(b"".join(p[:n * RECORD] for p, n in zip(pieces, sizes)), np.uint8).reshape(-1, RECORD)
        docs_ = np.frombuffer(b"".join(p[n * RECORD:] for p, n in zip(pieces, sizes)), "<i8")
        del pieces
        earlier, ends = earlier_windows(records, docs_), np.cumsum(sizes).tolist()
        return table.set_column(2, "piece", pa.array([earlier[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary()))

    searched = flagged.mapInArrow(send_strings, pieces).groupBy("group").applyInArrow(search, pieces)
    answers = stored(by_block(searched, "answers"), "repeat-answers")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = {r["group"]: r["piece"] for r in batch["answers"][i].as_py() or []}
                yield chosen(batch, i).results(np.frombuffer(b"".join(found[g] for g in sorted(found)), "<u4"))

    return flagged.join(answers, "block", "left").mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
