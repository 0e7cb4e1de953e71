"""Packs token sequences of any length into as few fixed-size training sequences as it can.

Only documents longer than a sequence are cut. The plan is made on the histogram of piece lengths, so it
is the same small job for a thousand or a trillion pieces:

1. Dominance reduction: take the longest open length. If the best partner for it leaves no better set of
   pieces (nothing fits beside it; one piece fills the room exactly; or no two others fit that the best
   single partner couldn't replace), that set is in some optimal packing, and is fixed for good.
2. Best fit: what remains goes, longest first, to the fullest sequence with room.

Each piece then finds its place from its length and its rank among the pieces of that length.
Null and empty texts make one piece that holds the end id alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, stored, whole_texts
from chargeatlas.llm.word_tokens import word_tokens


class PackingPlan:
    """Where the ``rank``-th piece of each length goes. ``counts``: pieces by length."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.n_sequences, self.n_fixed = size, 0, 0
        self._left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self._left[length] = n
        self._used = np.zeros(size + 1, np.int64)
        self._places: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces per sequence, first sequence, offset
        self._open: dict[int, list[tuple[int, int]]] = {}  # free room -> runs of (first sequence, how many)
        self._reduce()
        self.n_fixed = self.n_sequences
        self._best_fit()
        self._places.sort()
        self._keys = np.array([(p[0] << 44) + p[1] for p in self._places], np.int64)
        self._table = np.array(self._places, np.int64).reshape(-1, 5)

    def _put(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        self._places.append((length, int(self._used[length]), each, first, offset))
        self._used[length] += each * sequences
        self._left[length] -= each * sequences

    def _reduce(self) -> None:
        left = self._left
        for long in range(self.size, 0, -1):
            while left[long]:
                left[long] -= 1
                others = np.flatnonzero(left[:self.size - long + 1])
                smallest = np.repeat(others[:3], np.minimum(left[others[:3]], 3))[:3]
                left[long] += 1
                room = self.size - long
                if not len(others):
                    self._fix(long, None, int(left[long]))
                    continue
                best = int(others[-1])
                if best < room and smallest[:2].sum() <= room and len(smallest) > 1:
                    if len(smallest) > 2 and smallest.sum() <= room or self._best_pair(others, room, long) > best:
                        break
                self._fix(long, best, int(left[long] // 2 if best == long else min(left[long], left[best])))

    def _best_pair(self, others: np.ndarray, room: int, long: int) -> int:
        """The largest sum of two open pieces that fits into ``room``."""
        at = np.searchsorted(others, room - others, side="right") - 1
        single = (self._left[others] - (others == long)) < 2
        at = np.where((at == np.arange(len(others))) & single, at - 1, at)
        fits = at >= 0
        return int((others[fits] + others[at[fits]]).max(initial=0))

    def _fix(self, long: int, partner: int | None, sequences: int) -> None:
        first = self.n_sequences
        self.n_sequences += sequences
        if partner == long:
            self._put(long, 2, first, sequences, 0)
            return
        self._put(long, 1, first, sequences, 0)
        if partner is not None:
            self._put(partner, 1, first, sequences, long)

    def _best_fit(self) -> None:
        for length in range(self.size, 0, -1):
            while n := int(self._left[length]):
                room = min((r for r in self._open if r >= length), default=None)
                if room is None:
                    room, count = self.size, -(-n // (self.size // length))
                    self._open.setdefault(room, []).append((self.n_sequences, count))
                    self.n_sequences += count
                first, count = self._open[room].pop()
                each = min(room // length, n)
                taken = min(count, n // each)
                self._put(length, each, first, taken, self.size - room)
                for free, start, number in ((room, first + taken, count - taken), (room - each * length, first, taken)):
                    if free and number:
                        self._open.setdefault(free, []).append((start, number))
                if not self._open[room]:
                    del self._open[room]

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        row = self._table[np.searchsorted(self._keys, (lengths << 44) + ranks, side="right") - 1]
        nth, inside = np.divmod(ranks - row[:, 1], row[:, 2])
        return row[:, 3] + nth, row[:, 4] + inside * lengths


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The pieces of each document, with their rank among the task's pieces of that length."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("rank_in_task", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        task, end = TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = word_tokens(tokenizer).encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            if rows:
                yield batch_of(schema, zip(*rows))

    return whole_texts(docs).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = stored(token_pieces(docs, tokenizer, size, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row per possible length.
    plan = PackingPlan({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(schema, [*(batch[c] for c in schema.names[:5]),
                                    *plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())])

    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("rank_in_task"))
    return ranked.select(*schema.names[:5], "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
