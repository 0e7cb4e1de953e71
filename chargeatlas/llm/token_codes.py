"""Token files with random access: directly addressable codes in Parquet segments.

Ids are split into 8-bit chunks, lowest first. Level 0 holds the lowest chunk of every id; a bitmap says
which ids continue, and only those have a chunk on the next level. A rank directory counts the bitmap's
ones up to each block, so any token, or any run of them, is found without decoding what comes before.

A file holds segments of about a million tokens in ascending ``doc_id`` order; documents aren't cut.
Null texts count as empty: the document still has its end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, whole_texts
from chargeatlas.llm.word_tokens import word_tokens

BLOCK = 512  # bits between two entries of a rank directory
SEGMENT_TOKENS = 1 << 20

_SEGMENTS = ("shard int, start long, n_tokens long, doc_ids array<long>, ends array<long>, "
             "chunks array<binary>, more array<binary>, ranks array<binary>")
_SEGMENTS_ARROW = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("chunks", pa.list_(pa.binary())), ("more", pa.list_(pa.binary())),
    ("ranks", pa.list_(pa.binary()))])


class DirectCodes:
    """A sequence of unsigned integers, readable at any place."""

    def __init__(self, chunks: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.more = [np.frombuffer(m, np.uint8) for m in more]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Chunks, continuation bitmaps and rank directories, one of each per level."""
        chunks, more, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while len(rest) or not chunks:
            chunks.append((rest & 255).astype(np.uint8).tobytes())
            goes_on = rest > 255
            ones = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype=np.int64) if len(rest) else []
            more.append(np.packbits(goes_on, bitorder="little").tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes())
            rest = rest[goes_on] >> 8
        return chunks, more, ranks

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a level's bitmap."""
        block = i // BLOCK
        inside = self.more[level][block * BLOCK // 8:(i + 7) // 8]
        return int(self.ranks[level][block]) + int(np.unpackbits(inside, bitorder="little", count=i - block * BLOCK).sum() if i % BLOCK else 0)

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, chunks in enumerate(self.chunks):
            value |= int(chunks[i]) << 8 * level
            if not self.more[level][i // 8] >> i % 8 & 1:
                return value
            i = self._rank(level, i)
        return value

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The values from ``start`` to ``end``, touching only their own chunks on each level."""
        values = self.chunks[level][start:end].astype("<u4")
        first = start // 8
        bits = np.unpackbits(self.more[level][first:(end + 7) // 8], bitorder="little")[start - 8 * first:][:end - start].view(bool)
        if bits.any():
            below = self._rank(level, start)
            values[bits] |= self.slice(below, below + int(bits.sum()), level + 1) << 8
        return values


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encodes each whole text, ends it with ``end_id`` and writes all ids at ``path`` in ``doc_id`` order."""

    def segment(shard: int, start: int, ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(parts), "<u4")
        ends = list(accumulate(len(p) // 4 for p in parts))
        return batch_of(_SEGMENTS_ARROW, [[shard], [start], [len(tokens)], [ids], [ends], *([x] for x in DirectCodes.encode(tokens))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, size, ids, parts = TaskContext.get().partitionId(), 0, 0, [], []
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                parts.append(word_tokens(tokenizer).encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment(shard, start, ids, parts)
                    start, size, ids, parts = start + size, 0, [], []
        if ids:
            yield segment(shard, start, ids, parts)

    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` in the whole sequence, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``."""
    segments = spark.read.parquet(path)
    # One row per shard, as many as the writer had partitions.
    sizes = sorted(tuple(r) for r in segments.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = dict(zip([s for s, _ in sizes], accumulate([0, *(n for _, n in sizes)])))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        *([("ids", pa.binary())] if with_ids else [])])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                codes = DirectCodes(row["chunks"], row["more"], row["ranks"])
                bounds = [0, *row["ends"]]
                ids = [codes.slice(a, b).tobytes() for a, b in zip(bounds, bounds[1:])]
                first = starts[row["shard"]] + row["start"]
                yield batch_of(schema, [row["doc_ids"], [first + a for a in bounds[:-1]], [len(x) // 4 for x in ids],
                                        [zlib.crc32(x) for x in ids], ids])

    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
