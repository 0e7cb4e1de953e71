"""Near-duplicate documents by SimHash fingerprints, compared through tables of distances to pivots.

A document's fingerprint is the bitwise majority of its word shingles' 64-bit hashes. Two fingerprints
link if they differ in at most ``max_bits`` bits. They are then equal in some whole blocks of bits
(more blocks than may hold a difference), so each fingerprint is filed once under every choice of blocks
and compared only within a file. There, each fingerprint has a row of Hamming distances to fixed pivots;
by the triangle inequality a pair whose rows differ by more than ``max_bits`` anywhere can't link. The
survivors are verified bit by bit. A file passes on a spanning set of its links, never all pairs.

A null text counts as empty. Texts without a word have fingerprint 0, which links like any other; texts
shorter than a shingle have one shingle, their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, stored, whole_texts
from chargeatlas.llm.components import components

SEED = 42
N_PIVOTS = 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text; letters A-Z count as lower case, words end at ASCII white space."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts[at:at + 100_000], last[at:at + 100_000])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield batch_of(schema, [batch["doc_id"], found.view(np.int64)])

    return whole_texts(docs).mapInArrow(hashed, "doc_id long, bits long")


def file_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks under whose values to file ``n`` fingerprints, so that each linked pair shares a file.

    With ``max_bits`` + k blocks, k blocks are free of differences; k grows until files stay short.
    """
    for free in range(2, 65 - max_bits):
        blocks = max_bits + free
        cuts = [64 * i // blocks for i in range(blocks + 1)]
        if free * (64 // blocks) >= np.log2(max(n, 2)) or free == 4:
            parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
            return [sum(chosen) for chosen in combinations(parts, free)]
    return [ALL_BITS]


def pivots() -> np.ndarray:
    """The reference fingerprints."""
    return np.array([xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(N_PIVOTS)], np.uint64)


def linked_groups(bits: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Positions of each connected group of two or more among distinct fingerprints."""
    table = np.bitwise_count(bits[:, None] ^ pivots()).astype(np.int8)
    left = np.arange(len(bits))
    while len(left) > 1:
        group, left = [left[0]], left[1:]
        for member in group:
            near = left[np.abs(table[left] - table[member]).max(axis=1, initial=0) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[member]) <= max_bits]
            if len(near):
                group.extend(near)
                left = np.setdiff1d(left, near, assume_unique=True)
        if len(group) > 1:
            yield np.array(group)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (columns ``bits``, ``first_doc``)."""
    masks = file_masks(distinct.count(), max_bits)
    files = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("value"))
        for i, m in enumerate(masks)]))
    filed = (distinct.select(files.alias("file"), "bits", "first_doc").select("file.mask", "file.value", "bits", "first_doc")
             .repartition("mask", "value").sortWithinPartitions("mask", "value"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 4), np.int64)
        for batch in batches:  # the last file of a batch may go on in the next
            kept = np.concatenate([kept, np.column_stack([batch[c].to_numpy() for c in ("mask", "value", "bits", "first_doc")])])
            new_file = np.flatnonzero((kept[1:, :2] != kept[:-1, :2]).any(axis=1))
            last = int(new_file[-1]) + 1 if len(new_file) else 0
            yield from links(kept[:last])
            kept = kept[last:]
        yield from links(kept)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        bounds = np.flatnonzero(np.concatenate([[True], ~same, [True]]))
        found = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                docs = rows[start:end, 3]
                for group in linked_groups(rows[start:end, 2].astype(np.uint64), max_bits):
                    members = docs[group]
                    found.append(np.column_stack([np.full(len(members) - 1, members.min()), members[members != members.min()]]))
        if found:
            yield batch_of(schema, np.concatenate(found).T)

    return filed.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document reachable by links."""
    hashed = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = components(near_links(distinct, max_bits)).toDF("first_doc", "component")
    classes = stored(distinct.join(groups, "first_doc", "left").select(
        "bits", F.coalesce("component", "first_doc").alias("component_id")), "fingerprint-classes")
    return hashed.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
