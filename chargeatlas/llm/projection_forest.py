"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the unit vectors at the median of a random direction, again and again; vectors close to
a split go to both sides, so near neighbours are seldom parted, and several trees make up for the rest.
Rows are compared only within a leaf and label, by cosine in double precision. Leaves pass on link counts
and a spanning set of links, never all pairs; a pair that meets in several leaves counts in the first.

The trees are fitted on a sample of at most ``sample_rows`` vectors; every row is then sent through them.
Exact copies are compared once. Vectors of different lengths never link; each length has its own trees, or a
single leaf where the sample has none of it. Vectors that are null or zero or that hold a null or a non-finite
number, and rows without a label, link with nothing. Labels can be of any type.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chargeatlas.llm.common import batch_of, hashed_sample, stored
from chargeatlas.llm.components import components


class ProjectionTree:
    """Nodes in heap order; node i has the children 2 i + 1 and 2 i + 2."""

    def __init__(self, sample: np.ndarray, depth: int, overlap: float, rng: np.random.Generator):
        self.depth, self.overlap = depth, overlap
        self.directions = rng.standard_normal((2 ** depth - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.medians = np.zeros(len(self.directions))
        parts = {0: np.arange(len(sample))}
        for node, direction in enumerate(self.directions):
            rows = parts.pop(node)
            at = sample[rows] @ direction
            self.medians[node] = np.median(at) if len(rows) else 0.0
            parts[2 * node + 1], parts[2 * node + 2] = rows[at <= self.medians[node]], rows[at > self.medians[node]]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they fall into, one entry per row and leaf."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            at = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.medians[nodes]
            low, high = at <= self.overlap, at > -self.overlap
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2])
        return rows, nodes - (2 ** self.depth - 1)


def _compare(leaf: int, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, leaves: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Links that ``leaf`` is the first to hold: their number per row, and for each row the first row of its group."""
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), 1024):
        i, j = np.nonzero(vectors[start:start + 1024] @ vectors[start:].T >= cosine)
        i, j = i + start, j + start
        i, j = i[i < j], j[i < j]
        met = np.zeros(len(i), bool)
        for column in leaves.T:
            met |= ((column[i] >= 0) & (column[i] < leaf))[:] & (leaves[j] == column[i][:, None]).any(axis=1)
        i, j = i[~met], j[~met]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while (apart := root[i] != root[j]).any():
            a, b = root[i[apart]], root[j[apart]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], schema=_LINKS_ARROW)


_LINKS_ARROW = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def near_vectors(embeddings: DataFrame, cosine: float = 0.98, trees: int = 6, leaf_rows: int = 1000,
                 sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``)."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_vec"), F.count("*").alias("copies")), "vectors")
    sample = hashed_sample(distinct, "first_vec", sample_rows).select("embedding").toPandas()["embedding"]
    none = F.lit(0).cast("long")
    if not len(sample):
        return rows.select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    largest = {r["size"]: r["n"] for r in distinct.groupBy("label", F.size("embedding").alias("size")).count()
               .groupBy("size").agg(F.max("count").alias("n")).where(F.col("n") > leaf_rows).collect()}
    rng = np.random.default_rng(seed)
    lengths = np.array([len(v) for v in sample])

    def grow(size: int) -> list[ProjectionTree]:
        """The trees for vectors of one length; one leaf is enough for few of them."""
        points = np.stack(list(sample[lengths == size]))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        depth = max(0, int(np.ceil(np.log2(max(1, min(largest.get(size, 0) / leaf_rows, len(points) / 16))))))
        overlap = np.sqrt(2 - 2 * cosine) / np.sqrt(size)  # the usual gap between two linked vectors along a random direction
        return [ProjectionTree(points, depth, overlap, rng) for _ in range(trees if depth else 1)]

    forests = {int(size): grow(size) for size in np.unique(lengths)}
    label_type = distinct.schema["label"].dataType
    filed_schema = pa.schema([("size", pa.int32()), ("leaf", pa.int64()), ("label", to_arrow_type(label_type)), ("first_vec", pa.int64()),
                              ("copies", pa.int64()), ("leaves", pa.list_(pa.int64())), ("unit", pa.list_(pa.float64()))])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                batch = whole.take(pa.array(np.flatnonzero(sizes == size)))
                forest = forests.get(size) or [ProjectionTree(np.empty((0, size)), 0, 0.0, np.random.default_rng(seed))]
                unit = batch["embedding"].flatten().to_numpy().reshape(-1, size)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                found = [(r, n + (t << tree.depth)) for t, tree in enumerate(forest) for r, n in [tree.leaves(unit)]]
                row, leaf = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(row, kind="stable")
                row, leaf = row[order], leaf[order]
                all_leaves = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(unit) + 1)).astype(np.int32), leaf)
                row = pa.array(row)
                vectors = pa.ListArray.from_arrays(np.arange(0, unit.size + 1, size, dtype=np.int32), unit.ravel())
                yield batch_of(filed_schema, [[size] * len(leaf), pa.array(leaf), *(batch[c].take(row) for c in ("label", "first_vec", "copies")),
                                              all_leaves.take(row), vectors.take(row)])

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        leaves = [x.as_py() for x in group["leaves"]]
        padded = np.full((len(leaves), max(map(len, leaves))), -1, np.int64)
        for i, x in enumerate(leaves):
            padded[i, :len(x)] = x
        unit = group["unit"].combine_chunks().flatten().to_numpy().reshape(len(leaves), -1)
        return pa.Table.from_batches([_compare(key[1].as_py(), group["first_vec"].to_numpy(), unit, group["copies"].to_numpy(), padded, cosine)])

    filed = distinct.mapInArrow(file, f"size int, leaf long, label {label_type.simpleString()}, first_vec long, copies long, "
                                      "leaves array<long>, unit array<double>")
    links = stored(filed.groupBy("size", "leaf", "label").applyInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first_vec")
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("first_vec", "component")
    classes = stored(distinct.join(counts, "first_vec", "left").join(groups, "first_vec", "left").select(
        "label", "embedding", (F.coalesce("links", none) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_vec").alias("component_id")), "vector-classes")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", none).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
