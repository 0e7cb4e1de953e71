"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample of at most ``sample_rows`` vectors; every row is then filed in its leaf. A
query goes through the tree best bin first: a priority queue holds the branches seen so far, and the one
whose centre is nearest comes next, so leaves appear in the order in which they promise neighbours. How
many leaves a query visits is calibrated: for a set of sampled queries the true neighbours are found by
brute force over all rows, and visits widen until they reach the share ``recall`` of them. Distances within
a leaf are exact.

Leaves and queries that crowd are divided into blocks, so a task holds a bounded number of rows whatever
their distribution. Of equal vectors only the first k + 1 are filed: the others can't be among the k nearest.

Vectors that are null, empty or zero, or that hold a null or a number that isn't finite, take no part.
Vectors of different lengths are no neighbours; each length has its own tree, or one leaf where the sample
has hardly any. With fewer than k candidates a query gets them all. Repeated rows count once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, hashed_sample, stored

BRANCHES = 16
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 4_000
CALIBRATION_QUERIES = 200


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the ``embedding`` in double precision of all rows that can be compared."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite).where(F.exists("embedding", lambda x: x != 0)).distinct()


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``, up to rounding."""
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres, and each point's nearest one; centres without points are dropped."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == c].mean(axis=0) for c in used])
    return centres, squared_distances(points, centres).argmin(axis=1)


class ClusterTree:
    """Centres of all nodes below the root, and for each node its children; a node without any is a leaf."""

    def __init__(self, sample: np.ndarray, leaf_points: int, first_leaf: int, rng: np.random.Generator):
        centres, self.children = [], [[]]
        pending = [(0, sample)]
        while pending:
            node, points = pending.pop()
            if len(points) <= max(leaf_points, BRANCHES):
                continue
            found, nearest = k_means(points, BRANCHES, rng)
            if len(found) == 1:
                continue
            for c, centre in enumerate(found):
                self.children[node].append(len(self.children))
                pending.append((len(self.children), points[nearest == c]))
                self.children.append([])
                centres.append(centre)
        self.centres = np.array(centres).reshape(len(centres), sample.shape[1])
        self.leaf = np.cumsum([not c for c in self.children]) - 1 + first_leaf
        self.n_leaves = sum(not c for c in self.children)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centres."""
        at = np.zeros(len(vectors), np.int64)
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                children = np.array(self.children[node])
                nearest = squared_distances(vectors[rows], self.centres[children - 1]).argmin(axis=1)
                pending += [(int(child), rows[nearest == c]) for c, child in enumerate(children)]
        return self.leaf[at]

    def visits(self, query_distances: list[float], most: int) -> list[int]:
        """The first ``most`` leaves, best bin first, for a query's distances to all centres."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (query_distances[child - 1], child))
            else:
                found.append(int(self.leaf[node]))
        return found


class Forest:
    """A tree for each length of vectors that the sample holds often enough."""

    def __init__(self, sample: pa.Array | pa.ChunkedArray, n_rows: int, leaf_rows: int, seed: int):
        lengths = np.array([len(v) for v in sample])
        leaf_points = math.ceil(leaf_rows * len(lengths) / max(n_rows, 1))
        self.trees, first_leaf, rng = {}, 0, np.random.default_rng(seed)
        for length in np.unique(lengths):
            tree = ClusterTree(matrix_of(sample.filter(pa.array(lengths == length))), leaf_points, first_leaf, rng)
            self.trees[int(length)] = tree
            first_leaf += tree.n_leaves
        self.n_leaves = first_leaf

    def _by_length(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        lengths = column.value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield int(length), rows, matrix_of(column.take(pa.array(rows)))

    def file(self, column: pa.Array) -> np.ndarray:
        """Each vector's leaf; those of a length without a tree share the leaf minus that length."""
        leaves = np.zeros(len(column), np.int64)
        for length, rows, vectors in self._by_length(column):
            leaves[rows] = self.trees[length].file(vectors) if length in self.trees else -length
        return leaves

    def visits(self, column: pa.Array, most: int) -> list[list[int]]:
        found = [[]] * len(column)
        for length, rows, vectors in self._by_length(column):
            tree = self.trees.get(length)
            for start in range(0, len(rows), 256):
                near = squared_distances(vectors[start:start + 256], tree.centres).tolist() if tree else [None] * 256
                for row, distances in zip(rows[start:start + 256], near):
                    found[row] = tree.visits(distances, most) if tree else [-length]
        return found


_NEAR = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int64())])


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, k: int) -> pa.RecordBatch:
    """For each query its ``k`` nearest of ``vectors`` with exact distances; equally near ones by smaller id."""
    found = []
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        rough = squared_distances(block, vectors)
        slack = 1e-9 * ((block * block).sum(axis=1) + (vectors * vectors).sum(axis=1).max(initial=0))
        within = np.partition(rough, k - 1, axis=1)[:, k - 1] + slack if len(ids) > k else np.full(len(block), np.inf)
        query, row = np.nonzero(rough <= within[:, None])
        exact = np.sqrt(((block[query] - vectors[row]) ** 2).sum(axis=1))
        order = np.lexsort((ids[row], exact, query))
        query, row, exact = query[order], row[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        first = rank < k
        found.append((query_ids[start + query[first]], ids[row[first]], exact[first], leaves[row[first]]))
    return batch_of(_NEAR, [np.concatenate(x) for x in zip(*found)] or [[]] * 4)


def _first(rows: DataFrame, key: str, n: int, *order) -> DataFrame:
    """The first ``n`` rows of each ``key`` with their ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def calibrated_visits(filed: DataFrame, sample: pa.Table, forest: Forest, k: int, recall: float) -> int:
    """The number of leaves that holds the share ``recall`` of the sampled queries' true neighbours."""
    sample = sample.slice(0, CALIBRATION_QUERIES)
    query_ids, embeddings = sample["vec_id"].to_numpy(), sample["embedding"].combine_chunks()
    by_length = {length: (query_ids[rows], vectors) for length, rows, vectors in forest._by_length(embeddings)}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, vectors in forest._by_length(batch["embedding"]):
                if length in by_length:
                    yield nearest_rows(*by_length[length], batch["vec_id"].to_numpy()[rows], vectors, batch["leaf"].to_numpy()[rows], k + 1)

    near = filed.mapInArrow(compared, "query long, vec_id long, score double, leaf long").where("query <> vec_id")
    true = _first(near, "query", k, "score", "vec_id").select("query", "leaf").collect()
    order = {q: {leaf: i for i, leaf in enumerate(found)} for q, found in zip(query_ids.tolist(), forest.visits(embeddings, forest.n_leaves + 1))}
    needed = sorted(order[q][leaf] + 1 for q, leaf in true)
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, leaf_rows: int = 500,
            sample_rows: int = 50_000, seed: int = 7) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``embeddings`` found nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query is no neighbour of its own id. ``score`` is the Euclidean distance.
    """
    rows = stored(_first(usable_vectors(embeddings), "embedding", k + 1, "vec_id").drop("rank"), "vectors")
    sample = hashed_sample(rows, "vec_id", sample_rows).toArrow()
    forest = Forest(sample["embedding"], rows.count(), leaf_rows, seed)
    filed_schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64())), ("leaf", pa.int64())])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(filed_schema, [batch["vec_id"], batch["embedding"], forest.file(batch["embedding"])])

    filed = stored(rows.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"), "filed-vectors")
    most = calibrated_visits(filed, sample, forest, k, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.visits(batch["embedding"], most)
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield batch_of(filed_schema, [batch["vec_id"].take(row), batch["embedding"].take(row), [leaf for x in found for leaf in x]])

    asked = stored(usable_vectors(queries), "queries")
    probes = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding"), "probes")
    visits = stored(probes.mapInArrow(visit, "vec_id long, embedding array<double>, leaf long"), "visits")

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row for each leaf of a forest whose size the sample bounds.
    cells = F.broadcast(blocks(filed, BLOCK_ROWS, "blocks").join(blocks(visits, BLOCK_QUERIES, "parts"), "leaf"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int").alias(n[:-1])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(n[:-1])
    cell = ["leaf", "block", "part"]
    left = filed.join(cells, "leaf").select("vec_id", "embedding", "leaf", own("blocks"), every("parts"))
    right = visits.join(cells, "leaf").select("vec_id", "embedding", "leaf", every("blocks"), own("parts"))

    def compare(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return _NEAR.empty_table()
        return pa.Table.from_batches([nearest_rows(queries["vec_id"].to_numpy(), matrix_of(queries["embedding"]), vectors["vec_id"].to_numpy(),
                                                   matrix_of(vectors["embedding"]), vectors["leaf"].to_numpy(), k + 1)])

    near = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "query long, vec_id long, score double, leaf long")
    found = stored(_first(near, "query", k + 1, "score", "vec_id").select("query", "vec_id", "score"), "near-vectors")
    named = asked.withColumnRenamed("vec_id", "query_id").join(probes.withColumnRenamed("vec_id", "query"), "embedding").select("query_id", "query")
    return _first(named.join(found, "query").where("query_id <> vec_id"), "query_id", k, "score", "vec_id").select("query_id", "rank", "vec_id", "score")
