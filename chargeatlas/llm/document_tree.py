"""Ranked lexical search of a query set over all documents, through trees of frequent terms.

A document is reduced to the terms that some item asks for, in order of falling document frequency, so
that documents which start with the same frequent terms share a path of a trie. A subtree knows how often
each of its terms occurs in one document at most and its smallest length factor; both together bound the
score that any of its documents can reach. The search goes down the trie depth-first and leaves a subtree
out for each item that already has enough documents above the bound. It goes on for all items of a block
at once: an item that needs a subtree takes part, the others don't.

A tree holds one batch of documents, and the best documents found so far carry over to a task's next tree,
so a task passes on no more than ``top`` rows an item. Items are taken in blocks whose weights fit in memory.

Texts are read whole; a null text has no term. Every row of the documents is a document of its own. Rows of
the items that share an ``item_id`` are one item with the terms of them all. An item without a term that
some document holds has no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, stored, whole_texts

BLOCK_ITEMS = 500
BLOCK_TERMS = 20_000
LEAF_DOCS = 64
LENGTH_SHARE = 50  # per cent of the length factor that depends on a document's length

_UPPER = bytes(range(65, 91))
_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = bytes.maketrans(_UPPER + _BREAKS, _UPPER.lower() + b" " * len(_BREAKS))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_FOLD).split()


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def saturation(tf: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences are worth: rises with ``tf``, falls with the length factor."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * length_factor)


class Best:
    """The best documents of each item so far: highest score first, then the smallest document."""

    def __init__(self, n_items: int, top: int):
        self.scores = np.zeros((n_items, top), np.int64)
        self.docs = np.full((n_items, top), np.iinfo(np.int64).max)

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``items`` and a column for each of ``docs``."""
        better = scores.max(axis=1) >= np.maximum(self.scores[items, -1], 1)
        items, scores = items[better], scores[better]
        all_scores = np.concatenate([self.scores[items], scores], axis=1)
        all_docs = np.concatenate([self.docs[items], np.broadcast_to(docs, scores.shape)], axis=1)
        order = np.lexsort((all_docs, -all_scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(all_scores, order, axis=1)
        self.docs[items] = np.take_along_axis(all_docs, order, axis=1)


class DocumentTree:
    """A trie over documents' term lists; a node is a range of the documents in the order of their lists.

    ``lists`` are the documents' terms, numbered by falling document frequency and ascending in each list.
    """

    def __init__(self, docs: np.ndarray, factors: np.ndarray, lists: list[np.ndarray], counts: list[np.ndarray]):
        keys = [x.astype(">u4").tobytes() for x in lists]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.keys = [keys[i] for i in order]
        self.docs, self.factors = docs[order], factors[order]
        self.starts = np.cumsum([0, *(len(lists[i]) for i in order)])
        self.terms = np.concatenate([lists[i] for i in order])
        self.tf = np.concatenate([counts[i] for i in order])

    def children(self, start: int, end: int) -> list[tuple[int, int]]:
        """Ranges of the subtrees where the lists part; small neighbours stay together. None for a leaf, which
        holds fewer than two times ``LEAF_DOCS`` documents unless all have the same terms."""
        first, last = self.keys[start], self.keys[end - 1]
        if end - start <= LEAF_DOCS or first == last:
            return []
        shared = next((i for i in range(0, len(first), 4) if first[i:i + 4] != last[i:i + 4]), len(first)) // 4
        at = self.starts[start:end] + shared
        next_term = np.where(at < self.starts[start + 1:end + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts, found = np.flatnonzero(np.diff(next_term)) + start + 1, [start]
        for cut, following in zip(cuts, [*cuts[1:], end]):
            if cut - found[-1] >= LEAF_DOCS or following - cut >= LEAF_DOCS:
                found.append(int(cut))
        return list(zip(found, [*found[1:], end])) if len(found) > 1 else []

    def bounds(self, start: int, end: int, weights: np.ndarray) -> np.ndarray:
        """For each column of ``weights`` (terms by items) the score that no document of the range exceeds."""
        span = slice(self.starts[start], self.starts[end])
        most = np.zeros(len(weights), np.int64)
        np.maximum.at(most, self.terms[span], self.tf[span])
        present = np.flatnonzero(most)
        return saturation(most[present], self.factors[start:end].min()).astype(weights.dtype) @ weights[present]

    def scores(self, start: int, end: int, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the range's documents, a row for each item."""
        span, rows = slice(self.starts[start], self.starts[end]), np.arange(end - start)
        row = np.repeat(rows, np.diff(self.starts[start:end + 1]))
        present, column = np.unique(self.terms[span], return_inverse=True)
        worth = np.zeros((len(rows), len(present)), weights.dtype)
        worth[row, column] = saturation(self.tf[span], self.factors[start:end][row])
        return (worth @ weights[present]).T.astype(np.int64)

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Brings ``best`` up to date with this tree's documents."""
        everything = (0, len(self.docs))
        pending = [(everything, self.bounds(*everything, weights), len(self.docs))]
        while pending:
            (start, end), bounds, bounded = pending.pop()
            items = np.flatnonzero(bounds >= np.maximum(best.scores[:, -1], 1))
            if not len(items):
                continue
            below = []
            for child in self.children(start, end):
                size = child[1] - child[0]
                # A subtree that holds nearly all of what the last bound was for keeps that bound.
                below.append((child, bounds, bounded) if size > 0.75 * bounded else (child, self.bounds(*child, weights), size))
            if below:
                pending += sorted(below, key=lambda node: node[1].sum())
            else:
                best.add(items, self.docs[start:end], self.scores(start, end, weights if len(items) == weights.shape[1] else weights[:, items]))


_ASKED = pa.schema([("item", pa.int64()), ("term", pa.binary())])
_VECTORS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def restricted_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms, and those terms that ``known`` numbers with how often each occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                term, count = np.unique(np.array([known[w] for w in words if w in known], np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                counts.append(count.astype(np.int32))
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (terms, counts)] if terms else [[], []]
            yield batch_of(_VECTORS, [batch["doc_id"], sizes, *lists])

    return whole_texts(docs).mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, asked: list[tuple[int, bytes]], top: int) -> DataFrame:
    """``item``, ``doc_id``, ``score``: the best documents of each task for items given as (item, term) pairs."""
    known = {term: i for i, term in enumerate(sorted({term for _, term in asked}))}
    vectors = stored(restricted_vectors(docs, known), "term-vectors")
    n_docs, length = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n

    place = np.empty(len(known), np.int64)  # the most frequent term comes first
    place[np.argsort(-holding, kind="stable")] = np.arange(len(known))
    items = sorted({item for item, _ in asked})
    column = {item: i for i, item in enumerate(items)}
    weights = np.zeros((len(known), len(items)), np.int64)
    for item, term in asked:
        weights[place[known[term]], column[item]] = term_weight(n_docs, int(holding[known[term]]))
    if weights.sum(axis=0).max() * 1_000_000 < 2 ** 53:  # then doubles hold all scores exactly, and multiply faster
        weights = weights.astype(np.float64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), top)
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = batch["terms"].offsets.to_numpy()[1:-1] - batch["terms"].offsets[0].as_py()
            terms, counts = place[batch["terms"].flatten().to_numpy()], batch["counts"].flatten().to_numpy().astype(np.int64)
            order = np.lexsort((terms, np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))))
            factors = 100 - LENGTH_SHARE + LENGTH_SHARE * batch["n_terms"].to_numpy() * n_docs // length
            DocumentTree(batch["doc_id"].to_numpy(), factors, np.split(terms[order], ends), np.split(counts[order], ends)).search(weights, best)
        item, rank = np.nonzero(best.scores)
        yield batch_of(_FOUND, [np.array(items)[item], best.docs[item, rank], best.scores[item, rank]])

    return vectors.where(F.size("terms") > 0).mapInArrow(searched, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item (``item_id``, ``text``) its ``top`` best documents."""
    names = stored(items.select("item_id").distinct().select(F.monotonically_increasing_id().alias("item"), "item_id"), "items")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, t) for i, text in zip(batch["item"].to_pylist(), batch["text"]) for t in set(terms_of(text.as_py()))]
            yield batch_of(_ASKED, list(zip(*pairs)) or [[], []])

    texts = items.where("text is not null").join(names, items["item_id"].eqNullSafe(names["item_id"])).select("item", "text")
    asked = stored(texts.mapInArrow(split, "item long, term binary").distinct(), "item-terms")
    n_blocks = max(math.ceil(names.count() / BLOCK_ITEMS), math.ceil(asked.count() / BLOCK_TERMS), 1)
    blocks = (asked.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b).collect() for b in range(n_blocks))
    found = [_search_block(docs, [(i, bytes(t)) for i, t in block], top) for block in blocks if block]
    none = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    found = stored(reduce(DataFrame.unionByName, found, none), "found")

    def best(rows: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # First within parts of an item, so that no task gets the rows that all tasks found for it.
    first = best(found, "item", F.pmod(F.xxhash64("doc_id"), F.lit(32))).drop("rank")
    return best(first, "item").join(names, "item").select("item_id", "rank", "doc_id", "score")
