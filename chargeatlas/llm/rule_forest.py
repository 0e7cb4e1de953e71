"""Quality rules, and an isolation forest over their statistics.

Two fixed rules come first: too few words, or too many words in repeated three-word windows. The forest
then judges what a rule per statistic can't see. Each tree splits a small random sample of good documents at
random values; documents that leave the crowd after few splits are unusual. The threshold on the mean path
is calibrated on labelled rows: the one that finds most bad documents while it drops at most
``max_good_lost`` of the good.

Null and empty texts have no words and fail the first rule. Without labels of both kinds only the fixed
rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, hashed_sample, stored, whole_texts
from chargeatlas.llm.text_statistics import TextStatistics, text_statistics

BINS = 2000


class IsolationForest:
    """Random trees over ``crowd``, ``rows_per_tree`` rows each, split anywhere in the range of ``everything``.

    Splits may fall outside the crowd, so that a document far from it is alone at once.
    """

    def __init__(self, crowd: np.ndarray, everything: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(rows_per_tree, 2)))) + 4
        nodes = 2 ** (self.depth + 1) - 1
        self.feature, self.value = np.zeros((trees, nodes), np.int16), np.full((trees, nodes), np.nan, np.float32)
        self.length = np.zeros((trees, nodes), np.float32)
        for t in range(trees):
            rows = crowd[rng.choice(len(crowd), min(rows_per_tree, len(crowd)), replace=False)]
            todo = [(0, 0, rows, everything.min(axis=0), everything.max(axis=0))]
            while todo:
                node, level, rows, low, high = todo.pop()
                self.length[t, node] = level + self.usual_path(len(rows))
                wide = np.flatnonzero(high > low)
                if level < self.depth and len(rows) > 1 and len(wide):
                    f = self.feature[t, node] = rng.choice(wide)
                    v = self.value[t, node] = np.float32(rng.uniform(low[f], high[f]))
                    below, above = high.copy(), low.copy()
                    below[f] = above[f] = v
                    todo.append((2 * node + 1, level + 1, rows[rows[:, f] <= v], low, below))
                    todo.append((2 * node + 2, level + 1, rows[rows[:, f] > v], above, high))
        self.usual = self.usual_path(min(rows_per_tree, len(crowd))) or 1.0

    @staticmethod
    def usual_path(n: int) -> float:
        """Mean path of an unsuccessful search in a random tree of ``n`` rows."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                v = value[node]
                node = np.where(np.isnan(v), node, 2 * node + 1 + (rows[every, feature[node]] > v))
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text."""
    names = TextStatistics._fields
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in names)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(names))
            yield batch_of(schema, [batch["doc_id"], *rows.T])

    return whole_texts(docs).mapInArrow(count, ", ".join(f"{n} long" for n in schema.names))


def _shares(batch: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest sees: each statistic relative to the text's size."""
    words, chars = np.maximum(batch["n_words"], 1), np.maximum(batch["word_chars"], 1)
    return np.column_stack([
        np.minimum(batch["word_chars"] / words, 20), np.sqrt(np.minimum(batch["n_symbols"] / words, 1)), batch["n_dup_lines"] / np.maximum(batch["n_lines"], 1),
        batch["n_repeat_words"] / words, batch["n_upper"] / chars, np.sqrt(np.minimum(batch["n_marks"] / words, 1))])


def judge(docs: DataFrame, labels: DataFrame, trees: int = 100, rows_per_tree: int = 256, min_words: int = 50,
          max_repeated: float = 0.5, max_good_lost: float = 0.002, seed: int = 11) -> DataFrame:
    """Per document its statistics, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The trees see at most ``trees * rows_per_tree``
    good documents and as many of all, chosen by a hash of their id; the threshold uses all labelled rows.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counts = stored(rule_statistics(docs).withColumn("base_failed", failed), "statistics")
    quality = labels.where("quality in (0, 1)").select("doc_id", "quality")
    good = counts.where("not base_failed").join(quality.where("quality = 1"), "doc_id", "left_semi")
    crowd, everything = (_shares({c: pdf[c].to_numpy() for c in TextStatistics._fields}) for pdf in (
        hashed_sample(part, "doc_id", trees * rows_per_tree).toPandas() for part in (good, counts.where("not base_failed"))))
    if not len(crowd):
        return counts.withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    forest = IsolationForest(crowd, everything, trees, rows_per_tree, seed)
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in TextStatistics._fields), ("base_failed", pa.bool_()),
                        ("anomaly", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _shares({c: batch[c].to_numpy() for c in TextStatistics._fields})
            yield batch_of(schema, [*(batch[c] for c in schema.names[:-1]), forest.anomaly(rows)])

    scored = stored(counts.mapInArrow(score, ", ".join(
        f"{f.name} {'boolean' if f.name == 'base_failed' else 'double' if f.name == 'anomaly' else 'long'}" for f in schema)), "anomalies")
    # At most two rows per bin.
    known = scored.where("not base_failed").join(quality, "doc_id")
    bins = np.zeros((2, BINS + 1), np.int64)
    for r in known.groupBy("quality", F.floor(F.col("anomaly") * BINS).alias("bin")).count().collect():
        bins[r["quality"], r["bin"]] += r["count"]
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < _threshold(*bins, max_good_lost)))


def _threshold(bad: np.ndarray, good: np.ndarray, max_good_lost: float) -> float:
    """The lowest anomaly at and above which few enough good rows lie; 2 if rows of a kind are missing."""
    if not bad.sum() or not good.sum():
        return 2.0
    lost = np.cumsum(good[::-1])[::-1] / good.sum()
    return float(np.argmax(lost <= max_good_lost)) / BINS if (lost <= max_good_lost).any() else 2.0
