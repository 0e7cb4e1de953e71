"""A document classifier trained without hand labels for its classes: weak labellers, then a linear scorer.

Several rough labellers vote *reject*, *keep* or nothing on each document. Expectation-maximisation over the
counts of all vote patterns estimates how often each labeller is right, and so the probability that a
document with a given pattern should go. These probabilities train a logistic scorer on hashed word stems
and statistics, which also judges documents on which no labeller votes.

One labeller looks for abusive language. Its stems are found, not listed: stems that occur almost only in
documents labelled toxic. Only this search reads labels, from at most ``labelled_rows`` rows.

Null and empty texts get no reject vote and are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, hashed_sample, stored, whole_texts
from chargeatlas.llm.text_statistics import text_statistics

SLOTS = 1 << 16
STEM = 4
_LETTERS = re.compile(r"[^\W\d_]+")

REJECT, KEEP, ABSTAIN = 1, 0, 2


def stems(text: str) -> Counter:
    """First letters of each word in lower case, with their counts."""
    return Counter([w[:STEM] for w in _LETTERS.findall(text.lower())])


def votes(text: str, found: Counter, abusive: frozenset[str]) -> tuple[list[int], list[str]]:
    """One vote per labeller, and the statistics behind them as features."""
    s = text_statistics(text)
    words, chars = max(s.n_words, 1), max(s.word_chars, 1)
    repeated, symbols, capitals = s.n_repeat_words / words, s.n_symbols / words, s.n_upper / chars
    marks, fresh, insults = s.n_marks / words, s.n_distinct / words, sum(found[a] for a in abusive & found.keys())
    long_enough = s.n_words >= 20
    bad = [
        long_enough and repeated > 0.4,
        long_enough and fresh < 0.1,
        s.n_dup_lines > 0.3 * s.n_lines > 0.9,
        symbols > 0.2,
        marks > 0.2,
        long_enough and capitals > 0.4,
        insults >= 2,
        insults >= 1 and insults > 0.01 * words,
    ]
    plain = s.n_words > 0 and (repeated < 0.2 or not long_enough) and symbols < 0.05 and marks < 0.05 and (capitals < 0.2 or not long_enough) and not insults
    given = [*(REJECT if b else ABSTAIN for b in bad), KEEP if plain else ABSTAIN]
    shares = {"repeated": repeated, "symbols": symbols, "capitals": capitals, "marks": marks, "fresh": fresh, "insults": min(insults, 4) / 4}
    return given, [f"{k}={min(int(10 * v), 10)}" for k, v in shares.items()]


def features(found: Counter, shares: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers and their values: stems share a weight of 1, each statistic has 1 of its own."""
    hashed = [zlib.crc32(x.encode("utf-8", "replace")) % SLOTS for x in [*found, *shares]]
    return np.array(hashed, np.int32), np.repeat(np.float32([1 / np.sqrt(max(len(found), 1)), 1]), [len(found), len(shares)])


class VoteModel:
    """Expectation-maximisation on counts of vote patterns; both classes count as equally likely beforehand.

    ``accuracy`` is how often a labeller's votes are right, starting from ``start`` held by ``held`` votes.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 50, start: float = 0.9, held: float = 10.0):
        rejects, keeps = patterns == REJECT, patterns == KEEP
        self.accuracy = np.full(patterns.shape[1], start)
        for _ in range(rounds):
            weight = np.log(self.accuracy / (1 - self.accuracy))
            self.reject = 1 / (1 + np.exp(np.clip((keeps - 1.0 * rejects) @ weight, -50, 50)))
            right = counts @ (rejects * self.reject[:, None] + keeps * (1 - self.reject[:, None])) + held * start
            self.accuracy = np.clip(right / (counts @ (rejects | keeps) + held), 0.05, 0.99)


def fit_scorer(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, rounds: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression on hashed features, given as the entries of a sparse matrix."""
    n = len(target)
    weights, bias = np.zeros(SLOTS), 0.0
    squares = np.full(SLOTS, 1e-8)
    for _ in range(rounds):
        score = bias + np.bincount(rows, values * weights[columns], n)
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - target
        slope = np.bincount(columns, error[rows] * values, SLOTS) / n + 1e-6 * weights
        squares += slope ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.mean()
    return bias, weights


def _abusive_stems(docs: DataFrame, labels: DataFrame, labelled_rows: int) -> frozenset[str]:
    """Stems with at least 95 % of their labelled documents toxic, and at least 5 of them."""
    chosen = hashed_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id", labelled_rows)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen[toxic].update(stems(text.as_py()).keys())
            for toxic, counts in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()),
                                                  pa.array(list(counts.values()), pa.int64())], names=["stem", "toxic", "n"])

    # At most labelled_rows ids, so texts stay where they are read.
    known = whole_texts(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(emit, "stem string, toxic int, n long")
    by_stem = known.groupBy("stem").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all"))
    # A stem counts in 5 of the sampled documents at least, so the sample bounds the list.
    return frozenset(r["stem"] for r in by_stem.where("bad >= 5 and bad >= 0.95 * all").select("stem").collect())


def classify(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, training_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``reject_score`` (log-odds) and ``kept`` for each document.

    ``labels`` has ``doc_id`` and ``toxic``. The scorer trains on at most ``training_rows`` documents, chosen by
    a hash of their id; votes are counted over all documents.
    """
    abusive = _abusive_stems(docs, labels, labelled_rows)
    texts = whole_texts(docs)
    voted_schema = pa.schema([("doc_id", pa.int64()), ("pattern", pa.string())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = ["".join(map(str, votes(t, stems(t), abusive)[0])) for t in batch["text"].to_pylist()]
            yield batch_of(voted_schema, [batch["doc_id"], given])

    voted = stored(texts.mapInArrow(vote, "doc_id long, pattern string"), "votes")
    # At most 3 to the number of labellers.
    counted = voted.groupBy("pattern").count().collect()
    if not counted:
        return docs.select("doc_id", F.lit(0.0).alias("reject_score"), F.lit(True).alias("kept"))
    model = VoteModel(np.array([[int(v) for v in r["pattern"]] for r in counted]), np.array([r["count"] for r in counted], float))
    reject = {r["pattern"]: p for r, p in zip(counted, model.reject.tolist())}

    training = hashed_sample(voted, "doc_id", training_rows)
    featured_schema = pa.schema([("pattern", pa.string()), ("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])

    def featured(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = stems(text)
        return features(found, votes(text, found, abusive)[1])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [featured(t) for t in batch["text"].to_pylist()]
            yield batch_of(featured_schema, [batch["pattern"], [r[0] for r in rows], [r[1] for r in rows]])

    def fit(sample: pa.Table) -> pa.Table:
        columns = sample["columns"].combine_chunks()
        rows = np.repeat(np.arange(len(sample)), columns.value_lengths().to_numpy())
        target = np.array([reject[p] for p in sample["pattern"].to_pylist()])
        bias, weights = fit_scorer(rows, columns.flatten().to_numpy(), sample["values"].combine_chunks().flatten().to_numpy(), target)
        return pa.table({"bias": [bias], "weights": [weights.tobytes()]})

    # At most training_rows documents, so one task can fit them; only the weights come back.
    sample = texts.join(F.broadcast(training), "doc_id").mapInArrow(describe, "pattern string, columns array<int>, values array<float>")
    bias, weights = sample.groupBy().applyInArrow(fit, "bias double, weights binary").first()
    weights = np.frombuffer(weights)
    scored_schema = pa.schema([("doc_id", pa.int64()), ("reject_score", pa.float64()), ("kept", pa.bool_())])

    def log_odds(columns: np.ndarray, values: np.ndarray) -> float:
        return float(bias + values @ weights[columns])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([log_odds(*featured(t)) if t.strip() else -1.0 for t in batch["text"].to_pylist()])
            yield batch_of(scored_schema, [batch["doc_id"], found, found <= 0])

    return texts.mapInArrow(score, "doc_id long, reject_score double, kept boolean")
