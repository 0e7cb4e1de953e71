"""Spelling variants: words one edit apart, found through a dictionary of trie-node pairs.

Every prefix of a word is a node of a trie, every suffix a node of the trie of reversed words, and each
node has a number. A word without its i-th character is the pair (node of the prefix before it, node of the
suffix after it); a word as it is, cut anywhere, is a pair too. Two words that share a pair with a skipped
character differ in that character alone, and a word whose cut pair equals another's skipped pair lacks
that one character. Words meet in a join on two integers, without any text being compared.

A pair has at most one word for each letter of the alphabet and one more, so groups stay short whatever
the number of words. Work grows with a word's length and not with its square. Numbers of nodes are exact:
words are numbered in sorted order, and parts of that order know the last word of each part before them.

Words come from whole texts; a null text has none. Every row of the documents counts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import batch_of, stored, whole_texts

LETTERS = "A-Za-zÀ-ÿ"
_FOLD = {c: c + 32 for c in range(65, 91)}
CUT, SKIPPED, SKIPPED_AGAIN = 0, 1, 2  # "again": skipping the character before gives the same text


def damaged(doc_id: int, word: str, every: int) -> str:
    """``word``, or for one in ``every`` pairs of document and word, the word without one of its characters."""
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    at = h % len(word)
    return word if h % every else word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, typo_every: int | None = None) -> DataFrame:
    """``word`` and how often it occurs (``n``), for words of ``min_length`` or more that occur ``min_count`` times.

    With ``typo_every`` one in so many pairs of document and word loses a character first, which plants
    variants with known roots.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = Counter()
                for run, n in Counter(runs.findall(text.as_py())).items():
                    found[run.lower() if run.isascii() else run.translate(_FOLD)] += n
                if typo_every:
                    for word, n in found.items():
                        total[damaged(doc_id, word, typo_every)] += n
                else:
                    total.update(found)
            words = [w for w in total if len(w) >= min_length]
            yield batch_of(schema, [words, [total[w] for w in words]])

    counts = whole_texts(docs).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def shared_length(a: str, b: str) -> int:
    """The length of the longest common prefix."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


class TrieParts:
    """Numbers the trie nodes of sorted words that are cut into parts.

    A node that reaches beyond the end of its part lies on the path of the part's last word. It is named
    after the first part that has it and its depth, which every part can tell from the last words alone.
    """

    def __init__(self, last_words: dict[int, str]):
        self.before, self.paths, previous = {}, {None: ("", [0])}, None
        for part, word in sorted(last_words.items()):
            old_word, old = self.paths[previous]
            shared = shared_length(old_word, word)
            self.paths[part] = word, old[:shared + 1] + [(part + 1 << 40) + i for i in range(shared + 1, len(word) + 1)]
            self.before[part], previous = previous, part

    def numbering(self, part: int) -> Callable[[str], list[int]]:
        """A function to call with the part's words in order: the nodes of all prefixes of a word, the empty one first."""
        known = [self.paths[self.before[part]], self.paths[part]]
        fresh, previous, nodes = (part + 1 << 40) + len(known[1][0]) + 1, "", [0]

        def path_of(word: str) -> list[int]:
            nonlocal fresh, previous, nodes
            path = nodes[:shared_length(previous, word) + 1]
            for end, end_path in known:
                path += end_path[len(path):shared_length(end, word) + 1]
            new = len(word) + 1 - len(path)
            path += range(fresh, fresh + new)
            fresh, previous, nodes = fresh + new, word, path
            return path

        return path_of


def with_nodes(words: DataFrame, spelled: str, nodes: str) -> DataFrame:
    """Adds ``nodes``, the trie nodes of all prefixes of the column ``spelled``, and ``place``, the word's sorted place."""
    ranged = stored(words.repartitionByRange(spelled).withColumn("part", F.spark_partition_id()), "sorted-words")
    parts = TrieParts({r.part: r.last for r in ranged.groupBy("part").agg(F.max(spelled).alias("last")).collect()})
    kept = [c for c in words.columns if c not in (nodes, "place")]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path_of, seen = None, None, 0
        for batch in batches:
            paths, places = [], []
            for own, word in zip(batch["part"].to_pylist(), batch[spelled].to_pylist()):
                if own != part:
                    part, path_of, seen = own, parts.numbering(own), 0
                paths.append(path_of(word))
                places.append((own << 40) + seen)
                seen += 1
            columns = [batch[c] for c in kept] + [pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "place", nodes])

    schema = ", ".join([*(f"{c} {words.schema[c].dataType.simpleString()}" for c in kept), "place long", f"{nodes} array<long>"])
    return ranged.repartition("part").sortWithinPartitions("part", spelled).mapInArrow(numbered, schema)


_PAIRS = pa.schema([("prefix", pa.int64()), ("suffix", pa.int64()), ("kind", pa.int8()), ("word", pa.int64()), ("n", pa.int64())])


def node_pairs(numbered: DataFrame) -> DataFrame:
    """All pairs of ``prefix`` and ``suffix`` nodes of each word, cut or with one character skipped."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some, found = batch.slice(at, 1000), []
                for text, n, word, prefixes, suffixes in zip(*(some[c] for c in ("text", "n", "word", "prefixes", "suffixes"))):
                    text, prefixes = text.as_py(), prefixes.values.to_numpy()
                    suffixes = suffixes.values.to_numpy()[::-1]
                    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    again = np.zeros(len(code), bool)
                    again[1:] = code[1:] == code[:-1]
                    kinds = np.concatenate([np.full(len(prefixes), CUT), np.where(again, SKIPPED_AGAIN, SKIPPED)])
                    found.append((np.concatenate([prefixes, prefixes[:-1]]), np.concatenate([suffixes, suffixes[1:]]), kinds.astype(np.int8),
                                  np.full(len(kinds), word.as_py()), np.full(len(kinds), n.as_py())))
                yield batch_of(_PAIRS, [np.concatenate(x) for x in zip(*found)])

    return numbered.mapInArrow(paired, "prefix long, suffix long, kind byte, word long, n long")


def near_words(pairs: DataFrame) -> DataFrame:
    """``word``, the number of words one edit away (``n_near``) and the most frequent of them (``best``: minus its n, its place)."""
    members = F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "kind"))
    groups = pairs.groupBy("prefix", "suffix").agg(members.alias("members")).where("size(members) > 1")
    # Two skipped pairs differ in the skipped character. A cut word lacks it; runs of one letter count once.
    near = F.expr(f"filter(members, o -> o.word <> m.word AND (o.kind + m.kind = {SKIPPED} OR (o.kind > {CUT} AND m.kind > {CUT})))")
    found = groups.select("members", F.explode("members").alias("m")).select("m.word", near.alias("near")).where("size(near) > 0")
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s, for each word of ``links``; halves the chains each round."""
    roots = links.toDF("word", "root")
    while True:
        roots = stored(roots, "roots")
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (distinct ``word`` with its count ``n``).

    ``form`` is the most frequent word one edit away, if it occurs ``ratio`` times as often (ties: the first in
    code-point order); ``root`` is where following forms ends.
    """
    forward = with_nodes(words.select("n", F.col("word").alias("text")), "text", "prefixes").withColumnRenamed("place", "word")
    both = with_nodes(forward.withColumn("reversed", F.reverse("text")), "reversed", "suffixes")
    numbered = stored(both.select("text", "n", "word", "prefixes", "suffixes"), "word-nodes")
    names = numbered.select("word", "text", "n")
    found = stored(names.join(near_words(node_pairs(numbered)), "word", "left").select(
        "word", "text", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best.word")).alias("form")), "near-words")
    roots = follow(found.where("form is not null").select("word", "form"))
    forms = names.toDF("form", "form_text", "form_n")
    return (found.join(roots, "word", "left").join(forms, "form", "left").join(names.toDF("root", "root_text", "root_n"), "root", "left")
            .select(F.col("text").alias("word"), F.col("form_text").alias("form"), F.coalesce("root_text", "text").alias("root"), "n", "n_near", "form_n"))
