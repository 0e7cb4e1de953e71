"""The text and embedding jobs over a folder of input tables: each a function of ``(spark, tables_dir)``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm import (
    blob_ledger, cluster_tree, document_tree, packing, pivot_simhash, projection_forest, repeat_index, rule_forest, speculative_bpe,
    template_lines, token_codes, weak_quality, word_trie)
from chargeatlas.llm.common import scratch_path
from chargeatlas.session import join_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return speculative_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' ids as random-access token files; per document its place, length and checksum, as read back."""
    docs = _table(spark, tables_dir, "documents")
    path = scratch_path(docs, "token-files")
    token_codes.write_token_files(docs, _tokenizer("word_bpe_49k.json"), path)
    return token_codes.read_token_files(spark, path, with_ids=False)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.98, within each label."""
    return projection_forest.near_vectors(_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the groups of those within 4 bits of each other."""
    return pivot_simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into training sequences of 2048."""
    return packing.pack(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of all documents, whether the fixed rules fail them, and whether they are kept."""
    judged = rule_forest.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weakly supervised classifier's score and verdict on all documents."""
    return weak_quality.classify(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a digest for the three basic rules, and all spans."""
    findings, _ = blob_ledger.scan_versions(_table(spark, tables_dir, "documents"))
    count = lambda rule: F.size(F.filter("spans", lambda s: s.rule == rule)).cast("long").alias(f"n_{rule}")
    basic = [r.name for r in blob_ledger.BASE_RULES]
    spans = blob_ledger.spans_text(F.filter("spans", lambda s: s.rule.isin(basic)))
    return findings.select("doc_id", *map(count, basic), F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
                           blob_ledger.spans_text(F.col("spans")).alias("spans"))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines whose template recurs across documents."""
    return template_lines.drop_boilerplate(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 bytes or more that an earlier one has."""
    return repeat_index.remove_repeats(_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of seven letters or more, each with the frequent word it is a misspelling of.

    One in 31 pairs of document and word loses a letter first, so that every corpus has variants with known roots.
    """
    return word_trie.variants(word_trie.word_counts(_table(spark, tables_dir, "documents"), typo_every=31))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    rows = _table(spark, tables_dir, "embeddings")
    return cluster_tree.nearest(rows, rows.where("vec_id % 100 = 0")).withColumn("rank", F.col("rank").cast("int"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return document_tree.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
