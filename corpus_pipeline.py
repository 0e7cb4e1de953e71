"""Turns a raw document table into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and works on all documents
that the step before it kept; all but the last return the columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm import blob_ledger, packing, pivot_simhash, template_lines, weak_quality
from chargeatlas.llm.common import stored
from chargeatlas.session import join_path


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a step that changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    labels = spark.read.parquet(join_path(tables_dir, "labels.parquet"))
    return docs.join(weak_quality.classify(docs, labels).where("not kept"), "doc_id", "left_anti").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines whose template recurs across documents."""
    return _with_lengths(template_lines.drop_boilerplate(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    copies = pivot_simhash.near_duplicates(docs, shingle=4, max_bits=4).where("doc_id <> component_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return _with_lengths(blob_ledger.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs all tokens into training sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
