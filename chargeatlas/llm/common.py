"""Helpers the text operators share: whole-text input, stored intermediate tables, Arrow output."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.session import scratch_path, stored

__all__ = ["batch_of", "hashed_sample", "latin_classes", "scratch_path", "stored", "text_sha256", "whole_texts"]


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole ``text`` of each row; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of a stored table: those whose ``key`` hashes lowest.

    Rows far above the expected bound are left out before the sort, so that what the sort gathers
    depends on ``rows`` and not on the size of the table.
    """
    order, total = F.xxhash64(key), df.count()
    share = (2 * rows + 1000) / max(total, 1)
    if share < 1:
        df = df.where(order < int((share - 0.5) * 2**64))
    return df.orderBy(order, key).limit(rows)


def batch_of(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """An Arrow batch of ``schema`` from one sequence per column."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def text_sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def latin_classes() -> tuple[str, str, str]:
    """Letters, digits and white space below U+0180, each as the inside of a character class."""
    kinds = {"L": "", "N": ""}
    for c in map(chr, range(0x180)):
        if (kind := unicodedata.category(c)[0]) in kinds:
            kinds[kind] += re.escape(c)
    return kinds["L"], kinds["N"], "\t-\r \x85\xa0"
