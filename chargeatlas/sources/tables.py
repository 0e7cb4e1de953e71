"""Declared-schema scans of the input tables.

A table is a Parquet file or folder at ``<tables_dir>/<name>.parquet``.  The declared schema is
checked against the stored one before reading, so a missing or retyped column fails the job
instead of silently turning into nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chargeatlas.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return declared == stored or declared.simpleString() == stored.simpleString()


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or has another type."""
    fields = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in fields:
            raise SchemaMismatch(f"{name}: declared column {f.name!r} is missing")
        if not _compatible(f.dataType, fields[f.name]):
            raise SchemaMismatch(
                f"{name}: column {f.name!r} is {fields[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Scan Parquet at ``path`` with ``schema`` after checking the footer schema (metadata only)."""
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``tables_dir`` with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan any Parquet file or folder (schema from its footers)."""
    return spark.read.parquet(path)


def read_osm_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "osm_elements")


def read_poi_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poi_extract")


def read_region_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_shapes")


def read_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places")
