"""GeoJSON boundary files as a region table ``(name, code, geometry)``.

A file holds one FeatureCollection.  Files are read whole (a multi-line JSON document cannot
be split), so parallelism is one task per file; each feature becomes one row whose geometry is
kept as GeoJSON text, the form the region operators parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.geometry import one_json_value

_COLLECTION = "struct<type: string, features: array<struct<type: string, properties: map<string,string>, geometry: string>>>"


def features_of_texts(files: DataFrame) -> DataFrame:
    """``properties`` and ``geometry`` (GeoJSON text) of each feature in the string column ``content``.

    A text that isn't one valid JSON document has no features.
    """
    return files.select(F.inline(one_json_value("content", _COLLECTION).getField("features"))).select("properties", "geometry")


def read_regions(spark: SparkSession, path: str, name_property: str = "name",
                 code_property: str = "code") -> DataFrame:
    """One row per feature of the FeatureCollection file(s) at ``path``."""
    feats = features_of_texts(spark.read.text(path, wholetext=True).withColumnRenamed("value", "content"))
    return feats.select(
        F.col("properties").getItem(name_property).alias("name"),
        F.col("properties").getItem(code_property).alias("code"),
        F.col("geometry").alias("geometry"),
    )
