"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Each round every node joins the neighbour that comes first in a hashed order, and links are redrawn
    between the joined nodes; the hashed order makes long chains shrink as fast as stars. Rounds end when
    no link is left. Every step reads stored tables, so joins can split a node with very many links.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        first = F.min(F.struct(F.xxhash64("other").alias("order"), "other"))
        joined = both.groupBy("node").agg(first.alias("first")).select("node", F.when(
            F.struct(F.xxhash64("node").alias("order"), F.col("node").alias("other")) < F.col("first"), F.col("node")).otherwise(
            F.col("first.other")).alias("root"))
        joined = stored(joined, "joined")
        if roots is None:
            roots = joined
        else:
            step = joined.toDF("root", "next")
            roots = stored(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        edges = (edges.join(joined.toDF("a", "root_a"), "a").join(joined.toDF("b", "root_b"), "b").where("root_a <> root_b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
        edges = stored(edges, "links")
    if roots is None:
        return edges.toDF("node", "component")
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "root").select("node", "component")
