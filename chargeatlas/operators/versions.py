"""The element version feed: current state, state at a moment, and version profiles.

An element is ``(element_type, id)``; a node and a way with the same id are different elements.
Its state at a moment is its highest version among the rows delivered up to then; arrival order
and ``ts`` ties do not matter, and a deletion (``visible`` false) as the highest version removes
the element.  Rows equal in ``(element_type, id, version)`` are exact copies.

Two strategies:

* :func:`latest_versions` keeps every element: one ``max_by`` aggregate with map-side partial
  aggregation (one shuffle of full rows, one row per element per task).
* :func:`current_where` keeps only elements whose current row matches a predicate (stations,
  hydrogen points).  The highest version per element is taken over a narrow
  ``(element_type, id, version)`` projection; only candidate rows, a small share of a map,
  are shuffled in full to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.functions.geo import report_degrees
from chargeatlas.functions.tags import tags_json_or_null, tags_without
from chargeatlas.functions.time import utc_instant
from chargeatlas.operators.stations import is_located

ELEMENT_KEY = ["element_type", "id"]
VERSION_KEY = ["element_type", "id", "version"]
FEED_COLUMNS = ["element_type", "id", "version", "changeset", "uid", "ts", "visible", "lon", "lat", "tags", "nds"]
STATE_COLUMNS = [c for c in FEED_COLUMNS if c != "visible"]
# Tags promoted to their own columns in the station table.
PROMOTED_TAGS = ("amenity", "name", "operator")


def distinct_versions(feed: DataFrame) -> DataFrame:
    """One row per ``(element_type, id, version)``; repeated deliveries collapse."""
    return feed.dropDuplicates(VERSION_KEY)


def _upto(feed: DataFrame, at_most=None, before=None) -> DataFrame:
    """Rows up to a UTC moment (``ts <= at_most``) or before one (``ts < before``)."""
    if at_most is not None:
        feed = feed.filter(F.col("ts") <= utc_instant(at_most))
    if before is not None:
        feed = feed.filter(F.col("ts") < utc_instant(before))
    return feed


def latest_versions(feed: DataFrame, at_most=None, before=None) -> DataFrame:
    """Highest version row of every element, deletions included (``visible`` kept)."""
    f = _upto(feed, at_most, before)
    rest = [c for c in f.columns if c not in ELEMENT_KEY]
    agg = f.groupBy(*ELEMENT_KEY).agg(F.max_by(F.struct(*rest), "version").alias("_r"))
    return agg.select(*ELEMENT_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest])


def current_elements(feed: DataFrame, at_most=None, before=None) -> DataFrame:
    """Live elements: the highest version of each element when it is visible, without ``visible``."""
    latest = latest_versions(feed, at_most, before)
    return latest.filter(F.col("visible")).drop("visible")


def current_where(feed: DataFrame, predicate: Column, at_most=None, before=None) -> DataFrame:
    """Live elements whose current row satisfies ``predicate`` (a row-level condition).

    The highest version of every element is found on three narrow columns; the rows that
    satisfy ``predicate`` meet it in a join on the element key, where the aggregate's output is
    already partitioned by that key.
    """
    f = _upto(feed, at_most, before)
    top = f.groupBy(*ELEMENT_KEY).agg(F.max("version").alias("_top"))
    cand = f.filter(F.col("visible") & predicate)
    hit = cand.join(top, ELEMENT_KEY).filter(F.col("version") == F.col("_top")).drop("_top")
    return hit.dropDuplicates(VERSION_KEY).drop("visible")


def amenity_is(value: str = "charging_station") -> Column:
    return F.col("tags").getItem("amenity") == F.lit(value)


def tag_filter(filters: dict) -> Column:
    """Any listed key has one of its listed values (exact comparison)."""
    cond = None
    for key, values in filters.items():
        c = F.col("tags").getItem(key).isin(list(values))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def node_only(col: str) -> Column:
    return F.when(F.col("element_type") == "node", F.col(col))


def filter_pois(elements: DataFrame, filters: dict | None = None) -> DataFrame:
    """Elements (nodes, ways and relations) with a listed tag value; default charging stations."""
    return elements.filter(tag_filter(filters or {"amenity": ["charging_station"]}))


def poi_table(elements: DataFrame, promote=PROMOTED_TAGS) -> DataFrame:
    """Flat point-of-interest table from element rows with a ``tags`` map.

    The ``promote`` tags become columns; the other tags become JSON object text (null when none
    remain); coordinates are kept for nodes only; ``version`` and ``ts`` are kept when present.
    """
    keep = [c for c in ("version", "ts") if c in elements.columns]
    return elements.select(
        F.col("element_type").alias("osm_type"),
        "id",
        *keep,
        node_only("lon").alias("lon"),
        node_only("lat").alias("lat"),
        *[F.col("tags").getItem(k).alias(k) for k in promote],
        tags_json_or_null(tags_without(F.col("tags"), promote)).alias("tags"),
    )


def station_table(current: DataFrame) -> DataFrame:
    """Station-table columns from current element rows.

    ``amenity``, ``name`` and ``operator`` become columns; the other tags become JSON object
    text (null when none remain); coordinates are kept for nodes only.
    """
    return poi_table(current, PROMOTED_TAGS)


def station_maps(current: DataFrame) -> DataFrame:
    """Current station rows with their tag map minus the promoted tags, for power derivation."""
    return current.select(
        F.col("element_type").alias("osm_type"),
        "id",
        node_only("lon").alias("lon"),
        node_only("lat").alias("lat"),
        F.col("tags").getItem("name").alias("name"),
        F.col("tags").getItem("operator").alias("operator"),
        tags_without(F.col("tags"), PROMOTED_TAGS).alias("tag_map"),
    )


# Node ids, at 8 bytes each, that every executor may hold while it reads the feed.
SMALL_NODE_SET = 2_000_000


def positions_of_ways(feed: DataFrame, ways: DataFrame) -> DataFrame:
    """``id``, mean ``lon`` and ``lat`` of each way's current located nodes, how many it has and how many were found.

    ``ways`` has ``id`` and ``nds``. Only nodes that some way names matter. Up to ``SMALL_NODE_SET`` of them are
    sent to where the feed is read, so no other row of it moves; above that, the feed is sorted by node instead.
    """
    corners = ways.select(F.col("id").alias("way"), F.explode("nds").alias("id")).where("id is not null").distinct().checkpoint()
    needed = corners.select("id").distinct().checkpoint()
    wanted = F.broadcast(needed) if needed.count() <= SMALL_NODE_SET else needed
    nodes = feed.where("element_type = 'node'").select("id", "version", "visible", "lon", "lat").join(wanted, "id", "left_semi")
    last = nodes.groupBy("id").agg(F.max_by(F.struct("visible", "lon", "lat"), "version").alias("last")).select("id", "last.*")
    found = corners.join(last.where(F.col("visible") & is_located()), "id", "left")
    means = found.groupBy("way").agg(
        report_degrees(F.avg("lon")).alias("lon"), report_degrees(F.avg("lat")).alias("lat"), F.count("*").alias("n_nodes"), F.count("lon").alias("n_found"))
    none = F.lit(0).cast("long")
    return ways.select("id").join(means.withColumnRenamed("way", "id"), "id", "left").select(
        "id", "lon", "lat", F.coalesce("n_nodes", none).alias("n_nodes"), F.coalesce("n_found", none).alias("n_found"))


def effective_rows(feed: DataFrame) -> DataFrame:
    """Rows that become an element's state when they arrive, with ``next_ts``.

    Ordered by ``(ts, version)`` within the element, a row takes effect when its version
    exceeds every earlier one (older versions arriving late never do).  It stays the state
    until ``next_ts``, the time of the element's next effective row (null: still current).
    Exact copies are harmless: a copy's span is empty.
    """
    w = Window.partitionBy(*ELEMENT_KEY).orderBy("ts", "version")
    prior = F.max("version").over(w.rowsBetween(Window.unboundedPreceding, -1))
    eff = feed.withColumn("_prior", prior).filter(F.col("_prior").isNull() | (F.col("version") > F.col("_prior")))
    return eff.drop("_prior").withColumn("next_ts", F.lead("ts").over(w))


def version_profile(feed: DataFrame) -> DataFrame:
    """Per element type: rows, elements, live and deleted elements, late rows and time span."""
    w = Window.partitionBy(*ELEMENT_KEY).orderBy(F.col("version").desc())
    newer_min_ts = F.min("ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_version = F.lag("version").over(w)
    first = F.row_number().over(w) == 1
    f = feed.select(
        "element_type", "id", "version", "ts", "visible",
        newer_min_ts.alias("_newer_ts"), prev_version.alias("_prev_v"), first.alias("_first"),
    )
    # One row per distinct version: the first of a run of copies in version order.
    distinct = F.col("_prev_v").isNull() | (F.col("_prev_v") != F.col("version"))
    late = distinct & F.col("_newer_ts").isNotNull() & (F.col("ts") > F.col("_newer_ts"))
    return f.groupBy("element_type").agg(
        F.count_if(distinct).alias("n_rows"),
        F.count_if(F.col("_first")).alias("n_elements"),
        F.count_if(F.col("_first") & F.col("visible")).alias("n_live"),
        F.count_if(F.col("_first") & ~F.col("visible")).alias("n_deleted"),
        F.max("version").alias("max_version"),
        F.count_if(late).alias("n_late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
