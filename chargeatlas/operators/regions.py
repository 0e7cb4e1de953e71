"""Boundary regions: parsing, quarantine, dissolving by name, vertices, envelopes and search.

Region tables are small next to the point tables (a boundary file, not a feed), but every
operator here is still a DataFrame operator, so a table of thousands of detailed boundaries
runs distributed like any other input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.geo import lat_from_y, lon_from_x, mercator_x, mercator_y
from chargeatlas.functions.geometry import (
    POLYGONAL_TYPES,
    close_rings,
    coordinates_usable,
    count_positions,
    geometry_envelope,
    polygon_coordinates,
    shortest_ring_ok,
)

DEFAULT_FOCUS = "Dravenia"
DEFAULT_DISTANCE = 100000.0


def classify_shapes(shapes: DataFrame) -> DataFrame:
    """Distinct feature rows with parsed ``parts`` (null when unusable) and a ``problem`` reason.

    Reasons: ``null`` (no geometry), ``unparsable`` (not JSON or malformed coordinates),
    ``wrong_type`` (not Polygon or MultiPolygon), ``short_ring`` (a ring with under 4 positions).
    """
    env = geometry_envelope(F.col("geometry"))
    feats = shapes.select("name", "code", "geometry").distinct()
    parsed = feats.withColumn("_env", env).withColumn("_coords", polygon_coordinates(F.col("_env")))
    problem = (
        F.when(F.col("geometry").isNull(), F.lit("null"))
        .when(F.col("_env").isNull() | F.col("_env.type").isNull(), F.lit("unparsable"))
        .when(~F.col("_env.type").isin(list(POLYGONAL_TYPES)), F.lit("wrong_type"))
        .when(F.col("_coords").isNull(), F.lit("unparsable"))
        .when(coordinates_usable("_coords"), F.lit(None).cast("string"))
        .when(F.size(F.col("_coords")) > 0, F.when(shortest_ring_ok("_coords"), F.lit("unparsable")).otherwise(F.lit("short_ring")))
        .otherwise(F.lit("short_ring"))
    )
    return parsed.withColumn("problem", problem).withColumn(
        "parts", F.when(F.col("problem").isNull(), close_rings("_coords"))
    ).drop("_env", "_coords")


def parse_regions(shapes: DataFrame) -> DataFrame:
    """Usable features: ``(name, code, geometry, n_parts, n_vertices)`` with nested coordinates."""
    usable = classify_shapes(shapes).filter(F.col("problem").isNull())
    return usable.select(
        "name",
        "code",
        F.col("parts").alias("geometry"),
        F.size("parts").alias("n_parts"),
        count_positions("parts").alias("n_vertices"),
    )


def quarantined_regions(shapes: DataFrame) -> DataFrame:
    """Unusable features with their reason: ``(name, code, geometry, reason)``."""
    return classify_shapes(shapes).filter(F.col("problem").isNotNull()).select(
        "name", "code", "geometry", F.col("problem").alias("reason")
    )


def usable_features(shapes: DataFrame) -> DataFrame:
    """``(name, feature_text, parts)`` for usable distinct features."""
    return classify_shapes(shapes).filter(F.col("problem").isNull()).select(
        "name", F.col("geometry").alias("feature_text"), "parts"
    )


def region_parts(shapes: DataFrame) -> DataFrame:
    """``(name, part, rings)``: one row per polygon of every distinct usable feature.

    Spatial operators work on these rows, so a region of many features is never gathered into one.
    ``part`` tells the polygons of one name apart.
    """
    feats = usable_features(shapes.withColumn("code", F.lit(None).cast("string")))
    parts = feats.select("name", "feature_text", F.posexplode("parts").alias("pos", "rings"))
    return parts.select("name", F.xxhash64("feature_text", "pos").alias("part"), "rings")


def dissolve_regions(shapes: DataFrame) -> DataFrame:
    """One row per exact name: all parts of its usable features, and counts.

    The per-name list holds that region's boundary only (bounded by the boundary file), never
    point data.
    """
    feats = usable_features(shapes)
    return feats.groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.sum(F.size("parts")).cast("int").alias("n_parts"),
        F.sum(count_positions("parts")).cast("int").alias("n_vertices"),
        F.flatten(F.collect_list("parts")).alias("parts"),
    )


def region_vertices(shapes: DataFrame) -> DataFrame:
    """One row per position of every usable feature, with Web Mercator coordinates.

    ``feature`` numbers the distinct geometries of one name from 0 in order of their text.
    """
    feats = usable_features(shapes).dropDuplicates(["name", "feature_text"])
    feats = feats.withColumn(
        "feature",
        F.dense_rank().over(_by_name_window()) - 1,
    )
    parts = feats.select("name", "feature", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("name", "feature", "part", F.posexplode("rings").alias("ring", "pts"))
    pts = rings.select("name", "feature", "part", "ring", F.posexplode("pts").alias("seq", "p"))
    return pts.select(
        "name",
        F.col("feature").cast("int"),
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("seq").cast("int"),
        mercator_x(F.col("p.x")).alias("x"),
        mercator_y(F.col("p.y")).alias("y"),
        F.col("p.x").alias("lon"),
        F.col("p.y").alias("lat"),
    )


def _by_name_window():
    from pyspark.sql import Window

    return Window.partitionBy("name").orderBy("feature_text")


def zone_bounds(shapes: DataFrame, distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Envelope of each name's buffered zone, from a raw shape table: ``(name, xmin, ymin, xmax, ymax)``.

    The projection is monotone on each axis, so projecting the extreme longitudes and
    latitudes equals taking the extremes of the projected vertices.  The Mercator envelope is
    widened by ``distance`` and mapped back to degrees.
    """
    d = F.lit(float(distance))
    points = region_parts(shapes).select("name", F.flatten("rings").alias("pts"))
    xs, ys = F.col("pts.x"), F.col("pts.y")
    ends = points.groupBy("name").agg(
        F.min(F.array_min(xs)).alias("west"), F.max(F.array_max(xs)).alias("east"),
        F.min(F.array_min(ys)).alias("south"), F.max(F.array_max(ys)).alias("north"))
    return ends.where("west IS NOT NULL").select(
        "name",
        lon_from_x(mercator_x(F.col("west")) - d).alias("xmin"),
        lat_from_y(mercator_y(F.col("south")) - d).alias("ymin"),
        lon_from_x(mercator_x(F.col("east")) + d).alias("xmax"),
        lat_from_y(mercator_y(F.col("north")) + d).alias("ymax"),
    )


def search_regions(regions: DataFrame, pattern: str) -> DataFrame:
    """Rows whose name contains a match of regular expression ``pattern``, ignoring case.

    ``(?iu)`` folds Unicode letters too ('č' matches 'Č').  Null names never match.
    """
    return regions.filter(F.col("name").rlike("(?iu)" + pattern))


def region_names(regions: DataFrame) -> DataFrame:
    """Distinct non-null names in ascending binary order."""
    return regions.select("name").filter(F.col("name").isNotNull()).distinct().orderBy("name")
