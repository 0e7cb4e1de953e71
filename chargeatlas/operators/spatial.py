"""Spatial joins of points against boundary regions: strictly inside, and inside a buffered zone.

Inside
    Even-odd ray casting in longitude-latitude degrees, per polygon: a point is inside a part
    when it is strictly inside the part's shell and neither inside nor on one of its holes.
    A point on any edge of that part is outside it.

Zone
    Inside the region, or nearer than ``distance`` to one of its edges in Web Mercator units.

Both run as one equi-join between the points and an *edge tile index* built from the regions:
the Mercator plane is cut into square tiles of side ``tile``, and each tile row of a region
holds

* ``ray_edges``: edges a horizontal ray from a point in the tile can cross (the edge's
  latitude band contains the tile's band and the edge reaches the tile's column or further
  east), so the even-odd count over this short list is exact;
* ``near_edges``: edges whose box, grown by ``distance``, meets the tile, so every edge within
  ``distance`` of a point in the tile is on the list.

Each point computes its tile and meets only its tile's rows: no point is compared with every
edge, and no point-edge pairs are materialised.  The index grows with the boundary detail, not
with the points.  It is broadcast when its measured size is within a bound; beyond the bound
the join shuffles both sides on the tile key, and adaptive execution splits tiles that hold a
hot share of the points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.geo import lat_from_y, lon_from_x, mercator_x, mercator_y
from chargeatlas.operators.regions import region_parts
from chargeatlas.session import stored

# Largest index, in edge entries, that is broadcast to every executor (about 60 bytes each,
# so about 60 MB); a larger index is joined by shuffling both sides on the tile key.
MAX_BROADCAST_EDGE_ENTRIES = 1_000_000
# Parts an edge that tiles are cut into where every point needs its exact distance to the nearest edge.
DISTANCE_PARTS = 8
# Tile side when no buffer distance sets the scale, in Mercator units.
DEFAULT_TILE = 50_000.0
# Slack on tile ranges so floating-point rounding can never drop an edge from a tile.
_EPS = 1e-6


def choose_tile(distance: float) -> float:
    return float(distance) / 2 if distance and distance > 0 else DEFAULT_TILE


def region_edges(regions: DataFrame) -> DataFrame:
    """Edges of region polygons ``(name, part, rings)``: one row per consecutive vertex pair.

    Columns: name, part, ring, the ring's extreme longitudes and latitudes (west, east, south,
    north), degree end points (x1, y1, x2, y2) and Mercator end points (mx1, my1, mx2, my2).
    """
    rings = regions.select("name", "part", F.posexplode("rings").alias("ring", "pts"))
    extent = [F.array_min("pts.x").alias("west"), F.array_max("pts.x").alias("east"),
              F.array_min("pts.y").alias("south"), F.array_max("pts.y").alias("north")]
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("pts") - 1),
        lambda i: F.struct(F.element_at("pts", i).alias("a"), F.element_at("pts", i + 1).alias("b")))
    segs = rings.select("name", "part", F.col("ring").cast("int").alias("ring"), *extent, F.explode(pairs).alias("s"))
    return segs.select(
        "name", "part", "ring", "west", "east", "south", "north",
        F.col("s.a.x").alias("x1"), F.col("s.a.y").alias("y1"),
        F.col("s.b.x").alias("x2"), F.col("s.b.y").alias("y2"),
        mercator_x(F.col("s.a.x")).alias("mx1"), mercator_y(F.col("s.a.y")).alias("my1"),
        mercator_x(F.col("s.b.x")).alias("mx2"), mercator_y(F.col("s.b.y")).alias("my2"),
    )


def _segments_by_tile(edges: DataFrame, tile: float, grow: float) -> DataFrame:
    """``(name, tx, ty, seg)``: each edge, as a Mercator segment, in every tile that its box grown by ``grow`` meets."""
    dx, dy = F.col("mx2") - F.col("mx1"), F.col("my2") - F.col("my1")
    seg = F.struct(F.col("mx1").alias("x1"), F.col("my1").alias("y1"), dx.alias("dx"), dy.alias("dy"), (dx ** 2 + dy ** 2).alias("l2"))
    slack = F.lit(grow + _EPS)
    tiles = lambda a, b: F.explode(F.sequence(_tile_of(F.least(a, b) - slack, tile), _tile_of(F.greatest(a, b) + slack, tile)))
    columns = edges.select("name", tiles("mx1", "mx2").alias("tx"), "my1", "my2", seg.alias("seg"))
    return columns.select("name", "tx", tiles("my1", "my2").alias("ty"), "seg")


def _tile_of(v: Column, tile: float) -> Column:
    return F.floor(v / F.lit(tile)).cast("long")


def split_tiles(index: DataFrame, tile: float, parts: int) -> DataFrame:
    """Edge lists ``name, tx, ty, ray_edges, near_edges`` of tiles of side ``tile``, cut into ``parts`` times ``parts`` smaller ones.

    Each part keeps only the near edges that can be the nearest one of some point in it, and the ray edges of
    its own latitudes that reach its column or further east.
    """
    side = tile / parts
    within = lambda c: F.explode(F.sequence(F.col(c) * parts, F.col(c) * parts + parts - 1)).alias(c)
    small = index.select("name", within("tx"), "ty", "ray_edges", "near_edges").select("name", "tx", within("ty"), "ray_edges", "near_edges")
    small = small.withColumns({
        "_mx": (F.col("tx") + 0.5) * side, "_my": (F.col("ty") + 0.5) * side,
        "_west": lon_from_x(F.col("tx") * side) - 1e-9,
        "_south": lat_from_y(F.col("ty") * side) - 1e-9, "_north": lat_from_y((F.col("ty") + 1) * side) + 1e-9})
    ray = "filter(ray_edges, e -> greatest(e.x1, e.x2) >= _west AND greatest(e.y1, e.y2) >= _south AND least(e.y1, e.y2) <= _north)"
    # A point is at most half a diagonal from the centre, and so are its distances to all edges from the centre's.
    away = f"transform(near_edges, e -> struct(sqrt({_seg_dist2_sql('_mx', '_my')}) AS away, e AS edge))"
    reach = f"array_min(all.away) + {side * math.sqrt(2) + 1e-3!r}D"
    near = (f"get(transform(array({away}), all -> get(transform(array({reach}), reach ->"
            " transform(filter(all, n -> n.away <= reach), n -> n.edge)), 0)), 0)")
    return small.select("name", "tx", "ty", F.expr(ray).alias("ray_edges"), F.expr(near).alias("near_edges"))


def build_edge_index(regions: DataFrame, distance: float, tile: float | None = None, parts: int = 1) -> DataFrame:
    """Tile index of region polygons ``(name, part, rings)`` for :func:`locate_points`.

    One row per region and tile: ``name, tx, ty, ray_edges, near_edges``, the region's zone
    envelope in degrees (``zone_xmin, zone_ymin, zone_xmax, zone_ymax``: the Mercator envelope
    of its vertices grown by ``distance``) and three per-tile flags that let most points skip
    the edge lists entirely:

    * ``clear``: no edge meets the tile's (slightly grown) box, so every point of the tile is
      inside exactly when the tile centre is;
    * ``center_inside``: the tile centre is strictly inside the region;
    * ``full_zone``: the centre is so close to an edge that every point of the tile is within
      ``distance`` of it.

    With ``parts`` above 1 the tiles are cut by :func:`split_tiles`; the index then has sides of ``tile / parts``.
    """
    tile = tile or choose_tile(distance)
    d = float(distance)
    e = _edges_with_extent(regions, tile)
    ray_struct = F.struct("part", "ring", "x1", "y1", "x2", "y2")
    near_type = "struct<x1:double,y1:double,dx:double,dy:double,l2:double>"
    ray = e.select(
        "name",
        F.explode(F.sequence(F.col("rx0"), _tile_of(F.col("ex1") + F.lit(_EPS), tile))).alias("tx"),
        F.explode(
            F.sequence(_tile_of(F.col("ey0") - F.lit(_EPS), tile), _tile_of(F.col("ey1") + F.lit(_EPS), tile))
        ).alias("ty"),
        ray_struct.alias("ray"),
        F.lit(None).cast(near_type).alias("near"),
    )
    entries = ray
    if d > 0:
        near = _segments_by_tile(e, tile, d).select(
            "name", "tx", "ty", F.lit(None).cast(ray.schema["ray"].dataType).alias("ray"), F.col("seg").alias("near"))
        entries = ray.unionByName(near)
    # The per-tile flags are CPU-bound lambdas over short arrays: spread the tiles over all
    # cores rather than the few partitions their small byte size would get.
    parallelism = regions.sparkSession.sparkContext.defaultParallelism
    grouped = entries.groupBy("name", "tx", "ty").agg(
        F.collect_list("ray").alias("ray_edges"), F.collect_list("near").alias("near_edges")
    ).repartition(parallelism)
    if parts > 1:
        grouped, tile = split_tiles(grouped, tile, parts), tile / parts
    dd = F.lit(d)
    bounds = e.groupBy("name").agg(
        lon_from_x(mercator_x(F.min("west")) - dd).alias("zone_xmin"),
        lat_from_y(mercator_y(F.min("south")) - dd).alias("zone_ymin"),
        lon_from_x(mercator_x(F.max("east")) + dd).alias("zone_xmax"),
        lat_from_y(mercator_y(F.max("north")) + dd).alias("zone_ymax"),
    )
    return _tile_flags(grouped, tile, d).join(bounds, "name")


def _edges_with_extent(regions: DataFrame, tile: float) -> DataFrame:
    e = region_edges(regions)
    e = e.withColumns(
        {
            "ex0": F.least("mx1", "mx2"),
            "ex1": F.greatest("mx1", "mx2"),
            "ey0": F.least("my1", "my2"),
            "ey1": F.greatest("my1", "my2"),
        }
    )
    # Westmost tile column of each ring: rays from further west never start inside it.
    return e.withColumn("rx0", _tile_of(mercator_x(F.col("west")) - F.lit(_EPS), tile))


def _tile_flags(index: DataFrame, tile: float, distance: float) -> DataFrame:
    s = F.lit(tile)
    mx0, mx1 = F.col("tx") * s, (F.col("tx") + 1) * s
    my0, my1 = F.col("ty") * s, (F.col("ty") + 1) * s
    grow = F.lit(1e-9)
    box = {
        "_bx0": lon_from_x(mx0) - grow,
        "_bx1": lon_from_x(mx1) + grow,
        "_by0": lat_from_y(my0) - grow,
        "_by1": lat_from_y(my1) + grow,
        "_cmx": (mx0 + mx1) / 2,
        "_cmy": (my0 + my1) / 2,
    }
    idx = index.withColumns(box).withColumns(
        {"_cx": lon_from_x(F.col("_cmx")), "_cy": lat_from_y(F.col("_cmy"))}
    )
    idx = idx.withColumns({"clear": F.expr(f"NOT exists(ray_edges, e -> {_meets_box_sql()})"),
                           "_ccross": F.expr(crossings_sql("_cx", "_cy", "ray_edges"))})
    idx = idx.withColumn("_codd", F.expr(odd_rings_sql("_ccross")))
    idx = idx.withColumn("center_inside", F.expr(inside_sql("_cx", "_cy", "ray_edges", "_codd")))
    reach = distance - tile * math.sqrt(0.5) - 1e-6
    full = F.expr(near_any_sql("_cmx", "_cmy", "near_edges", reach)) if distance > 0 and reach > 0 else F.lit(False)
    # Tiles that no edge crosses are decided by their centre and need no ray edges.
    idx = idx.withColumn("full_zone", full).withColumn(
        "ray_edges", F.when(F.col("clear"), F.slice("ray_edges", 1, 0)).otherwise(F.col("ray_edges")))
    return idx.drop("_bx0", "_bx1", "_by0", "_by1", "_cmx", "_cmy", "_cx", "_cy", "_ccross", "_codd")


def index_entries(index: DataFrame) -> int:
    """Total edge entries of a built index (one small aggregate)."""
    row = index.agg(F.sum(F.size("ray_edges") + F.size("near_edges")).alias("n")).first()
    return int(row.n or 0)


def prepare_index(regions: DataFrame, distance: float, tile: float | None = None,
                  limit: int = MAX_BROADCAST_EDGE_ENTRIES, parts: int = 1) -> DataFrame:
    """The tile index of ``regions``, materialised once and marked for broadcast when small.

    The index is written as a reliable checkpoint (in ``spark.checkpoint.dir``): its size is
    then measured from the stored rows, the jobs that use it plan against a plain scan, and a
    lost executor re-reads it instead of re-parsing the boundaries.  Beyond ``limit`` edge
    entries a sort-merge join on the tile key is asked for, because Spark's own estimate of the
    edge lists is far too low to keep it from broadcasting them.
    """
    tile = tile or choose_tile(distance)
    stable = build_edge_index(regions, distance, tile, parts).checkpoint(eager=True)
    return F.broadcast(stable) if index_entries(stable) <= limit else stable.hint("merge")


# The predicates below are SQL lambda expressions over the index's edge arrays.  They are built
# as SQL text (one parse per expression) and reference the point's columns by name.


def _on_edge_sql(px: str, py: str, e: str = "e") -> str:
    return (
        f"({px} >= least({e}.x1, {e}.x2) AND {px} <= greatest({e}.x1, {e}.x2)"
        f" AND {py} >= least({e}.y1, {e}.y2) AND {py} <= greatest({e}.y1, {e}.y2)"
        f" AND ({e}.x2 - {e}.x1) * ({py} - {e}.y1) = ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"
    )


def crossings_sql(px: str, py: str, edges: str) -> str:
    """``(part, ring)`` of every edge that a ray from the point towards +x crosses."""
    crosses = (
        f"CASE WHEN (e.y1 > {py}) <> (e.y2 > {py})"
        f" THEN {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) ELSE false END"
    )
    return f"transform(filter({edges}, e -> {crosses}), e -> named_struct('part', e.part, 'ring', e.ring))"


def odd_rings_sql(cross: str) -> str:
    """Rings crossed an odd number of times: the rings whose interior holds the point."""
    return (
        f"filter(array_distinct({cross}),"
        f" r -> size(filter({cross}, c -> c.part = r.part AND c.ring = r.ring)) % 2 = 1)"
    )


def inside_sql(px: str, py: str, edges: str, odd: str) -> str:
    """Strictly inside some part: odd shell, no odd hole of that part, not on its boundary."""
    return (
        f"exists({odd}, r -> r.ring = 0"
        f" AND NOT exists({odd}, h -> h.part = r.part AND h.ring > 0)"
        f" AND NOT exists({edges}, e -> e.part = r.part AND {_on_edge_sql(px, py)}))"
    )


def _seg_dist2_sql(mx: str, my: str, e: str = "e") -> str:
    """Squared distance from a point to a segment ``{x1, y1, dx, dy, l2}`` (zero length allowed)."""
    t = (
        f"(CASE WHEN {e}.l2 > 0 THEN greatest(0D, least(1D,"
        f" (({mx} - {e}.x1) * {e}.dx + ({my} - {e}.y1) * {e}.dy) / {e}.l2)) ELSE 0D END)"
    )
    return f"(pow({mx} - ({e}.x1 + {t} * {e}.dx), 2) + pow({my} - ({e}.y1 + {t} * {e}.dy), 2))"


def near_any_sql(mx: str, my: str, edges: str, distance: float) -> str:
    """Some edge lies nearer than ``distance`` (squared-distance test in Mercator units)."""
    return f"exists({edges}, e -> {_seg_dist2_sql(mx, my)} < {float(distance) ** 2!r}D)"


def nearest_edge_sql(mx: str, my: str, edges: str) -> str:
    """Smallest Mercator distance from the point to the listed edges; null for an empty list."""
    return f"sqrt(array_min(transform({edges}, e -> {_seg_dist2_sql(mx, my)})))"


def _meets_box_sql(e: str = "e") -> str:
    """The edge meets the tile box ``_bx0.._bx1 x _by0.._by1`` (box corners not all on one side)."""
    sides = [
        f"({e}.x2 - {e}.x1) * ({cy} - {e}.y1) - ({e}.y2 - {e}.y1) * ({cx} - {e}.x1)"
        for cx, cy in (("_bx0", "_by0"), ("_bx0", "_by1"), ("_bx1", "_by0"), ("_bx1", "_by1"))
    ]
    return (
        f"(greatest({e}.x1, {e}.x2) >= _bx0 AND least({e}.x1, {e}.x2) <= _bx1"
        f" AND greatest({e}.y1, {e}.y2) >= _by0 AND least({e}.y1, {e}.y2) <= _by1"
        f" AND NOT least({', '.join(sides)}) > 0 AND NOT greatest({', '.join(sides)}) < 0)"
    )


def locate_points(points: DataFrame, regions: DataFrame, distance: float = 0.0, lon: str = "lon",
                  lat: str = "lat", tile: float | None = None, keep: str = "zone",
                  keep_bounds: bool = False,
                  index: DataFrame | None = None) -> DataFrame:
    """Point-region pairs: every input column plus ``region`` (the region name) and ``inside``.

    ``regions`` holds region polygons ``(name, part, rings)``.  ``keep='zone'`` returns pairs
    where the point is inside the region or nearer than ``distance`` to its edges;
    ``keep='inside'`` returns only pairs where it is strictly inside.  ``keep='distance'``
    returns pairs where the point is inside or within ``distance``, with ``edge_distance``, the
    Mercator distance to the region's nearest edge when that is below ``distance`` (else null).
    Points must be located (non-null, non-NaN coordinates).  ``keep_bounds`` adds the
    region's zone envelope ``zone_xmin, zone_ymin, zone_xmax, zone_ymax`` to each pair.
    ``index`` passes an index already prepared by :func:`prepare_index` for the same regions,
    distance and tile; for ``keep='distance'`` its tiles are cut into ``DISTANCE_PARTS``.
    """
    tile = tile or choose_tile(distance)
    zone = keep in ("zone", "distance") and distance > 0
    parts = DISTANCE_PARTS if keep == "distance" else 1
    if index is None:
        index = prepare_index(regions, distance if zone else 0.0, tile, parts=parts)
    tile /= parts
    px, py = F.col(lon), F.col(lat)
    pts = points.withColumns({"_mx": mercator_x(px), "_my": mercator_y(py)}).withColumns(
        {"tx": _tile_of(F.col("_mx"), tile), "ty": _tile_of(F.col("_my"), tile)}
    )
    joined = pts.join(index.withColumnRenamed("name", "region"), ["tx", "ty"])
    # Only tiles that an edge crosses need the exact test; each step is its own projection so
    # the crossing list is computed once per point.
    qx, qy = f"`{lon}`", f"`{lat}`"
    # Only tiles that an edge crosses need the exact test.  The crossing list and the odd rings
    # are each bound once through a one-element transform, so however the optimizer moves the
    # predicate (e.g. into the join condition) the edge list is scanned once per point.
    exact = F.expr(
        f"element_at(transform(array({crossings_sql(qx, qy, 'ray_edges')}), cr ->"
        f" element_at(transform(array({odd_rings_sql('cr')}), od -> {inside_sql(qx, qy, 'ray_edges', 'od')}), 1)), 1)"
    )
    with_inside = joined.withColumn("inside", F.when(F.col("clear"), F.col("center_inside")).otherwise(exact))
    if keep == "distance":
        nearest = f"filter(array({nearest_edge_sql('_mx', '_my', 'near_edges')}), away -> away < {float(distance)!r}D)"
        out = with_inside.withColumn("edge_distance", F.expr(f"get({nearest}, 0)"))
        out = out.filter(F.col("inside") | F.col("edge_distance").isNotNull())
    elif zone:
        near = F.expr(near_any_sql("_mx", "_my", "near_edges", distance))
        out = with_inside.filter(F.col("full_zone") | F.col("inside") | near)
    else:
        out = with_inside.filter(F.col("inside"))
    drop = ["tx", "ty", "_mx", "_my", "ray_edges", "near_edges", "clear", "center_inside", "full_zone"]
    if not keep_bounds:
        drop += ["zone_xmin", "zone_ymin", "zone_xmax", "zone_ymax"]
    return out.drop(*drop)


def regions_named(shapes: DataFrame, focus=None) -> DataFrame:
    """Polygons ``(name, part, rings)`` of a raw shape table's regions, optionally only the name(s) in ``focus``."""
    if focus is not None:
        shapes = shapes.filter(F.col("name").isin([focus] if isinstance(focus, str) else list(focus)))
    return region_parts(shapes)


def _segments_meet_sql(distance: float) -> str:
    """Segments ``own`` and ``other`` cross, touch or come nearer than ``distance``.

    Both are ``{x1, y1, dx, dy, l2}``.  Segments cross when each one's end points lie strictly on
    opposite sides of the other; otherwise their distance is the smallest end-point-to-segment
    distance (zero when they touch).
    """
    def side(s, x, y):
        return f"({s}.dx * ({y} - {s}.y1) - {s}.dy * ({x} - {s}.x1))"

    def ends(s):
        return (f"{s}.x1", f"{s}.y1"), (f"({s}.x1 + {s}.dx)", f"({s}.y1 + {s}.dy)")

    def apart(s, other):
        return " * ".join(side(s, x, y) for x, y in ends(other)) + " < 0"

    d2 = ", ".join(_seg_dist2_sql(x, y, s) for s, o in (("own", "other"), ("other", "own")) for x, y in ends(o))
    return (f"({apart('own', 'other')} AND {apart('other', 'own')})"
            f" OR least({d2}) < {float(distance) ** 2!r}D OR least({d2}) = 0D")


def region_vertices_points(regions: DataFrame) -> DataFrame:
    """Every vertex of region polygons as a point row ``(vname, lon, lat)``."""
    pts = regions.select(F.col("name").alias("vname"), F.explode(F.flatten("rings")).alias("p"))
    return pts.select("vname", F.col("p.x").alias("lon"), F.col("p.y").alias("lat")).distinct()


def reach_pairs(sources: DataFrame, targets: DataFrame, distance: float, tile: float | None = None) -> DataFrame:
    """Pairs ``(source, target)`` of regions where the source reaches into the target's zone.

    A source reaches a target when one of its vertices is inside the target or within
    ``distance`` of its edges (a zone join of the vertices), or one of its edges crosses or
    comes within ``distance`` of a target edge.  Distances are Web Mercator units; self pairs are
    left out.

    Edges are compared only for pairs that the vertices did not link, in the tiles that both
    regions have: those tiles are found first, from tile numbers alone, and then single segments
    are joined on them.
    """
    tile = tile or choose_tile(distance)
    d = max(float(distance), 1e-9)
    by_vertex = (
        locate_points(region_vertices_points(sources), targets, d, tile=tile, keep="zone")
        .select(F.col("vname").alias("source"), F.col("region").alias("target"))
        .filter(F.col("source") != F.col("target"))
        .distinct().checkpoint()
    )
    own = _segments_by_tile(region_edges(sources), tile, 0.0).toDF("source", "tx", "ty", "own")
    other = _segments_by_tile(region_edges(targets), tile, d).toDF("target", "tx", "ty", "other")
    shared = own.select("source", "tx", "ty").distinct().join(other.select("target", "tx", "ty").distinct(), ["tx", "ty"])
    unsettled = shared.where("source <> target").join(by_vertex, ["source", "target"], "left_anti").checkpoint()
    segments = own.join(unsettled, ["source", "tx", "ty"]).join(other, ["target", "tx", "ty"])
    by_edge = segments.where(_segments_meet_sql(d)).select("source", "target").distinct()
    return by_vertex.unionByName(by_edge)


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components: ``name`` and ``group_id``, the smallest name of its component.

    ``nodes`` has ``name``; ``links`` has ``a, b`` (either direction), of any type with an order.  Each
    round every node moves to whichever comes first of itself and its neighbours in a hashed order, and
    links are redrawn between the places moved to; so long chains shrink as fast as stars.  Each round
    is stored, and the loop ends when no link is left.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("name"))
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    places = nodes.select("name", F.col("name").alias("place")).distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("place", "other")
        moves = both.groupBy("place").agg(F.min(order("other")).alias("first"))
        moves = stored(moves.select("place", F.least(order("place"), "first").getField("name").alias("next")), "moves")
        places = stored(places.join(moves, "place", "left").select("name", F.coalesce("next", "place").alias("place")), "places")
        edges = edges.join(moves.toDF("a", "next_a"), "a").join(moves.toDF("b", "next_b"), "b").where("next_a <> next_b")
        edges = stored(edges.select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(), "links")
    smallest = places.groupBy("place").agg(F.min("name").alias("group_id"))
    return places.join(smallest, "place").select("name", "group_id")
