"""Points near each other on the sphere: the nearest at any distance, and groups of neighbours.

Points are filed in cubes around the unit sphere, where neither the poles nor the date line are special
and straight distances order points as great circles do. Each cube knows the box around its points. Boxes
settle nearly all questions, so the work depends on the number of occupied cubes near a point and not on
how many points a cube holds.
"""

from __future__ import annotations

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.geo import EARTH_RADIUS, great_circle, on_unit_sphere
from chargeatlas.operators.spatial import connected_groups
from chargeatlas.session import stored

# The search for the nearest point halves cubes STEP times from one of its LEVELS to the next, down to edges of 12 m.
STEP, LEVELS = 4, 5
# Edge of the cube around everything: a bit more than the sphere needs, so that no point lies on its far side.
WHOLE = 2.000001
# Room for rounding in squared distances on the unit sphere.
SLACK = "* (1 + 1e-9) + 1e-18"
# Cubes of linked points are cut into SPLIT parts an edge when their boxes don't tell.
SPLIT = 8
# Cubes are compared within blocks of 2 ** BLOCK cubes an edge.
BLOCK = 3


def _cube(edge: float) -> Column:
    """The cube of the point ``p``, numbered along each axis."""
    return F.struct(*[F.floor((F.col(f"p.{a}") + 1) / edge).alias(a) for a in "xyz"])


def _box() -> list[Column]:
    """Aggregates: the box around all points ``p``, from ``x0`` to ``x1`` and so on."""
    return [f(f"p.{a}").alias(f"{a}{end}") for a in "xyz" for end, f in enumerate((F.min, F.max))]


def _squared(gap: str) -> str:
    return " + ".join(f"pow({gap.replace('#', a)}, 2)" for a in "xyz")


# ---------------------------------------------------------------- nearest


def cube_tree(points: DataFrame) -> DataFrame:
    """``level``, ``parent`` and its ``children``: the occupied cubes inside it with their boxes.

    ``points`` has ``p`` on the unit sphere. A cube has at most as many children as the sphere cuts parts of it.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), _cube(WHOLE / 2 ** (STEP * i)).alias("cube")) for i in range(1, LEVELS + 1)]))
    cubes = points.select("p", levels.alias("c")).groupBy("c.level", "c.cube").agg(*_box())
    parent = F.struct(*[F.shiftright(F.col(f"cube.{a}"), STEP).alias(a) for a in "xyz"])
    return cubes.groupBy("level", parent.alias("parent")).agg(
        F.collect_list(F.struct("cube", *[f"{a}{end}" for a in "xyz" for end in (0, 1)])).alias("children"))


def nearest_point(points: DataFrame, targets: DataFrame, name: list[str]) -> DataFrame:
    """``points`` with the columns ``name`` of the nearest row of ``targets`` and ``distance_m``, however far away it is.

    Both have ``lon`` and ``lat``. Of equally near targets the first in the order of ``name`` counts; without any
    target the new columns are null. From the whole sphere down, each point keeps the cubes that can hold its
    nearest target: those that begin before another one ends. Equal positions are searched once.
    """
    places = targets.groupBy("lon", "lat").agg(F.min(F.struct(*name)).alias("target")).withColumn("p", on_unit_sphere("lon", "lat")).checkpoint()
    tree = cube_tree(places).checkpoint()
    whole = F.array(F.struct(*[F.lit(0).cast("long").alias(a) for a in "xyz"]))
    front = points.select("lon", "lat").distinct().withColumn("cubes", whole)
    low = _squared("greatest(c.#0 - p.#, p.# - c.#1, 0D)")
    high = _squared("greatest(abs(c.#0 - p.#), abs(c.#1 - p.#))")
    for level in range(1, LEVELS + 1):
        inner = tree.where(F.col("level") == level).select("parent", "children")
        # The first level has one row.
        inner = F.broadcast(inner) if level == 1 else inner
        met = front.select("lon", "lat", F.explode("cubes").alias("parent")).join(inner, "parent").withColumn("p", on_unit_sphere("lon", "lat"))
        near = met.select("lon", "lat", F.expr(f"transform(children, c -> struct(c.cube AS cube, {low} AS low, {high} AS high))").alias("near"))
        near = near.withColumn("reach", F.expr("array_min(transform(near, c -> c.high))"))
        near = near.select("lon", "lat", "reach", F.expr(f"filter(near, c -> c.low <= reach {SLACK})").alias("near"))
        best = near.groupBy("lon", "lat").agg(F.min("reach").alias("reach"), F.flatten(F.collect_list("near")).alias("near"))
        front = best.select("lon", "lat", F.expr(f"transform(filter(near, c -> c.low <= reach {SLACK}), c -> c.cube)").alias("cubes"))
    filed = places.select(_cube(WHOLE / 2 ** (STEP * LEVELS)).alias("cube"), "target", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
    found = front.select("lon", "lat", F.explode("cubes").alias("cube")).join(filed, "cube")
    away = F.struct(great_circle("lon", "lat", "to_lon", "to_lat").alias("distance_m"), "target")
    found = found.groupBy("lon", "lat").agg(F.min(away).alias("nearest"))
    return points.join(found, ["lon", "lat"], "left").select(
        *[points[c] for c in points.columns], *[F.col(f"nearest.target.{c}").alias(c) for c in name], "nearest.distance_m")


# ---------------------------------------------------------------- groups of neighbours


def _side(cubes: DataFrame, name: str) -> DataFrame:
    """``cubes`` as one side of a pair: the cube as ``name``, and all else that is known of it."""
    return cubes.select(F.col("cube").alias(name), F.struct(*[c for c in cubes.columns if c != "cube"]).alias(f"box_{name}"))


def _gaps(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the squared distances between their boxes at least and at most."""
    low = _squared("greatest(box_a.#0 - box_b.#1, box_b.#0 - box_a.#1, 0D)")
    high = _squared("greatest(abs(box_a.#0 - box_b.#1), abs(box_b.#0 - box_a.#1))")
    return pairs.withColumns({"low": F.expr(low), "high": F.expr(high)})


def _cubes_around(cubes: DataFrame) -> DataFrame:
    """Pairs of cubes at most two apart along each axis, once each.

    Every cube is filed in its own block; the second of a pair also in all blocks that it can be met from.
    """
    block = lambda s: "struct(" + ", ".join(f"shiftright(cube.{a} + {n}L, {BLOCK}) AS {a}" for a, n in zip("xyz", s)) + ")"
    corners = "array_distinct(array(" + ", ".join(map(block, itertools.product((-2, 2), repeat=3))) + "))"
    first = _side(cubes, "a").withColumn("block", F.expr(block((0, 0, 0)).replace("cube.", "a.")))
    second = _side(cubes, "b").withColumn("block", F.explode(F.expr(corners.replace("cube.", "b."))))
    apart = " AND ".join(f"abs(a.{x} - b.{x}) <= 2" for x in "xyz")
    return first.join(second, "block").where(f"a < b AND {apart}").drop("block")


def neighbour_groups(points: DataFrame, name: list[str], reach: float) -> DataFrame:
    """``points`` with ``site``: the first ``name`` that can be reached in steps shorter than ``reach`` metres.

    ``points`` has ``lon`` and ``lat``; the columns ``name`` tell its rows apart. All points of a cube are within
    reach of each other, so each cube is one node, and crowded ones cost no more than others. Two cubes are linked
    if any of their points are; where their boxes don't tell, both are cut into smaller cubes until they do.
    """
    limit = 4 * math.sin(min(reach / (2 * EARTH_RADIUS), math.pi / 2)) ** 2
    edge = math.sqrt(limit / 3) * (1 - 1e-9)
    placed = points.withColumn("p", on_unit_sphere("lon", "lat")).withColumn("cube", _cube(edge))
    placed = stored(placed, "placed")
    cubes = stored(placed.groupBy("cube").agg(F.min(F.struct(*name)).alias("first"), *_box()), "cubes")

    # Cubes more than two apart along an axis are out of reach.
    near = _gaps(_cubes_around(cubes)).select(F.col("box_a.first").alias("first_a"), F.col("box_b.first").alias("first_b"), "a", "b", "low", "high")
    parts, links = placed.select("p", "cube"), []
    while True:
        near = stored(near.where(F.col("low") < limit), "near-cubes")
        # Boxes of some micrometres tell as much as rounding lets them.
        linked = F.col("high") < limit if edge > 1e-12 else F.lit(True)
        links.append(near.where(linked).select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).distinct())
        unsettled = stored(near.where(~linked).join(links[-1].toDF("first_a", "first_b"), ["first_a", "first_b"], "left_anti"), "unsettled")
        if unsettled.isEmpty():
            break
        edge /= SPLIT
        asked = unsettled.select(F.explode(F.array("a", "b")).alias("cube")).distinct()
        parts = parts.join(asked, "cube", "left_semi").select("p", F.col("cube").alias("whole"), _cube(edge).alias("cube")).distinct()
        parts = stored(parts, "parts")
        inside, boxes = parts.select("whole", "cube").distinct(), stored(parts.groupBy("cube").agg(*_box()), "boxes")
        cut = unsettled.select("first_a", "first_b", "a", "b").join(inside.toDF("a", "part_a"), "a").join(inside.toDF("b", "part_b"), "b")
        near = cut.select("first_a", "first_b", F.col("part_a").alias("a"), F.col("part_b").alias("b"))
        near = _gaps(near.join(_side(boxes, "a"), "a").join(_side(boxes, "b"), "b"))
        near, parts = near.drop("box_a", "box_b"), parts.select("p", "cube")

    groups = connected_groups(cubes.select(F.col("first").alias("name")), functools.reduce(DataFrame.unionByName, links))
    sites = cubes.select("cube", F.col("first").alias("name")).join(groups, "name").select("cube", F.col("group_id").alias("site"))
    return placed.join(sites, "cube").select(*points.columns, "site")
