"""Rectangular and hexagonal binning of points, and 0-to-1 scaling of bin values.

Both binners are a per-row cell computation followed by one ``groupBy``; Spark's partial
aggregation leaves each task with at most one row per occupied cell before the shuffle, so a
cell holding a third of all points costs no more than any other.  Extents enter as literals or
as one-row scalar subqueries, never as a join with the points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.operators.stations import is_finite


def _cell_index(v: Column, lo: Column, width: Column, n: int) -> Column:
    """Histogram cell of ``v``: half-open cells, the last one closed.

    ``floor`` is corrected by comparing with the cell edges ``lo + i * width`` so a value lying
    exactly on an inner edge lands in the cell that edge opens.
    """
    i0 = F.floor((v - lo) / width).cast("int")
    i1 = (
        F.when(v < lo + i0 * width, i0 - 1)
        .when(v >= lo + (i0 + 1) * width, i0 + 1)
        .otherwise(i0)
    )
    return F.least(F.greatest(i1, F.lit(0)), F.lit(n - 1))


def _cell_center(i: Column, lo: Column, hi: Column, width: Column, n: int) -> Column:
    left = lo + i * width
    right = F.when(i == n - 1, hi).otherwise(lo + (i + 1) * width)
    return (left + right) / 2


def grid_cells(points: DataFrame, xmin, ymin, xmax, ymax, nx: int = 14, ny: int = 14,
               lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``ix, iy, center_lon, center_lat`` for points inside the bounds; drop the others.

    Bounds may be numbers or columns (per-row bounds, e.g. one set per region).
    """
    x0, y0, x1, y1 = (_lit_or_col(v) for v in (xmin, ymin, xmax, ymax))
    wx = (x1 - x0) / F.lit(float(nx))
    wy = (y1 - y0) / F.lit(float(ny))
    x, y = F.col(lon), F.col(lat)
    inside = (x >= x0) & (x <= x1) & (y >= y0) & (y <= y1)
    kept = points.filter(inside)
    ix = _cell_index(x, x0, wx, nx)
    iy = _cell_index(y, y0, wy, ny)
    kept = kept.withColumns({"ix": ix, "iy": iy})
    return kept.withColumns(
        {
            "center_lon": _cell_center(F.col("ix"), x0, x1, wx, nx),
            "center_lat": _cell_center(F.col("iy"), y0, y1, wy, ny),
        }
    )


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def hex_extent(points: DataFrame, lon: str = "lon", lat: str = "lat") -> Column:
    """Scalar subquery: the hexagon extent ``{xmin, xmax, ymin, ymax}`` of the points.

    The bounding box, with a zero-width axis widened on each side by 10% of its absolute value
    (0.1 at zero), then x padded on each side by 1e-9 of its width.
    """
    b = points.agg(F.min(lon).alias("x0"), F.max(lon).alias("x1"), F.min(lat).alias("y0"), F.max(lat).alias("y1"))

    def widen(lo, hi):
        pad = F.when(F.col(lo) == 0, F.lit(0.1)).otherwise(F.abs(F.col(lo)) * 0.1)
        same = F.col(lo) == F.col(hi)
        return (
            F.when(same, F.col(lo) - pad).otherwise(F.col(lo)),
            F.when(same, F.col(hi) + pad).otherwise(F.col(hi)),
        )

    x0, x1 = widen("x0", "x1")
    y0, y1 = widen("y0", "y1")
    b = b.select(x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))
    padding = (F.col("x1") - F.col("x0")) * 1e-9
    return b.select(
        F.struct(
            (F.col("x0") - padding).alias("xmin"),
            (F.col("x1") + padding).alias("xmax"),
            F.col("y0").alias("ymin"),
            F.col("y1").alias("ymax"),
        )
    ).scalar()


def hex_cells(points: DataFrame, extent: Column, gridsize: int = 18, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add the hexagon key ``hx, hy`` (twice the chosen centre) and its centre in degrees.

    Lattice: ``nx = gridsize`` columns, ``ny = floor(nx / sqrt(3))`` rows.  Of the two candidate
    centres, the rectangular-lattice ``A = (rint u, rint v)`` (half to even) and the offset
    ``B = (floor u + .5, floor v + .5)``, A wins when ``du^2 + 3 dv^2`` is strictly smaller.
    """
    nx = float(gridsize)
    ny = float(math.floor(gridsize / math.sqrt(3)))
    sx = (extent.xmax - extent.xmin) / F.lit(nx)
    sy = (extent.ymax - extent.ymin) / F.lit(ny)
    u = (F.col(lon) - extent.xmin) / sx
    v = (F.col(lat) - extent.ymin) / sy
    pts = points.withColumns({"_u": u, "_v": v})
    u, v = F.col("_u"), F.col("_v")
    ax, ay = F.rint(u), F.rint(v)
    bx, by = F.floor(u) + 0.5, F.floor(v) + 0.5
    da = (u - ax) ** 2 + 3 * (v - ay) ** 2
    db = (u - bx) ** 2 + 3 * (v - by) ** 2
    use_a = da < db
    hx = F.when(use_a, 2 * ax).otherwise(2 * bx).cast("int")
    hy = F.when(use_a, 2 * ay).otherwise(2 * by).cast("int")
    pts = pts.withColumns({"hx": hx, "hy": hy}).drop("_u", "_v")
    return pts.withColumns(
        {
            "center_lon": extent.xmin + F.col("hx") * sx / 2,
            "center_lat": extent.ymin + F.col("hy") * sy / 2,
        }
    )


def hexbin(points: DataFrame, weight: str | None = None, gridsize: int = 18, min_count: int = 1,
           lon: str = "lon", lat: str = "lat", reducers: dict[str, Column] | None = None) -> DataFrame:
    """Hexagons with at least ``min_count`` points: ``(hx, hy, center_lon, center_lat, n[, total])``.

    Points whose coordinate (or weight, when given) is null or not finite are dropped first;
    the extent comes from the remaining points.  ``total`` is the sum of ``weight``; ``reducers`` names further
    aggregates to take over each hexagon's points.
    """
    cond = is_finite(lon) & is_finite(lat)
    if weight is not None:
        cond = cond & is_finite(weight)
    # Two passes over the points (extent, then cells): materialise them once in the shared
    # checkpoint folder so the upstream plan is not run twice.
    pts = points.filter(cond).checkpoint(eager=True)
    extent = hex_extent(pts, lon, lat)
    cells = hex_cells(pts, extent, gridsize, lon, lat)
    aggs = [F.first("center_lon").alias("center_lon"), F.first("center_lat").alias("center_lat"),
            F.count(F.lit(1)).alias("n")]
    if weight is not None:
        aggs.append(F.sum(F.col(weight)).cast("long").alias("total"))
    aggs += [reducer.alias(name) for name, reducer in (reducers or {}).items()]
    out = cells.groupBy("hx", "hy").agg(*aggs)
    return out.filter(F.col("n") >= min_count)


def scale_bins(bins: DataFrame, value: str, size_factor: int | None = None) -> DataFrame:
    """Add ``intensity`` = min-max scaled ``value`` in 0..1 (0 when all values are equal).

    With ``size_factor``, also ``size = value * size_factor``.  The minimum and maximum are a
    one-row scalar subquery.
    """
    mm = bins.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    v = F.col(value).cast("double")
    span = mm.hi.cast("double") - mm.lo.cast("double")
    intensity = F.when(span > 0, (v - mm.lo.cast("double")) / span).otherwise(F.lit(0.0))
    out = bins.withColumn("intensity", intensity)
    if size_factor is not None:
        out = out.withColumn("size", F.col(value) * F.lit(size_factor))
    return out
