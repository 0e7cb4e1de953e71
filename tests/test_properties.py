"""Independent algorithms and plan checks.

Grid cells against NumPy's histogram2d, hexagon assignment against a brute-force search over
lattice centres, the digit rule against Python's re, and the physical plans of the jobs.
"""

import contextlib
import io
import math
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas.functions.tags import first_int
from chargeatlas.operators.binning import grid_cells, hex_cells, hex_extent
from chargeatlas.plans import maps as M
from chargeatlas.plans import power as P
from tests.conftest import sf_dir


def _points(spark, xs, ys):
    return spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "lon double, lat double")


def test_grid_matches_numpy_histogram(spark):
    rng = random.Random(7)
    x0, x1, y0, y1 = 13.1, 19.9, 41.7, 47.1
    xs = [rng.uniform(x0, x1) for _ in range(3000)] + [x0, x1, x1, x0 + (x1 - x0) / 14 * 5]
    ys = [rng.uniform(y0, y1) for _ in range(3000)] + [y0, y1, y0, y1]
    cells = grid_cells(_points(spark, xs, ys), x0, y0, x1, y1).groupBy("ix", "iy").count().collect()
    got = {(r.ix, r.iy): r["count"] for r in cells}
    h, _, _ = np.histogram2d(xs, ys, bins=[np.linspace(x0, x1, 15), np.linspace(y0, y1, 15)])
    want = {(i, j): int(h[i, j]) for i in range(14) for j in range(14) if h[i, j] > 0}
    assert got == want


def _hex_brute(u, v):
    """Nearest lattice centre by search: integer lattice A, half-integer lattice B, metric du^2 + 3 dv^2,
    A only when strictly nearer."""
    best = None
    for cx in range(math.floor(u) - 1, math.floor(u) + 3):
        for cy in range(math.floor(v) - 1, math.floor(v) + 3):
            for ax, ay, is_a in ((cx, cy, True), (cx + 0.5, cy + 0.5, False)):
                d = (u - ax) ** 2 + 3 * (v - ay) ** 2
                key = (d, 0 if not is_a else 1)
                if best is None or key < best[0]:
                    best = (key, (int(2 * ax), int(2 * ay)))
    return best[1]


def test_hexagons_match_brute_force(spark):
    rng = random.Random(11)
    xs = [rng.uniform(13.0, 20.0) for _ in range(2000)]
    ys = [rng.uniform(41.0, 47.0) for _ in range(2000)]
    pts = _points(spark, xs, ys)
    ext = hex_extent(pts)
    got = hex_cells(pts, ext).select("lon", "lat", "hx", "hy").collect()
    x0, x1 = min(xs), max(xs)
    pad = (x1 - x0) * 1e-9
    xmin, xmax, ymin, ymax = x0 - pad, x1 + pad, min(ys), max(ys)
    sx, sy = (xmax - xmin) / 18, (ymax - ymin) / 10
    mismatches = 0
    for r in got:
        u, v = (r.lon - xmin) / sx, (r.lat - ymin) / sy
        # Points within 1e-9 of a decision boundary may fall either way in floating point.
        if _hex_brute(u, v) != (r.hx, r.hy):
            mismatches += 1
    assert mismatches == 0


def _first_int_python(s):
    if s is None:
        return None
    m = re.search(r"[0-9]+", s, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(0))
    return v if v <= 2147483647 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 .,;-kWx０１２٣", max_size=14)), min_size=1, max_size=20))
def test_digit_rule_matches_python_regex(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", first_int("v").alias("n")).collect()}
    assert got == {i: _first_int_python(v) for i, v in enumerate(values)}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_power_plan_pushes_filter_and_stays_in_jvm(spark):
    plan = _plan(P.compute_station_power(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(amenity), EqualTo(amenity,charging_station)]" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_zone_plan_broadcasts_the_index(spark):
    plan = _plan(M.stations_in_zone(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<id:bigint,osm_type:string,lon:double,lat:double,amenity:string>" in plan
