import json

import pytest

from chargeatlas.operators.spatial import locate_points, reach_pairs, regions_named
from chargeatlas.operators import regions as R


def test_search_folds_unicode_case(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Čakovec", None, None), ("čAKOVEC", None, None), ("Zagreb", None, None), (None, None, None)],
                               "name string, code string, geometry string")
    assert sorted(r.name for r in R.search_regions(df, "čak").collect()) == ["Čakovec", "čAKOVEC"]


def test_quarantine_reasons(spark, scratch):
    # Made-up geometries: a good square, an open ring, a short ring, a point, broken text and null.
    rows = [
        ("ok", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1],[0,0]]]}'),
        ("open", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}'),
        ("short", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}'),
        ("point", '{"type":"Point","coordinates":[0,0]}'),
        ("cut", '{"type":"Polygon","coordinates":[[[0,0],[1,'),
        ("none", None),
    ]
    df = spark.createDataFrame([(n, None, g) for n, g in rows], "name string, code string, geometry string")
    got = {r.name: r.reason for r in R.quarantined_regions(df).collect()}
    assert got == {"short": "short_ring", "point": "wrong_type", "cut": "unparsable", "none": "null"}
    parsed = {r.name: r.n_vertices for r in R.parse_regions(df).collect()}
    assert parsed == {"ok": 5, "open": 5}


def _box(west, south, east, north):
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def test_regions_that_only_cross_reach_each_other(spark):
    """Two long bars cross with all corners far apart; a third bar lies out of reach of both."""
    rows = [("across", "a", _box(0, 5, 10, 5.1)), ("up", "b", _box(5, 0, 5.1, 10)), ("away", "c", _box(0, 20, 10, 20.1))]
    shapes = regions_named(spark.createDataFrame(rows, "name string, code string, geometry string"))
    pairs = {tuple(r) for r in reach_pairs(shapes, shapes, 1000.0).collect()}
    assert pairs == {("across", "up"), ("up", "across")}


def test_region_of_many_features_keeps_each_polygon_apart(spark):
    """A repeated geometry under two codes, an overlapping one and a far one are one region, without holes."""
    rows = [("r", "a", _box(0, 0, 2, 2)), ("r", "b", _box(0, 0, 2, 2)), ("r", "c", _box(1, 1, 3, 3)), ("r", "d", _box(50, 0, 51, 1))]
    shapes = regions_named(spark.createDataFrame(rows, "name string, code string, geometry string"))
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 2.5, 2.5), (4, 50.5, 0.5), (5, 30.0, 0.5), (6, -1.0, 0.5)], "id int, lon double, lat double")
    assert sorted(r.id for r in locate_points(points, shapes, keep="inside").collect()) == [1, 2, 3, 4]
