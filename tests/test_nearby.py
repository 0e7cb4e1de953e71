"""Nearest stations, charging sites and positions of mapped areas. Points of the small cases are made up for the test."""

import math
import random

import pytest

from chargeatlas.operators import versions
from chargeatlas.operators.nearby import nearest_point, neighbour_groups
from chargeatlas.operators.spatial import connected_groups
from chargeatlas.plans import feed, feed_sql, nearby
from tests.conftest import assert_same, sf_dir

RADIUS = 6378137.0


def metres(a, b):
    (lon, lat), (lon2, lat2) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * RADIUS * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (nearby.nearest_station_per_place, nearby.NEAREST_STATION_PER_PLACE_SQL),
    (nearby.charging_sites, nearby.CHARGING_SITES_SQL),
    (feed.locate_mapped_stations, feed_sql.LOCATE_MAPPED_STATIONS_SQL),
])
def test_jobs_match_sql(spark, sf, job, sql):
    assert_same(job(spark, sf_dir(sf)), sf_dir(sf), sql)


def test_nearest_point_anywhere_on_the_sphere(spark):
    rng = random.Random(4)
    spots = [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(60)]
    spots += [(179.9999, 10.0), (-179.9999, 10.0), (0.0, 90.0), (30.0, -90.0), (5.0, 5.0), (5.0, 5.0)]
    spots += [(16 + rng.gauss(0, 1e-5), 45 + rng.gauss(0, 1e-5)) for _ in range(300)]  # most targets stand on one spot
    asked = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(150)] + [(180.0, 10.0), (77.0, 89.99), (5.0, 5.0), (16.0, 45.0)]
    targets = spark.createDataFrame([(i, "node", *p) for i, p in enumerate(spots)], "id long, kind string, lon double, lat double")
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)], "place long, lon double, lat double")
    found = {r.place: r for r in nearest_point(points, targets, ["id", "kind"]).collect()}
    assert len(found) == len(asked)
    for i, p in enumerate(asked):
        best = min((metres(p, q), j) for j, q in enumerate(spots))
        assert found[i].distance_m == pytest.approx(best[0], abs=1e-3)
        assert found[i].id == best[1] or metres(p, spots[found[i].id]) == pytest.approx(best[0], abs=1e-6)
    assert found[152].id == 64  # of two targets on the same spot the first


def test_nearest_point_without_targets(spark):
    points = spark.createDataFrame([(1, 2.0, 3.0)], "place long, lon double, lat double")
    nobody = spark.createDataFrame([], "id long, lon double, lat double")
    assert [tuple(r) for r in nearest_point(points, nobody, ["id"]).collect()] == [(1, 2.0, 3.0, None, None)]


def sites_by_brute_force(spots, reach):
    site = list(range(len(spots)))
    links = [(i, j) for i in range(len(spots)) for j in range(i) if metres(spots[i], spots[j]) < reach]
    while any(site[i] != site[j] for i, j in links):
        for i, j in links:
            site[i] = site[j] = min(site[i], site[j])
    return site


@pytest.mark.parametrize("reach", [100.0, 15.0])
def test_sites_in_crowds_and_chains(spark, reach):
    rng = random.Random(6)
    step = reach / RADIUS * 180 / math.pi
    spots = [(20 + 0.9 * step * i, 0.0) for i in range(40)]  # a chain
    spots += [(10 + rng.uniform(0, 12) * step, 50 + rng.uniform(0, 8) * step) for _ in range(120)]
    spots += [(30.0, 40.0)] * 80  # a third of all stations on one spot
    crowd = lambda lat: [(40 + rng.uniform(0, 0.3) * step, lat + rng.uniform(0, 0.3) * step) for _ in range(30)]
    spots += crowd(0.0) + crowd(1.2 * step)  # two crowds about one reach apart
    spots += [(180 - 0.3 * step, 0.0), (-180 + 0.3 * step, 0.0), (0.0, 90.0), (120.0, 90 - 0.5 * step)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "id long, lon double, lat double").repartition(5)
    found = {r.id: r.site.id for r in neighbour_groups(points, ["id"], reach).collect()}
    assert [found[i] for i in range(len(spots))] == sites_by_brute_force(spots, reach)


def test_long_chains_leave_a_small_size_estimate(spark):
    """Spark keeps the estimate on the driver, where its digits must not multiply from round to round."""
    links = spark.range(600).selectExpr("id AS a", "id + 1 AS b")
    groups = connected_groups(spark.range(601).toDF("name"), links)
    assert groups.where("group_id = 0").count() == 601
    assert int(str(groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10**15


def test_positions_of_areas(spark, monkeypatch):
    station = {"amenity": "charging_station"}
    rows = [
        ("way", 1, 1, True, None, None, station, [1, 2, 3, 1]),  # a closed ring: its first node counts once
        ("way", 2, 1, True, None, None, station, [3, 4, 99, None]),  # node 4 is deleted, node 99 unknown
        ("way", 3, 1, True, None, None, station, None),
        ("way", 4, 1, True, None, None, {"amenity": "fuel"}, [5]),
        ("relation", 1, 1, True, None, None, station, None),
        ("node", 1, 1, True, 0.0, 0.0, None, None), ("node", 1, 2, True, 3.0, 0.0, None, None), ("node", 1, 2, True, 3.0, 0.0, None, None),
        ("node", 2, 1, True, 0.0, 3.0, None, None), ("node", 3, 1, True, 6.0, 6.0, None, None),
        ("node", 4, 1, True, 9.0, 9.0, None, None), ("node", 4, 2, False, None, None, None, None),
        ("node", 7, 1, True, 1.0, 2.0, station, None),
    ]
    table = spark.createDataFrame(rows, "element_type string, id long, version int, visible boolean, lon double, lat double, "
                                        "tags map<string,string>, nds array<long>")
    want = [("node", 7, 1.0, 2.0, None, None), ("relation", 1, None, None, None, None), ("way", 1, 3.0, 3.0, 3, 3),
            ("way", 2, 6.0, 6.0, 3, 1), ("way", 3, None, None, 0, 0)]
    for bound in (versions.SMALL_NODE_SET, 0):
        monkeypatch.setattr(versions, "SMALL_NODE_SET", bound)
        found = feed.locate_stations(table, versions.current_where(table, versions.amenity_is()))
        assert sorted(tuple(r) for r in found.select("osm_type", "id", "lon", "lat", "n_nodes", "n_found").collect()) == want
