import math
import random

import pytest

from chargeatlas.operators import spatial as S
from chargeatlas.plans import maps as M
from chargeatlas.plans import maps_sql as Q
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_within_and_zone_match_brute_force(spark, sf):
    d = sf_dir(sf)
    assert_same(M.stations_within_region(spark, d), d, Q.STATIONS_WITHIN_REGION_SQL)
    assert_same(M.stations_in_zone(spark, d), d, Q.STATIONS_IN_ZONE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_density_matches_brute_force(spark, sf):
    d = sf_dir(sf)
    assert_same(M.station_density(spark, d), d, Q.STATION_DENSITY_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("power_hexbin", Q.POWER_HEXBIN_SQL),
    ("hexbin_all_stations", Q.HEXBIN_ALL_STATIONS_SQL),
    ("hexbin_station_counts", Q.HEXBIN_STATION_COUNTS_SQL),
    ("zone_membership", Q.ZONE_MEMBERSHIP_SQL),
    ("stations_per_region", Q.STATIONS_PER_REGION_SQL),
    ("places_in_zone", Q.PLACES_IN_ZONE_SQL),
    ("places_in_regions", Q.PLACES_IN_REGIONS_SQL),
    ("grid_power_sum", Q.GRID_POWER_SUM_SQL),
    ("density_all_regions", Q.DENSITY_ALL_REGIONS_SQL),
    ("zone_counts_by_distance", Q.ZONE_COUNTS_BY_DISTANCE_SQL),
    ("operator_zone_power", Q.OPERATOR_ZONE_POWER_SQL),
    ("density_bubbles", Q.DENSITY_BUBBLES_SQL),
    ("hexbin_intensity", Q.HEXBIN_INTENSITY_SQL),
    ("station_bounds", Q.STATION_BOUNDS_SQL),
    ("stations_mercator", Q.STATIONS_MERCATOR_SQL),
    ("hydrogen_density", Q.HYDROGEN_DENSITY_SQL),
    ("station_density_by_operator", Q.STATION_DENSITY_BY_OPERATOR_SQL),
])
def test_map_jobs_match_brute_force(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same(getattr(M, name)(spark, d), d, sql)


def test_mercator_round_trip(spark):
    from pyspark.sql import functions as F
    df = M.stations_mercator(spark, sf_dir("odd"))
    clamped = F.greatest(F.least(F.col("lat"), F.lit(85.05112878)), F.lit(-85.05112878))
    bad = df.filter((F.abs(F.col("lon_back") - F.col("lon")) > 1e-8) | (F.abs(F.col("lat_back") - clamped) > 1e-8))
    assert bad.count() == 0


def test_zone_grows_with_distance(spark):
    rows = sorted(M.zone_counts_by_distance(spark, sf_dir("odd")).collect(), key=lambda r: r.distance)
    assert [r.n for r in rows] == sorted(r.n for r in rows)


def test_distances_meet_few_edges(spark):
    """A made-up round region of 1,500 edges: exact distances, though each tile keeps a small part of the edges."""
    corners = [(10 + 3 * math.cos(2 * math.pi * i / 1500), 3 * math.sin(2 * math.pi * i / 1500)) for i in range(1500)]
    ring = [{"x": x, "y": y} for x, y in corners + corners[:1]]
    regions = spark.createDataFrame([("Round", 1, [ring])], "name string, part long, rings array<array<struct<x:double,y:double>>>")
    index = S.prepare_index(regions, 200000.0, parts=S.DISTANCE_PARTS)
    assert index.selectExpr("avg(size(near_edges))").first()[0] < 150

    rng = random.Random(3)
    spots = [(i, rng.uniform(4, 16), rng.uniform(-6, 6)) for i in range(400)]
    found = S.locate_points(spark.createDataFrame(spots, "id long, lon double, lat double"), regions, 200000.0, keep="distance")
    found = {r.id: (r.inside, r.edge_distance) for r in found.collect()}
    units = lambda lon, lat: (6378137 * math.radians(lon), 6378137 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))
    line = [units(*c) for c in corners + corners[:1]]
    for i, lon, lat in spots:
        x, y = units(lon, lat)
        nearest = math.inf
        for (x1, y1), (x2, y2) in zip(line, line[1:]):
            t = max(0, min(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)))
            nearest = min(nearest, math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1)))
        inside = math.hypot(lon - 10, lat) < 3
        assert (i in found) == (inside or nearest < 200000)
        if i in found:
            assert found[i] == (inside, pytest.approx(nearest, abs=1e-3) if nearest < 200000 else None)
