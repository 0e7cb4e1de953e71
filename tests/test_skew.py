"""Results stay whole and exact when one key holds a third of all rows.

The inputs are made up for the test: a station delivered thousands of times, one operator on a
third of the stations, and a third of the stations at one spot inside the focus region.
"""

from pyspark.sql import functions as F

from chargeatlas.operators.binning import hexbin
from chargeatlas.operators.power import station_power
from chargeatlas.operators.spatial import locate_points, regions_named
from chargeatlas.operators.stations import charging_stations
from chargeatlas.plans.power import power_per_operator
from chargeatlas.sources.tables import read_region_shapes
from tests.conftest import sf_dir


def _extract(spark, n=3000):
    rows = []
    for i in range(n):
        op = "Hot Op" if i % 3 == 0 else f"Op {i % 50}"
        lon, lat = (16.0, 45.2) if i % 3 == 1 else (14.0 + (i % 97) * 0.05, 43.0 + (i % 89) * 0.05)
        rows.append((i, "node", lon, lat, "charging_station", f"S{i}", op, '{"capacity":"2","power":"22 kW"}'))
    hot = (0, "node", 14.0, 43.0, "charging_station", "S0", "Hot Op", '{"capacity":"2","power":"22 kW"}')
    rows += [hot] * (n // 2)  # one station delivered again and again
    schema = "id long, osm_type string, lon double, lat double, amenity string, name string, operator string, tags string"
    return spark.createDataFrame(rows, schema).repartition(8)


def test_repeated_station_counts_once(spark):
    st = charging_stations(_extract(spark))
    assert st.count() == 3000
    assert st.filter(F.col("id") == 0).count() == 1


def test_hot_operator_totals(spark):
    power = station_power(charging_stations(_extract(spark)))
    by_op = {r.operator: (r.n_stations, r.sum_kw) for r in power_per_operator(power).collect()}
    assert by_op["Hot Op"] == (1000, 1000 * 44)
    assert sum(n for n, _ in by_op.values()) == 3000


def test_hot_location_in_zone_and_hexbin(spark):
    pts = charging_stations(_extract(spark)).select("osm_type", "id", "lon", "lat")
    shapes = read_region_shapes(spark, sf_dir("sf0.01"))
    zone = locate_points(pts, regions_named(shapes, "Dravenia"), 100000.0, keep="zone")
    hot = zone.filter((F.col("lon") == 16.0) & (F.col("lat") == 45.2)).count()
    assert hot == 1000
    cells = hexbin(zone.withColumn("w", F.lit(1)), "w")
    assert cells.agg(F.sum("n")).first()[0] == zone.count()
    assert cells.agg(F.max("n")).first()[0] >= 1000
