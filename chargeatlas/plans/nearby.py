"""Jobs on distances between stations and settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.geo import report_degrees
from chargeatlas.operators.nearby import nearest_point, neighbour_groups
from chargeatlas.operators.stations import drop_unlocated, unlocated_cause
from chargeatlas.plans.power import STATIONS_SQL_CTE, compute_station_power, stations_of_extract
from chargeatlas.sources.tables import read_places

# Stations nearer than this, in metres, belong to one site.
SITE_REACH = 100.0

# DuckDB SQL: metres between the points (a.lon, a.lat) and (b.lon, b.lat) along a sphere.
_METRES_SQL = """2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

# DuckDB SQL: the nearest station of every place, by comparing all pairs.
NEAREST_STATION_PER_PLACE_SQL = "WITH " + STATIONS_SQL_CTE + f""",
found AS (
  SELECT a.place_id, arg_min({{'osm_type': b.osm_type, 'id': b.id}}, (d, b.id, b.osm_type)) AS station, min(d) AS d
  FROM places a, stations b, LATERAL (SELECT {_METRES_SQL} AS d)
  WHERE b.lon IS NOT NULL AND b.lat IS NOT NULL AND NOT isnan(b.lon) AND NOT isnan(b.lat) AND a.lon IS NOT NULL AND a.lat IS NOT NULL
  GROUP BY a.place_id
)
SELECT p.place_id, p.name, p.population, station.osm_type AS osm_type, station.id AS id, d AS distance_m
FROM places p LEFT JOIN found USING (place_id)
WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND NOT isnan(p.lon) AND NOT isnan(p.lat)
"""

# DuckDB SQL: charging sites, by comparing all pairs of stations and following their links.
CHARGING_SITES_SQL = "WITH RECURSIVE " + STATIONS_SQL_CTE + f""",
located AS (
  SELECT * FROM power WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND NOT (lon = 0 AND lat = 0)
),
links AS (
  SELECT (a.id, a.osm_type) AS a, (b.id, b.osm_type) AS b FROM located a, located b
  WHERE abs(a.lat - b.lat) < 0.001 AND {_METRES_SQL} < {SITE_REACH}
),
reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
sites AS (SELECT a AS station, min(b) AS site FROM reached GROUP BY a)
SELECT site[2] AS osm_type, site[1] AS id, count(*) AS n_stations, CAST(coalesce(sum(total_power_kw), 0) AS BIGINT) AS sum_kw,
       round(avg(lon), 9) AS lon, round(avg(lat), 9) AS lat
FROM located JOIN sites ON station = (id, osm_type) GROUP BY site
"""


def nearest_station_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every settlement is from its nearest charging station, to find the gaps in the network."""
    places = drop_unlocated(read_places(spark, tables_dir)).select("place_id", "name", "population", "lon", "lat")
    found = nearest_point(places, drop_unlocated(stations_of_extract(spark, tables_dir)), ["id", "osm_type"])
    return found.select("place_id", "name", "population", "osm_type", "id", "distance_m")


def site_totals(power: DataFrame, reach: float = SITE_REACH) -> DataFrame:
    """Stations next to each other as one site each, named after its first station, with count, power and mean position."""
    located = power.where(unlocated_cause().isNull()).select("osm_type", "id", "lon", "lat", "total_power_kw")
    return neighbour_groups(located, ["id", "osm_type"], reach).groupBy("site").agg(
        F.count("*").alias("n_stations"), F.coalesce(F.sum("total_power_kw"), F.lit(0)).cast("long").alias("sum_kw"),
        report_degrees(F.avg("lon")).alias("lon"), report_degrees(F.avg("lat")).alias("lat"),
    ).select("site.osm_type", "site.id", "n_stations", "sum_kw", "lon", "lat")


def charging_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations joined into charging sites, so that power and counts can be read per site and not per mapped point."""
    return site_totals(compute_station_power(spark, tables_dir))
