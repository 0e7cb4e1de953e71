"""Map jobs: stations and places selected by region and zone, density grids and hexagon bins.

Defaults follow the charging-station maps: focus region ``Dravenia``, a zone of 100,000 Web
Mercator units around it, a 14 x 14 density grid over the zone's envelope and an 18-across
hexagon lattice over the points' own extent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.geo import lat_from_y, lon_from_x, mercator_x, mercator_y, report_degrees, report_units
from chargeatlas.operators.binning import grid_cells, hexbin, scale_bins
from chargeatlas.operators.regions import DEFAULT_DISTANCE, DEFAULT_FOCUS
from chargeatlas.operators.spatial import locate_points, regions_named
from chargeatlas.operators.stations import charging_stations, drop_unlocated, is_finite, point_bounds
from chargeatlas.plans.power import compute_station_power
from chargeatlas.sources.tables import read_places, read_poi_extract, read_region_shapes

# Distances at which the zone's station count is reported, in Mercator units.
ZONE_DISTANCES = (0, 25000, 50000, 100000, 200000)


def located_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(osm_type, id, lon, lat)`` of extract stations with usable coordinates.

    Only these four columns enter the de-duplication (rows sharing ``(osm_type, id)`` are
    copies), so the shuffle carries no tag text.
    """
    poi = read_poi_extract(spark, tables_dir)
    return drop_unlocated(charging_stations(poi, columns=["osm_type", "id", "lon", "lat"]))


def located_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power rows (power derived over all stations first) with usable coordinates."""
    return drop_unlocated(compute_station_power(spark, tables_dir))


def _zone_cells(points: DataFrame, shapes: DataFrame, focus, distance: float, nx: int, ny: int) -> DataFrame:
    """Zone points of each region with their grid cell over that region's zone envelope.

    The envelope travels with the region's index rows, so no separate join is needed.
    """
    regions = regions_named(shapes, focus)
    zone = locate_points(points, regions, distance, keep="zone", keep_bounds=True)
    return grid_cells(zone, F.col("zone_xmin"), F.col("zone_ymin"), F.col("zone_xmax"), F.col("zone_ymax"), nx, ny)


def density_cells(points: DataFrame, shapes: DataFrame, focus=DEFAULT_FOCUS, distance: float = DEFAULT_DISTANCE,
                  nx: int = 14, ny: int = 14) -> DataFrame:
    """Occupied grid cells per region: ``(region, ix, iy, center_lon, center_lat, n)``."""
    cells = _zone_cells(points, shapes, focus, distance, nx, ny)
    return cells.groupBy("region", "ix", "iy").agg(
        report_degrees(F.first("center_lon")).alias("center_lon"),
        report_degrees(F.first("center_lat")).alias("center_lat"),
        F.count(F.lit(1)).alias("n"),
    )


def station_density(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                    distance: float = DEFAULT_DISTANCE, nx: int = 14, ny: int = 14) -> DataFrame:
    """Located stations of the focus zone counted on a grid over the zone's envelope."""
    shapes = read_region_shapes(spark, tables_dir)
    cells = density_cells(located_stations(spark, tables_dir), shapes, focus, distance, nx, ny)
    return cells.select("ix", "iy", "center_lon", "center_lat", "n")


def density_all_regions(spark: SparkSession, tables_dir: str, distance: float = DEFAULT_DISTANCE,
                        nx: int = 14, ny: int = 14) -> DataFrame:
    """The zone density grid of every region at once, one map per region name."""
    shapes = read_region_shapes(spark, tables_dir)
    cells = density_cells(located_stations(spark, tables_dir), shapes, None, distance, nx, ny)
    return cells.select(F.col("region").alias("name"), "ix", "iy", "center_lon", "center_lat", "n")


def density_bubbles(spark: SparkSession, tables_dir: str, size_factor: int = 20) -> DataFrame:
    """Density cells with bubble size ``n * size_factor`` and a 0-to-1 colour intensity."""
    cells = station_density(spark, tables_dir)
    scaled = scale_bins(cells, "n", size_factor)
    return scaled.select("ix", "iy", "center_lon", "center_lat", "n", F.col("size").cast("long"), "intensity")


def grid_power_sum(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                   distance: float = DEFAULT_DISTANCE, nx: int = 14, ny: int = 14) -> DataFrame:
    """Installed power summed on the focus zone's density grid (same cells as the counts)."""
    shapes = read_region_shapes(spark, tables_dir)
    cells = _zone_cells(located_power(spark, tables_dir), shapes, focus, distance, nx, ny)
    t = F.col("total_power_kw")
    return cells.groupBy("ix", "iy").agg(
        report_degrees(F.first("center_lon")).alias("center_lon"),
        report_degrees(F.first("center_lat")).alias("center_lat"),
        F.count(F.lit(1)).alias("n"), F.count(t).alias("n_with_power"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("sum_kw"),
    )


def _zone_power_points(spark: SparkSession, tables_dir: str, focus: str, distance: float) -> DataFrame:
    shapes = read_region_shapes(spark, tables_dir)
    power = located_power(spark, tables_dir).filter(is_finite("total_power_kw"))
    zone = locate_points(power, regions_named(shapes, focus), distance, keep="zone")
    return zone.select("osm_type", "id", "lon", "lat", "total_power_kw")


def power_hexbin(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                 distance: float = DEFAULT_DISTANCE, gridsize: int = 18) -> DataFrame:
    """Installed kW of zone stations summed per hexagon over their own extent."""
    pts = _zone_power_points(spark, tables_dir, focus, distance)
    return hexbin(pts, "total_power_kw", gridsize).select("hx", "hy", "center_lon", "center_lat", "n", "total")


def hexbin_site_dominance(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                          distance: float = DEFAULT_DISTANCE, gridsize: int = 18) -> DataFrame:
    """Power hexagons under several reducers, to show where installed power hangs on a single site."""
    t = F.col("total_power_kw")
    hexes = hexbin(_zone_power_points(spark, tables_dir, focus, distance), "total_power_kw", gridsize,
                   reducers={"mean_kw": F.avg(t), "median_kw": F.median(t), "max_kw": F.max(t).cast("long")})
    return hexes.select("hx", "hy", "center_lon", "center_lat", "n", "total", "mean_kw", "median_kw", "max_kw",
                        F.when(F.col("total") != 0, F.col("max_kw") / F.col("total")).alias("top_share"))


def hexbin_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power hexagons with a 0-to-1 colour intensity of their summed power."""
    hexes = power_hexbin(spark, tables_dir)
    return scale_bins(hexes, "total").select("hx", "hy", "center_lon", "center_lat", "n", "total", "intensity")


def hexbin_station_counts(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                          distance: float = DEFAULT_DISTANCE, gridsize: int = 18) -> DataFrame:
    """Zone station counts per hexagon, whatever their power."""
    shapes = read_region_shapes(spark, tables_dir)
    pts = locate_points(located_stations(spark, tables_dir), regions_named(shapes, focus), distance, keep="zone")
    return hexbin(pts.select("lon", "lat"), None, gridsize).select("hx", "hy", "center_lon", "center_lat", "n")


def hexbin_all_stations(spark: SparkSession, tables_dir: str, gridsize: int = 18) -> DataFrame:
    """Installed kW per hexagon over every located station, with no zone filter."""
    power = located_power(spark, tables_dir).select("lon", "lat", "total_power_kw")
    return hexbin(power, "total_power_kw", gridsize).select("hx", "hy", "center_lon", "center_lat", "n", "total")


def stations_within_region(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS) -> DataFrame:
    """Stations strictly inside the focus region (degrees; holes and boundaries outside)."""
    shapes = read_region_shapes(spark, tables_dir)
    inside = locate_points(located_stations(spark, tables_dir), regions_named(shapes, focus), keep="inside")
    return inside.select("osm_type", "id", "lon", "lat")


def stations_in_zone(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                     distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Stations inside the focus region or nearer than ``distance`` Mercator units to its edges."""
    shapes = read_region_shapes(spark, tables_dir)
    zone = locate_points(located_stations(spark, tables_dir), regions_named(shapes, focus), distance, keep="zone")
    return zone.select("osm_type", "id", "lon", "lat")


def located_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_unlocated(read_places(spark, tables_dir))


def places_in_zone(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                   distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Places that the focus zone contains, for map labels."""
    shapes = read_region_shapes(spark, tables_dir)
    pts = located_places(spark, tables_dir).select("place_id", "name", "lon", "lat")
    zone = locate_points(pts, regions_named(shapes, focus), distance, keep="zone")
    return zone.select("place_id", "name", "lon", "lat")


def zone_membership(spark: SparkSession, tables_dir: str, distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Every located station paired with each region whose zone holds it, all regions at once."""
    shapes = read_region_shapes(spark, tables_dir)
    zone = locate_points(located_stations(spark, tables_dir), regions_named(shapes), distance, keep="zone")
    return zone.select("osm_type", "id", F.col("region").alias("name"), "inside")


def stations_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station count and installed power strictly inside every region."""
    shapes = read_region_shapes(spark, tables_dir)
    inside = locate_points(located_power(spark, tables_dir), regions_named(shapes), keep="inside")
    t = F.col("total_power_kw")
    return inside.groupBy(F.col("region").alias("name")).agg(
        F.count(F.lit(1)).alias("n_stations"), F.count(t).alias("n_with_power"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("sum_kw"),
    )


def places_in_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place paired with each region that strictly contains it."""
    shapes = read_region_shapes(spark, tables_dir)
    pts = located_places(spark, tables_dir).select("place_id", "place_type", "lon", "lat")
    inside = locate_points(pts, regions_named(shapes), keep="inside")
    return inside.select("place_id", F.col("region").alias("name"), "place_type")


def zone_counts_by_distance(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                            distances=ZONE_DISTANCES) -> DataFrame:
    """Zone station counts as the buffer grows, from one spatial join at the largest distance.

    Each station gets its exact distance to the nearest edge (when below the largest
    distance); a distance's zone is then inside-or-nearer, so counts can never shrink.
    """
    shapes = read_region_shapes(spark, tables_dir)
    dmax = float(max(distances))
    near = locate_points(located_power(spark, tables_dir), regions_named(shapes, focus), dmax, keep="distance")
    t = F.col("total_power_kw")
    aggs = []
    for d in distances:
        member = F.col("inside") | (F.col("edge_distance") < F.lit(float(d)))
        aggs += [
            F.count_if(member).alias(f"n_{d}"),
            F.count_if(member & t.isNotNull()).alias(f"p_{d}"),
            F.coalesce(F.sum(F.when(member, t)), F.lit(0)).cast("long").alias(f"s_{d}"),
        ]
    wide = near.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(d).cast("long").alias("distance"), F.col(f"n_{d}").alias("n"),
                 F.col(f"p_{d}").alias("n_with_power"), F.col(f"s_{d}").alias("sum_kw"))
        for d in distances
    ])
    return wide.select(F.inline(rows))


def approx_zone_station_count(spark: SparkSession, tables_dir: str, distance: float = DEFAULT_DISTANCE,
                              rsd: float = 0.005) -> DataFrame:
    """Estimated distinct stations per region zone (HyperLogLog++, relative error ``rsd``)."""
    zone = zone_membership(spark, tables_dir, distance)
    return zone.groupBy("name").agg(
        F.approx_count_distinct(F.xxhash64("osm_type", "id"), rsd).alias("n_est")
    )


def stations_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located stations with Web Mercator coordinates and the inverse projection back."""
    st = located_stations(spark, tables_dir)
    st = st.withColumns({"_x": mercator_x(F.col("lon")), "_y": mercator_y(F.col("lat"))})
    return st.select(
        "osm_type", "id", "lon", "lat", report_units("_x").alias("x"), report_units("_y").alias("y"),
        report_degrees(lon_from_x(F.col("_x"))).alias("lon_back"),
        report_degrees(lat_from_y(F.col("_y"))).alias("lat_back"),
    )


def station_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of the located stations (all null when none is located)."""
    return point_bounds(located_stations(spark, tables_dir))


def operator_zone_power(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                        distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Per operator: stations and installed kW in the focus zone, and the share of the zone's kW.

    Operators are grouped exactly as written (null is one group); the zone total is a scalar
    subquery over the same rows, so no row is joined with an aggregate.
    """
    shapes = read_region_shapes(spark, tables_dir)
    zone = locate_points(located_power(spark, tables_dir), regions_named(shapes, focus), distance, keep="zone")
    zone = zone.select("operator", "total_power_kw").checkpoint(eager=True)
    t = F.col("total_power_kw")
    per_op = zone.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n_stations"), F.count(t).alias("n_with_power"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("sum_kw"),
    )
    total = zone.agg(F.coalesce(F.sum(t), F.lit(0)).cast("double").alias("s")).scalar()
    share = F.when(total > 0, F.col("sum_kw") / total).otherwise(F.lit(0.0))
    return per_op.withColumn("share_kw", share)


def hydrogen_density(spark: SparkSession, tables_dir: str, filters: dict | None = None,
                     focus: str = DEFAULT_FOCUS, distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """The focus zone's density grid for current map nodes matching a tag filter.

    Default filter: hydrogen refuelling (``fuel:h2 = yes``), the charging-station map aimed at
    another fuel.
    """
    from chargeatlas.operators import versions as V
    from chargeatlas.plans.feed import HYDROGEN_FILTER, feed

    cur = V.current_where(feed(spark, tables_dir), V.tag_filter(filters or HYDROGEN_FILTER))
    nodes = drop_unlocated(cur.filter(F.col("element_type") == "node")).select(
        F.col("element_type").alias("osm_type"), "id", "lon", "lat"
    )
    shapes = read_region_shapes(spark, tables_dir)
    cells = density_cells(nodes, shapes, focus, distance)
    return cells.select("ix", "iy", "center_lon", "center_lat", "n")


def station_density_by_operator(spark: SparkSession, tables_dir: str, focus: str = DEFAULT_FOCUS,
                                distance: float = DEFAULT_DISTANCE, nx: int = 14, ny: int = 14) -> DataFrame:
    """The focus zone's density grid split by operator (as written; null is one group)."""
    poi = read_poi_extract(spark, tables_dir)
    pts = drop_unlocated(charging_stations(poi, columns=["osm_type", "id", "lon", "lat", "operator"]))
    cells = _zone_cells(pts, read_region_shapes(spark, tables_dir), focus, distance, nx, ny)
    return cells.groupBy("operator", "ix", "iy").agg(
        report_degrees(F.first("center_lon")).alias("center_lon"),
        report_degrees(F.first("center_lat")).alias("center_lat"),
        F.count(F.lit(1)).alias("n"),
    )
