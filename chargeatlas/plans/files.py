"""Jobs that start from files held in tables: binary map extracts and GeoJSON boundary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.operators.regions import classify_shapes, region_parts
from chargeatlas.operators.spatial import locate_points
from chargeatlas.operators.versions import poi_table
from chargeatlas.plans.maps import located_power
from chargeatlas.session import work_dir
from chargeatlas.sources.geojson import features_of_texts
from chargeatlas.sources.pbf import read_contents
from chargeatlas.sources.sinks import write_pois
from chargeatlas.sources.tables import read_parquet, table_path

CHARGING_FILTER = {"amenity": ["charging_station"]}


def stations_of_files(files: DataFrame, filters: dict[str, list[str]]) -> DataFrame:
    """Points of interest in binary extracts: elements whose highest version has a listed tag value."""
    last = F.max_by(F.struct("version", "ts", "visible", "lon", "lat", "tags"), "version").alias("last")
    newest = read_contents(files, filters).groupBy("element_type", "id").agg(last).select("element_type", "id", "last.*")
    return poi_table(newest.where("visible and tags is not null"))


def run_extract_file_stations(spark: SparkSession, tables_dir: str, out_dir: str, filters: dict[str, list[str]] | None = None) -> int:
    """Writes the station table of all extract files to ``out_dir``; returns its rows.

    Without any station nothing is written and earlier output stays.
    """
    files = read_parquet(spark, table_path(tables_dir, "extract_files"))
    return write_pois(stations_of_files(files, filters or CHARGING_FILTER), out_dir)


def extract_file_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charging-station table of all binary map extracts."""
    out = work_dir(spark, "extract_file_stations", tables_dir)
    if run_extract_file_stations(spark, tables_dir, out):
        return read_parquet(spark, out)
    return stations_of_files(read_parquet(spark, table_path(tables_dir, "extract_files")).limit(0), CHARGING_FILTER)


def district_charging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed charging power per inhabitant of every district in the boundary files."""
    features = features_of_texts(read_parquet(spark, table_path(tables_dir, "boundary_files"))).select(
        F.col("properties").getItem("code").alias("code"), F.col("properties").getItem("name").alias("label"),
        F.col("properties").getItem("population").cast("long").alias("population"), "geometry")
    # Districts are told apart by code, since names repeat.
    shapes = features.select(F.col("code").alias("name"), "code", "geometry")
    usable = classify_shapes(shapes).where("problem is null").select("code").distinct()
    facts = features.groupBy("code").agg(F.max("label").alias("name"), F.max("population").alias("population"))
    inside = locate_points(located_power(spark, tables_dir), region_parts(shapes), keep="inside")
    power = inside.groupBy(F.col("region").alias("code")).agg(F.count("*").alias("n_stations"), F.sum("total_power_kw").alias("sum_kw"))
    none = F.lit(0).cast("long")
    found = facts.join(usable, "code").join(power, "code", "left").select(
        "code", "name", "population", F.coalesce("n_stations", none).alias("n_stations"), F.coalesce("sum_kw", none).alias("sum_kw"))
    return found.withColumn("kw_per_1000", F.when(F.col("population") != 0, 1000 * F.col("sum_kw") / F.col("population")))
