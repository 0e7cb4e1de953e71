import json
import os

import pytest
from pyspark.sql import functions as F

from chargeatlas.operators import stations as S
from chargeatlas.operators import versions as V
from chargeatlas.sources.geojson import read_regions
from chargeatlas.sources.schemas import OSM_ELEMENTS_SCHEMA
from chargeatlas.sources.sinks import write_pois, write_table_counted
from chargeatlas.sources.tables import SchemaMismatch, read_declared, read_region_shapes
from tests.conftest import sf_dir


def test_geojson_round_trip(spark, scratch):
    shapes = read_region_shapes(spark, sf_dir("sf0.01")).filter(F.col("geometry").isNotNull()).collect()
    feats = []
    for r in shapes:
        try:
            geom = json.loads(r.geometry)
        except ValueError:
            continue
        feats.append({"type": "Feature", "properties": {"name": r.name, "code": r.code}, "geometry": geom})
    for i in range(2):
        with open(os.path.join(scratch, f"part{i}.geojson"), "w") as fh:
            json.dump({"type": "FeatureCollection", "features": feats[i::2]}, fh)
    got = read_regions(spark, scratch).collect()
    assert sorted((r.name, r.code, json.dumps(json.loads(r.geometry), sort_keys=True)) for r in got) == sorted(
        (f["properties"]["name"], f["properties"]["code"], json.dumps(f["geometry"], sort_keys=True)) for f in feats
    )


def test_declared_schema_missing_column_fails(spark, scratch):
    df = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "osm_elements.parquet")).drop("nds")
    path = os.path.join(scratch, "feed")
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, OSM_ELEMENTS_SCHEMA, "osm_elements")


def test_write_pois_keeps_earlier_output_when_empty(spark, scratch):
    path = os.path.join(scratch, "pois")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    assert write_pois(df, path) == 5
    assert write_pois(df.filter(F.lit(False)), path) == 0
    assert spark.read.parquet(path).count() == 5
    assert write_table_counted(df.limit(3), path) == 3


def test_filter_pois_and_poi_table(spark):
    # Made-up elements for the test.
    rows = [
        ("node", 1, 1.0, 2.0, {"amenity": "charging_station", "name": "A", "fee": "yes"}),
        ("way", 1, None, None, {"amenity": "charging_station"}),
        ("node", 2, 3.0, 4.0, {"amenity": "Charging_Station"}),
        ("relation", 3, None, None, {"fuel:h2": "yes"}),
    ]
    df = spark.createDataFrame(rows, "element_type string, id long, lon double, lat double, tags map<string,string>")
    got = {(r.osm_type, r.id): r for r in V.poi_table(V.filter_pois(df)).collect()}
    assert set(got) == {("node", 1), ("way", 1)}
    assert got[("node", 1)].tags == '{"fee":"yes"}' and got[("way", 1)].tags is None
    assert {r.id for r in V.filter_pois(df, {"fuel:h2": ["yes"]}).collect()} == {3}


def test_small_helpers(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 3.0), (0.0, 0.0)], "lon double, lat double")
    assert S.count_rows(df).first().n == 4
    assert S.count_rows(df, F.col("lat") > 1).first().n == 2
    b = S.point_bounds(df).first()
    assert (b.xmin, b.xmax, b.ymin, b.ymax) == (0.0, 1.0, 0.0, 2.0)
    assert [r.id for r in S.sorted_head(spark.range(10).orderBy(F.desc("id")), "id", 3).collect()] == [0, 1, 2]
