"""Rows that only careful parsing and counting tell apart. All rows are made up for the test."""

import datetime as dt

import pytest

from chargeatlas.functions.geometry import geometry_envelope
from chargeatlas.operators.regions import classify_shapes, region_vertices
from chargeatlas.plans import feed, files, tags
from chargeatlas.sources.geojson import features_of_texts, read_regions
from chargeatlas.sources.schemas import OSM_ELEMENTS_SCHEMA, POI_EXTRACT_SCHEMA

SQUARE = '{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]}'
COLLECTION = '{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"name": "N", "code": "C"}, "geometry": %s}]}' % SQUARE
INVALID = [lambda t: t + " x", lambda t: t + t, lambda t: t + "," + t, lambda t: t.replace('"', "'"), lambda t: t[:-1], lambda t: "[" + t + "]",
           lambda t: t.replace("[4, 0]", "[NaN, 0]")]


def test_geometry_must_be_one_json_object(spark):
    texts = [SQUARE, f" {SQUARE}\n", *(change(SQUARE) for change in INVALID)]
    shapes = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], "name string, code string, geometry string")
    usable = {r.name for r in classify_shapes(shapes).where("problem is null").collect()}
    assert usable == {"0", "1"}
    assert spark.createDataFrame([(SQUARE,)], "t string").select(geometry_envelope("t").type).first()[0] == "Polygon"


def test_collection_must_be_one_json_object(spark, scratch):
    texts = [COLLECTION, COLLECTION.replace(", ", ",\n  "), *(change(COLLECTION) for change in INVALID[:-1])]
    for i, text in enumerate(texts):
        table = spark.createDataFrame([(text,)], "content string")
        assert features_of_texts(table).count() == (i < 2)
        with open(f"{scratch}/{i}.geojson", "w") as out:
            out.write(text)
    assert [tuple(r)[:2] for r in read_regions(spark, scratch).collect()] == [("N", "C")] * 2


def test_features_that_differ_in_code_are_numbered_once(spark):
    other = SQUARE.replace("4", "5")
    shapes = spark.createDataFrame([("N", "A", SQUARE), ("N", "B", SQUARE), ("N", None, other)], "name string, code string, geometry string")
    rows = region_vertices(shapes).select("name", "feature", "part", "ring", "seq").collect()
    assert len(rows) == len(set(rows)) == 10 and {r.feature for r in rows} == {0, 1}


@pytest.fixture()
def stations(spark, scratch):
    def write(*texts):
        at = dt.datetime(2024, 1, 1)
        rows = [{"id": i, "osm_type": "node", "version": 1, "ts": at, "lon": 1.0, "lat": 1.0, "amenity": "charging_station", "tags": t}
                for i, t in enumerate(texts)]
        rows = [tuple(r.get(f.name) for f in POI_EXTRACT_SCHEMA) for r in rows]
        spark.createDataFrame(rows, POI_EXTRACT_SCHEMA).write.parquet(f"{scratch}/poi_extract.parquet")
        return scratch
    return write


def test_output_with_null_value_is_stated(spark, stations):
    d = stations('{"socket:a": "2", "socket:a:output": null}', '{"socket:a": "1"}')
    assert [tuple(r) for r in tags.plug_type_counts(spark, d).collect()] == [("a", 2, 1, 3)]


def test_tag_records_are_written_with_a_field_per_key(spark, stations, scratch):
    d = stations('{"capacity": 2, "Capacity": "x", "gone": null}', '{"capacity": 3}', None)
    tags.run_station_tag_records(spark, d, f"{scratch}/records")
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = spark.read.parquet(f"{scratch}/records")
        assert {f.name: f.dataType.simpleString() for f in table.schema["record"].dataType} == {"capacity": "bigint", "Capacity": "string", "gone": "string"}
        assert sorted(r[0] for r in table.where("record is not null").select("record.capacity").collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def test_deletion_that_keeps_its_tags_counts_once(spark, scratch):
    at, station = dt.datetime(2024, 1, 1), {"amenity": "charging_station"}
    rows = [dict(version=1, visible=True, tags=station), dict(version=2, visible=False, tags=station), dict(version=3, visible=False, tags=None)]
    rows = [tuple(({"element_type": "node", "id": 1, "changeset": 7, "ts": at} | r).get(f.name) for f in OSM_ELEMENTS_SCHEMA) for r in rows]
    spark.createDataFrame(rows, OSM_ELEMENTS_SCHEMA).write.parquet(f"{scratch}/osm_elements.parquet")
    assert [tuple(r)[:5] for r in feed.station_edit_activity(spark, scratch).collect()] == [(7, 3, 1, 1, 2)]


def test_district_sums(spark, stations, scratch):
    d = stations('{"capacity": "2", "power": "11 kW"}', '{"capacity": "1", "power": "22 kW"}')
    district = COLLECTION.replace('"code": "C"', '"code": "C", "population": 2000')
    spark.createDataFrame([(1, "a.geojson", district), (2, "b.geojson", district + "x")], "file_id long, file_name string, content string").write.parquet(
        f"{scratch}/boundary_files.parquet")
    assert [tuple(r) for r in files.district_charging_gaps(spark, d).collect()] == [("C", "N", 2000, 2, 44, 22.0)]
