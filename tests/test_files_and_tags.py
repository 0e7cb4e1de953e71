"""Strict tag parsing, typed tag records, jobs on files in tables, and spatial joins beyond the broadcast limit."""

from __future__ import annotations

import json
import struct

import duckdb
import pytest

from chargeatlas.functions.tags import is_ascii_digits, tags_as_map
from chargeatlas.operators import spatial
from chargeatlas.operators.power import station_power
from chargeatlas.plans import files, maps, tags
from chargeatlas.plans.maps import located_stations
from chargeatlas.sources.pbf import MESSAGES, read_contents
from chargeatlas.sources.tables import read_region_shapes
from tests.conftest import sf_dir

TEXTS = {
    '{"a": "x"}': {"a": "x"}, " {} ": {}, None: None, "": None, "[]": None, "3": None, '{"a": "x"': None,
    "{'a': 'x'}": None, '{"a":"x"} junk': None, '{"a":"x"},{"b":"y"}': None, '{"a":"x"}]': None,
    '{"a":3.70,"b":1e3,"c":-2,"d":"5: 6, 7"}': {"a": "3.70", "b": "1e3", "c": "-2", "d": "5: 6, 7"},
    '{"a\\"1":12,"b":null,"c":true}': {'a"1': "12", "b": None, "c": "true"},
    '{"power":"1","power":"2"}': {"power": "1"},
}


def test_tags_are_parsed_strictly(spark):
    frame = spark.createDataFrame([(t,) for t in TEXTS], "tags string")
    assert {r["tags"]: r["m"] for r in frame.select("tags", tags_as_map("tags").alias("m")).collect()} == TEXTS


def test_only_plain_digits_are_clean(spark):
    rows = spark.createDataFrame([("22",), ("22\n",), ("",), ("2 2",)], "v string").select(is_ascii_digits("v").alias("c")).collect()
    assert [r["c"] for r in rows] == [True, False, False, False]


def test_repeated_keys_give_one_power_on_both_paths(spark):
    rows = [("node", i, 1.0, 2.0, None, None, t) for i, t in enumerate(['{"power":"1","power":"2","capacity":"3"}', '{"power":"7"}', None])]
    stations = spark.createDataFrame(rows, "osm_type string, id long, lon double, lat double, name string, operator string, tags string")
    inline, joined = (sorted(station_power(stations, max_inline_keys=n).select("id", "total_power_kw").collect()) for n in (128, 0))
    assert [tuple(r) for r in inline] == [(0, 3), (1, 0), (2, None)] == [tuple(r) for r in joined]


def test_tag_records_have_one_type_per_key(spark):
    texts = ['{"i":1,"d":2,"b":true,"s":3.70,"Key":"x"}', '{"i":-5,"d":2.5,"b":false,"s":"y","key":"z"}', '{"i":null}', "{}", "bad", None]
    stations = spark.createDataFrame([("node", i, t) for i, t in enumerate(texts)], "osm_type string, id long, tags string")
    records = tags.tag_records(stations)
    kinds = {f.name: f.dataType.simpleString() for f in records.schema["record"].dataType}
    assert kinds == {"i": "bigint", "d": "double", "b": "boolean", "s": "string", "Key": "string", "key": "string"}
    got = {r["id"]: r["j"] and json.loads(r["j"]) for r in records.selectExpr("id", "to_json(record) AS j").collect()}
    assert got == {0: {"i": 1, "d": 2.0, "b": True, "s": "3.70", "Key": "x"}, 1: {"i": -5, "d": 2.5, "b": False, "s": "y", "key": "z"},
                   2: {}, 3: {}, 4: None, 5: None}


def _file(*elements):
    """A made-up extract with one block of nodes ``(id, version, tags)`` and a last block that is cut short."""
    block = MESSAGES["PrimitiveBlock"]()
    strings = [""]
    group = block.primitivegroup.add()
    for eid, version, node_tags in elements:
        node = group.nodes.add()
        node.id, node.lat, node.lon = eid, 450000000, 160000000
        node.info.version, node.info.timestamp = version, 1_600_000_000
        for text in (x for pair in node_tags.items() for x in pair):
            strings.append(text)
        n = len(node_tags)
        node.keys.extend(len(strings) - 2 * (n - i) for i in range(n))
        node.vals.extend(len(strings) - 2 * (n - i) + 1 for i in range(n))
    block.stringtable.s.extend(s.encode() for s in strings)
    blob = MESSAGES["Blob"]()
    blob.raw = block.SerializeToString()
    body = blob.SerializeToString()
    header = MESSAGES["BlobHeader"]()
    header.type, header.datasize = "OSMData", len(body)
    whole = struct.pack(">I", len(header.SerializeToString())) + header.SerializeToString() + body
    return bytearray(whole + whole[:-3])


def test_a_later_version_without_the_tag_hides_the_station(spark):
    charging = {"amenity": "charging_station", "name": "A", "capacity": "2"}
    contents = [_file((1, 1, charging), (2, 1, charging), (3, 2, charging)), _file((1, 2, {"amenity": "fuel"}), (3, 1, {"x": "y"}), (4, 1, {}))]
    frame = spark.createDataFrame([(c,) for c in contents], "content binary")
    assert read_contents(frame, files.CHARGING_FILTER).count() == 6
    rows = files.stations_of_files(frame, files.CHARGING_FILTER).collect()
    assert sorted((r["id"], r["version"], r["name"], r["tags"]) for r in rows) == [(2, 1, "A", '{"capacity":"2"}'), (3, 2, "A", '{"capacity":"2"}')]


def test_districts_equal_their_regions(spark):
    rows = files.district_charging_gaps(spark, sf_dir("sf0.001")).collect()
    con = duckdb.connect()
    codes = con.sql(f"""SELECT count(DISTINCT (f->'properties'->>'code')) FROM (SELECT unnest(CAST(content->'features' AS JSON[])) f
        FROM read_parquet('{sf_dir("sf0.001")}/boundary_files.parquet') WHERE json_valid(content))
        WHERE (f->'geometry'->>'type') IN ('Polygon', 'MultiPolygon')""").fetchall()[0][0]
    assert len({r["code"] for r in rows}) == len(rows) == codes
    assert all(r["kw_per_1000"] is None if not r["population"] else r["kw_per_1000"] == 1000 * r["sum_kw"] / r["population"] for r in rows)


def test_hexagon_reducers_keep_the_hexagons(spark):
    plain = {(r["hx"], r["hy"]): (r["n"], r["total"]) for r in maps.power_hexbin(spark, sf_dir("sf0.001")).collect()}
    rows = maps.hexbin_site_dominance(spark, sf_dir("sf0.001")).collect()
    assert {(r["hx"], r["hy"]): (r["n"], r["total"]) for r in rows} == plain
    assert all(r["mean_kw"] == pytest.approx(r["total"] / r["n"]) and r["max_kw"] <= r["total"] for r in rows)


def test_join_beyond_the_broadcast_limit(spark):
    regions = spatial.regions_named(read_region_shapes(spark, sf_dir("sf0.001")))
    points = located_stations(spark, sf_dir("sf0.001"))
    small, large = (spatial.locate_points(points, regions, 100000.0, index=spatial.prepare_index(regions, 100000.0, limit=n)) for n in (10**9, 0))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(small) and "SortMergeJoin" in plan(large) and "BroadcastHashJoin" not in plan(large)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_groups_follow_chains(spark):
    names = [f"r{i:02}" for i in range(12)]
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "name string")
    links = spark.createDataFrame(list(zip(names[1:], names)), "a string, b string")
    got = {r["name"]: r["group_id"] for r in spatial.connected_groups(nodes, links).collect()}
    assert got == {n: "r00" for n in names} | {"alone": "alone"}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_estimated_zone_counts_are_close(spark, size):
    exact = {r["name"]: r["count"] for r in maps.zone_membership(spark, sf_dir(size)).groupBy("name").count().collect()}
    estimated = {r["name"]: r["n_est"] for r in maps.approx_zone_station_count(spark, sf_dir(size)).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[n] - exact[n]) <= 0.05 * exact[n] for n in exact)
