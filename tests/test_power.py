import pytest
from pyspark.sql import functions as F

from chargeatlas.operators.power import station_power
from chargeatlas.plans import power as P
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_station_power_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(P.station_power(spark, d), d, P.STATION_POWER_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_summaries_match_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(P.power_summary(spark, d), d, P.POWER_SUMMARY_SQL)
    assert_same(P.power_by_operator(spark, d), d, P.POWER_BY_OPERATOR_SQL)
    assert_same(P.check_outputs(spark, d), d, P.CHECK_OUTPUTS_SQL)


# Worked cases; one table, since case 2 counts only because case 1 carries socket:type2.
POWER_CASES = [
    (1, '{"capacity":"2","socket:type2":"2","socket:type2:output":"22 kW"}', 2, 22, 44),
    (2, '{"capacity":"2;4","socket:type2:output":"11kW;43kW"}', 2, 11, 22),
    (3, '{"capacity":"1","power":"3.7 kW"}', 1, 3, 3),
    (4, '{"capacity":"-2","power":"7400 W"}', 2, 7400, 14800),
    (5, '{"capacity":"4","socket:type2:output":"22","charging_station:output":"150"}', 4, 150, 600),
    (6, '{"capacity":"2","socket:orphan:output":"350 kW"}', 2, None, None),
    (7, '{"capacity":"2","socket":"1","socket:output":"75 kW"}', 2, None, None),
    (8, '{"power":"50"}', 0, 50, 0),
    (9, '{"capacity":"6"}', 6, None, None),
    (10, None, 0, None, None),
    (11, "{bad", 0, None, None),
    (12, '{"capacity":"yes","power":"unknown"}', 0, None, None),
    (13, '{"capacity":"99999999999","power":"22"}', 0, 22, 0),
    (14, '{"capacity":"100000","power":"100000"}', 100000, 100000, 10000000000),
    (15, '{"capacity":"２","power":"５０ kW"}', 0, None, None),
    (16, '{"capacity":4,"power":"22,0 kW"}', 4, 22, 88),
]


def _cases_frame(spark):
    rows = [("node", i, 1.0, 2.0, None, None, tags) for i, tags, *_ in POWER_CASES]
    return spark.createDataFrame(rows, "osm_type string, id long, lon double, lat double, name string, operator string, tags string")


@pytest.mark.parametrize("max_inline", [128, 0])
def test_power_cases(spark, max_inline):
    got = {r.id: (r.capacity, r.per_plug_kw, r.total_power_kw)
           for r in station_power(_cases_frame(spark), max_inline_keys=max_inline).collect()}
    want = {i: (c, p, t) for i, _, c, p, t in POWER_CASES}
    assert got == want


def test_eligibility_is_table_wide(spark):
    df = _cases_frame(spark).filter(F.col("id") != 1)
    got = {r.id: r.per_plug_kw for r in station_power(df).collect()}
    assert got[2] is None  # without case 1 no row carries socket:type2


def test_power_table_is_replaced(spark, scratch):
    d = sf_dir("sf0.001")
    out = scratch + "/power"
    first = P.run_station_power(spark, d, out).count()
    again = P.run_station_power(spark, d, out).count()
    assert first == again > 0


def test_socket_outputs_and_maximum(spark):
    from chargeatlas.operators.power import per_plug_kw, socket_outputs
    from chargeatlas.functions.tags import tags_as_map

    df = _cases_frame(spark).withColumn("m", tags_as_map("tags"))
    keys = ["power", "socket:type2:output", "charging_station:output"]
    got = {r.id: (r.outs, r.best) for r in df.select(
        "id", socket_outputs("m", keys).alias("outs"), per_plug_kw(socket_outputs("m", keys)).alias("best")).collect()}
    assert got[5] == ([150, None, 22], 150)
    assert got[10] == ([None, None, None], None)
    assert got[1][1] == 22
    assert df.select(socket_outputs("m", []).alias("o")).first().o == []
