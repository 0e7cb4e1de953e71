import pytest
from pyspark.sql import functions as F

from chargeatlas.plans import power as P
from chargeatlas.plans import tags as TG
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [
    "station_tags_long", "tag_key_counts", "eligible_output_keys", "plug_type_counts", "station_output_values",
    "tag_value_parses", "stations_with_tags", "capacity_coverage", "capacity_distribution", "capacity_top50",
    "unlocated_stations", "duplicate_station_ids", "validate_poi_extract",
])
def test_tag_jobs_match_sql(spark, sf, name):
    d = sf_dir(sf)
    assert_same(getattr(TG, name)(spark, d), d, getattr(TG, name.upper() + "_SQL"))


def test_capacity_top50_is_ordered(spark):
    rows = TG.capacity_top50(spark, sf_dir("sf0.01")).collect()
    assert [r.capacity for r in rows] == sorted(r.capacity for r in rows)
    assert len(rows) <= 50


def test_output_values_maximum_is_per_plug_power(spark):
    d = sf_dir("odd")
    best = TG.station_output_values(spark, d).groupBy("osm_type", "id").agg(F.max("parsed").alias("m"))
    power = P.compute_station_power(spark, d).select("osm_type", "id", "per_plug_kw")
    j = power.join(best, ["osm_type", "id"], "left")
    assert j.filter(~F.col("per_plug_kw").eqNullSafe(F.col("m"))).count() == 0


def test_power_quantiles_are_within_rank_tolerance(spark):
    d = sf_dir("sf0.01")
    power = P.compute_station_power(spark, d)
    got = {r.measure: r for r in TG.approx_power_quantiles(spark, d).collect()}
    for measure in ("per_plug_kw", "total_power_kw"):
        values = sorted(r[0] for r in power.select(measure).collect() if r[0] is not None)
        n = len(values)
        assert got[measure].n == n
        for p, q in ((0.25, got[measure].q25), (0.5, got[measure].q50), (0.75, got[measure].q75), (0.95, got[measure].q95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (measure, p, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_tag_value_cardinality_close_to_exact(spark):
    d = sf_dir("sf0.01")
    exact = {r.key: r.c for r in TG.station_tags_long(spark, d).groupBy("key").agg(F.count_distinct("value").alias("c")).collect()}
    for r in TG.approx_tag_value_cardinality(spark, d).collect():
        assert r.n_values <= r.n
        assert abs(r.n_values - exact[r.key]) <= max(1, 0.05 * exact[r.key])


def test_top_operators_share(spark):
    d = sf_dir("odd")
    st = P.stations_of_extract(spark, d).filter(F.col("operator").isNotNull())
    n = st.count()
    exact = {r.operator: r["count"] for r in st.groupBy("operator").count().collect()}
    got = {r.operator: r.n_est for r in TG.approx_top_operators(spark, d).collect()}
    for op, c in exact.items():
        if c >= 0.01 * n:
            assert op in got
        if c < 0.005 * n:
            assert op not in got
    for op, est in got.items():
        assert abs(est - exact[op]) <= 0.001 * n


def test_tag_types_merge_number_and_text(spark):
    # Made-up tag objects for the test.
    st = spark.createDataFrame([('{"a":"x","b":2}',), ('{"a":"y","b":"3"}',), ("{bad",), (None,)], "tags string")
    types = {r.key: r.value_type for r in TG.tag_value_types(st).collect()}
    assert types == {"a": "STRING", "b": "VARIANT"}
    rec = TG.tag_records(st.selectExpr("'node' AS osm_type", "1L AS id", "tags")).select("record.a").collect()
    assert sorted(r.a for r in rec if r.a) == ["x", "y"]


def test_frequent_values_among_very_many(spark):
    n = 200_000
    value = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, "warm").otherwise(F.col("id").cast("string"))
    rows = spark.range(0, n, 1, 6).select(value.alias("operator"))
    exact = {r["operator"]: r["count"] for r in rows.where("operator in ('hot', 'warm')").groupBy("operator").count().collect()}
    got = {r["operator"]: r["n_est"] for r in TG.heavy_hitters(rows, "operator", 0.01).collect()}
    assert got.keys() == exact.keys()
    assert all(0 <= got[k] - exact[k] <= 0.001 * n for k in got)
    assert TG.heavy_hitters(rows.limit(0), "operator", 0.01).count() == 0
