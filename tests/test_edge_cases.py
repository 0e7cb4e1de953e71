"""Empty inputs and absent focus regions give empty results (or zeros), never errors."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from chargeatlas.operators.binning import hexbin, scale_bins
from chargeatlas.plans import maps as M
from chargeatlas.plans import power as P
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def empty_extract_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty"))
    src = sf_dir("sf0.001")
    t = pq.read_table(os.path.join(src, "poi_extract.parquet"))
    pq.write_table(t.slice(0, 0), os.path.join(d, "poi_extract.parquet"))
    for name in ("region_shapes", "places", "osm_elements"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    return d


def test_missing_focus(spark):
    d = sf_dir("sf0.001")
    assert M.station_density(spark, d, focus="Nowhere").count() == 0
    assert M.power_hexbin(spark, d, focus="Nowhere").count() == 0
    rows = M.zone_counts_by_distance(spark, d, focus="Nowhere").collect()
    assert [(r.n, r.n_with_power, r.sum_kw) for r in rows] == [(0, 0, 0)] * 5


def test_empty_extract(spark, empty_extract_dir):
    d = empty_extract_dir
    assert P.compute_station_power(spark, d).count() == 0
    summary = P.power_summary(spark, d).first()
    assert (summary.n_stations, summary.sum_kw, summary.max_kw) == (0, 0, None)
    checks = {r.check_name: r.passed for r in P.check_outputs(spark, d).collect()}
    assert checks == {"stations_not_empty": False, "station_has_lon_lat": True,
                      "power_has_total_column": True, "some_power_positive": False}
    assert M.station_bounds(spark, d).first().xmin is None
    assert M.hexbin_all_stations(spark, d).count() == 0


def test_binning_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "lon double, lat double, w long")
    assert hexbin(empty, "w").count() == 0
    one = spark.createDataFrame([(15.0, 45.0, 7)], "lon double, lat double, w long")
    cells = hexbin(one, "w").collect()
    assert len(cells) == 1 and cells[0].n == 1 and cells[0].total == 7
    same = spark.createDataFrame([(1, 5), (2, 5)], "ix int, n long")
    assert {r.intensity for r in scale_bins(same, "n").collect()} == {0.0}


def test_refresh_stops_on_empty_feed_and_keeps_outputs(spark, tmp_path):
    from chargeatlas.plans.upkeep import refresh_all_outputs

    src = sf_dir("sf0.001")
    full, empty = str(tmp_path / "full"), str(tmp_path / "empty")
    for d in (full, empty):
        os.makedirs(d)
        for name in ("region_shapes", "places", "poi_extract"):
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    feed = pq.read_table(os.path.join(src, "osm_elements.parquet"))
    pq.write_table(feed, os.path.join(full, "osm_elements.parquet"))
    pq.write_table(feed.slice(0, 0), os.path.join(empty, "osm_elements.parquet"))
    out = str(tmp_path / "out")
    first = {r.check_name: r.observed for r in refresh_all_outputs(spark, full, out_dir=out).collect()}
    before = spark.read.parquet(out + "/power").count()
    again = {r.check_name: r.observed for r in refresh_all_outputs(spark, empty, out_dir=out).collect()}
    assert first["stations_not_empty"] > 0 and again["stations_not_empty"] == 0
    assert spark.read.parquet(out + "/power").count() == before
    assert spark.read.parquet(out + "/stations").count() == first["stations_not_empty"]


def test_extract_stations_of_an_empty_feed_is_empty(spark, tmp_path):
    from chargeatlas.plans.feed import extract_stations

    d = str(tmp_path / "t")
    os.makedirs(d)
    feed = pq.read_table(os.path.join(sf_dir("sf0.001"), "osm_elements.parquet"))
    pq.write_table(feed.slice(0, 0), os.path.join(d, "osm_elements.parquet"))
    df = extract_stations(spark, d)
    assert df.count() == 0
    assert df.columns == ["osm_type", "id", "version", "ts", "lon", "lat", "amenity", "name", "operator", "tags"]
