import json

import pytest

from chargeatlas.plans import feed as FD
from chargeatlas.plans import feed_sql as Q
from tests.conftest import assert_same, rows_of, sf_dir, sql_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("merge_element_versions", Q.MERGE_ELEMENT_VERSIONS_SQL),
    ("load_element_feed", Q.LOAD_ELEMENT_FEED_SQL),
    ("station_changes", Q.STATION_CHANGES_SQL),
    ("monthly_station_counts", Q.MONTHLY_STATION_COUNTS_SQL),
    ("station_edit_activity", Q.STATION_EDIT_ACTIVITY_SQL),
    ("operator_reliability", Q.OPERATOR_RELIABILITY_SQL),
    ("element_version_stats", Q.ELEMENT_VERSION_STATS_SQL),
    ("validate_element_feed", Q.VALIDATE_ELEMENT_FEED_SQL),
    ("hydrogen_refuelling_points", Q.HYDROGEN_REFUELLING_POINTS_SQL),
    ("poi_counts_by_amenity", Q.POI_COUNTS_BY_AMENITY_SQL),
    ("elements_station_power", Q.ELEMENTS_STATION_POWER_SQL),
])
def test_feed_jobs_match_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    assert_same(getattr(FD, name)(spark, d), d, sql)


def _parsed_tags(rows, idx):
    return sorted(tuple(json.loads(v) if i == idx and v is not None else v for i, v in enumerate(r)).__repr__() for r in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("extract_stations", Q.EXTRACT_STATIONS_SQL),
    ("stations_as_of", Q.STATIONS_AS_OF_SQL),
])
def test_station_tables_match_sql(spark, sf, name, sql):
    d = sf_dir(sf)
    got = rows_of(getattr(FD, name)(spark, d))
    want = sql_rows(d, sql)
    assert len(got) == len(want)
    assert _parsed_tags(got, 9) == _parsed_tags(want, 9)
