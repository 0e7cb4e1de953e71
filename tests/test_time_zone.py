"""History jobs give UTC answers whatever the session time zone."""

import datetime as dt

from chargeatlas.functions.time import utc_micros
from chargeatlas.plans import feed as FD
from chargeatlas.plans import feed_sql as Q
from tests.conftest import assert_same, sf_dir


def test_utc_micros():
    assert utc_micros(dt.datetime(1970, 1, 2)) == 86_400_000_000
    assert utc_micros("2023-01-01T00:00:00Z") == utc_micros(dt.date(2023, 1, 1))


def test_history_independent_of_session_zone(spark):
    d = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        monthly = FD.monthly_station_counts(spark, d).collect()
        changes = FD.station_changes(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(spark.createDataFrame(monthly), d, Q.MONTHLY_STATION_COUNTS_SQL)
    assert_same(spark.createDataFrame(changes), d, Q.STATION_CHANGES_SQL)
