"""Jobs that keep the output tables current: incremental power upserts and the full refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.time import utc_instant
from chargeatlas.operators.binning import hexbin
from chargeatlas.operators.power import station_power as derive_power
from chargeatlas.operators.regions import DEFAULT_DISTANCE, DEFAULT_FOCUS
from chargeatlas.operators.spatial import locate_points, regions_named
from chargeatlas.operators.stations import drop_unlocated, filter_amenity, is_finite
from chargeatlas.plans.feed import run_extract_stations
from chargeatlas.plans.maps import density_cells
from chargeatlas.plans.power import quality_checks
from chargeatlas.session import join_path, work_dir
from chargeatlas.sources.schemas import STATION_POWER_SCHEMA
from chargeatlas.sources.sinks import write_table
from chargeatlas.sources.tables import read_region_shapes, table_path
from chargeatlas.streaming.jobs import feed_stream, run_to_end
from chargeatlas.streaming.state import StationPowerTable

# Arrival windows used to feed the upsert job: rows before 2019, 2019-2022, and from 2023 (UTC).
BATCH_BOUNDS = (dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))


def feed_batches(rows: DataFrame, bounds=BATCH_BOUNDS) -> list[DataFrame]:
    """Split the feed into consecutive ``ts`` windows; together they hold every row once."""
    ts = F.col("ts")
    edges = [utc_instant(b) for b in bounds]
    out = [rows.filter(ts < edges[0])]
    for lo, hi in zip(edges, edges[1:]):
        out.append(rows.filter((ts >= lo) & (ts < hi)))
    out.append(rows.filter(ts >= edges[-1]))
    return out


def upsert_station_power(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the feed into the station power table window by window and return the table.

    Each window is an upsert: changed stations are replaced or deleted, and stations whose
    eligible output keys changed are recomputed.  Only feed files that arrived since the last run
    are read; a run that was stopped goes on after its last committed window.
    """
    root = root or work_dir(spark, "upsert_station_power", tables_dir)
    table = StationPowerTable(join_path(root, "table"))

    def apply_windows(arrived: DataFrame, epoch: int) -> None:
        windows = feed_batches(arrived)
        for i, window in enumerate(windows):
            table.apply(spark, window, epoch * len(windows) + i)

    run_to_end(feed_stream(spark, table_path(tables_dir, "osm_elements")), apply_windows, join_path(root, "checkpoint"))
    return table.power(spark)


def refresh_all_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        focus: str = DEFAULT_FOCUS, distance: float = DEFAULT_DISTANCE) -> DataFrame:
    """Rerun the chain: station table, power table, density cells and power hexagons.

    Writes ``stations``, ``power``, ``density`` and ``hexagons`` under ``out_dir`` and returns
    the quality checks of this run's station and power tables.  When the feed yields no
    station, nothing after the station step runs and earlier outputs stay.
    """
    out = out_dir or work_dir(spark, "refresh_all_outputs", tables_dir)
    n = run_extract_stations(spark, tables_dir, join_path(out, "stations"))
    if n == 0:
        empty = spark.createDataFrame([], "osm_type string, id bigint, lon double, lat double")
        return quality_checks(empty, spark.createDataFrame([], STATION_POWER_SCHEMA))
    stations = spark.read.parquet(join_path(out, "stations"))
    charging = filter_amenity(stations, ["charging_station"])
    write_table(derive_power(charging), join_path(out, "power"))
    power = spark.read.parquet(join_path(out, "power"))
    shapes = read_region_shapes(spark, tables_dir)
    located = drop_unlocated(charging).select("osm_type", "id", "lon", "lat")
    cells = density_cells(located, shapes, focus, distance).select("ix", "iy", "center_lon", "center_lat", "n")
    write_table(cells, join_path(out, "density"))
    pts = locate_points(drop_unlocated(power).filter(is_finite("total_power_kw")), regions_named(shapes, focus),
                        distance, keep="zone").select("lon", "lat", "total_power_kw")
    write_table(hexbin(pts, "total_power_kw"), join_path(out, "hexagons"))
    return quality_checks(stations, power)
