"""Station selection from a point-of-interest extract.

An extract row is one element ``(osm_type, id)``; repeated deliveries of an element are exact
copies, so de-duplication on that key equals de-duplication on the whole row.  Distinct rows are
taken with a grouping-only hash aggregate that has a map-side partial step, so even a row
repeated in a third of all deliveries collapses inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions import _col
from chargeatlas.functions.tags import tags_as_map

POI_KEY = ["osm_type", "id"]
CHARGING_STATION = "charging_station"


# Columns the station jobs read from the extract.
STATION_COLUMNS = ["osm_type", "id", "lon", "lat", "name", "operator", "tags"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once (a hash aggregate on all columns; no sort)."""
    return df.distinct()


def filter_amenity(df: DataFrame, values: Iterable[str] = (CHARGING_STATION,), col: str = "amenity") -> DataFrame:
    """Rows whose amenity equals one of ``values`` exactly (case and spaces count)."""
    values = list(values)
    cond = F.col(col) == values[0] if len(values) == 1 else F.col(col).isin(values)
    return df.filter(cond)


def charging_stations(poi: DataFrame, amenity: str = CHARGING_STATION,
                      columns: Iterable[str] = STATION_COLUMNS) -> DataFrame:
    """Distinct extract rows with ``amenity`` exactly ``charging_station``, projected to ``columns``.

    The equality filter runs first so Parquet can push it into the scan, and only ``columns``
    are read.  Rows sharing ``(osm_type, id)`` are copies, so distinct projected rows are one
    row per element.
    """
    return distinct_rows(filter_amenity(poi, [amenity]).select(*columns))


def is_located(lon="lon", lat="lat") -> Column:
    """Both coordinates present and not NaN; (0, 0) counts as located."""
    x, y = _col(lon), _col(lat)
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def is_finite(c) -> Column:
    c = _col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def drop_unlocated(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Drop rows whose longitude or latitude is null or NaN."""
    return df.filter(is_located(lon, lat))


def unlocated_cause(lon="lon", lat="lat") -> Column:
    """Why a point cannot be placed: ``no_coordinates``, ``nan``, ``null_island``; null if placed."""
    x, y = _col(lon), _col(lat)
    return (
        F.when(x.isNull() | y.isNull(), F.lit("no_coordinates"))
        .when(F.isnan(x) | F.isnan(y), F.lit("nan"))
        .when((x == 0) & (y == 0), F.lit("null_island"))
    )


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """``(n)``: all rows, or the rows satisfying ``where``."""
    return df.agg((F.count(F.lit(1)) if where is None else F.count_if(where)).alias("n"))


def point_bounds(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """``(xmin, xmax, ymin, ymax)`` of the located points (all null when none is located)."""
    located = drop_unlocated(points, lon, lat)
    return located.agg(F.min(lon).alias("xmin"), F.max(lon).alias("xmax"),
                       F.min(lat).alias("ymin"), F.max(lat).alias("ymax"))


def sorted_head(df: DataFrame, by, n: int = 50) -> DataFrame:
    """The first ``n`` rows in ascending order of ``by`` (a top-k report; Spark plans it as a
    per-task top-k followed by one merge)."""
    return df.orderBy(by).limit(n)
