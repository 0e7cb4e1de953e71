"""Installed power per station, derived from free-text tags.

Rules (the same for every caller):

* ``capacity`` is the digit rule applied to the ``capacity`` tag, 0 when it yields nothing.
* A tag key ``socket:X:output`` counts towards per-plug power when *any* station of the table
  carries the plug key ``socket:X`` (a key that starts with ``socket:`` and does not end with
  ``:output``).  ``charging_station:output`` and ``power`` count whenever present.  Eligibility
  is therefore table-wide: filtering the input can change a surviving row's power.
* ``per_plug_kw`` is the largest digit-rule value over the row's eligible keys (null if none).
* ``total_power_kw = capacity * per_plug_kw`` as a long; null when ``per_plug_kw`` is null.

The eligible keys are the result of a small distinct-key aggregate.  When that set is within a
checked bound it is inlined into one projection (no shuffle of station rows); beyond the bound
the exact fallback explodes each row's output entries and joins them with the key table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.tags import first_int, tags_as_map
from chargeatlas.operators.stations import POI_KEY

PLUG_PREFIX = "socket:"
OUTPUT_SUFFIX = ":output"
# Station-level output keys that count whenever present.
STATION_OUTPUT_KEYS = ("charging_station:output", "power")
CAPACITY_KEY = "capacity"

# Largest eligible-key set that is inlined into the per-row projection.
MAX_INLINE_KEYS = 128

POWER_COLUMNS = ["osm_type", "id", "lon", "lat", "capacity", "per_plug_kw", "total_power_kw", "name", "operator"]


def is_plug_key(key: Column) -> Column:
    return key.startswith(PLUG_PREFIX) & ~key.endswith(OUTPUT_SUFFIX)


def present_keys(tagged: DataFrame, tag_map: str = "tag_map") -> DataFrame:
    """Distinct tag keys over all rows: ``(key)``.  Partial aggregation keeps the shuffle small."""
    return tagged.select(F.explode(F.map_keys(F.col(tag_map))).alias("key")).distinct()


def plug_keys(keys: DataFrame) -> DataFrame:
    """Plug keys among ``keys``: start with ``socket:``, do not end with ``:output``."""
    return keys.filter(is_plug_key(F.col("key")))


def eligible_output_keys(tagged: DataFrame, tag_map: str = "tag_map") -> DataFrame:
    """Output keys that count towards per-plug power over the whole table: ``(key, kind)``.

    ``kind`` is ``socket`` for ``<plug key>:output`` and ``station`` for the station-level keys.
    Only keys present on some row appear; plain ``socket:output`` never does (its base key
    ``socket`` lacks the ``socket:`` prefix).
    """
    keys = present_keys(tagged, tag_map)
    from_plugs = (
        plug_keys(keys)
        .select(F.concat(F.col("key"), F.lit(OUTPUT_SUFFIX)).alias("key"))
        .join(keys, "key", "left_semi")
        .withColumn("kind", F.lit("socket"))
    )
    station = keys.filter(F.col("key").isin(list(STATION_OUTPUT_KEYS))).withColumn("kind", F.lit("station"))
    return from_plugs.unionByName(station)


def capacity_raw(tag_map="tag_map") -> Column:
    """Digit rule on the ``capacity`` tag, without a default."""
    m = F.col(tag_map) if isinstance(tag_map, str) else tag_map
    return first_int(m.getItem(CAPACITY_KEY))


def capacity(tag_map="tag_map") -> Column:
    """Plug count: the digit rule on ``capacity``, 0 when absent or unreadable."""
    return F.coalesce(capacity_raw(tag_map), F.lit(0))


def total_power(capacity_col: Column, per_plug: Column) -> Column:
    """Capacity times per-plug power as a long; null propagates from per-plug power."""
    return capacity_col.cast("long") * per_plug.cast("long")


def socket_outputs(tag_map, keys: list[str]) -> Column:
    """``array<int>``: the digit rule applied to each eligible key (in key order); nulls kept."""
    m = F.col(tag_map) if isinstance(tag_map, str) else tag_map
    return F.array(*[first_int(m.getItem(k)) for k in sorted(keys)]) if keys else F.array().cast("array<int>")


def per_plug_kw(outputs) -> Column:
    """The largest non-null output; null when there is none."""
    return F.array_max(F.col(outputs) if isinstance(outputs, str) else outputs)


def _per_plug_inline(tag_map: Column, keys: list[str]) -> Column:
    if not keys:
        return F.lit(None).cast("int")
    if len(keys) == 1:
        return first_int(tag_map.getItem(keys[0]))
    # greatest() skips nulls and is null only when every argument is: the largest non-null value.
    return F.greatest(*[first_int(tag_map.getItem(k)) for k in keys])


def _finish(tagged: DataFrame, per_plug: Column, tag_map: str) -> DataFrame:
    # Two projections: the total reuses the computed columns instead of re-reading the tags
    # (the optimizer keeps them apart because both are referenced twice).
    parsed = tagged.select(
        "osm_type", "id", "lon", "lat", capacity(tag_map).alias("capacity"), per_plug.alias("per_plug_kw"),
        "name", "operator",
    )
    return parsed.select(
        "osm_type", "id", "lon", "lat", "capacity", "per_plug_kw",
        total_power(F.col("capacity"), F.col("per_plug_kw")).alias("total_power_kw"), "name", "operator",
    )


def bounded_keys(eligible: DataFrame, max_keys: int = MAX_INLINE_KEYS) -> list[str] | None:
    """The eligible keys as a sorted list if there are at most ``max_keys`` of them, else None.

    At most ``max_keys + 1`` rows ever reach the driver.
    """
    head = eligible.select("key").limit(max_keys + 1).collect()
    if len(head) > max_keys:
        return None
    return sorted(r.key for r in head)


def power_with_keys(tagged: DataFrame, eligible: DataFrame, tag_map: str = "tag_map",
                    max_inline_keys: int = MAX_INLINE_KEYS) -> DataFrame:
    """Power columns for every row of ``tagged`` given the table-wide eligible keys.

    ``tagged`` needs ``osm_type, id, lon, lat, name, operator`` and the tag map column.
    """
    keys = bounded_keys(eligible, max_inline_keys)
    if keys is not None:
        return _finish(tagged, _per_plug_inline(F.col(tag_map), keys), tag_map)
    return _power_by_join(tagged, eligible, tag_map)


def _power_by_join(tagged: DataFrame, eligible: DataFrame, tag_map: str) -> DataFrame:
    """Exact fallback for very large key sets: explode output entries, join, take the maximum."""
    entries = (
        tagged.select(*POI_KEY, F.explode(F.col(tag_map)).alias("key", "value"))
        .filter(F.col("key").endswith(OUTPUT_SUFFIX) | F.col("key").isin(list(STATION_OUTPUT_KEYS)))
        .join(eligible.select("key"), "key", "left_semi")
        .groupBy(*POI_KEY)
        .agg(F.max(first_int(F.col("value"))).alias("_per_plug"))
    )
    joined = tagged.join(entries, POI_KEY, "left")
    return _finish(joined, F.col("_per_plug"), tag_map)


def station_power(stations: DataFrame, max_inline_keys: int = MAX_INLINE_KEYS,
                  tag_rows: DataFrame | None = None) -> DataFrame:
    """The power table: one row per station with capacity, per-plug and total power.

    ``stations`` has ``osm_type, id, lon, lat, name, operator`` and ``tags`` as JSON text.  The keys
    are looked up in ``tag_rows`` if given: the same stations' ``tags``, repeats allowed, so that the
    search needs no de-duplicated rows.
    """
    tagged = stations.withColumn("tag_map", tags_as_map("tags"))
    keys_from = tagged if tag_rows is None else tag_rows.select(tags_as_map("tags").alias("tag_map"))
    return power_with_keys(tagged, eligible_output_keys(keys_from), "tag_map", max_inline_keys)


def station_power_from_maps(stations: DataFrame, tag_map: str = "tag_map",
                            max_inline_keys: int = MAX_INLINE_KEYS) -> DataFrame:
    """Like :func:`station_power` for stations whose tags are already a map column."""
    return power_with_keys(stations, eligible_output_keys(stations, tag_map), tag_map, max_inline_keys)


def keep_keys(entries: DataFrame, eligible: DataFrame, key: str = "key",
              max_inline_keys: int = MAX_INLINE_KEYS) -> DataFrame:
    """Rows of ``entries`` whose ``key`` is an eligible key.

    A key set within the bound becomes an ``IN`` list evaluated in the scan's stage; a larger
    one is joined (Spark chooses broadcast or shuffle from its measured size).
    """
    keys = bounded_keys(eligible, max_inline_keys)
    if keys is not None:
        return entries.filter(F.col(key).isin(keys) if keys else F.lit(False))
    return entries.join(eligible.select(F.col("key").alias(key)), key, "left_semi")


def output_values(tagged: DataFrame, eligible: DataFrame, tag_map: str = "tag_map") -> DataFrame:
    """Per station and eligible key it carries: ``(osm_type, id, key, raw, parsed)``."""
    entries = tagged.select(*POI_KEY, F.explode(F.col(tag_map)).alias("key", "raw"))
    return keep_keys(entries, eligible).select(
        *POI_KEY, "key", "raw", first_int(F.col("raw")).alias("parsed")
    )
