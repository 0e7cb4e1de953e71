"""Jobs over the element version feed: load, current state, station extraction, history views.

Station extraction keeps current elements whose ``amenity`` tag is exactly ``charging_station``
(nodes, ways and relations), promotes ``amenity``, ``name`` and ``operator`` to columns and
keeps the other tags as JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.time import utc_date
from chargeatlas.operators import quality as Qy
from chargeatlas.operators import versions as V
from chargeatlas.operators.power import station_power_from_maps
from chargeatlas.session import work_dir
from chargeatlas.sources.schemas import OSM_ELEMENTS_SCHEMA
from chargeatlas.sources.sinks import write_pois, write_table
from chargeatlas.sources.tables import read_declared, read_osm_elements, table_path
from chargeatlas.streaming.jobs import stream_current_elements

CHARGING_STATION = "charging_station"
# Moment of the default historical station table (UTC).
DEFAULT_AS_OF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
# Moments compared by the default change report (UTC).
DEFAULT_CHANGE_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_CHANGE_TO = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Months covered by the growth curve: January 2015 to December 2026.
FIRST_MONTH = dt.date(2015, 1, 1)
N_MONTHS = 144
# The operator tracked separately in the growth curve.
HOT_OPERATOR = "Voltaro Charge"
# Default tag filter of the hydrogen extraction.
HYDROGEN_FILTER = {"fuel:h2": ["yes"]}


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_osm_elements(spark, tables_dir)


# ---------------------------------------------------------------- load and current state


def run_load_element_feed(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read the feed at ``path`` with its declared schema (failing on a missing column), write
    one row per distinct version to ``out_dir`` and return what was written."""
    f = read_declared(spark, path, OSM_ELEMENTS_SCHEMA, "osm_elements")
    write_table(V.distinct_versions(f), out_dir)
    return spark.read.schema(OSM_ELEMENTS_SCHEMA).parquet(out_dir)


def load_element_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with each element version once, old versions and deletions kept."""
    return run_load_element_feed(spark, table_path(tables_dir, "osm_elements"),
                                 work_dir(spark, "load_element_feed", tables_dir))


def merge_element_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table: one row per live element at its highest version.

    Maintained as an upsert table: each run merges the feed files that arrived since the last one,
    so a rerun on the same feed reads and writes nothing.
    """
    return stream_current_elements(spark, tables_dir, root=work_dir(spark, "merge_element_versions", tables_dir))


def current_stations(spark: SparkSession, tables_dir: str, at_most=None, before=None) -> DataFrame:
    """Current (or as-of) charging-station element rows of the feed."""
    return V.current_where(feed(spark, tables_dir), V.amenity_is(CHARGING_STATION), at_most, before)


def run_extract_stations(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write the current station table to ``out_dir``; keep earlier output when there is none.

    Returns the number of rows written (0 when nothing was written).
    """
    return write_pois(V.station_table(current_stations(spark, tables_dir)), out_dir)


def extract_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current charging-station table of the feed, written and read back.

    When the feed has no station nothing is written (earlier output stays on disk) and the
    result is the current, empty table.
    """
    out = work_dir(spark, "extract_stations", tables_dir)
    if run_extract_stations(spark, tables_dir, out) == 0:
        return V.station_table(current_stations(spark, tables_dir))
    return spark.read.parquet(out)


def run_extract_pbf_pois(spark: SparkSession, pbf_path: str, out_dir: str, filters: dict | None = None) -> int:
    """PBF extract(s) to a point-of-interest table: current versions, tag filter, flat columns.

    ``filters`` defaults to charging stations.  Writes to ``out_dir`` (keeping earlier output
    when nothing matches) and returns the number of rows written.
    """
    from chargeatlas.sources.pbf import read_osm

    elements = read_osm(spark, pbf_path)
    current = V.current_where(elements, V.tag_filter(filters or {"amenity": [CHARGING_STATION]}))
    return write_pois(V.poi_table(current), out_dir)


def locate_stations(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """A position for each of the current ``stations`` of a feed: a node's own, or the mean of a way's nodes."""
    stations = stations.select("element_type", "id", "lon", "lat", "nds").checkpoint()
    none = F.lit(None).cast("long")
    others = stations.where("element_type <> 'way'").select(
        F.col("element_type").alias("osm_type"), "id", V.node_only("lon").alias("lon"), V.node_only("lat").alias("lat"),
        none.alias("n_nodes"), none.alias("n_found"))
    ways = V.positions_of_ways(feed, stations.where("element_type = 'way'"))
    return others.unionByName(ways.withColumn("osm_type", F.lit("way")))


def locate_mapped_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current charging station with a position, those drawn as areas included."""
    return locate_stations(feed(spark, tables_dir), current_stations(spark, tables_dir))


def elements_station_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power table straight from the feed's current stations, written and read back."""
    power = station_power_from_maps(V.station_maps(current_stations(spark, tables_dir)))
    out = work_dir(spark, "elements_station_power", tables_dir)
    write_table(power, out)
    return spark.read.parquet(out)


def hydrogen_refuelling_points(spark: SparkSession, tables_dir: str, filters: dict | None = None) -> DataFrame:
    """Current elements matching a tag filter (default: hydrogen refuelling)."""
    cur = V.current_where(feed(spark, tables_dir), V.tag_filter(filters or HYDROGEN_FILTER))
    return cur.select(
        F.col("element_type").alias("osm_type"), "id", V.node_only("lon").alias("lon"), V.node_only("lat").alias("lat"),
        F.col("tags").getItem("amenity").alias("amenity"), F.col("tags").getItem("name").alias("name"),
        F.col("tags").getItem("operator").alias("operator"),
    )


def poi_counts_by_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current elements per element type and exact amenity value."""
    cur = V.current_where(feed(spark, tables_dir), F.col("tags").getItem("amenity").isNotNull())
    located = (F.col("element_type") == "node") & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return cur.groupBy("element_type", F.col("tags").getItem("amenity").alias("amenity")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(located).alias("n_located")
    )


# ---------------------------------------------------------------- history


def stations_as_of(spark: SparkSession, tables_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    """The station table as it stood at ``at`` (rows with ``ts <= at``)."""
    return V.station_table(current_stations(spark, tables_dir, at_most=at))


def station_changes(spark: SparkSession, tables_dir: str, t1=DEFAULT_CHANGE_FROM, t2=DEFAULT_CHANGE_TO) -> DataFrame:
    """Stations added, removed or modified between ``t1`` and ``t2``."""
    key = ["osm_type", "id"]
    a = V.station_table(current_stations(spark, tables_dir, at_most=t1)).select(*key, F.col("version").alias("version_before"))
    b = V.station_table(current_stations(spark, tables_dir, at_most=t2)).select(*key, F.col("version").alias("version_after"))
    j = a.join(b, key, "full_outer")
    change = (
        F.when(F.col("version_before").isNull(), F.lit("added"))
        .when(F.col("version_after").isNull(), F.lit("removed"))
        .when(F.col("version_before") != F.col("version_after"), F.lit("modified"))
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key, "change", "version_before", "version_after"
    )


def _month_index(ts) -> F.Column:
    """Months from January 2015 to the UTC month of ``ts``."""
    d = utc_date(ts)
    return (F.year(d) - FIRST_MONTH.year) * 12 + F.month(d) - 1


def monthly_station_counts(spark: SparkSession, tables_dir: str, hot_operator: str = HOT_OPERATOR) -> DataFrame:
    """Stations on the map at the end of each month, with nodes and one operator's share.

    Each effective row (see :func:`~chargeatlas.operators.versions.effective_rows`) is the
    element's state for the months whose end falls in ``(ts, next_ts]``; it adds +1 at the
    first such month and -1 after the last, and a running sum over the 144-month spine gives
    the counts.  Only the feed's narrow columns are shuffled, once.
    """
    f = feed(spark, tables_dir).select(
        "element_type", "id", "version", "ts",
        (F.col("visible") & V.amenity_is(CHARGING_STATION)).alias("is_station"),
        (F.col("tags").getItem("operator") == F.lit(hot_operator)).alias("is_hot"),
    )
    eff = V.effective_rows(f).filter(F.col("is_station"))
    start = F.greatest(_month_index(F.col("ts")), F.lit(0))
    end = F.least(F.coalesce(_month_index(F.col("next_ts")), F.lit(N_MONTHS)), F.lit(N_MONTHS))
    spans = eff.select(
        start.alias("m0"), end.alias("m1"),
        F.when(F.col("element_type") == "node", 1).otherwise(0).alias("node"),
        F.when(F.col("is_hot"), 1).otherwise(0).alias("hot"),
    ).filter(F.col("m0") < F.col("m1"))
    deltas = spans.select(
        F.explode(F.array(
            F.struct(F.col("m0").alias("m"), F.lit(1).alias("d"), F.col("node").alias("dn"), F.col("hot").alias("dh")),
            F.struct(F.col("m1").alias("m"), F.lit(-1).alias("d"), (-F.col("node")).alias("dn"), (-F.col("hot")).alias("dh")),
        )).alias("e")
    ).select("e.*").filter(F.col("m") < N_MONTHS)
    per_month = deltas.groupBy("m").agg(F.sum("d").alias("d"), F.sum("dn").alias("dn"), F.sum("dh").alias("dh"))
    spine = spark.range(N_MONTHS).select(F.col("id").cast("int").alias("m"))
    from pyspark.sql import Window

    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(per_month, "m", "left").na.fill(0, ["d", "dn", "dh"])
    return filled.select(
        F.add_months(F.lit(FIRST_MONTH), F.col("m")).alias("month"),
        F.sum("d").over(w).cast("long").alias("n_stations"),
        F.sum("dn").over(w).cast("long").alias("n_nodes"),
        F.sum("dh").over(w).cast("long").alias("n_hot"),
    )


def station_edit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits to charging stations per changeset: versions, elements, creations and deletions."""
    f = V.distinct_versions(feed(spark, tables_dir).select("element_type", "id", "version", "changeset", "ts", "visible", "tags"))
    station_rows = f.filter(V.amenity_is(CHARGING_STATION))
    station_elements = station_rows.select(*V.ELEMENT_KEY).distinct()
    other_deletions = f.filter(~F.col("visible") & ~F.coalesce(V.amenity_is(CHARGING_STATION), F.lit(False)))
    deletions = other_deletions.join(station_elements, V.ELEMENT_KEY, "left_semi")
    rows = station_rows.unionByName(deletions).select("element_type", "id", "version", "changeset", "ts", "visible")
    return rows.groupBy("changeset").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("element_type", "id").alias("n_elements"),
        F.count_if(F.col("version") == 1).alias("n_created"),
        F.count_if(~F.col("visible")).alias("n_deleted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def operator_reliability(spark: SparkSession, tables_dir: str, stale_days: int = 730) -> DataFrame:
    """Per operator: stations it ever had, those still there, the share removed and those long unedited.

    A station belongs to the operator named by its highest version as a station. It is stale if its
    current version is more than ``stale_days`` older than the newest row of the feed.
    """
    f = feed(spark, tables_dir)
    is_station = V.amenity_is(CHARGING_STATION)
    ever = f.filter(F.col("visible") & is_station).groupBy(*V.ELEMENT_KEY).agg(
        F.max(F.struct("version", F.col("tags").getItem("operator").alias("operator"))).alias("last"))
    current = V.current_where(f.select(*V.VERSION_KEY, "ts", "visible", "tags"), is_station).select(
        *V.ELEMENT_KEY, F.unix_micros("ts").alias("edited"), F.lit(True).alias("is_current"))
    newest = f.agg(F.unix_micros(F.max("ts"))).scalar()
    stale = F.col("edited") < newest - F.lit(stale_days * 86_400_000_000)
    counts = ever.join(current, V.ELEMENT_KEY, "left").groupBy(F.col("last.operator").alias("operator")).agg(
        F.count(F.lit(1)).alias("n_ever"), F.count("is_current").alias("n_current"), F.count_if(stale).alias("n_stale"))
    return counts.select("operator", "n_ever", "n_current",
                         ((F.col("n_ever") - F.col("n_current")) / F.col("n_ever")).alias("removed_share"), "n_stale")


def element_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per element type: rows, elements, live and deleted, highest version, late rows, time span."""
    return V.version_profile(feed(spark, tables_dir).select("element_type", "id", "version", "ts", "visible"))


# ---------------------------------------------------------------- validation


def run_validate_element_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/quarantine`` (rows and reasons) and ``<out_dir>/clean`` (the other
    distinct rows) and return the quarantine."""
    classified = Qy.classify_feed(feed(spark, tables_dir)).checkpoint(eager=True)
    write_table(Qy.feed_quarantine(classified), out_dir + "/quarantine")
    write_table(Qy.feed_clean(classified), out_dir + "/clean")
    return spark.read.parquet(out_dir + "/quarantine")


def validate_element_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that break structural rules, one row per rule broken."""
    return run_validate_element_feed(spark, tables_dir, work_dir(spark, "validate_element_feed", tables_dir))
