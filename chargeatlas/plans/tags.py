"""Tag profiling and extract quality jobs over the point-of-interest extract.

These answer "what do the stations' tags look like?": the keys in use, which output keys count
towards power, plug types, how raw texts parse as numbers, and which extract rows are unusable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.tags import first_int, is_ascii_digits, tags_as_map
from chargeatlas.operators import quality as Qy
from chargeatlas.operators.power import (
    CAPACITY_KEY,
    PLUG_PREFIX,
    capacity_raw,
    eligible_output_keys as eligible_keys_of,
    is_plug_key,
    keep_keys,
    output_values,
)
from chargeatlas.operators.stations import POI_KEY, charging_stations, sorted_head, unlocated_cause
from chargeatlas.plans.power import STATIONS_SQL_CTE, compute_station_power, stations_of_extract
from chargeatlas.session import work_dir
from chargeatlas.sources.sinks import write_table
from chargeatlas.sources.tables import read_poi_extract

# Number of capacity rows the capacity report prints.
CAPACITY_REPORT_ROWS = 50

_S = STATIONS_SQL_CTE
_LONG = """,
long AS (
  SELECT osm_type, id, key, json_extract_string(j, '$."' || key || '"') AS value
  FROM (SELECT osm_type, id, j, unnest(json_keys(j)) AS key FROM parsed WHERE j IS NOT NULL)
)"""

# DuckDB SQL: station tags in long form.
STATION_TAGS_LONG_SQL = "WITH " + _S + _LONG + " SELECT osm_type, id, key, value FROM long"

# DuckDB SQL: stations per tag key.
TAG_KEY_COUNTS_SQL = "WITH " + _S + _LONG + " SELECT key, count(DISTINCT (osm_type, id)) AS n FROM long GROUP BY key"

# DuckDB SQL: eligible output keys of the station set.
ELIGIBLE_OUTPUT_KEYS_SQL = "WITH " + _S + " SELECT key, kind FROM eligible"

# DuckDB SQL: stations per plug type, with stated output, and summed socket counts.
PLUG_TYPE_COUNTS_SQL = "WITH " + _S + _LONG + """
SELECT substr(l.key, 8) AS plug_type, count(*) AS n_stations,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM long o WHERE o.osm_type = l.osm_type AND o.id = l.id
                                      AND o.key = l.key || ':output')) AS n_with_output,
       sum(CAST(TRY_CAST(regexp_extract(l.value, '[0-9]+') AS INTEGER) AS BIGINT)) AS sockets
FROM long l WHERE starts_with(l.key, 'socket:') AND NOT ends_with(l.key, ':output') GROUP BY 1
"""

# DuckDB SQL: parsed integer per station and eligible output key it carries.
STATION_OUTPUT_VALUES_SQL = "WITH " + _S + _LONG + """
SELECT l.osm_type, l.id, l.key, l.value AS raw, TRY_CAST(regexp_extract(l.value, '[0-9]+') AS INTEGER) AS parsed
FROM long l JOIN eligible e ON e.key = l.key
"""

# DuckDB SQL: how raw capacity and output texts parse.
TAG_VALUE_PARSES_SQL = "WITH " + _S + _LONG + """
SELECT l.key, l.value AS raw, TRY_CAST(regexp_extract(l.value, '[0-9]+') AS INTEGER) AS parsed, count(*) AS n,
       regexp_full_match(l.value, '[0-9]+') AS clean
FROM long l WHERE l.key = 'capacity' OR l.key IN (SELECT key FROM eligible) GROUP BY l.key, l.value
"""

# DuckDB SQL: stations whose tag text is present.
STATIONS_WITH_TAGS_SQL = "WITH " + _S + " SELECT osm_type, id, tags FROM stations WHERE tags IS NOT NULL"

_CAP = """,
cap AS (SELECT osm_type, id, TRY_CAST(regexp_extract(json_extract_string(j, '$.capacity'), '[0-9]+') AS INTEGER) AS capacity FROM parsed)"""

# DuckDB SQL: stations with a parsable capacity.
CAPACITY_COVERAGE_SQL = "WITH " + _S + _CAP + " SELECT count(capacity) AS n FROM cap"

# DuckDB SQL: stations per parsed capacity.
CAPACITY_DISTRIBUTION_SQL = "WITH " + _S + _CAP + """
SELECT capacity, count(*) AS n FROM cap WHERE capacity IS NOT NULL GROUP BY capacity ORDER BY capacity
"""

# DuckDB SQL: the first fifty rows of the capacity distribution.
CAPACITY_TOP50_SQL = "WITH " + _S + _CAP + """
SELECT capacity, count(*) AS n FROM cap WHERE capacity IS NOT NULL GROUP BY capacity ORDER BY capacity LIMIT 50
"""

# DuckDB SQL: stations that cannot be placed, per type and cause.
UNLOCATED_STATIONS_SQL = "WITH " + _S + """,
c AS (
  SELECT osm_type, CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_coordinates'
                        WHEN isnan(lon) OR isnan(lat) THEN 'nan'
                        WHEN lon = 0 AND lat = 0 THEN 'null_island' END AS cause
  FROM stations
)
SELECT osm_type, cause, count(*) AS n FROM c WHERE cause IS NOT NULL GROUP BY ALL
"""

# DuckDB SQL: ids occurring in several extract rows.
DUPLICATE_STATION_IDS_SQL = """
WITH r AS (SELECT id, osm_type, version, ts, lon, lat, amenity, name, operator, tags, count(*) AS c FROM poi_extract GROUP BY ALL),
g AS (SELECT id, sum(c) AS n_rows, count(*) AS n_distinct, count(DISTINCT osm_type) AS n_types FROM r GROUP BY id)
SELECT id, CAST(n_rows AS BIGINT) AS n_rows, n_distinct, n_types,
       CASE WHEN n_distinct = 1 THEN 'repeated' WHEN n_types > 1 THEN 'shared_id' ELSE 'conflict' END AS kind
FROM g WHERE n_rows > 1
"""

# DuckDB SQL: extract rows that break a rule, one row per rule.
VALIDATE_POI_EXTRACT_SQL = """
WITH c AS (
  SELECT osm_type, id, count(*) AS copies, any_value(tags) AS tags, any_value(lon) AS lon, any_value(lat) AS lat,
         any_value(amenity) AS amenity
  FROM poi_extract GROUP BY osm_type, id
),
r AS (
  SELECT osm_type, id, unnest([
    CASE WHEN tags IS NOT NULL AND COALESCE(CASE WHEN json_valid(tags) THEN json_type(tags) END, '') <> 'OBJECT' THEN 'tags_invalid' END,
    CASE WHEN tags IS NULL THEN 'tags_missing' END,
    CASE WHEN osm_type = 'node' AND (lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat)) THEN 'node_without_position' END,
    CASE WHEN lon = 0 AND lat = 0 THEN 'null_island' END,
    CASE WHEN (NOT isnan(lon) AND (lon < -180 OR lon > 180)) OR (NOT isnan(lat) AND (lat < -90 OR lat > 90)) THEN 'position_out_of_range' END,
    CASE WHEN amenity IS NULL THEN 'amenity_missing' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END
  ]) AS reason FROM c
)
SELECT osm_type, id, reason FROM r WHERE reason IS NOT NULL
"""


def tagged_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract stations with the parsed tag map (null for null or invalid tags)."""
    return stations_of_extract(spark, tables_dir).withColumn("tag_map", tags_as_map("tags"))


def station_tags_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and tag key: ``(osm_type, id, key, value)``."""
    t = tagged_stations(spark, tables_dir)
    return t.select(*POI_KEY, F.explode("tag_map").alias("key", "value"))


def tag_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag key in use on the stations and the number of stations carrying it."""
    t = tagged_stations(spark, tables_dir)
    keys = t.select(*POI_KEY, F.explode(F.array_distinct(F.map_keys("tag_map"))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def eligible_output_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output keys that count towards per-plug power over the whole station set."""
    return eligible_keys_of(tagged_stations(spark, tables_dir))


def plug_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per plug type, those also stating its output, and the sum of socket counts."""
    t = tagged_stations(spark, tables_dir)
    entries = t.select(*POI_KEY, "tag_map", F.explode("tag_map").alias("key", "value")).filter(is_plug_key(F.col("key")))
    plug = F.substring(F.col("key"), len(PLUG_PREFIX) + 1, 1 << 20)
    has_output = F.map_contains_key("tag_map", F.concat(F.col("key"), F.lit(":output")))
    rows = entries.select(plug.alias("plug_type"), has_output.alias("has_output"), first_int("value").alias("sockets"))
    return rows.groupBy("plug_type").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("has_output")).alias("n_with_output"),
        F.sum(F.col("sockets").cast("long")).alias("sockets"),
    )


def station_output_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and eligible output key it carries: the raw text and its parsed integer."""
    t = tagged_stations(spark, tables_dir)
    return output_values(t, eligible_keys_of(t))


def tag_value_parses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw capacity and eligible output text reads under the digit rule."""
    t = tagged_stations(spark, tables_dir)
    eligible = eligible_keys_of(t).select("key").unionByName(t.sparkSession.createDataFrame([(CAPACITY_KEY,)], "key string"))
    entries = keep_keys(t.select(F.explode("tag_map").alias("key", "raw")), eligible)
    counted = entries.groupBy("key", "raw").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("key", "raw", first_int("raw").alias("parsed"), "n", is_ascii_digits("raw").alias("clean"))


def stations_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose tag text is present (invalid JSON and ``{}`` included)."""
    poi = read_poi_extract(spark, tables_dir)
    return charging_stations(poi, columns=["osm_type", "id", "tags"]).filter(F.col("tags").isNotNull())


def capacity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``capacity_raw`` per station: the digit rule on ``capacity``, without a default."""
    return tagged_stations(spark, tables_dir).select(*POI_KEY, capacity_raw("tag_map").alias("capacity"))


def capacity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stations whose capacity tag yields an integer."""
    return capacity_values(spark, tables_dir).agg(F.count("capacity").alias("n"))


def capacity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per parsed capacity value, ascending."""
    c = capacity_values(spark, tables_dir).filter(F.col("capacity").isNotNull())
    return c.groupBy("capacity").agg(F.count(F.lit(1)).alias("n")).orderBy("capacity")


def capacity_top50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty rows of the capacity distribution by ascending capacity (a top-k report)."""
    return sorted_head(capacity_distribution(spark, tables_dir), "capacity", CAPACITY_REPORT_ROWS)


def unlocated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations no map can place, per element type and cause."""
    st = charging_stations(read_poi_extract(spark, tables_dir), columns=["osm_type", "id", "lon", "lat"])
    return (
        st.select("osm_type", unlocated_cause().alias("cause"))
        .filter(F.col("cause").isNotNull())
        .groupBy("osm_type", "cause")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring in more than one extract row: repeated deliveries, shared ids or conflicts."""
    poi = read_poi_extract(spark, tables_dir)
    per_row = poi.groupBy(*poi.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("osm_type").alias("n_types"),
    ).filter(F.col("n_rows") > 1)
    kind = (
        F.when(F.col("n_distinct") == 1, F.lit("repeated"))
        .when(F.col("n_types") > 1, F.lit("shared_id"))
        .otherwise(F.lit("conflict"))
    )
    return per_id.select("id", "n_rows", "n_distinct", "n_types", kind.alias("kind"))


def run_validate_poi_extract(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/quarantine`` and ``<out_dir>/clean``; return the quarantine."""
    classified = Qy.classify_extract(read_poi_extract(spark, tables_dir)).checkpoint(eager=True)
    write_table(Qy.extract_quarantine(classified), out_dir + "/quarantine")
    write_table(Qy.extract_clean(classified), out_dir + "/clean")
    return spark.read.parquet(out_dir + "/quarantine")


def validate_poi_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows later jobs cannot use as given, one row per broken rule."""
    return run_validate_poi_extract(spark, tables_dir, work_dir(spark, "validate_poi_extract", tables_dir))


def tag_value_types(stations: DataFrame) -> DataFrame:
    """Per tag key: the merged value type over all tag objects and the number of objects with it.

    Values are parsed as variants, so bare numbers, booleans, nested objects and strings keep
    their JSON types; ``schema_of_variant_agg`` merges them per key in one aggregate (a key
    whose values disagree becomes ``VARIANT``).
    """
    m = stations.select(F.from_json("tags", "map<string,variant>").alias("m"))
    entries = m.select(F.explode("m").alias("key", "value"))
    return entries.groupBy("key").agg(
        F.schema_of_variant_agg("value").alias("value_type"), F.count(F.lit(1)).alias("n")
    )


def tag_records(stations: DataFrame) -> DataFrame:
    """``osm_type, id, record``: each station's tags as one struct with a typed field per key.

    A field is ``bigint``, ``double`` or ``boolean`` if all its values over all stations are bare
    values of that kind, else ``string`` with bare values as written.  The record is null for null or
    invalid tags.
    """
    tagged = stations.select("osm_type", "id", "tags", tags_as_map("tags").alias("tag_map"))
    values = tagged.where("tag_map is not null").select(F.explode(F.from_json("tags", "map<string,variant>")).alias("key", "value"), "tag_map")
    text, kind = F.col("tag_map")[F.col("key")], F.schema_of_variant("value")
    integer = (kind.isin("BIGINT", "LONG") | kind.startswith("DECIMAL")) & text.rlike(r"\A-?[0-9]+\z") & text.try_cast("long").isNotNull()
    number = kind.isin("BIGINT", "LONG", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    every = lambda condition: F.every(F.when(kind != "VOID", condition))
    types = values.groupBy("key").agg(
        F.when(every(integer), "bigint").when(every(number), "double").when(every(kind == "BOOLEAN"), "boolean")
        .otherwise("string").alias("type"))
    # The record has one field per key, so the keys must fit into a schema anyway.
    fields = [F.col("tag_map").getItem(r["key"]).cast(r["type"]).alias(r["key"]) for r in types.orderBy("key").collect()]
    record = F.struct(*fields) if fields else F.from_json(F.lit("{}"), "struct<none:string>")
    return tagged.select("osm_type", "id", F.when(F.col("tag_map").isNotNull(), record).alias("record"))


def run_station_tag_records(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes ``osm_type, id, record`` of every station to ``out_dir`` and returns the same rows.

    Keys may differ in case alone, so read the table with ``spark.sql.caseSensitive`` on.
    """
    records = tag_records(stations_of_extract(spark, tables_dir)).checkpoint()
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        write_table(records, out_dir)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return records


def station_tag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every station's tags as one typed record; returned as JSON text without null fields."""
    records = run_station_tag_records(spark, tables_dir, work_dir(spark, "station_tag_records", tables_dir))
    return records.select("osm_type", "id", F.to_json("record").alias("record"))


def tag_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred value type per tag key over all station tag objects."""
    return tag_value_types(stations_of_extract(spark, tables_dir))


def power_quantiles(power: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, median and 95th percentile of per-plug and total power."""
    probs = [0.25, 0.5, 0.75, 0.95]
    rows = []
    for measure in ("per_plug_kw", "total_power_kw"):
        c = F.col(measure)
        q = F.percentile_approx(c.cast("long"), probs, accuracy)
        rows.append(
            power.agg(F.count(c).alias("n"), q.alias("q")).select(
                F.lit(measure).alias("measure"), "n", *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)]
            )
        )
    return rows[0].unionByName(rows[1])


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate power percentiles over the stations (mergeable sketches, one pass)."""
    return power_quantiles(compute_station_power(spark, tables_dir))


def approx_tag_value_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per tag key: stations carrying it and an estimate of its distinct value texts."""
    long = station_tags_long(spark, tables_dir)
    agg = long.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("value", rsd).alias("_est"))
    return agg.select("key", "n", F.least(F.col("_est"), F.col("n")).alias("n_values"))


def approx_top_operators(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Operators holding at least ``support`` of the stations that name an operator."""
    st = charging_stations(read_poi_extract(spark, tables_dir), columns=["osm_type", "id", "operator"])
    st = st.filter(F.col("operator").isNotNull())
    return heavy_hitters(st, "operator", support)


def heavy_hitters(df: DataFrame, col: str, support: float) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of all rows: ``(col, n_est)``.

    One pass with a frequent-items sketch of fixed size, so the number of distinct values doesn't
    matter. Estimates never fall below the exact count; with room for ``100 / support`` values
    they exceed it by less than a tenth of ``support`` of all rows.
    """
    k, room = math.ceil(2 / support), math.ceil(100 / support)
    sketch = F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(room))
    top = df.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.explode("top").alias("t"))
    return top.filter(F.col("t.count") >= F.col("total") * F.lit(float(support))).select(
        F.col("t.item").alias(col), F.col("t.count").alias("n_est"))
