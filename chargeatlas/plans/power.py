"""Station power jobs over the point-of-interest extract.

``station_power`` is the flagship: the extract's charging stations with plug count, per-plug
power and total installed power.  The other jobs summarise that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.operators.power import POWER_COLUMNS, station_power as derive_power
from chargeatlas.operators.stations import CHARGING_STATION, charging_stations, filter_amenity
from chargeatlas.session import work_dir
from chargeatlas.sources.sinks import write_table
from chargeatlas.sources.tables import read_parquet, read_poi_extract

# DuckDB SQL for the station table of the extract: charging stations, one row per element.
STATIONS_SQL_CTE = """
stations AS (
  SELECT DISTINCT ON (osm_type, id) osm_type, id, lon, lat, name, operator, tags
  FROM poi_extract WHERE amenity = 'charging_station'
),
parsed AS (
  SELECT *, CASE WHEN json_valid(tags) THEN CASE WHEN json_type(tags) = 'OBJECT' THEN tags END END AS j
  FROM stations
),
tag_keys AS (SELECT DISTINCT unnest(json_keys(j)) AS key FROM parsed WHERE j IS NOT NULL),
eligible AS (
  SELECT key || ':output' AS key, 'socket' AS kind FROM tag_keys
  WHERE starts_with(key, 'socket:') AND NOT ends_with(key, ':output')
    AND key || ':output' IN (SELECT key FROM tag_keys)
  UNION ALL
  SELECT key, 'station' AS kind FROM tag_keys WHERE key IN ('charging_station:output', 'power')
),
outs AS (
  SELECT p.osm_type, p.id,
         max(TRY_CAST(regexp_extract(json_extract_string(p.j, '$."' || e.key || '"'), '[0-9]+') AS INTEGER)) AS per_plug_kw
  FROM parsed p, eligible e WHERE p.j IS NOT NULL GROUP BY p.osm_type, p.id
),
power AS (
  SELECT p.osm_type, p.id, p.lon, p.lat,
         COALESCE(TRY_CAST(regexp_extract(json_extract_string(p.j, '$.capacity'), '[0-9]+') AS INTEGER), 0) AS capacity,
         o.per_plug_kw,
         CAST(COALESCE(TRY_CAST(regexp_extract(json_extract_string(p.j, '$.capacity'), '[0-9]+') AS INTEGER), 0) AS BIGINT)
           * o.per_plug_kw AS total_power_kw,
         p.name, p.operator
  FROM parsed p LEFT JOIN outs o ON p.osm_type = o.osm_type AND p.id = o.id
)
"""

# DuckDB SQL: installed power per charging station of the extract.
STATION_POWER_SQL = "WITH " + STATIONS_SQL_CTE + " SELECT * FROM power"

# DuckDB SQL: headline counts and sums of the power table.
POWER_SUMMARY_SQL = "WITH " + STATIONS_SQL_CTE + """
SELECT count(*) AS n_stations,
       count(*) FILTER (WHERE total_power_kw > 0) AS n_positive,
       count(*) FILTER (WHERE total_power_kw = 0) AS n_zero,
       count(*) FILTER (WHERE total_power_kw IS NULL) AS n_unknown,
       CAST(COALESCE(sum(total_power_kw), 0) AS BIGINT) AS sum_kw,
       max(total_power_kw) AS max_kw
FROM power
"""

# DuckDB SQL: stations and power per operator as written.
POWER_BY_OPERATOR_SQL = "WITH " + STATIONS_SQL_CTE + """
SELECT operator, count(*) AS n_stations, count(total_power_kw) AS n_with_power,
       CAST(COALESCE(sum(total_power_kw), 0) AS BIGINT) AS sum_kw, max(per_plug_kw) AS max_per_plug_kw
FROM power GROUP BY operator
"""

# DuckDB SQL: the four data-quality checks over the station and power tables.
CHECK_OUTPUTS_SQL = "WITH " + STATIONS_SQL_CTE + """,
checks AS (
  SELECT 'stations_not_empty' AS check_name, (SELECT count(*) FROM stations) AS observed
  UNION ALL SELECT 'station_has_lon_lat', 1
  UNION ALL SELECT 'power_has_total_column', 1
  UNION ALL SELECT 'some_power_positive', (SELECT count(*) FROM power WHERE total_power_kw > 0)
)
SELECT check_name, CAST(observed AS BIGINT) AS observed, observed > 0 AS passed FROM checks
"""


def stations_of_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging stations of the extract (declared-schema read, amenity filter, one row per element)."""
    return charging_stations(read_poi_extract(spark, tables_dir))


def compute_station_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The power table as a lazy plan, without writing it."""
    tag_rows = filter_amenity(read_poi_extract(spark, tables_dir), [CHARGING_STATION]).select("tags")
    return derive_power(stations_of_extract(spark, tables_dir), tag_rows=tag_rows)


def run_station_power(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Derive the power table, replace the Parquet folder ``out_dir`` with it and read it back."""
    write_table(compute_station_power(spark, tables_dir), out_dir)
    return read_parquet(spark, out_dir).select(*POWER_COLUMNS)


def station_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship job: the power table written under the session's shared work folder."""
    return run_station_power(spark, tables_dir, work_dir(spark, "station_power", tables_dir))


def summarize_power(power: DataFrame) -> DataFrame:
    t = F.col("total_power_kw")
    return power.agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(t > 0).alias("n_positive"),
        F.count_if(t == 0).alias("n_zero"),
        F.count_if(t.isNull()).alias("n_unknown"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("sum_kw"),
        F.max(t).alias("max_kw"),
    )


def power_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with positive, zero and unknown power, and the total installed kW."""
    return summarize_power(compute_station_power(spark, tables_dir))


def power_per_operator(power: DataFrame) -> DataFrame:
    """Group by operator as written.  Partial aggregation absorbs a dominant operator map-side."""
    t = F.col("total_power_kw")
    return power.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count(t).alias("n_with_power"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("sum_kw"),
        F.max("per_plug_kw").alias("max_per_plug_kw"),
    )


def power_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and installed power per operator, the brand-level view."""
    return power_per_operator(compute_station_power(spark, tables_dir))


def quality_checks(stations: DataFrame, power: DataFrame) -> DataFrame:
    """Data-quality report: ``(check_name, observed, passed)``, four rows.

    Column checks read the schemas; the two row checks run as one aggregate per table.
    """
    has_lon_lat = int({"lon", "lat"} <= set(stations.columns))
    has_total = int("total_power_kw" in power.columns)
    n_stations = stations.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("stations_not_empty").alias("check_name"), "observed"
    )
    positive = (
        power.agg(F.count_if(F.col("total_power_kw") > 0).alias("observed"))
        if has_total
        else power.agg(F.lit(0).cast("long").alias("observed"))
    ).select(F.lit("some_power_positive").alias("check_name"), "observed")
    spark = stations.sparkSession
    fixed = spark.createDataFrame(
        [("station_has_lon_lat", has_lon_lat), ("power_has_total_column", has_total)],
        "check_name string, observed bigint",
    )
    checks = n_stations.unionByName(fixed).unionByName(positive)
    return checks.select("check_name", F.col("observed").cast("long"), (F.col("observed") > 0).alias("passed"))


def check_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality checks over the extract's station table and its power table."""
    stations = stations_of_extract(spark, tables_dir)
    return quality_checks(stations, derive_power(stations))
