"""DuckDB SQL stating what the element-feed jobs return, over views named after the tables."""

# Distinct versions and the highest version of every element.
_VERSIONS_CTE = """
d AS (SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements),
ranked AS (SELECT *, row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) AS rn FROM d)"""

# Current state: one row per live element at its highest version.
MERGE_ELEMENT_VERSIONS_SQL = "WITH " + _VERSIONS_CTE + """
SELECT element_type, id, version, changeset, uid, ts, lon, lat, tags, nds FROM ranked WHERE rn = 1 AND visible
"""

# Every element version once.
LOAD_ELEMENT_FEED_SQL = "SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements"

_STATION_COLUMNS = """
SELECT element_type AS osm_type, id, version, ts,
       CASE WHEN element_type = 'node' THEN lon END AS lon, CASE WHEN element_type = 'node' THEN lat END AS lat,
       tags['amenity'] AS amenity, tags['name'] AS name, tags['operator'] AS operator,
       CASE WHEN len(list_filter(map_entries(tags), lambda e: e.key NOT IN ('amenity', 'name', 'operator'))) > 0
            THEN to_json(map_from_entries(list_filter(map_entries(tags), lambda e: e.key NOT IN ('amenity', 'name', 'operator'))))
       END AS tags"""

# Current charging stations of the feed with promoted columns and the other tags as JSON.
EXTRACT_STATIONS_SQL = "WITH " + _VERSIONS_CTE + _STATION_COLUMNS + """
FROM ranked WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station'
"""


def _as_of(bound: str) -> str:
    return f"""
d AS (SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements WHERE ts {bound}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) AS rn FROM d)"""


# The station table as it stood at 2023-01-01 00:00 UTC.
STATIONS_AS_OF_SQL = "WITH " + _as_of("<= TIMESTAMPTZ '2023-01-01 00:00:00+00'") + _STATION_COLUMNS + """
FROM ranked WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station'
"""

# Stations added, removed or modified between 2024-01-01 and 2025-01-01.
STATION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements),
s1 AS (
  SELECT element_type, id, version FROM (
    SELECT *, row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) AS rn
    FROM d WHERE ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00')
  WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station'
),
s2 AS (
  SELECT element_type, id, version FROM (
    SELECT *, row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) AS rn
    FROM d WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
  WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station'
)
SELECT COALESCE(a.element_type, b.element_type) AS osm_type, COALESCE(a.id, b.id) AS id,
       CASE WHEN a.version IS NULL THEN 'added' WHEN b.version IS NULL THEN 'removed' ELSE 'modified' END AS change,
       a.version AS version_before, b.version AS version_after
FROM s1 a FULL OUTER JOIN s2 b ON a.element_type = b.element_type AND a.id = b.id
WHERE a.version IS NULL OR b.version IS NULL OR a.version <> b.version
"""

# Stations at the end of each month from January 2015 to December 2026 (state before the next month).
MONTHLY_STATION_COUNTS_SQL = """
WITH months AS (
  SELECT m, CAST(DATE '2015-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS month,
         CAST(DATE '2015-01-01' + to_months(CAST(m + 1 AS INTEGER)) AS TIMESTAMPTZ) AS bound
  FROM range(144) t(m)
),
d AS (
  SELECT DISTINCT ON (element_type, id, version) element_type, id, version, ts, visible,
         tags['amenity'] AS amenity, tags['operator'] AS operator
  FROM osm_elements
),
st AS (
  SELECT m.m, d.*, row_number() OVER (PARTITION BY m.m, d.element_type, d.id ORDER BY d.version DESC) AS rn
  FROM months m JOIN d ON d.ts < m.bound
),
cur AS (SELECT * FROM st WHERE rn = 1 AND visible AND amenity = 'charging_station')
SELECT months.month, count(cur.id) AS n_stations,
       count(cur.id) FILTER (WHERE cur.element_type = 'node') AS n_nodes,
       count(cur.id) FILTER (WHERE cur.operator = 'Voltaro Charge') AS n_hot
FROM months LEFT JOIN cur ON cur.m = months.m GROUP BY months.month
"""

# Station edits per changeset.
STATION_EDIT_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements),
se AS (SELECT DISTINCT element_type, id FROM d WHERE tags['amenity'] = 'charging_station'),
r AS (
  SELECT * FROM d WHERE tags['amenity'] = 'charging_station'
  UNION ALL
  SELECT d.* FROM d JOIN se USING (element_type, id)
  WHERE NOT d.visible AND d.tags['amenity'] IS DISTINCT FROM 'charging_station'
)
SELECT changeset, count(*) AS n_versions, count(DISTINCT (element_type, id)) AS n_elements,
       count(*) FILTER (WHERE version = 1) AS n_created, count(*) FILTER (WHERE NOT visible) AS n_deleted,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY changeset
"""

# Feed profile per element type.
ELEMENT_VERSION_STATS_SQL = "WITH " + _VERSIONS_CTE + """
SELECT element_type, count(*) AS n_rows, count(*) FILTER (WHERE rn = 1) AS n_elements,
       count(*) FILTER (WHERE rn = 1 AND visible) AS n_live, count(*) FILTER (WHERE rn = 1 AND NOT visible) AS n_deleted,
       max(version) AS max_version,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d b WHERE b.element_type = ranked.element_type AND b.id = ranked.id
                                      AND b.version > ranked.version AND b.ts < ranked.ts)) AS n_late,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ranked GROUP BY element_type
"""

# Feed rows that break a structural rule, one row per rule.
VALIDATE_ELEMENT_FEED_SQL = """
WITH c AS (
  SELECT element_type, id, version, count(*) AS copies, any_value(visible) AS visible, any_value(lon) AS lon,
         any_value(lat) AS lat, any_value(tags IS NOT NULL) AS has_tags, any_value(nds IS NOT NULL) AS has_nds,
         any_value(len(nds)) AS n_nds
  FROM osm_elements GROUP BY element_type, id, version
),
r AS (
  SELECT *, unnest([
    CASE WHEN element_type = 'node' AND visible AND (lon IS NULL OR lat IS NULL) THEN 'node_without_position' END,
    CASE WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 OR isnan(lon) OR isnan(lat) THEN 'position_out_of_range' END,
    CASE WHEN lon = 0 AND lat = 0 THEN 'null_island' END,
    CASE WHEN element_type = 'way' AND visible AND (NOT has_nds OR n_nds < 2) THEN 'way_without_nodes' END,
    CASE WHEN element_type IN ('way', 'relation') AND (lon IS NOT NULL OR lat IS NOT NULL) THEN 'position_on_non_node' END,
    CASE WHEN NOT visible AND (has_tags OR lon IS NOT NULL OR lat IS NOT NULL OR has_nds) THEN 'deleted_with_content' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END
  ]) AS reason FROM c
)
SELECT element_type, id, version, reason FROM r WHERE reason IS NOT NULL
"""

# Current elements matching fuel:h2 = yes.
HYDROGEN_REFUELLING_POINTS_SQL = "WITH " + _VERSIONS_CTE + """
SELECT element_type AS osm_type, id, CASE WHEN element_type = 'node' THEN lon END AS lon,
       CASE WHEN element_type = 'node' THEN lat END AS lat,
       tags['amenity'] AS amenity, tags['name'] AS name, tags['operator'] AS operator
FROM ranked WHERE rn = 1 AND visible AND tags['fuel:h2'] = 'yes'
"""

# Current elements per element type and exact amenity value.
POI_COUNTS_BY_AMENITY_SQL = "WITH " + _VERSIONS_CTE + """
SELECT element_type, tags['amenity'] AS amenity, count(*) AS n,
       count(*) FILTER (WHERE element_type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL) AS n_located
FROM ranked WHERE rn = 1 AND visible AND tags['amenity'] IS NOT NULL GROUP BY ALL
"""

# Power table straight from the feed's current stations.
ELEMENTS_STATION_POWER_SQL = "WITH " + _VERSIONS_CTE + """,
st AS (
  SELECT element_type AS osm_type, id, CASE WHEN element_type = 'node' THEN lon END AS lon,
         CASE WHEN element_type = 'node' THEN lat END AS lat, tags['name'] AS name, tags['operator'] AS operator,
         map_from_entries(list_filter(map_entries(tags), lambda e: e.key NOT IN ('amenity', 'name', 'operator'))) AS m
  FROM ranked WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station'
),
tag_keys AS (SELECT DISTINCT unnest(map_keys(m)) AS key FROM st),
eligible AS (
  SELECT key || ':output' AS key FROM tag_keys
  WHERE starts_with(key, 'socket:') AND NOT ends_with(key, ':output') AND key || ':output' IN (SELECT key FROM tag_keys)
  UNION ALL SELECT key FROM tag_keys WHERE key IN ('charging_station:output', 'power')
),
outs AS (
  SELECT s.osm_type, s.id, max(TRY_CAST(regexp_extract(s.m[e.key], '[0-9]+') AS INTEGER)) AS per_plug_kw
  FROM st s, eligible e GROUP BY s.osm_type, s.id
)
SELECT s.osm_type, s.id, s.lon, s.lat,
       COALESCE(TRY_CAST(regexp_extract(s.m['capacity'], '[0-9]+') AS INTEGER), 0) AS capacity,
       o.per_plug_kw,
       CAST(COALESCE(TRY_CAST(regexp_extract(s.m['capacity'], '[0-9]+') AS INTEGER), 0) AS BIGINT) * o.per_plug_kw AS total_power_kw,
       s.name, s.operator
FROM st s LEFT JOIN outs o ON s.osm_type = o.osm_type AND s.id = o.id
"""

# Per operator: stations ever, now, removed, and unedited for 730 days before the newest row.
OPERATOR_RELIABILITY_SQL = "WITH " + _VERSIONS_CTE + """,
ever AS (
  SELECT element_type, id, arg_max({'operator': tags['operator']}, version).operator AS operator
  FROM d WHERE visible AND tags['amenity'] = 'charging_station' GROUP BY element_type, id
),
now AS (SELECT element_type, id, ts FROM ranked WHERE rn = 1 AND visible AND tags['amenity'] = 'charging_station')
SELECT operator, count(*) AS n_ever, count(now.id) AS n_current, (count(*) - count(now.id)) / count(*) AS removed_share,
       count(*) FILTER (WHERE epoch_us(now.ts) < (SELECT epoch_us(max(ts)) FROM osm_elements) - 730 * 86400000000) AS n_stale
FROM ever LEFT JOIN now USING (element_type, id) GROUP BY operator
"""

# A position for every current station: a node's own, or the mean of a way's current located nodes.
LOCATE_MAPPED_STATIONS_SQL = "WITH " + _VERSIONS_CTE + """,
current AS (SELECT * FROM ranked WHERE rn = 1 AND visible),
stations AS (SELECT * FROM current WHERE tags['amenity'] = 'charging_station'),
corners AS (SELECT DISTINCT id AS way, unnest(nds) AS node FROM stations WHERE element_type = 'way'),
ways AS (
  SELECT way, round(avg(n.lon), 9) AS lon, round(avg(n.lat), 9) AS lat, count(*) AS n_nodes, count(n.id) AS n_found
  FROM corners LEFT JOIN (
    SELECT * FROM current WHERE element_type = 'node' AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
  ) n ON n.id = node
  WHERE node IS NOT NULL GROUP BY way
)
SELECT element_type AS osm_type, id, CASE element_type WHEN 'node' THEN s.lon WHEN 'way' THEN w.lon END AS lon,
       CASE element_type WHEN 'node' THEN s.lat WHEN 'way' THEN w.lat END AS lat,
       CASE WHEN element_type = 'way' THEN coalesce(n_nodes, 0) END AS n_nodes,
       CASE WHEN element_type = 'way' THEN coalesce(n_found, 0) END AS n_found
FROM stations s LEFT JOIN ways w ON s.element_type = 'way' AND w.way = s.id
"""
