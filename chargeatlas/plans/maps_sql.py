"""DuckDB SQL stating what the map jobs return, by brute force over every region edge.

These statements share no code with the Spark jobs: no tiles, no per-tile shortcuts, every
point against every edge of the region.  Tests run them over the same Parquet tables and
compare.  Views are named after the input tables.
"""

# Station table of the extract: charging stations, one row per element, with usable coordinates.
LOCATED_STATIONS_CTE = """
stations AS (
  SELECT DISTINCT ON (osm_type, id) osm_type, id, lon, lat, name, operator, tags
  FROM poi_extract WHERE amenity = 'charging_station'
),
located AS (
  SELECT osm_type, id, lon, lat FROM stations
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
)"""

# Usable boundary features and their edges in degrees and in Web Mercator units.
REGION_EDGES_CTE = """
feats AS (SELECT DISTINCT name, code, geometry FROM region_shapes WHERE geometry IS NOT NULL),
typed AS (
  SELECT name, code, geometry,
         CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype,
         CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates')::VARCHAR END AS coords
  FROM feats
),
mp AS (
  SELECT name, code, geometry,
         TRY_CAST(CASE gtype WHEN 'Polygon' THEN '[' || coords || ']' ELSE coords END AS DOUBLE[][][][]) AS c
  FROM typed WHERE gtype IN ('Polygon', 'MultiPolygon')
),
usable AS (
  SELECT name, code, geometry, c FROM mp
  WHERE c IS NOT NULL AND len(c) > 0
    AND list_bool_and(list_transform(c, lambda p: len(p) > 0 AND list_bool_and(list_transform(p,
          lambda r: len(r) >= 4 AND list_bool_and(list_transform(r,
            lambda v: len(v) >= 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL))))))
),
parts AS (SELECT name, geometry, unnest(range(1, len(c) + 1)) AS pi, c FROM usable),
rings AS (SELECT name, geometry, pi, unnest(range(1, len(c[pi]) + 1)) AS ri, c[pi] AS part FROM parts),
closed AS (
  SELECT name, geometry, pi, ri,
         CASE WHEN part[ri][1][1] = part[ri][len(part[ri])][1] AND part[ri][1][2] = part[ri][len(part[ri])][2]
              THEN part[ri] ELSE list_append(part[ri], part[ri][1]) END AS ring
  FROM rings
),
verts AS (SELECT name, geometry, pi, ri, unnest(ring) AS v FROM closed),
edges AS (
  SELECT name, geometry, pi, ri, x1, y1, x2, y2,
         6378137.0 * radians(x1) AS mx1,
         6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(y1, 85.05112878), -85.05112878)) / 2)) AS my1,
         6378137.0 * radians(x2) AS mx2,
         6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(y2, 85.05112878), -85.05112878)) / 2)) AS my2
  FROM (
    SELECT name, geometry, pi, ri, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS k FROM closed)
  )
)"""


def _points_inside(points: str, edge_filter: str, tag: str = "") -> str:
    """CTE text: ``inside{tag}(pkey, name)`` for points strictly inside (even-odd per part)."""
    return f"""
pe{tag} AS (
  SELECT p.*, e.name, e.geometry, e.pi, e.ri, e.x1, e.y1, e.x2, e.y2
  FROM {points} p JOIN edges e
    ON p.lat >= least(e.y1, e.y2) AND p.lat <= greatest(e.y1, e.y2)
  WHERE {edge_filter}
),
pr{tag} AS (
  SELECT pkey, name, geometry, pi, ri,
         sum(CASE WHEN (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS nc,
         bool_or(lon >= least(x1, x2) AND lon <= greatest(x1, x2) AND (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)) AS on_edge
  FROM pe{tag} GROUP BY pkey, name, geometry, pi, ri
),
part_in{tag} AS (
  SELECT pkey, name, geometry, pi,
         bool_or(ri = 1 AND nc % 2 = 1) AS in_shell,
         bool_or(ri > 1 AND nc % 2 = 1) AS in_hole,
         bool_or(on_edge) AS on_bd
  FROM pr{tag} GROUP BY pkey, name, geometry, pi
),
inside{tag} AS (SELECT DISTINCT pkey, name FROM part_in{tag} WHERE in_shell AND NOT in_hole AND NOT on_bd)"""


def _points_near(points: str, edge_filter: str, distance: str) -> str:
    """CTE text: ``near(pkey, name)`` for points nearer than ``distance`` Mercator units to an edge."""
    return f"""
mpts AS (
  SELECT pkey, 6378137.0 * radians(lon) AS mx,
         6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(lat, 85.05112878), -85.05112878)) / 2)) AS my
  FROM {points}
),
seg AS (
  SELECT p.pkey, e.name, p.mx, p.my, e.mx1, e.my1, e.mx2 - e.mx1 AS dx, e.my2 - e.my1 AS dy,
         (e.mx2 - e.mx1) * (e.mx2 - e.mx1) + (e.my2 - e.my1) * (e.my2 - e.my1) AS l2
  FROM mpts p JOIN edges e
    ON p.mx >= least(e.mx1, e.mx2) - {distance} AND p.mx <= greatest(e.mx1, e.mx2) + {distance}
   AND p.my >= least(e.my1, e.my2) - {distance} AND p.my <= greatest(e.my1, e.my2) + {distance}
  WHERE {edge_filter}
),
segt AS (
  SELECT *, CASE WHEN l2 > 0 THEN greatest(0.0, least(1.0, ((mx - mx1) * dx + (my - my1) * dy) / l2)) ELSE 0.0 END AS t
  FROM seg
),
dist AS (
  SELECT pkey, name, min(sqrt((mx - (mx1 + t * dx)) * (mx - (mx1 + t * dx)) + (my - (my1 + t * dy)) * (my - (my1 + t * dy)))) AS edge_distance
  FROM segt GROUP BY pkey, name
),
near AS (SELECT pkey, name FROM dist WHERE edge_distance < {distance})"""


def _zone_bounds(edge_filter: str, distance: str) -> str:
    return f"""
zb AS (
  SELECT name,
         degrees((min(least(mx1, mx2)) - {distance}) / 6378137.0) AS xmin,
         degrees(2 * atan(exp((min(least(my1, my2)) - {distance}) / 6378137.0)) - pi() / 2) AS ymin,
         degrees((max(greatest(mx1, mx2)) + {distance}) / 6378137.0) AS xmax,
         degrees(2 * atan(exp((max(greatest(my1, my2)) + {distance}) / 6378137.0)) - pi() / 2) AS ymax
  FROM edges WHERE {edge_filter} GROUP BY name
)"""


_STATION_POINTS = "spts AS (SELECT osm_type || ':' || id AS pkey, osm_type, id, lon, lat FROM located)"
_FOCUS = "e.name = 'Dravenia'"
_FOCUS_PLAIN = "name = 'Dravenia'"

# Stations strictly inside the focus region, in degrees.
STATIONS_WITHIN_REGION_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", _FOCUS)
    + """
SELECT s.osm_type, s.id, s.lon, s.lat FROM spts s WHERE s.pkey IN (SELECT pkey FROM inside)
"""
)

# Stations inside the focus region or within 100,000 Mercator units of one of its edges.
STATIONS_IN_ZONE_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0")
    + """
SELECT s.osm_type, s.id, s.lon, s.lat FROM spts s
WHERE s.pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)
"""
)

_ZONE_GRID = """
zone AS (SELECT * FROM spts WHERE pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)),
g AS (
  SELECT z.*, b.xmin, b.ymin, b.xmax, b.ymax, (b.xmax - b.xmin) / 14.0 AS wx, (b.ymax - b.ymin) / 14.0 AS wy
  FROM zone z, zb b WHERE z.lon >= b.xmin AND z.lon <= b.xmax AND z.lat >= b.ymin AND z.lat <= b.ymax
),
g0 AS (SELECT *, CAST(floor((lon - xmin) / wx) AS INTEGER) AS i0, CAST(floor((lat - ymin) / wy) AS INTEGER) AS j0 FROM g),
cells AS (
  SELECT *,
    least(greatest(CASE WHEN lon < xmin + i0 * wx THEN i0 - 1 WHEN lon >= xmin + (i0 + 1) * wx THEN i0 + 1 ELSE i0 END, 0), 13) AS ix,
    least(greatest(CASE WHEN lat < ymin + j0 * wy THEN j0 - 1 WHEN lat >= ymin + (j0 + 1) * wy THEN j0 + 1 ELSE j0 END, 0), 13) AS iy
  FROM g0
)"""

_CELL_CENTERS = """
       round(((xmin + ix * wx) + CASE WHEN ix = 13 THEN xmax ELSE xmin + (ix + 1) * wx END) / 2, 9) AS center_lon,
       round(((ymin + iy * wy) + CASE WHEN iy = 13 THEN ymax ELSE ymin + (iy + 1) * wy END) / 2, 9) AS center_lat"""

# Located stations of the focus zone counted on a 14 x 14 grid over the zone's envelope.
STATION_DENSITY_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0") + ","
    + _zone_bounds(_FOCUS_PLAIN, "100000.0") + "," + _ZONE_GRID
    + "\nSELECT ix, iy," + _CELL_CENTERS + ", count(*) AS n FROM cells GROUP BY ix, iy, xmin, xmax, ymin, ymax, wx, wy\n"
)

# Zone envelope of every region name with usable geometry.
ZONE_BOUNDS_SQL = (
    "WITH " + REGION_EDGES_CTE + "," + _zone_bounds("true", "100000.0")
    + "\nSELECT name, round(xmin, 9) AS xmin, round(ymin, 9) AS ymin, round(xmax, 9) AS xmax, round(ymax, 9) AS ymax FROM zb\n"
)

_POWER_POINTS = """
ppts AS (
  SELECT osm_type || ':' || id AS pkey, osm_type, id, lon, lat, total_power_kw, per_plug_kw, operator FROM power
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
)"""


def _hexbin(points: str, weight: str | None) -> str:
    """SELECT text binning ``points`` into the 18-across hexagon lattice over their extent."""
    total = f", CAST(sum({weight}) AS BIGINT) AS total" if weight else ""
    return f"""
ext0 AS (SELECT min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1 FROM {points}),
ext1 AS (
  SELECT CASE WHEN x0 = x1 THEN x0 - CASE WHEN x0 = 0 THEN 0.1 ELSE abs(x0) * 0.1 END ELSE x0 END AS x0,
         CASE WHEN x0 = x1 THEN x1 + CASE WHEN x0 = 0 THEN 0.1 ELSE abs(x0) * 0.1 END ELSE x1 END AS x1,
         CASE WHEN y0 = y1 THEN y0 - CASE WHEN y0 = 0 THEN 0.1 ELSE abs(y0) * 0.1 END ELSE y0 END AS ymin,
         CASE WHEN y0 = y1 THEN y1 + CASE WHEN y0 = 0 THEN 0.1 ELSE abs(y0) * 0.1 END ELSE y1 END AS ymax
  FROM ext0
),
ext AS (
  SELECT x0 - (x1 - x0) * 1e-9 AS xmin, x1 + (x1 - x0) * 1e-9 AS xmax, ymin, ymax,
         ((x1 + (x1 - x0) * 1e-9) - (x0 - (x1 - x0) * 1e-9)) / 18.0 AS sx, (ymax - ymin) / 10.0 AS sy
  FROM ext1
),
uv AS (SELECT p.*, e.*, (p.lon - e.xmin) / e.sx AS u, (p.lat - e.ymin) / e.sy AS v FROM {points} p, ext e),
cand AS (
  SELECT *, round_even(u, 0) AS ax, round_even(v, 0) AS ay, floor(u) + 0.5 AS bx, floor(v) + 0.5 AS bv FROM uv
),
hexes AS (
  SELECT *,
    CAST(CASE WHEN (u - ax) * (u - ax) + 3 * (v - ay) * (v - ay) < (u - bx) * (u - bx) + 3 * (v - bv) * (v - bv)
              THEN 2 * ax ELSE 2 * bx END AS INTEGER) AS hx,
    CAST(CASE WHEN (u - ax) * (u - ax) + 3 * (v - ay) * (v - ay) < (u - bx) * (u - bx) + 3 * (v - bv) * (v - bv)
              THEN 2 * ay ELSE 2 * bv END AS INTEGER) AS hy
  FROM cand
)
SELECT hx, hy, xmin + hx * sx / 2 AS center_lon, ymin + hy * sy / 2 AS center_lat, count(*) AS n{total}
FROM hexes GROUP BY hx, hy, xmin, ymin, sx, sy
"""


def _power_cte() -> str:
    from chargeatlas.plans.power import STATIONS_SQL_CTE
    return STATIONS_SQL_CTE


_FINITE_POWER = """
fpts AS (SELECT * FROM ppts WHERE total_power_kw IS NOT NULL)"""

# Installed kW of focus-zone stations summed per hexagon over their own extent.
POWER_HEXBIN_SQL = (
    "WITH " + _power_cte() + "," + REGION_EDGES_CTE + "," + _POWER_POINTS + "," + _FINITE_POWER + ","
    + _points_inside("fpts", _FOCUS) + "," + _points_near("fpts", _FOCUS, "100000.0") + ","
    + "zpts AS (SELECT * FROM fpts WHERE pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)),"
    + _hexbin("zpts", "total_power_kw")
)

# Installed kW per hexagon over every located station with known power, no zone filter.
HEXBIN_ALL_STATIONS_SQL = "WITH " + _power_cte() + "," + _POWER_POINTS + "," + _FINITE_POWER + "," + _hexbin("fpts", "total_power_kw")

# Station counts per hexagon of the focus zone, whatever their power.
HEXBIN_STATION_COUNTS_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0") + ","
    + "zpts AS (SELECT * FROM spts WHERE pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)),"
    + _hexbin("zpts", None)
)

# Every located station paired with each region whose zone holds it, with the inside flag.
ZONE_MEMBERSHIP_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", "true") + "," + _points_near("spts", "true", "100000.0")
    + """
, pairs AS (SELECT pkey, name FROM inside UNION SELECT pkey, name FROM near)
SELECT s.osm_type, s.id, p.name, EXISTS (SELECT 1 FROM inside i WHERE i.pkey = p.pkey AND i.name = p.name) AS inside
FROM pairs p JOIN spts s ON s.pkey = p.pkey
"""
)

# Stations, stations with power and installed kW strictly inside every region.
STATIONS_PER_REGION_SQL = (
    "WITH " + _power_cte() + "," + REGION_EDGES_CTE + "," + _POWER_POINTS + ","
    + _points_inside("ppts", "true")
    + """
SELECT i.name, count(*) AS n_stations, count(p.total_power_kw) AS n_with_power,
       CAST(COALESCE(sum(p.total_power_kw), 0) AS BIGINT) AS sum_kw
FROM inside i JOIN ppts p ON p.pkey = i.pkey GROUP BY i.name
"""
)

_PLACE_POINTS = """
plpts AS (
  SELECT CAST(place_id AS VARCHAR) AS pkey, place_id, name AS place_name, place_type, lon, lat FROM places
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
)"""

# Places inside the focus zone.
PLACES_IN_ZONE_SQL = (
    "WITH " + REGION_EDGES_CTE + "," + _PLACE_POINTS + ","
    + _points_inside("plpts", _FOCUS) + "," + _points_near("plpts", _FOCUS, "100000.0")
    + """
SELECT place_id, place_name AS name, lon, lat FROM plpts
WHERE pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)
"""
)

# Every place paired with each region that strictly contains it.
PLACES_IN_REGIONS_SQL = (
    "WITH " + REGION_EDGES_CTE + "," + _PLACE_POINTS + "," + _points_inside("plpts", "true")
    + """
SELECT p.place_id, i.name, p.place_type FROM inside i JOIN plpts p ON p.pkey = i.pkey
"""
)

# Installed power on the focus zone's density grid.
GRID_POWER_SUM_SQL = (
    "WITH " + _power_cte() + "," + REGION_EDGES_CTE + ","
    + _POWER_POINTS.replace("ppts AS", "spts AS") + ","
    + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0") + ","
    + _zone_bounds(_FOCUS_PLAIN, "100000.0") + "," + _ZONE_GRID
    + "\nSELECT ix, iy," + _CELL_CENTERS + """, count(*) AS n, count(total_power_kw) AS n_with_power,
       CAST(COALESCE(sum(total_power_kw), 0) AS BIGINT) AS sum_kw
FROM cells GROUP BY ix, iy, xmin, xmax, ymin, ymax, wx, wy
"""
)

# The zone density grid of every region name.
DENSITY_ALL_REGIONS_SQL = (
    "WITH " + LOCATED_STATIONS_CTE + "," + REGION_EDGES_CTE + "," + _STATION_POINTS + ","
    + _points_inside("spts", "true") + "," + _points_near("spts", "true", "100000.0") + ","
    + _zone_bounds("true", "100000.0")
    + """,
zone AS (
  SELECT s.*, z.name AS region FROM spts s JOIN (SELECT pkey, name FROM inside UNION SELECT pkey, name FROM near) z
  ON s.pkey = z.pkey
),
g AS (
  SELECT z.*, b.xmin, b.ymin, b.xmax, b.ymax, (b.xmax - b.xmin) / 14.0 AS wx, (b.ymax - b.ymin) / 14.0 AS wy
  FROM zone z JOIN zb b ON b.name = z.region
  WHERE z.lon >= b.xmin AND z.lon <= b.xmax AND z.lat >= b.ymin AND z.lat <= b.ymax
),
g0 AS (SELECT *, CAST(floor((lon - xmin) / wx) AS INTEGER) AS i0, CAST(floor((lat - ymin) / wy) AS INTEGER) AS j0 FROM g),
cells AS (
  SELECT *,
    least(greatest(CASE WHEN lon < xmin + i0 * wx THEN i0 - 1 WHEN lon >= xmin + (i0 + 1) * wx THEN i0 + 1 ELSE i0 END, 0), 13) AS ix,
    least(greatest(CASE WHEN lat < ymin + j0 * wy THEN j0 - 1 WHEN lat >= ymin + (j0 + 1) * wy THEN j0 + 1 ELSE j0 END, 0), 13) AS iy
  FROM g0
)
SELECT region AS name, ix, iy,""" + _CELL_CENTERS + """, count(*) AS n
FROM cells GROUP BY region, ix, iy, xmin, xmax, ymin, ymax, wx, wy
"""
)

# Zone station counts and power at growing buffer distances around the focus.
ZONE_COUNTS_BY_DISTANCE_SQL = (
    "WITH " + _power_cte() + "," + REGION_EDGES_CTE + "," + _POWER_POINTS + ","
    + _points_inside("ppts", _FOCUS) + "," + _points_near("ppts", _FOCUS, "200000.0")
    + """,
ds AS (SELECT unnest([0, 25000, 50000, 100000, 200000]) AS distance),
member AS (
  SELECT d.distance, p.pkey, p.total_power_kw FROM ds d, ppts p
  WHERE p.pkey IN (SELECT pkey FROM inside)
     OR EXISTS (SELECT 1 FROM dist x WHERE x.pkey = p.pkey AND x.edge_distance < d.distance)
)
SELECT CAST(d.distance AS BIGINT) AS distance, count(m.pkey) AS n, count(m.total_power_kw) AS n_with_power,
       CAST(COALESCE(sum(m.total_power_kw), 0) AS BIGINT) AS sum_kw
FROM ds d LEFT JOIN member m ON m.distance = d.distance GROUP BY d.distance
"""
)

# Usable features with part and vertex counts (rings closed).
PARSE_REGION_SHAPES_SQL = "WITH " + REGION_EDGES_CTE + """
SELECT u.name, u.code, len(u.c) AS n_parts,
       (SELECT count(*) FROM verts v WHERE v.name = u.name AND v.geometry = u.geometry) AS n_vertices
FROM usable u
"""

# Features dissolved by exact name: feature, part and vertex counts.
DISSOLVE_REGIONS_SQL = "WITH " + REGION_EDGES_CTE + """
SELECT u.name, count(*) AS n_features, sum(len(u.c)) AS n_parts,
       (SELECT count(*) FROM verts v WHERE v.name = u.name) AS n_vertices
FROM usable u GROUP BY u.name
"""

# Every vertex of every usable feature in Web Mercator units.
REGION_VERTICES_MERCATOR_SQL = "WITH " + REGION_EDGES_CTE + """,
numbered AS (
  SELECT DISTINCT name, geometry, dense_rank() OVER (PARTITION BY name ORDER BY geometry) - 1 AS feature FROM usable
),
pos AS (
  SELECT c.name, n.feature, c.pi - 1 AS part, c.ri - 1 AS ring, unnest(range(0, len(c.ring))) AS seq, c.ring AS pts
  FROM closed c JOIN numbered n ON n.name = c.name AND n.geometry = c.geometry
)
SELECT DISTINCT name, CAST(feature AS INTEGER) AS feature, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(seq AS INTEGER) AS seq,
       round(6378137.0 * radians(pts[seq + 1][1]), 3) AS x,
       round(6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(pts[seq + 1][2], 85.05112878), -85.05112878)) / 2)), 3) AS y
FROM pos
"""

# Distinct region names.
REGION_NAMES_SQL = "SELECT DISTINCT name FROM region_shapes WHERE name IS NOT NULL ORDER BY name"

# Features whose name contains 'drav', ignoring case.
SEARCH_REGIONS_SQL = "SELECT name, code, geometry FROM region_shapes WHERE regexp_matches(name, 'drav', 'i')"

# Stations, stations with power, installed kW and share of the zone's kW per operator (focus zone).
OPERATOR_ZONE_POWER_SQL = (
    "WITH " + _power_cte() + "," + REGION_EDGES_CTE + "," + _POWER_POINTS + ","
    + _points_inside("ppts", _FOCUS) + "," + _points_near("ppts", _FOCUS, "100000.0")
    + """,
z AS (SELECT p.* FROM ppts p WHERE pkey IN (SELECT pkey FROM inside UNION SELECT pkey FROM near)),
g AS (
  SELECT operator, count(*) AS n_stations, count(total_power_kw) AS n_with_power,
         CAST(COALESCE(sum(total_power_kw), 0) AS BIGINT) AS sum_kw
  FROM z GROUP BY operator
)
SELECT g.*, CASE WHEN t.s > 0 THEN g.sum_kw / t.s ELSE 0.0 END AS share_kw
FROM g, (SELECT CAST(COALESCE(sum(total_power_kw), 0) AS DOUBLE) AS s FROM z) t
"""
)

# Focus-zone density grid of current map nodes tagged fuel:h2 = yes.
HYDROGEN_DENSITY_SQL = (
    "WITH " + REGION_EDGES_CTE + """,
d AS (SELECT DISTINCT ON (element_type, id, version) * FROM osm_elements),
ranked AS (SELECT *, row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC) AS rn FROM d),
spts AS (
  SELECT element_type || ':' || id AS pkey, element_type AS osm_type, id, lon, lat FROM ranked
  WHERE rn = 1 AND visible AND tags['fuel:h2'] = 'yes' AND element_type = 'node'
    AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
),""" + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0") + ","
    + _zone_bounds(_FOCUS_PLAIN, "100000.0") + "," + _ZONE_GRID
    + "\nSELECT ix, iy," + _CELL_CENTERS + ", count(*) AS n FROM cells GROUP BY ix, iy, xmin, xmax, ymin, ymax, wx, wy\n"
)

# Density cells with bubble size n * 20 and min-max intensity of n.
DENSITY_BUBBLES_SQL = (
    "WITH cells_out AS (" + STATION_DENSITY_SQL.strip() + """)
SELECT ix, iy, center_lon, center_lat, n, n * 20 AS size,
       CASE WHEN max(n) OVER () > min(n) OVER ()
            THEN CAST(n - min(n) OVER () AS DOUBLE) / (max(n) OVER () - min(n) OVER ()) ELSE 0.0 END AS intensity
FROM cells_out
"""
)

# Power hexagons with min-max intensity of their summed kW.
HEXBIN_INTENSITY_SQL = (
    "WITH hex_out AS (" + POWER_HEXBIN_SQL.strip() + """)
SELECT hx, hy, center_lon, center_lat, n, total,
       CASE WHEN max(total) OVER () > min(total) OVER ()
            THEN CAST(total - min(total) OVER () AS DOUBLE) / (max(total) OVER () - min(total) OVER ()) ELSE 0.0 END AS intensity
FROM hex_out
"""
)

# Bounding box of the located stations.
STATION_BOUNDS_SQL = "WITH " + LOCATED_STATIONS_CTE + """
SELECT min(lon) AS xmin, max(lon) AS xmax, min(lat) AS ymin, max(lat) AS ymax FROM located
"""

# Located stations in Web Mercator units and projected back.
STATIONS_MERCATOR_SQL = "WITH " + LOCATED_STATIONS_CTE + """,
m AS (
  SELECT osm_type, id, lon, lat, 6378137.0 * radians(lon) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(lat, 85.05112878), -85.05112878)) / 2)) AS y
  FROM located
)
SELECT osm_type, id, lon, lat, round(x, 3) AS x, round(y, 3) AS y,
       round(degrees(x / 6378137.0), 9) AS lon_back,
       round(degrees(2 * atan(exp(y / 6378137.0)) - pi() / 2), 9) AS lat_back
FROM m
"""


def _pt_seg2(px: str, py: str, ax: str, ay: str, bx: str, by: str) -> str:
    """SQL: squared distance from point (px, py) to segment (ax, ay)-(bx, by)."""
    dx, dy = f"(({bx}) - ({ax}))", f"(({by}) - ({ay}))"
    l2 = f"({dx} * {dx} + {dy} * {dy})"
    t = f"(CASE WHEN {l2} > 0 THEN greatest(0.0, least(1.0, ((({px}) - ({ax})) * {dx} + (({py}) - ({ay})) * {dy}) / {l2})) ELSE 0.0 END)"
    return f"(pow(({px}) - (({ax}) + {t} * {dx}), 2) + pow(({py}) - (({ay}) + {t} * {dy}), 2))"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"((({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax})))"


def _edge_pairs(a_filter: str, b_filter: str, distance: str) -> str:
    """CTE text: ``epairs(a, b)`` where an edge of a crosses or comes within ``distance`` of one of b."""
    d2 = f"({distance}) * ({distance})"
    cross = (
        f"({_orient('a.mx1', 'a.my1', 'a.mx2', 'a.my2', 'b.mx1', 'b.my1')} * {_orient('a.mx1', 'a.my1', 'a.mx2', 'a.my2', 'b.mx2', 'b.my2')} < 0"
        f" AND {_orient('b.mx1', 'b.my1', 'b.mx2', 'b.my2', 'a.mx1', 'a.my1')} * {_orient('b.mx1', 'b.my1', 'b.mx2', 'b.my2', 'a.mx2', 'a.my2')} < 0)"
    )
    near = (
        f"least({_pt_seg2('a.mx1', 'a.my1', 'b.mx1', 'b.my1', 'b.mx2', 'b.my2')},"
        f" {_pt_seg2('a.mx2', 'a.my2', 'b.mx1', 'b.my1', 'b.mx2', 'b.my2')},"
        f" {_pt_seg2('b.mx1', 'b.my1', 'a.mx1', 'a.my1', 'a.mx2', 'a.my2')},"
        f" {_pt_seg2('b.mx2', 'b.my2', 'a.mx1', 'a.my1', 'a.mx2', 'a.my2')}) < {d2}"
    )
    return f"""
eb AS (SELECT name, mx1, my1, mx2, my2, least(mx1, mx2) AS x0, greatest(mx1, mx2) AS x1,
              least(my1, my2) AS y0, greatest(my1, my2) AS y1 FROM edges),
epairs AS (
  SELECT DISTINCT a.name AS a, b.name AS b FROM eb a JOIN eb b
    ON a.x0 <= b.x1 + {distance} AND a.x1 >= b.x0 - {distance} AND a.y0 <= b.y1 + {distance} AND a.y1 >= b.y0 - {distance}
  WHERE a.name <> b.name AND {a_filter.replace('NAME', 'a.name')} AND {b_filter.replace('NAME', 'b.name')}
    AND ({cross} OR {near})
)"""


_VERTEX_POINTS = """
vpts AS (
  SELECT DISTINCT name AS vname, name || ':' || CAST(v[1] AS VARCHAR) || ':' || CAST(v[2] AS VARCHAR) AS pkey,
         v[1] AS lon, v[2] AS lat
  FROM verts
)"""

# Regions reaching into the focus zone (edges within 100,000 units or crossing, or a vertex of
# one strictly inside the other), plus the focus.
REGIONS_IN_ZONE_SQL = (
    "WITH " + REGION_EDGES_CTE + "," + _edge_pairs("true", "true", "100000.0") + "," + _VERTEX_POINTS + ","
    + "vin AS (SELECT * FROM vpts)," + _points_inside("vin", "true", "_v")
    + """,
vpairs AS (SELECT DISTINCT v.vname AS a, i.name AS b FROM inside_v i JOIN vpts v ON v.pkey = i.pkey WHERE v.vname <> i.name),
pairs AS (SELECT a, b FROM epairs UNION SELECT a, b FROM vpairs)
SELECT DISTINCT name FROM (
  SELECT a AS name FROM pairs WHERE b = 'Dravenia'
  UNION SELECT b FROM pairs WHERE a = 'Dravenia'
  UNION SELECT name FROM usable WHERE name = 'Dravenia'
)
"""
)

# Clusters of regions linked by reaching into each other's zones (connected components).
REGION_TOUCH_GROUPS_SQL = (
    "WITH RECURSIVE " + REGION_EDGES_CTE + "," + _edge_pairs("true", "true", "100000.0") + "," + _VERTEX_POINTS + ","
    + "vin AS (SELECT * FROM vpts)," + _points_inside("vin", "true", "_v")
    + """,
vpairs AS (SELECT DISTINCT v.vname AS a, i.name AS b FROM inside_v i JOIN vpts v ON v.pkey = i.pkey WHERE v.vname <> i.name),
links AS (SELECT a, b FROM epairs UNION SELECT a, b FROM vpairs UNION SELECT b, a FROM epairs UNION SELECT b, a FROM vpairs),
nodes AS (SELECT DISTINCT name FROM usable),
reach(name, member) AS (
  SELECT name, name FROM nodes
  UNION SELECT r.name, l.b FROM reach r JOIN links l ON l.a = r.member
),
groups AS (SELECT name, min(member) AS group_id FROM reach GROUP BY name)
SELECT name, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS INTEGER) AS group_size FROM groups
"""
)

# Focus-zone density grid split by operator.
STATION_DENSITY_BY_OPERATOR_SQL = (
    "WITH " + REGION_EDGES_CTE + """,
stations AS (
  SELECT DISTINCT ON (osm_type, id) osm_type, id, lon, lat, operator
  FROM poi_extract WHERE amenity = 'charging_station'
),
spts AS (
  SELECT osm_type || ':' || id AS pkey, osm_type, id, lon, lat, operator FROM stations
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
),""" + _points_inside("spts", _FOCUS) + "," + _points_near("spts", _FOCUS, "100000.0") + ","
    + _zone_bounds(_FOCUS_PLAIN, "100000.0") + "," + _ZONE_GRID
    + "\nSELECT operator, ix, iy," + _CELL_CENTERS
    + ", count(*) AS n FROM cells GROUP BY operator, ix, iy, xmin, xmax, ymin, ymax, wx, wy\n"
)
