"""Web Mercator (EPSG:3857) projection on the sphere, as column expressions.

Distances in the zone tests are Mercator units, not ground metres: ground distance is roughly
``units * cos(lat)``.  Latitudes are clamped to +-85.05112878 before projecting, where the
projection would otherwise diverge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions import _col

# Sphere radius of EPSG:3857, in metres.
EARTH_RADIUS = 6378137.0
# Latitude limit of the square Web Mercator world.
MAX_MERCATOR_LAT = 85.05112878


def clamp_lat(lat) -> Column:
    return F.greatest(F.least(_col(lat), F.lit(MAX_MERCATOR_LAT)), F.lit(-MAX_MERCATOR_LAT))


def mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(clamp_lat(lat)) / 2))


def lon_from_x(x) -> Column:
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS))


def lat_from_y(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_col(y) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def great_circle(lon, lat, other_lon, other_lat) -> Column:
    """Distance in metres along the sphere between two points given in degrees."""
    phi, other = F.radians(_col(lat)), F.radians(_col(other_lat))
    across = F.sin(F.radians(_col(other_lon) - _col(lon)) / 2)
    h = F.pow(F.sin((other - phi) / 2), 2) + F.cos(phi) * F.cos(other) * F.pow(across, 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def on_unit_sphere(lon, lat) -> Column:
    """The point as ``{x, y, z}`` on a sphere of radius 1."""
    a, b = F.radians(_col(lon)), F.radians(_col(lat))
    return F.struct((F.cos(b) * F.cos(a)).alias("x"), (F.cos(b) * F.sin(a)).alias("y"), F.sin(b).alias("z"))


# Output precision of projected quantities: 1e-9 degrees (about 0.1 mm) and 1e-3 Mercator
# units.  Projections go through atan, exp, ln and tan, whose last bits differ between math
# libraries; reported values are rounded so that equal inputs give equal outputs everywhere.
DEGREE_PLACES = 9
UNIT_PLACES = 3


def report_degrees(c) -> Column:
    return F.round(_col(c), DEGREE_PLACES)


def report_units(c) -> Column:
    return F.round(_col(c), UNIT_PLACES)
