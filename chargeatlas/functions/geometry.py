"""GeoJSON geometry text to nested coordinate arrays.

A polygon set is ``array<array<array<struct<x, y>>>>``: parts, each a list of rings (ring 0 the
shell, later rings holes), each a list of positions.  A ``Polygon`` becomes a set of one part.
Parsing is plain ``from_json``: the coordinates are first read as raw JSON text, so both
geometry types share one typed parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions import _col

_ENVELOPE = "struct<type:string,coordinates:string>"
_COORDS = "array<array<array<array<double>>>>"

POLYGONAL_TYPES = ("Polygon", "MultiPolygon")


def one_json_value(text, kind: str) -> Column:
    """``text`` parsed as type ``kind`` if it is one valid JSON value, else null.

    Single quotes, a second value and any other text after the value make it invalid.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # What follows the text is only read if the text is complete.
    parsed = F.from_json(F.concat(F.lit('{"values":['), _col(text), F.lit('],"whole":1}')), f"values array<{kind}>, whole int", options)
    return F.when((F.size(parsed["values"]) == 1) & (parsed["whole"] == 1), parsed["values"][0])


def geometry_envelope(text) -> Column:
    """``struct<type, coordinates>`` with coordinates as raw JSON text; null if unparsable."""
    return one_json_value(text, _ENVELOPE)


def polygon_coordinates(envelope) -> Column:
    """Raw coordinate arrays of a Polygon or MultiPolygon envelope, always four levels deep."""
    env = _col(envelope)
    text = F.when(env.type == "Polygon", F.concat(F.lit("["), env.coordinates, F.lit("]"))).when(
        env.type == "MultiPolygon", env.coordinates
    )
    return F.from_json(text, _COORDS)


# The nested-array expressions below are SQL text: one parse each instead of hundreds of
# driver round trips to build the same lambda trees column by column.


def _name(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass the column name")


def coordinates_usable(coords) -> Column:
    """At least one part; every part has rings; every ring has 4+ positions of 2+ numbers."""
    c = _name(coords)
    return F.expr(
        f"({c} IS NOT NULL AND size({c}) > 0 AND forall({c}, part -> size(part) > 0 AND forall(part,"
        f" r -> size(r) >= 4 AND forall(r, p -> size(p) >= 2 AND p[0] IS NOT NULL AND p[1] IS NOT NULL))))"
    )


def shortest_ring_ok(coords) -> Column:
    """True when every ring has at least 4 positions (other structure aside)."""
    c = _name(coords)
    return F.expr(f"forall({c}, part -> forall(part, r -> size(r) >= 4))")


def close_rings(coords) -> Column:
    """Positions as ``{x, y}`` structs with every unclosed ring closed by its first position.

    Repeated vertices stay.  Only call on usable coordinates.
    """
    c = _name(coords)
    pts = "transform(r, p -> named_struct('x', p[0], 'y', p[1]))"
    ring = (
        f"CASE WHEN r[0][0] = r[size(r) - 1][0] AND r[0][1] = r[size(r) - 1][1] THEN {pts}"
        f" ELSE concat({pts}, array(named_struct('x', r[0][0], 'y', r[0][1]))) END"
    )
    return F.expr(f"transform({c}, part -> transform(part, r -> {ring}))")


def count_positions(parts) -> Column:
    """Total positions over all rings of a polygon set."""
    c = _name(parts)
    return F.expr(f"aggregate({c}, 0, (acc, part) -> acc + aggregate(part, 0, (a, r) -> a + size(r)))")
