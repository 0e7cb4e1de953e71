"""Tag parsing: JSON tag text to a string map, and the digit rule that reads numbers from tags.

OSM tag values are free text.  The digit rule takes the first run of ASCII digits 0-9 and reads
it as an int: ``"3.7 kW"`` is 3, ``"11kW;43kW"`` is 11, ``"-2"`` is 2 and ``"7400 W"`` is 7400.
Values without a digit, and runs larger than an int, give null.  The rule is deliberately
simple and sometimes physically wrong; ``tag_value_parses`` audits where it misreads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions import _col

# Regular expression for the digit rule: one run of ASCII digits (Java regex [0-9] is ASCII-only,
# so full-width digits never match).
DIGIT_RUN = "[0-9]+"

TAG_MAP_TYPE = "map<string,string>"

# A number outside JSON strings (second group) after anything else (first group).
BARE_NUMBER = r'\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def tags_as_map(tags) -> Column:
    """Parse JSON object text into ``map<string,string>``.

    Each value becomes its text: a JSON string's content, a bare number as written, nested objects
    and arrays as JSON text.  Null, malformed text (single quotes and trailing text included) and
    JSON that is not one object give null.  Of a repeated key the first value counts.
    """
    text = _col(tags)
    # The sign behind the text is only reached if the text closes no bracket that it hasn't opened.
    parse = lambda t: F.from_json(F.concat(F.lit('{"tags":['), t, F.lit('],"whole":1}')), f"tags array<{TAG_MAP_TYPE}>, whole int",
                                  {"allowSingleQuotes": "false"})
    quoted = F.when(text.rlike(r"[:,\[]\s*-?[0-9]"), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)
    first = F.when((F.size(parse(text).tags) == 1) & (parse(text).whole == 1), parse(quoted).tags[0])
    return F.transform(F.array(first), _first_values)[0]


def _first_values(tags: Column) -> Column:
    keys = F.array_distinct(F.map_keys(tags))
    return F.when(F.size(keys) == F.size(tags), tags).otherwise(
        F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(F.map_values(tags), F.array_position(F.map_keys(tags), k).cast("int")))))


def first_int(value) -> Column:
    """The first run of ASCII digits in ``value`` as an int; null if none or above 2147483647."""
    return F.regexp_substr(_col(value), F.lit(DIGIT_RUN)).try_cast("int")


def is_ascii_digits(value) -> Column:
    """True when ``value`` consists only of ASCII digits (and is not empty)."""
    return _col(value).rlike(r"\A[0-9]+\z")


def tags_without(tags, keys) -> Column:
    """The tag map minus ``keys``."""
    drop = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(_col(tags), lambda k, v: ~F.array_contains(drop, k))


def tags_json_or_null(tags) -> Column:
    """JSON object text of a tag map; null when the map is null or empty."""
    m = _col(tags)
    return F.when(F.size(m) > 0, F.to_json(m))
