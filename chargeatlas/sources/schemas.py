"""Declared schemas of the tables the jobs read.  Jobs never infer a schema from data."""

from pyspark.sql import types as T

OSM_ELEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("element_type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("visible", T.BooleanType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("nds", T.ArrayType(T.LongType())),
    ]
)

POI_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("osm_type", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("amenity", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

REGION_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("population", T.LongType()),
    ]
)

STATION_POWER_SCHEMA = T.StructType(
    [
        T.StructField("osm_type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("per_plug_kw", T.IntegerType()),
        T.StructField("total_power_kw", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("operator", T.StringType()),
    ]
)

# A polygon set: parts, each a list of rings (ring 0 the shell), each a list of positions.
POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MULTIPOLYGON_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))

TABLE_SCHEMAS = {
    "osm_elements": OSM_ELEMENTS_SCHEMA,
    "poi_extract": POI_EXTRACT_SCHEMA,
    "region_shapes": REGION_SHAPES_SCHEMA,
    "places": PLACES_SCHEMA,
}
