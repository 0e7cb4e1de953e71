"""Readers and writers: declared-schema table scans, GeoJSON files, PBF extracts, Parquet sinks."""
