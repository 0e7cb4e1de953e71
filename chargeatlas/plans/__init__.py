"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``<table>.parquet`` for the tables the job reads
(``osm_elements``, ``poi_extract``, ``region_shapes``, ``places``).
"""
