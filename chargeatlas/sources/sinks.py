"""Parquet sinks for the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df`` (unconditional overwrite)."""
    df.write.mode("overwrite").parquet(path)


def write_table_counted(df: DataFrame, path: str) -> int:
    """Replace the Parquet folder at ``path`` with ``df`` and return the number of rows written.

    The count is taken by an :class:`Observation` during the write, so the data is read once.
    """
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def write_pois(df: DataFrame, path: str) -> int:
    """Write a point-of-interest table, keeping earlier output when there is nothing to write.

    Creates the folder (and its parents) on demand.  When ``df`` is empty nothing is written and
    0 is returned, so the previous output at ``path`` stays in place.  The input is checkpointed
    first (reliable checkpoint in ``spark.checkpoint.dir``) so the emptiness test and the write
    read the same computed rows instead of running the upstream plan twice.
    """
    stable = df.checkpoint(eager=True)
    if stable.isEmpty():
        return 0
    return write_table_counted(stable, path)
