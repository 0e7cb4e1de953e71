"""Column-level building blocks: tag parsing, digit extraction, projections, geometry parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
