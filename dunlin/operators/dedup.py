"""Collapse repeated rows.

Grouping on every column treats NULL as equal to NULL, which is what "the
same row" means for a repeated delivery.  The count is a partial aggregate, so
each task first collapses its own copies and the shuffle carries at most one
row per distinct value per task; a row repeated a million times costs one
row of shuffle per task, not a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, columns: list[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row of ``columns`` (default: all), with how often it occurs."""
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
