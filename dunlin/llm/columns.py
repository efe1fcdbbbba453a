"""Referring to columns of tables whose names are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    """The column with exactly this name, dots and quotes included."""
    return F.col("`" + column.replace("`", "``") + "`")


def like(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with the columns of ``table`` only, in their order."""
    return df.select(*[named(c) for c in table.columns])


def unused(table: DataFrame, name: str) -> str:
    """``name``, lengthened until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
