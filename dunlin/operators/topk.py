"""Top-k with a deterministic tie-break.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every
partition keeps only its own k best rows and a single task merges
``k x partitions`` rows, so no full sort or shuffle of the input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str | Column, k: int, tie_break: list[str],
          descending: bool = True, nulls_last: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``by``; ties by ``tie_break`` ascending."""
    col = F.col(by) if isinstance(by, str) else by
    if descending:
        order = col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
    else:
        order = col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
    return df.orderBy(order, *[F.col(c).asc() for c in tie_break]).limit(k)
