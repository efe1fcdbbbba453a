"""Joins against dimensions whose size is checked before broadcasting.

Broadcasting a side ships it whole to every executor, which is only safe
when its size is known to be small.  ``guarded_broadcast`` takes the planner's
upper bound of the side's bytes, which costs no query, and hints a broadcast
only under a limit; otherwise the join is left to adaptive execution, which
measures the side as it runs and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def guarded_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(dim)`` when the planner bounds its size by ``max_bytes``, else ``dim`` unchanged."""
    size = int(dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(dim) if size <= max_bytes else dim
