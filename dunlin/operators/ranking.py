"""Positions of rows in a global order, without one task seeing all of them.

A window over an unpartitioned order sends every row to one task.  Here the rows
are range-partitioned and sorted in parallel, each gets its position in its own
partition, and the partitions' sizes (one small row each) are summed up to turn
that into a position in the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.operators.joins import guarded_broadcast
from dunlin.sources.files import written_once

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits and the row number in them


def ranked(df: DataFrame, order: list[str]) -> DataFrame:
    """Every row with ``position`` (from 0 in ascending ``order``) and ``total``, the number of rows.

    ``order`` should be unique for each row; equal rows take their positions in any order.
    """
    placed = written_once(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _ROW_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
             .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_n").over(Window.partitionBy()).alias("total")))
    row = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(guarded_broadcast(sizes), "_part")
            .withColumn("position", F.col("_before") + row).drop("_part", "_place", "_before"))


def equal_band(position: Column, total: Column, bands: int) -> Column:
    """The band, from 1, of a position when ``total`` rows fall into ``bands`` of sizes
    that differ by at most one, the lower bands being the larger."""
    size = F.floor(total / bands)
    larger = total % bands
    in_larger = larger * (size + 1)
    return F.when(position < in_larger, F.floor(position / (size + 1)) + 1).otherwise(
        larger + F.floor((position - in_larger) / size) + 1).cast("int")
