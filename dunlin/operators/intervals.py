"""Joins of points with the intervals they lie in, and counts of overlapping intervals.

An equi-join on the other keys alone would pair every point of a busy key with
all its intervals.  Here time is cut into slots: an interval takes part in each
slot it touches, a point in its own, so only neighbours in time meet, and a busy
key is spread over its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_in_intervals(intervals: DataFrame, points: DataFrame, on: list[str], first: Column | str, last: Column | str,
                      at: str, width: float) -> DataFrame:
    """Rows of both sides that agree in ``on`` and have ``first`` <= ``at`` <= ``last``, each pair once.

    ``width`` is the length of a slot; about that of the intervals is best.  Bounds
    given as expressions are worked out again in the join, so that the shuffle
    carries only the columns they are made of.  Neither side is ever broadcast: each
    interval is repeated for its slots, so a small file can make a large table.
    """
    first, last = (F.col(bound) if isinstance(bound, str) else bound for bound in (first, last))
    slots = F.sequence(F.floor(first / width), F.floor(last / width))
    return (intervals.withColumn("_slot", F.explode(slots))
            .join(points.withColumn("_slot", F.floor(F.col(at) / width)).hint("merge"), [*on, "_slot"])
            .where(F.col(at).between(first, last)).drop("_slot"))


def most_at_once(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``key``, ``day``, ``most`` and ``reached_at``: the most intervals open at one instant of each day.

    An interval holds its ``start`` but not its ``end``; one that ends no later than
    it starts is never open.  Days on which none is open have no row.  Every
    interval is cut at midnight, so days are swept independently, and changes at
    one instant count together.
    """
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    by_day = (intervals.where(F.col(start) < F.col(end))
              .select(key, start, end, F.explode(F.sequence(F.to_date(start), last_day)).alias("day")))
    midnight = F.col("day").cast("timestamp_ntz")
    opened = F.struct(F.greatest(F.col(start), midnight).alias("at"), F.lit(1).alias("change"))
    closed = F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))
    changes = by_day.select(key, "day", F.inline(F.when(F.to_date(end) == F.col("day"), F.array(opened, closed))
                                                 .otherwise(F.array(opened))))
    so_far = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = changes.select(key, "day", "at", F.sum("change").over(so_far).alias("open"))
    # Of equal numbers the earliest instant counts: it is the latest when time runs backwards.
    best = F.max_by("at", F.struct("open", -F.unix_micros(F.col("at").cast("timestamp"))))
    return swept.groupBy(key, "day").agg(F.max("open").alias("most"), best.alias("reached_at"))
