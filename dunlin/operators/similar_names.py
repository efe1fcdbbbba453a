"""Pairs of strings that are a few edits apart, without comparing all pairs.

A string is cut into one part more than the edits allowed.  Edits touch at most
as many parts, so one part of it stands unchanged in every string that near, and
shifted by no more places than there are edits.  Parts and the substrings that
can match them are therefore join keys, and only pairs that share one are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part_bounds(length: Column, part: int, parts: int) -> tuple[Column, Column]:
    """Start, from 0, and size of a part of a string of a given length; sizes differ by at most one."""
    start = F.floor(length * part / parts)
    return start, F.floor(length * (part + 1) / parts) - start


def pairs_within_edits(names: DataFrame, column: str, edits: int = 2) -> DataFrame:
    """``a``, ``b`` and ``edits`` of all pairs of different strings at most ``edits`` apart, ``a`` being first in order.

    ``column`` holds each string once and no NULL.  An edit inserts, deletes or
    replaces one character.  Strings of every length take part; those shorter than
    their number of parts have empty parts, which all short strings match.
    """
    parts = edits + 1
    own = names.select(F.col(column).alias("text")).withColumn("size", F.char_length("text"))
    kept, sought = [], []
    for part in range(parts):
        start, size = _part_bounds(F.col("size"), part, parts)
        kept.append(F.struct(F.col("size").alias("of"), F.lit(part).alias("part"),
                             F.substring("text", start.cast("int") + 1, size.cast("int")).alias("piece")))
        for longer in range(edits + 1):  # the other string is the longer one, or as long
            other = F.col("size") - longer
            start, size = _part_bounds(other, part, parts)
            for shift in range(-edits, edits + 1):
                place = start + shift
                piece = F.substring("text", place.cast("int") + 1, size.cast("int"))
                sought.append(F.when((other >= 0) & (place >= 0) & (place + size <= F.col("size")), F.struct(
                    other.alias("of"), F.lit(part).alias("part"), piece.alias("piece"))))
    shorter = own.select(F.col("text").alias("x"), F.explode(F.array(*kept)).alias("key"))
    longer = own.select(F.col("text").alias("y"), F.explode(F.array_distinct(F.array_compact(F.array(*sought)))).alias("key"))
    met = (shorter.select("x", "key.*").join(longer.select("y", "key.*"), ["of", "part", "piece"]).where("x != y")
           .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return met.withColumn("edits", F.levenshtein("a", "b", edits)).where("edits >= 0")
