"""Reproducible draws of rows by their ids: held-out folds and uniform numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text is a multiple of 5."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def uniform(id_column: str, seed: int) -> Column:
    """A number in [0, 1) that depends on the row's id and the seed only."""
    return F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
