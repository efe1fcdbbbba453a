"""File layouts that let filters on either of two columns skip most files.

Files sorted by one column only help filters on that column.  Here the rows are
cut into slabs of about equal size along the first column, and each slab is
ordered by the second.  Every other slab runs backwards, so that the order winds
through the rows like a snake and a file that reaches into the next slab still
covers a short stretch of both columns.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER, _SLAB, _PLACE, _SPREAD = "_number", "_slab", "_place", "_spread"


def write_two_way(df: DataFrame, path: str, slabs_by: str, order: Column, rows_per_file: int = 4_000_000,
                  least_files: int = 144) -> None:
    """Write ``df`` as Parquet files that are narrow in the number ``slabs_by`` and in the number ``order``.

    There are at least ``least_files`` files where there are rows enough, and
    none has more than twice its share, however many rows are alike.  A NULL
    in ``slabs_by`` is placed like 0.
    """
    rows = df.count()
    if not rows:
        df.write.parquet(path)
        return
    files = max(least_files, math.ceil(rows / rows_per_file))
    keyed = df.withColumn(_NUMBER, F.coalesce(slabs_by, F.lit(0)))
    slabs = QuantileDiscretizer(numBuckets=max(2, math.isqrt(files)), inputCol=_NUMBER, outputCol=_SLAB,
                                relativeError=0.001).fit(keyed)
    # Rows at the same place are spread by their content, which a task that runs again finds unchanged.
    placed = (slabs.transform(keyed).withColumn(_PLACE, F.when(F.col(_SLAB) % 2 == 0, order).otherwise(-order))
              .withColumn(_SPREAD, F.xxhash64(*df.columns)))
    key = [_SLAB, _PLACE, _SPREAD]
    (placed.repartitionByRange(files, *key).sortWithinPartitions(*key).drop(_NUMBER, *key)
     .write.option("maxRecordsPerFile", 2 * math.ceil(rows / files)).parquet(path))
