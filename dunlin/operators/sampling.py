"""Seeded splits and samples that do not depend on partitioning.

``DataFrame.randomSplit`` and ``sample`` draw per partition, so the same seed
gives another result when the input is split differently (another cluster
size, another file layout).  Here a row's draw is a hash of its own identity
and the seed, computed where the row is, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) drawn from ``key`` and ``seed``.

    The first 8 hex digits of ``md5('<seed>:<key>')`` divided by 2^32, which
    any SQL engine with ``md5`` can reproduce.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / _TWO_POW_32


def hash_split(df: DataFrame, key: str, weights: list[float], seed: int,
               names: list[str], column: str = "split") -> DataFrame:
    """Assign each row to one of ``names`` with probabilities ``weights``.

    Each row draws independently, so every class of a label keeps the same
    proportions in expectation: the split is stratified without a per-class
    sort or window, which would put a whole class into one task.
    """
    total = float(sum(weights))
    u = unit_hash(F.col(key), seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < bound, F.lit(name)).otherwise(expr)
    return df.withColumn(column, expr)


def hash_fold(key: Column, seed: int, folds: int) -> Column:
    """Fold number 0 .. folds-1 of a row, for cross-validation."""
    return F.floor(unit_hash(key, seed) * folds).cast("int")


def row_sample(df: DataFrame, fraction: float, seed: int, copies_at_once: int = 10_000) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    A row is identified by its content and, among identical rows, by a copy
    number, so the sample is the same however the table is stored or split into
    tasks, and copies draw separately.  Counting the copies takes one shuffle.
    """
    last = (F.col("_copies") - 1) / copies_at_once
    copies = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor(last)))))
    first = F.col("_run") * copies_at_once
    numbered = copies.withColumn("_copy", F.explode(F.sequence(
        first, F.least(first + copies_at_once, F.col("_copies")) - 1)))
    draw = F.xxhash64(*df.columns, "_copy", F.lit(seed))
    unit = F.pmod(draw, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return numbered.where(unit < F.lit(fraction)).select(*df.columns)
