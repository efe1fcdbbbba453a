"""Data quality of any range of days from one small saved state per day.

A state holds what can be merged: the number of rows and of values, a sketch of
each column's distinct values and one of each number column's distribution.  A
report over a range reads the states of its days and nothing else, so it costs
the same however many rows the days had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.time import as_date

#: Distinct counts are within 5% with all but certainty: their standard error is about 1.2%.
DISTINCT_BITS = 13
#: Medians stand within 0.3% of the middle.
QUANTILE_SIZE = 1600


def _sketched(column: str) -> Column:
    """A column's values as 64-bit numbers, NULL left out; every type can be counted so."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def daily_states(rows: DataFrame, day: Column, columns: list[str], numbers: list[str]) -> DataFrame:
    """One row per ``day``: ``rows`` and the state of each of ``columns``, and of the distribution of ``numbers``."""
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"values_{c}") for c in columns],
        *[F.hll_sketch_agg(_sketched(c), DISTINCT_BITS).alias(f"distinct_{c}") for c in columns],
        *[F.kll_sketch_agg_double(c, QUANTILE_SIZE).alias(f"spread_{c}") for c in numbers])


def save_states(states: DataFrame, folder: str) -> None:
    """Write the states, a partition for each day; a day that is written again replaces its old state."""
    states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def history_report(spark: SparkSession, folder: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Size, completeness, distinct values and medians of the days from ``first`` to ``last``, both included.

    Columns: ``entity``, ``instance``, ``name``, ``value``.  Over no rows, counts are
    0, and completeness and medians NULL.
    """
    states = spark.read.parquet(folder)
    columns = [c.removeprefix("values_") for c in states.columns if c.startswith("values_")]
    numbers = [c.removeprefix("spread_") for c in states.columns if c.startswith("spread_")]
    merged = states.where(F.col("day").between(as_date(first), as_date(last))).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        *[F.sum(f"values_{c}").alias(f"values_{c}") for c in columns],
        *[F.hll_union_agg(f"distinct_{c}").alias(f"distinct_{c}") for c in columns],
        *[F.kll_merge_agg_double(f"spread_{c}", QUANTILE_SIZE).alias(f"spread_{c}") for c in numbers])

    def metric(entity: str, instance: str, name: str, value: Column) -> Column:
        return F.struct(F.lit(entity).alias("entity"), F.lit(instance).alias("instance"), F.lit(name).alias("name"),
                        value.cast("double").alias("value"))
    metrics = [metric("Dataset", "*", "Size", F.col("rows"))]
    for c in columns:
        metrics += [metric("Column", c, "Completeness", F.col(f"values_{c}") / F.col("rows")),
                    metric("Column", c, "ApproxCountDistinct",
                           F.when(F.col(f"values_{c}") > 0, F.hll_sketch_estimate(f"distinct_{c}")).otherwise(0))]
    for c in numbers:
        median = F.kll_sketch_get_quantile_double(f"spread_{c}", F.lit(0.5))
        metrics.append(metric("Column", c, "ApproxQuantile-0.5",
                              F.when(F.kll_sketch_get_n_double(f"spread_{c}") > 0, median)))
    return merged.select(F.explode(F.array(*metrics)).alias("metric")).select("metric.*")
