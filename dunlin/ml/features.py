"""Category indexing and feature vectors, as the tree models consume them.

Categories are numbered by falling frequency, ties by value in binary string
order, from 0; a NULL or unseen value takes the next index ``k`` (the number
of known values).  That is the numbering Spark's ``StringIndexer`` uses with
``stringOrderType='frequencyDesc'`` and ``handleInvalid='keep'``, so the
vectors built here are the ones the fitted pipelines see.

The index is computed with a grouped count (partial aggregation) and a window
over the distinct values of each column, which are few for a category; it is
joined back to the rows as a broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunlin.operators.joins import guarded_broadcast
from dunlin.sources.files import written_once


def category_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, frequency, index)`` for every non-NULL value of ``columns``."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency")))
    order = Window.partitionBy("column").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def with_indices(df: DataFrame, index: DataFrame, columns: list[str], suffix: str = "_index") -> DataFrame:
    """Add ``<column><suffix>`` for each of ``columns``: the value's index, or ``k``
    (the column's number of known values) for NULL and unseen values."""
    out, index = df, written_once(index)
    # One number per column: how many known values it has.
    sizes = {r["column"]: r["k"] for r in index.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    for c in columns:
        mapping = guarded_broadcast(index.where(F.col("column") == c)
                                    .select(F.col("value").alias(f"_{c}_value"), F.col("index").alias(f"_{c}_idx")))
        out = (out.join(mapping, F.col(c).cast("string") == F.col(f"_{c}_value"), "left")
               .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_{c}_idx"), F.lit(sizes.get(c, 0))).cast("int"))
               .drop(f"_{c}_value", f"_{c}_idx"))
    return out


def feature_array(columns: list[str]):
    """The listed columns as an ``array<double>`` in order; NULL stays NULL."""
    return F.array(*[F.col(c).cast("double") for c in columns])
