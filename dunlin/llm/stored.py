"""Intermediate tables written to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dunlin.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written rows.

    The result has no lineage, so a lost executor costs a re-read and not a
    recomputation.  It also has no known partitioning: a join shuffles both of
    its sides, which lets adaptive execution split a hot key.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stored", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
