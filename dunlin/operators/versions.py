"""Row-by-row comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that only one version has or whose columns differ, by the unique column ``key``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    names the columns that differ, in the order of ``old``.  NULL equals NULL and
    no other value.  Both versions have the same columns.
    """
    values = [c for c in old.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(F.lit(1).alias(" "), *[F.col(f"`{c}`") for c in values]).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    differing = F.concat_ws(",", *[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(differing != "", "changed"))
    return (both.select(key, change.alias("change"), differing.alias("changed_columns")).where("change IS NOT NULL")
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))))
