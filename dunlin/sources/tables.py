"""Full-refresh sinks: replace a target table's content with a checked result.

The target's key must be unique and not NULL.  The check runs on the result
before anything is written, so a bad result never truncates a good table.
Neither the catalog path nor JDBC makes truncate-and-insert atomic: a reader
can see the table empty between the two steps, and a failure between them
leaves it empty until the next run; re-running the job repairs it.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def check_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is unique and never NULL in ``df`` (one aggregation)."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(key)).alias("keyed"),
                   F.count_distinct(F.col(key)).alias("distinct")).first()
    if stats["keyed"] != stats["rows"]:
        raise ValueError(f"{key} is NULL in {stats['rows'] - stats['keyed']} rows")
    if stats["distinct"] != stats["rows"]:
        raise ValueError(f"{key} repeats: {stats['rows']} rows, {stats['distinct']} distinct values")


def refresh_catalog_table(spark: SparkSession, df: DataFrame, table: str, ddl: str, key: str) -> DataFrame:
    """Create ``table`` (columns ``ddl``) if absent, check the key, replace its rows."""
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    check_key(rows, key)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    written = spark.table(table)
    log.info("%s replaced with %d rows", table, rows.count())
    for r in written.toLocalIterator():
        log.info("%s <- %s", table, r.asDict())
    rows.unpersist()
    return written


def refresh_jdbc_table(spark: SparkSession, df: DataFrame, url: str, table: str, ddl: str, key: str,
                       properties: dict[str, str] | None = None, batch_size: int = 1000,
                       max_connections: int = 8) -> None:
    """Create ``table`` with primary key ``key`` if absent, check the key, then
    truncate it and insert every row with bound, batched statements.

    ``max_connections`` caps the writing tasks so the database is not flooded.
    """
    props = dict(properties or {})
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    check_key(rows, key)
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        meta = conn.getMetaData().getTables(None, None, table.upper(), None)
        exists = meta.next() or conn.getMetaData().getTables(None, None, table, None).next()
        if not exists:
            conn.createStatement().execute(f"CREATE TABLE {table} ({ddl}, PRIMARY KEY ({key}))")
    finally:
        conn.close()
    (rows.coalesce(max_connections).write.mode("overwrite")
     .option("truncate", True).option("batchsize", batch_size)
     .jdbc(url, table, properties=props))
    rows.unpersist()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table over JDBC in ``num_partitions`` parallel range queries
    on a numeric ``partition_column`` (``lower``/``upper`` only set the stride; rows
    outside them are still read)."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=dict(properties or {}))
