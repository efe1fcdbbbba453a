"""The taxi warehouse in the session catalog: raw table, dimensions, partitioned fact.

Tables are data-source tables (``USING orc`` / ``USING parquet``), so the
same statements work with the built-in catalog and with a Hive metastore.
The fact table is partitioned by the pickup date ``dt``; loading a day writes
one partition and a filter on ``dt`` prunes every other partition.

One day is loaded with a static partition spec.  ``append`` adds the day's rows
again on every run, as a plain ``INSERT INTO`` does; ``replace`` runs
``INSERT OVERWRITE ... PARTITION (dt = day)``, which replaces that partition
only.  Several days are replaced together by one dynamic partition overwrite.
Either way a repeated load leaves exactly one copy and never touches other days.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.functions.codes import TAXI_DIMENSIONS
from dunlin.functions.time import as_date, day_bounds, ts_literal
from dunlin.sources.files import written_once
from dunlin.sources.schemas import TRIP_FIELDS, TRIP_COLUMNS

FACT_TABLE = "trip_part"
RAW_TABLE = "trips_raw"


def _ddl(fields: list[tuple[str, T.DataType]]) -> str:
    return ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in fields)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace (if absent) at ``location`` and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(name)


def register_raw_trips(spark: SparkSession, database: str, path: str, fmt: str = "parquet",
                       table: str = RAW_TABLE) -> str:
    """Register the raw trip export at ``path`` as an external table with the declared
    18-column schema.  ``fmt='csv'`` reads comma-delimited text with a header line
    and no quote handling, as a plain delimited table does."""
    name = f"{database}.{table}"
    options = ("OPTIONS (header 'true', quote '', pathGlobFilter '*.csv', "
               "timestampNTZFormat 'yyyy-MM-dd HH:mm:ss')") if fmt == "csv" else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(TRIP_FIELDS)}) USING {fmt} {options} LOCATION '{path}'")
    return name


def register_time_strings(spark: SparkSession, database: str, path: str, table: str = "trips_time_strings",
                          header: bool = True) -> str:
    """A second external table over the same CSV files: the first three fields as
    plain strings.  Extra fields of a line are ignored and missing ones are NULL;
    quotes are not interpreted, so quote characters stay in the values.  Without
    ``header`` each file's first line is returned as data (see ``skip_headers``)."""
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (vendor_id string, tpep_pickup_datetime string, "
              f"tpep_dropoff_datetime string) USING csv "
              f"OPTIONS (header '{str(header).lower()}', quote '', pathGlobFilter '*.csv') LOCATION '{path}'")
    return name


def skip_headers(spark: SparkSession, table: str) -> None:
    """Make an existing table over text files skip each file's header line from now on.

    Only the table's reading options change; its name, columns and files stay, and
    doing it again changes nothing.
    """
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('header' = 'true')")
    spark.catalog.refreshTable(table)


def rows_per_file(spark: SparkSession, table: str) -> DataFrame:
    """``(file_name, rows)`` as the table returns them; a file without rows is absent."""
    return (spark.table(table).groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def switch_on_header_skipping(spark: SparkSession, table: str) -> DataFrame:
    """Switch header skipping on for ``table`` and report its rows per file before and after."""
    before = written_once(rows_per_file(spark, table).withColumnRenamed("rows", "rows_before"))
    skip_headers(spark, table)
    after = rows_per_file(spark, table).withColumnRenamed("rows", "rows_after")
    return before.join(after, "file_name", "left").fillna(0, "rows_after")


def write_dimension(spark: SparkSession, database: str, table: str, rows: dict[int, str]) -> str:
    """A code list as a columnar ``(id int, name string)`` table, replaced on every load."""
    name = f"{database}.{table}"
    frame = spark.createDataFrame(sorted(rows.items()), "id int, name string")
    frame.write.format("orc").mode("overwrite").saveAsTable(name)
    return name


def load_dimensions(spark: SparkSession, database: str) -> list[str]:
    """Write the vendor, rate-code and payment-type dimensions."""
    return [write_dimension(spark, database, table, rows) for table, rows in TAXI_DIMENSIONS]


def dimension_rows(spark: SparkSession, database: str) -> DataFrame:
    """The three dimension tables stacked as ``(dimension, id, name)``."""
    frames = [spark.table(f"{database}.{table}").selectExpr(f"'{table}' AS dimension", "id", "name")
              for table, _ in TAXI_DIMENSIONS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def create_fact_table(spark: SparkSession, database: str, table: str = FACT_TABLE) -> str:
    """The trip fact: the 18 trip columns, stored as ORC, partitioned by ``dt``."""
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(TRIP_FIELDS)}, dt date) "
              f"USING orc PARTITIONED BY (dt)")
    return name


def load_day(spark: SparkSession, fact: str, raw: str, day: str | dt.date, mode: str = "append") -> None:
    """Copy the trips picked up on ``day`` into partition ``dt = day``.

    The day is a half-open range on the bare pickup column, so the scan of the
    raw table skips files and row groups outside it.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode is 'append' or 'replace'")
    start = as_date(day)
    end = start + dt.timedelta(days=1)
    verb = "INSERT OVERWRITE TABLE" if mode == "replace" else "INSERT INTO"
    spark.sql(
        f"{verb} {fact} PARTITION (dt = DATE'{start.isoformat()}') "
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM {raw} "
        f"WHERE tpep_pickup_datetime >= TIMESTAMP_NTZ'{start.isoformat()} 00:00:00' "
        f"AND tpep_pickup_datetime < TIMESTAMP_NTZ'{end.isoformat()} 00:00:00'")


def reload_days(spark: SparkSession, fact: str, raw: str, days: list[str | dt.date]) -> None:
    """Replace the partitions of all ``days`` with one scan of the raw table.

    Only partitions of listed days are overwritten, so the load is idempotent:
    repeating a day, or the whole list after a stop at any point, ends with each
    listed day holding exactly its trips once and every other day unchanged.  A
    listed day that no longer has trips loses its partition.
    """
    listed = sorted({as_date(day) for day in days})
    if not listed:
        return
    pickup = F.col("tpep_pickup_datetime")

    def on_day(day: dt.date) -> Column:
        start, end = day_bounds(day)
        return (pickup >= ts_literal(start)) & (pickup < ts_literal(end))

    # Ranges on the bare column, so that the scan skips files and row groups outside them.
    trips = spark.table(raw).where(functools.reduce(operator.or_, map(on_day, listed))).select(
        *TRIP_COLUMNS, pickup.cast("date").alias("dt"))

    loaded = {r["partition"].removeprefix("dt=") for r in spark.sql(f"SHOW PARTITIONS {fact}").collect()}
    again = [day for day in listed if day.isoformat() in loaded]
    filled = {r["dt"] for r in trips.where(F.col("dt").isin(again)).select("dt").distinct().collect()} if again else set()
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")  # overwrite only the partitions that get rows
    try:
        trips.write.mode("overwrite").insertInto(fact)
    finally:
        spark.conf.set(mode, before)
    for day in again:
        if day not in filled:
            spark.sql(f"ALTER TABLE {fact} DROP IF EXISTS PARTITION (dt = DATE'{day.isoformat()}')")


def revenue_by_payment_sql(database: str, day: str | dt.date, whole_day: bool = False) -> str:
    """Total amount per payment name over the fact table, ascending, as SQL.

    Written as a comma join with the key equality in WHERE, as warehouse
    scripts often are; the optimizer plans it as an equi-join with the small
    payment table broadcast.  The ``dt`` predicate prunes the fact's partitions.
    By default only pickups at midnight of ``day`` count; ``whole_day`` takes
    the calendar day.
    """
    d = as_date(day).isoformat()
    pickup = (f"t.tpep_pickup_datetime = TIMESTAMP_NTZ'{d} 00:00:00'" if not whole_day else
              f"t.tpep_pickup_datetime >= TIMESTAMP_NTZ'{d} 00:00:00' "
              f"AND t.tpep_pickup_datetime < TIMESTAMP_NTZ'{(as_date(day) + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    return (f"SELECT p.name, sum(t.total_amount) AS total_sum_amount "
            f"FROM {database}.{FACT_TABLE} t, {database}.payment p "
            f"WHERE t.payment_type = p.id AND t.dt = DATE'{d}' AND {pickup} "
            f"GROUP BY p.name ORDER BY total_sum_amount")


def trips_by_payment_sql(database: str) -> str:
    """Trips per payment name over the whole fact table, most frequent first, as SQL."""
    return (f"SELECT count(*) AS trip_count, p.name FROM {database}.{FACT_TABLE} t "
            f"JOIN {database}.payment p ON t.payment_type = p.id "
            f"GROUP BY p.name ORDER BY trip_count DESC, p.name")
