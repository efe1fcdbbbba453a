"""A table that holds every trip once, however often and however late its copies arrive.

A stream that remembers the trips it has seen needs a state as large as the
table, and one that forgets them after a while lets late copies in.  Here the
table itself is the memory: each micro-batch is compared with the trips already
written, of its own pickup days only, and adds what is new.  The stream keeps no
state but its place in the input.

Every stream writes a micro-batch to a folder of its own, so a batch that is run
again after a stop replaces what its first attempt left, and is never compared
with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.session import path_exists
from dunlin.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from dunlin.streaming.core import run_until_caught_up

_DAY = "pickup_day"


def read_trip_table(spark: SparkSession, table: str) -> DataFrame:
    """The trips written so far."""
    return spark.read.schema(f"{_trip_ddl()}, stream string, batch long, {_DAY} date").parquet(table)


def _trip_ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA)


def add_new_trips(batch: DataFrame, table: str, stream: str, number: int) -> None:
    """Write the distinct rows of ``batch`` that no other batch has written."""
    spark = batch.sparkSession
    arrived = batch.select(*TRIP_COLUMNS).distinct().withColumn(_DAY, F.to_date("tpep_pickup_datetime"))
    if path_exists(spark, table):
        known = read_trip_table(spark, table).where((F.col("stream") != stream) | (F.col("batch") != number))
        # The few days of one batch; only their partitions are read.
        days = [r[0] for r in arrived.select(_DAY).distinct().collect()]
        known = known.where(F.col(_DAY).isin(days)).select(*[F.col(c).alias(f"known_{c}") for c in (*TRIP_COLUMNS, _DAY)])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in (*TRIP_COLUMNS, _DAY)]
        arrived = arrived.join(known, same, "left_anti")
    arrived.write.mode("overwrite").partitionBy(_DAY).parquet(f"{table}/stream={stream}/batch={number}")


def run_trip_table(trips: DataFrame, table: str, checkpoint: str) -> None:
    """Add the arriving ``trips`` to ``table``; a later call goes on where this one stopped."""
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    run_until_caught_up(trips.writeStream.option("checkpointLocation", checkpoint)
                        .foreachBatch(lambda batch, number: add_new_trips(batch, table, stream, number)))
