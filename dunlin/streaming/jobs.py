"""Streaming versions of the incremental jobs.

Each ``run_*`` function takes a stream over a landing folder, a sink folder
and a checkpoint folder, processes what has arrived and returns; calling it
again with the same folders resumes from the checkpoint without losing or
repeating rows.  Each ``*_job(spark, data_dir)`` streams one table of a data
folder (its file or part files read as the landing source) into sink and
checkpoint folders in the shared work folder, and returns the sink's content.
The folders are named after the content of the table, and of the model if one is
used: running a job again is a restart that finds nothing new, but over replaced
files or with another model it starts afresh.

The running aggregations keep only sums and counts in state, so the state
size is the number of groups (airlines; months x payment types; hours x
zones), not the number of rows, and they need no lateness cutoff to stay
bounded.  The late-trip counts use a cutoff on purpose and drop finished
windows from their state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.codes import PAYMENT_NAMES, decode
from dunlin.functions.time import in_year, month_key, ts_literal
from dunlin.ml import bots
from dunlin.ml.models import load_model
from dunlin.session import content_key, is_folder, path_exists, work_path
from dunlin.sources import trip_csv
from dunlin.sources.files import table_path
from dunlin.sources.schemas import TRIP_COLUMNS
from dunlin.streaming.aircraft_alerts import read_aircraft_alerts, run_aircraft_alerts
from dunlin.streaming.core import (batch_partition_sink, latest_groups, parquet_stream, run_until_caught_up,
                                   table_schema)
from dunlin.streaming.trip_table import read_trip_table, run_trip_table


def _folders(spark: SparkSession, name: str, *sources: str) -> tuple[str, str]:
    """Sink and checkpoint for the current content of ``sources`` (tables and models)."""
    base = work_path(spark, "streams", f"{name}-{content_key(spark, *sources)}")
    return f"{base}/sink", f"{base}/checkpoint"


def _table_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's file, or its folder of part files, as a streaming source."""
    path = table_path(data_dir, table)
    schema = table_schema(spark, path)
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema)
    return parquet_stream(spark, data_dir, schema, file_glob=f"{table}.parquet")


# --------------------------------------------------------------------------
# Running flight counts per airline


def airline_counts(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions per airline code (stream or batch)."""
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled_count"),
        F.sum("diverted").cast("bigint").alias("diverted_count"))


def run_airline_counts(flights: DataFrame, sink: str, checkpoint: str) -> None:
    writer = (airline_counts(flights).writeStream.outputMode("update")
              .foreachBatch(batch_partition_sink(sink)).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def airline_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "flights_airline_counts", table_path(data_dir, "flights"))
    run_airline_counts(_table_source(spark, data_dir, "flights"), sink, checkpoint)
    return latest_groups(spark, sink, ["airline"])


# --------------------------------------------------------------------------
# Monthly tip report kept up to date


def tip_sums(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Running sums and counts of tips per month and payment name (lenient rules)."""
    name = decode(F.col("payment_type"), PAYMENT_NAMES)
    valid = (trips.where(in_year(F.col("tpep_pickup_datetime"), year) & F.col("tip_amount").isNotNull())
             .select(month_key(F.col("tpep_pickup_datetime")).alias("month"), name.alias("payment_type"),
                     "tip_amount")
             .where(F.col("payment_type").isNotNull()))
    return valid.groupBy("month", "payment_type").agg(F.sum("tip_amount").alias("tip_sum"),
                                                      F.count(F.lit(1)).alias("tip_count"))


def run_monthly_tips(trips: DataFrame, sink: str, checkpoint: str, year: int = 2020) -> None:
    writer = (tip_sums(trips, year).writeStream.outputMode("update")
              .foreachBatch(batch_partition_sink(sink)).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_monthly_tips(spark: SparkSession, sink: str) -> DataFrame:
    return latest_groups(spark, sink, ["month", "payment_type"]).select(
        "month", "payment_type", (F.col("tip_sum") / F.col("tip_count")).alias("tip_average_amount"))


def monthly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "taxi_monthly_tips", table_path(data_dir, "trips"))
    run_monthly_tips(_table_source(spark, data_dir, "trips"), sink, checkpoint)
    return read_monthly_tips(spark, sink)


# --------------------------------------------------------------------------
# Hourly pickups per zone


def zone_hourly(trips: DataFrame) -> DataFrame:
    """Trips per one-hour pickup window and pickup zone."""
    window = F.window(F.col("tpep_pickup_datetime"), "1 hour")
    return (trips.groupBy(window.alias("w"), "pulocation_id").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").alias("window_start"), "pulocation_id", "trips"))


def run_zone_hourly(trips: DataFrame, sink: str, checkpoint: str) -> None:
    writer = (zone_hourly(trips).writeStream.outputMode("update")
              .foreachBatch(batch_partition_sink(sink)).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def zone_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "taxi_zone_hourly", table_path(data_dir, "trips"))
    run_zone_hourly(_table_source(spark, data_dir, "trips"), sink, checkpoint)
    return latest_groups(spark, sink, ["window_start", "pulocation_id"])


# --------------------------------------------------------------------------
# Scoring sessions as they arrive


def run_session_scoring(sessions: DataFrame, model_path: str, sink: str, checkpoint: str) -> None:
    """Score arriving sessions with the saved bot model, loaded once, appending to ``sink``."""
    model = load_model(os.path.join(model_path, "model"))
    scored = bots.score(model, sessions)
    writer = scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


def session_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    path = bots.trained_model(spark, data_dir, model_path)
    sink, checkpoint = _folders(spark, "sessions_scoring", table_path(data_dir, "sessions"),
                                os.path.join(path, "model"))
    run_session_scoring(_table_source(spark, data_dir, "sessions"), path, sink, checkpoint)
    return spark.read.parquet(sink)


# --------------------------------------------------------------------------
# Ingesting arriving CSV export files


def arriving_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Physical lines ``(file_name, block, line)`` of text files landing in ``folder``.

    Files are read in splits; a file is always taken whole into one
    micro-batch, so its lines are numbered inside the micro-batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return trip_csv.physical_lines(reader.load(folder))


def run_trip_ingest(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Number, parse, validate and type arriving lines; valid rows go to
    ``table_dir/trips``, invalid ones to ``table_dir/rejects``, each micro-batch
    in its own folder."""
    trips_sink = batch_partition_sink(f"{table_dir}/trips")
    rejects_sink = batch_partition_sink(f"{table_dir}/rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = trip_csv.parse_trip_lines(trip_csv.number_lines(batch)).persist()
        trips_sink(trip_csv.typed_trips(parsed), batch_id)
        rejects_sink(trip_csv.rejected_lines(parsed), batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed table the ingestion has built so far."""
    return spark.read.parquet(f"{table_dir}/trips").drop("batch_id")


# --------------------------------------------------------------------------
# Counts with a lateness limit and side outputs for late and impossible trips


ASIDE_SCHEMA = "tpep_pickup_datetime timestamp_ntz, batch_id int, route string"
COUNTS_SCHEMA = "window_start timestamp_ntz, trips bigint, latest timestamp_ntz, batch_id int, state string"


def open_windows(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    """The open-window state left by the latest micro-batch before ``before``, or None."""
    previous = f"{out_dir}/counts/batch_id={before - 1}"
    if before > 0 and path_exists(spark, previous):
        # Micro-batches commit in order, so the previous one's output is complete.
        state = spark.read.schema(COUNTS_SCHEMA).option("basePath", f"{out_dir}/counts").parquet(previous)
        return state.where(F.col("state") == "open").select("window_start", "trips", "latest")
    if not path_exists(spark, f"{out_dir}/counts"):
        return None
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/counts")
    last = counts.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return (counts.where((F.col("batch_id") == last) & (F.col("state") == "open"))
            .select("window_start", "trips", "latest"))


def run_late_trips(trips: DataFrame, out_dir: str, checkpoint: str, lateness: str = "6 hours",
                   horizon: dt.datetime | None = None) -> None:
    """Hourly pickup counts that accept a trip only if it is not too late.

    The watermark of a micro-batch is the latest plausible pickup of earlier
    micro-batches minus ``lateness``.  A trip whose pickup lies before it is
    routed aside as ``late`` instead of being counted.  A pickup after
    ``horizon`` (default: one day after the run starts) cannot be real; it is
    routed aside as ``future`` and never moves the watermark, so one bad clock
    cannot mark every later trip as late.

    State is bounded: the ``open`` counts are the windows that can still
    receive trips, each with its latest pickup (the latest pickup overall is
    always in an open window, so it is the watermark's source).  A window that
    ends before the new watermark is written once as ``final`` and leaves the
    state.  Micro-batch ``n`` writes ``out_dir/aside/batch_id=n`` (by route)
    and ``out_dir/counts/batch_id=n`` (by state), so a replayed micro-batch
    replaces exactly its own output.
    """
    limit = horizon or (dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(days=1))
    pickup = F.col("tpep_pickup_datetime")
    delay = F.expr(f"INTERVAL {lateness}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        open_before = open_windows(spark, out_dir, batch_id)
        latest_before = open_before.agg(F.max("latest")).first()[0] if open_before is not None else None

        route = F.when(pickup > ts_literal(limit), F.lit("future"))
        if latest_before is not None:
            route = route.when(pickup < ts_literal(latest_before) - delay, F.lit("late"))
        rows = batch.select(pickup, route.alias("route")).persist()
        (rows.where(F.col("route").isNotNull()).write.mode("overwrite").partitionBy("route")
         .parquet(f"{out_dir}/aside/batch_id={batch_id}"))

        counts = (rows.where(F.col("route").isNull())
                  .groupBy(F.window(pickup, "1 hour").start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("trips"), F.max(pickup).alias("latest")))
        if open_before is not None:
            counts = (counts.unionByName(open_before).groupBy("window_start")
                      .agg(F.sum("trips").cast("bigint").alias("trips"), F.max("latest").alias("latest")))
        counts = counts.persist()
        latest_now = counts.agg(F.max("latest")).first()[0]
        closes = (F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= ts_literal(latest_now) - delay
                  if latest_now is not None else F.lit(False))
        (counts.withColumn("state", F.when(closes, F.lit("final")).otherwise(F.lit("open")))
         .write.mode("overwrite").partitionBy("state").parquet(f"{out_dir}/counts/batch_id={batch_id}"))
        counts.unpersist()
        rows.unpersist()

    writer = trips.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


def read_late_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per hour window: trips counted (final and still open windows), trips routed
    aside as too late, and trips set aside for an impossible future pickup."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out_dir}/counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    counted = (counts.where((F.col("state") == "final") | (F.col("batch_id") == last))
               .groupBy("window_start").agg(F.sum("trips").cast("bigint").alias("trips")))
    aside = (spark.read.schema(ASIDE_SCHEMA).parquet(f"{out_dir}/aside")
             .groupBy(F.window("tpep_pickup_datetime", "1 hour").start.alias("window_start"))
             .agg(F.count_if(F.col("route") == "late").alias("late_trips"),
                  F.count_if(F.col("route") == "future").alias("future_trips")))
    out = counted.join(aside, "window_start", "full")
    return out.select("window_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ["trips", "late_trips", "future_trips"]])


# --------------------------------------------------------------------------
# A table that holds each trip once


def trip_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct trips, written as they arrive."""
    table, checkpoint = _folders(spark, "taxi_trip_table", table_path(data_dir, "trips"))
    run_trip_table(_table_source(spark, data_dir, "trips"), table, checkpoint)
    return read_trip_table(spark, table).select(*TRIP_COLUMNS)


# --------------------------------------------------------------------------
# Aircraft that keep leaving late


def aircraft_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each third late departure in a row of an aircraft, raised as flights arrive."""
    sink, checkpoint = _folders(spark, "flights_aircraft_alerts", table_path(data_dir, "flights"))
    run_aircraft_alerts(_table_source(spark, data_dir, "flights"), sink, checkpoint)
    return read_aircraft_alerts(spark, sink)
