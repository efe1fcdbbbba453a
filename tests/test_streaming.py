"""Streams equal the same job in batch, including across restarts with files arriving in waves."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dunlin.ml import bots
from dunlin.plans import taxi
from dunlin.session import fresh_path
from dunlin.sources import trip_csv
from dunlin.sources.files import read_table
from dunlin.streaming import jobs
from dunlin.streaming.core import latest_groups, parquet_stream, table_schema


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_airline_counts_stream_equals_batch_and_restart(spark, sf001):
    first = jobs.airline_counts_job(spark, sf001).collect()
    again = jobs.airline_counts_job(spark, sf001)
    _same(jobs.airline_counts(read_table(spark, sf001, "flights")), again)
    assert sorted(first) == sorted(again.collect())


def test_monthly_tips_stream_equals_batch(spark, sf001):
    stream = jobs.monthly_tips_job(spark, sf001)
    batch = taxi.monthly_tips(read_table(spark, sf001, "trips"), strict=False)
    got = {(r.month, r.payment_type): r.tip_average_amount for r in stream.collect()}
    want = {(r.month, r.payment_type): r.tip_average_amount for r in batch.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_zone_hourly_stream_equals_batch(spark, odd_dir):
    stream = jobs.zone_hourly_job(spark, odd_dir)
    trips = read_table(spark, odd_dir, "trips")
    batch = trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("window_start"),
                          "pulocation_id").agg(F.count(F.lit(1)).alias("trips"))
    _same(stream, batch)


def _write_wave(spark, df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_aggregate_stream_resumes_across_waves(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    landing, sink, ck = fresh_path(spark, "l"), fresh_path(spark, "s"), fresh_path(spark, "c")
    a, b, c = flights.randomSplit([1.0, 1.0, 1.0], 1)
    schema = table_schema(spark, os.path.join(sf001, "flights.parquet"))
    for i, part in enumerate([a, b, c]):
        _write_wave(spark, part, landing, f"w{i}")
        stream = parquet_stream(spark, landing, schema, max_files_per_trigger=1, recursive=True)
        jobs.run_airline_counts(stream, sink, ck)
    _same(latest_groups(spark, sink, ["airline"]), jobs.airline_counts(a.unionByName(b).unionByName(c)))


def test_late_trips_routed_aside(spark):
    landing, out, ck = fresh_path(spark, "l"), fresh_path(spark, "o"), fresh_path(spark, "c")
    schema = "tpep_pickup_datetime timestamp_ntz, pulocation_id int"
    # Pickups made up for the test, arriving in four waves.
    waves = [
        [(dt.datetime(2020, 1, 1, 10, 5), 1), (dt.datetime(2020, 1, 1, 12, 0), 1)],
        [(dt.datetime(2020, 1, 1, 13, 0), 2), (dt.datetime(2020, 1, 1, 4, 0), 2),    # 04:00 is > 6 h late
         (dt.datetime(2088, 1, 1, 0, 0), 9)],                                        # impossible, set aside
        [(dt.datetime(2020, 1, 1, 7, 30), 3)],                                       # within 6 h of 13:00
        [(dt.datetime(2020, 1, 2, 9, 0), 4)],                                        # closes the 1 Jan windows
    ]
    for i, rows in enumerate(waves):
        _write_wave(spark, spark.createDataFrame(rows, schema), landing, f"w{i}")
        stream = parquet_stream(spark, landing, spark.createDataFrame([], schema).schema,
                                max_files_per_trigger=1, recursive=True)
        jobs.run_late_trips(stream, out, ck, "6 hours", horizon=dt.datetime(2030, 1, 1))
    got = {r.window_start: (r.trips, r.late_trips, r.future_trips) for r in jobs.read_late_trips(spark, out).collect()}
    assert got[dt.datetime(2020, 1, 1, 4)] == (0, 1, 0)
    assert got[dt.datetime(2020, 1, 1, 7)] == (1, 0, 0)
    assert got[dt.datetime(2088, 1, 1, 0)] == (0, 0, 1)
    assert sum(t for t, _, _ in got.values()) == 5
    # the 1 January windows were finalised and left the open state
    counts = spark.read.schema(jobs.COUNTS_SCHEMA).parquet(f"{out}/counts")
    final = counts.where("state = 'final'").collect()
    assert {r.window_start.date() for r in final} == {dt.date(2020, 1, 1)}
    still_open = jobs.open_windows(spark, out, 1 << 30).collect()
    assert [r.window_start for r in still_open] == [dt.datetime(2020, 1, 2, 9)]


def test_ingest_stream_equals_batch(spark, sf001, scratch):
    records = read_table(spark, sf001, "trip_records").collect()
    files = {}
    for r in records:
        files.setdefault(r.file_name, []).append((r.line_number, r.line))
    table_dir, ck = fresh_path(spark, "t"), fresh_path(spark, "c")
    names = sorted(files)
    for wave in (names[: len(names) // 2], names[len(names) // 2:]):
        for name in wave:
            with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
                out.write("\n".join(line for _, line in sorted(files[name])) + "\n")
        jobs.run_trip_ingest(jobs.arriving_lines(spark, scratch, 2), table_dir, ck)
    typed, _ = trip_csv.ingest(read_table(spark, sf001, "trip_records"))
    _same(jobs.read_ingested(spark, table_dir), typed)


def test_session_scoring_stream_equals_batch(spark, sf0001):
    path = fresh_path(spark, "bots-small")
    bots.train(spark, read_table(spark, sf0001, "sessions"), path, grid={"maxDepth": [2, 5], "maxBins": [10]})
    stream = jobs.session_scoring_job(spark, sf0001, path)
    batch = bots.predict_job(spark, sf0001, path, fresh_path(spark, "p"))
    _same(stream, batch)
    assert jobs.session_scoring_job(spark, sf0001, path).count() == batch.count()
