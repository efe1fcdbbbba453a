"""Quality states per day, and the table that holds each trip once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dunlin.operators.quality_history import daily_states, history_report, save_states
from dunlin.plans import taxi
from dunlin.session import fresh_path
from dunlin.sources.files import read_table
from dunlin.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from dunlin.streaming.core import parquet_stream
from dunlin.streaming.jobs import trip_table_job
from dunlin.streaming.trip_table import add_new_trips, read_trip_table, run_trip_table


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_equals_a_scan_of_the_range(spark, request, folder):
    data_dir, states = request.getfixturevalue(folder), fresh_path(spark, "states")
    trips = read_table(spark, data_dir, "trips")
    taxi.quality_history_job(spark, data_dir, states)
    for first, last in (("2020-01-01", "2020-12-31"), ("2020-03-05", "2020-03-07"), ("2000-01-01", "2099-01-01")):
        rows = trips.where(F.to_date("tpep_pickup_datetime").between(first, last)).toPandas()
        report = {(r["instance"], r["name"]): r["value"] for r in history_report(spark, states, first, last).collect()}
        assert len(report) == 46 and report["*", "Size"] == len(rows)
        for column in TRIP_COLUMNS:
            values = rows[column].dropna()
            assert report[column, "Completeness"] == pytest.approx(len(values) / len(rows))
            assert report[column, "ApproxCountDistinct"] == pytest.approx(values.nunique(), rel=0.05)
            if (column, "ApproxQuantile-0.5") in report and len(values):
                median = report[column, "ApproxQuantile-0.5"]
                middle, slack = len(values) / 2, max(0.01 * len(values), 1)
                assert (values == median).any()
                assert (values < median).sum() <= middle + slack and (values <= median).sum() >= middle - slack


def test_history_of_no_days_and_of_a_day_written_again(spark, sf0001):
    trips, states = read_table(spark, sf0001, "trips"), fresh_path(spark, "states")
    day = F.to_date("tpep_pickup_datetime")
    save_states(daily_states(trips, day, ["vendor_id"], ["tip_amount"]), states)
    nothing = {(r["instance"], r["name"]): r["value"] for r in history_report(spark, states, "1990-01-01", "1990-02-01").collect()}
    assert nothing == {("*", "Size"): 0, ("vendor_id", "Completeness"): None, ("vendor_id", "ApproxCountDistinct"): 0,
                       ("tip_amount", "ApproxQuantile-0.5"): None}
    before = history_report(spark, states, "2000-01-01", "2099-01-01").collect()
    save_states(daily_states(trips.where(day == "2020-02-03"), day, ["vendor_id"], ["tip_amount"]), states)
    assert history_report(spark, states, "2000-01-01", "2099-01-01").collect() == before


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_trip_table_holds_each_trip_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _same(trip_table_job(spark, data_dir), read_table(spark, data_dir, "trips").distinct())


def test_copies_in_later_batches_restarts_and_second_streams(spark, odd_dir):
    trips = read_table(spark, odd_dir, "trips")
    landing, table = fresh_path(spark, "landing"), fresh_path(spark, "table")
    first, second = fresh_path(spark, "checkpoint"), fresh_path(spark, "checkpoint")
    for wave, part in enumerate([trips.limit(200), trips, trips.limit(50)]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"wave{wave}"))
        stream = parquet_stream(spark, landing, TRIP_SCHEMA, max_files_per_trigger=1, recursive=True)
        run_trip_table(stream, table, first)
    want = trips.distinct()
    _same(read_trip_table(spark, table).select(*TRIP_COLUMNS), want)
    run_trip_table(parquet_stream(spark, landing, TRIP_SCHEMA, max_files_per_trigger=1, recursive=True), table, second)
    _same(read_trip_table(spark, table).select(*TRIP_COLUMNS), want)


def test_a_batch_run_again_replaces_its_first_attempt(spark, odd_dir):
    trips, table = read_table(spark, odd_dir, "trips"), fresh_path(spark, "table")
    add_new_trips(trips.limit(100), table, "s", 0)
    for _ in range(2):
        add_new_trips(trips, table, "s", 1)
    _same(read_trip_table(spark, table).select(*TRIP_COLUMNS), trips.distinct())
