"""Alerts from a stream equal SQL over the whole table, in any order of arrival and across restarts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from dunlin.session import fresh_path
from dunlin.sources.files import read_table
from dunlin.streaming import aircraft_alerts, jobs
from dunlin.streaming.aircraft_alerts import AIRCRAFT_ALERTS_SQL, find_alerts, read_aircraft_alerts, run_aircraft_alerts
from dunlin.streaming.core import parquet_stream
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(jobs.aircraft_alerts_job(spark, data_dir), data_dir, AIRCRAFT_ALERTS_SQL)


def test_flights_in_any_order_with_restarts(spark, sf0001):
    """Four aircraft with made-up delays; each wave holds flights of all months and repeats some."""
    schema = read_table(spark, sf0001, "flights").schema
    rng = random.Random(3)
    rows = [tuple({"year": 2023, "month": month, "day": day, "tail_number": tail, "scheduled_departure": hour * 100,
                   "departure_delay": float(rng.choice([0, 15, 40])), "cancelled": 0}.get(c) for c in schema.names)
            for tail in "ABCD" for month in (1, 2, 3, 5) for day in (1, 15, 28) for hour in (6, 12)]
    landing, sink, checkpoint = (fresh_path(spark, name) for name in ("landing", "sink", "checkpoint"))
    shuffled = rng.sample(rows, len(rows))
    for wave in range(3):
        part = shuffled[wave::3] + shuffled[:9]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/wave{wave}")
        run_aircraft_alerts(parquet_stream(spark, landing, schema, recursive=True), sink, checkpoint)
    whole = fresh_path(spark, "whole")
    os.makedirs(whole)
    spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{whole}/flights.parquet")
    found = read_aircraft_alerts(spark, sink)
    assert found.count() > 4
    check_against_sql(found, whole, AIRCRAFT_ALERTS_SQL)
    assert len(os.listdir(sink)) == 3


def test_runs_go_on_from_month_to_month():
    assert find_alerts({5: 20.0, 9: 30.0}, (1, 2)) == ({9: (30.0, 2)}, (3, 2)) == find_alerts({9: 30.0, 5: 20.0}, (1, 2))
    assert find_alerts({5: 20.0, 9: 14.0}, (3, 2)) == ({}, (0, 0))
    assert find_alerts({}, (2, 7)) == ({}, (2, 7))


def test_flights_are_handed_over_by_aircraft_and_month(monkeypatch):
    """Made-up flights in batches of three: each month of an aircraft is one row while the flights wait together."""
    flights = [("A", 1, 10, 5.0), ("B", 1, 11, 1.0), ("A", 1, 12, 20.0), ("A", 2, 90, 0.0), ("A", 1, 10, 30.0),
               ("A", 1, 10, 7.0), ("B", 1, 11, 1.0)]
    table = pa.Table.from_pylist([dict(zip(["tail_number", "month", "minute", "delay"], f)) for f in flights])

    def handed_over(rows_together):
        monkeypatch.setattr(aircraft_alerts, "ROWS_TOGETHER", rows_together)
        found = aircraft_alerts._combined(iter(table.to_batches(max_chunksize=3)))
        return sorted((r["tail_number"], r["month"], sorted(zip(r["minutes"], r["delays"])))
                      for b in found for r in b.to_pylist())

    assert handed_over(100) == [("A", 1, [(10, 5.0), (10, 30.0), (12, 20.0)]), ("A", 2, [(90, 0.0)]),
                                ("B", 1, [(11, 1.0), (11, 1.0)])]
    assert handed_over(5) == [("A", 1, [(10, 5.0), (10, 30.0), (12, 20.0)]), ("A", 2, [(90, 0.0)]),
                              ("B", 1, [(11, 1.0)]), ("B", 1, [(11, 1.0)])]
    assert list(aircraft_alerts._combined(iter([]))) == []
