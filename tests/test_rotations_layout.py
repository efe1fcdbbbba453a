"""Rotation patterns against a count of every subsequence; the fact's files against the rows they hold."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dunlin.operators.layout import write_two_way
from dunlin.plans import fact_layout, rotations
from dunlin.session import fresh_path
from dunlin.sources.files import read_table


def every_pattern(flights: list, percent: int) -> dict[str, int]:
    weeks: dict = {}
    for f in set(flights):
        if f.cancelled == 0 and f.tail_number is not None:
            day = dt.date(f.year, f.month, f.day)
            weeks.setdefault((f.tail_number, day - dt.timedelta(day.weekday())), []).append(
                (day, f.scheduled_departure, f.origin_airport))
    counts = Counter(">".join(pattern) for legs in weeks.values() for n in (3, 4, 5)
                     for pattern in set(itertools.combinations([leg[2] for leg in sorted(legs)], n)))
    return {pattern: n for pattern, n in counts.items() if 100 * n >= percent * len(weeks)}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_patterns_equal_a_count_of_all(spark, request, folder):
    flights = read_table(spark, request.getfixturevalue(folder), "flights")
    found = rotations.rotation_patterns(flights).collect()
    assert {r.pattern: r.weeks for r in found} == every_pattern(flights.collect(), 1)
    assert all(r.legs == r.pattern.count(">") + 1 for r in found)


def test_pattern_at_the_bound(spark, sf0001):
    """7 of 100 made-up aircraft fly the same three legs, which is exactly 7%."""
    schema = read_table(spark, sf0001, "flights").schema
    rows = [tuple({"year": 2023, "month": 1, "day": 2 + leg, "tail_number": str(tail), "scheduled_departure": 900,
                   "origin_airport": "ABC"[leg], "cancelled": 0}.get(c) for c in schema.names)
            for tail in range(100) for leg in (range(3) if tail < 7 else [0])]
    flights = spark.createDataFrame(rows, schema)
    assert list(map(tuple, rotations.rotation_patterns(flights, 7).collect())) == [("A>B>C", 3, 7, 0.07)]
    assert rotations.rotation_patterns(flights, 8).count() == 0
    assert rotations.rotation_patterns(flights.limit(0)).count() == 0


def test_fact_keeps_every_trip_and_both_filters_skip_files(spark, sf001):
    path, trips = fresh_path(spark, "fact"), read_table(spark, sf001, "trips")
    files = fact_layout.fact_layout_job(spark, sf001, path).collect()
    fact = spark.read.parquet(path)
    assert fact.schema == trips.schema
    assert fact.exceptAll(trips).count() == 0 and trips.exceptAll(fact).count() == 0
    total = sum(f.trips for f in files)
    assert total == trips.count() and len(files) >= 64 and max(f.trips for f in files) <= total / 20
    by_day = trips.groupBy(F.to_date("tpep_pickup_datetime")).count().collect()
    by_zone = trips.groupBy("pulocation_id").count().collect()
    read_by_day = sum(n * sum(f.first_pickup.date() <= day <= f.last_pickup.date() for f in files) for day, n in by_day)
    read_by_zone = sum(n * sum(f.min_zone <= zone <= f.max_zone for f in files) for zone, n in by_zone)
    assert max(read_by_day, read_by_zone) < total * len(files) / 6


@pytest.mark.parametrize("rows", [[], [(1, 1)], [(7, 7)] * 3000, [(None, k % 5) for k in range(1000)]])
def test_few_and_equal_rows(spark, rows):
    path, df = fresh_path(spark, "layout"), spark.createDataFrame(rows, "a int, b int")
    write_two_way(df, path, "a", F.col("b"), least_files=10)
    written = spark.read.parquet(path)
    assert sorted(map(str, written.collect())) == sorted(map(str, df.collect()))
    sizes = [r["count"] for r in written.groupBy(F.col("_metadata.file_name")).count().collect()]
    assert all(size <= 2 * -(-len(rows) // 10) for size in sizes)
