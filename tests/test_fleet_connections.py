"""Connections, trips under way and breaks in demand, against SQL and exhaustive searches on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from dunlin.operators.intervals import most_at_once
from dunlin.plans import connections, fleet
from dunlin.sources.files import read_table
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(connections.connections_job, connections.CONNECTIONS_SQL),
                                      (fleet.trips_under_way_job, fleet.TRIPS_UNDER_WAY_SQL)])
def test_equals_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def made_up_flight(day, time, a, b, minutes, **other):
    return {"year": 2023, "month": 1, "day": day, "day_of_week": 1, "airline": "X", "flight_number": 1,
            "origin_airport": a, "destination_airport": b, "scheduled_departure": time, "air_time": minutes,
            "distance": 1, "diverted": 0, "cancelled": 0} | other


def connections_among(spark, folder, flights):
    schema = read_table(spark, folder, "flights").schema
    rows = [tuple(flight.get(c) for c in schema.names) for flight in flights]
    return sorted(map(tuple, connections.connections(spark.createDataFrame(rows, schema)).collect()))


def test_connections_between_made_up_flights(spark, sf0001):
    flight = made_up_flight
    rows = [flight(1, 2300, "A", "B", 60.0), flight(1, 2300, "A", "B", 60.0),  # a repeated row
            flight(2, 45, "B", "C", 30.0), flight(2, 300, "B", "C", 20.0), flight(2, 44, "B", "D", 30.0),
            flight(2, 301, "B", "D", 30.0), flight(2, 100, "B", "A", 30.0), flight(2, 100, "B", "C", 30.0, cancelled=1),
            flight(2, 200, "C", "D", None)]
    assert connections_among(spark, sf0001, rows) == [("A", "C", 2, 1, 135.0)]


def test_connections_in_a_crowded_minute_and_with_missing_values(spark, sf0001):
    """Made-up flights: three that land and two that leave at the same minute, among rows that lack a value."""
    flight = made_up_flight
    rows = [*[flight(1, 900, "A", "B", 60.0, flight_number=n) for n in (1, 2, None)],
            flight(1, 1100, "B", "C", 30.0), flight(1, 1100, "B", "C", 25.0), flight(1, 1100, None, "C", 30.0),
            flight(1, 1100, "B", None, 30.0), flight(1, None, "B", "D", 30.0), flight(None, 1100, "B", "D", 30.0),
            flight(1, 1100, "B", "D", 30.0, cancelled=None), flight(1, 1100, "B", "D", 30.0, diverted=None)]
    assert connections_among(spark, sf0001, rows) == [("A", "C", 6, 1, 145.0)]
    assert connections_among(spark, sf0001, []) == []


def test_repeated_flights_are_removed_once_for_both_sides(spark, sf001):
    """Columns that only tell rows apart are gone before the join reads the flights."""
    plan = connections.connections(read_table(spark, sf001, "flights"))._jdf.queryExecution().optimizedPlan().toString()
    assert "air_time" in plan and "tail_number" not in plan and "flight_number" not in plan


def test_slots_pair_only_neighbours_in_time(spark, sf001):
    """The join reads every arrival in the few slots it touches, not with all departures of its airport."""
    text = connections.connections(read_table(spark, sf001, "flights"))._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in text.splitlines() if "Join Inner" in line)
    assert "_slot" in join and "via" in join


def test_flights_are_never_broadcast(spark, sf0001):
    """Not even those of a small table, whose size says little about the rows that its slots make."""
    plan = connections.connections_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_most_at_once_across_midnight(spark):
    at = dt.datetime
    rows = [(1, at(2020, 1, 1, 23), at(2020, 1, 3)), (1, at(2020, 1, 1, 23, 30), at(2020, 1, 2, 0, 0)),
            (1, at(2020, 1, 2, 5), at(2020, 1, 2, 6)), (1, at(2020, 1, 2, 6), at(2020, 1, 2, 7)),
            (2, at(2020, 1, 2), at(2020, 1, 2))]
    found = most_at_once(spark.createDataFrame(rows, "zone int, a timestamp_ntz, b timestamp_ntz"), "zone", "a", "b")
    assert sorted(map(tuple, found.collect())) == [
        (1, dt.date(2020, 1, 1), 2, at(2020, 1, 1, 23, 30)), (1, dt.date(2020, 1, 2), 2, at(2020, 1, 2, 5))]


def test_most_at_once_in_a_crowded_instant_and_with_missing_values(spark):
    """Made-up intervals: at nine, two end as three begin; intervals without a time are never open."""
    def at(hour):
        return dt.datetime(2020, 1, 1, hour)
    rows = [*[(1, at(8), at(9))] * 2, *[(1, at(9), at(10))] * 3, (1, None, at(10)), (1, at(9), None), (1, at(10), at(9)),
            (None, at(5), at(7)), (None, at(6), at(8)), (3, None, None)]
    found = most_at_once(spark.createDataFrame(rows, "zone int, a timestamp_ntz, b timestamp_ntz"), "zone", "a", "b")
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, dt.date(2020, 1, 1), 3, at(9)), (None, dt.date(2020, 1, 1), 2, at(6))]
    assert most_at_once(spark.createDataFrame([], "zone int, a timestamp_ntz, b timestamp_ntz"), "zone", "a", "b").count() == 0


def test_trips_are_shuffled_once_to_be_swept(spark, sf001):
    """One shuffle removes repeated trips, the other brings those of a zone and day together."""
    plan = fleet.trips_under_way_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def exhaustive_cut(series: np.ndarray, least: int) -> list[int]:
    days, found = len(series), []
    noise = np.mean(np.diff(series.astype(float))**2) / 2
    for breaks in range(days // least):
        for inner in itertools.combinations(range(least, days), breaks):
            edges = [0, *inner, days]
            if min(np.diff(edges)) >= least or not breaks:
                error = sum(((series[a:b] - series[a:b].mean())**2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(error + 3 * noise * math.log(days) * breaks, 6), breaks, edges[:-1]))
    return min(found)[2]


def test_breaks_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(40):
        levels = [rng.choice([0, 3, 20]) for _ in range(4)]
        series = np.array([levels[k // 6] + rng.randrange(4) for k in range(24)])
        assert fleet.lasting_changes(series, 4) == exhaustive_cut(series, 4)
        assert fleet.lasting_changes(series * 7, 4) == fleet.lasting_changes(series, 4)
    assert fleet.lasting_changes(np.full(366, 9)) == [0]
    planted = np.r_[np.full(100, 50), np.full(60, 5), np.full(206, 30)] + np.arange(366) % 3
    assert fleet.lasting_changes(planted) == [0, 100, 160]


def test_demand_breaks_cover_the_year(spark, sf001):
    rows = fleet.demand_breaks(read_table(spark, sf001, "trips")).toPandas().sort_values(["pulocation_id", "first_day"])
    for _, zone in rows.groupby("pulocation_id"):
        assert zone.first_day.iloc[0] == dt.date(2020, 1, 1) and zone.last_day.iloc[-1] == dt.date(2020, 12, 31)
        gaps = [b - a for a, b in zip(zone.last_day, zone.first_day[1:])]
        assert all(gap.days == 1 for gap in gaps)
