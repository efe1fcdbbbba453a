"""Flight marts against their SQL statement, plus laws for the approximate ones."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.plans import flights as fl
from dunlin.sources.files import read_table
from tests.oracle import check_against_sql, duck_query

EXACT = [
    (fl.top_aircraft_job, fl.TOP_AIRCRAFT_SQL),
    (fl.top_routes_job, fl.TOP_ROUTES_SQL),
    (fl.airport_delays_job, fl.AIRPORT_DELAYS_SQL),
    (fl.dashboard_job, fl.DASHBOARD_SQL),
    (fl.airline_reliability_job, fl.AIRLINE_RELIABILITY_SQL),
    (fl.airline_delays_job, fl.AIRLINE_DELAYS_SQL),
    (fl.cancellation_reasons_job, fl.CANCELLATION_REASONS_SQL),
    (fl.route_distinct_aircraft_job, fl.ROUTE_DISTINCT_AIRCRAFT_SQL),
    (fl.country_traffic_job, fl.COUNTRY_TRAFFIC_SQL),
    (fl.weekday_profile_job, fl.WEEKDAY_PROFILE_SQL),
    (fl.monthly_on_time_job, fl.MONTHLY_ON_TIME_SQL),
    (fl.orphan_codes_job, fl.ORPHAN_CODES_SQL),
    (fl.airline_dimension_check_job, fl.AIRLINE_DIMENSION_CHECK_SQL),
    (fl.dedup_job, fl.DEDUP_SQL),
    (fl.route_delay_rank_job, fl.ROUTE_DELAY_RANK_SQL),
    (fl.delay_propagation_job, fl.DELAY_PROPAGATION_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_top_aircraft_tie_break(spark):
    rows = [("N%02d" % i, 1) for i in range(12)] + [(None, 1), ("N05", 1)]
    df = spark.createDataFrame(rows, "tail_number string, cancelled int")
    got = [r.tail_number for r in fl.top_aircraft(df).collect()]
    assert got[0] == "N05"
    assert sorted(got[1:]) == ["N00", "N01", "N02", "N03", "N04", "N06", "N07", "N08", "N09"]


def test_airport_delays_constant_and_single_rows(spark):
    df = spark.createDataFrame(
        [("P0", 1000.0, 1), ("P0", 1000.0, 2), ("P1", 1200.0, 3), ("P2", None, 1), ("P3", 999.0, 1)],
        "origin_airport string, departure_delay double, day_of_week int")
    got = {r.origin_airport: r for r in fl.airport_delays(df).collect()}
    assert set(got) == {"P0", "P1"}
    assert got["P0"].corr_delay2day_of_week is None
    assert got["P1"].corr_delay2day_of_week is None


def test_reliability_double_subtraction_and_shared_names(spark):
    flights = spark.createDataFrame(
        [("A1", 1, 1, 100, 10.0, "A"), ("A2", 0, 0, 200, 20.0, None), ("A9", 0, 0, 1, 1.0, None)],
        "airline string, cancelled int, diverted int, distance int, air_time double, cancellation_reason string")
    airlines = spark.createDataFrame([("A1", "Same"), ("A2", "Same"), ("A2", "Same")],
                                     "iata_code string, airline string")
    row = fl.airline_reliability(flights, airlines).collect()[0]
    assert row.airline_name == "Same"
    # rows: A1 once + A2 twice = 3; cancelled 1, diverted 1 -> 3 - 1 - 1
    assert row.correct_count == 1
    assert row.avg_distance == pytest.approx((100 + 200 + 200) / 3)
    assert row.airline_issue_count == 1


def test_approx_distinct_within_bound(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    exact = {r.airline: r.n for r in flights.groupBy("airline").agg(F.count_distinct("tail_number").alias("n")).collect()}
    for r in fl.approx_distinct_aircraft_job(spark, sf001).collect():
        assert abs(r.approx_aircraft - exact[r.airline]) <= 0.05 * exact[r.airline]


def test_delay_quantiles_rank_bound(spark, sf001):
    frame = duck_query(sf001, "SELECT origin_airport, departure_delay FROM flights WHERE departure_delay IS NOT NULL")
    groups = {k: sorted(v) for k, v in frame.groupby("origin_airport")["departure_delay"]}
    for r in fl.delay_quantiles_job(spark, sf001).collect():
        values = groups[r.origin_airport]
        n = len(values)
        assert r.flights == n
        assert r.p50_delay <= r.p95_delay
        for q, v in ((0.5, r.p50_delay), (0.95, r.p95_delay)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of value v lies within 1% of n of the exact rank q*n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _bfs_pairs(edges):
    graph = {}
    for a, b in edges:
        if a != b:
            graph.setdefault(a, set()).add(b)
    out = {}
    for start in graph:
        seen = {start: 0}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for node, d in seen.items():
            if node != start:
                out[(start, node)] = d
    return out


def test_min_hops_small_graph(spark):
    edges = [("A", "B", 0), ("B", "C", 0), ("C", "A", 0), ("C", "D", 0), ("A", "A", 0), ("D", "E", 1), ("B", "B", 0)]
    df = spark.createDataFrame(edges, "origin_airport string, destination_airport string, cancelled int")
    got = {(r.from_airport, r.to_airport): r.hops for r in fl.min_hops(df).collect()}
    assert got == _bfs_pairs([(a, b) for a, b, c in edges if c == 0])


def test_min_hops_matches_bfs(spark, sf001):
    frame = duck_query(sf001, "SELECT DISTINCT origin_airport, destination_airport FROM flights WHERE cancelled = 0")
    want = _bfs_pairs(list(frame.itertuples(index=False, name=None)))
    got = {(r.from_airport, r.to_airport): r.hops for r in fl.min_hops_job(spark, sf001).collect()}
    assert got == want


def test_weekday_extract(spark, sf001):
    monday = dt.date(2027, 1, 4)
    got = fl.weekday_extract_job(spark, sf001, monday)
    check_against_sql(got, sf001, fl.weekday_extract_sql(monday))
    assert fl.weekday_extract_job(spark, sf001, dt.date(2027, 1, 10)).count() == 0


def test_quality_report(spark, sf001):
    report = {(r.instance, r.name): r.value for r in fl.quality_report_job(spark, sf001).collect()}
    assert len(report) == 22
    n = duck_query(sf001, "SELECT count(*) AS n FROM flights")["n"][0]
    assert report[("*", "Size")] == n
    both = duck_query(sf001, "SELECT count(*) AS n FROM flights WHERE cancelled = 1 AND diverted = 1")["n"][0]
    assert report[("cancelled = 1 AND diverted = 1", "Compliance")] == pytest.approx(both / n)


def test_marts_append(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    fl.top_aircraft_job(spark, sf0001, out).count()
    fl.top_aircraft_job(spark, sf0001, out).count()
    assert spark.read.parquet(out).count() == 2 * fl.top_aircraft_job(spark, sf0001, os.path.join(scratch, "b")).count()


def _flight(**values):
    """A made-up flight with the given values; everything else is fixed."""
    return {"year": 2023, "month": 1, "day": 1, "day_of_week": 7, "airline": "AA", "flight_number": 1,
            "tail_number": "N1", "origin_airport": "A", "destination_airport": "B", "scheduled_departure": 600,
            "departure_delay": 0.0, "air_time": 60.0, "distance": 100, "diverted": 0, "cancelled": 0,
            "cancellation_reason": None} | values


def test_delay_propagation_rules(spark, sf001):
    rows = [
        _flight(departure_delay=20.0), _flight(departure_delay=20.0),              # a repeated row counts once
        _flight(departure_delay=5.0, airline="BB"),                                # same time: the larger delay counts
        _flight(scheduled_departure=900, departure_delay=15.0, airline="BB"),      # late after late
        _flight(scheduled_departure=1200, departure_delay=14.0),                   # punctual after late
        _flight(scheduled_departure=1500, departure_delay=40.0),                   # late after punctual
        _flight(scheduled_departure=1600, departure_delay=None), _flight(scheduled_departure=1700, cancelled=1),
        _flight(day=2, departure_delay=99.0),                                      # first of its day
        _flight(tail_number=None, scheduled_departure=700),
    ]
    schema = read_table(spark, sf001, "flights").schema
    df = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    got = {r.airline: tuple(r)[1:] for r in fl.delay_propagation(df).collect()}
    assert got == {"BB": (1, 1, 1, 0, 1.0, None), "AA": (2, 1, 0, 1, 0.0, 1.0)}


def _solved_importance(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """The same importance from a dense system of equations."""
    nodes = sorted({a for pair in counts for a in pair})
    at, n = {a: i for i, a in enumerate(nodes)}, len(nodes)
    flow = np.zeros((n, n))
    for (a, b), c in counts.items():
        flow[at[b], at[a]] = c
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return dict(zip(nodes, solved))


def test_airport_importance_solves_its_equation(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    small = spark.createDataFrame([("A", "B", 0), ("A", "B", 0), ("A", "C", 0), ("C", "C", 0), ("D", "A", 0),
                                   ("A", "E", 1)], "origin_airport string, destination_airport string, cancelled int")
    for df in (small, flights):
        pairs = Counter((r[0], r[1]) for r in df.where("cancelled = 0")
                        .select("origin_airport", "destination_airport").collect())
        want, got = _solved_importance(pairs), fl.airport_importance(df).collect()
        assert {r.airport for r in got} == set(want)
        assert all(r.importance == pytest.approx(want[r.airport], rel=1e-4) for r in got)
        assert sum(r.departures for r in got) == sum(r.arrivals for r in got) == sum(pairs.values())
    assert fl.airport_importance(flights.limit(0)).count() == 0
