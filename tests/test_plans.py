"""Physical plans: filters reach the scan, dimensions are broadcast, top-k avoids a
full sort, and a quality report reads its table once."""

from __future__ import annotations

import pytest

from dunlin.plans import catalog, flights, taxi
from dunlin.sources.files import read_table


@pytest.fixture(autouse=True)
def plans_from_files(spark):
    """Earlier jobs may have cached the same results; plan from the files."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_year_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(taxi.monthly_tips(read_table(spark, sf001, "trips"), strict=False))
    (scan,) = _scans(plan)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-01T00:00)" in scan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,payment_type:int,tip_amount:double>" in scan


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(flights.dashboard(read_table(spark, sf001, "flights"), read_table(spark, sf001, "airlines"),
                                   read_table(spark, sf001, "airports")))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_reliability_aggregates_before_the_join(spark, sf001):
    plan = _plan(flights.airline_reliability(read_table(spark, sf001, "flights"),
                                             read_table(spark, sf001, "airlines")))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:]


def test_top_k_takes_ordered(spark, sf001):
    plan = _plan(flights.top_aircraft(read_table(spark, sf001, "flights")))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "Exchange rangepartitioning" not in plan


def test_quality_report_reads_once(spark, sf001):
    plan = _plan(catalog.quality_report(read_table(spark, sf001, "products")))
    assert len(_scans(plan)) == 1


def test_broadcast_only_under_the_bound(spark, sf001):
    from dunlin.operators.joins import guarded_broadcast
    flights = read_table(spark, sf001, "flights").select("airline")
    airlines = read_table(spark, sf001, "airlines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = flights.join(guarded_broadcast(airlines, max_bytes=1 << 20), flights.airline == airlines.iata_code)
        large = flights.join(guarded_broadcast(airlines, max_bytes=1), flights.airline == airlines.iata_code)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
