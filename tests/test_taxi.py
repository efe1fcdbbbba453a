"""Taxi reports against their SQL statement; laws for sampling and approximations."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dunlin.plans import taxi
from dunlin.session import fresh_path
from dunlin.sources import warehouse
from dunlin.sources.files import read_table, table_path
from tests.oracle import check_against_sql, duck_query

EXACT = [
    (taxi.monthly_tips_job, taxi.MONTHLY_TIPS_SQL),
    (taxi.tip_map_records_job, taxi.TIP_MAP_RECORDS_SQL),
    (taxi.tip_report_rejects_job, taxi.TIP_REPORT_REJECTS_SQL),
    (taxi.trips_by_payment_job, taxi.TRIPS_BY_PAYMENT_SQL),
    (taxi.payment_mix_by_zone_job, taxi.PAYMENT_MIX_BY_ZONE_SQL),
    (taxi.daily_revenue_job, taxi.DAILY_REVENUE_SQL),
    (taxi.tip_rate_by_month_job, taxi.TIP_RATE_BY_MONTH_SQL),
    (taxi.trip_duration_stats_job, taxi.TRIP_DURATION_STATS_SQL),
    (taxi.hourly_demand_job, taxi.HOURLY_DEMAND_SQL),
    (taxi.zone_pickups_job, taxi.ZONE_PICKUPS_SQL),
    (taxi.zone_routes_job, taxi.ZONE_ROUTES_SQL),
    (taxi.vendor_monthly_job, taxi.VENDOR_MONTHLY_SQL),
    (taxi.rate_code_stats_job, taxi.RATE_CODE_STATS_SQL),
    (taxi.trip_dedup_job, taxi.TRIP_DEDUP_SQL),
    (taxi.quality_report_job, taxi.QUALITY_REPORT_SQL),
    (taxi.warehouse_load_job, taxi.WAREHOUSE_LOAD_SQL),
    (taxi.partition_reload_job, taxi.PARTITION_RELOAD_SQL),
    (taxi.zone_monthly_trend_job, taxi.ZONE_MONTHLY_TREND_SQL),
    (taxi.daily_anomalies_job, taxi.DAILY_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", [(taxi.revenue_by_payment_job, taxi.REVENUE_BY_PAYMENT_SQL),
                                     (taxi.revenue_by_payment_day_job, taxi.REVENUE_BY_PAYMENT_DAY_SQL)])
def test_revenue_in_order(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql, rel=1e-9, ordered=True)


def test_instant_is_narrower_than_day(spark, sf001):
    instant = {r.name: r.total_sum_amount for r in taxi.revenue_by_payment_job(spark, sf001).collect()}
    whole = {r.name: r.total_sum_amount for r in taxi.revenue_by_payment_day_job(spark, sf001).collect()}
    assert set(instant) <= set(whole)
    assert sum(1 for _ in whole) >= 1


def test_strict_tip_report_fails_on_unknown_code(spark):
    rows = [(dt.datetime(2020, 3, 1, 10), 1, 2.0), (dt.datetime(2020, 3, 2, 10), 7, 1.0)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, payment_type int, tip_amount double")
    with pytest.raises(Exception, match="unknown payment code"):
        taxi.monthly_tips(df, strict=True).collect()
    lenient = taxi.monthly_tips(df, strict=False).collect()
    assert [(r.month, r.payment_type, r.tip_average_amount) for r in lenient] == [("2020-3", "Credit card", 2.0)]


def test_tip_report_csv_header(spark, sf0001, scratch):
    out = os.path.join(scratch, "report")
    taxi.monthly_tips_job(spark, sf0001, out).count()
    text = spark.read.text(out).collect()
    assert text[0].value == "Month,Payment type,Tip average amount"


def test_fare_quantiles_rank_bound(spark, sf001):
    frame = duck_query(sf001, "SELECT payment_type, fare_amount FROM trips WHERE payment_type BETWEEN 1 AND 6")
    names = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
    groups = {names[k]: sorted(v) for k, v in frame.groupby("payment_type")["fare_amount"]}
    for r in taxi.fare_quantiles_job(spark, sf001).collect():
        values = groups[r.name]
        n = len(values)
        assert r.trips == n and r.p50_fare <= r.p90_fare
        for q, v in ((0.5, r.p50_fare), (0.9, r.p90_fare)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_dropoffs_within_bound(spark, sf001):
    exact = {r.pulocation_id: r.n for r in read_table(spark, sf001, "trips").groupBy("pulocation_id")
             .agg(F.count_distinct("dolocation_id").alias("n")).collect()}
    for r in taxi.approx_distinct_dropoffs_job(spark, sf001).collect():
        assert abs(r.approx_dropoff_zones - exact[r.pulocation_id]) <= 0.05 * exact[r.pulocation_id]


def test_sample_laws(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    n = trips.count()
    a = taxi.trip_sample_job(spark, sf001, 0.01, 42)
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    # the same sample when the file is split into many more tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = taxi.trip_sample_job(spark, sf001, 0.01, 42).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    other = taxi.trip_sample_job(spark, sf001, 0.01, 7).collect()
    assert sorted(map(tuple, rows), key=repr) != sorted(map(tuple, other), key=repr)
    # a sub-multiset of trips
    joined = a.exceptAll(trips)
    assert joined.count() == 0


def test_warehouse_append_then_replace(spark, sf001):
    database = "taxi_test_modes"
    location = fresh_path(spark, "wh")
    path = table_path(sf001, "trips")
    once = taxi.warehouse_load(spark, path, database, location, "2020-01-01").count()
    twice = taxi.warehouse_load(spark, path, database, location, "2020-01-01").count()
    assert twice == 2 * once
    replaced = taxi.warehouse_load(spark, path, database, location, "2020-01-01", mode="replace").count()
    assert replaced == once
    tables = {t.name for t in spark.catalog.listTables(database)}
    assert {"dim_vendor", "rates", "payment", "trip_part", "trips_raw"} <= tables


def test_reload_leaves_other_days(spark, sf001):
    database = "taxi_test_reload"
    location = fresh_path(spark, "wh")
    path = table_path(sf001, "trips")
    taxi.partition_reload(spark, path, database, location, ["2020-01-05"])
    before = spark.table(f"{database}.trip_part").where("dt = DATE'2020-01-05'").count()
    taxi.partition_reload(spark, path, database, location, ["2020-01-06", "2020-01-06"])
    after = spark.table(f"{database}.trip_part").groupBy("dt").count().collect()
    counts = {r.dt: r["count"] for r in after}
    assert counts[dt.date(2020, 1, 5)] == before
    assert set(counts) == {dt.date(2020, 1, 5), dt.date(2020, 1, 6)}


def test_reload_again_after_trips_changed(spark, sf001):
    from dunlin.sources import warehouse
    database, location = "taxi_again_" + fresh_path(spark, "x")[-8:], fresh_path(spark, "wh")
    days = ["2020-01-05", "2020-01-06", "2020-01-05"]
    once = taxi.partition_reload(spark, table_path(sf001, "trips"), database, location, days).collect()
    again = taxi.partition_reload(spark, table_path(sf001, "trips"), database, location, days)
    assert once and sorted(map(str, again.collect())) == sorted(map(str, once))

    fewer = fresh_path(spark, "trips")
    read_table(spark, sf001, "trips").where("CAST(tpep_pickup_datetime AS DATE) <> DATE'2020-01-06'") \
        .write.parquet(fewer)
    raw = warehouse.register_raw_trips(spark, database, fewer, table="fewer_trips")
    warehouse.reload_days(spark, f"{database}.{warehouse.FACT_TABLE}", raw, ["2020-01-06"])
    left = spark.table(f"{database}.{warehouse.FACT_TABLE}")
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in once if r.dt == dt.date(2020, 1, 5))


@pytest.mark.parametrize("job,sql", [(taxi.hourly_demand_job, taxi.HOURLY_DEMAND_SQL),
                                     (taxi.trip_duration_stats_job, taxi.TRIP_DURATION_STATS_SQL),
                                     (taxi.revenue_by_payment_day_job, taxi.REVENUE_BY_PAYMENT_DAY_SQL),
                                     (taxi.monthly_tips_job, taxi.MONTHLY_TIPS_SQL)])
def test_results_do_not_depend_on_session_zone(spark, sf001, job, sql):
    # A zone with daylight-saving changes; trip timestamps carry no zone.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check_against_sql(job(spark, sf001), sf001, sql, rel=1e-9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_on_the_fact_prune_partitions(spark, sf001):
    database = "taxi_prune_" + fresh_path(spark, "x")[-8:]
    location = fresh_path(spark, "wh")
    fact = taxi.partition_reload(spark, table_path(sf001, "trips"), database, location,
                                 ["2021-01-18", "2021-01-19", "2021-01-20"])
    on_fact = taxi.revenue_by_payment(fact, "2021-01-19", whole_day=True)
    on_trips = taxi.revenue_by_payment(read_table(spark, sf001, "trips"), "2021-01-19", whole_day=True)
    assert sorted(on_fact.collect()) == sorted(on_trips.collect())
    plan = on_fact._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [" in s and "dt#" in s.split("PartitionFilters: [")[1] for s in scans)


def test_padded_month_labels(spark, sf0001):
    rows = taxi.monthly_tips(read_table(spark, sf0001, "trips"), strict=False, pad_month=True).collect()
    assert rows and all(len(r.month) == 7 and r.month[4] == "-" for r in rows)


def test_warehouse_sql_reports(spark, sf001):
    from dunlin.sources import warehouse
    database = "taxi_sql_" + fresh_path(spark, "x")[-8:]
    location = fresh_path(spark, "wh")
    days = ["2021-01-19", "2021-01-20"]
    fact = taxi.partition_reload(spark, table_path(sf001, "trips"), database, location, days)
    warehouse.load_dimensions(spark, database)
    for whole_day in (False, True):
        by_sql = spark.sql(warehouse.revenue_by_payment_sql(database, "2021-01-19", whole_day))
        by_frame = taxi.revenue_by_payment(fact, "2021-01-19", whole_day).collect()
        got = by_sql.collect()
        assert [r.name for r in got] == [r.name for r in by_frame]
        assert [r.total_sum_amount for r in got] == pytest.approx([r.total_sum_amount for r in by_frame], rel=1e-9)
        plan = by_sql._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    counts = spark.sql(warehouse.trips_by_payment_sql(database)).collect()
    assert counts == taxi.trips_by_payment(fact).collect()


def test_warehouse_dimensions_hold_the_code_lists(spark):
    database = "dims_" + uuid.uuid4().hex[:8]
    warehouse.create_database(spark, database, fresh_path(spark, database))
    warehouse.load_dimensions(spark, database)
    got = {tuple(r) for r in warehouse.dimension_rows(spark, database).collect()}
    assert got == {
        ("dim_vendor", 1, "Creative Mobile Technologies"), ("dim_vendor", 2, "VeriFone Inc"),
        ("rates", 1, "Standard rate"), ("rates", 2, "JFK"), ("rates", 3, "Newark"),
        ("rates", 4, "Nassau or Westchester"), ("rates", 5, "Negotiated fare"), ("rates", 6, "Group ride"),
        ("payment", 1, "Credit card"), ("payment", 2, "Cash"), ("payment", 3, "No charge"),
        ("payment", 4, "Dispute"), ("payment", 5, "Unknown"), ("payment", 6, "Voided trip")}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_week(spark, data_root, folder):
    trips = read_table(spark, os.path.join(data_root, folder), "trips")
    rows = taxi.zone_demand_forecast(trips).collect()
    zones = trips.where("tpep_pickup_datetime < '2020-12-01'").select("pulocation_id").distinct().count()
    assert len(rows) == 31 * zones
    assert all(r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.trips) ** 2 for r in rows) < sum((r.naive_trips - r.trips) ** 2 for r in rows)


def test_forecast_ignores_the_month_itself(spark):
    # Pickups made up for the test: zone 1 every day of November, zone 2 once long ago, zone 3 only in December.
    days = [(dt.datetime(2020, 11, d, 9), 1) for d in range(1, 31) for _ in range(1 + (d == 30))]
    rows = days + [(dt.datetime(2008, 12, 31, 23), 2), (dt.datetime(2020, 12, 7), 3), (dt.datetime(2020, 12, 7), 1)]
    schema = "tpep_pickup_datetime timestamp_ntz, pulocation_id int"

    def forecast(data):
        return {(r.pulocation_id, r.day.day): r for r in
                taxi.zone_demand_forecast(spark.createDataFrame(data, schema)).collect()}

    got, without = forecast(rows), forecast(rows[:-2])
    assert {zone for zone, _ in got} == {1, 2} and len(got) == 62
    assert {k: r.forecast for k, r in got.items()} == {k: r.forecast for k, r in without.items()}
    assert (got[1, 7].trips, got[1, 7].naive_trips, got[1, 8].trips, got[1, 8].naive_trips) == (1, 2, 0, 1)
    assert (got[2, 7].trips, got[2, 7].naive_trips, got[2, 7].forecast) == (0, 0, 0.0)
