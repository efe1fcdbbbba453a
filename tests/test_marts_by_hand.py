"""Marts over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from dunlin.plans import flights, taxi
from dunlin.sources.schemas import TRIP_SCHEMA


def rows_of(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def made_up_trips(spark, *rows: dict):
    return spark.createDataFrame([tuple(row.get(c) for c in TRIP_SCHEMA.names) for row in rows], TRIP_SCHEMA)


def test_country_traffic(spark):
    airports = spark.createDataFrame([("A", "NO"), ("B", "NO"), ("C", "SE"), ("D", None)], "iata_code string, country string")
    made_up = spark.createDataFrame(
        [("A", "C", 0, 100), ("B", "C", 1, 200), ("B", "C", 0, None), ("C", "A", 0, 50), ("A", "?", 0, 9), ("D", "D", 1, None)],
        "origin_airport string, destination_airport string, cancelled int, distance int")
    assert rows_of(flights.country_traffic(made_up, airports)) == {
        ("NO", "SE", 3, 1, 150.0), ("SE", "NO", 1, 0, 50.0), (None, None, 1, 1, None)}


def test_weekday_profile(spark):
    made_up = spark.createDataFrame([(1, 0, 10.0, 60.0), (1, 1, None, None), (1, 0, -4.0, None), (7, 1, None, None)],
                                    "day_of_week int, cancelled int, departure_delay double, air_time double")
    assert rows_of(flights.weekday_profile(made_up)) == {(1, 3, 1, 3.0, 60.0), (7, 1, 1, None, None)}


def test_payment_mix_by_zone(spark):
    trips = made_up_trips(spark, *[{"pulocation_id": zone, "payment_type": code} for zone, code in [
        (1, 1), (1, 1), (1, 2), (1, 4), (1, None), (2, None), (3, 0)]])
    assert rows_of(taxi.payment_mix_by_zone(trips)) == {(1, 5, 4, 0.5, 0.25), (2, 1, 0, None, None), (3, 1, 1, 0.0, 0.0)}


def test_vendor_monthly(spark):
    trips = made_up_trips(spark, *[
        {"vendor_id": vendor, "tpep_pickup_datetime": dt.datetime(year, month, 1), "total_amount": total, "passenger_count": n}
        for vendor, year, month, total, n in [("1", 2020, 3, 5.0, 1), ("1", 2020, 3, -2.0, None), ("1", 2021, 3, 1.0, 2),
                                              ("2", 2020, 3, 7.5, None), ("6", 2020, 3, 9.0, 1), (None, 2020, 3, 9.0, 1)]])
    assert rows_of(taxi.vendor_monthly(trips)) == {
        ("Creative Mobile Technologies", "2020-03", 2, 3.0, 1.0), ("Creative Mobile Technologies", "2021-03", 1, 1.0, 2.0),
        ("VeriFone Inc", "2020-03", 1, 7.5, None)}


def test_rate_code_stats(spark):
    trips = made_up_trips(spark, *[
        {"ratecode_id": code, "trip_distance": miles, "fare_amount": fare, "total_amount": fare + 1}
        for code, miles, fare in [(1, 2.0, 10.0), (1, 4.0, 20.0), (2, 18.0, 52.0), (99, 1.0, 1.0), (None, 1.0, 1.0)]])
    assert rows_of(taxi.rate_code_stats(trips)) == {("Standard rate", 2, 3.0, 15.0, 16.0), ("JFK", 1, 18.0, 52.0, 53.0)}
