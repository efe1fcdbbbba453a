"""Flight connections: what can be reached with one change of aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.intervals import join_in_intervals
from dunlin.sources.files import read_table, written_once
from dunlin.sources.schemas import FLIGHT_COLUMNS


def scheduled_minute() -> Column:
    """Minutes from 1970 to a flight's scheduled departure."""
    day = F.unix_date(F.make_date("year", "month", "day"))
    hhmm = F.col("scheduled_departure")
    return day * 1440 + F.floor(hhmm / 100) * 60 + hhmm % 100


def connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per pair of airports, the connections with ``shortest`` to ``longest`` minutes to change at a third one.

    Columns: ``connections``, the number of airports changed at, and the fewest
    minutes from the first departure to the second arrival.  Repeated rows count
    once; cancelled and diverted flights and those without an air time don't.

    The flown flights are written once, with only the columns that both sides of
    the join need.  Flights that leave for one airport at the same minute are
    counted first and joined as one row, so a crowded minute is never paired with
    another one flight by flight.
    """
    flown = written_once(
        flights.select(*FLIGHT_COLUMNS)
        .where("cancelled = 0 AND diverted = 0 AND air_time IS NOT NULL AND origin_airport != destination_airport")
        .distinct().select("origin_airport", "destination_airport", scheduled_minute().alias("left"), "air_time"))
    arrivals = flown.select(F.col("destination_airport").alias("via"), "origin_airport", F.col("left").alias("set_out"),
                            (F.col("left") + F.col("air_time")).alias("arrived"))
    departures = (flown.groupBy(F.col("origin_airport").alias("via"), "destination_airport", "left")
                  .agg(F.count("*").alias("flights"), F.min("air_time").alias("air_time")))
    met = (join_in_intervals(arrivals, departures, ["via"], F.col("arrived") + shortest, F.col("arrived") + longest, "left",
                             longest - shortest + 1)
           .where("origin_airport != destination_airport"))
    pair = ["origin_airport", "destination_airport"]
    by_airport = met.groupBy(*pair, "via").agg(
        F.sum("flights").alias("connections"),
        F.min(F.col("left") + F.col("air_time") - F.col("set_out")).alias("minutes"))
    return by_airport.groupBy(*pair).agg(F.sum("connections").alias("connections"), F.count("*").alias("via_airports"),
                                         F.min("minutes").cast("double").alias("shortest_minutes"))


def connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections(read_table(spark, data_dir, "flights"))


CONNECTIONS_SQL = """
WITH flown AS (
    SELECT origin_airport AS a, destination_airport AS b, air_time,
           (make_date(year, month, day) - DATE '1970-01-01') * 1440
           + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS dep
    FROM (SELECT DISTINCT * FROM flights) WHERE cancelled = 0 AND diverted = 0 AND air_time IS NOT NULL)
SELECT x.a AS origin_airport, y.b AS destination_airport, count(*) AS connections,
       count(DISTINCT x.b) AS via_airports, CAST(min(y.dep + y.air_time - x.dep) AS DOUBLE) AS shortest_minutes
FROM flown x JOIN flown y ON x.b = y.a AND y.dep BETWEEN x.dep + x.air_time + 45 AND x.dep + x.air_time + 180
WHERE x.a <> x.b AND y.a <> y.b AND x.a <> y.b
GROUP BY ALL
"""
