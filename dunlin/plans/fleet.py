"""Reports for sizing and placing the taxi fleet: trips under way, and lasting changes of demand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.time import picked_up_between, year_bounds
from dunlin.operators.intervals import most_at_once
from dunlin.sources.files import read_table
from dunlin.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA


def trips_under_way(trips: DataFrame) -> DataFrame:
    """The largest number of trips under way at once per pickup zone and day, and when it was first reached.

    A trip is under way from its pickup to just before its drop-off, also past
    midnight.  Repeated rows count once.
    """
    once = trips.select(*TRIP_COLUMNS).distinct()
    found = most_at_once(once, "pulocation_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return found.withColumnRenamed("most", "max_under_way")


def trips_under_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_under_way(read_table(spark, data_dir, "trips", TRIP_SCHEMA))


TRIPS_UNDER_WAY_SQL = """
WITH cut AS (
    SELECT pulocation_id, CAST(d AS DATE) AS day, greatest(p, d) AS since, e AS until
    FROM (SELECT pulocation_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS e,
                 unnest(generate_series(date_trunc('day', tpep_pickup_datetime),
                                        tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
          FROM (SELECT DISTINCT * FROM trips) WHERE tpep_pickup_datetime < tpep_dropoff_datetime)),
changes AS (
    SELECT pulocation_id, day, t, sum(c) AS c FROM (
        SELECT pulocation_id, day, since AS t, 1 AS c FROM cut
        UNION ALL SELECT pulocation_id, day, until, -1 FROM cut WHERE CAST(until AS DATE) = day) GROUP BY ALL),
swept AS (SELECT pulocation_id, day, t, sum(c) OVER (PARTITION BY pulocation_id, day ORDER BY t) AS n FROM changes)
SELECT pulocation_id, day, CAST(max(n) AS BIGINT) AS max_under_way, arg_min(t, (-n, t)) AS reached_at
FROM swept GROUP BY ALL
"""


def lasting_changes(series: np.ndarray, least_days: int = 28, weight: float = 3.0) -> list[int]:
    """The first day of each stretch in the best cut of a daily series.

    Each further stretch must lower the squared distances from the stretches' means
    by ``weight`` times the noise between neighbouring days times the logarithm of
    the number of days.  All cuts with stretches of at least ``least_days`` are
    compared, by dynamic programming from the end; of equal ones the one with
    fewer stretches and then with earlier breaks counts.
    """
    days = len(series)
    sums, squares = (np.append(0.0, np.cumsum(v, dtype=np.float64)) for v in (series, series.astype(np.float64)**2))
    noise = float(np.mean(np.diff(series.astype(np.float64))**2)) / 2 if days > 1 else 0.0
    close = 1e-9 * max(1.0, squares[-1])
    # rest[i]: the least error of the days from i on in the present number of stretches.
    start = np.arange(days + 1)
    length = np.maximum(days - start, 1)
    rest = np.where(days - start >= least_days, squares[-1] - squares - (sums[-1] - sums)**2 / length, np.inf)
    rest[0] = squares[-1] - sums[-1]**2 / max(days, 1)
    best, chosen, after = rest[0], [0], []
    for stretches in range(2, days // least_days + 1):
        longer, following = np.full(days + 1, np.inf), np.zeros(days + 1, int)
        for i in range(days - stretches * least_days + 1):
            ends = np.arange(i + least_days, days + 1)
            total = (squares[ends] - squares[i] - (sums[ends] - sums[i])**2 / (ends - i)) + rest[ends]
            following[i] = ends[np.flatnonzero(total <= total.min() + close)[0]]
            longer[i] = total.min()
        rest = longer
        after.insert(0, following)
        cost = rest[0] + weight * noise * math.log(days) * (stretches - 1)
        if cost < best - close:
            best, chosen = cost, [0]
            for step in after:
                chosen = [*chosen, int(step[chosen[-1]])]
    return chosen


def demand_breaks(trips: DataFrame, year: int = 2020, least_days: int = 28) -> DataFrame:
    """Stretches of a year in which a pickup zone's daily demand kept its level, with their mean pickups per day."""
    first = dt.date(year, 1, 1)
    days = (dt.date(year + 1, 1, 1) - first).days
    daily = (picked_up_between(trips, *year_bounds(year))
             .groupBy("pulocation_id", F.to_date("tpep_pickup_datetime").alias("day")).agg(F.count("*").alias("trips")))

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days, np.int64)
        series[[(day - first).days for day in zone["day"]]] = zone["trips"]
        starts = lasting_changes(series, least_days)
        rows = [(zone["pulocation_id"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1),
                 float(series[a:b].mean())) for a, b in zip(starts, [*starts[1:], days])]
        return pd.DataFrame(rows, columns=["pulocation_id", "first_day", "last_day", "daily_trips"])

    # A group holds one row for each day of the year at most.
    return daily.groupBy("pulocation_id").applyInPandas(
        cut, "pulocation_id int, first_day date, last_day date, daily_trips double")


def demand_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_breaks(read_table(spark, data_dir, "trips", TRIP_SCHEMA))
