"""Rotations: the airports that aircraft often leave from, one after another, within a week."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.files import read_table, written_once
from dunlin.sources.schemas import FLIGHT_COLUMNS

SHORTEST = 3
LONGEST = 5


def aircraft_weeks(flights: DataFrame) -> DataFrame:
    """The origins of each aircraft's flights from a Monday to the next Sunday, in order, as ``airports``.

    Repeated rows count once; cancelled flights and those without a tail number don't count.
    """
    flown = flights.select(*FLIGHT_COLUMNS).where("cancelled = 0 AND tail_number IS NOT NULL").distinct()
    day = F.make_date("year", "month", "day")
    leg = F.struct(day.alias("day"), "scheduled_departure", "origin_airport")
    return (flown.groupBy("tail_number", F.date_trunc("week", day).alias("week"))
            .agg(F.array_sort(F.collect_list(leg)).getField("origin_airport").alias("airports")))


def rotation_patterns(flights: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of three to five airports that at least ``percent`` of all aircraft weeks contain.

    A week contains a pattern if the aircraft left from its airports in this
    order, whatever lay between.  Longer patterns are searched only among the
    weeks that contain their beginning.
    """
    weeks = written_once(aircraft_weeks(flights).select(F.transform("airports", lambda a: F.array(a)).alias("sequence")))
    total = weeks.count()
    # The search rounds its share up to whole weeks, so it gets a little less and the exact bound follows.
    search = PrefixSpan(minSupport=percent / 100 * (1 - 1e-9), maxPatternLength=LONGEST)
    found = search.findFrequentSequentialPatterns(weeks).where(
        (F.size("sequence") >= SHORTEST) & (F.col("freq") * 100 >= percent * total))
    return found.select(F.array_join(F.flatten("sequence"), ">").alias("pattern"), F.size("sequence").alias("legs"),
                        F.col("freq").alias("weeks"), (F.col("freq") / total).alias("share"))


def rotation_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotation_patterns(read_table(spark, data_dir, "flights"))
