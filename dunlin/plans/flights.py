"""Flight marts, validations and the daily weekday extract.

Inputs are one row per scheduled flight (``flights``) and two small, fixed
dimensions: ``airlines`` (code -> airline name) and ``airports`` (code ->
name, country, coordinates).

Plan shape at scale: the flight table is the only large input.  Every mart
first aggregates it by the narrowest key it needs (partial aggregation runs
before the shuffle, so a hub airport or a dominant airline costs one row per
task, not one row per flight) and only then joins the dimensions, which are
broadcast after their size is checked.  Top-k marts end in
``TakeOrderedAndProject`` rather than a global sort.

Each ``*_job(spark, data_dir)`` reads the tables of a data folder, runs the
mart and, where the mart is a deliverable, appends it to its result folder.
``*_SQL`` constants state the same results in plain SQL over tables named
``flights``, ``airlines`` and ``airports``; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunlin.functions.stats import ratio, safe_corr
from dunlin.functions.time import weekday_of
from dunlin.operators.dedup import count_copies
from dunlin.operators.graph import node_importance, shortest_hops
from dunlin.operators.joins import guarded_broadcast
from dunlin.operators.quality import report_sql, standard_report
from dunlin.operators.topk import top_k
from dunlin.session import checkpoint_root, work_path
from dunlin.sources.files import read_table, write_and_keep
from dunlin.sources.schemas import FLIGHT_COLUMNS


def _result_path(spark: SparkSession, name: str, result_dir: str | None) -> str:
    return result_dir or work_path(spark, "marts", name)


# --------------------------------------------------------------------------
# Top aircraft


def top_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tail numbers with the most flight rows (cancelled, diverted and
    repeated rows all count); ties by tail number."""
    counts = (flights.where(F.col("tail_number").isNotNull())
              .groupBy("tail_number").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, "count", k, ["tail_number"])


def top_aircraft_job(spark: SparkSession, data_dir: str, result_dir: str | None = None) -> DataFrame:
    mart = top_aircraft(read_table(spark, data_dir, "flights"))
    return write_and_keep(mart, _result_path(spark, "flights_top_aircraft", result_dir))


TOP_AIRCRAFT_SQL = """
SELECT tail_number, count(*) AS count
FROM flights WHERE tail_number IS NOT NULL
GROUP BY tail_number
ORDER BY count DESC, tail_number
LIMIT 10
"""


# --------------------------------------------------------------------------
# Top routes


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes: flight rows and mean air time."""
    routes = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("tail_count"),
        F.avg("air_time").alias("avg_air_time"),
    )
    return top_k(routes, "tail_count", k, ["origin_airport", "destination_airport"])


def top_routes_job(spark: SparkSession, data_dir: str, result_dir: str | None = None) -> DataFrame:
    mart = top_routes(read_table(spark, data_dir, "flights"))
    return write_and_keep(mart, _result_path(spark, "flights_top_routes", result_dir))


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS tail_count, avg(air_time) AS avg_air_time
FROM flights
GROUP BY origin_airport, destination_airport
ORDER BY tail_count DESC, origin_airport, destination_airport
LIMIT 10
"""


# --------------------------------------------------------------------------
# Airport delays


def airport_delays(flights: DataFrame, threshold: float = 1000) -> DataFrame:
    """Origins whose worst departure delay reaches ``threshold`` (inclusive), with
    mean, extremes and the delay-to-weekday correlation over all their delays."""
    stats = flights.groupBy("origin_airport").agg(
        F.avg("departure_delay").alias("avg_delay"),
        F.min("departure_delay").alias("min_delay"),
        F.max("departure_delay").alias("max_delay"),
        safe_corr("departure_delay", "day_of_week").alias("corr_delay2day_of_week"),
    )
    return stats.where(F.col("max_delay") >= threshold)


def airport_delays_job(spark: SparkSession, data_dir: str, result_dir: str | None = None) -> DataFrame:
    mart = airport_delays(read_table(spark, data_dir, "flights"))
    return write_and_keep(mart, _result_path(spark, "flights_airport_delays", result_dir))


AIRPORT_DELAYS_SQL = """
SELECT origin_airport,
       avg(departure_delay) AS avg_delay,
       min(departure_delay) AS min_delay,
       max(departure_delay) AS max_delay,
       CASE WHEN regr_sxx(departure_delay, day_of_week) * regr_syy(departure_delay, day_of_week) > 0
            THEN regr_sxy(departure_delay, day_of_week)
                 / sqrt(regr_sxx(departure_delay, day_of_week) * regr_syy(departure_delay, day_of_week))
       END AS corr_delay2day_of_week
FROM flights
GROUP BY origin_airport
HAVING max(departure_delay) >= 1000
"""


# --------------------------------------------------------------------------
# Dashboard


def dashboard(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight with its airline name and both airports' country, name and
    coordinates.  Inner joins: unknown codes drop out and a dimension row loaded
    twice doubles its flights."""
    names = guarded_broadcast(airlines.select(F.col("iata_code").alias("al_code"),
                                              F.col("airline").alias("airline_name")))

    def role(prefix: str) -> DataFrame:
        return guarded_broadcast(airports.select(
            F.col("iata_code").alias(f"{prefix}_code"),
            F.col("country").alias(f"{prefix}_country"),
            F.col("airport").alias(f"{prefix}_airport_name"),
            F.col("latitude").alias(f"{prefix}_latitude"),
            F.col("longitude").alias(f"{prefix}_longitude")))

    joined = (flights.select("airline", "tail_number", "origin_airport", "destination_airport")
              .join(names, F.col("airline") == F.col("al_code"))
              .join(role("origin"), F.col("origin_airport") == F.col("origin_code"))
              .join(role("destination"), F.col("destination_airport") == F.col("destination_code")))
    return joined.select(
        "airline_name", "tail_number",
        "origin_country", "origin_airport_name", "origin_latitude", "origin_longitude",
        "destination_country", "destination_airport_name", "destination_latitude", "destination_longitude",
    )


def dashboard_job(spark: SparkSession, data_dir: str, result_dir: str | None = None) -> DataFrame:
    """Append the dashboard table; the returned rows are those of this run only."""
    table = dashboard(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"),
                      read_table(spark, data_dir, "airports"))
    return write_and_keep(table, _result_path(spark, "flights_dashboard", result_dir))


DASHBOARD_SQL = """
SELECT al.airline AS airline_name, f.tail_number,
       o.country AS origin_country, o.airport AS origin_airport_name,
       o.latitude AS origin_latitude, o.longitude AS origin_longitude,
       d.country AS destination_country, d.airport AS destination_airport_name,
       d.latitude AS destination_latitude, d.longitude AS destination_longitude
FROM flights f
JOIN airlines al ON al.iata_code = f.airline
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
"""


# --------------------------------------------------------------------------
# Airline reliability


def _per_airline_code(flights: DataFrame) -> DataFrame:
    """Mergeable per-code sums, so that the join with the airline names sees one row
    per code instead of one per flight."""
    reason = F.col("cancellation_reason")
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("diverted").alias("diverted"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("distance").alias("distance_sum"),
        F.count("distance").alias("distance_n"),
        F.sum("air_time").alias("air_time_sum"),
        F.count("air_time").alias("air_time_n"),
        F.count_if(reason == "A").alias("reason_a"),
        F.count_if(reason == "B").alias("reason_b"),
        F.count_if(reason == "C").alias("reason_c"),
        F.count_if(reason == "D").alias("reason_d"),
    )


def airline_reliability(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name: completed, diverted and cancelled flights, mean distance and
    air time, and cancellations by reason code A-D.

    Flights pair with every airlines row of their code (a code loaded twice
    counts twice) and codes sharing a name merge.  ``correct_count`` subtracts a
    flight that is both cancelled and diverted twice, and the reason counts
    ignore the cancelled flag.
    """
    per_code = _per_airline_code(flights)
    names = guarded_broadcast(airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name")))
    paired = per_code.join(names, per_code["airline"] == names["iata_code"])
    grouped = paired.groupBy("airline_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("diverted").alias("diverted_count"),
        F.sum("cancelled").alias("cancelled_count"),
        (F.sum("distance_sum") / F.sum("distance_n")).alias("avg_distance"),
        (F.sum("air_time_sum") / F.sum("air_time_n")).alias("avg_air_time"),
        F.sum("reason_a").alias("airline_issue_count"),
        F.sum("reason_b").alias("weather_issue_count"),
        F.sum("reason_c").alias("nas_issue_count"),
        F.sum("reason_d").alias("security_issue_count"),
    )
    return grouped.select(
        "airline_name",
        (F.col("rows") - F.col("cancelled_count") - F.col("diverted_count")).cast("bigint").alias("correct_count"),
        F.col("diverted_count").cast("bigint"),
        F.col("cancelled_count").cast("bigint"),
        F.col("avg_distance").cast("double"),
        F.col("avg_air_time").cast("double"),
        F.col("airline_issue_count").cast("bigint"),
        F.col("weather_issue_count").cast("bigint"),
        F.col("nas_issue_count").cast("bigint"),
        F.col("security_issue_count").cast("bigint"),
    )


def airline_reliability_job(spark: SparkSession, data_dir: str, result_dir: str | None = None) -> DataFrame:
    mart = airline_reliability(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"))
    return write_and_keep(mart, _result_path(spark, "flights_airline_reliability", result_dir))


AIRLINE_RELIABILITY_SQL = """
SELECT al.airline AS airline_name,
       CAST(count(*) - sum(f.cancelled) - sum(f.diverted) AS BIGINT) AS correct_count,
       CAST(sum(f.diverted) AS BIGINT) AS diverted_count,
       CAST(sum(f.cancelled) AS BIGINT) AS cancelled_count,
       avg(f.distance) AS avg_distance,
       avg(f.air_time) AS avg_air_time,
       count(*) FILTER (WHERE f.cancellation_reason = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE f.cancellation_reason = 'D') AS security_issue_count
FROM flights f JOIN airlines al ON f.airline = al.iata_code
GROUP BY al.airline
"""


# --------------------------------------------------------------------------
# Airline delays


def airline_delays(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline code (known or not): flights, mean departure delay, departures
    delayed 15 minutes or more, cancellations, and the airline's name."""
    per_code = flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.count_if(F.col("departure_delay") >= 15).alias("delayed_15_count"),
        F.sum("cancelled").cast("bigint").alias("cancelled_count"),
    )
    # Repeated dimension rows are identical copies, so one name per code.
    names = guarded_broadcast(airlines.select(F.col("iata_code"), F.col("airline").alias("airline_name"))
                              .dropDuplicates(["iata_code"]))
    joined = per_code.join(names, per_code["airline"] == names["iata_code"], "left")
    return joined.select("airline", "airline_name", "flights", "avg_departure_delay",
                         "delayed_15_count", "cancelled_count")


def airline_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_delays(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"))


AIRLINE_DELAYS_SQL = """
SELECT f.airline, n.airline AS airline_name, f.flights, f.avg_departure_delay,
       f.delayed_15_count, f.cancelled_count
FROM (SELECT airline, count(*) AS flights, avg(departure_delay) AS avg_departure_delay,
             count(*) FILTER (WHERE departure_delay >= 15) AS delayed_15_count,
             CAST(sum(cancelled) AS BIGINT) AS cancelled_count
      FROM flights GROUP BY airline) f
LEFT JOIN (SELECT DISTINCT iata_code, airline FROM airlines) n ON n.iata_code = f.airline
"""


# --------------------------------------------------------------------------
# Cancellation reasons


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Cancelled flights per airline and reason (NULL reason is a group), with each
    reason's share of the airline's cancellations."""
    counts = (flights.where(F.col("cancelled") == 1)
              .groupBy("airline", "cancellation_reason")
              .agg(F.count(F.lit(1)).alias("cancelled_flights")))
    per_airline = Window.partitionBy("airline")
    return counts.withColumn(
        "share", F.col("cancelled_flights") / F.sum("cancelled_flights").over(per_airline))


def cancellation_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_reasons(read_table(spark, data_dir, "flights"))


CANCELLATION_REASONS_SQL = """
SELECT airline, cancellation_reason, count(*) AS cancelled_flights,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM flights WHERE cancelled = 1
GROUP BY airline, cancellation_reason
"""


# --------------------------------------------------------------------------
# Distinct aircraft per route


def route_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Per directed route: flight rows and the exact number of distinct tail numbers."""
    return flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("tail_number").alias("aircraft"),
    )


def route_distinct_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distinct_aircraft(read_table(spark, data_dir, "flights"))


ROUTE_DISTINCT_AIRCRAFT_SQL = """
SELECT origin_airport, destination_airport, count(*) AS flights,
       count(DISTINCT tail_number) AS aircraft
FROM flights GROUP BY origin_airport, destination_airport
"""


# --------------------------------------------------------------------------
# Country-to-country traffic


def country_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, cancellations and mean distance between the countries of the two
    airports, over flights whose both airports are known."""
    per_route = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("distance").alias("distance_sum"),
        F.count("distance").alias("distance_n"),
    )
    countries = airports.select("iata_code", "country")
    origin = guarded_broadcast(countries.toDF("o_code", "origin_country"))
    destination = guarded_broadcast(countries.toDF("d_code", "destination_country"))
    joined = (per_route.join(origin, F.col("origin_airport") == F.col("o_code"))
              .join(destination, F.col("destination_airport") == F.col("d_code")))
    return joined.groupBy("origin_country", "destination_country").agg(
        F.sum("rows").cast("bigint").alias("flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled_count"),
        (F.sum("distance_sum") / F.sum("distance_n")).cast("double").alias("avg_distance"),
    )


def country_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_traffic(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


COUNTRY_TRAFFIC_SQL = """
SELECT o.country AS origin_country, d.country AS destination_country,
       count(*) AS flights, CAST(sum(f.cancelled) AS BIGINT) AS cancelled_count,
       avg(f.distance) AS avg_distance
FROM flights f
JOIN airports o ON o.iata_code = f.origin_airport
JOIN airports d ON d.iata_code = f.destination_airport
GROUP BY o.country, d.country
"""


# --------------------------------------------------------------------------
# Weekday profile


def weekday_profile(flights: DataFrame) -> DataFrame:
    """Traffic, cancellations and mean delay and air time per day of week."""
    return flights.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled_count"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("air_time").alias("avg_air_time"),
    )


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_profile(read_table(spark, data_dir, "flights"))


WEEKDAY_PROFILE_SQL = """
SELECT day_of_week, count(*) AS flights, CAST(sum(cancelled) AS BIGINT) AS cancelled_count,
       avg(departure_delay) AS avg_departure_delay, avg(air_time) AS avg_air_time
FROM flights GROUP BY day_of_week
"""


# --------------------------------------------------------------------------
# Monthly on-time share


def monthly_on_time(flights: DataFrame, on_time_minutes: float = 15) -> DataFrame:
    """Per airline and month: scheduled and flown flights, flights departing less than
    ``on_time_minutes`` late, and their share of the flown ones."""
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    return flights.groupBy("airline", "year", "month").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(flown).alias("flown"),
        F.count_if(flown & (F.col("departure_delay") < on_time_minutes)).alias("on_time"),
    ).withColumn("on_time_share", ratio(F.col("on_time"), F.col("flown")))


def monthly_on_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_on_time(read_table(spark, data_dir, "flights"))


MONTHLY_ON_TIME_SQL = """
SELECT airline, year, month, count(*) AS scheduled,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0) AS flown,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND departure_delay < 15) AS on_time,
       CASE WHEN count(*) FILTER (WHERE cancelled = 0 AND diverted = 0) > 0
            THEN (count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND departure_delay < 15))::DOUBLE
                 / count(*) FILTER (WHERE cancelled = 0 AND diverted = 0) END AS on_time_share
FROM flights GROUP BY airline, year, month
"""


# --------------------------------------------------------------------------
# Quality report

# Violation rules checked on the flight table; the label is the predicate.
FLIGHT_RULES = [
    "cancelled = 1 AND diverted = 1",
    "cancelled = 0 AND cancellation_reason IS NOT NULL",
    "day_of_week NOT BETWEEN 1 AND 7",
    "air_time < 0",
]


def quality_report(flights: DataFrame) -> DataFrame:
    """Size, completeness of all 16 columns, distinct aircraft and rule-violation shares."""
    return standard_report(flights, FLIGHT_COLUMNS, "tail_number", [(r, r) for r in FLIGHT_RULES])


QUALITY_REPORT_SQL = report_sql("flights", FLIGHT_COLUMNS, "tail_number", [(r, r) for r in FLIGHT_RULES])


def quality_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    report = quality_report(read_table(spark, data_dir, "flights"))
    return write_and_keep(report, report_dir or work_path(spark, "reports", "flights_quality"), "overwrite")


# --------------------------------------------------------------------------
# Orphan codes


def orphan_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by flights in a role (airline, origin, destination) that have no
    dimension row, with the number of flights using them.

    One scan of the flights: each flight contributes its three (role, code)
    pairs, which are counted with partial aggregation and only then checked
    against the (small) set of known codes.
    """
    uses = flights.select(F.inline(F.array(
        F.struct(F.lit("airline").alias("role"), F.col("airline").alias("code")),
        F.struct(F.lit("origin").alias("role"), F.col("origin_airport").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.col("destination_airport").alias("code")),
    )))
    counted = uses.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    known = (airlines.select(F.lit("airline").alias("role"), F.col("iata_code").alias("code"))
             .unionByName(airports.select(F.lit("origin").alias("role"), F.col("iata_code").alias("code")))
             .unionByName(airports.select(F.lit("destination").alias("role"), F.col("iata_code").alias("code")))
             .distinct())
    return counted.join(guarded_broadcast(known), ["role", "code"], "left_anti")


def orphan_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_codes(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines"),
                        read_table(spark, data_dir, "airports"))


ORPHAN_CODES_SQL = """
SELECT 'airline' AS role, airline AS code, count(*) AS flights FROM flights
WHERE airline NOT IN (SELECT iata_code FROM airlines) GROUP BY airline
UNION ALL
SELECT 'origin', origin_airport, count(*) FROM flights
WHERE origin_airport NOT IN (SELECT iata_code FROM airports) GROUP BY origin_airport
UNION ALL
SELECT 'destination', destination_airport, count(*) FROM flights
WHERE destination_airport NOT IN (SELECT iata_code FROM airports) GROUP BY destination_airport
"""


# --------------------------------------------------------------------------
# Airline dimension check


def airline_dimension_check(airlines: DataFrame) -> DataFrame:
    """(code, name) pairs whose code occurs in several rows or whose name is held by
    several distinct codes, with both counts."""
    rows = airlines.groupBy("iata_code").agg(F.count(F.lit(1)).alias("rows"))
    sharing = airlines.groupBy("airline").agg(F.count_distinct("iata_code").alias("codes_sharing_name"))
    pairs = airlines.select("iata_code", "airline").distinct()
    return (pairs.join(rows, "iata_code").join(sharing, "airline")
            .where((F.col("rows") > 1) | (F.col("codes_sharing_name") > 1))
            .select("iata_code", "airline", "rows", "codes_sharing_name"))


def airline_dimension_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_dimension_check(read_table(spark, data_dir, "airlines"))


AIRLINE_DIMENSION_CHECK_SQL = """
WITH pairs AS (SELECT DISTINCT iata_code, airline FROM airlines),
     r AS (SELECT iata_code, count(*) AS rows FROM airlines GROUP BY iata_code),
     s AS (SELECT airline, count(DISTINCT iata_code) AS codes_sharing_name FROM airlines GROUP BY airline)
SELECT p.iata_code, p.airline, r.rows, s.codes_sharing_name
FROM pairs p JOIN r USING (iata_code) JOIN s USING (airline)
WHERE r.rows > 1 OR s.codes_sharing_name > 1
"""


# --------------------------------------------------------------------------
# De-duplication


def dedup(flights: DataFrame) -> DataFrame:
    """One row per distinct flight row (all 16 columns, NULL equal to NULL) with its copies."""
    return count_copies(flights.select(*FLIGHT_COLUMNS))


def dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup(read_table(spark, data_dir, "flights"))


DEDUP_SQL = f"""
SELECT {", ".join(FLIGHT_COLUMNS)}, count(*) AS copies
FROM flights GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Approximate fleet size


def approx_distinct_aircraft(flights: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per airline code: flight rows and a HyperLogLog++ estimate of its distinct
    tail numbers.  The sketch is mergeable, so it aggregates partially before the
    shuffle and its state per group is a few kilobytes however large the fleet."""
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("tail_number", relative_sd).cast("double").alias("approx_aircraft"),
    )


def approx_distinct_aircraft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_aircraft(read_table(spark, data_dir, "flights"))


# --------------------------------------------------------------------------
# Delay quantiles


def delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin airport: non-NULL delays and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error at most ``1/accuracy`` of the group's size), so a hub airport does not
    need all its delays in one task.
    """
    delayed = flights.where(F.col("departure_delay").isNotNull())
    quantiles = F.percentile_approx("departure_delay", [0.5, 0.95], accuracy)
    return (delayed.groupBy("origin_airport")
            .agg(F.count(F.lit(1)).alias("flights"), quantiles.alias("q"))
            .select("origin_airport", "flights",
                    F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p95_delay")))


def delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles(read_table(spark, data_dir, "flights"))


# --------------------------------------------------------------------------
# Fewest legs between airports


def min_hops(flights: DataFrame) -> DataFrame:
    """Fewest flight legs from each airport to every airport reachable from it, over
    the routes of flights that were not cancelled."""
    routes = (flights.where(F.col("cancelled") == 0)
              .select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")))
    hops = shortest_hops(routes, "src", "dst", "from_airport", "to_airport")
    return hops.select("from_airport", "to_airport", F.col("hops").cast("int"))


def min_hops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_hops(read_table(spark, data_dir, "flights"))


# --------------------------------------------------------------------------
# Weekday extract


def weekday_extract(table: DataFrame, run_date: str | dt.date, weekday_col: str = "day_of_week") -> DataFrame:
    """All rows of the run date's weekday (Monday 1 ... Saturday 6), unchanged.

    ``weekday_col`` numbers days Monday 1 to Sunday 7.  The extract runs Monday
    to Saturday; a Sunday run date returns no rows.  The filter is on the bare
    column, so it is pushed to the Parquet scan.
    """
    weekday = weekday_of(run_date)
    if weekday == 7:
        return table.where(F.lit(False))
    return table.where(F.col(weekday_col) == weekday)


def weekday_extract_job(spark: SparkSession, data_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The scheduled daily run: without a run date, today's date is used."""
    flights = read_table(spark, data_dir, "flights").select(*FLIGHT_COLUMNS)
    return weekday_extract(flights, run_date or dt.date.today())


def weekday_extract_sql(run_date: str | dt.date | None = None) -> str:
    """SQL of the extract for one run date (default: today)."""
    day = weekday_of(run_date or dt.date.today())
    return f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM flights WHERE day_of_week = {day} AND {day} <> 7"


# --------------------------------------------------------------------------
# Worst-delayed routes per origin


def route_delay_rank(flights: DataFrame, k: int = 3) -> DataFrame:
    """Per origin airport, its ``k`` destinations with the highest mean departure delay.

    Routes are aggregated first (partial aggregation), so the window that ranks
    them sees one row per route: its groups are bounded by the number of
    destinations of an airport, however many flights a hub has.  Routes without
    any delay rank last; ties go to the smaller destination code.
    """
    routes = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("departure_delay").alias("avg_departure_delay"))
    order = Window.partitionBy("origin_airport").orderBy(
        F.col("avg_departure_delay").desc_nulls_last(), F.col("destination_airport").asc())
    ranked = routes.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)


def route_delay_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_rank(read_table(spark, data_dir, "flights"))


ROUTE_DELAY_RANK_SQL = """
SELECT * FROM (
  SELECT origin_airport, destination_airport, count(*) AS flights, avg(departure_delay) AS avg_departure_delay,
         CAST(row_number() OVER (PARTITION BY origin_airport
                                 ORDER BY avg(departure_delay) DESC NULLS LAST, destination_airport) AS INTEGER) AS rank
  FROM flights GROUP BY origin_airport, destination_airport)
WHERE rank <= 3
"""


# --------------------------------------------------------------------------
# Delays that an aircraft carries into its next flight


def delay_propagation(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airline code: how often a departure is late after a late and after a punctual one
    of the same aircraft on the same day.

    Repeated rows count once; cancelled flights and flights without a tail number or
    a delay take no part.  A flight follows the aircraft's latest earlier scheduled
    departure of the day; of several at that time the largest delay counts.

    Flights are first reduced to one row per aircraft and departure time, with its
    counts per airline, so the window that looks one departure back handles at most
    a day's departure times of one aircraft.
    """
    departure = ["tail_number", "year", "month", "day", "scheduled_departure"]
    flown = (flights.select(*FLIGHT_COLUMNS)
             .where((F.col("cancelled") == 0) & F.col("departure_delay").isNotNull())
             .dropna(subset=departure).distinct())
    late = F.col("departure_delay") >= late_minutes
    per_airline = flown.groupBy(*departure, "airline").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(late).alias("late"), F.max("departure_delay").alias("worst"))
    departures = per_airline.groupBy(*departure).agg(
        F.max("worst").alias("worst"), F.collect_list(F.struct("airline", "flights", "late")).alias("airlines"))
    inbound = F.lag("worst").over(Window.partitionBy(*departure[:-1]).orderBy("scheduled_departure"))
    after_late = F.col("inbound") >= late_minutes
    follow_on = (departures.withColumn("inbound", inbound).where(F.col("inbound").isNotNull())
                 .select("inbound", F.inline("airlines")))

    def total(count: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("bigint")

    return (follow_on.groupBy("airline")
            .agg(F.sum("flights").cast("bigint").alias("follow_on_flights"),
                 total("flights", after_late).alias("late_inbound"),
                 total("late", after_late).alias("late_after_late"),
                 total("late", ~after_late).alias("late_after_on_time"))
            .withColumn("share_after_late", ratio(F.col("late_after_late"), F.col("late_inbound")))
            .withColumn("share_after_on_time", ratio(F.col("late_after_on_time"),
                                                     F.col("follow_on_flights") - F.col("late_inbound"))))


def delay_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_propagation(read_table(spark, data_dir, "flights"))


DELAY_PROPAGATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights
           WHERE cancelled = 0 AND tail_number IS NOT NULL AND departure_delay IS NOT NULL),
slots AS (SELECT tail_number, year, month, day, scheduled_departure AS at, max(departure_delay) AS delay
          FROM f GROUP BY ALL),
pairs AS (SELECT f.airline, f.departure_delay >= 15 AS late,
                 (SELECT arg_max(s.delay, s.at) FROM slots s
                  WHERE s.tail_number = f.tail_number AND s.year = f.year AND s.month = f.month
                    AND s.day = f.day AND s.at < f.scheduled_departure) AS inbound FROM f)
SELECT airline, count(*) AS follow_on_flights, count(*) FILTER (WHERE inbound >= 15) AS late_inbound,
       count(*) FILTER (WHERE inbound >= 15 AND late) AS late_after_late,
       count(*) FILTER (WHERE inbound < 15 AND late) AS late_after_on_time,
       (count(*) FILTER (WHERE inbound >= 15 AND late)) / nullif(count(*) FILTER (WHERE inbound >= 15), 0)
         AS share_after_late,
       (count(*) FILTER (WHERE inbound < 15 AND late)) / nullif(count(*) FILTER (WHERE inbound < 15), 0)
         AS share_after_on_time
FROM pairs WHERE inbound IS NOT NULL GROUP BY airline
"""


# --------------------------------------------------------------------------
# Importance of airports in the network


def airport_importance(flights: DataFrame) -> DataFrame:
    """Per airport code: flights leaving and reaching it, and its share of the network's importance.

    Flights from important airports count for more (see ``node_importance``).
    Cancelled flights take no part; repeated rows count each time.  The flights are
    reduced to routes first, so the rounds work on at most one row for each pair of
    airports.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    routes = (flights.where(F.col("cancelled") == 0).dropna(subset=["origin_airport", "destination_airport"])
              .groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("flights")).checkpoint())
    importance = node_importance(routes, "origin_airport", "destination_airport", "flights")
    ends = (routes.select(F.col("origin_airport").alias("node"), F.col("flights").alias("out"), F.lit(0).alias("in"))
            .union(routes.select("destination_airport", F.lit(0), "flights"))
            .groupBy("node").agg(F.sum("out").cast("bigint").alias("departures"),
                                 F.sum("in").cast("bigint").alias("arrivals")))
    return ends.join(importance, "node").select(F.col("node").alias("airport"), "departures", "arrivals", "importance")


def airport_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_importance(read_table(spark, data_dir, "flights"))
