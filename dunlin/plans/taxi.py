"""Taxi trip reports, the warehouse loads and the monthly tip report.

Input is the typed trip export ``trips`` (one row per trip as delivered; no
trip id, repeated deliveries are identical copies) or, for the jobs that start
from the raw export, the line records of its CSV files (``trip_records``).

Plan shape at scale: trips is the largest table.  Year, day and instant
filters are half-open ranges on the bare pickup column, so Parquet statistics
skip row groups; code lists are decoded with map literals inside the scan
stage (no join); every report aggregates with partial aggregation before its
single shuffle.  The hot pickup zone (a tenth of all trips) only ever meets
partial aggregates, never a join or a window over raw rows.

``*_SQL`` constants state the results in SQL over a table named ``trips``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.functions.codes import PAYMENT_NAMES, RATE_NAMES, VENDOR_NAMES, decode
from dunlin.functions.time import (day_bounds, in_year, iso_weekday, minutes_between, month_key, month_label,
                                   picked_up_at, picked_up_between, ts_literal, year_bounds)
from dunlin.operators.dedup import count_copies
from dunlin.operators.joins import guarded_broadcast
from dunlin.operators.quality import report_sql, standard_report
from dunlin.operators.quality_history import daily_states, history_report, save_states
from dunlin.operators.sampling import row_sample
from dunlin.operators.topk import top_k
from dunlin.session import fresh_path, work_path
from dunlin.sources import trip_csv, warehouse
from dunlin.sources.files import (read_space_separated, read_table, table_path, write_and_keep, written_once,
                                  write_csv_report, write_space_separated)
from dunlin.sources.schemas import TRIP_COLUMNS, TRIP_FIELDS, TRIP_SCHEMA

REPORT_HEADER = ["Month", "Payment type", "Tip average amount"]


def _values_sql(mapping: dict, key_type: str = "INTEGER") -> str:
    rows = ", ".join(f"({k!r}, {v!r})" if isinstance(k, str) else f"({k}, {v!r})" for k, v in mapping.items())
    return f"(SELECT CAST(code AS {key_type}) AS code, name FROM (VALUES {rows}) AS v(code, name))"


PAYMENTS_SQL = _values_sql(PAYMENT_NAMES)
RATES_SQL = _values_sql(RATE_NAMES)
VENDORS_SQL = _values_sql(VENDOR_NAMES, "VARCHAR")
YEAR_2020_SQL = "tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-01-01'"
MONTH_SQL = "concat(year(tpep_pickup_datetime), '-', month(tpep_pickup_datetime))"
MONTH_PADDED_SQL = "strftime(tpep_pickup_datetime, '%Y-%m')"
DURATION_MIN_SQL = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0"


def _pickup():
    return F.col("tpep_pickup_datetime")


def _dropoff():
    return F.col("tpep_dropoff_datetime")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip export, read with its declared 18-column schema."""
    return read_table(spark, data_dir, "trips", TRIP_SCHEMA)


# --------------------------------------------------------------------------
# Monthly tip report


def _check_or_drop(df: DataFrame, valid, message: str, strict: bool) -> DataFrame:
    """Strict: the first invalid row fails the job (checked inside the same scan).
    Lenient: invalid rows are dropped."""
    if strict:
        return df.withColumn("_checked", F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit(message)))) \
            .where(F.col("_checked")).drop("_checked")
    return df.where(valid)


def monthly_tips(trips: DataFrame, year: int = 2020, strict: bool = True, pad_month: bool = False) -> DataFrame:
    """Mean tip per pickup month ('2020-3', or '2020-03' with ``pad_month``) and
    payment type name.

    Rows of ``year`` with a payment code take part; zero and negative tips count.
    A taking-part row with a code outside the list or without a tip is invalid:
    ``strict`` fails the job on it, otherwise it is dropped.
    """
    name = decode(F.col("payment_type"), PAYMENT_NAMES)
    month = month_label(_pickup()) if pad_month else month_key(_pickup())
    taking = (picked_up_between(trips, *year_bounds(year)).where(F.col("payment_type").isNotNull())
              .select(month.alias("month"), name.alias("payment_type"), "tip_amount"))
    valid = F.col("payment_type").isNotNull() & F.col("tip_amount").isNotNull()
    checked = _check_or_drop(taking, valid, "trip with an unknown payment code or no tip", strict)
    return checked.groupBy("month", "payment_type").agg(F.avg("tip_amount").alias("tip_average_amount"))


def monthly_tips_job(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                     strict: bool = False) -> DataFrame:
    """The tip report in lenient mode, also written as a headed CSV file."""
    report = written_once(monthly_tips(_trips(spark, data_dir), strict=strict))
    write_csv_report(report, report_dir or work_path(spark, "reports", "taxi_monthly_tips"), REPORT_HEADER)
    return report


MONTHLY_TIPS_SQL = f"""
SELECT {MONTH_SQL} AS month, p.name AS payment_type, avg(t.tip_amount) AS tip_average_amount
FROM trips t JOIN {PAYMENTS_SQL} p ON p.code = t.payment_type
WHERE {YEAR_2020_SQL} AND t.tip_amount IS NOT NULL
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Tip report records and rejects


TIP_RECORD_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("payment_code", T.IntegerType()),
    T.StructField("tip", T.DoubleType()),
])


def tip_records(trips: DataFrame, year: int = 2020) -> DataFrame:
    """The report's intermediate records: month, payment code (unchecked) and tip of
    every trip of ``year`` with a payment code."""
    return (picked_up_between(trips, *year_bounds(year)).where(F.col("payment_type").isNotNull())
            .select(month_key(_pickup()).alias("month"), F.col("payment_type").alias("payment_code"),
                    F.col("tip_amount").alias("tip")))


def tip_map_records_job(spark: SparkSession, data_dir: str, records_dir: str | None = None) -> DataFrame:
    """Write the intermediate records as headerless space-separated text and read them back."""
    path = records_dir or fresh_path(spark, "tip_records")
    write_space_separated(tip_records(_trips(spark, data_dir)), path)
    return read_space_separated(spark, path, TIP_RECORD_SCHEMA)


TIP_MAP_RECORDS_SQL = f"""
SELECT {MONTH_SQL} AS month, payment_type AS payment_code, tip_amount AS tip
FROM trips WHERE {YEAR_2020_SQL} AND payment_type IS NOT NULL
"""


def tip_report_rejects(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Trips of ``year`` with a payment code that the tip report cannot accept, with the reason."""
    code = F.col("payment_type")
    unknown = ~code.between(1, 6)
    rejects = picked_up_between(trips, *year_bounds(year)).where(
        code.isNotNull() & (unknown | F.col("tip_amount").isNull()))
    reason = F.when(unknown, F.lit("unknown_payment")).otherwise(F.lit("missing_tip"))
    return rejects.select(*TRIP_COLUMNS, reason.alias("reason"))


def tip_report_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_report_rejects(_trips(spark, data_dir))


TIP_REPORT_REJECTS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)},
       CASE WHEN payment_type NOT BETWEEN 1 AND 6 THEN 'unknown_payment' ELSE 'missing_tip' END AS reason
FROM trips
WHERE {YEAR_2020_SQL} AND payment_type IS NOT NULL
  AND (payment_type NOT BETWEEN 1 AND 6 OR tip_amount IS NULL)
"""


# --------------------------------------------------------------------------
# Monthly tip report from the raw CSV export

_NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
RAW_TIP_RECORD_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("tip", T.StringType()),
])


def csv_tip_records(records: DataFrame, year: int = 2020, strict: bool = True) -> DataFrame:
    """Map step over the raw export lines: (month, code, tip) as text for every line
    of ``year`` with a payment code.  A line without exactly 18 fields or with an
    unreadable pickup is invalid (fails in ``strict``, else dropped)."""
    lines = trip_csv.data_lines(records).withColumn("f", trip_csv.split_quoted(F.col("text")))
    pickup = trip_csv.parse_timestamp(F.get(F.col("f"), 1))
    lines = lines.withColumn("pickup", pickup)
    valid = (F.size("f") == trip_csv.FIELD_COUNT) & F.col("pickup").isNotNull()
    checked = _check_or_drop(lines, valid, "trip line that does not parse", strict)
    code = F.get(F.col("f"), 9)
    taking = checked.where(in_year(F.col("pickup"), year) & (code != ""))
    return taking.select(month_key(F.col("pickup")).alias("month"), code.alias("code"),
                         F.get(F.col("f"), 13).alias("tip"))


def reduce_tip_records(records: DataFrame, strict: bool = True) -> DataFrame:
    """Reduce step: decode the code, check the tip, mean tip per month and payment name."""
    code = F.when(F.col("code").rlike(r"^[+-]?\d+$"), F.col("code").try_cast("int"))
    name = decode(code, PAYMENT_NAMES)
    tip = F.when(F.col("tip").rlike(_NUMBER_RE), F.col("tip").try_cast("double"))
    typed = records.select("month", name.alias("payment_type"), tip.alias("tip"))
    valid = F.col("payment_type").isNotNull() & F.col("tip").isNotNull()
    checked = _check_or_drop(typed, valid, "tip record with an unknown payment code or no tip", strict)
    return checked.groupBy("month", "payment_type").agg(F.avg("tip").alias("tip_average_amount"))


def monthly_tips_from_csv(spark: SparkSession, records: DataFrame, work_dir: str, year: int = 2020,
                          strict: bool = True) -> DataFrame:
    """Map lines to text records under ``work_dir``, read them back and reduce."""
    write_space_separated(csv_tip_records(records, year, strict), work_dir)
    return reduce_tip_records(read_space_separated(spark, work_dir, RAW_TIP_RECORD_SCHEMA), strict)


def monthly_tips_from_csv_job(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                              strict: bool = False) -> DataFrame:
    """The tip report over the raw export lines of a data folder, lenient by default."""
    records = read_table(spark, data_dir, "trip_records")
    report = written_once(monthly_tips_from_csv(spark, records, fresh_path(spark, "csv_tip_records"), strict=strict))
    write_csv_report(report, report_dir or work_path(spark, "reports", "taxi_monthly_tips_from_csv"), REPORT_HEADER)
    return report


# --------------------------------------------------------------------------
# Raw CSV ingestion


def ingest_export(spark: SparkSession, records: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the export lines once and write the typed trips to ``table_dir/trips``
    and the quarantine next to them in ``table_dir/rejects`` (both replaced);
    returns both tables as written."""
    parsed = trip_csv.parse_trip_lines(records).persist()
    trip_csv.rejected_lines(parsed).write.mode("overwrite").parquet(f"{table_dir}/rejects")
    trip_csv.typed_trips(parsed).write.mode("overwrite").parquet(f"{table_dir}/trips")
    parsed.unpersist()
    return spark.read.parquet(f"{table_dir}/trips"), spark.read.parquet(f"{table_dir}/rejects")


def trip_csv_ingest_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Typed trips from the raw export lines; the quarantine is written beside them."""
    trips, _ = ingest_export(spark, read_table(spark, data_dir, "trip_records"),
                             table_dir or fresh_path(spark, "ingest"))
    return trips


def trip_csv_rejects_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The quarantine of the raw export lines, written next to the typed trips."""
    _, rejects = ingest_export(spark, read_table(spark, data_dir, "trip_records"),
                               table_dir or fresh_path(spark, "ingest"))
    return rejects


# The export's lines split into fields in SQL: a tokenizing regex takes either
# a quoted field (doubled quotes inside) or a run of other characters, each
# followed by a comma; quotes are then removed.
_FIELDS_SQL = r"""
WITH lines AS (
  SELECT file_name, line_number, line, regexp_replace(line, '\r$', '') AS text
  FROM trip_records WHERE file_name LIKE '%.csv' AND line_number > 1),
split AS (
  SELECT file_name, line_number, line,
         list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM lines WHERE trim(text) <> '')
SELECT * FROM split
"""


def _ts_ok_sql(i: int) -> str:
    return (f"(regexp_full_match(f[{i}], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND try_strptime(f[{i}], '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def _reason_sql() -> str:
    ints = " AND ".join(f"(f[{i}] = '' OR (regexp_full_match(f[{i}], '[+-]?\\d+') "
                        f"AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))" for i in trip_csv.INTEGER_FIELDS)
    decs = " AND ".join(f"(f[{i}] = '' OR regexp_full_match(f[{i}], '[+-]?(\\d+\\.?\\d*|\\.\\d+)'))"
                        for i in trip_csv.DECIMAL_FIELDS)
    return (f"CASE WHEN len(f) <> 18 THEN 'field_count' "
            f"WHEN NOT ({_ts_ok_sql(2)} AND {_ts_ok_sql(3)}) THEN 'bad_timestamp' "
            f"WHEN NOT ({ints} AND {decs}) THEN 'bad_number' END")


def _typed_sql() -> str:
    cols = []
    for i, (name, dtype) in enumerate(TRIP_FIELDS, start=1):
        kind = dtype.simpleString()
        if i in trip_csv.TIMESTAMP_FIELDS:
            cols.append(f"try_strptime(f[{i}], '%Y-%m-%d %H:%M:%S') AS {name}")
        elif kind == "string":
            cols.append(f"NULLIF(f[{i}], '') AS {name}")
        else:
            sql_type = "INTEGER" if kind == "int" else "DOUBLE"
            cols.append(f"TRY_CAST(NULLIF(f[{i}], '') AS {sql_type}) AS {name}")
    return ", ".join(cols)


TRIP_CSV_REJECTS_SQL = (f"SELECT file_name, line_number, line, reason FROM "
                        f"(SELECT *, {_reason_sql()} AS reason FROM ({_FIELDS_SQL})) WHERE reason IS NOT NULL")

TRIP_CSV_INGEST_SQL = (f"SELECT {_typed_sql()}, file_name, line_number FROM "
                       f"(SELECT *, {_reason_sql()} AS reason FROM ({_FIELDS_SQL})) WHERE reason IS NULL")


MONTHLY_TIPS_FROM_CSV_SQL = f"""
SELECT concat(year(x.p), '-', month(x.p)) AS month, pay.name AS payment_type,
       avg(CAST(x.tip AS DOUBLE)) AS tip_average_amount
FROM (SELECT try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS p, f[10] AS code, f[14] AS tip
      FROM ({_FIELDS_SQL}) WHERE len(f) = 18 AND {_ts_ok_sql(2)}) x
JOIN {PAYMENTS_SQL} pay ON regexp_full_match(x.code, '[+-]?\\d+') AND TRY_CAST(x.code AS INTEGER) = pay.code
WHERE x.p >= TIMESTAMP '2020-01-01' AND x.p < TIMESTAMP '2021-01-01'
  AND regexp_full_match(x.tip, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
GROUP BY ALL
"""


TRIP_TIME_STRINGS_SQL = r"""
SELECT f[1] AS vendor_id, f[2] AS tpep_pickup_datetime, f[3] AS tpep_dropoff_datetime, file_name, line_number
FROM (SELECT file_name, line_number, string_split(regexp_replace(line, '\r$', ''), ',') AS f,
             regexp_replace(line, '\r$', '') AS text
      FROM trip_records WHERE file_name LIKE '%.csv' AND line_number > 1)
WHERE trim(text) <> ''
"""


# --------------------------------------------------------------------------
# Payment reports


def revenue_by_payment(trips: DataFrame, day: str | dt.date = "2021-01-19", whole_day: bool = False) -> DataFrame:
    """Total amount per payment name, ascending.

    By default only pickups at exactly midnight of ``day`` count, as comparing
    the timestamp with the date does; ``whole_day`` takes the calendar day.
    """
    rows = picked_up_between(trips, *day_bounds(day)) if whole_day else picked_up_at(trips, day_bounds(day)[0])
    named = rows.select(decode(F.col("payment_type"), PAYMENT_NAMES).alias("name"), "total_amount")
    return (named.where(F.col("name").isNotNull())
            .groupBy("name").agg(F.sum("total_amount").alias("total_sum_amount"))
            .orderBy("total_sum_amount"))


def revenue_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment(_trips(spark, data_dir))


def revenue_by_payment_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment(_trips(spark, data_dir), whole_day=True)


REVENUE_BY_PAYMENT_SQL = f"""
SELECT p.name, sum(t.total_amount) AS total_sum_amount
FROM trips t JOIN {PAYMENTS_SQL} p ON p.code = t.payment_type
WHERE t.tpep_pickup_datetime = TIMESTAMP '2021-01-19 00:00:00'
GROUP BY p.name ORDER BY total_sum_amount
"""

REVENUE_BY_PAYMENT_DAY_SQL = f"""
SELECT p.name, sum(t.total_amount) AS total_sum_amount
FROM trips t JOIN {PAYMENTS_SQL} p ON p.code = t.payment_type
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2021-01-19' AND t.tpep_pickup_datetime < TIMESTAMP '2021-01-20'
GROUP BY p.name ORDER BY total_sum_amount
"""


def trips_by_payment(trips: DataFrame) -> DataFrame:
    """Trips per payment name, most frequent first."""
    named = trips.select(decode(F.col("payment_type"), PAYMENT_NAMES).alias("name"))
    return (named.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select("trip_count", "name").orderBy(F.desc("trip_count"), "name"))


def trips_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_payment(_trips(spark, data_dir))


TRIPS_BY_PAYMENT_SQL = f"""
SELECT count(*) AS trip_count, p.name
FROM trips t JOIN {PAYMENTS_SQL} p ON p.code = t.payment_type
GROUP BY p.name ORDER BY trip_count DESC, p.name
"""


def fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per payment name: trips and approximate median and 90th percentile fare,
    from mergeable quantile summaries (rank error at most ``1/accuracy``)."""
    named = trips.select(decode(F.col("payment_type"), PAYMENT_NAMES).alias("name"), "fare_amount")
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (named.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("name", "trips", F.col("q")[0].alias("p50_fare"), F.col("q")[1].alias("p90_fare")))


def fare_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_quantiles(_trips(spark, data_dir))


def payment_mix_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips, trips with a payment code, and card and cash shares of those."""
    code = F.col("payment_type")
    per_zone = trips.groupBy("pulocation_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(code).alias("paid_trips"),
        F.count_if(code == 1).alias("card"),
        F.count_if(code == 2).alias("cash"),
    )
    paid = F.col("paid_trips")
    return per_zone.select(
        "pulocation_id", "trips", "paid_trips",
        F.when(paid > 0, F.col("card") / paid).alias("card_share"),
        F.when(paid > 0, F.col("cash") / paid).alias("cash_share"))


def payment_mix_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_by_zone(_trips(spark, data_dir))


PAYMENT_MIX_BY_ZONE_SQL = """
SELECT pulocation_id, count(*) AS trips, count(payment_type) AS paid_trips,
       CASE WHEN count(payment_type) > 0 THEN (count(*) FILTER (WHERE payment_type = 1)) / count(payment_type) END AS card_share,
       CASE WHEN count(payment_type) > 0 THEN (count(*) FILTER (WHERE payment_type = 2)) / count(payment_type) END AS cash_share
FROM trips GROUP BY pulocation_id
"""


def daily_revenue(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Per pickup date of ``year`` and payment code (NULL is a group): trips, revenue, tips."""
    return (picked_up_between(trips, *year_bounds(year))
            .groupBy(F.to_date(_pickup()).alias("pickup_date"), "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips")))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(_trips(spark, data_dir))


DAILY_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, payment_type, count(*) AS trips,
       sum(total_amount) AS revenue, coalesce(sum(tip_amount), 0) AS tips
FROM trips WHERE {YEAR_2020_SQL}
GROUP BY ALL
"""


def tip_rate_by_month(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Per month ('2020-03') of ``year``: card trips with a positive fare and a tip, and
    total tips over total fares."""
    card = picked_up_between(trips, *year_bounds(year)).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return (card.groupBy(month_label(_pickup()).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")))


def tip_rate_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_month(_trips(spark, data_dir))


TIP_RATE_BY_MONTH_SQL = f"""
SELECT {MONTH_PADDED_SQL} AS month, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM trips
WHERE {YEAR_2020_SQL} AND payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Trip time and zone reports


def trip_duration_stats(trips: DataFrame, year: int = 2020, long_minutes: float = 180) -> DataFrame:
    """Per month ('2020-03') of ``year``: trips, mean duration in minutes (negatives
    included), trips ending before they start and trips over ``long_minutes``."""
    duration = minutes_between(_pickup(), _dropoff())
    return (picked_up_between(trips, *year_bounds(year))
            .select(month_label(_pickup()).alias("month"), duration.alias("d"), (_dropoff() < _pickup()).alias("neg"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("d").alias("avg_duration_min"),
                 F.count_if(F.col("neg")).alias("negative_durations"),
                 F.count_if(F.col("d") > long_minutes).alias("long_trips")))


def trip_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_stats(_trips(spark, data_dir))


TRIP_DURATION_STATS_SQL = f"""
SELECT {MONTH_PADDED_SQL} AS month, count(*) AS trips, avg({DURATION_MIN_SQL}) AS avg_duration_min,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_durations,
       count(*) FILTER (WHERE {DURATION_MIN_SQL} > 180) AS long_trips
FROM trips WHERE {YEAR_2020_SQL}
GROUP BY ALL
"""


def hourly_demand(trips: DataFrame, year: int = 2020) -> DataFrame:
    """Per pickup weekday (Monday 1) and hour of ``year``: trips, mean distance and duration."""
    return (picked_up_between(trips, *year_bounds(year))
            .groupBy(iso_weekday(_pickup()).alias("weekday"), F.hour(_pickup()).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
                 F.avg(minutes_between(_pickup(), _dropoff())).alias("avg_duration_min")))


def hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(_trips(spark, data_dir))


HOURLY_DEMAND_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(trip_distance) AS avg_distance, avg({DURATION_MIN_SQL}) AS avg_duration_min
FROM trips WHERE {YEAR_2020_SQL}
GROUP BY ALL
"""


def zone_pickups(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips, share of all trips, mean fare and mean tip.

    The share's denominator is a window sum over the per-zone aggregate, whose
    size is bounded by the zone list, not by the number of trips.
    """
    per_zone = trips.groupBy("pulocation_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"), F.avg("tip_amount").alias("avg_tip"))
    total = F.sum("trips").over(Window.partitionBy())
    return per_zone.select("pulocation_id", "trips", (F.col("trips") / total).alias("share"), "avg_fare", "avg_tip")


def zone_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pickups(_trips(spark, data_dir))


ZONE_PICKUPS_SQL = """
SELECT pulocation_id, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip
FROM trips GROUP BY pulocation_id
"""


def zone_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) pairs with mean fare and distance."""
    routes = trips.groupBy("pulocation_id", "dolocation_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"))
    return top_k(routes, "trips", k, ["pulocation_id", "dolocation_id"])


def zone_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_routes(_trips(spark, data_dir))


ZONE_ROUTES_SQL = """
SELECT pulocation_id, dolocation_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM trips GROUP BY pulocation_id, dolocation_id
ORDER BY trips DESC, pulocation_id, dolocation_id LIMIT 20
"""


def approx_distinct_dropoffs(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per pickup zone: trips and a HyperLogLog++ estimate of distinct drop-off zones."""
    return trips.groupBy("pulocation_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dolocation_id", relative_sd).cast("double").alias("approx_dropoff_zones"))


def approx_distinct_dropoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_dropoffs(_trips(spark, data_dir))


def vendor_monthly(trips: DataFrame) -> DataFrame:
    """Per vendor name and pickup month ('2020-03'): trips, revenue, mean passengers."""
    named = trips.select(decode(F.col("vendor_id"), VENDOR_NAMES).alias("vendor_name"),
                         month_label(_pickup()).alias("month"), "total_amount", "passenger_count")
    return (named.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name", "month")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("passenger_count").alias("avg_passengers")))


def vendor_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_monthly(_trips(spark, data_dir))


VENDOR_MONTHLY_SQL = f"""
SELECT v.name AS vendor_name, {MONTH_PADDED_SQL} AS month, count(*) AS trips,
       sum(total_amount) AS revenue, avg(passenger_count) AS avg_passengers
FROM trips t JOIN {VENDORS_SQL} v ON v.code = t.vendor_id
GROUP BY ALL
"""


def rate_code_stats(trips: DataFrame) -> DataFrame:
    """Per rate code name: trips and mean distance, fare and total."""
    named = trips.select(decode(F.col("ratecode_id"), RATE_NAMES).alias("rate_name"),
                         "trip_distance", "fare_amount", "total_amount")
    return (named.where(F.col("rate_name").isNotNull()).groupBy("rate_name")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_distance"),
                 F.avg("fare_amount").alias("avg_fare"), F.avg("total_amount").alias("avg_total")))


def rate_code_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_code_stats(_trips(spark, data_dir))


RATE_CODE_STATS_SQL = f"""
SELECT r.name AS rate_name, count(*) AS trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total
FROM trips t JOIN {RATES_SQL} r ON r.code = t.ratecode_id
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# De-duplication, sampling, quality


def trip_dedup(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all 18 columns, NULL equal to NULL) with its copies."""
    return count_copies(trips.select(*TRIP_COLUMNS))


def trip_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_dedup(_trips(spark, data_dir))


TRIP_DEDUP_SQL = f"SELECT {', '.join(TRIP_COLUMNS)}, count(*) AS copies FROM trips GROUP BY ALL"


def trip_sample_job(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded sample of the stored trip rows, the same for any partitioning."""
    return row_sample(_trips(spark, data_dir).select(*TRIP_COLUMNS), fraction, seed)


# Violation rules checked on the trip table, as (label, predicate).
TRIP_RULES = [
    ("payment_type NOT IN (1, 2, 3, 4, 5, 6)", "payment_type NOT IN (1, 2, 3, 4, 5, 6)"),
    ("fare_amount < 0", "fare_amount < 0"),
    ("tip_amount < 0", "tip_amount < 0"),
    ("tpep_dropoff_datetime < tpep_pickup_datetime", "tpep_dropoff_datetime < tpep_pickup_datetime"),
    ("tpep_pickup_datetime < 2019-01-01 OR tpep_pickup_datetime >= 2022-01-01",
     "tpep_pickup_datetime < TIMESTAMP_NTZ'2019-01-01 00:00:00' "
     "OR tpep_pickup_datetime >= TIMESTAMP_NTZ'2022-01-01 00:00:00'"),
]


def quality_report(trips: DataFrame) -> DataFrame:
    """Size, completeness of all 18 columns, distinct pickup zones and rule-violation shares."""
    return standard_report(trips, TRIP_COLUMNS, "pulocation_id", TRIP_RULES)


QUALITY_REPORT_SQL = report_sql("trips", TRIP_COLUMNS, "pulocation_id", [
    (label, predicate.replace("TIMESTAMP_NTZ", "TIMESTAMP ")) for label, predicate in TRIP_RULES])


def quality_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    report = quality_report(_trips(spark, data_dir))
    return write_and_keep(report, report_dir or work_path(spark, "reports", "taxi_quality"), "overwrite")


# --------------------------------------------------------------------------
# Warehouse


def _new_database(spark: SparkSession, prefix: str = "taxi") -> tuple[str, str]:
    """A database name and location that no earlier run used."""
    token = uuid.uuid4().hex[:10]
    return f"{prefix}_{token}", work_path(spark, "warehouse", f"{prefix}_{token}.db")


def warehouse_load(spark: SparkSession, trips_path: str, database: str, location: str,
                   run_date: str | dt.date = "2020-01-01", mode: str = "append") -> DataFrame:
    """Build the warehouse and load one day; returns that day's fact partition.

    Creates the database, registers the raw trips with their declared schema,
    writes the three dimensions as ORC tables, creates the fact table
    partitioned by ``dt`` and inserts the run date's trips into ``dt = run date``.
    ``append`` adds the day again on a re-run; ``replace`` leaves one copy.
    """
    warehouse.create_database(spark, database, location)
    raw = warehouse.register_raw_trips(spark, database, trips_path)
    warehouse.load_dimensions(spark, database)
    fact = warehouse.create_fact_table(spark, database)
    warehouse.load_day(spark, fact, raw, run_date, mode)
    day = dt.date.fromisoformat(str(run_date))
    return spark.table(fact).where(F.col("dt") == F.lit(day))


def warehouse_load_job(spark: SparkSession, data_dir: str, run_date: str = "2020-01-01") -> DataFrame:
    """One load of one day into a new warehouse."""
    database, location = _new_database(spark)
    return warehouse_load(spark, table_path(data_dir, "trips"), database, location, run_date)


WAREHOUSE_LOAD_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, DATE '2020-01-01' AS dt FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2020-01-02'
"""


# Days that the partition reload replaces unless told otherwise; one is repeated, as in a retried schedule.
RELOAD_DAYS = ["2020-01-01", "2020-01-02", "2020-01-01", "2021-01-19"]


def partition_reload(spark: SparkSession, trips_path: str, database: str, location: str,
                     days: list[str | dt.date]) -> DataFrame:
    """Replace the fact partitions of ``days`` (idempotently) and return the whole fact table."""
    warehouse.create_database(spark, database, location)
    raw = warehouse.register_raw_trips(spark, database, trips_path)
    fact = warehouse.create_fact_table(spark, database)
    warehouse.reload_days(spark, fact, raw, days)
    return spark.table(fact)


def partition_reload_job(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Load the days into a new warehouse."""
    database, location = _new_database(spark)
    return partition_reload(spark, table_path(data_dir, "trips"), database, location, days or RELOAD_DAYS)


PARTITION_RELOAD_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, CAST(tpep_pickup_datetime AS DATE) AS dt FROM trips
WHERE CAST(tpep_pickup_datetime AS DATE) IN ({", ".join(f"DATE '{d}'" for d in sorted(set(RELOAD_DAYS)))})
"""


# --------------------------------------------------------------------------
# Month-over-month trend per pickup zone


def zone_monthly_trend(trips: DataFrame) -> DataFrame:
    """Per pickup zone and month ('2020-03'): trips and revenue, with the change in
    trips against the zone's previous month that has trips (NULL for its first).

    The trips are aggregated per (zone, month) first; the window that looks
    back one month then runs over at most one row per month of each zone, so a
    hot zone costs no more than any other.
    """
    monthly = (trips.groupBy("pulocation_id", month_label(_pickup()).alias("month"))
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    previous = F.lag("trips").over(Window.partitionBy("pulocation_id").orderBy("month"))
    return monthly.withColumn("trips_change", F.col("trips") - previous)


def zone_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_monthly_trend(_trips(spark, data_dir))


ZONE_MONTHLY_TREND_SQL = f"""
SELECT pulocation_id, month, trips, revenue,
       trips - lag(trips) OVER (PARTITION BY pulocation_id ORDER BY month) AS trips_change
FROM (SELECT pulocation_id, {MONTH_PADDED_SQL} AS month, count(*) AS trips, sum(total_amount) AS revenue
      FROM trips GROUP BY ALL)
"""


# --------------------------------------------------------------------------
# Days whose rows or completeness depart from the weeks before


def daily_anomalies(trips: DataFrame, history_days: int = 28, fewest: int = 7, deviations: float = 3.0) -> DataFrame:
    """Per pickup date: its rows and the completeness of every column, set against the days before.

    ``expected`` is the metric's mean over those of the ``history_days`` calendar days
    before that have rows, NULL if fewer than ``fewest`` do.  A value is an anomaly if
    it lies more than ``deviations`` standard deviations of that history from it (plus
    a millionth, for a history without any spread).

    One aggregation reduces the trips to one row per date; the windows run over those.
    """
    daily = (trips.groupBy(_pickup().cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{i}") for i, c in enumerate(TRIP_COLUMNS)])
             .where(F.col("day").isNotNull()))

    def metric(instance: str, name: str, value: Column) -> Column:
        return F.struct(F.lit(instance).alias("instance"), F.lit(name).alias("name"), value.alias("value"))

    metrics = F.array(metric("*", "Size", F.col("rows").cast("double")),
                      *[metric(c, "Completeness", F.col(f"n_{i}") / F.col("rows")) for i, c in enumerate(TRIP_COLUMNS)])
    history = (Window.partitionBy("instance", "name").orderBy(F.unix_date("day")).rangeBetween(-history_days, -1))
    value = F.col("value")
    known = F.count(value).over(history) >= fewest
    return (daily.select("day", F.inline(metrics))
            .withColumn("expected", F.when(known, F.avg(value).over(history)))
            .withColumn("spread", F.stddev_pop(value).over(history))
            .select("day", "instance", "name", "value", "expected", F.coalesce(
                F.abs(value - F.col("expected")) > deviations * F.col("spread") + 0.000001,
                F.lit(False)).alias("is_anomaly")))


def daily_anomalies_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    report = daily_anomalies(_trips(spark, data_dir))
    return write_and_keep(report, report_dir or work_path(spark, "reports", "taxi_daily_anomalies"), "overwrite")


_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT CAST(tpep_pickup_datetime AS DATE) AS day, '{c}' AS instance, 'Completeness' AS name, "
    f"count({c}) / count(*) AS value FROM trips GROUP BY ALL" for c in TRIP_COLUMNS)
DAILY_ANOMALIES_SQL = f"""
WITH m AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, '*' AS instance, 'Size' AS name,
                  CAST(count(*) AS DOUBLE) AS value FROM trips GROUP BY ALL
           UNION ALL {_COMPLETENESS_SQL}),
h AS (SELECT m.day, m.instance, m.name, any_value(m.value) AS value, stddev_pop(p.value) AS spread,
             CASE WHEN count(p.value) >= 7 THEN avg(p.value) END AS expected
      FROM m LEFT JOIN m p ON p.instance = m.instance AND p.name = m.name AND p.day BETWEEN m.day - 28 AND m.day - 1
      GROUP BY ALL)
SELECT day, instance, name, value, expected,
       coalesce(abs(value - expected) > 3 * spread + 0.000001, false) AS is_anomaly
FROM h
"""


# --------------------------------------------------------------------------
# Demand forecast per pickup zone


def zone_demand_forecast(trips: DataFrame, month: str | dt.date = "2020-12-01", weeks: int = 8) -> DataFrame:
    """Expected pickups of every zone on every day of a month, beside the real ones and a naive forecast.

    The model is a Poisson regression with one factor per zone and one per weekday,
    fitted on the last ``weeks`` whole weeks before the month.  Its maximum likelihood
    fit needs no search: a zone's expected pickups on a weekday are the product of both
    totals over the grand total.  Trips of the month and later never enter it.

    ``naive_trips`` are the pickups on the last same weekday before the month.  Zones
    are those with any earlier pickup; days without trips have their row too.

    The trips are counted per zone and day once; what is kept of a zone after that are
    the counts of at most 38 days.
    """
    start = month if isinstance(month, dt.date) else dt.date.fromisoformat(month)
    start = start.replace(day=1)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    first = start - dt.timedelta(weeks=weeks)
    day = F.col("day")
    fitted = (day >= F.lit(first)) & (day < F.lit(start))
    daily = written_once(
        trips.where(_pickup() < ts_literal(dt.datetime.combine(end, dt.time())))
        .groupBy("pulocation_id", _pickup().cast("date").alias("day")).agg(F.count(F.lit(1)).alias("trips")))

    recent = day >= F.lit(start - dt.timedelta(days=7))
    zones = (daily.groupBy("pulocation_id")
             .agg(F.min("day").alias("earliest"),
                  F.coalesce(F.sum(F.when(fitted, F.col("trips"))), F.lit(0)).alias("zone_trips"),
                  F.map_from_entries(F.collect_list(F.when(recent, F.struct("day", "trips")))).alias("on_day"))
             .where(F.col("earliest") < F.lit(start)))
    weekdays = (daily.where(fitted).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("trips").alias("weekday_trips"))
                .withColumn("all_trips", F.sum("weekday_trips").over(Window.partitionBy())))
    days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    same_weekday = F.date_sub(F.lit(start), 7 - F.pmod(F.date_diff("day", F.lit(start)), F.lit(7)))
    expected = F.col("zone_trips") * F.col("weekday_trips") / F.col("all_trips") / weeks

    def trips_on(date: Column) -> Column:
        return F.coalesce(F.try_element_at("on_day", date), F.lit(0)).cast("bigint")

    return (zones.withColumn("day", F.explode(days)).withColumn("weekday", F.weekday("day"))
            .join(guarded_broadcast(weekdays), "weekday", "left")
            .select("pulocation_id", "day", trips_on(day).alias("trips"), trips_on(same_weekday).alias("naive_trips"),
                    F.coalesce(expected, F.lit(0.0)).alias("forecast")))


def zone_demand_forecast_job(spark: SparkSession, data_dir: str, month: str = "2020-12-01") -> DataFrame:
    return zone_demand_forecast(_trips(spark, data_dir), month)


# --------------------------------------------------------------------------
# Quality of any range of days


def quality_history(trips: DataFrame, states_dir: str, first: str = "2020-01-01", last: str = "2020-12-31") -> DataFrame:
    """Save one quality state per pickup date and report the dates from ``first`` to ``last`` from the states."""
    numbers = [f.name for f in TRIP_SCHEMA if isinstance(f.dataType, T.DoubleType)]
    save_states(daily_states(trips, F.to_date(_pickup()), TRIP_COLUMNS, numbers), states_dir)
    return history_report(trips.sparkSession, states_dir, first, last)


def quality_history_job(spark: SparkSession, data_dir: str, states_dir: str | None = None) -> DataFrame:
    return quality_history(_trips(spark, data_dir), states_dir or fresh_path(spark, "taxi_quality_states"))
