"""Raw trip CSV lines: validation rules, laws over the export, and a brute-force tip report."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dunlin.plans import taxi
from dunlin.sources import trip_csv
from dunlin.sources.files import read_table

GOOD = "2,2020-03-01 10:00:00,2020-03-01 10:20:00,1,2.5,1,N,161,230,1,12.5,0.5,0.5,3.25,0,0.3,17.05,2.5"
HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID," \
         "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount," \
         "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"


def _quoted(line: str) -> str:
    return ",".join(f'"{f}"' for f in line.split(","))


# Lines made up for the test, covering each rule.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD + "\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, GOOD.replace(",N,", ',"N,Y",')),
    ("a.csv", 6, GOOD.replace("2020-03-01 10:00:00", "2020/03/01 10:00:00")),
    ("a.csv", 7, GOOD.replace("2020-03-01 10:00:00", "2020-02-31 10:00:00")),
    ("a.csv", 8, GOOD.replace(",12.5,", ",abc,")),
    ("a.csv", 9, ",".join(GOOD.split(",")[:8])),
    ("a.csv", 10, GOOD.replace(",1,N,", ",,N,").replace(",3.25,", ",,")),
    ("b.csv", 1, _quoted(HEADER)),
    ("b.csv", 2, _quoted(GOOD)),
    ("b.csv", 3, "   "),
    ("notes.txt", 1, "export notes"),
    ("notes.txt", 2, GOOD),
    ("empty.csv", 1, HEADER),
    ("a.csv", 11, GOOD.replace(",161,", ",1.5,")),
    ("a.csv", 12, GOOD.replace("2020-03-01 10:20:00", "")),
    ("a.csv", 13, GOOD.replace("2020-03-01 10:20:00", "2020-03-01 10:20:60")),
    ("a.csv", 14, GOOD.replace("2020-03-01 10:20:00", "2020-03-01 24:00:00")),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(LINES, "file_name string, line_number int, line string")


def test_rules_on_made_up_lines(records):
    typed, rejects = trip_csv.ingest(records)
    got = {(r.file_name, r.line_number): r for r in typed.collect()}
    reasons = {(r.file_name, r.line_number): r.reason for r in rejects.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("a.csv", 10), ("b.csv", 2)}
    assert reasons == {("a.csv", 6): "bad_timestamp", ("a.csv", 7): "bad_timestamp",
                       ("a.csv", 8): "bad_number", ("a.csv", 9): "field_count",
                       ("a.csv", 11): "bad_number", ("a.csv", 12): "bad_timestamp",
                       ("a.csv", 13): "bad_timestamp", ("a.csv", 14): "bad_timestamp"}
    row = got[("a.csv", 2)]
    assert row.vendor_id == "2" and row.tpep_pickup_datetime == dt.datetime(2020, 3, 1, 10)
    assert row.congestion_surcharge == 2.5 and row.pulocation_id == 161
    assert got[("a.csv", 5)].store_and_fwd_flag == "N,Y"
    assert got[("a.csv", 10)].ratecode_id is None and got[("a.csv", 10)].tip_amount is None
    assert got[("b.csv", 2)] == got[("a.csv", 2)].asDict() | {"file_name": "b.csv"} or \
        got[("b.csv", 2)].fare_amount == 12.5


@pytest.mark.parametrize("job,sql", [(taxi.trip_csv_ingest_job, taxi.TRIP_CSV_INGEST_SQL),
                                     (taxi.trip_csv_rejects_job, taxi.TRIP_CSV_REJECTS_SQL),
                                     (taxi.monthly_tips_from_csv_job, taxi.MONTHLY_TIPS_FROM_CSV_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, folder, job, sql):
    from tests.oracle import check_against_sql
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_strings_match_sql(spark, data_root, folder):
    from tests.oracle import check_against_sql
    data_dir = os.path.join(data_root, folder)
    check_against_sql(trip_csv.time_strings(read_table(spark, data_dir, "trip_records")), data_dir, taxi.TRIP_TIME_STRINGS_SQL)


def test_time_strings_keep_quotes(records):
    rows = {(r.file_name, r.line_number): r for r in trip_csv.time_strings(records).collect()}
    assert rows[("b.csv", 2)].vendor_id == '"2"'
    assert rows[("a.csv", 9)].tpep_dropoff_datetime == "2020-03-01 10:20:00"
    assert ("a.csv", 1) not in rows and ("a.csv", 4) not in rows and ("notes.txt", 2) not in rows


def test_every_data_line_lands_once(spark, sf001):
    records = read_table(spark, sf001, "trip_records")
    typed, rejects = trip_csv.ingest(records)
    typed_keys = {(r.file_name, r.line_number) for r in typed.select("file_name", "line_number").collect()}
    reject_keys = {(r.file_name, r.line_number) for r in rejects.select("file_name", "line_number").collect()}
    assert not typed_keys & reject_keys
    expected = {(r.file_name, r.line_number) for r in records.collect()
                if r.file_name.endswith(".csv") and r.line_number > 1
                and re.sub("\r$", "", r.line).strip() != ""}
    assert typed_keys | reject_keys == expected
    assert len(typed_keys) > 0.9 * len(expected)


def test_folder_round_trip(spark, sf001, scratch):
    table = read_table(spark, sf001, "trip_records")
    by_file = defaultdict(list)
    for r in table.collect():
        by_file[r.file_name].append((r.line_number, r.line))
    for name, lines in by_file.items():
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as out:
            out.write("\n".join(line for _, line in sorted(lines)) + "\n")
    back = trip_csv.read_line_records(spark, scratch)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    # the same numbering when every file is cut into many small splits
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        split = trip_csv.read_line_records(spark, scratch)
        assert split.rdd.getNumPartitions() > len(by_file)
        assert split.exceptAll(table).count() == 0 and table.exceptAll(split).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def _brute_force_tips(rows, year=2020):
    names = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
    sums = defaultdict(lambda: [0.0, 0])
    for r in rows:
        if not r.file_name.endswith(".csv") or r.line_number == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != 18:
            continue
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", fields[1]):
            continue
        try:
            pickup = dt.datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if pickup.year != year or fields[9] == "":
            continue
        if not re.fullmatch(r"[+-]?\d+", fields[9]) or int(fields[9]) not in names:
            continue
        try:
            tip = float(fields[13])
        except ValueError:
            continue
        key = (f"{pickup.year}-{pickup.month}", names[int(fields[9])])
        sums[key][0] += tip
        sums[key][1] += 1
    return {k: s / n for k, (s, n) in sums.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tips_from_csv_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = _brute_force_tips(read_table(spark, data_dir, "trip_records").collect())
    got = {(r.month, r.payment_type): r.tip_average_amount
           for r in taxi.monthly_tips_from_csv_job(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_tips_from_csv_strict_fails(spark, sf001):
    with pytest.raises(Exception):
        taxi.monthly_tips_from_csv_job(spark, sf001, strict=True).collect()


def test_lines_of_any_length_are_quarantined(spark):
    """Made-up lines: a quoted file that lost its line feeds, many doubled quotes, and quotes never closed."""
    lines = {2: ",".join(['"1"'] * 100_000), 3: '"' + '""' * 100_000 + '"', 4: '"a' * 50_000, 5: '"1,' * 50_000,
             6: "," * 200_000}
    made_up = spark.createDataFrame([("a.csv", k, line) for k, line in lines.items()],
                                    "file_name string, line_number int, line string")
    trips, rejects = trip_csv.ingest(made_up)
    assert trips.count() == 0
    assert {r["line_number"]: r["reason"] for r in rejects.collect()} == dict.fromkeys(lines, "field_count")
    sizes = trip_csv.parse_trip_lines(made_up).selectExpr("line_number", "size(fields) AS n").collect()
    assert {r["line_number"]: r["n"] for r in sizes} == {2: 100_000, 3: 1, 4: 1, 5: 50_001, 6: 200_001}


def test_fields_with_quotes(spark):
    cases = {'a,"b,c",d': ["a", "b,c", "d"], '"say ""hi""",': ['say "hi"', ""], '"open,b': ['"open', "b"], '"': ['"'],
             '""': [""], '"a"b,c': ['"a"b', "c"], "": [""]}
    frame = spark.createDataFrame([(t,) for t in cases], "t string")
    found = frame.select("t", trip_csv.split_quoted(F.col("t")).alias("f")).collect()
    assert {r["t"]: r["f"] for r in found} == cases


def test_the_fields_of_a_line_are_split_once(spark):
    # Each check and column used to split the line again, which took most of the time of an import.
    lines = spark.createDataFrame([("t.csv", 2, "1,2")], "file_name string, line_number int, line string")
    plan = trip_csv.typed_trips(trip_csv.parse_trip_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
