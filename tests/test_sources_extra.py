"""External CSV tables over an export folder, the paged API source and Python-model scoring."""

from __future__ import annotations

import os
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dunlin.ml.scoring import score_with_udf
from dunlin.session import fresh_path
from dunlin.sources import trip_csv, warehouse
from dunlin.sources.api_pages import read_api_pages
from dunlin.sources.files import read_table
from dunlin.sources.json_pages import flatten_pages


def _write_export(records, folder):
    files = defaultdict(list)
    for r in records:
        files[r.file_name].append((r.line_number, r.line))
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(lines)) + "\n")


def test_two_external_tables_over_the_export(spark, sf001, scratch):
    records = read_table(spark, sf001, "trip_records")
    _write_export(records.collect(), scratch)
    database = "export_" + uuid.uuid4().hex[:8]
    warehouse.create_database(spark, database, fresh_path(spark, database))
    raw = warehouse.register_raw_trips(spark, database, scratch, fmt="csv")
    strings = warehouse.register_time_strings(spark, database, scratch)
    want = Counter(tuple(r) for r in trip_csv.time_strings(records)
                   .select("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime").collect())
    got = Counter(tuple(r) for r in spark.table(strings).collect())
    assert got == want
    assert spark.table(raw).count() == sum(want.values())
    typed = spark.table(raw).where(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert typed > 0.9 * sum(want.values())


def test_header_skipping_on_an_existing_table(spark, scratch):
    # Export files made up for the test: blank lines, a header-only file and a notes file.
    texts = {"a.csv": "h1,h2,h3\n1,x,y\n\n  \n2,x\n", "b.csv": "h1,h2,h3\n", "notes.txt": "h\n1\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as out:
            out.write(text)
    database = "headers_" + uuid.uuid4().hex[:8]
    warehouse.create_database(spark, database, fresh_path(spark, database))
    table = warehouse.register_time_strings(spark, database, scratch, header=False)
    assert {r.vendor_id for r in spark.table(table).collect()} == {"h1", "1", "2"}
    report = sorted(tuple(r) for r in warehouse.switch_on_header_skipping(spark, table).collect())
    assert report == [("a.csv", 3, 2), ("b.csv", 1, 0)]
    warehouse.skip_headers(spark, table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "x", "y"), ("2", "x", None)]
    assert {name: open(os.path.join(scratch, name), encoding="utf-8").read() for name in texts} == texts


def test_api_pages_source_reads_every_page(spark, sf001, scratch):
    pages = read_table(spark, sf001, "location_pages").collect()
    for r in pages:
        with open(os.path.join(scratch, f"page-{r.page}.json"), "w", encoding="utf-8") as out:
            out.write(r.body)
    fetched = read_api_pages(spark, "file://" + scratch + "/page-{page}.json", len(pages))
    assert fetched.rdd.getNumPartitions() == len(pages)
    assert sorted(tuple(r) for r in fetched.collect()) == sorted((r.page, r.body) for r in pages)
    assert flatten_pages(fetched).count() == flatten_pages(read_table(spark, sf001, "location_pages")).count()


def test_score_with_python_model(spark, odd_dir):
    drivers = read_table(spark, odd_dir, "drivers_test")
    columns = ["age", "speeding_penalties", "total_car_accident"]

    def make_predict_fn():
        import numpy as np
        weights = np.array([0.01, 0.5, 0.7])  # fixed weights of a made-up linear model

        def predict(age, speeding, accidents):
            return ((weights[0] * age + weights[1] * speeding + weights[2] * accidents) > 2.0).astype("float64")
        return predict

    scored = score_with_udf(drivers, make_predict_fn, columns)
    expected = F.when(F.col("age").isNotNull(),
                      F.when(0.01 * F.col("age") + 0.5 * F.col("speeding_penalties")
                             + 0.7 * F.col("total_car_accident") > 2.0, 1.0).otherwise(0.0))
    mismatches = scored.where(~F.col("prediction").eqNullSafe(expected)).count()
    assert mismatches == 0
    assert scored.columns == drivers.columns + ["prediction"]
    assert scored.count() == drivers.count()


@pytest.mark.parametrize("weights", [(1.0, 0.0)])
def test_score_with_udf_all_columns(spark, weights):
    df = spark.createDataFrame([(1.0, 5.0), (-1.0, 2.0), (None, 1.0)], "x double, y double")

    def make_predict_fn():
        def predict(x, y):
            return (x * weights[0] + y * weights[1] > 0).astype("float64")
        return predict

    got = [r.prediction for r in score_with_udf(df, make_predict_fn).collect()]
    assert got == [1.0, 0.0, None]
