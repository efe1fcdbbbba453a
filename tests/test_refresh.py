"""Jobs see their input as it is now: tables are replaced in place between two calls of one session."""

from __future__ import annotations

import os
import shutil

import pytest

from dunlin.operators.sampling import row_sample
from dunlin.plans import catalog, drivers, flights, sessions, taxi
from dunlin.session import content_key
from dunlin.sources.files import read_table
from dunlin.sources.manifest import manifest_from_folder
from dunlin.streaming import jobs as streams

TABLES = ["flights", "airlines", "airports", "products", "sessions", "drivers_train", "drivers_test", "trips"]


@pytest.fixture()
def changing_dir(data_root, scratch):
    """A folder with the tables of the small scale, and a function that puts those of the larger one in their place."""
    def fill(scale: str) -> None:
        for table in TABLES:
            shutil.copyfile(os.path.join(data_root, scale, f"{table}.parquet"), os.path.join(scratch, f"{table}.parquet"))
    fill("sf0.001")
    return scratch, lambda: fill("sf0.01")


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [
    flights.top_aircraft_job, flights.top_routes_job, flights.airport_delays_job, flights.airline_reliability_job,
    flights.quality_report_job, catalog.quality_report_job, drivers.quality_report_job, sessions.quality_report_job,
    taxi.quality_report_job, taxi.monthly_tips_job, streams.airline_counts_job, streams.monthly_tips_job,
    streams.zone_hourly_job], ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_second_call_sees_replaced_tables(spark, changing_dir, sf001, job):
    folder, replace = changing_dir
    before = rows_of(job(spark, folder))
    replace()
    after = rows_of(job(spark, folder))
    assert after != before
    if "quality" not in job.__name__:  # reports hold shares that may differ in the last digit
        assert len(after) == len(rows_of(job(spark, sf001)))


@pytest.mark.parametrize("job, table", [
    (streams.airline_counts_job, "flights"), (streams.monthly_tips_job, "trips"), (streams.zone_hourly_job, "trips")])
def test_streams_read_tables_stored_as_folders(spark, scratch, sf001, job, table):
    read_table(spark, sf001, table).repartition(5).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    first = job(spark, scratch)
    columns = [c for c in first.columns if c != "tip_average_amount"]
    assert rows_of(first.select(columns)) == rows_of(job(spark, sf001).select(columns))
    assert rows_of(job(spark, scratch)) == rows_of(first)


def test_content_key_does_not_depend_on_the_working_directory(spark, sf001, monkeypatch):
    path = "file://" + os.path.abspath(os.path.join(sf001, "flights.parquet"))
    key = content_key(spark, path)
    monkeypatch.chdir("/")
    assert content_key(spark, path) == key


def test_row_sample_ignores_storage_and_draws_copies_separately(spark):
    table = spark.range(20_000).selectExpr("id % 50 AS a", "IF(id % 3 = 0, NULL, 'x') AS b")
    for seed in range(4):
        kept = row_sample(table, 0.1, seed, copies_at_once=37)
        assert 1830 < kept.count() < 2170
        assert rows_of(kept) == rows_of(row_sample(table.repartition(13), 0.1, seed))


def test_large_files_are_digested_as_small_ones(spark, scratch):
    for name, size in (("a.bin", 10), ("b.bin", 5000)):
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(bytes(size))
    assert rows_of(manifest_from_folder(spark, scratch)) == rows_of(manifest_from_folder(spark, scratch, max_row_bytes=100))
