"""The trip fact in files that reports by pickup date and by pickup zone can mostly skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.layout import write_two_way
from dunlin.session import fresh_path
from dunlin.sources.files import read_table
from dunlin.sources.schemas import TRIP_COLUMNS


def write_fact(trips: DataFrame, path: str) -> None:
    """Write every trip, unchanged, to a new Parquet table."""
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', tpep_pickup_datetime)")
    write_two_way(trips.select(*TRIP_COLUMNS), path, "pulocation_id", seconds)


def file_ranges(fact: DataFrame) -> DataFrame:
    """Per data file of the fact: its trips and the pickup times and zones it spans."""
    return (fact.groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count("*").alias("trips"), F.min("tpep_pickup_datetime").alias("first_pickup"),
                 F.max("tpep_pickup_datetime").alias("last_pickup"), F.min("pulocation_id").alias("min_zone"),
                 F.max("pulocation_id").alias("max_zone")))


def fact_layout_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the trips of a data folder as a fact table and return what each of its files spans."""
    path = path or fresh_path(spark, "warehouse", "trip_fact")
    trips = read_table(spark, data_dir, "trips")
    write_fact(trips, path)
    return file_ranges(spark.read.schema(trips.select(*TRIP_COLUMNS).schema).parquet(path))
