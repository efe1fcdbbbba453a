"""File readers and sinks.

Every job reads its inputs through ``read_table`` so that column pruning and
filter pushdown reach the Parquet scan, and writes through the small sink
helpers below so that the write mode is always explicit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dunlin.session import fresh_path


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a data folder.

    Without ``schema`` the types come from the file footer; with a declared
    schema the columns are read as declared and a file whose types differ
    fails the read instead of flowing on with other types.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def write_csv_report(df: DataFrame, path: str, header: list[str]) -> None:
    """Write a small report as one headed CSV file, replacing an earlier one.

    Reports here have a bounded number of rows (a few per month and code), so
    they are gathered into a single file that a spreadsheet can open.
    """
    renamed = df.toDF(*header)
    renamed.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_space_separated(df: DataFrame, path: str) -> None:
    """Write headerless, space-separated text records; NULL becomes an empty field."""
    df.write.mode("overwrite").option("sep", " ").option("header", False).csv(path)


def read_space_separated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless space-separated records back with a declared schema."""
    return spark.read.schema(schema).option("sep", " ").option("header", False) \
        .option("mode", "PERMISSIVE").csv(path)


def written_once(df: DataFrame) -> DataFrame:
    """Write a result to a folder of its own below the shared folder and return the written rows.

    The job runs once however often the rows are used, and nothing stays cached,
    so a later call of the same job sees the input as it is then.
    """
    path = fresh_path(df.sparkSession, "results")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_keep(df: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write a result (a mart or a report) to ``path`` and return the rows written by this call."""
    rows = written_once(df)
    rows.write.mode(mode).parquet(path)
    return rows
