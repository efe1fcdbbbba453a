"""Locations from the pages of a location API, and a manifest of the saved pages.

``location_pages`` holds one row per fetched page (page number and JSON body).
The daily job ranks the most-populated locations and replaces the content of
the warehouse target table with them; the other jobs flatten and summarise
the pages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.topk import top_k
from dunlin.session import work_path
from dunlin.sources.files import read_table
from dunlin.sources.json_pages import flatten_pages
from dunlin.sources.manifest import manifest_from_contents
from dunlin.sources.tables import refresh_catalog_table

TARGET_DDL = "id bigint, name string, type string, dimension string, resident_cnt int"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_pages")


def flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_pages(_pages(spark, data_dir))


# The flattened pages in SQL, with the JSON functions of the SQL engine.
FLATTEN_SQL = """
SELECT page, CAST(position AS INTEGER) AS position, (page - 1) * 20 + position AS id,
       json_extract_string(body, '$.results[' || (position - 1) || '].name') AS name,
       json_extract_string(body, '$.results[' || (position - 1) || '].type') AS type,
       json_extract_string(body, '$.results[' || (position - 1) || '].dimension') AS dimension,
       CAST(json_array_length(body, '$.results[' || (position - 1) || '].residents') AS INTEGER) AS resident_cnt,
       json_extract_string(body, '$.results[' || (position - 1) || '].created') AS created
FROM (SELECT page, body, unnest(generate_series(1, CAST(json_array_length(body, '$.results') AS BIGINT))) AS position
      FROM location_pages)
"""


def by_dimension(locations: DataFrame) -> DataFrame:
    """Per dimension (NULL is a group): locations, total and largest resident count."""
    return locations.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("locations"),
        F.coalesce(F.sum("resident_cnt"), F.lit(0)).cast("bigint").alias("total_residents"),
        F.coalesce(F.max("resident_cnt"), F.lit(0)).cast("int").alias("max_residents"))


def by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_dimension(flatten_pages(_pages(spark, data_dir)))


BY_DIMENSION_SQL = f"""
SELECT dimension, count(*) AS locations, CAST(coalesce(sum(resident_cnt), 0) AS BIGINT) AS total_residents,
       CAST(coalesce(max(resident_cnt), 0) AS INTEGER) AS max_residents
FROM ({FLATTEN_SQL}) GROUP BY dimension
"""


def top_residents(locations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` locations with most residents, missing counts last, ties by smaller id."""
    ranked = top_k(locations, "resident_cnt", k, ["id"], descending=True, nulls_last=True)
    return ranked.select("id", "name", "type", "dimension", "resident_cnt")


def top_residents_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace the target table's content with the three most-populated locations.

    Without a table name, the target is a table of a new database in the shared
    work folder.
    """
    if table is None:
        database = f"locations_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                  f"LOCATION '{work_path(spark, 'warehouse', database + '.db')}'")
        table = f"{database}.top_locations"
    rows = top_residents(flatten_pages(_pages(spark, data_dir)))
    return refresh_catalog_table(spark, rows, table, TARGET_DDL, "id")


TOP_RESIDENTS_SQL = f"""
SELECT id, name, type, dimension, resident_cnt
FROM ({FLATTEN_SQL}) ORDER BY resident_cnt DESC NULLS LAST, id LIMIT 3
"""


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the saved pages, each page standing for the file ``page-<n>.json``."""
    pages = _pages(spark, data_dir)
    path = F.concat(F.lit("page-"), F.col("page").cast("string"), F.lit(".json"))
    return manifest_from_contents(pages, path, F.col("body"))


MANIFEST_SQL = """
SELECT md5(body) AS md5, octet_length(encode(body))::BIGINT AS size, concat('page-', page, '.json') AS path
FROM location_pages
"""
