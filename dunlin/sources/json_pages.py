"""Pages of a JSON location API, parsed with a declared nested schema.

Each page is one JSON document: paging links and a list of location records.
Pages are parsed with ``from_json`` (a JVM expression, no Python per row) and
their records exploded with their position, which numbers them: the API's
own ``id`` field is not a stable key, the page number and position are.

Fetching is left to whatever lands the pages (one row per page with its
body); parsing is the part that scales with the data and runs here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.schemas import LOCATION_PAGE_SCHEMA

PAGE_SIZE = 20


def flatten_pages(pages: DataFrame, page_size: int = PAGE_SIZE, page_col: str = "page",
                  body_col: str = "body") -> DataFrame:
    """One typed row per location record.

    ``position`` counts from 1 within the page and ``id = (page - 1) * page_size
    + position``.  Missing keys give NULL; ``resident_cnt`` is the length of the
    residents list (0 when empty, NULL when the key is missing).
    """
    parsed = pages.select(F.col(page_col).alias("page"),
                          F.from_json(F.col(body_col), LOCATION_PAGE_SCHEMA).alias("doc"))
    records = parsed.select("page", F.posexplode(F.col("doc.results")).alias("pos", "r"))
    position = (F.col("pos") + 1).cast("int")
    return records.select(
        F.col("page").cast("bigint").alias("page"),
        position.alias("position"),
        ((F.col("page") - 1) * page_size + position).cast("bigint").alias("id"),
        F.col("r.name").alias("name"),
        F.col("r.type").alias("type"),
        F.col("r.dimension").alias("dimension"),
        F.array_size(F.col("r.residents")).cast("int").alias("resident_cnt"),
        F.col("r.created").alias("created"),
    )


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages saved as files ``page-<n>.json`` in ``folder``, as ``(page, body)`` rows."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("name"), F.col("value").alias("body"))
    page = F.regexp_extract(F.col("name"), r"^page-(\d+)\.json$", 1)
    return files.where(page != "").select(page.cast("bigint").alias("page"), "body")
