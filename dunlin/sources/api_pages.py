"""A Spark data source that fetches the pages of a paged JSON API.

``spark.read.format("api_pages").option("url", "https://host/api/location?page={page}")
.option("pages", "42").load()`` yields one ``(page, body)`` row per page.
Each page is its own input partition, so the pages are fetched in parallel by
the executors and a failed fetch is retried as a task, not as the whole job.
The bodies are parsed afterwards with ``json_pages.flatten_pages``.
"""

from __future__ import annotations

import sys
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class PagePartition(InputPartition):
    """One page number to fetch."""


class ApiPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first_page", 1))
        self.pages = int(options.get("pages", 1))
        self.timeout = float(options.get("timeout", 30))

    def partitions(self):
        return [PagePartition(p) for p in range(self.first, self.first + self.pages)]

    def read(self, partition):
        page = partition.value
        with urllib.request.urlopen(self.url.format(page=page), timeout=self.timeout) as response:
            yield (page, response.read().decode("utf-8"))


class ApiPagesSource(DataSource):
    """Pages ``first_page .. first_page + pages - 1`` of ``url`` (a template with ``{page}``)."""

    @classmethod
    def name(cls) -> str:
        return "api_pages"

    def schema(self) -> str:
        return "page bigint, body string"

    def reader(self, schema) -> ApiPagesReader:
        return ApiPagesReader(self.options)


def read_api_pages(spark: SparkSession, url_template: str, pages: int, first_page: int = 1) -> DataFrame:
    """Fetch ``pages`` pages of a paged API as ``(page, body)`` rows."""
    # Ship the source's code to the Python workers with the plan, so they do
    # not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ApiPagesSource)
    return (spark.read.format("api_pages").option("url", url_template)
            .option("pages", str(pages)).option("first_page", str(first_page)).load())
