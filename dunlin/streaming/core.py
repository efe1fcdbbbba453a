"""Shared pieces of the streaming jobs: file sources, sinks and a run helper.

Sources are folders that files land in (Parquet tables or raw text exports);
each trigger picks up the files not seen before, at most
``max_files_per_trigger`` of them, so a backlog is processed in bounded
micro-batches.  Progress and operator state live in the checkpoint folder,
so a stopped query resumes where it stopped.

Sinks are exactly-once across restarts:

* ``batch_partition_sink`` - rows of each micro-batch written to their own
  ``batch_id=<n>`` folder with overwrite, so a replayed batch replaces exactly
  what its first attempt wrote.  For appended rows, readers take the whole folder.
  For a running aggregate in update mode, each micro-batch writes only the groups
  it changed, and ``latest_groups`` takes the last row of each group: no folder that
  a reader may be using is ever rewritten.
* the built-in Parquet file sink for appends, whose commit log ignores the
  output of a batch that did not commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a Parquet table, from its footer (a stream needs it declared)."""
    return spark.read.parquet(path).schema


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder`` (optionally only
    files whose name matches ``file_glob``; with ``recursive`` also in its
    subfolders), in the order the files arrive."""
    reader = spark.readStream.schema(schema).format("parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def batch_partition_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``path/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_groups(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of each group of an aggregate that ``batch_partition_sink`` wrote in update mode."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def run_until_caught_up(writer) -> None:
    """Process everything available now, in as many micro-batches as the source
    limits allow, then stop; a later call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
