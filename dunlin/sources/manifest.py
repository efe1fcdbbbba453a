"""Version manifests: checksum, size and relative path of each file of a dataset.

A manifest row identifies one file's content, so two versions of a dataset
can be compared file by file without moving the data.  Digests are computed
by the executors that read the files; only the manifest rows are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def manifest_from_contents(df: DataFrame, path: Column, content: Column) -> DataFrame:
    """Manifest of contents held in a DataFrame: a string is hashed as its UTF-8 bytes."""
    data = content if isinstance(content, Column) else F.col(content)
    return df.select(F.md5(data).alias("md5"), F.octet_length(data).cast("bigint").alias("size"),
                     path.alias("path"))


#: Spark holds a file's content in one value, which must stay well under 2 GB.
MAX_ROW_BYTES = 1 << 30
_PIECE_BYTES = 8 << 20


def manifest_from_folder(spark: SparkSession, folder: str, glob: str = "*",
                         max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """Manifest of the files below ``folder`` (paths relative to it).

    Files that fit one row are digested as such.  Each larger one has a task to
    itself that reads it piece by piece, so no file is ever held whole.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(folder))
    relative = F.substring(F.expr("parse_url(path, 'PATH')"), len(root) + 1, 1 << 30)
    small = files.where(F.col("length") <= max_row_bytes).select(
        F.md5("content").alias("md5"), F.col("length").alias("size"), relative.alias("path"))
    large = files.where(F.col("length") > max_row_bytes).select("path", "length", relative.alias("relative"))
    count = large.count()
    if not count:
        return small
    return small.unionByName(large.repartition(count, "path").mapInArrow(_digests, "md5 string, size long, path string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [_stream_md5(path) for path in batch["path"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), batch["length"], batch["relative"]],
                                         ["md5", "size", "path"])


def _stream_md5(path: str) -> str:
    """MD5 of the file at a URI; Hadoop writes local ones with one slash and S3 as ``s3a``."""
    scheme, _, rest = path.partition(":")
    uri = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{quote(rest.removeprefix('//'), safe='/:@')}"
    system, name = fs.FileSystem.from_uri(uri)
    digest = hashlib.md5(usedforsecurity=False)
    with system.open_input_stream(name) as stream:
        while piece := stream.read(_PIECE_BYTES):
            digest.update(piece)
    return digest.hexdigest()
