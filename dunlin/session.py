"""Session construction and the shared work folder.

Jobs that persist intermediate tables, models or reports need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the jobs read it from the session.  Only in local
mode, when the setting is absent, a fresh temporary folder is created and
registered as the checkpoint folder for the rest of the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dunlin",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    In local mode without one, a new temporary folder is set; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="dunlin-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).removeprefix("file:")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for outputs a job owns."""
    return os.path.join(checkpoint_root(spark), "dunlin", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def content_key(spark: SparkSession, *paths: str) -> str:
    """A short name for the files at or below ``paths`` as they are now.

    It depends on where the files are, their sizes and their modification times,
    so results kept under it are not found again once a file is replaced.  Paths
    with a scheme mean the same from any working directory.
    """
    jvm, found = spark.sparkContext._jvm, []
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop_path, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system its scheme names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())
