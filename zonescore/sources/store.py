"""Versioned table folders with atomic publication.

A table location holds one sub-folder per write, named so that later writes
sort after earlier ones. Spark's file committer writes ``_SUCCESS`` only when
a write job commits, so a reader takes the newest version that has it: a
stopped or failed write is never visible, and the previous version stays
readable until a newer one commits. Old versions are kept; retention is left
to whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version-"


def filesystem(spark: SparkSession, location: str):
    """The Hadoop path and file system of ``location``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: A header, and text that comes back as it was: padded, quoted or with line breaks. Tables of numbers take several
#: times their size as text, so files are compressed; readers tell by the file name.
CSV_OPTIONS = {
    "header": True,
    "compression": "gzip",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, location: str, before: str | None = None) -> str | None:
    """Path of the newest committed version at ``location``, or None.

    With ``before``, only versions whose names sort before it count, so a
    step that rewrites its own version reads what came before it.
    """
    path, fs = filesystem(spark, location)
    if not fs.exists(path):
        return None
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if not name.startswith(VERSION_PREFIX) or (before is not None and name >= before):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{name}/_SUCCESS")):
            return f"{location.rstrip('/')}/{name}"
    return None


def publish(
    df: DataFrame,
    location: str,
    fmt: str = "parquet",
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``location``; returns its path.

    A caller that retries a step may pass the same ``version`` again: the
    version folder is then rewritten whole, so a retry never duplicates rows.
    """
    target = f"{location.rstrip('/')}/{version or new_version_name()}"
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(target)
    else:
        writer.format(fmt).save(target)
    return target


def read_latest(
    spark: SparkSession,
    location: str,
    schema: StructType,
    fmt: str = "parquet",
    before: str | None = None,
) -> DataFrame | None:
    """The newest committed version at ``location`` with ``schema``, or None."""
    path = latest_version(spark, location, before)
    if path is None:
        return None
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)
