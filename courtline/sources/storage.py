"""Versioned table folders: replace a table atomically and never overwrite what is being read.

A table lives under ``root`` as version folders ``v-<millis>-<id>``. A write always goes
to a new version folder; the job commit writes its ``_SUCCESS`` marker last, and the
live version is the newest folder that has one. So readers see the previous version
until the new one is completely written, a failed write leaves the previous version
live, and a job may read the live version of the very table it replaces. Nothing is
ever deleted here except a folder the caller wrote in the same run (``remove_own``).
File operations use the Hadoop FileSystem API, so roots may be local, HDFS or
object-store paths.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the completely written versions under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            _, marker = _fs(spark, _join(_join(root, name), COMMIT_MARKER))
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the live (newest committed) version of the table at ``root``, or None."""
    names = committed_versions(spark, root)
    return _join(root, names[-1]) if names else None


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
                  max_records_per_file: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; it is live once committed."""
    name = f"{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = _join(root, name)
    w = df.write.mode("error").format(fmt).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The live version of the table at ``root`` (None when nothing was written yet)."""
    path = current_version(spark, root)
    if path is None:
        return None
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (never replacing an existing one)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a version folder this run wrote itself (a staging table after its merge)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
