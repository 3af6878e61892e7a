"""Versioned folders: a replacement becomes visible all at once.

A folder holds numbered versions. A version is written in full before an empty
marker file inside it makes it count, and readers take the highest numbered
version that has one. So a reader finds the old content or the new, wherever a
writer stops, and files that running jobs read stay in place. Creating an
empty file is one step on local disks, HDFS and object stores alike, which
renaming a folder is not. Earlier versions are never removed here.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

READY = "_READY"


def _hadoop_path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the finished versions in ``folder`` (a path or pattern), oldest first."""
    pattern, files = _hadoop_path(spark, f"{folder.rstrip('/')}/*/{READY}")
    found = [status.getPath().getParent() for status in files.globStatus(pattern) or []]
    return [path.toString() for path in sorted(found, key=lambda path: path.getName())]


def version_number(version: str) -> int:
    return int(version.rsplit("/", 1)[-1].split("-")[0])


def new_version(spark: SparkSession, folder: str, label: str = "") -> str:
    """Path for the next version of ``folder``; it does not count before ``finish_version``."""
    last = finished_versions(spark, folder)[-1:]
    number = 1 + (version_number(last[0]) if last else 0)
    return "-".join([f"{folder.rstrip('/')}/{number:08d}", *[label] * bool(label), uuid.uuid4().hex[:8]])


def finish_version(spark: SparkSession, version: str) -> None:
    """Make a fully written version the one that readers find from now on."""
    marker, files = _hadoop_path(spark, f"{version}/{READY}")
    files.create(marker).close()


def replace_table(df: DataFrame, folder: str) -> str:
    """Replace the table kept in ``folder`` by ``df``, which may read from it; the new version's path."""
    version = new_version(df.sparkSession, folder)
    df.write.parquet(version)
    finish_version(df.sparkSession, version)
    return version


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table kept in ``folder``, as of its latest finished version."""
    versions = finished_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no finished version of a table in {folder}")
    return spark.read.parquet(versions[-1])


def fingerprint(spark: SparkSession, path: str) -> str:
    """Twelve hexadecimal digits that change when a file under ``path`` is added, removed or rewritten."""
    target, files = _hadoop_path(spark, path)
    listed, seen = files.listFiles(target, True), []
    while listed.hasNext():
        file = listed.next()
        seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()[:12]
