"""File-system checks through Hadoop's FileSystem API, so they work for any
URI scheme Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible file, at any depth.

    Names starting with `_` or `.` (commit markers, staging folders) do not
    count, as Spark's readers skip them too.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    root = p.toUri().getPath().rstrip("/")
    while it.hasNext():
        rel = it.next().getPath().toUri().getPath()[len(root):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """The `key=value` folders `depth` levels below `path`, relative to it."""
    found = [""]
    for _ in range(depth):
        deeper = []
        for part in found:
            fs, folder = _fs_and_path(spark, path + part)
            names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
            deeper += [f"{part}/{name}" for name in names if "=" in name]
        found = deeper
    return [part[1:] for part in found]
