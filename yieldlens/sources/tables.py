"""Readers of the input tables and of the lookup lists.

Tables are read by location; the library never assumes where they live.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.schema import CURATED_PARTITIONS, CURATED_SCHEMA, LANDING_LINE_SCHEMA, RAW_SCHEMA
from yieldlens.sources.versions import StoredTable

# Largest lookup list that is inlined into a query as literal values.  The
# plant list and the product list are a handful of rows; a longer list is
# checked with a join instead.
MAX_INLINE_VALUES = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw test events with the landing-directory columns, read with
    the fixed schema (no footer inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "test_events"))


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_LINE_SCHEMA).parquet(table_path(data_dir, "landing_lines"))


def read_chip_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookup(spark, table_path(data_dir, "chip_families"), ["chip_type", "family", "launch_year"])


def read_fab_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookup(spark, table_path(data_dir, "fab_codes"), ["fab"])


_LOOKUPS: dict = {}
# Row counts of the lookup DataFrames handed out by read_lookup, with the
# DataFrame itself, so an id is never matched to a different object.
_PROVEN_ROWS: dict = {}


def _listing_signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    sig = []
    while it.hasNext():
        st = it.next()
        sig.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(sig))


def lookup_rows(spark: SparkSession, path: str, columns: list[str], max_rows: int = MAX_INLINE_VALUES) -> list | None:
    """The rows of a small reference list (see read_lookup); None when the
    list is longer than `max_rows`."""
    read_lookup(spark, path, columns, max_rows)
    return _LOOKUPS[(spark.sparkContext.applicationId, path, tuple(columns), max_rows)][2]


def read_lookup(spark: SparkSession, path: str, columns: list[str], max_rows: int = MAX_INLINE_VALUES) -> DataFrame:
    """A small reference list, read once per session and kept as a local
    relation of at most `max_rows` rows.

    The row bound is checked when the list is read, so the result can be
    broadcast safely.  A longer list is returned as a plain scan, and the
    callers check it with joins instead.  The cached copy is reused while
    the files at `path` keep their sizes and modification times.
    """
    key = (spark.sparkContext.applicationId, path, tuple(columns), max_rows)
    sig = _listing_signature(spark, path)
    hit = _LOOKUPS.get(key)
    if hit is not None and hit[0] == sig:
        return hit[1]
    df = spark.read.parquet(path).select(*columns)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        _LOOKUPS[key] = (sig, df, None)
        return df
    local = spark.createDataFrame(rows, df.schema)
    _LOOKUPS[key] = (sig, local, rows)
    _PROVEN_ROWS[id(local)] = (local, len(rows))
    return local


def bounded_values(df: DataFrame, column: str, limit: int = MAX_INLINE_VALUES) -> list | None:
    """Distinct non-null values of a small lookup column, or None when there
    are more than `limit` of them (the caller then joins instead)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the curated table at `path`, partitioned
    by fab and event_date."""
    return StoredTable(spark, path, CURATED_SCHEMA, CURATED_PARTITIONS).read()


def proven_row_count(df: DataFrame) -> int | None:
    """Exact row count of a lookup read by read_lookup, or of a local
    relation from its plan, without a job; None otherwise."""
    known = _PROVEN_ROWS.get(id(df))
    if known is not None and known[0] is df:
        return known[1]
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    opt = stats.rowCount()
    if opt.isDefined() and df._jdf.queryExecution().optimizedPlan().getClass().getSimpleName() == "LocalRelation":
        return int(str(opt.get()))
    return None
