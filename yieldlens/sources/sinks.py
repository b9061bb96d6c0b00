"""Writers of the curated table, the dead-letter folder, the raw landing
layout, result exports and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldlens.schema import (
    CURATED_PARTITIONS,
    CURATED_SCHEMA,
    DEAD_LETTER_SCHEMA,
    EVENT_FIELDS,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from yieldlens.sources import storage
from yieldlens.sources.versions import StoredTable, Version


def curated_table(spark: SparkSession, path: str) -> StoredTable:
    """The curated chip tests: Snappy Parquet by fab and event_date."""
    return StoredTable(spark, path, CURATED_SCHEMA, CURATED_PARTITIONS)


def write_curated(df: DataFrame, path: str, append: bool = False, notes: dict | None = None) -> Version:
    """Store curated rows in place of the table's earlier ones, or besides them
    with `append`.

    The rows are rebalanced on the partition columns first, so every partition
    gets files of the advisory size instead of one small file per task, and a
    hot plant-day is split over several writers by adaptive execution.
    """
    table = curated_table(df.sparkSession, path)
    return (table.append if append else table.replace)(df, notes)


def dead_letter_table(spark: SparkSession, path: str) -> StoredTable:
    """Rejected raw events as JSON lines, in a folder per landing day."""
    return StoredTable(spark, path, DEAD_LETTER_SCHEMA, ["landed"], "json")


def with_landed(raw: DataFrame) -> DataFrame:
    """Add the landing day as text, which names a dead letter's folder."""
    return raw.withColumn("landed", F.format_string("%04d-%02d-%02d", "year", "month", "day"))


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Dead letters with the twelve raw columns; absent fields read as NULL."""
    return dead_letter_table(spark, path).read().select(*RAW_COLUMNS)


def write_raw_json(df: DataFrame, root: str) -> None:
    """Land raw events as JSON lines under root/year=YYYY/month=MM/day=DD/.

    Month and day are zero-padded.  Only the day folders present in `df` are
    replaced (dynamic overwrite); other days stay untouched.  Rows are
    rebalanced on the day, so a large day is split over several writers
    while a small one still lands in few files.
    """
    out = df.select(
        *EVENT_FIELDS,
        F.format_string("%04d", "year").alias("year"),
        F.format_string("%02d", "month").alias("month"),
        F.format_string("%02d", "day").alias("day"),
    )
    (
        out.hint("rebalance", "year", "month", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "true")
        .partitionBy("year", "month", "day")
        .json(root)
    )


def read_raw_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON lines with the fixed nine-field schema (never inferred) and
    lenient parsing; year, month and day come from the folder names."""
    return spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").json(root)


def export_csv(df: DataFrame, path: str) -> None:
    """Replace the export at `path` with CSV text and a header row.

    Only small results are exported; they are written as one file.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").csv(path)


def create_table_as(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    location: str,
    partitions: Sequence[str],
    replace: bool = False,
) -> DataFrame:
    """Create a named table of Snappy Parquet at `location` from a query.

    Fails when the table exists or the location already holds files, unless
    replacement is asked for.  The new partitions are readable at once.
    """
    if not replace:
        if spark.catalog.tableExists(name):
            raise FileExistsError(f"table {name} already exists")
        if storage.has_data_files(spark, location):
            raise FileExistsError(f"location {location} is not empty")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        df.hint("rebalance", *partitions)
        .write.format("parquet")
        .mode("overwrite" if replace else "errorifexists")
        .option("compression", "snappy")
        .option("path", location)
        .partitionBy(*partitions)
        .saveAsTable(name)
    )
    return spark.table(name)
