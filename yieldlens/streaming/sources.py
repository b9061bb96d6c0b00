"""Streaming readers of landing folders.

Files are picked up as they arrive; each query's checkpoint records which
files it has processed, so a restart neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.schema import RAW_SCHEMA
from yieldlens.sources.landing import scan_lines


def raw_event_stream(
    spark: SparkSession, root: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed raw events from a folder laid out as year=/month=/day=.

    `fmt` is "parquet" for typed event files or "json" for JSON lines; the
    schema is fixed and year, month, day are filled from the folder names.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(root)


def landing_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events parsed line by line from arriving JSON landing files, with
    the same rules as the batch landing-line scan; the file path supplies
    year, month and day."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.format("text").load(root)
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    return scan_lines(lines)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed streaming state in RocksDB, which spills to local disk,
    unless the session names a state store itself.  A restarted query keeps
    the store its checkpoint was created with."""
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
