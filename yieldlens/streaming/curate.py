"""Continuous curation: the batch curation rules applied to each arriving
micro-batch, with exactly-once file sinks.

Valid rows go to the curated folder, partitioned by fab and event_date, and
rejected rows to a dead-letter folder, each through Spark's file sink,
whose commit log (_spark_metadata) makes a restarted query neither lose nor
double a row.  Readers of the folders see committed files only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlens.operators.enrich import curated_rows
from yieldlens.operators.validate import FabDomain, with_valid
from yieldlens.schema import CURATED_PARTITIONS, RAW_COLUMNS


@dataclass
class CurationStreams:
    curated: StreamingQuery
    dead_letters: StreamingQuery

    def wait(self) -> None:
        self.curated.awaitTermination()
        self.dead_letters.awaitTermination()

    def stop(self) -> None:
        self.curated.stop()
        self.dead_letters.stop()


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_curation(
    raw: DataFrame,
    families: DataFrame,
    fabs: FabDomain,
    curated_path: str,
    dead_letter_path: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str | None = None,
) -> CurationStreams:
    """Start the two sinks of a raw-event stream.  A reject may be written
    again by a later batch when it arrives again; its distinct rows are
    those of batch curation."""
    flagged = with_valid(raw, fabs)
    valid = curated_rows(flagged.where(F.col("valid")).drop("valid"), families)
    rejected = flagged.where(~F.col("valid")).select(*RAW_COLUMNS)
    cur_writer = (
        valid.writeStream.format("parquet")
        .option("path", curated_path)
        .option("checkpointLocation", f"{checkpoint_root}/curated")
        .option("compression", "snappy")
        .partitionBy(*CURATED_PARTITIONS)
        .outputMode("append")
    )
    dlq_writer = (
        rejected.writeStream.format("json")
        .option("path", dead_letter_path)
        .option("checkpointLocation", f"{checkpoint_root}/dead_letters")
        .option("ignoreNullFields", "true")
        .outputMode("append")
    )
    return CurationStreams(
        _trigger(cur_writer, available_now, interval).start(),
        _trigger(dlq_writer, available_now, interval).start(),
    )
