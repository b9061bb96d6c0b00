"""Stateful stream operators: one alert per chip reaching a failure
threshold, and de-duplication of events by id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlens.operators.enrich import curated_rows
from yieldlens.operators.validate import FabDomain, validate
from yieldlens.plans.reports import REPEAT_FAILURE_MINIMUM
from yieldlens.sources import storage
from yieldlens.streaming.sources import prefer_rocksdb_state

ALERT_KEYS = ["chip_id", "chip_type", "fab"]
ALERT_SCHEMA = "chip_id string, chip_type string, fab string"


def failure_count_stream(raw: DataFrame, families: DataFrame, fabs: FabDomain) -> DataFrame:
    """Running failed-test count per (chip_id, chip_type, fab) of curated
    rows; the state holds one count per failing chip."""
    cur = curated_rows(validate(raw, fabs), families)
    failed = cur.where(F.col("passed") == F.lit(False))
    return failed.groupBy(*ALERT_KEYS).agg(F.count(F.lit(1)).alias("failure_count"))


def _emit_new_alerts(spark: SparkSession, alerts_path: str, threshold: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("failure_count") >= threshold).select(*ALERT_KEYS)
        if storage.has_data_files(spark, alerts_path):
            seen = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
            cond = reduce(lambda a, b: a & b, [reached[k].eqNullSafe(seen[k]) for k in ALERT_KEYS])
            reached = reached.join(seen, cond, "left_anti")
        reached.write.mode("append").parquet(alerts_path)

    return write


def start_repeat_failure_alerts(
    spark: SparkSession,
    raw: DataFrame,
    families: DataFrame,
    fabs: FabDomain,
    alerts_path: str,
    checkpoint: str,
    threshold: int = REPEAT_FAILURE_MINIMUM,
    available_now: bool = False,
) -> StreamingQuery:
    """Append one alert row the first time a group's failures reach the
    threshold.  Only groups updated in a batch are checked, against the
    alerts already written, so a batch replayed after a restart emits
    nothing twice."""
    prefer_rocksdb_state(spark)
    counts = failure_count_stream(raw, families, fabs)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_emit_new_alerts(spark, alerts_path, threshold))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_dedup_events(
    raw: DataFrame, fabs: FabDomain, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the first valid row of each event id.  The state holds every id
    seen, so it is kept in RocksDB unless the session chose a store."""
    prefer_rocksdb_state(raw.sparkSession)
    rows = validate(raw, fabs).dropDuplicates(["event_id"])
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
