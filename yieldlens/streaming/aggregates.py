"""Continuously maintained yield figures and reject counts.

The aggregations keep one state row per key (plant-day, plant-hour, landing
day), which stays small, and no watermark is set: a late row still updates
its figures.  Each micro-batch replaces the result folder with the complete
current table, which makes a re-run batch after a restart harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlens.functions import metrics as M
from yieldlens.functions.event_time import landing_date
from yieldlens.operators.enrich import with_event_time
from yieldlens.operators.validate import FabDomain, validate, with_valid
from yieldlens.streaming.sources import prefer_rocksdb_state


def _replace_folder(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(agg: DataFrame, result_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    prefer_rocksdb_state(agg.sparkSession)
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_replace_folder(result_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_yield_stream(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Tests and yield per (event_date, fab) of the valid rows."""
    rows = with_event_time(validate(raw, fabs))
    agg = rows.groupBy("event_date", "fab").agg(M.rows().alias("tests"), M.count_true("passed").alias("_p"))
    return agg.select("event_date", "fab", "tests", M.pct_half_up("_p", "tests").alias("yield_pct"))


def hourly_yield_stream(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Tests, failures and yield per one-hour event-time window (aligned to
    UTC hours) and plant."""
    rows = with_event_time(validate(raw, fabs)).where(F.col("event_ts").isNotNull())
    agg = rows.groupBy(F.window("event_ts", "1 hour"), "fab").agg(
        M.rows().alias("tests"), M.count_false("passed").alias("failures"), M.count_true("passed").alias("_p")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "fab", "tests", "failures",
        M.pct_half_up("_p", "tests").alias("yield_pct"),
    )


def dead_letter_count_stream(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Rejected rows per landing day, each occurrence counted."""
    rejected = with_valid(raw, fabs).where(~F.col("valid"))
    agg = rejected.groupBy("year", "month", "day").agg(M.rows().alias("rejected_rows"))
    return agg.select(landing_date().alias("landing_date"), "rejected_rows")


def start_aggregate(agg: DataFrame, result_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep `result_path` holding the complete current aggregate."""
    return _start(agg, result_path, checkpoint, available_now)
