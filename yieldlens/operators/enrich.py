"""Enrichment of valid events: product family and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.event_time import parse_event_ts, utc_date
from yieldlens.schema import CURATED_COLUMNS
from yieldlens.sources.tables import proven_row_count

# A lookup at most this many rows long is broadcast to every task; the
# product list has a few rows.  A longer one is joined by a shuffle, where
# adaptive execution splits a hot product across tasks.
MAX_BROADCAST_ROWS = 1_000_000


def with_family(valid: DataFrame, families: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join on the exact chip_type; unmatched and NULL types stay with
    NULL family and launch_year.  The key appears once, first."""
    known = proven_row_count(families)
    lookup = families.select("chip_type", "family", "launch_year")
    if known is None:
        known = lookup.limit(max_broadcast_rows + 1).count()
    small = known <= max_broadcast_rows
    side = F.broadcast(lookup) if small else lookup
    return valid.join(side, "chip_type", "left")


def with_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add event_ts (parsed instant) and event_date (its UTC date)."""
    return df.withColumn("event_ts", parse_event_ts(column)).withColumn("event_date", utc_date("event_ts"))


def curated_rows(valid: DataFrame, families: DataFrame) -> DataFrame:
    """Valid rows as the curated table holds them, in its column order."""
    return with_event_time(with_family(valid, families)).select(*CURATED_COLUMNS)
