"""The curation job: validate raw events, quarantine rejects, enrich the
valid rows and store them as the curated table.

Raw input is read in full twice: by the dead-letter write, which filters on
the check flags first and so materializes only rejected rows, and by the
curated write.  Two short scans stop at the first reject (is a dead-letter
write needed?) and at the first valid row (is the output empty?).  The
raw, valid and rejected counts are observed during the curated write
instead of being counted by separate jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.enrich import curated_rows
from yieldlens.operators.validate import FabDomain, with_valid
from yieldlens.schema import LANDING_FIELDS, RAW_COLUMNS, RAW_SCHEMA
from yieldlens.session import new_run_dir
from yieldlens.sources import sinks, storage
from yieldlens.sources.landing import day_folder, landed_days, read_landing_folder

log = logging.getLogger("yieldlens.curation")


class EmptyInputError(RuntimeError):
    """The raw input is missing or holds no rows."""


class EmptyOutputError(RuntimeError):
    """The run would replace the curated table with nothing."""


@dataclass
class CurationCounts:
    raw_rows: int
    valid_rows: int
    rejected_rows: int
    distinct_rejected_rows: int


def _counted(flagged: DataFrame, obs: Observation) -> DataFrame:
    return flagged.observe(
        obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("valid")).alias("valid_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"),
    )


def quarantine(flagged: DataFrame, dead_letter_path: str) -> int:
    """Append the distinct rejects to the dead-letter folder and return how
    many were appended.

    Writes nothing, and creates no folder, when there is no reject.  Only
    rejected rows are read at full width: the filter on the flags runs
    before any other column is evaluated.
    """
    if flagged.where(~F.col("valid")).isEmpty():
        return 0
    dist = Observation("distinct_rejects")
    rejects = _distinct_rejects(flagged).observe(dist, F.count(F.lit(1)).alias("n"))
    sinks.dead_letter_table(flagged.sparkSession, dead_letter_path).append(sinks.with_landed(rejects))
    return int(dist.get["n"])


def _distinct_rejects(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("valid")).select(*RAW_COLUMNS).distinct()


def quarantine_days(flagged: DataFrame, dead_letter_path: str, days: Iterable[date]) -> dict[str, int]:
    """Put the distinct rejects of some landing days in the place of what the
    dead-letter folder holds of those days; how many each day has."""
    table = sinks.dead_letter_table(flagged.sparkSession, dead_letter_path)
    before = table.version()
    earlier = before.partitions().keys() & {f"landed={d.isoformat()}" for d in days}
    if flagged.where(~F.col("valid")).isEmpty():
        if earlier:
            table.publish(before, None, earlier)
        return {}
    run = table.write_run(sinks.with_landed(_distinct_rejects(flagged)))
    after = table.publish(before, run, earlier)
    return {r["landed"]: r["count"] for r in table.read(after, runs=[run[0]]).groupBy("landed").count().collect()}


def _not_withdrawn(rows: DataFrame, notes: dict) -> DataFrame:
    """Curated rows without the tests that were taken out of the table."""
    for w in notes.get("withdrawn", []):
        rows = rows.where(~F.coalesce(tests_between(**w), F.lit(False)))
    return rows


def tests_between(fab: str, test_type: str, first: str, last: str) -> Column:
    """Curated rows of one test at one plant, in a range of event dates."""
    return (F.col("fab") == fab) & (F.col("test_type") == test_type) & F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def curate(
    spark: SparkSession,
    raw: DataFrame,
    families: DataFrame,
    fabs: FabDomain,
    curated_path: str,
    dead_letter_path: str,
    allow_empty: bool = False,
) -> CurationCounts:
    """Replace the curated table with the valid rows of `raw` and append the
    distinct rejects to the dead-letter folder.

    Refuses to replace the table with nothing unless `allow_empty`; the
    check stops at the first valid row.  The raw, valid and rejected counts
    are observed during the curated write.
    """
    flagged = with_valid(raw, fabs)
    distinct_rejects = quarantine(flagged, dead_letter_path)
    if not allow_empty and flagged.where(F.col("valid")).isEmpty():
        raise EmptyOutputError("no valid rows: refusing to replace the curated table with nothing")
    obs = Observation("raw_counts")
    valid = _counted(flagged, obs).where(F.col("valid")).drop("valid")
    notes = sinks.curated_table(spark, curated_path).version().notes
    kept = {"withdrawn": notes["withdrawn"]} if "withdrawn" in notes else {}
    sinks.write_curated(_not_withdrawn(curated_rows(valid, families), notes), curated_path, notes=kept)
    counts = obs.get
    result = CurationCounts(
        int(counts["raw_rows"]), int(counts["valid_rows"]), int(counts["rejected_rows"]), distinct_rejects
    )
    log.info(
        "curated %s: raw=%d valid=%d rejected=%d distinct_rejected=%d",
        curated_path, result.raw_rows, result.valid_rows, result.rejected_rows, result.distinct_rejected_rows,
    )
    return result


def curate_day(
    spark: SparkSession,
    raw_day: DataFrame,
    families: DataFrame,
    fabs: FabDomain,
    curated_path: str,
    dead_letter_path: str,
    day: date | None = None,
) -> CurationCounts:
    """Merge one landing day into the curated table.

    The day's valid rows, late ones included, join the (fab, event_date)
    partitions they belong to.  A new day is appended and rewrites no file.
    When a day runs again, the partitions that hold its earlier rows are written
    anew without them, so none stays; other partitions are left alone.  Dead
    letters of an earlier run of the day are replaced too.

    The table keeps a ledger of its landing days, published with their rows: a
    day that stopped halfway isn't in it and can just run again.  `day` names
    the day of rows that may all be gone; without it the rows tell.
    """
    flagged = with_valid(raw_day, fabs)
    seen = flagged.groupBy(*LANDING_FIELDS).agg(F.count(F.lit(1)).alias("raw"), F.count_if("valid").alias("valid")).collect()
    found = {date(r.year, r.month, r.day): r for r in seen}
    days = sorted(found.keys() | ({day} if day else set()))
    distinct = quarantine_days(flagged, dead_letter_path, days)
    ledger = {}
    for d in days:
        raw, valid = (found[d].raw, found[d].valid) if d in found else (0, 0)
        ledger[d.isoformat()] = asdict(CurationCounts(raw, valid, raw - valid, distinct.get(d.isoformat(), 0)))
    table = sinks.curated_table(spark, curated_path)
    before = table.version()
    # A table without a ledger was curated as a whole, and may hold any day.
    known = before.notes.get("days", None if before.number else {})
    notes = {} if known is None else {"days": known | ledger}
    rows = None
    if any(r.valid for r in seen):
        rows = _not_withdrawn(curated_rows(flagged.where("valid").drop("valid"), families), before.notes)
    if known is None or known.keys() & ledger.keys():
        table.rewrite(reduce(or_, map(_landed_on, days), F.lit(False)), more=rows, notes=notes)
    else:
        table.publish(before, None if rows is None else table.write_run(rows), notes=notes)
    result = CurationCounts(*(sum(c[f.name] for c in ledger.values()) for f in fields(CurationCounts)))
    log.info("merged landing day into %s: %s", curated_path, result)
    return result


def curate_landing_day(
    spark: SparkSession,
    landing_root: str,
    day: date,
    families: DataFrame,
    fabs: FabDomain,
    curated_path: str,
    dead_letter_path: str,
) -> CurationCounts:
    """Merge one day folder of JSON landing files, reading only that folder.
    Fails, and changes nothing, when the folder is missing or holds no file.
    The files are parsed once, into the shared folder."""
    folder = day_folder(landing_root, day)
    if not storage.has_data_files(spark, folder):
        raise EmptyInputError(f"landing folder {folder} is missing or empty")
    parsed = new_run_dir(spark, "landing-day")
    read_landing_folder(spark, landing_root, day).write.parquet(parsed)
    raw_day = spark.read.schema(RAW_SCHEMA).parquet(parsed)
    return curate_day(spark, raw_day, families, fabs, curated_path, dead_letter_path, day)


LEDGER_SCHEMA = "landing_date date, raw_rows long, curated_rows long, rejected_rows long, distinct_rejected_rows long, caught_up boolean"


def catch_up_landing_days(
    spark: SparkSession, landing_root: str, families: DataFrame, fabs: FabDomain, curated_path: str, dead_letter_path: str
) -> DataFrame:
    """Curate every landing day that the curated table's ledger lacks, oldest
    first, and return the ledger: what each day brought, and whether this run
    curated it.  Folders of finished days are not read."""
    table = sinks.curated_table(spark, curated_path)
    finished = table.version().notes.get("days", {})
    missing = [d for d in landed_days(spark, landing_root) if d.isoformat() not in finished]
    for day in missing:
        curate_landing_day(spark, landing_root, day, families, fabs, curated_path, dead_letter_path)
    ledger = sorted(table.version().notes.get("days", {}).items())
    rows = [(date.fromisoformat(d), *counts.values(), date.fromisoformat(d) in missing) for d, counts in ledger]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def landing_days(raw: DataFrame) -> list[date]:
    """Distinct landing days of the raw rows, oldest first (a short list)."""
    rows = raw.select("year", "month", "day").distinct().collect()
    return sorted(date(r.year, r.month, r.day) for r in rows)


def of_landing_day(raw: DataFrame, day: date) -> DataFrame:
    """The raw rows of one landing day; on a raw JSON folder this is a
    partition filter, so only that day's files are read."""
    return raw.where(_landed_on(day))


def stored_by_landing_day(raw: DataFrame) -> DataFrame:
    """The raw rows, copied once into the shared folder with a folder per landing
    day: a run of one day then reads that day's files and no others."""
    folder = new_run_dir(raw.sparkSession, "landing-days")
    raw.hint("rebalance", *LANDING_FIELDS).write.partitionBy(*LANDING_FIELDS).parquet(folder)
    return raw.sparkSession.read.schema(raw.schema).parquet(folder).select(*raw.columns)


def _landed_on(day: date) -> Column:
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def curate_by_day(
    spark: SparkSession,
    raw: DataFrame,
    families: DataFrame,
    fabs: FabDomain,
    curated_path: str,
    dead_letter_path: str,
) -> list[CurationCounts]:
    """Curate the landing days one run each, oldest first."""
    raw = stored_by_landing_day(raw)
    return [
        curate_day(spark, of_landing_day(raw, d), families, fabs, curated_path, dead_letter_path)
        for d in landing_days(raw)
    ]


def require_input(spark: SparkSession, path: str, reader) -> DataFrame:
    """Fail before anything is written when the raw input is missing or
    empty; else return it."""
    if not storage.exists(spark, path):
        raise EmptyInputError(f"raw input {path} does not exist")
    df = reader(path)
    if df.isEmpty():
        raise EmptyInputError(f"raw input {path} holds no rows")
    return df
