"""Runnable jobs: each takes a Spark session and the folder holding the
input tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls.  The report
jobs derive the curated rows from the raw events on the fly; in production
the same report functions run on the stored curated table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.enrich import curated_rows, with_family
from yieldlens.operators.validate import FabDomain, with_valid
from yieldlens.operators.validate import rejects as reject_rows
from yieldlens.operators.validate import validate as valid_rows
from yieldlens.plans import curation, daily_run, estimates, investigate, maintenance, summary
from yieldlens.plans import data_quality as dq
from yieldlens.plans import reports as R
from yieldlens.plans.inputs import Inputs as _Inputs
from yieldlens.schema import RAW_SCHEMA
from yieldlens.session import new_run_dir, use_utc
from yieldlens.sources import landing, sinks, tables
from yieldlens.sources.tables import read_curated
from yieldlens.sources.versions import StoredTable

# Default plants and test dates of the pruned yield report.
PRUNED_FABS = ["ORCHID_N5"]
PRUNED_FIRST = date(2026, 5, 10)
PRUNED_LAST = date(2026, 5, 12)
# Landing days after this date are the new days of the summary refresh.
SUMMARY_NEW_AFTER = date(2026, 5, 24)


def Inputs(spark: SparkSession, data_dir: str) -> _Inputs:
    """The input tables of the folder, in a UTC session."""
    use_utc(spark)
    return _Inputs(spark, data_dir)


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).curated


# --- validation and raw-quality jobs -------------------------------------

def validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the five curation checks, and their conjunction, for every raw event."""
    i = Inputs(spark, data_dir)
    return dq.validation_flags(i.raw, i.fabs)


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events passing all five curation checks, duplicates kept."""
    i = Inputs(spark, data_dir)
    return valid_rows(i.raw, i.fabs)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw events failing a curation check, as the dead-letter folder gets them."""
    i = Inputs(spark, data_dir)
    return reject_rows(i.raw, i.fabs)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and distinct raw events failing each curation check."""
    i = Inputs(spark, data_dir)
    return dq.reject_reason_counts(i.raw, i.fabs)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid, rejected and distinct rejected row counts of a curation run."""
    i = Inputs(spark, data_dir)
    return dq.row_counts(i.raw, i.fabs)


def dead_letters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, rejects and reject share per landing day."""
    i = Inputs(spark, data_dir)
    return dq.dead_letters_by_day(i.raw, i.fabs)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in, curated rows out and rejects per landing day."""
    i = Inputs(spark, data_dir)
    return dq.daily_reconciliation(i.raw, i.fabs, i.curated)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids carried by more than one raw event."""
    return dq.duplicate_event_ids(Inputs(spark, data_dir).raw)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events delivered more than once as identical copies."""
    return dq.exact_duplicate_rows(Inputs(spark, data_dir).raw)


def enrich_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with product family and launch year."""
    i = Inputs(spark, data_dir)
    out = with_family(i.valid, i.families)
    return out.select(*i.raw.columns, "family", "launch_year")


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each timestamp text of valid events reads as event time and date."""
    return dq.event_time_columns(Inputs(spark, data_dir).valid)


def unparseable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events whose test time cannot be read, per plant and text."""
    return dq.unparseable_timestamps(Inputs(spark, data_dir).valid)


def unmatched_chip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes of valid events without a family."""
    i = Inputs(spark, data_dir)
    return dq.unmatched_chip_types(i.valid, i.families)


# --- reports on curated rows -------------------------------------------------

def yield_by_fab_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per plant and product, worst first."""
    return R.yield_by_fab_and_type(_curated(spark, data_dir))


def daily_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per test day and plant, in date order."""
    return R.daily_yield_trend(_curated(spark, data_dir))


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 chips per plant with at least three failed tests."""
    return R.repeat_failures(_curated(spark, data_dir))


def chips_with_min_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chips per plant whose failed tests reach three."""
    return R.chips_with_min_failures(_curated(spark, data_dir))


def failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and reading statistics per test and plant."""
    return R.failure_profile(_curated(spark, data_dir))


def fab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per plant, worst first."""
    return R.fab_summary(_curated(spark, data_dir))


def pass_fail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes, failures and unknown outcomes per plant."""
    return R.pass_fail_counts(_curated(spark, data_dir))


def tests_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated tests per plant, product, test and day."""
    return R.tests_per_group(_curated(spark, data_dir))


def measurement_stats_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and spread of readings per test."""
    return R.measurement_stats_by_test(_curated(spark, data_dir))


def measurement_percentiles_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th percentile reading per test and plant."""
    return R.measurement_percentiles_by_test(_curated(spark, data_dir))


def yield_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per product family, launch year and plant."""
    return R.yield_by_family(_curated(spark, data_dir))


def yield_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield and failures per operator and plant."""
    return R.yield_by_operator(_curated(spark, data_dir))


def yield_by_test_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per test and plant."""
    return R.yield_by_test_type(_curated(spark, data_dir))


def weekly_yield_by_fab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per plant and calendar week."""
    return R.weekly_yield_by_fab(_curated(spark, data_dir))


def daily_yield_by_fab_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per test day, plant and product."""
    return R.daily_yield_by_fab_and_type(_curated(spark, data_dir))


def hourly_yield_by_fab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per plant and UTC hour of test time."""
    return R.hourly_yield_by_fab(_curated(spark, data_dir))


def daily_yield_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each plant's yield."""
    return R.daily_yield_change(_curated(spark, data_dir))


def rolling_7day_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling yield per plant and test day."""
    return R.rolling_7day_yield(_curated(spark, data_dir))


def retest_rate_by_fab(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often chips needed the same test again, per plant and test."""
    return R.retest_rate_by_fab(_curated(spark, data_dir))


def yield_gap_to_best_fab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield points each plant trails the best plant, per product."""
    return R.yield_gap_to_best_fab(_curated(spark, data_dir))


def operator_failure_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 operators with the most failed tests."""
    return R.operator_failure_top20(_curated(spark, data_dir))


def failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated test that failed."""
    return R.failed_tests(_curated(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that landed on another day than their test date."""
    return R.late_arrivals(_curated(spark, data_dir))


def chip_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated test of the repeat-failure chips, in time order."""
    cur = _curated(spark, data_dir)
    return R.chip_test_history(cur, R.repeat_failure_chip_ids(cur))


def reference_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean reading of the reference chip per plant and test."""
    return R.reference_unit_drift(_curated(spark, data_dir))


# --- landing lines -------------------------------------------------------------

def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw events parsed from the JSON landing lines."""
    return landing.scan_lines(Inputs(spark, data_dir).landing_lines)


def scan_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files with their year, month, day and line count."""
    return landing.files_of_lines(Inputs(spark, data_dir).landing_lines)


def landing_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON keys outside the nine known fields, with line counts."""
    return landing.unknown_keys(Inputs(spark, data_dir).landing_lines)


def landing_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that cannot be read whole, with the reason."""
    return landing.parse_errors(Inputs(spark, data_dir).landing_lines)


# --- jobs that write -----------------------------------------------------------

def _run_dir(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


def curate_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw events into a fresh curated table and read it back."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "curate")
    curation.curate(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    return read_curated(spark, f"{run}/curated")


def curate_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing lines, curate them and read the table back."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "curate-landing")
    raw = landing.scan_lines(i.landing_lines)
    curation.curate(spark, raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    return read_curated(spark, f"{run}/curated")


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's distinct rejects to a dead-letter folder and read
    back what it added."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "dead-letters")
    written = curation.quarantine(with_valid(i.raw, i.fabs), f"{run}/dead_letters")
    if written == 0:
        return spark.createDataFrame([], RAW_SCHEMA)
    return sinks.read_dead_letters(spark, f"{run}/dead_letters")


def curate_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate twice into the same locations; return the dead letters, which
    hold each distinct reject once per run."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "rerun")
    for _ in range(2):
        curation.curate(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    return sinks.read_dead_letters(spark, f"{run}/dead_letters")


def curate_incremental_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate one landing day per run, oldest first, and read the table."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "by-day")
    curation.curate_by_day(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    return read_curated(spark, f"{run}/curated")


def require_raw_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail on a missing or empty raw input, else count its rows."""
    use_utc(spark)
    path = tables.table_path(data_dir, "test_events")
    raw = curation.require_input(spark, path, lambda p: spark.read.schema(RAW_SCHEMA).parquet(p))
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"))


def curated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, register the table by name and list its partitions."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "partitions")
    curation.curate(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    table = daily_run.register_curated(spark, _table_name("curated"), f"{run}/curated")
    return table.groupBy("fab", "event_date").agg(F.count(F.lit(1)).alias("row_count"))


def export_fab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plant summary as CSV with a header row and read it back."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "export")
    return daily_run.export_fab_summary(spark, i.curated, f"{run}/result")


def refresh_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the raw events table."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "daily-run")
    return daily_run.refresh_and_summarize(
        spark,
        tables.table_path(data_dir, "test_events"),
        f"{run}/curated",
        f"{run}/dead_letters",
        f"{run}/result",
        _table_name("chip_tests"),
        i.families,
        i.fab_codes,
    )


def land_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw events as JSON lines by day and read them back."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "landing")
    sinks.write_raw_json(i.raw, f"{run}/chip_tests")
    return sinks.read_raw_json(spark, f"{run}/chip_tests")


def daily_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the daily summary table from the curated rows."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "summary")
    return summary.create_daily_summary(spark, i.curated, _table_name("daily_yield_summary"), f"{run}/summary")


def summary_fab_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard read of the daily summary over every dated row."""
    return summary.summary_fab_yield(summary.daily_summary_rows(_curated(spark, data_dir)))


def refresh_daily_summary(spark: SparkSession, data_dir: str, new_after: date = SUMMARY_NEW_AFTER) -> DataFrame:
    """Build the summary over the landing days up to `new_after`, merge the
    later days into the curated table one at a time, then rebuild only the
    summary dates they touched."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "refresh-summary")
    curated, daily = sinks.curated_table(spark, f"{run}/curated"), summary.summary_table(spark, f"{run}/summary")
    raw = curation.stored_by_landing_day(i.raw)
    days = curation.landing_days(raw)
    for later in (False, True):
        for d in days:
            if (d > new_after) == later:
                curation.curate_day(spark, curation.of_landing_day(raw, d), i.families, i.fabs, curated.path, f"{run}/dead_letters")
        rows = summary.refresh_summary(curated, daily)
    return rows


def pruned_fab_day_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, then report on chosen plants and dates from the stored table,
    reading only their partitions."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "pruned")
    curation.curate(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    return R.pruned_fab_day_yield(read_curated(spark, f"{run}/curated"), PRUNED_FABS, PRUNED_FIRST, PRUNED_LAST)


def _table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


# --- upkeep of stored tables ---------------------------------------------------

def _stored_tables(i: _Inputs, label: str, with_summary: bool = False) -> tuple[str, StoredTable, StoredTable]:
    """A fresh curated table and, if asked for, the daily summary over it."""
    run = _run_dir(i.spark, label)
    curation.curate(i.spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    curated, daily = sinks.curated_table(i.spark, f"{run}/curated"), summary.summary_table(i.spark, f"{run}/summary")
    if with_summary:
        summary.refresh_summary(curated, daily)
    return run, curated, daily


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the five standing reports of a stored curated table, found by name."""
    run, curated, _ = _stored_tables(Inputs(spark, data_dir), "publish")
    name = _table_name("chip_tests")
    curated.register(name)
    return daily_run.publish_reports(spark, name, f"{run}/reports")


def replay_dead_letters(spark: SparkSession, data_dir: str, new_fabs: tuple[str, ...] = ("HALCYON_N2",)) -> DataFrame:
    """Take dead letters of newly registered plants into the curated table."""
    i = Inputs(spark, data_dir)
    run, curated, _ = _stored_tables(i, "replay")
    fabs = FabDomain(i.fab_codes.union(spark.createDataFrame([(f,) for f in new_fabs], "fab string")))
    return maintenance.replay_dead_letters(sinks.dead_letter_table(spark, f"{run}/dead_letters"), curated, i.families, fabs)


def compact_curated_table(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the small files that daily runs leave; rows and files per partition."""
    i = Inputs(spark, data_dir)
    run = _run_dir(spark, "compact")
    curation.curate_by_day(spark, i.raw, i.families, i.fabs, f"{run}/curated", f"{run}/dead_letters")
    table = sinks.curated_table(spark, f"{run}/curated")
    maintenance.compact(table, rows_per_file)
    return maintenance.files_per_partition(table)


def backfill_chip_family(spark: SparkSession, data_dir: str, products: tuple = (("Z990", "Zinnia", "2026"),)) -> DataFrame:
    """Fill in the family of newly listed products in the stored tables."""
    _, curated, daily = _stored_tables(Inputs(spark, data_dir), "backfill", with_summary=True)
    maintenance.backfill_families(curated, spark.createDataFrame(list(products), "chip_type string, family string, launch_year string"))
    summary.refresh_summary(curated, daily)
    return curated.read()


def withdraw_tests(
    spark: SparkSession,
    data_dir: str,
    fab: str = "BASALT_7nm",
    test_type: str = "junction_temp",
    first: date = date(2026, 5, 12),
    last: date = date(2026, 5, 14),
) -> DataFrame:
    """Withdraw a miscalibrated tester's tests and correct the daily summary."""
    run, curated, daily = _stored_tables(Inputs(spark, data_dir), "withdraw", with_summary=True)
    maintenance.withdraw_tests(curated, sinks.curated_table(spark, f"{run}/withdrawn"), fab, test_type, first, last)
    return summary.refresh_summary(curated, daily)


# --- estimates -----------------------------------------------------------------

def approx_distinct_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests and estimated distinct chips per plant and day."""
    return estimates.approx_distinct_chips(_curated(spark, data_dir))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile readings per test and plant."""
    return estimates.approx_measurement_quantiles(_curated(spark, data_dir))


def approx_top_failing_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 chips per plant with the most failed tests."""
    return estimates.approx_top_failing_chips(_curated(spark, data_dir))


def sampled_fab_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant yields estimated from a repeatable 1% sample."""
    i = Inputs(spark, data_dir)
    return estimates.sampled_fab_yield(curated_rows(valid_rows(estimates.sampled_scan(i.raw), i.fabs), i.families))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted failure probability of every labelled curated test."""
    return estimates.failure_risk_model(_curated(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass and final yield of chip tests per plant and test."""
    return R.first_pass_yield(_curated(spark, data_dir))


def yield_interval_by_fab_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield per plant and product with its 95% Wilson interval."""
    return R.yield_interval_by_fab_and_type(_curated(spark, data_dir))


def failure_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of failed tests per plant and test against its three-sigma limits."""
    return R.failure_control_chart(_curated(spark, data_dir))


def screen_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed tests whose reading lies far outside their product's usual range."""
    return R.screen_outlier_readings(_curated(spark, data_dir))


def chip_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship, hold or scrap: each chip's verdict from its last standard tests."""
    return investigate.chip_disposition(_curated(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions under which far more tests fail than usual at a plant."""
    return investigate.failure_hotspots(_curated(spark, data_dir))


def yield_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's yield gap, split into its mix of work and its own failures."""
    return investigate.yield_gap_breakdown(_curated(spark, data_dir))


def reading_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose readings are distributed unlike those of the other days."""
    return investigate.reading_distribution_shift(_curated(spark, data_dir))
