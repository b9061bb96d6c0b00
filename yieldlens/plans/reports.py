"""Yield, failure and measurement reports over curated chip tests.

Every report takes the curated rows as a DataFrame (read from the curated
table, or derived from raw events on the fly) and returns a DataFrame.  The
grouped reports aggregate partially on the map side before the shuffle, so a
hot plant, product or chip never lands whole in one task.  Sorted reports
put NULLs last and break ties on the grouping keys so their order is fixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions import metrics as M
from yieldlens.functions.event_time import landing_date, utc_hour_start, week_start
from yieldlens.operators.quantiles import nearest_rank

REPEAT_FAILURE_MINIMUM = 3
TOP_K = 20
# The unit retested at every plant to watch tester calibration.
REFERENCE_CHIP_ID = "Q410-000000001"


def _asc(*cols: str) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def _yield_groups(
    cur: DataFrame,
    keys: Sequence[str],
    total: str,
    passes: str | None = None,
    failures: str | None = None,
    unknown: str | None = None,
    pct: str | None = "yield_pct",
) -> DataFrame:
    """Rows, passes, failures and yield per group; NULL outcomes count in the
    total only."""
    aggs = [M.rows().alias(total), M.count_true("passed").alias("_passes")]
    if failures:
        aggs.append(M.count_false("passed").alias(failures))
    if unknown:
        aggs.append(M.count_null("passed").alias(unknown))
    out = cur.groupBy(*keys).agg(*aggs)
    if pct:
        out = out.withColumn(pct, M.pct_half_up("_passes", total))
    if passes:
        out = out.withColumnRenamed("_passes", passes)
    else:
        out = out.drop("_passes")
    return out


def yield_by_fab_and_type(cur: DataFrame) -> DataFrame:
    """Yield per plant and product, worst first."""
    out = _yield_groups(cur, ["fab", "chip_type"], "total_tests", "passes", "failures")
    out = out.select("fab", "chip_type", "total_tests", "passes", "failures", "yield_pct")
    return out.orderBy(*_asc("yield_pct", "fab", "chip_type"))


def daily_yield_trend(cur: DataFrame) -> DataFrame:
    """Yield per test day and plant, in date order; empty days are absent."""
    out = _yield_groups(cur, ["event_date", "fab"], "tests")
    return out.select("event_date", "fab", "tests", "yield_pct").orderBy(*_asc("event_date", "fab"))


def failure_counts(cur: DataFrame, keys: Sequence[str] = ("chip_id", "chip_type", "fab")) -> DataFrame:
    """Failed tests per group; passed and unknown outcomes are ignored."""
    failed = cur.where(F.col("passed") == F.lit(False))
    return failed.groupBy(*keys).agg(M.rows().alias("failure_count"))


def chips_with_min_failures(cur: DataFrame, minimum: int = REPEAT_FAILURE_MINIMUM) -> DataFrame:
    """Every (chip, product, plant) whose failed tests reach the minimum."""
    return failure_counts(cur).where(F.col("failure_count") >= minimum)


def repeat_failures(cur: DataFrame, minimum: int = REPEAT_FAILURE_MINIMUM, k: int = TOP_K) -> DataFrame:
    """The k chips per plant with the most failures, at least `minimum`.

    Planned as a top-k (TakeOrderedAndProject): each task keeps only its k
    best rows.
    """
    order = [F.desc("failure_count")] + _asc("chip_id", "chip_type", "fab")
    return chips_with_min_failures(cur, minimum).orderBy(*order).limit(k)


def _measurement_stats(cur: DataFrame, keys: Sequence[str], count_name: str, extra: Iterable[Column] = ()) -> DataFrame:
    aggs = [M.rows().alias(count_name), *extra, *M.exact_mean_parts("measurement", "_m")]
    aggs.append(M.stddev_rounded("measurement").alias("stddev_measurement"))
    out = cur.groupBy(*keys).agg(*aggs)
    return out.withColumn("avg_measurement", M.exact_mean_from_parts("_m"))


def failure_profile(cur: DataFrame) -> DataFrame:
    """Failures and reading statistics per test and plant, most failures
    first.  The statistics cover passes and failures alike."""
    out = _measurement_stats(cur, ["test_type", "fab"], "total", [M.count_false("passed").alias("failures")])
    out = out.select("test_type", "fab", "total", "failures", "avg_measurement", "stddev_measurement")
    return out.orderBy(F.desc("failures"), *_asc("test_type", "fab"))


def measurement_stats_by_test(cur: DataFrame) -> DataFrame:
    """Count, range, exact mean and spread of the readings per test."""
    extra = [
        M.no_negative_zero(F.min("measurement")).alias("min_measurement"),
        M.no_negative_zero(F.max("measurement")).alias("max_measurement"),
    ]
    out = _measurement_stats(cur, ["test_type"], "readings", extra)
    out = out.select(
        "test_type", "readings", "min_measurement", "max_measurement", "avg_measurement", "stddev_measurement"
    )
    return out.orderBy(*_asc("test_type"))


def measurement_percentiles_by_test(cur: DataFrame) -> DataFrame:
    """Exact median and 95th percentile per test and plant; NaN readings are
    left out, infinite ones count."""
    readings = cur.where(~F.isnan("measurement")).select(
        "test_type", "fab", M.no_negative_zero("measurement").alias("measurement")
    )
    out = nearest_rank(readings, ["test_type", "fab"], "measurement", {"p50": "0.5", "p95": "0.95"})
    return out.select("test_type", "fab", "readings", "p50", "p95").orderBy(*_asc("test_type", "fab"))


def fab_summary(cur: DataFrame) -> DataFrame:
    """Yield per plant, worst first."""
    out = _yield_groups(cur, ["fab"], "total")
    return out.select("fab", "total", "yield_pct").orderBy(*_asc("yield_pct", "fab"))


def pass_fail_counts(cur: DataFrame) -> DataFrame:
    out = _yield_groups(cur, ["fab"], "tests", "passes", "failures", "unknown_outcomes", pct=None)
    return out.select("fab", "tests", "passes", "failures", "unknown_outcomes").orderBy(*_asc("fab"))


def tests_per_group(cur: DataFrame) -> DataFrame:
    keys = ["fab", "chip_type", "test_type", "event_date"]
    return cur.groupBy(*keys).agg(M.rows().alias("tests")).orderBy(*_asc(*keys))


def yield_by_family(cur: DataFrame) -> DataFrame:
    keys = ["family", "launch_year", "fab"]
    out = _yield_groups(cur, keys, "total_tests", "passes", "failures")
    return out.select(*keys, "total_tests", "passes", "failures", "yield_pct").orderBy(*_asc(*keys))


def yield_by_operator(cur: DataFrame) -> DataFrame:
    keys = ["operator_id", "fab"]
    out = _yield_groups(cur, keys, "tests", failures="failures")
    return out.select(*keys, "tests", "failures", "yield_pct").orderBy(*_asc(*keys))


def yield_by_test_type(cur: DataFrame) -> DataFrame:
    keys = ["test_type", "fab"]
    out = _yield_groups(cur, keys, "tests", "passes", "failures")
    return out.select(*keys, "tests", "passes", "failures", "yield_pct").orderBy(*_asc(*keys))


def daily_yield_by_fab_and_type(cur: DataFrame) -> DataFrame:
    keys = ["event_date", "fab", "chip_type"]
    out = _yield_groups(cur, keys, "tests")
    return out.select(*keys, "tests", "yield_pct").orderBy(*_asc(*keys))


def weekly_yield_by_fab(cur: DataFrame) -> DataFrame:
    """Yield per plant and ISO week (weeks start on Monday)."""
    dated = cur.where(F.col("event_date").isNotNull()).withColumn("week_start", week_start("event_date"))
    out = _yield_groups(dated, ["week_start", "fab"], "tests", "passes")
    return out.select("week_start", "fab", "tests", "passes", "yield_pct").orderBy(*_asc("week_start", "fab"))


def hourly_yield_by_fab(cur: DataFrame) -> DataFrame:
    """Yield per plant and UTC hour of test time."""
    timed = cur.where(F.col("event_ts").isNotNull()).withColumn("hour_start", utc_hour_start("event_ts"))
    out = _yield_groups(timed, ["hour_start", "fab"], "tests", failures="failures")
    return out.select("hour_start", "fab", "tests", "failures", "yield_pct").orderBy(*_asc("hour_start", "fab"))


def daily_yield_change(cur: DataFrame) -> DataFrame:
    """Day-over-day change of each plant's yield, over days that have rows.

    The window runs over the daily aggregate, a few rows per plant and day.
    """
    daily = daily_yield_trend(cur).where(F.col("event_date").isNotNull())
    w = Window.partitionBy("fab").orderBy("event_date")
    out = daily.withColumn("prev_event_date", F.lag("event_date").over(w)).withColumn(
        "prev_yield_pct", F.lag("yield_pct").over(w)
    )
    out = out.withColumn("change_pts", M.diff_rounded("yield_pct", "prev_yield_pct", 2))
    return out.select(
        "event_date", "fab", "tests", "yield_pct", "prev_event_date", "prev_yield_pct", "change_pts"
    ).orderBy(*_asc("event_date", "fab"))


def rolling_7day_yield(cur: DataFrame, days: int = 7) -> DataFrame:
    """Yield over the trailing `days` calendar days for each plant and test
    day with rows; the window runs over daily counts, not over tests."""
    daily = (
        cur.where(F.col("event_date").isNotNull())
        .groupBy("fab", "event_date")
        .agg(M.rows().alias("_t"), M.count_true("passed").alias("_p"))
        .withColumn("_d", F.unix_date("event_date"))
    )
    w = Window.partitionBy("fab").orderBy("_d").rangeBetween(-(days - 1), 0)
    out = daily.withColumn("window_tests", F.sum("_t").over(w)).withColumn("window_passes", F.sum("_p").over(w))
    out = out.withColumn("yield_7d_pct", M.pct_half_up("window_passes", "window_tests"))
    return out.select("event_date", "fab", "window_tests", "window_passes", "yield_7d_pct").orderBy(
        *_asc("event_date", "fab")
    )


def retest_rate_by_fab(cur: DataFrame) -> DataFrame:
    """Share of chips that needed the same test more than once."""
    per_unit = cur.groupBy("fab", "test_type", "chip_id").agg(M.rows().alias("_n"))
    out = per_unit.groupBy("fab", "test_type").agg(
        M.rows().alias("units"),
        F.count_if(F.col("_n") >= 2).alias("retested_units"),
        F.sum("_n").cast("long").alias("tests"),
    )
    out = out.withColumn("extra_tests", F.col("tests") - F.col("units"))
    out = out.withColumn("retest_pct", M.pct_half_up("retested_units", "units"))
    return out.select("fab", "test_type", "units", "retested_units", "tests", "extra_tests", "retest_pct").orderBy(
        *_asc("fab", "test_type")
    )


def yield_gap_to_best_fab(cur: DataFrame) -> DataFrame:
    """Yield points each plant trails the best plant for the same product."""
    q1 = _yield_groups(cur, ["fab", "chip_type"], "total_tests")
    w = Window.partitionBy("chip_type").orderBy(F.desc_nulls_last("yield_pct"), F.asc_nulls_last("fab"))
    out = q1.withColumn("best_fab", F.first("fab").over(w)).withColumn("best_yield_pct", F.first("yield_pct").over(w))
    out = out.withColumn("gap_pts", M.diff_rounded("best_yield_pct", "yield_pct", 2))
    return out.select("chip_type", "fab", "total_tests", "yield_pct", "best_fab", "best_yield_pct", "gap_pts").orderBy(
        *_asc("chip_type", "fab")
    )


def operator_failure_top20(cur: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k operators with the most failed tests, with their failure share."""
    out = (
        cur.where(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(M.rows().alias("tests"), M.count_false("passed").alias("failures"))
        .where(F.col("failures") > 0)
        .withColumn("failure_pct", M.pct_half_up("failures", "tests"))
    )
    return out.select("operator_id", "tests", "failures", "failure_pct").orderBy(
        F.desc("failures"), F.asc("operator_id")
    ).limit(k)


def failed_tests(cur: DataFrame) -> DataFrame:
    """Every curated test that failed, duplicates kept."""
    return cur.where(F.col("passed") == F.lit(False)).select(
        "event_id", "chip_id", "chip_type", "fab", "test_type", "measurement", "operator_id", "event_ts", "event_date"
    )


def late_arrivals(cur: DataFrame) -> DataFrame:
    """Valid events that landed on another day than their UTC test date."""
    per_day = (
        cur.where(F.col("event_date").isNotNull())
        .groupBy("year", "month", "day", "event_date", "fab")
        .agg(M.rows().alias("row_count"))
        .withColumn("landing_date", landing_date())
        .where(F.col("landing_date") != F.col("event_date"))
    )
    out = per_day.groupBy("landing_date", "event_date", "fab").agg(F.sum("row_count").cast("long").alias("row_count"))
    out = out.withColumn("days_late", F.datediff("landing_date", "event_date"))
    return out.select("landing_date", "event_date", "fab", "days_late", "row_count").orderBy(
        *_asc("landing_date", "event_date", "fab")
    )


# Rows without a test time are numbered after all timed rows, in event_id
# order, bucketed by the first three bytes of the id.
_UNTIMED_BASE = 10**15
_MICROS_PER_MINUTE = 60_000_000


def number_attempts(rows: DataFrame, keys: Sequence[str] = ("chip_id", "fab", "test_type")) -> DataFrame:
    """Add `attempt`, the 1-based position of each row among the rows of its
    group ordered by event_ts (NULLs last), then event_id and measurement.

    A heavily tested chip can hold a large share of all rows, so a single
    window per group is avoided: rows are bucketed by minute of test time,
    rows without a time by the first bytes of their event_id; bucket sizes
    give each bucket's offset (a window over buckets, at most one row per
    minute of the time span), and rows are numbered inside their bucket.  Both windows stay small however large the group is.
    """
    keys = list(keys)
    ts_min = F.floor(F.unix_micros("event_ts") / F.lit(_MICROS_PER_MINUTE))
    id_prefix = F.rpad(F.substring(F.hex(F.encode(F.coalesce("event_id", F.lit("")), "UTF-8")), 1, 6), 6, "0")
    untimed = F.lit(_UNTIMED_BASE) + F.conv(id_prefix, 16, 10).cast("long")
    rows = rows.withColumn("_bucket", F.when(F.col("event_ts").isNull(), untimed).otherwise(ts_min))
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w), F.lit(0))).drop("_size")
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_bucket").alias("_o_bucket"), "_offset")
    order = [F.asc_nulls_last("event_ts"), F.asc_nulls_last("event_id"), F.asc_nulls_last("measurement")]
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(inner))
    cond = rows["_bucket"] == offsets["_o_bucket"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(offsets[f"_o_{k}"])
    out = rows.join(offsets, cond, "inner")
    out = out.withColumn("attempt", (F.col("_offset") + F.col("_rn")).cast("int"))
    return out.drop("_bucket", "_rn", "_offset", "_o_bucket", *[f"_o_{k}" for k in keys])


def chip_test_history(cur: DataFrame, chip_ids: Iterable[str]) -> DataFrame:
    """Every curated test of the chosen chips in time order, numbered per
    chip, plant and test (attempt)."""
    chips = sorted(set(chip_ids))
    rows = cur.where(F.col("chip_id").isin(chips)) if chips else cur.limit(0)
    out = number_attempts(rows)
    return out.select(
        "chip_id", "fab", "test_type", "event_ts", "measurement", "passed", "operator_id", "event_id", "attempt"
    ).orderBy(*_asc("chip_id", "event_ts", "test_type"), "fab", "attempt")


def repeat_failure_chip_ids(cur: DataFrame, minimum: int = REPEAT_FAILURE_MINIMUM, k: int = TOP_K) -> list[str]:
    """The chip ids of `repeat_failures`: at most k values."""
    return [r.chip_id for r in repeat_failures(cur, minimum, k).select("chip_id").collect() if r.chip_id is not None]


def reference_unit_drift(cur: DataFrame, chip_id: str = REFERENCE_CHIP_ID) -> DataFrame:
    """Daily mean reading of one reference chip per plant and test, and its
    offset from that chip's overall mean there."""
    rows = cur.where((F.col("chip_id") == F.lit(chip_id)) & F.col("event_date").isNotNull())
    daily = rows.groupBy("fab", "test_type", "event_date").agg(
        M.rows().alias("tests"), *M.exact_mean_parts("measurement", "_m")
    )
    out = daily.withColumns(M.merged_mean_parts("_m", "_o", Window.partitionBy("fab", "test_type")))
    out = out.withColumns({"avg_measurement": M.exact_mean_from_parts("_m"), "_overall": M.exact_mean_from_parts("_o")})
    finite = ~F.isnan("avg_measurement") & ~F.isnan("_overall") & (F.abs("avg_measurement") != float("inf")) & (
        F.abs("_overall") != float("inf")
    )
    delta = F.when(finite, M.diff_rounded("avg_measurement", "_overall", 3)).otherwise(
        F.col("avg_measurement") - F.col("_overall")
    )
    out = out.withColumn("delta_vs_overall", delta)
    return out.select("fab", "test_type", "event_date", "tests", "avg_measurement", "delta_vs_overall").orderBy(
        *_asc("fab", "test_type", "event_date")
    )


def pruned_fab_day_yield(cur: DataFrame, fabs: Iterable[str], first: date, last: date) -> DataFrame:
    """Yield per plant and product over chosen plants and test dates.

    On the curated table the fab and event_date predicates are partition
    filters, so only the matching directories are listed and read.
    """
    rows = cur.where(
        F.col("fab").isin(sorted(set(fabs)))
        & (F.col("event_date") >= F.lit(first))
        & (F.col("event_date") <= F.lit(last))
    )
    return yield_by_fab_and_type(rows)


def first_pass_yield(cur: DataFrame) -> DataFrame:
    """First-pass and final yield per plant and test.

    A unit is a chip under one test at one plant.  Its first attempt is its
    earliest row by test time (then event_id, reading, outcome, operator) and
    its final attempt the latest; rows without a test time count only when the
    unit has no other; first-pass yield is the
    share of units whose first attempt passed, final yield the share whose
    last attempt passed.  min_by/max_by combine on the map side, so a chip
    retested many times never sits whole in one task.
    """
    rest = ["event_ts", "event_id", "measurement", "passed", "operator_id"]
    first = F.struct(F.col("event_ts").isNull().alias("untimed"), *rest)
    last = F.struct(F.col("event_ts").isNotNull().alias("timed"), *rest)
    units = cur.groupBy("fab", "test_type", "chip_id").agg(
        F.min_by("passed", first).alias("_first"), F.max_by("passed", last).alias("_last"), M.rows().alias("_n")
    )
    out = units.groupBy("fab", "test_type").agg(
        M.rows().alias("units"),
        M.count_true("_first").alias("first_pass_units"),
        M.count_true("_last").alias("final_pass_units"),
        F.sum("_n").cast("long").alias("tests"),
    )
    out = out.withColumn("first_pass_yield_pct", M.pct_half_up("first_pass_units", "units")).withColumn(
        "final_yield_pct", M.pct_half_up("final_pass_units", "units")
    )
    return out.select(
        "fab", "test_type", "units", "tests", "first_pass_units", "final_pass_units",
        "first_pass_yield_pct", "final_yield_pct",
    ).orderBy(*_asc("fab", "test_type"))


# Normal quantile of the two-sided 95% interval.
Z_95 = 1.959963984540054


def yield_interval_by_fab_and_type(cur: DataFrame, z: float = Z_95) -> DataFrame:
    """Yield per plant and product with its Wilson score interval, so a
    yield gap between plants can be told from noise.

    The bounds are percentages rounded half up to 2 decimals; a NULL
    outcome counts as a test that did not pass, as in the yield itself.
    """
    g = _yield_groups(cur, ["fab", "chip_type"], "total_tests", "passes")
    n = F.col("total_tests").cast("double")
    p = F.col("passes").cast("double") / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (n * 2)) / (F.lit(1.0) + z2 / n)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (n * n * 4)) / (F.lit(1.0) + z2 / n)
    out = g.withColumn("yield_low_pct", F.round((centre - half) * 100, 2)).withColumn(
        "yield_high_pct", F.round((centre + half) * 100, 2)
    )
    return out.select("fab", "chip_type", "total_tests", "passes", "yield_pct", "yield_low_pct", "yield_high_pct").orderBy(
        *_asc("yield_pct", "fab", "chip_type")
    )


def failure_control_chart(cur: DataFrame) -> DataFrame:
    """Share of failed tests per plant, test and day against its three-sigma
    limits, to find the days that need an investigation.

    The centre line is the plant's share for that test over all days; limits
    widen on days with few tests.  The window runs over the daily counts.
    """
    dated = cur.where(F.col("event_date").isNotNull())
    daily = _yield_groups(dated, ["fab", "test_type", "event_date"], "tests", failures="failures", pct=None)
    line = Window.partitionBy("fab", "test_type")
    all_failures, all_tests = F.sum("failures").over(line), F.sum("tests").over(line)
    daily = daily.withColumn("_p", all_failures / all_tests).withColumn("center_pct", M.pct_half_up(all_failures, all_tests))
    reach = F.lit(3.0) * F.sqrt(F.col("_p") * (F.lit(1.0) - F.col("_p")) / F.col("tests"))
    out = daily.withColumns(
        {
            "fail_pct": M.pct_half_up("failures", "tests"),
            "lower_pct": F.round(F.greatest((F.col("_p") - reach) * 100, F.lit(0.0)), 2),
            "upper_pct": F.round(F.least((F.col("_p") + reach) * 100, F.lit(100.0)), 2),
        }
    )
    above, below = F.col("fail_pct") > F.col("upper_pct"), F.col("fail_pct") < F.col("lower_pct")
    return out.select(
        "fab", "test_type", "event_date", "tests", "failures", "fail_pct", "center_pct", "lower_pct", "upper_pct",
        F.when(above, "above").when(below, "below").otherwise("in").alias("signal"),
    )


def screen_outlier_readings(cur: DataFrame, min_readings: int = 30, sigmas: float = 6.0) -> DataFrame:
    """Tests that passed although their reading lies far outside what the same
    product shows on that test at that plant (part average testing).

    Limits lie `sigmas` robust standard deviations, (p75 - p25) / 1.35, around
    the median.  Groups of fewer than `min_readings` readings are not judged.
    """
    keys = ["fab", "chip_type", "test_type"]
    reading = F.col("measurement")
    passed = cur.where(F.col("passed") & F.col("test_type").isNotNull() & ~F.isnan(reading) & (F.abs(reading) != float("inf")))
    found = nearest_rank(passed, keys, "measurement", {"q1": "0.25", "q2": "0.5", "q3": "0.75"})
    reach = F.lit(sigmas) * (F.col("q3") - F.col("q1")) / F.lit(1.35)
    limits = found.where(F.col("readings") >= min_readings).select(
        *[F.col(k).alias(f"_{k}") for k in keys], (F.col("q2") - reach).alias("low_limit"), (F.col("q2") + reach).alias("high_limit")
    )
    same = (F.col("fab") == F.col("_fab")) & (F.col("test_type") == F.col("_test_type")) & F.col("chip_type").eqNullSafe(F.col("_chip_type"))
    out = passed.join(limits, same).where((reading < F.col("low_limit")) | (reading > F.col("high_limit")))
    return out.select("event_id", "chip_id", "chip_type", "fab", "test_type", "event_ts", "measurement", "low_limit", "high_limit")
