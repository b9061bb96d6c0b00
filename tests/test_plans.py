"""Physical plans: pushed filters, partition pruning, broadcast joins,
top-k, no Python in the hot path; and results that do not depend on
partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from yieldlens.operators.validate import validate
from yieldlens.plans import reports
from yieldlens.plans.inputs import Inputs
from yieldlens.schema import CURATED_COLUMNS
from yieldlens.sources import sinks
from yieldlens.sources.tables import read_curated


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def test_validation_is_pushed_into_the_scan(inputs):
    p = plan(validate(inputs.raw, inputs.fabs))
    assert "PushedFilters" in p
    assert "In(fab" in p and "GreaterThanOrEqual(measurement" in p and "IsNotNull(event_id)" in p


def test_enrichment_broadcasts_the_lookup(inputs):
    assert "BroadcastHashJoin" in plan(inputs.curated)


def test_top_k_is_planned_as_take_ordered(inputs):
    assert "TakeOrderedAndProject" in plan(reports.repeat_failures(inputs.curated))


@pytest.mark.parametrize("name", ["yield_by_fab_and_type", "failure_profile", "measurement_percentiles_by_test",
                                  "rolling_7day_yield", "chip_test_history"])
def test_reports_run_no_python(inputs, name):
    fn = getattr(reports, name)
    df = fn(inputs.curated, ["Q410-000000001"]) if name == "chip_test_history" else fn(inputs.curated)
    p = plan(df)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_pruned_read_lists_only_chosen_partitions(spark, inputs, tmp_path):
    cur = str(tmp_path / "cur")
    sinks.write_curated(inputs.curated.select(*CURATED_COLUMNS), cur)
    table = read_curated(spark, cur)
    df = reports.pruned_fab_day_yield(table, ["ORCHID_N5"], dt.date(2026, 5, 10), dt.date(2026, 5, 12))
    p = plan(df)
    assert "PartitionFilters: [" in p and "ORCHID_N5" in p.split("PartitionFilters: [")[1].split("]")[0]
    assert "event_date" in p.split("PartitionFilters: [")[1].split("]")[0]
    whole = reports.yield_by_fab_and_type(
        inputs.curated.where((F.col("fab") == "ORCHID_N5") & F.col("event_date").between("2026-05-10", "2026-05-12"))
    )
    assert rows_of_spark(df) == rows_of_spark(whole)


@pytest.mark.parametrize("name", ["yield_by_fab_and_type", "failure_profile", "measurement_stats_by_test",
                                  "measurement_percentiles_by_test", "retest_rate_by_fab", "daily_yield_change"])
def test_results_do_not_depend_on_partitioning(inputs, name):
    fn = getattr(reports, name)
    assert rows_of_spark(fn(inputs.curated)) == rows_of_spark(fn(inputs.curated.repartition(13)))
    assert rows_of_spark(fn(inputs.curated)) == rows_of_spark(fn(inputs.curated.coalesce(1)))


def test_totals_add_up(inputs):
    n = inputs.curated.count()
    for name, col in [("yield_by_fab_and_type", "total_tests"), ("daily_yield_trend", "tests"),
                      ("failure_profile", "total"), ("fab_summary", "total"), ("tests_per_group", "tests")]:
        assert getattr(reports, name)(inputs.curated).agg(F.sum(col)).first()[0] == n


def test_sorted_reports_are_ordered(inputs):
    q1 = reports.yield_by_fab_and_type(inputs.curated).collect()
    keys = [(r.yield_pct, r.fab or "￿", r.chip_type or "￿") for r in q1]
    assert keys == sorted(keys)
    q3 = reports.repeat_failures(inputs.curated).collect()
    assert len(q3) <= 20 and all(r.failure_count >= 3 for r in q3)
    assert [r.failure_count for r in q3] == sorted((r.failure_count for r in q3), reverse=True)


@pytest.mark.parametrize("name", ["yield_by_fab_and_type", "retest_rate_by_fab", "first_pass_yield",
                                  "measurement_stats_by_test", "chips_with_min_failures"])
def test_hot_keys_combine_before_the_shuffle(inputs, name):
    p = plan(getattr(reports, name)(inputs.curated))
    first_exchange = p.index("Exchange hashpartitioning")
    assert "partial_" in p[first_exchange:], name


def test_wilson_interval_brackets_the_yield(inputs):
    for r in reports.yield_interval_by_fab_and_type(inputs.curated).collect():
        assert r.yield_low_pct <= r.yield_pct <= r.yield_high_pct
        assert 0 <= r.yield_low_pct and r.yield_high_pct <= 100
