"""Round trips and guards of the writers, the curation job and the
incremental merge."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from yieldlens.operators.validate import rejects, validate, with_valid
from yieldlens.plans import curation
from yieldlens.plans.inputs import Inputs
from yieldlens.schema import CURATED_COLUMNS
from yieldlens.sources import sinks, storage
from yieldlens.sources.tables import read_curated


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return Inputs(spark, sf0001)


def test_raw_json_round_trip_and_day_replace(spark, inputs, tmp):
    root = f"{tmp}/chip_tests"
    sinks.write_raw_json(inputs.raw, root)
    assert rows_of_spark(sinks.read_raw_json(spark, root)) == rows_of_spark(inputs.raw)
    days = sorted(os.listdir(f"{root}/year=2026"))
    assert days[0] == "month=05" and all(len(d.split("=")[1]) == 2 for d in os.listdir(f"{root}/year=2026/month=05"))
    # The operator id OP_X is made up for the test, to tell the rewritten day apart.
    one_day = inputs.raw.where((F.col("month") == 5) & (F.col("day") == 3)).withColumn("operator_id", F.lit("OP_X"))
    sinks.write_raw_json(one_day, root)
    back = sinks.read_raw_json(spark, root)
    assert back.where(F.col("day") == 3).select("operator_id").distinct().collect()[0][0] == "OP_X"
    assert back.where(F.col("day") != 3).count() == inputs.raw.where(F.col("day") != 3).count()


def test_landing_folder_reads_like_landed_rows(spark, inputs, tmp):
    from yieldlens.sources.landing import read_landing_folder

    root = f"{tmp}/chip_tests"
    sinks.write_raw_json(inputs.raw, root)
    assert rows_of_spark(read_landing_folder(spark, root)) == rows_of_spark(inputs.raw)
    one = read_landing_folder(spark, root, curation.landing_days(inputs.raw)[2])
    day = curation.landing_days(inputs.raw)[2]
    assert rows_of_spark(one) == rows_of_spark(curation.of_landing_day(inputs.raw, day))
    assert all(f"day={day.day:02d}" in f for f in one.inputFiles())


def test_dead_letters_append_and_nothing_when_clean(spark, inputs, tmp):
    dlq = f"{tmp}/dlq"
    flagged = with_valid(inputs.raw, inputs.fabs)
    for _ in range(2):
        curation.quarantine(flagged, dlq)
    back = Counter(rows_of_spark(sinks.read_dead_letters(spark, dlq)))
    once = Counter(rows_of_spark(rejects(inputs.raw, inputs.fabs)))
    assert back == once + once
    clean = f"{tmp}/clean_dlq"
    written = curation.quarantine(with_valid(validate(inputs.raw, inputs.fabs), inputs.fabs), clean)
    assert written == 0 and not os.path.exists(clean)


def test_curate_counts_and_empty_guard(spark, inputs, tmp):
    counts = curation.curate(spark, inputs.raw, inputs.families, inputs.fabs, f"{tmp}/cur", f"{tmp}/dlq")
    assert counts.raw_rows == inputs.raw.count()
    assert counts.valid_rows + counts.rejected_rows == counts.raw_rows
    assert counts.distinct_rejected_rows == rejects(inputs.raw, inputs.fabs).count()
    assert read_curated(spark, f"{tmp}/cur").count() == counts.valid_rows
    bad = inputs.raw.withColumn("fab", F.lit("NOWHERE"))
    with pytest.raises(curation.EmptyOutputError):
        curation.curate(spark, bad, inputs.families, inputs.fabs, f"{tmp}/cur", f"{tmp}/dlq")
    assert read_curated(spark, f"{tmp}/cur").count() == counts.valid_rows


def test_require_input(spark, inputs, tmp):
    with pytest.raises(curation.EmptyInputError):
        curation.require_input(spark, f"{tmp}/missing", spark.read.parquet)
    inputs.raw.limit(0).write.parquet(f"{tmp}/empty")
    with pytest.raises(curation.EmptyInputError):
        curation.require_input(spark, f"{tmp}/empty", spark.read.parquet)


def test_incremental_days_equal_full_and_rerun_is_idempotent(spark, inputs, tmp):
    raw = inputs.raw.where(F.col("day") <= 4)
    full, inc = f"{tmp}/full", f"{tmp}/inc"
    curation.curate(spark, raw, inputs.families, inputs.fabs, full, f"{tmp}/dlq1")
    curation.curate_by_day(spark, raw, inputs.families, inputs.fabs, inc, f"{tmp}/dlq2")
    want = rows_of_spark(read_curated(spark, full))
    assert rows_of_spark(read_curated(spark, inc)) == want
    day = curation.landing_days(raw)[1]
    curation.curate_day(spark, curation.of_landing_day(raw, day), inputs.families, inputs.fabs, inc, f"{tmp}/dlq2")
    assert rows_of_spark(read_curated(spark, inc)) == want
    # A corrected day: only 20 of its rows are left.
    few = curation.of_landing_day(raw, day).where("measurement >= 0").limit(20)
    few = spark.createDataFrame(few.collect(), raw.schema)
    curation.curate_day(spark, few, inputs.families, inputs.fabs, inc, f"{tmp}/dlq3")
    left = curation.of_landing_day(read_curated(spark, inc), day).count()
    assert left == validate(few, inputs.fabs).count()


def test_a_days_run_reads_only_that_days_files(spark, inputs, tmp, monkeypatch):
    read = []

    def files_of(spark, raw_day, *_):
        read.append({r.file for r in raw_day.select(F.input_file_name().alias("file")).distinct().collect()})

    monkeypatch.setattr(curation, "curate_day", files_of)
    curation.curate_by_day(spark, inputs.raw, inputs.families, inputs.fabs, f"{tmp}/cur", f"{tmp}/dlq")
    assert len(read) > 1 and sum(map(len, read)) == len(set().union(*read))


def test_new_day_rewrites_no_file(spark, inputs, tmp):
    days = curation.landing_days(inputs.raw)[:2]
    for day in days:
        before = set(read_curated(spark, tmp + "/cur").inputFiles()) if day != days[0] else set()
        curation.curate_day(spark, curation.of_landing_day(inputs.raw, day), inputs.families, inputs.fabs, f"{tmp}/cur", f"{tmp}/dlq")
    assert before and before < set(read_curated(spark, tmp + "/cur").inputFiles())


def test_stopped_write_leaves_the_old_table(spark, inputs, tmp):
    sinks.write_curated(inputs.curated.select(*CURATED_COLUMNS), f"{tmp}/cur")
    broken = inputs.curated.withColumn("operator_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_curated(broken.select(*CURATED_COLUMNS), f"{tmp}/cur")
    assert read_curated(spark, f"{tmp}/cur").count() == inputs.curated.count()


def test_has_data_files_ignores_hidden(spark, tmp):
    os.makedirs(f"{tmp}/t/_staging/x")
    open(f"{tmp}/t/_staging/x/part.parquet", "w").close()
    open(f"{tmp}/t/_SUCCESS", "w").close()
    assert not storage.has_data_files(spark, f"{tmp}/t")
    open(f"{tmp}/t/part-0.parquet", "w").close()
    assert storage.has_data_files(spark, f"{tmp}/t")
