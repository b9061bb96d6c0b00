"""Quantiles, sketches, sampling and the risk model against brute force and
their stated error bounds."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from yieldlens.operators.quantiles import nearest_rank
from yieldlens.plans import estimates, reports
from yieldlens.plans.inputs import Inputs


@pytest.fixture(scope="module")
def cur(spark, sf001):
    return Inputs(spark, sf001).curated.cache()


def test_nearest_rank_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(40):
        n = rnd.randint(1, 60)
        pool = [round(rnd.uniform(0, 10), rnd.choice([0, 1, 3])) for _ in range(max(1, n // 3))]
        rows += [(g, rnd.choice(pool)) for _ in range(n)]
    rows += [(99, float("inf")), (99, 1.0), (99, None)]
    rows += [(98, v) for v in (-3.5, -3.25, -0.0, 0.0, 2.0**-1074, -(2.0**-1074), 1e308, -1e308, float("-inf"),
                               4.0, 4.000000000000001, 3.9999999999999996, -4.0, 0.1, 0.30000000000000004)]
    rows += [(97, rnd.uniform(-1e6, 1e6)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = {
        r.g: r
        for r in nearest_rank(df, ["g"], "v", {"p50": "0.5", "p95": "0.95"}).collect()
    }
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    for g, vals in by.items():
        vals.sort()
        n = len(vals)
        assert out[g].readings == n
        assert out[g].p50 == vals[math.ceil(0.5 * n) - 1]
        assert out[g].p95 == vals[math.ceil(95 * n / 100) - 1]


def test_approx_quantiles_within_one_percent_of_rank(cur):
    approx = {(r.test_type, r.fab): r for r in estimates.approx_measurement_quantiles(cur).collect()}
    vals = defaultdict(list)
    for r in cur.where(~F.isnan("measurement")).select("test_type", "fab", "measurement").collect():
        vals[(r.test_type, r.fab)].append(r.measurement)
    for key, vs in vals.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = getattr(approx[key], col)
            lo, hi = np.searchsorted(vs, v, "left") + 1, np.searchsorted(vs, v, "right")
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, q)


def test_approx_distinct_within_five_percent(cur):
    exact = {
        (r.fab, r.event_date): r.c
        for r in cur.where(F.col("event_date").isNotNull()).groupBy("fab", "event_date")
        .agg(F.countDistinct("chip_id").alias("c")).collect()
    }
    for r in estimates.approx_distinct_chips(cur).collect():
        assert abs(r.approx_chips - exact[(r.fab, r.event_date)]) <= 0.05 * exact[(r.fab, r.event_date)]


def test_top_failing_chips_bound(cur):
    failed = cur.where(F.col("passed") == F.lit(False)).select("chip_id", "fab").collect()
    f = Counter((r.chip_id, r.fab) for r in failed)
    total = len(failed)
    got = estimates.approx_top_failing_chips(cur).collect()
    assert len(got) == min(20, len(f))
    for r in got:
        assert abs(r.approx_failures - f[(r.chip_id, r.fab)]) <= 0.001 * total
    twentieth = sorted(f.values(), reverse=True)[min(20, len(f)) - 1]
    keys = {(r.chip_id, r.fab) for r in got}
    assert all(k in keys for k, c in f.items() if c > twentieth + 0.001 * total)


def test_sampled_rows_do_not_depend_on_the_splits(spark, sf001):
    raw = Inputs(spark, sf001).raw
    kept = sorted(estimates.sampled_scan(raw, 0.2, 5).select("event_id", "chip_id").collect(), key=repr)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        again = estimates.sampled_scan(Inputs(spark, sf001).raw, 0.2, 5).select("event_id", "chip_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(again, key=repr) == kept
    n = raw.count()
    assert abs(len(kept) - 0.2 * n) <= 4 * math.sqrt(0.2 * n) + 1


def test_failure_model_quality(spark, data_root):
    cur = Inputs(spark, os.path.join(data_root, "sf0.1")).curated
    scored = estimates.failure_risk_model(cur).withColumn("label", (~F.col("passed")).cast("double")).cache()
    assert scored.count() == cur.where(
        F.col("passed").isNotNull() & ~F.isnan("measurement") & (F.abs("measurement") != float("inf"))
    ).count()
    assert scored.where((F.col("fail_probability") < 0) | (F.col("fail_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="fail_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.63
    for r in scored.groupBy("fab").agg(F.avg("fail_probability").alias("p"), F.avg("label").alias("y")).collect():
        assert abs(r.p - r.y) <= 0.01
