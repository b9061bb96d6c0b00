"""Estimates over curated tests: approximate distinct chips, approximate
reading quantiles, the most failing chips, sampled yields and a failure
risk model.

The approximate aggregates are mergeable sketches (HyperLogLog++, Greenwald-
Khanna quantile summaries) that Spark combines partially on the map side,
so each task holds a bounded sketch per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.functions import metrics as M
from yieldlens.plans.reports import TOP_K
from yieldlens.sources.tables import MAX_INLINE_VALUES

# Relative standard deviation of the distinct-chip sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _asc(*cols):
    return [F.asc_nulls_last(c) for c in cols]


def approx_distinct_chips(cur: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact test count and estimated distinct chips per plant and day."""
    out = cur.where(F.col("event_date").isNotNull()).groupBy("fab", "event_date").agg(
        M.rows().alias("tests"), F.approx_count_distinct("chip_id", rsd).alias("approx_chips")
    )
    return out.orderBy(*_asc("fab", "event_date"))


def approx_measurement_quantiles(cur: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile reading per test and plant;
    NaN readings are left out."""
    readings = cur.where(~F.isnan("measurement"))
    out = readings.groupBy("test_type", "fab").agg(
        M.rows().alias("readings"),
        F.percentile_approx(M.no_negative_zero("measurement"), [0.05, 0.5, 0.95], accuracy).alias("_q"),
    )
    out = out.select(
        "test_type", "fab", "readings",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )
    return out.orderBy(*_asc("test_type", "fab"))


def approx_top_failing_chips(cur: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k (chip, plant) groups with the most failed tests.

    Failures are counted with a partial aggregation (one running count per
    group and task, spilled to disk when a task holds too many groups), so
    the counts are exact and the error bound is met with zero error; the
    final top-k keeps only k rows per task.
    """
    failed = cur.where(F.col("passed") == F.lit(False))
    counts = failed.groupBy("chip_id", "fab").agg(M.rows().alias("approx_failures"))
    return counts.orderBy(F.desc("approx_failures"), *_asc("chip_id", "fab")).limit(k)


def sampled_scan(scan: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """The rows of a Parquet scan that a repeatable sample keeps, each with
    probability `fraction`.  A row is chosen by its file's name, its place in
    the file and the seed, so the number of cores or tasks doesn't matter."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scan.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def sampled_fab_yield(sampled: DataFrame) -> DataFrame:
    """Plant yields estimated from the curated rows of a sample."""
    out = sampled.groupBy("fab").agg(M.rows().alias("sampled_tests"), M.count_true("passed").alias("_p"))
    out = out.withColumn("est_yield_pct", M.pct_half_up("_p", "sampled_tests"))
    return out.select("fab", "sampled_tests", "est_yield_pct").orderBy(*_asc("fab"))


def _reading_distance(rows: DataFrame) -> DataFrame:
    """Add `_dist`: how far a reading lies from its test's usual value, in
    units of the test's interquartile range, on a log scale.

    The per-test centre and spread come from quantile summaries; the table
    holds one row per test name and is broadcast after a size check.
    """
    stats = rows.groupBy("test_type").agg(
        F.percentile_approx("measurement", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q")
    )
    stats = stats.select(
        F.col("test_type").alias("_tt"),
        F.col("_q")[1].alias("_centre"),
        F.greatest(F.col("_q")[2] - F.col("_q")[0], F.lit(1e-9)).alias("_spread"),
    )
    small = stats.limit(MAX_INLINE_VALUES + 1).count() <= MAX_INLINE_VALUES
    side = F.broadcast(stats) if small else stats
    out = rows.join(side, rows["test_type"].eqNullSafe(side["_tt"]), "left")
    dist = F.log1p(F.abs(F.col("measurement") - F.col("_centre")) / F.col("_spread"))
    return out.withColumn("_dist", F.coalesce(dist, F.lit(0.0))).drop("_tt", "_centre", "_spread")


def failure_risk_model(cur: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit a logistic model of failure on plant, product, test and reading
    distance, and score every labelled curated test with finite reading.

    The model is unregularized with an intercept and one-hot plant terms, so
    at convergence each plant's mean predicted risk equals its failure share.
    """
    rows = cur.where(F.col("passed").isNotNull() & ~F.isnan("measurement") & (F.abs("measurement") != float("inf")))
    rows = rows.select("event_id", "chip_id", "fab", "chip_type", "test_type", "measurement", "passed")
    rows = _reading_distance(rows).withColumn("_label", (~F.col("passed")).cast("double"))
    rows = rows.withColumn("_dist2", F.col("_dist") * F.col("_dist"))
    cats = ["fab", "chip_type", "test_type"]
    stages = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats]))
    stages.append(VectorAssembler(inputCols=[f"_{c}_v" for c in cats] + ["_dist", "_dist2"], outputCol="_x"))
    stages.append(
        LogisticRegression(
            featuresCol="_x", labelCol="_label", maxIter=max_iter, regParam=0.0, tol=1e-9, family="binomial"
        )
    )
    model = Pipeline(stages=stages).fit(rows)
    prob = _fail_probability(model.stages[: len(cats)], model.stages[-1], cats)
    return rows.select(
        "event_id", "chip_id", "fab", "test_type", "measurement", "passed", prob.alias("fail_probability")
    )


def _fail_probability(indexers, lr, cats: list[str]) -> Column:
    """The fitted model's failure probability as a built-in expression.

    Each categorical term is a literal map from category to coefficient (an
    unseen or NULL category is the dropped one-hot level, coefficient 0),
    and the reading terms are plain products, so scoring stays in generated
    code and needs no model object on the executors.
    """
    coef = lr.coefficients.toArray()
    eta = F.lit(float(lr.intercept))
    offset = 0
    for c, indexer in zip(cats, indexers):
        labels = list(indexer.labels)
        if labels:
            pairs = [x for i, label in enumerate(labels) for x in (F.lit(label), F.lit(float(coef[offset + i])))]
            eta = eta + F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(c)), F.lit(0.0))
        offset += len(labels)
    eta = eta + F.lit(float(coef[offset])) * F.col("_dist") + F.lit(float(coef[offset + 1])) * F.col("_dist2")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
