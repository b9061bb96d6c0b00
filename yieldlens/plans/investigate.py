"""Reports that look for the causes of failures: verdicts per chip, conditions
with unusual failures, what a plant's yield gap is made of, and days whose
readings have shifted."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions import metrics as M

STANDARD_TESTS = ("supply_ripple", "junction_temp", "dram_throughput", "eye_margin")
# Condition columns of the hotspot search.
CONDITIONS = {"chip_type": "string", "test_type": "string", "operator_id": "string", "event_date": "date", "test_hour": "int"}
# Distinct readings are ranked in slices of at most this many bits.
_SLICE_BITS = 10


def chip_disposition(cur: DataFrame, tests: tuple[str, ...] = STANDARD_TESTS) -> DataFrame:
    """Each chip's verdict per plant: scrap if its last attempt at a required
    test failed, hold if a required test is missing, else ship.

    Attempts without an outcome don't count; those without a test time only if
    there are no others.  Attempts that share the last time pass together.
    """
    # The largest (has a time, time) is the last attempt; of those, false wins.
    attempt = F.struct(F.col("event_ts").isNotNull(), "event_ts", ~F.col("passed"))
    per_test = [F.max(F.when((F.col("test_type") == t) & F.col("passed").isNotNull(), attempt)).alias(f"_{n}") for n, t in enumerate(tests)]
    failed = [F.col(f"_{n}").getField("col3") for n in range(len(tests))]
    count = lambda wanted: sum((F.when(wanted(f), 1).otherwise(0) for f in failed), F.lit(0)).cast("long")
    out = cur.groupBy("fab", "chip_id").agg(*per_test).select(
        "fab",
        "chip_id",
        count(lambda f: ~f).alias("passed_tests"),
        count(lambda f: f).alias("failed_tests"),
        count(lambda f: f.isNull()).alias("missing_tests"),
    )
    verdict = F.when(F.col("failed_tests") > 0, "scrap").when(F.col("missing_tests") > 0, "hold").otherwise("ship")
    return out.withColumn("disposition", verdict)


def failure_hotspots(cur: DataFrame, min_tests: int = 30, min_score: float = 4.0) -> DataFrame:
    """Conditions (one or two of product, test, operator, date and hour) under
    which a plant's tests fail more than its overall share explains, by at least
    `min_score` standard deviations over at least `min_tests` tests."""
    rows = cur.where(F.col("passed").isNotNull()).withColumn("test_hour", F.hour("event_ts"))
    counts = [M.rows().alias("tests"), M.count_false("passed").alias("failures")]
    # Tests that agree in all conditions are counted before they are multiplied.
    cells = rows.groupBy("fab", *CONDITIONS).agg(*counts)
    sets = [*combinations(CONDITIONS, 1), *combinations(CONDITIONS, 2)]

    def condition(chosen: tuple[str, ...]) -> Column:
        set_ = F.lit(True)
        for c in chosen:
            set_ = set_ & F.col(c).isNotNull()
        return F.when(set_, F.struct(*[(F.col(c) if c in chosen else F.lit(None).cast(kind)).alias(c) for c, kind in CONDITIONS.items()]))

    spread = cells.select("fab", "tests", "failures", F.explode(F.array_compact(F.array(*map(condition, sets)))).alias("on"))
    sums = [F.sum(c).alias(c) for c in ("tests", "failures")]
    found = spread.groupBy("fab", "on").agg(*sums).where(F.col("tests") >= min_tests)
    plants = cells.groupBy("fab").agg((F.sum("failures") / F.sum("tests")).alias("p")).where("p > 0 and p < 1")
    found = found.join(plants, "fab").withColumn("expected_failures", F.col("tests") * F.col("p"))
    score = (F.col("failures") - F.col("expected_failures")) / F.sqrt(F.col("tests") * F.col("p") * (1 - F.col("p")))
    found = found.withColumn("score", score).where(F.col("score") >= min_score)
    return found.select("fab", "on.*", "tests", "failures", "expected_failures", "score")


def yield_gap_breakdown(cur: DataFrame) -> DataFrame:
    """Each plant's yield against that of all tests, in points: what its mix of
    products and tests explains, and what it loses on the same work."""
    work = cur.groupBy("fab", "chip_type", "test_type").agg(M.rows().alias("n"), M.count_true("passed").alias("ok"))
    cells = work.groupBy("chip_type", "test_type").agg((100 * F.sum("ok") / F.sum("n")).alias("cell_pct"))
    same = work["chip_type"].eqNullSafe(cells["chip_type"]) & work["test_type"].eqNullSafe(cells["test_type"])
    plants = work.join(cells, same).groupBy("fab").agg(
        F.sum("n").alias("tests"), F.sum("ok").alias("ok"), (F.sum(F.col("n") * F.col("cell_pct")) / F.sum("n")).alias("expected")
    )
    overall = F.expr("100 * sum(ok) over () / sum(tests) over ()")  # a row per plant
    plants = plants.withColumn("overall", overall).withColumn("own", 100 * F.col("ok") / F.col("tests"))
    points = lambda value: (F.round(value, 2) + F.lit(0.0))
    return plants.select(
        "fab",
        "tests",
        points(F.col("own")).alias("yield_pct"),
        points(F.col("expected")).alias("expected_pct"),
        points(F.col("own") - F.col("overall")).alias("gap_pts"),
        points(F.col("expected") - F.col("overall")).alias("mix_pts"),
        points(F.col("own") - F.col("expected")).alias("own_pts"),
    )


def reading_distribution_shift(cur: DataFrame) -> DataFrame:
    """Per plant, test and day, the largest distance between the distribution of
    the day's readings and that of the plant's other days, and whether it passes
    the critical value (about one day in a thousand does by chance).

    Distinct readings are counted per day first.  They are ranked in slices by
    size, whose totals are added up before, so no task ranks a whole test.
    """
    finite = F.col("event_date").isNotNull() & ~F.isnan("measurement") & (F.abs("measurement") != float("inf"))
    keys = ["fab", "test_type"]
    counts = cur.where(finite).groupBy(*keys, "event_date", (F.col("measurement") + 0.0).alias("x")).agg(M.rows().alias("n"))
    days = counts.groupBy(*keys, "event_date").agg(F.sum("n").alias("readings"))
    days = days.withColumn("all_readings", F.sum("readings").over(Window.partitionBy(*keys)))
    days = days.withColumn("other_readings", F.col("all_readings") - F.col("readings")).where("other_readings > 0")

    # Each day is followed over every distinct reading of its group: only where
    # the day or the others step can the distance peak, just before or at a step
    # of the day.  So each day's own readings are enough, with the group's totals
    # below and up to them.
    group = counts.groupBy(*keys, "x").agg(F.sum("n").alias("n")).withColumn("slice", _slice("x"))
    group = _running(group, keys)
    own = _running(counts.withColumn("slice", _slice("x")), [*keys, "event_date"])
    a, b = own.alias("a"), group.alias("b")
    at = a.join(b, (F.col("a.fab") == F.col("b.fab")) & F.col("a.test_type").eqNullSafe(F.col("b.test_type")) & (F.col("a.x") == F.col("b.x")))
    at = at.select("a.fab", "a.test_type", "a.event_date", F.col("a.n").alias("own_n"), F.col("a.upto").alias("own"), F.col("b.n").alias("n"), F.col("b.upto").alias("upto"))
    c, d = at.alias("c"), days.alias("d")
    same = (F.col("c.fab") == F.col("d.fab")) & F.col("c.test_type").eqNullSafe(F.col("d.test_type")) & (F.col("c.event_date") == F.col("d.event_date"))
    both = c.join(d, same).select("d.*", "own_n", "own", "n", "upto")

    def apart(own: Column, upto: Column) -> Column:
        return F.abs(own / F.col("readings") - (upto - own) / F.col("other_readings"))

    here = apart(F.col("own"), F.col("upto"))
    before = apart(F.col("own") - F.col("own_n"), F.col("upto") - F.col("n"))
    out = both.groupBy(*keys, "event_date", "readings", "other_readings").agg(F.max(F.greatest(here, before)).alias("distance"))
    n, m = F.col("readings"), F.col("other_readings")
    out = out.withColumn("critical", 1.95 * F.sqrt((n + m) / (n * m)))
    return out.withColumn("shifted", F.col("distance") > F.col("critical"))


def _slice(x: str) -> Column:
    """Slices of readings, in their order: by sign and power of two, each cut
    into 2**_SLICE_BITS equal parts."""
    size = F.abs(x)
    power = F.floor(F.log2(size))
    part = F.floor((size / F.pow(F.lit(2.0), power) - 1) * (1 << _SLICE_BITS))
    place = (power + 2000) * (1 << (_SLICE_BITS + 2)) + part
    return F.when(F.col(x) == 0, 0).when(F.col(x) < 0, -place).otherwise(place).cast("long")


def _running(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add `upto`: how many readings of the group are at most `x`."""
    totals = counts.groupBy(*keys, "slice").agg(F.sum("n").alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    below = totals.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "slice"]], F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_below"))
    same = F.lit(True)
    for k in [*keys, "slice"]:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "slice").orderBy("x")
    out = counts.join(below, same).withColumn("upto", F.col("_below") + F.sum("n").over(inside))
    return out.select(*keys, "x", "n", "upto")
