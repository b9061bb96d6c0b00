"""Exact nearest-rank quantiles in bounded memory per task.

The q-quantile of a group of n values is the smallest value r with at
least q * n values <= r, i.e. the value at rank ceil(q * n).  Finding it
with one sort per group would put a whole group into one task.  Instead a
first pass sums each group up in a quantile summary of bounded size, which
gives two values that surely enclose the wanted one.  A second pass counts
the values below them as one number and only those between them one by one.
Both passes combine rows before they shuffle; the running count that finds
the rank sees less than a thousandth of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A summary's ranks are off by at most 1 / ACCURACY of the group; the enclosing
# values are taken MARGIN of the group away on both sides.
ACCURACY = 10_000
MARGIN = 4 / ACCURACY
# Largest number of (group, quantile) targets joined by broadcast.
MAX_BROADCAST_TARGETS = 1_000_000


def _enclosing(q: float) -> tuple[Column, Column]:
    low = F.percentile_approx("_v", q - MARGIN, ACCURACY) if q > MARGIN else F.min("_v")
    high = F.percentile_approx("_v", q + MARGIN, ACCURACY) if q + MARGIN < 1 else F.max("_v")
    return low, high


def _checkpointed(df: DataFrame) -> DataFrame:
    """Keep the first pass with a reliable checkpoint when a shared checkpoint
    folder is configured, so that it runs once."""
    if df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        return df.checkpoint(eager=True)
    return df


def nearest_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, str],
    count_name: str = "readings",
) -> DataFrame:
    """For each group and each q, the smallest value r of the group such that
    at least q * n of its n values are <= r.

    `quantiles` maps output column names to q as decimal text, e.g.
    {"p50": "0.5"}.  NULL values are ignored; NaN must be filtered out by
    the caller.
    """
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(*keys, (F.col(value) + F.lit(0.0)).alias("_v"))
    bounds = {name: _enclosing(float(q)) for name, q in quantiles.items()}
    sides = [c.alias(f"_{name}_{side}") for name, pair in bounds.items() for side, c in zip(("low", "high"), pair)]
    groups = _checkpointed(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sides))

    rank = lambda q: F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(q)).cast("decimal(10,6)")).cast("long")
    targets = [
        F.struct(F.lit(name).alias("_q"), rank(q).alias("_r"), F.col(f"_{name}_low").alias("_low"), F.col(f"_{name}_high").alias("_high"))
        for name, q in quantiles.items()
    ]
    targets = groups.select(*(F.col(k).alias(f"_key_{k}") for k in keys), "_n", F.inline(F.array(*targets)))
    if groups.count() * len(quantiles) <= MAX_BROADCAST_TARGETS:
        targets = F.broadcast(targets)
    same = reduce(lambda x, y: x & y, [values[k].eqNullSafe(targets[f"_key_{k}"]) for k in keys])
    # Values below the enclosed ones share the NULL row, which sorts first.
    near = values.join(targets, same & (F.col("_v") <= F.col("_high"))).groupBy(
        *keys, "_n", "_q", "_r", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")
    ).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys, "_q").orderBy(F.asc_nulls_first("_v"))
    upto = F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = near.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_r")) & (F.col("_upto") - F.col("_c") < F.col("_r")))
    sure = F.when(F.col("_v").isNull(), F.raise_error(F.lit("the quantile summary missed a rank"))).otherwise(F.col("_v"))
    return found.groupBy(*keys, F.col("_n").alias(count_name)).agg(
        *(F.min(F.when(F.col("_q") == name, sure)).alias(name) for name in quantiles)
    )
