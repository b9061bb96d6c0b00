"""Connected components of an edge table, with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node with an edge.

    Alternates two star contractions: first every larger neighbour of a node,
    then every smaller one, is tied to the smallest node of the
    neighbourhood.  The number of rounds grows with the logarithm of the
    component size.  Each round works on (node, smallest) pairs by joins, so
    no neighbourhood is gathered in one place.  What the joins read is written
    to the shared folder first, so that Spark can split a node with very many
    neighbours over several tasks.  `edges` has two columns of one type; self-links don't matter.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = stored(edges.where("hi != lo").distinct(), "components")
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("u", "v")
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components-least")
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        larger = stored(larger.distinct(), "components-larger")
        least = stored(larger.groupBy("hi").agg(F.min("lo").alias("m")), "components-least")
        tied = larger.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", "m"), F.struct(F.col("lo").alias("hi"), "m"))).alias("e")
        )
        edges = stored(tied.select("e.hi", F.col("e.m").alias("lo")).where("hi != lo").distinct(), "components")
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select("lo", "lo").distinct())
