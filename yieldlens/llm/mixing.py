"""Mixing document sources to target weights.

Each source should supply its weight's share of all words, but no more than
`max_epochs` times what it has.  Capped water-filling sets the targets:
sources above their cap are held there, and the excess is shared among the
others by weight, until none is above.

A source is then repeated whole as often as its target allows, and a seeded
part of its documents once more.  That part is every document whose hash lies
below a threshold per source, found from two histograms of the hashes, so the
words taken come within half a document of the target at any size, and a
rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.llm.tables import free_name, other_columns, stored

_HALF = 1 << 16


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`sources` with `weight`: the weights dealt in turn to the values of
    `source_key` in code-point order, a missing one last."""
    # The ids number the rows of each sorted partition from 0, from bit 33 on
    # the partitions.
    placed = sources.orderBy(F.asc_nulls_last("source_key")).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "mixing-sources").withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy(F.col("range").alias("range_no")).agg(F.count(F.lit(1)).alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.join(F.broadcast(ranges.select("range_no", before.alias("before"))), F.col("range") == F.col("range_no"))
    turn = (F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))) % len(weights)
    dealt = F.array(*(F.lit(float(w)) for w in weights))
    return placed.select(*sources.columns, F.get(dealt, turn.cast("int")).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """`sources` (with `size` and `weight`) with `target`: the source's share
    of the total size by weight, capped at `max_epochs` times its own size.

    Each round sets the level, the target for each unit of weight, at what the
    sources below their cap share; it rises until no further one is full.
    """
    cap = F.col("size") * float(max_epochs)
    level, full = 0.0, -1
    while True:
        is_full = (F.col("weight") <= 0) | (F.col("weight") * level >= cap)
        # Sums of decimals don't depend on the order of the rows.
        now = sources.agg(
            F.sum("size").alias("all"),
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full & (F.col("weight") > 0), F.col("size"))).alias("held"),
            F.sum(F.when(~is_full, F.col("weight").cast("decimal(28,12)"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (now["all"] - max_epochs * (now["held"] or 0)) / float(now["open"])
    target = cap if not now["open"] else F.least(F.col("weight") * level, cap)
    return sources.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(0.0))


def _cuts(rows: DataFrame, bucket: str, wanted: str) -> DataFrame:
    """Per source: the bucket in which the running size reaches `wanted`, what
    is still wanted there, and whether all of it comes nearer than none."""
    sums = rows.groupBy("source_key", bucket, wanted).agg(F.sum("size").alias("held"))
    run = Window.partitionBy("source_key").orderBy(bucket)
    sums = sums.withColumn("upto", F.sum("held").over(run))
    hit = sums.where((F.col("upto") >= F.col(wanted)) & (F.col("upto") - F.col("held") < F.col(wanted)))
    rest = F.col(wanted) - F.col("upto") + F.col("held")
    return hit.select("source_key", F.col(bucket).alias("cut"), rest.alias("rest"), (rest * 2 >= F.col("held")).alias("all"))


def mix_plan(
    docs: DataFrame,
    weights: Mapping[str | None, float] | tuple[float, ...] = (1.0,),
    max_epochs: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: `id_col`, `digest` (of the text),
    `size` (words), `source_size`, `target` and `repeats`.

    `weights` maps sources to weights (0 if absent), or is a tuple dealt to
    the sources in turn.  A missing source is a source of its own, a missing
    text has size 0, and documents without words follow their hash like any
    other.  Rows equal in id and text are taken equally often.
    """
    spark = docs.sparkSession
    rows = docs.select(
        id_col,
        F.col(source_col).alias("source_key"),
        F.xxhash64(text_col).alias("digest"),
        word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("hash"),
    )
    rows = stored(
        rows.withColumn("high", F.shiftrightunsigned("hash", 48)).withColumn(
            "low", F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(_HALF - 1))
        ).drop("hash"),
        "mixing-sizes",
    )
    sources = stored(rows.groupBy("source_key").agg(F.sum("size").alias("size")), "mixing-sources")
    if isinstance(weights, Mapping):
        kind = rows.schema["source_key"].dataType.simpleString()
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"name {kind}, weight double")
        sources = sources.join(given, F.col("source_key").eqNullSafe(F.col("name")), "left").drop("name")
        sources = stored(sources.fillna(0.0, ["weight"]), "mixing-weights")
    else:
        sources = stored(with_cycled_weights(sources, weights), "mixing-weights")
    whole = F.coalesce(F.least(F.floor(F.try_divide("target", "size")), F.lit(max_epochs)), F.lit(0)).cast("int")
    # Half a word below, so rounding never asks for one more document.
    part = F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("size") - 0.5)
    plan = water_fill(sources, max_epochs).withColumn("whole", whole).select(
        F.col("source_key").alias("source_name"), F.col("size").alias("source_size"), "target", "whole", part.alias("part")
    )

    def with_source(rows: DataFrame, side: DataFrame, name: str) -> DataFrame:
        """Join one row per source, stored so that Spark knows its size: it
        then broadcasts a short list and splits a large source otherwise."""
        return rows.join(stored(side, "mixing-plan"), F.col("source_key").eqNullSafe(F.col(name)), "left").drop(name)

    def with_cut(rows: DataFrame, cuts: DataFrame, name: str) -> DataFrame:
        cuts = cuts.select(F.col("source_key").alias("cut_key"), *(F.col(c).alias(f"{name}_{c}") for c in ("cut", "rest", "all")))
        return with_source(rows, cuts, "cut_key")

    rows = with_source(rows, plan, "source_name")
    rows = with_cut(rows, _cuts(rows.where("part > 0"), "high", "part"), "high")
    rows = with_cut(rows, _cuts(rows.where("high = high_cut"), "low", "high_rest"), "low")
    more = F.expr("high < high_cut or high = high_cut and (low < low_cut or low = low_cut and low_all)")
    repeats = F.col("whole") + F.when(more & (F.col("whole") < max_epochs), 1).otherwise(0)
    return rows.select(id_col, "digest", "size", "source_size", "target", repeats.alias("repeats"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: every row of `docs` as often as `mix_plan` says."""
    plan = mix_plan(docs, id_col=id_col, text_col=text_col, **options).where("repeats > 0")
    plan = plan.select(F.col(id_col).alias("plan_id"), F.col("digest").alias("plan_digest"), "repeats").distinct()
    plan = plan.withColumnRenamed("repeats", times := free_name(docs, "repeats"))
    same = docs[id_col].eqNullSafe(plan["plan_id"]) & (F.xxhash64(docs[text_col]) == plan["plan_digest"])
    copies = F.explode(F.sequence(F.lit(1), F.col(times))).alias(free_name(docs, "copy"))
    return docs.join(plan, same).select(*other_columns(docs, []), copies).drop(free_name(docs, "copy"))
