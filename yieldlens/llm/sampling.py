"""Bounded, repeatable samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# More labels than this is a wrong column.
MAX_LABELS = 1_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int) -> list[tuple[str, str]]:
    """At most `rows` (text, label) pairs, spread evenly over the labels.

    `docs` has `id` and `text`, `labels` has `id` and `label`.  The rows with
    the smallest id hashes are taken, so reruns agree.  A label's texts end
    where they reach its share of `max_chars` characters in all; its first text
    is always taken whole, so long texts are learned from like any other.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col("id").isNotNull())
    counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels")
    counts = {r["label"]: r["count"] for r in counts}
    if not counts:
        return []
    each = max(1, rows // len(counts))
    # A hash threshold per label that lets through slightly more than needed.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, (1.3 * each + 20) / n))])
    some = labels.where(place < share[F.col("label")]).withColumn("place", place)
    texts = docs.where("text is not null").join(F.broadcast(some), "id").select("label", "place", "text", F.char_length("text").alias("chars"))
    # At most 1.3 times `rows` texts are left to rank.
    ordered = Window.partitionBy("label").orderBy("place", F.xxhash64("text"))
    texts = texts.withColumn("nth", F.row_number().over(ordered)).withColumn("upto", F.sum("chars").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    texts = texts.where((F.col("nth") <= each) & ((F.col("nth") == 1) | (F.col("upto") <= max_chars // len(counts))))
    return [(r.text, r.label) for r in sorted(texts.select("label", "place", "text").collect())]
