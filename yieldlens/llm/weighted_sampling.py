"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words and how often each occurs.  Each of
`SAMPLES` samples draws one (word, level) pair from it, by gamma-distributed
variates that depend on the word alone.  Two texts draw the same pair with a
probability equal to their generalised Jaccard similarity (the sum of the
smaller weights over the sum of the larger), so the share of equal samples
estimates it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.text import word_blocks

SAMPLES = 128
# Variates are dealt from tables of 2**_DRAWS draws, which fit a core's cache.
_DRAWS = 16
_WORDS_AT_ONCE = 1 << 12


class WeightedSampler:
    def __init__(self, seed: int = 42):
        draw = np.random.default_rng(seed)
        self.rate = draw.gamma(2, 1, 1 << _DRAWS).astype(np.float32)
        self.shift = draw.random(1 << _DRAWS, np.float32)
        self.level = np.log(draw.gamma(2, 1, 1 << _DRAWS)).astype(np.float32)
        # What words that occur once get: log c - r (floor(b) - b + 1).
        self.once = self.level - self.rate * (1 - self.shift)
        self.keys = draw.integers(1, 1 << 63, (SAMPLES, 1), np.uint64) | np.uint64(1)

    def signature(self, text: str) -> np.ndarray:
        """One 16-bit mark per sample; all 0 for a text without words."""
        counts = Counter()
        for words in word_blocks(text.encode()):
            counts.update(words)
        best, mark = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
        if not counts:
            return mark.astype(np.uint16)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts))
        weights = np.fromiter(counts.values(), np.float32, len(counts))
        order, every = np.argsort(hashes), np.arange(SAMPLES)
        for start in range(0, len(order), _WORDS_AT_ONCE):
            some = order[start : start + _WORDS_AT_ONCE]
            word, weight = hashes[some], weights[some]
            at = (word * self.keys) >> np.uint64(64 - _DRAWS)
            value, steps = self.once[at], np.zeros((SAMPLES, len(some) + 1), np.float32)
            often = np.flatnonzero(weight > 1)
            rate, shift = self.rate[at[:, often]], self.shift[at[:, often]]
            step = np.floor(np.log(weight[often]) / rate + shift)
            value[:, often] = self.level[at[:, often]] - rate * (step - shift + 1)
            steps[:, often] = step
            least = value.argmin(axis=1)
            drawn = word[least] ^ (steps[every, least].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            better = value[every, least] < best
            best[better], mark[better] = value[every, least][better], drawn[better]
        return np.maximum((mark * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48), np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated generalised Jaccard similarity of two signatures' texts."""
    return float((a == b).mean())


def as_text(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `fingerprint` (hex, four digits a sample) of every row.
    Texts without words, missing ones too, share the all-zero fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            marks = [as_text(sampler.signature(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.string())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows dealt out by ranges of ascending ids and sorted within them, as
    (`part`, `extra`, `id`, `text`).

    The first row of each range also ends the range before it, marked
    `extra` (that of the first range ends the last), so each task sees the
    successor of all its rows.  Missing ids come first.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)] or [F.lit(0.5)])
    cuts = rows.agg(F.percentile_approx("key", shares, 20 * ranges)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    # One row per range: its first id.
    firsts = sorted(rows.groupBy(part_of("key").alias("part")).agg(F.min("key").alias("key")).collect())
    ends = {r.key: firsts[i - 1].part for i, r in enumerate(firsts)}
    keys, parts = np.array(sorted(ends), np.int64), np.array([ends[k] for k in sorted(ends)], np.int32)

    @F.arrow_udf("int")
    def ended_part(keys_: pa.Array) -> pa.Array:
        found = keys_.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        return pa.array(parts[at], mask=keys[at] != found)

    own = F.struct(part_of("key").alias("part"), F.lit(False).alias("extra"))
    other = F.struct(ended_part("key").alias("part"), F.lit(True).alias("extra"))
    rows = rows.withColumn("place", F.explode(F.array(own, other))).where("place.part is not null")
    rows = rows.select("place.part", "place.extra", "key", "id", "text")
    return rows.repartitionById(ranges, "part").sortWithinPartitions("part", "extra", "key", F.xxhash64("text")).drop("key")


def edited(text: str, following: str) -> str:
    """`text` with its last half replaced by as much of the start of
    `following`."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    Every row's text is fingerprinted, and so is its edit, whose last half
    comes from the start of the next row by ascending id (the last row's next
    is the first).  Returns `id_col`, `n_chars`, `edited_text`, `fingerprint`,
    `edited_fingerprint`, `near_edited` and `near_next` (likeness to the edit
    and to the next text).  Missing texts are empty; rows that share an id
    follow each other in the order of their texts' hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, before = WeightedSampler(), None
        for batch in batches:
            out = []
            for part, extra, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                mark = sampler.signature(text)
                if before and before[0] == part:
                    _, last_key, last, last_mark = before
                    edit = edited(last, text)
                    edit_mark = sampler.signature(edit)
                    out.append((last_key, len(last), edit, as_text(last_mark), as_text(edit_mark), likeness(last_mark, edit_mark), likeness(last_mark, mark)))
                before = None if extra else (part, key, text, mark)
            if out:
                kinds = [batch.column(2).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    names = ["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    rows = with_next(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
