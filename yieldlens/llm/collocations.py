"""Phrases whose words belong together, by dynamic itemset counting.

The texts are dealt into shards that are read in turn, round after round.
Single words are counted from the start.  As soon as both parts of a longer
phrase (all words but the last, all but the first) have been seen often enough,
the phrase joins the count with the next shard, while shorter ones are still
being counted.  Each phrase is done after one full cycle of shards, wherever in
the cycle it joined, and is then left out.  Counting ends when a full cycle
brings no new frequent phrase.

Until then phrases are counted by their hashes, as most are rare.  Tasks
learn which are frequent from a bitmap of fixed size over these hashes.  Two
phrases that share a hash or a bit only cause extra counting: a last pass counts
the phrases found, and those of LONGEST words, by their own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.tables import stored
from yieldlens.session import new_run_dir

LONGEST = 5
# Ends a piece; the byte never occurs in UTF-8.
BREAK = b"\xff"
_BREAKS = b".,;:!?\n\v\f\r"
_UPPER = bytes(range(65, 91))
_TABLE = bytes.maketrans(_BREAKS + _UPPER, BREAK * len(_BREAKS) + _UPPER.lower())
_END = re.compile(rb"[ \t.,;:!?\n\v\f\r]")
# Bytes of text that a task counts at once.
BLOCK = 1 << 22
# The bits of a bitmap are gathered in buckets of this many.
_BUCKET = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words, with a BREAK where pieces end."""
    return text.translate(_TABLE).replace(BREAK, b" \xff ").split()


class ShardCounter:
    """Counts one shard's active phrases.

    With `spell` these are the phrases whose bits are set in `frequent`, and those
    of LONGEST words whose two parts are; they are counted by their words.

    Without it they are the shorter phrases whose two parts have their bits set,
    counted by key.  `before` has the bits known when this shard was last read
    (None in the first cycle): what was active then has been counted.
    """

    def __init__(self, frequent: np.ndarray, before: np.ndarray | None, spell: bool = True):
        self.frequent, self.before, self.spell = frequent, before, spell

    def count(self, lang: str, words: list[bytes], old: int = 0) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
        """Per length, the active phrases that end after the first `old` words
        (none without `spell`), with their keys and counts.  A phrase's key is a
        hash that grows out of those of its first part and its last word; its
        code among these words is exact."""
        seed = xxhash.xxh64_intdigest(lang, 42)
        index = dict.fromkeys([BREAK, *words])
        index = dict(zip(index, range(len(index))))
        ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        own_keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in index), np.uint64, len(index))
        word_keys, bits = own_keys[ids], len(index).bit_length()
        at = np.flatnonzero(ids)  # where the phrases of the present length start
        keys, codes, width = word_keys[at], ids[at], bits
        if self.before is None:
            counts = np.bincount(ids[old:], minlength=len(index))
            counts[0] = 0
            listed = [*index] if self.spell else []
            if self.spell:
                yield [b""], np.zeros(1, np.uint64), counts.sum(keepdims=True)
                counts[~_is_set(self.frequent, own_keys)] = 0
            some = np.flatnonzero(counts)
            yield [listed[i] for i in some.tolist()] if self.spell else [], own_keys[some], counts[some]
        active = np.ones(len(at), bool)  # was so when this shard was last read
        for length in range(2, LONGEST + self.spell):
            # Neighbouring starts hold the two parts of a longer phrase.
            now = _is_set(self.frequent, keys)
            pair = np.flatnonzero((np.diff(at) == 1) & now[:-1] & now[1:])
            new = at[pair] + length > old
            if self.before is not None:
                active &= _is_set(self.before, keys)
                active = active[pair] & active[pair + 1]
                new &= ~active
            at = at[pair]
            keys = (keys[pair] * _MULTIPLIER) ^ (word_keys[at + length - 1] >> np.uint64(1))
            keys ^= keys >> np.uint64(32)
            if not self.spell:
                yield [], *np.unique(keys[new], return_counts=True)
                continue
            if width + bits > 63:
                codes, width = np.unique(codes, return_inverse=True)[1], bits
            codes, width = codes[pair] << bits | ids[at + length - 1], width + bits
            if length < LONGEST:
                new &= _is_set(self.frequent, keys)
            _, first, counts = np.unique(codes[new], return_index=True, return_counts=True)
            yield [b" ".join(words[i : i + length]) for i in at[new][first].tolist()], keys[new][first], counts

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if len(text) > BLOCK:
                    yield from self._long(lang, text)
                    continue
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] > BLOCK or sum(sizes.values()) > 4 * BLOCK:
                    full = max(sizes, key=sizes.get)
                    yield self._batch(full, words_of(BREAK.join(waiting.pop(full))))
                    del sizes[full]
        for lang, texts in waiting.items():
            yield self._batch(lang, words_of(BREAK.join(texts)))

    def _long(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """A text in blocks; each repeats the last words of the one before."""
        start, carried = 0, []
        while start < len(text):
            cut = _END.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            words = carried + words_of(text[start:end])
            yield self._batch(lang, words, len(carried))
            start, carried = end, words[1 - LONGEST :]

    def _batch(self, lang: str, words: list[bytes], old: int = 0) -> pa.RecordBatch:
        """Phrases, keys and counts, where the empty phrase counts all words; or
        keys, counts and lengths."""
        phrases, keys, counts = map(list, zip(*self.count(lang, words, old)))
        found = [*map(len, keys)]
        keys, counts = np.concatenate(keys).view(np.int64), np.concatenate(counts).astype(np.int64)
        if not self.spell:
            sizes = np.repeat(np.arange(LONGEST - len(found), LONGEST, dtype=np.int32), found)
            return pa.record_batch([pa.array(keys), pa.array(counts), pa.array(sizes)], names=["key", "n", "size"])
        phrases = pa.array(chain.from_iterable(phrases), pa.binary()).cast(pa.string())
        langs = pa.repeat(lang, len(phrases)).cast(pa.string())
        return pa.record_batch([langs, phrases, pa.array(keys), pa.array(counts)], names=["lang", "phrase", "key", "n"])


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """One bit per phrase, gathered in at most 2**bits / _BUCKET rows."""
    place = F.pmod("key", F.lit(1 << bits))
    rows = phrases.select(F.shiftright(place, 15).alias("bucket"), (place % _BUCKET).alias("bit"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows.groupBy("bucket").agg(F.expr("bitmap_construct_agg(bit)").alias("set")).collect():
        out[row.bucket * _BUCKET // 8 :][: _BUCKET // 8] = np.frombuffer(row["set"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, min_count: int, shards: int = 2, filter_bits: int = 24) -> DataFrame:
    """`lang`, `phrase` and `n` of all phrases of 1 to LONGEST words with at
    least `min_count` occurrences, and the number of all words as the empty
    phrase.  `docs` has `lang` and `text`."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrase-shards")
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
    dealt.write.partitionBy("shard").parquet(folder)
    dealt = spark.read.schema("lang string, text string, shard int").parquet(folder)
    totals, known = None, [np.zeros((1 << filter_bits) // 8, np.uint8)]
    for step in range(shards * LONGEST):
        counter = ShardCounter(known[-1], known[0] if step >= shards else None, spell=False)
        shard = dealt.where(F.col("shard") == step % shards).select("lang", "text")
        found = shard.mapInArrow(counter, "key bigint, n bigint, size int").withColumn("since", F.lit(step))
        found = found if totals is None else totals.union(found)
        found = found.groupBy("key").agg(F.sum("n").alias("n"), F.min("size").alias("size"), F.min("since").alias("since"))
        # A phrase that has been through a full cycle keeps its count.
        totals = stored(found.where((F.col("n") >= min_count) | (F.col("since") > step - shards + 1)), "phrases")
        # The longest of these phrases lead to no others that are counted here.
        known.append(_bitmap(totals.where((F.col("n") >= min_count) & (F.col("size") < LONGEST - 1)), filter_bits))
        if len(known) > shards:
            if np.array_equal(known[-1], known[-1 - shards]):
                break
            known = known[-1 - shards :]
    counter = ShardCounter(_bitmap(totals.where(F.col("n") >= min_count), filter_bits), None)
    found = dealt.select("lang", "text").mapInArrow(counter, "lang string, phrase string, key bigint, n bigint")
    return stored(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases")


def _sub_phrase(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, absorbed_share: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of 2 to LONGEST words that belong together most, per language.

    Words are split at blanks and tabs, A-Z lower-cased; phrases don't cross
    punctuation or line ends.  A phrase is scored at its weakest cut: 1000 times
    how much more often its two parts meet than they would by chance, rounded
    down; among equal cuts the first counts.  A phrase is left out if a longer
    one that holds it is found in at least `absorbed_share` percent of its
    places.

    Returns per language (missing ones are `und`) the `top` phrases by score,
    count and phrase: `lang`, `rank`, `phrase`, its count `a`, those of its parts
    `l` and `r`, the number `n` of all words, and `score`.  Missing texts are
    empty; every copy of a repeated row counts.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    counts = frequent_phrases(rows, min_count)
    sizes = counts.where("phrase = ''").select("lang", F.col("n").alias("all_words"))
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words"))
    phrases = phrases.where("length > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        _sub_phrase(F.lit(1), F.col("k")).alias("left"),
        _sub_phrase(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"),
    )
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(sizes, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "all_words")}
    cuts = cuts.withColumns({f"_{c}": v for c, v in exact.items()})
    cuts = cuts.withColumn("score", F.expr("(_a * _all_words * 1000BD) div (_l * _r)"))
    weakest = F.min(F.struct("score", "k", "l", "r", "a", "all_words")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "cut.*")

    longer = phrases.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
    longer = longer.withColumn("first", F.explode(F.expr("sequence(1, length - size + 1)")))
    holders = longer.groupBy("lang", _sub_phrase(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("held"))
    scored = scored.join(holders, ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(F.col("held") * 100 < F.col("a") * absorbed_share, F.lit(True)))

    # The best of each slice of a language first, so no task ranks a whole one.
    order = "order by score desc, a desc, phrase"
    sliced = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    sliced = sliced.withColumn("place", F.expr(f"row_number() over (partition by lang, slice {order})")).where(F.col("place") <= top)
    ranked = sliced.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})")).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
