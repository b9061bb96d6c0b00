"""Language-model scores by prediction by partial matching (PPM).

A text is scored by its code length: its bytes are predicted one by one, each
from the `ORDER` bytes before it, across blanks and line ends, and so is its
end.  A trie of byte contexts, counted over the running training texts, tells
how often which byte followed each context.  A byte that never followed its
longest known context costs an escape to the next shorter one, where all bytes
of the longer context are ruled out.

The trie grows with the corpus, so it is never held whole.  All contexts that
end in the same `SHARED_ORDERS` bytes form a branch; tasks build the branches
dealt to them and price every byte that occurs there.  Only the top of the
trie, the shorter contexts, is sent to all tasks.

The prices are then looked up for every byte of every text.  Contexts that
make up more than one in `FREQUENT_CONTEXTS` of all bytes are few by
definition; their prices are sent to all tasks, so only rare contexts are
shuffled and none is a hot key.  Word frequencies, which give a simpler score
to compare with, are looked up the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.tables import stored
from yieldlens.llm.text import BLOCK, byte_texts, word_blocks

ORDER = 5
# There are at most this many frequent words, and frequent contexts.
FREQUENT_WORDS = 1 << 20
FREQUENT_CONTEXTS = 1 << 23
# Contexts shorter than this are shared by all tasks: bytes after them number
# at most 256 ** SHARED_ORDERS, whatever the corpus, and far fewer in texts.
SHARED_ORDERS = 3
# The end of a text among its words, written where a word could start.
END = b"\n"
# What stands before and after a text's bytes; no UTF-8 text holds it.
BORDER = b"\xff"
_WORDS_AT_ONCE = 400_000
_BYTES_AT_ONCE = 1 << 23


def word_counts(texts: DataFrame) -> DataFrame:
    """`word` and `n`, its number in training texts (0 for words of other
    texts only), from `text` and `train`.  The word END counts texts.  Tasks
    add up their own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, train in zip(byte_texts(batch["text"]), batch["train"].to_pylist()):
                for words in word_blocks(text):
                    held.update(words if train else dict.fromkeys(words, 0))
                held[END] += bool(train)
                if len(held) > _WORDS_AT_ONCE:
                    yield out()
                    held.clear()
        if held:
            yield out()

    return texts.select("text", "train").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def context_keys(text: bytes) -> Iterator[np.ndarray]:
    """For every byte of the text and for its end, the ORDER previous bytes and
    itself packed into one number; in blocks."""
    codes = np.frombuffer(BORDER * ORDER + text + BORDER, np.uint8)
    for start in range(0, len(text) + 1, BLOCK):
        block = codes[start : start + BLOCK + ORDER]
        keys = np.zeros(len(block) - ORDER, np.int64)
        for at in range(ORDER + 1):
            keys <<= 8
            keys |= block[at : at + len(keys)]
        yield keys


def context_counts(texts: DataFrame) -> DataFrame:
    """`key` (ORDER context bytes and the byte after them), `n`, how often
    training texts hold it, and `uses`, how often all texts do, from `text` and
    `train`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            keys, uses = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(keys >> 1), pa.array(uses * (keys & 1)), pa.array(uses)], names=["key", "n", "uses"])

        for batch in batches:
            for text, train in zip(byte_texts(batch["text"]), batch["train"].to_pylist()):
                for keys in context_keys(text):
                    held.append(keys << 1 | int(train))
                    size += len(keys)
                    if size > _BYTES_AT_ONCE:
                        yield out()
                        held, size = [], 0
        if held:
            yield out()

    counts = texts.select("text", "train").mapInArrow(run, "key bigint, n bigint, uses bigint")
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


class Trie:
    """Byte contexts of every order with the counts of what followed them."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """levels[k]: sorted keys (k context bytes and the byte) and counts."""
        self.keys, self.counts = [k for k, _ in levels], [n for _, n in levels]
        self.contexts, self.totals, self.kinds, self.barred = [], [], [], []
        for order, (keys, counts) in enumerate(levels):
            contexts, starts, kinds = np.unique(keys >> 8, return_index=True, return_counts=True)
            self.contexts.append(contexts)
            self.totals.append(np.add.reduceat(counts, starts) if len(keys) else counts)
            self.kinds.append(kinds)
            if order:
                # What the shorter context holds of this context's bytes.
                below = self.counts[order - 1][np.searchsorted(self.keys[order - 1], keys & ((1 << 8 * order) - 1))]
                self.barred.append(np.add.reduceat(below, starts) if len(keys) else below)
            else:
                self.barred.append(np.zeros(len(contexts), np.int64))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each packed byte in its context."""
        out, open_ = np.zeros(len(keys)), np.arange(len(keys))
        above = np.full(len(keys), -1)
        for order in range(len(self.keys) - 1, -1, -1):
            if not len(self.contexts[order]):
                continue
            own = keys[open_] & ((1 << (8 * order + 8)) - 1)
            at = np.minimum(np.searchsorted(self.contexts[order], own >> 8), len(self.contexts[order]) - 1)
            known = self.contexts[order][at] == own >> 8
            total, kinds = self.totals[order][at], self.kinds[order][at]
            if order + 1 < len(self.keys) and len(self.contexts[order + 1]):
                escaped = above[open_] >= 0
                total = total - np.where(escaped, self.barred[order + 1][above[open_]], 0)
                kinds = kinds - np.where(escaped, self.kinds[order + 1][above[open_]], 0)
            place = np.minimum(np.searchsorted(self.keys[order], own), len(self.keys[order]) - 1)
            hit = known & (self.keys[order][place] == own)
            mass = np.maximum(total + kinds, 1)
            out[open_] += np.where(hit, np.log10(np.maximum(self.counts[order][place], 1) / mass), np.where(known & (kinds > 0), np.log10(np.maximum(kinds, 1) / mass), 0.0))
            above[open_] = np.where(known, at, -1)
            open_ = open_[~hit]
        unseen = 256 - (int(self.kinds[0][0]) if len(self.kinds[0]) else 0)
        out[open_] -= np.log10(max(unseen, 1))
        return out


def key_scores(counts: DataFrame) -> DataFrame:
    """`key` and `score`, the log10 probability of its byte, for every row of
    a table of distinct contexts (`key`, `n`)."""
    ending = lambda order: F.col("key").bitwiseAND(F.lit((1 << (8 * order + 8)) - 1))
    orders = F.explode(F.array(*[F.struct(F.lit(k).alias("order"), ending(k).alias("key")) for k in range(SHARED_ORDERS)]))
    top = counts.where("n > 0").select(orders.alias("c"), "n").groupBy("c.order", "c.key").agg(F.sum("n").alias("n")).toArrow()
    order, key, n = (top.sort_by([("order", "ascending"), ("key", "ascending")])[c].to_numpy() for c in ("order", "key", "n"))
    shared = [(key[order == k], n[order == k]) for k in range(SHARED_ORDERS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("n", pa.int64())]))
        if not len(branch):
            return
        keys, n = branch["key"].to_numpy(), branch["n"].to_numpy()
        seen, times, levels = keys[n > 0], n[n > 0], []
        for order in range(SHARED_ORDERS, ORDER + 1):
            level, at = np.unique(seen & ((1 << (8 * order + 8)) - 1), return_inverse=True)
            levels.append((level, np.bincount(at, times, len(level)).astype(np.int64)))
        yield pa.record_batch([pa.array(keys), pa.array(Trie(shared + levels).log10(keys))], names=["key", "score"])

    branch = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED_ORDERS) - 1))
    return counts.select("key", "n").repartition(branch).mapInArrow(run, "key bigint, score double")


def byte_scores(rows: DataFrame) -> DataFrame:
    """`id`, `digest` and parts of the `score` of each row (`id`, `digest`,
    `text`, `train`); they add up to the log10 probability of its bytes."""
    counts = stored(context_counts(rows), "byte-contexts")
    prices = stored(key_scores(counts), "byte-scores")
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    often = counts.where(F.col("uses") * FREQUENT_CONTEXTS > total).join(prices, "key").select("key", "score").toArrow().sort_by("key")
    # A last key above all others, so that every search ends at a key.
    frequent, price = np.append(often["key"].to_numpy(), 1 << 62), np.append(often["score"].to_numpy(), 0.0)
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            if not len(batch):
                continue
            sums, rare, times, doc = np.zeros(len(batch)), [], [], []
            for row, text in enumerate(byte_texts(batch["text"])):
                for keys in context_keys(text):
                    keys.sort()
                    at = np.searchsorted(frequent, keys)
                    known = frequent[at] == keys
                    sums[row] += price[at[known]].sum()
                    left, n = np.unique(keys[~known], return_counts=True)
                    rare.append(left)
                    times.append(n)
                    doc.append(np.full(len(left), row))
            # Sums get keys of their own below zero, which no context has.
            own = -1 - done - np.arange(len(batch))
            done += len(batch)
            at = pa.array(np.concatenate([np.arange(len(batch)), *doc]))
            yield pa.record_batch(
                [batch["id"].take(at), batch["digest"].take(at), pa.array(np.concatenate([own, *rare])), pa.array(np.concatenate([sums, *times]))],
                names=["id", "digest", "part", "times"],
            )

    parts = rows.select("id", "digest", "text").mapInArrow(run, f"id {kind}, digest bigint, part bigint, times double")
    parts = parts.join(prices, parts["part"] == prices["key"], "left")
    return parts.select("id", "digest", (F.col("times") * F.coalesce("score", F.lit(1.0))).alias("score"))


def word_scores(rows: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """`id`, `digest` and parts of `n_tokens`, `n_known` and `base_score` of
    each row, from a stored word table (`word`, `n`, `base`).  `n_tokens` is
    missing but in one part per row."""
    often = words.where(F.col("n") * FREQUENT_WORDS > total).union(words.where(F.col("word") == F.lit(END)))
    frequent = {r.word: (r.n > 0, r.base) for r in often.toLocalIterator()}
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            if not len(batch):
                continue
            rare, times, doc, sums = [], [], [], []
            for row, text in enumerate(byte_texts(batch["text"])):
                own: Counter = Counter()
                for some in word_blocks(text):
                    own.update(some)
                own[END] = 1
                known, base = 0, 0.0
                for word, n in own.items():
                    if found := frequent.get(word):
                        known += n * found[0]
                        base += n * found[1]
                    else:
                        rare.append(word)
                        times.append(n)
                        doc.append(row)
                sums.append((sum(own.values()), known, base))
            none = [None] * len(rare)
            columns = [[*c, *none] for c in zip(*sums)]
            at = pa.array([*range(len(sums)), *doc])
            # Sums get words of their own with a blank, which no word has.
            own_words = [b" %d" % (done + row) for row in range(len(sums))]
            done += len(sums)
            yield pa.record_batch(
                [batch["id"].take(at), batch["digest"].take(at), pa.array(own_words + rare, pa.binary()), pa.array([0] * len(sums) + times, pa.int64()),
                 *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64())))],
                names=["id", "digest", "part", "times", "n_tokens", "known", "sum"],
            )

    parts = rows.select("id", "digest", "text").mapInArrow(
        run, f"id {kind}, digest bigint, part binary, times bigint, n_tokens bigint, known bigint, sum double"
    )
    parts = parts.join(words, parts["part"] == words["word"], "left")
    return parts.select(
        "id", "digest", "n_tokens",
        F.coalesce("known", F.col("times") * (F.col("n") > 0).cast("int")).alias("n_known"),
        F.coalesce("sum", F.col("times") * F.col("base")).alias("base_score"),
    )


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", smoothing: float = 0.1) -> DataFrame:
    """Log10 probabilities of every row's text.

    Learns from the rows where `train` holds.  Tokens are the words (A-Z
    lower-cased) and one end.  Returns `id_col`, `n_tokens`, `n_known` (tokens
    seen in training), `train_tokens` (their number), `base_score` (smoothed
    word frequencies) and `score` (the PPM model, over all bytes of the text,
    A-Z lower-cased as well).
    A missing text is an empty one, which is just its end.  Without training
    rows, every byte is equally likely.
    """
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    words = stored(word_counts(rows), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    words = words.withColumn("base", F.log10((F.col("n") + smoothing) / F.lit(total + smoothing * (kinds + 1))))
    parts = word_scores(rows, words, total).unionByName(byte_scores(rows), allowMissingColumns=True)
    sums = parts.groupBy("id", "digest").agg(F.count("n_tokens").alias("rows"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    # Rows equal in id and text were added up; share the sums out again.
    each = lambda c: (F.col(c) / F.col("rows")).cast("long").alias(c)
    out = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return out.select(
        F.col("id").alias(id_col), each("n_tokens"), each("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"),
    )
