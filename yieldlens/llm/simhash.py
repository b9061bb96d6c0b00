"""SimHash near-duplicate groups.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Texts whose fingerprints differ in at most
`max_bits` bits are linked, and linked texts form groups.

Only distinct fingerprints are compared, so copies of a text cost nothing.
With k allowed bits, the 64 bits are cut into k + 2 blocks; two linked
fingerprints agree on at least two blocks, hence meet in the partition of
that pair of blocks.  There, a hierarchical index over the fingerprints in
Gray-code order finds the links: neighbours in that order share most bits, an
upper node keeps the bits that all its members share, and a pair of nodes is
dropped with everything below it once their shared bits differ too often.
Each partition reports one link per fingerprint to its local group, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.components import connected_components
from yieldlens.llm.tables import free_name, stored
from yieldlens.llm.text import byte_texts, word_blocks

HASH_SEED = 42
# Children of an index node, and node pairs compared in one go.
FANOUT = 16
PAIRS_AT_ONCE = 1 << 20
_ALL_BITS = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text; 0 when it has no word."""
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text):
        words = carry + block
        carry = words[max(0, len(words) - shingle_words + 1) :] if shingle_words > 1 else []
        hashes = map(digest, map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        while len(some := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
            ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(some)
    if not total:
        return digest(b" ".join(carry)) if carry else 0
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """`id_col` and `bits`, the fingerprint as a signed long; one row per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in byte_texts(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, bits bigint").withColumnRenamed("id", id_col)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray-code sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints sorted by bucket, then by Gray rank.

    levels[0] holds the fingerprints; each node of a higher level covers up
    to FANOUT neighbours of the level below in the same bucket, with `mask`
    (the bits all of them share) and `shared` (their values).
    """

    def __init__(self, bits: np.ndarray, bucket: np.ndarray):
        self.levels = [(bits, np.full(len(bits), _ALL_BITS), None)]
        while len(bucket) > 1 and (bucket[1:] == bucket[:-1]).any():
            shared, mask, _ = self.levels[-1]
            first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            offset = np.arange(len(bucket)) - np.repeat(first, np.diff(np.append(first, len(bucket))))
            starts = np.flatnonzero(offset % FANOUT == 0)
            both, any_ = np.bitwise_and.reduceat(shared, starts), np.bitwise_or.reduceat(shared, starts)
            mask = np.bitwise_and.reduceat(mask, starts) & ~(both ^ any_)
            self.levels.append((both & mask, mask, np.append(starts, len(bucket))))
            bucket = bucket[starts]

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one bucket that differ in at most `max_bits`."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        stack = [(top, roots, roots)] if top else []
        while stack:
            level, a, b = stack.pop()
            starts = self.levels[level][2]
            wide = (starts[a + 1] - starts[a]) * (starts[b + 1] - starts[b])
            if wide.sum() > PAIRS_AT_ONCE and len(a) > 1:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            place = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
            width = np.repeat(starts[b + 1] - starts[b], wide)
            i = np.repeat(starts[a], wide) + place // width
            j = np.repeat(starts[b], wide) + place % width
            shared, mask, _ = self.levels[level - 1]
            apart = np.bitwise_count((shared[i] ^ shared[j]) & mask[i] & mask[j])
            near = (apart <= max_bits) & ((i < j) if level == 1 else (i <= j))
            if not near.any():
                continue
            if level == 1:
                yield i[near], j[near]
            else:
                stack.append((level - 1, i[near], j[near]))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of i and j; root[x] is the first member of x's group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def local_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """One link from each fingerprint to the first of its local group."""
    rows = [[np.asarray(c) for c in b.columns] for b in batches]
    if not rows:
        return
    pair, block, bits = (np.concatenate(c) for c in zip(*rows))
    bits = bits.view(np.uint64)
    order = np.lexsort((gray_rank(bits), block, pair))
    pair, block, bits = pair[order], block[order], bits[order]
    bucket = np.cumsum(np.concatenate([[False], (pair[1:] != pair[:-1]) | (block[1:] != block[:-1])]))
    root = np.arange(len(bits))
    for i, j in GrayIndex(bits, bucket).links(max_bits):
        root = _merge(root, i, j)
    moved = np.flatnonzero(root != np.arange(len(bits)))
    bits = bits.view(np.int64)
    yield pa.record_batch([pa.array(bits[moved]), pa.array(bits[root[moved]])], names=["a", "b"])


def fingerprint_links(bits: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column `bits`, distinct)
    at most `max_bits` bits apart, directly or through others."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    keys = [F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("block")) for i, m in enumerate(masks)]
    met = bits.select(F.explode(F.array(*keys)).alias("k"), "bits").select("k.pair", "k.block", "bits")
    met = met.repartition("pair", "block")
    return met.mapInArrow(lambda batches: local_links(batches, max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """`id_col`, `fingerprint` (16 hex digits) and `component_id`, the
    smallest id reachable over links, for every row of `docs`.

    A missing or wordless text has fingerprint zero and is linked like any
    other.  Rows with equal texts share a group.  A missing id never names a
    group unless all its members lack one.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")), "simhash-nodes")
    groups = connected_components(fingerprint_links(nodes.select("bits"), max_bits))
    linked = nodes.join(groups, nodes["bits"] == groups["node"])
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = linked.join(smallest, "component").select("node", "smallest")
    labels = nodes.join(labels, nodes["bits"] == labels["node"], "left").select(
        nodes["bits"].alias("label_bits"), F.coalesce("smallest", "first_id").alias("component_id")
    )
    # Stored, so that Spark can split the rows of a very common fingerprint.
    labels = stored(labels, "simhash-labels")
    out = prints.join(labels, prints["bits"] == labels["label_bits"])
    return out.select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group, all columns kept: the one with the smallest
    id, of several with that id the one with the smallest text hash.  Rows that
    share an id but not a text are different documents; rows equal in both stay
    or go together."""
    key, text = free_name(docs, "document"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest")))
    groups = near_duplicate_groups(keyed, key, text_col, **options)
    gone = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("gone")).distinct()
    return keyed.join(gone, F.col(key).eqNullSafe(F.col("gone")), "left_anti").drop(key)
