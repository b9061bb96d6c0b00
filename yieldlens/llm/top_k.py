"""Exact top-k search by inner product, with cover trees on both sides.

Every vector belongs to the nearest of some sampled centres.  A query first
searches its own cell; its k-th score there rules out every other cell whose
centre and covering radius can't hold a better inner product.  Cells of many
vectors or queries are cut into blocks, each pair of which is one task's work.

There both sides get a cover tree: each node has a centre and a covering
radius, within which all its points lie.  Pairs of nodes are searched best
first.  The largest inner product that a pair can hold follows from centres
and radii; if it is below the worst k-th score of the node's queries, the pair
is dropped with all below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.llm.tables import stored

QUERY_BLOCK = 4_096
DATA_BLOCK = 8_192
# Centres are held by every task; beyond this many, cells get more blocks.
MOST_CELLS = 1_024
LEAF = 128
MOST_CHILDREN = 32
# Up to this size, sums of products of whole numbers are exact as doubles.
_EXACT = 2.0**53


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, first: int | None = None) -> Node:
    """Cover tree over points[rows], centred on the point `first`.

    A node's children are centred on points more than half its radius apart.
    Points that the first MOST_CHILDREN of them don't cover go to the nearest;
    radii are measured, so they always cover.
    """
    centre = points[rows[0] if first is None else first]
    apart = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(apart.max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    centres, nearest, owner = [], np.full(len(rows), np.inf), np.zeros(len(rows), int)
    while len(centres) < MOST_CHILDREN and nearest.max() > node.radius / 2:
        centres.append(int(apart.argmin()) if not centres else int(nearest.argmax()))
        gap = np.linalg.norm(points[rows] - points[rows[centres[-1]]], axis=1)
        owner[gap < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, gap)
    if len(centres) > 1:
        node.children = [cover_tree(points, rows[owner == i], int(rows[c])) for i, c in enumerate(centres)]
    return node


class Search:
    """The k best (score, id) of each query so far, best first."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
        """`least` holds the score that a find for each query must reach."""
        self.query_ids, self.ids, self.k, self.least = query_ids, ids, k, least
        points = queries.astype(np.float64), data.astype(np.float64)
        exact = np.prod([np.linalg.norm(p, axis=1).max() for p in points]) < _EXACT
        self.queries, self.data = points if exact else (queries, data)
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.zeros((len(queries), k), np.int64)
        self.count = np.zeros(len(queries), np.int64)
        self.visit(cover_tree(points[0], np.arange(len(queries))), cover_tree(points[1], np.arange(len(data))))

    def visit(self, q: Node, d: Node) -> None:
        most = q.centre @ d.centre + q.radius * d.length + d.radius * q.length + q.radius * d.radius
        if most + 1e-9 * abs(most) + 1e-6 < self.worst(q.rows).min():
            return
        if not q.children and not d.children:
            self.compare(q.rows, d.rows)
            return
        pairs = [(a, b) for a in q.children or [q] for b in d.children or [d]]
        for a, b in sorted(pairs, key=lambda p: -(p[0].centre @ p[1].centre)):
            self.visit(a, b)

    def worst(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[queries, -1], self.least[queries])

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score all pairs of two leaves; equal scores go to the smaller id."""
        scores = (self.queries[queries] @ self.data[rows].T).astype(np.int64)
        open_ = (scores >= self.worst(queries)[:, None]) & (self.query_ids[queries, None] != self.ids[rows])
        at, column = np.nonzero(open_)
        hit = queries[np.unique(at)]
        old, place = np.nonzero(np.arange(self.k) < self.count[hit, None])
        query = np.concatenate([queries[at], hit[old]])
        score = np.concatenate([scores[at, column], self.scores[hit[old], place]])
        found = np.concatenate([self.ids[rows[column]], self.found[hit[old], place]])
        order = np.lexsort((found, ~score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, score, found, rank = (x[rank < self.k] for x in (query, score, found, rank))
        self.scores[query, rank], self.found[query, rank] = score, found
        self.count[hit] = np.minimum(np.bincount(np.searchsorted(hit, query), minlength=len(hit)), self.k)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _nearest_centre(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """`rows` with `cell`, the number of the nearest centre, and `apart`, the
    distance to it."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = (centres**2).sum(axis=1)
        for batch in batches:
            points = _matrix(batch["vector"], centres.shape[1]).astype(np.float64)
            cell = (lengths - 2 * points @ centres.T).argmin(axis=1)
            yield batch.assign(cell=cell.astype(np.int32), apart=np.linalg.norm(points - centres[cell], axis=1))

    return rows.mapInPandas(place, "id bigint, vector array<bigint>, asks boolean, cell int, apart double")


def _promising_cells(queries: DataFrame, centres: np.ndarray, radii: np.ndarray) -> DataFrame:
    """`queries` once for each `cell` but their own that may hold an inner
    product of at least `least`.  An empty cell has a negative radius."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"], centres.shape[1]).astype(np.float64)
            most = points @ centres.T + np.linalg.norm(points, axis=1)[:, None] * radii
            fits = (most + 1e-9 * np.abs(most) + 1e-6 >= batch["least"].to_numpy()[:, None]) & (radii >= 0)
            fits[np.arange(len(batch)), batch["cell"]] = False
            yield batch.drop(columns="cell").assign(cells=[np.flatnonzero(row).astype(np.int32) for row in fits])

    found = queries.mapInPandas(choose, "id bigint, vector array<bigint>, least bigint, cells array<int>")
    return found.select("id", "vector", F.explode("cells").alias("cell"), "least")


def _search_cells(queries: DataFrame, data: DataFrame, held: dict[int, int], width: int, k: int) -> DataFrame:
    """The k best rows of a query's `cell` in each block of it.  `held` counts
    the rows of each cell."""
    asked = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
    blocks = lambda counts, size: F.get(F.array(*(F.lit(-(-counts.get(c, 0) // size)) for c in range(max(held) + 1))), F.col("cell"))
    parts, groups = blocks(held, DATA_BLOCK), blocks(asked, QUERY_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    sides = queries.select("id", "vector", "least", F.lit(True).alias("asks"), "cell", every(parts).alias("d"), deal(groups).alias("q")).union(
        data.where(groups > 0).select("id", "vector", F.lit(0).cast("long"), F.lit(False), "cell", deal(parts), every(groups))
    )

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        vectors, ids = _matrix(block["vector"], width), block["id"].to_numpy(np.int64)
        found = Search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k, block["least"].to_numpy(np.int64)[asks])
        query, place = np.nonzero(np.arange(k) < found.count[:, None])
        return pd.DataFrame({"query_id": ids[asks][query], "id": found.found[query, place], "score": found.scores[query, place]})

    return sides.groupBy("cell", "d", "q").applyInPandas(search, "query_id bigint, id bigint, score bigint")


def top_k(data: DataFrame, queries: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows of `data` with the highest inner products for every row
    where `queries` holds: `query_id`, `rank` from 1, `id_col`, `score`.

    Components x count as floor(scale * x), so scores are whole numbers.
    Equal scores rank by id.  A query doesn't find its own id.  Rows without
    an id or vector, or with a missing or non-finite component, take no part;
    shorter vectors are filled up with zeros, and of rows that share an id the
    smallest vector counts.
    """
    number = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    whole = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    rows = data.where(F.col(id_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), F.transform(number, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    rows = stored(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    # The rows with the smallest id hashes are as good as drawn at random.
    cells = min(MOST_CELLS, max(1, -(-count // DATA_BLOCK)))
    centres = _matrix(pd.Series([r.vector for r in rows.orderBy(F.xxhash64("id")).limit(cells).collect()] or [[]]), width or 0)
    centres = centres.astype(np.float64)
    rows = stored(_nearest_centre(rows, centres), "vector-cells")
    held, radii = {0: 0}, np.full(len(centres), -1.0)
    for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("held"), F.max("apart").alias("radius")).collect():
        held[r.cell], radii[r.cell] = r.held, r.radius * (1 + 1e-9)

    lowest = F.lit(-(1 << 63))
    own = rows.where("asks").select("id", "vector", "cell", lowest.alias("least"))
    near = stored(_search_cells(own, rows, held, width or 0, k), "nearest-in-cell")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    if len(centres) > 1:
        worst = ranked(near).where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
        own = own.join(worst, own["id"] == worst["query_id"], "left").select("id", "vector", "cell", F.coalesce("worst", "least").alias("least"))
        others = stored(_promising_cells(own, centres, radii), "promising-cells")
        near = near.union(_search_cells(others, rows, held, width, k))
    return ranked(near).select("query_id", "rank", F.col("id").alias(id_col), "score")
