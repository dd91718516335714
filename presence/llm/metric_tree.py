"""Exact top-k search by inner product in M-trees.

The vectors are dealt to shards of bounded size, and each shard is searched in a tree
of pages.  A page lists its entries' distances to the page's centre, and for subtrees
the radius that covers them.  By the triangle inequality these stored distances tell
that many entries can't come near a query before their own distance is computed.

Inner products become distances by one more coordinate that gives all of a shard's
vectors the same length: the nearest vectors are then those of the highest product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.llm.common import read, written

#: Distances are floating-point; a bound must miss by more than this share to exclude.
_SLACK = 1e-9


@dataclass
class Page:
    """Entries around a centre: vectors (``children`` is empty) or pages."""

    rows: np.ndarray  # the vectors' rows; for pages, their centres' rows
    to_centre: np.ndarray
    radii: np.ndarray
    children: list[Page] = field(default_factory=list)


class MetricTree:
    """An M-tree over the rows of an integer matrix, for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = 256) -> None:
        self.ids, self.vectors, self.page_rows = ids, vectors.astype(np.float64), page_rows
        squares = (self.vectors ** 2).sum(1)
        self.square = float(squares.max(initial=0.0))  # every vector's squared length with the coordinate
        self.lift = np.sqrt(self.square - squares)
        self.points = np.column_stack([self.vectors, self.lift])
        self.rng = np.random.default_rng(len(ids))
        self.root = self._page(np.arange(len(ids)), 0) if len(ids) else None

    def _apart(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(1))

    def _page(self, rows: np.ndarray, centre: int) -> Page:
        if len(rows) <= self.page_rows:
            return Page(rows, self._apart(rows, centre), np.zeros(len(rows)))
        picks = self.rng.choice(rows, min(16, -(-len(rows) // self.page_rows)), replace=False)
        nearest = np.argmin(np.stack([self._apart(rows, p) for p in picks]), 0)
        groups = [(p, rows[nearest == i]) for i, p in enumerate(picks) if (nearest == i).any()]
        if len(groups) == 1:  # equal vectors can't be told apart: deal them out as they come
            groups = [(part[0], part) for part in np.array_split(rows, len(picks))]
        centres = np.array([p for p, _ in groups])
        radii = np.array([self._apart(part, p).max() for p, part in groups])
        return Page(centres, self._apart(centres, centre), radii, [self._page(part, p) for p, part in groups])

    def search(self, query: np.ndarray, k: int, but: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best (product, id), ties to smaller ids, leaving out the id ``but``."""
        if self.root is None:
            return []
        query = query.astype(np.float64)
        point, length = np.append(query, 0.0), float(query @ query) + self.square
        scale = np.sqrt(length) * _SLACK + 1e-9
        best_products, best_ids, reach = np.empty(0), np.empty(0, np.int64), np.inf
        start = float(np.sqrt(((self.points[0] - point) ** 2).sum()))
        waiting = [(0.0, 0, start, self.root)]
        turn = 0
        while waiting and waiting[0][0] <= reach + scale:
            _, _, own, page = heapq.heappop(waiting)
            near = np.flatnonzero(np.abs(own - page.to_centre) - page.radii <= reach + scale)
            rows = page.rows[near]
            if page.children:
                apart = np.sqrt(((self.points[rows] - point) ** 2).sum(1))
                for i, d in zip(near, apart):
                    turn += 1
                    heapq.heappush(waiting, (max(0.0, d - page.radii[i]), turn, float(d), page.children[i]))
                continue
            if but is not None:
                rows = rows[self.ids[rows] != but]
            products = np.concatenate([best_products, self.vectors[rows] @ query])
            ids = np.concatenate([best_ids, self.ids[rows]])
            order = np.lexsort((ids, -products))[:k]
            best_products, best_ids = products[order], ids[order]
            if len(order) == k:
                reach = float(np.sqrt(max(0.0, length - 2 * best_products[-1])))
        return [(int(p), int(i)) for p, i in zip(best_products, best_ids)]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 20_000,
                 id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, ``id_col``, score): each query's ``k`` highest inner products.

    Both tables have ``id_col`` and an array of whole numbers.  A query isn't compared
    with the vector of its own id; ties go to the smaller id.  If there are fewer than
    ``k`` others, all are returned.  Null ids, null or empty vectors and those with a
    null in them take no part, and vectors are compared with those of the same length only.

    Every vector is sent to one shard, whose tree is built once, and every query to all
    shards.  The queries pass the tree as a stream.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return df.select(F.col(id_col).cast("bigint").alias("id"), vector.cast("array<bigint>").alias("vector")).filter(
            F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    left = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    right = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    rows = left.unionByName(right).withColumn("width", F.size("vector"))
    # Shards are told apart by number, so that each gets a task of its own.
    keys = ["width", "shard", "asks"]
    rows = rows.repartitionByRange(shards, "shard", "width").sortWithinPartitions(*keys)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, parts, tree = None, [], [], None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            width, shard, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in keys)
            numbers, values = batch.column("id").to_numpy(), batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(width)
            cuts = np.flatnonzero((np.diff(width) != 0) | (np.diff(shard) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(width)]):
                if start == end:
                    continue
                block = values[ends[start] - width[start]:ends[end - 1]].reshape(end - start, -1)
                if place != (width[start], shard[start]):
                    place, ids, parts, tree = (width[start], shard[start]), [], [], None
                if not asks[start]:
                    ids.append(numbers[start:end])
                    parts.append(block)
                elif parts or tree:
                    if tree is None:
                        tree = MetricTree(np.concatenate(ids), np.concatenate(parts))
                        ids, parts = [], []
                    found += [(int(q), s, i) for q, v in zip(numbers[start:end], block) for s, i in tree.search(v, k, int(q))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(3)],
                                             ["query_id", "score", "id"])

    found = rows.mapInArrow(search, "query_id bigint, score bigint, id bigint").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches of every hundredth embedding: query_id, rank, vec_id, score.

    Components are taken as whole 1024ths, rounded down; vectors with a null or
    non-finite component take no part.
    """
    table = read(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = written(table.filter(finite).select("vec_id", whole.alias("vector")), "vectors")
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"))
