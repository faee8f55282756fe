"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then descends to a leaf.
A query walks the tree best bin first: a priority queue holds the branches
not taken yet, and the nearest is opened next, until enough leaves are
visited. How many are enough is calibrated: the fewest at which sampled
queries find 95 % of what a complete search of the sample finds.

Largest inner product becomes smallest distance with one more coordinate,
which gives all vectors the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.workers import add_columns, map_batches
from eventlake.session import materialize, read_table

#: Vectors that the tree is fitted on, about, and queries that calibrate it.
SAMPLE, PROBES = 20_000, 200
#: Children of a node, and sampled vectors from which a node is split.
BRANCHES, SPLIT = 16, 160
RECALL = 0.95
#: Vectors of a leaf that one group compares at once.
BLOCK = 4096


def means(x: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of ``k`` clusters at most, and the cluster of each vector."""
    centres = np.unique(x[random.choice(len(x), k, replace=False)], axis=0)
    for _ in range(10):
        near = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres, ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


class Tree:
    """Nodes in one array of centres; ``children`` is empty for leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.longest = float(np.sqrt((sample**2).sum(1).max(initial=0)))
        random, x = np.random.default_rng(seed), self.level(sample)
        centres, self.children, todo = [x.mean(0) if len(x) else np.zeros(x.shape[1])], [[]], [(0, x)]
        while todo:
            node, own = todo.pop()
            if len(own) <= SPLIT:
                continue
            found, near = means(own, BRANCHES, random)
            if len(found) < 2:
                continue
            for j, centre in enumerate(found):
                self.children[node].append(len(centres))
                todo.append((len(centres), own[near == j]))
                centres.append(centre)
                self.children.append([])
        self.centres = np.array(centres)
        self.norms = (self.centres**2).sum(1)
        self.leaves = sum(not c for c in self.children)
        self.visits = self.leaves

    def level(self, x: np.ndarray) -> np.ndarray:
        """``x`` with the coordinate that makes all vectors as long as the longest sampled one."""
        return np.column_stack([x, np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))])

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        x, at = self.level(x), np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                children = np.array(self.children[node])
                near = (self.norms[children] - 2 * x[rows] @ self.centres[children].T).argmin(1)
                todo += [(child, rows[near == j]) for j, child in enumerate(children)]
        return at

    def walk(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, the leaves in the order of a best-bin-first search."""
        length = np.sqrt((queries**2).sum(1, keepdims=True))
        scaled = np.column_stack([queries / np.where(length > 0, length, 1) * self.longest, np.zeros(len(queries))])
        return map(self._walk, self.norms - 2 * scaled @ self.centres.T)

    def _walk(self, far: np.ndarray) -> Iterator[int]:
        branches = [(0.0, 0)]
        while branches:
            _, node = heapq.heappop(branches)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(branches, (far[child], child))

    def open(self, order: Iterator[int], held: dict[int, int], k: int) -> list[int]:
        """The calibrated number of leaves, and more while they hold too few vectors for ``k`` results."""
        leaves, seen = [], 0
        for leaf in order:
            if len(leaves) >= self.visits and seen > k:
                break
            leaves.append(leaf)
            seen += held.get(leaf, 0)
        return leaves

    def calibrate(self, sample: np.ndarray, k: int) -> None:
        """Set ``visits`` to the fewest leaves at which probes find ``RECALL`` of their ``k`` nearest in the sample."""
        probes = sample[:PROBES]
        scores = probes @ sample.T
        np.fill_diagonal(scores, -np.inf)
        best, leaf = np.argsort(-scores, axis=1)[:, : max(1, min(k, len(sample) - 1))], self.place(sample)
        ranks = []
        for order, found in zip(self.walk(probes), best):
            rank = {node: i for i, node in enumerate(order, 1)}
            ranks += [rank[node] for node in leaf[found]]
        self.visits = int(np.quantile(ranks, RECALL, method="higher")) if ranks else 1


def vectors(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def nearest(
    table: DataFrame, is_query, k: int, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query``, in double precision.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller key. Rows with the query's own key are not among its results.
    Vectors that are null, zero, hold null or non-finite components, or have
    another length than most, take no part, nor do rows without a key.
    """
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.where(fit & F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return table.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == sizes["size"])
    draw = F.pmod(F.xxhash64("id", F.lit("tree")), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(draw < SAMPLE / sizes["count"]).orderBy(F.xxhash64("id")).select("v").collect() or rows.select("v").limit(1).collect()
    sample = np.array([r.v for r in drawn])
    tree = Tree(sample)
    tree.calibrate(sample, k)
    context = table.sparkSession.sparkContext
    shared = context.broadcast(tree)

    def place(column: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.place(vectors(column)))]

    placed = materialize(add_columns(rows, "v", ["id", "v", "asks"], {"leaf": "bigint"}, place), "placed-vectors")
    stored = placed.groupBy("leaf").count()
    blocks = stored.select("leaf", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    held = context.broadcast({r["leaf"]: r["count"] for r in stored.collect()})

    def route(column: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.open(order, held.value, k) for order in shared.value.walk(vectors(column))], pa.list_(pa.int64()))]

    own = placed.join(F.broadcast(blocks), "leaf").select("leaf", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(0).alias("asks"), "id", "v")
    asked = add_columns(placed.where("asks"), "v", ["id", "v"], {"leaves": "array<bigint>"}, route).select("id", "v", F.explode("leaves").alias("leaf"))
    each = asked.join(F.broadcast(blocks), "leaf").select("leaf", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, names, stored = None, [], []
        for batch in batches:
            leaf, block, asks, ids = (np.array(c) for c in batch.columns[:4])
            v = vectors(batch.column(4))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(block) != 0) | (np.diff(asks) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if (leaf[a], block[a]) != group:
                    group, names, stored = (leaf[a], block[a]), [], []
                if asks[a]:
                    if len(names) > 1:
                        names, stored = [np.concatenate(names)], [np.concatenate(stored)]
                    found += [best_of(i, q, names[0], stored[0], k) for i, q in zip(ids[a:b], v[a:b])] if names else []
                else:
                    names.append(ids[a:b])
                    stored.append(v[a:b])
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    dealt = own.unionByName(each).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks", "id").select("leaf", "block", "asks", "id", "v")
    found = map_batches(dealt, search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(query_id: int, query: np.ndarray, ids: np.ndarray, stored: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, key and score of the ``k`` best stored vectors, ties by key.

    The final scores add up the products one after the other, so equal
    vectors score alike wherever they are stored.
    """
    rough = np.where(ids == query_id, -np.inf, stored @ query)
    edge = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
    near = np.flatnonzero((rough > -np.inf) & (rough >= edge - 1e-9 * max(1.0, abs(edge)) if edge > -np.inf else rough > -np.inf))
    scores = np.add.reduce(np.ascontiguousarray((stored[near] * query).T), axis=0)
    order = np.lexsort((ids[near], -scores))[:k]
    return np.full(len(order), query_id), ids[near][order], scores[order]


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
