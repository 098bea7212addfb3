"""Exact top-k vector search with one KD-tree per shard.

Vectors are hash-partitioned into shards by ID, so duplicate vectors do not cause skew. Each task
searches one shard for one block of queries. Shards are searched in rounds of increasing size, each
seeded with the kth best score so far. This prunes the trees from the first step and keeps the
number of candidates each task emits small regardless of the shard count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tagcrate.functions.values import is_finite
from tagcrate.plans.staging import materialize, materialize_with_metrics
from tagcrate.session import shuffle_partitions

_ROUND_GROWTH_FACTOR = 16
_MAX_ID = 2**63 - 1

# Relative tolerance added to upper bounds so that rounding errors cannot prune a true neighbour.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Metric:
    """A query-to-point similarity score (higher is nearer) and its bounding-box upper bound."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_terms: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def bound(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each query's score within the box from `low` to `high`."""
        terms = self.best_terms(queries, low, high)
        return terms.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)


INNER_PRODUCT = Metric(
    lambda queries, points: queries @ points.T,
    lambda queries, low, high: np.maximum(queries * low, queries * high),
)
NEGATED_SQUARED_DISTANCE = Metric(
    lambda queries, points: -np.stack(
        [((queries - x) ** 2).sum(axis=1) for x in points], axis=1
    ),
    lambda queries, low, high: -((queries - np.clip(queries, low, high)) ** 2),
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    shard_rows: int = 8_192,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to `k` nearest candidates per query, excluding the one with the query's own ID.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`, breaking ties by smallest ID. Scores are doubles, so they are exact for integer
    vectors up to 2 ** 53. Shards and query blocks have about `shard_rows` rows.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Short and
    empty vectors are zero-padded. Rows are deduplicated by ID, keeping the greatest vector.
    If either input is empty, the result is empty.
    """
    points, num_shards, point_dim = _partition_vectors(candidates, "shard", shard_rows)
    query_vectors, num_blocks, query_dim = _partition_vectors(
        queries, "block", shard_rows
    )
    dim = max(point_dim, query_dim, 1)
    padded = concat("vector", array_repeat(lit(0.0), dim - size("vector")))
    points = points.withColumn("vector", padded)
    query_vectors = query_vectors.withColumn("vector", padded)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, metric, leaf_rows)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = query_vectors.selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
    ).limit(0)
    first_shard = 0
    while first_shard < num_shards:
        last_shard = min(num_shards, max(1, first_shard * _ROUND_GROWTH_FACTOR)) - 1
        kth_best = (
            top_k.where(col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "kth_id", "kth_score")
        )
        inputs = (
            points.where(col("shard").between(first_shard, last_shard)).withColumn(
                "block", explode(sequence(lit(0), lit(num_blocks - 1)))
            ),
            query_vectors.join(kth_best, "vec_id", "left").withColumn(
                "shard", explode(sequence(lit(first_shard), lit(last_shard)))
            ),
        )
        # Set the task count explicitly, because Spark sizes partitions by bytes, not compute cost.
        num_tasks = min(
            (last_shard - first_shard + 1) * num_blocks * 4,
            shuffle_partitions(points.sparkSession),
        )
        left, right = (
            df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        matches = left.cogroup(right).applyInArrow(
            search, "query_id long, vec_id long, score double"
        )
        ranked = top_k.drop("rank").unionByName(matches).withColumn("rank", rank)
        top_k = materialize(ranked.where(col("rank") <= k).select(*top_k.columns))
        first_shard = last_shard + 1
    return top_k


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int, int]:
    """Return valid, deduplicated vectors with partition IDs, the partition count and max dimension."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    valid = typed.where(col("vec_id").isNotNull() & forall("vector", is_finite))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    table, stats = materialize_with_metrics(
        deduplicated, count=count("*"), width=F.max(size("vector"))
    )
    num_partitions = max(1, math.ceil(stats["count"] / partition_rows))
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    return (
        table.withColumn(partition_col, partition_id),
        num_partitions,
        stats["width"] or 0,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, metric: Metric, leaf_rows: int
) -> pa.Table:
    """Return up to `k` shard points per query that outrank its kth best from earlier rounds."""
    query_ids = block["vec_id"].to_numpy()
    kth_ids = block["kth_id"].fill_null(_MAX_ID).to_numpy()[:, None]
    kth_scores = block["kth_score"].fill_null(-np.inf).to_numpy()[:, None]
    top_k = TopKBuffer(
        query_ids, kth_ids.repeat(k, axis=1), kth_scores.repeat(k, axis=1)
    )
    if len(shard) and len(block):
        tree = KdTree(shard["vec_id"].to_numpy(), _to_matrix(shard), leaf_rows)
        tree.search(_to_matrix(block), metric, top_k)
    rows, cols = np.nonzero((top_k.ids != kth_ids) | (top_k.scores != kth_scores))
    arrays = [query_ids[rows], top_k.ids[rows, cols], top_k.scores[rows, cols]]
    return pa.table(arrays, names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


@dataclass
class TopKBuffer:
    """Running top-k IDs and scores, with one row per query sorted by descending score."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate `ids` and their `scores` into the top-k of the queries at `rows`."""
        # Mask self-matches with NaN, which sorts last, even after the infinity of an empty slot.
        scores[self.query_ids[rows, None] == ids] = np.nan
        needs_update = (scores >= self.scores[rows, -1:]).any(axis=1)
        if needs_update.any():
            rows = rows[needs_update]
            scores = np.hstack([self.scores[rows], scores[needs_update]])
            ids = np.hstack(
                [self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))]
            )
            order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
            self.ids[rows] = np.take_along_axis(ids, order, axis=1)
            self.scores[rows] = np.take_along_axis(scores, order, axis=1)


class KdTree:
    """A complete median-split KD-tree. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        first_leaf = 2 ** max(0, math.ceil(math.log2(len(ids) / max(2, leaf_rows))))
        self.boxes, self.leaves = {}, {}
        node_indices = {1: np.arange(len(ids))}
        for node in range(1, 2 * first_leaf):
            indices = node_indices.pop(node)
            node_points = points[indices]
            low, high = self.boxes[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node >= first_leaf:
                self.leaves[node] = ids[indices], node_points
            else:
                mid = len(indices) // 2
                by_widest_axis = indices[
                    np.argpartition(node_points[:, np.argmax(high - low)], mid)
                ]
                node_indices[2 * node], node_indices[2 * node + 1] = np.split(
                    by_widest_axis, [mid]
                )

    def search(self, queries: np.ndarray, metric: Metric, top_k: TopKBuffer) -> int:
        """Update `top_k` using best-first search and return the number of pairs scored.

        At each step, every query visits the node with the highest upper bound in its frontier. A
        query terminates when that bound falls below its kth best score.
        """
        frontier = np.full((len(queries), len(self.boxes) + 1), -np.inf)
        frontier[:, 1] = metric.bound(queries, *self.boxes[1])
        active, num_scored = np.arange(len(queries)), 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > -np.inf) & (bounds >= top_k.scores[active, -1])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf
            for node in np.unique(nodes).tolist():
                rows = active[nodes == node]
                if node in self.leaves:
                    ids, points = self.leaves[node]
                    top_k.offer(rows, ids, metric.scores(queries[rows], points))
                    num_scored += len(rows) * len(ids)
                else:
                    for child in (2 * node, 2 * node + 1):
                        frontier[rows, child] = metric.bound(
                            queries[rows], *self.boxes[child]
                        )
        return num_scored
