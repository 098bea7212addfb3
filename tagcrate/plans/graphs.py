"""Tree traversal and connected components at any depth, in a logarithmic number of passes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize, materialize_with_metrics

# All hops in a pass reuse one shuffle of the edge table. Four hops multiply the distance covered by
# five, so two passes reach a depth of 24 and nine passes reach almost two million.
_HOPS_PER_PASS = 4

FoldFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Forest:
    """The result of `traverse_to_roots`.

    `reached` holds `node` and the folded `value` for every node that reaches a root. Each DataFrame
    in `passes` maps a `node` to the ancestors it `visited` in that pass.
    """

    reached: DataFrame
    passes: tuple[DataFrame, ...]

    def subtree_totals(
        self, node_values: DataFrame, aggregations: Mapping[str, Callable]
    ) -> DataFrame:
        """Aggregate the columns of `node_values` over each `node` and its descendants.

        `aggregations` maps each column to an aggregate function, such as `F.sum` or `F.max`. Every
        distance decomposes uniquely into at most one hop per pass, so propagating totals pass by
        pass counts each value exactly once for each ancestor.
        """
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        target_nodes = array_append(coalesce("visited", array()), col("node"))
        for pass_df in self.passes:
            node_values = (
                node_values.join(pass_df.select("node", "visited"), "node", "left")
                .select(explode(target_nodes).alias("node"), *aggregations)
                .groupBy("node")
                .agg(*agg_exprs)
            )
        return node_values


def traverse_to_roots(edges: DataFrame, combine: FoldFunction) -> Forest:
    """Traverse from each node to its root by pointer jumping, folding values along the path.

    `edges` has a unique `node`, its parent `next` (null for a root) and a `value`.
    `combine(near, far)` merges the values of two consecutive path segments and must be associative.
    Nodes that lead to a missing node or into a cycle are excluded.
    """
    at_root = col("next").isNull()
    metrics = {"ended": count_if(at_root), "open": count_if(~at_root)}
    state, counts = materialize_with_metrics(edges, **metrics)
    resolved = state.where(at_root)
    passes = []
    # The active node closest to a root always resolves, so stop once a pass resolves no nodes.
    while counts["open"] and counts["ended"]:
        active = state.where(~at_root).drop("visited")
        advanced = _advance_nodes(active, resolved.unionByName(active), combine)
        state, counts = materialize_with_metrics(advanced, **metrics)
        resolved = resolved.unionByName(state.where(at_root).drop("visited"))
        passes.append(state)
    return Forest(resolved.select("node", "value"), tuple(passes))


def _advance_nodes(
    active: DataFrame, edges: DataFrame, combine: FoldFunction
) -> DataFrame:
    """Advance each active node by up to `_HOPS_PER_PASS` hops."""
    targets = edges.select(
        col("node").alias("target"), struct("next", "value").alias("far")
    )
    has_next = col("next").isNotNull()
    value = when(has_next, combine(col("value"), col("far.value"))).otherwise(
        col("value")
    )
    visited_columns = []
    for hop in range(_HOPS_PER_PASS):
        # Resolved nodes join to themselves to avoid skew from null join keys.
        keyed = active.withColumn("target", coalesce("next", "node"))
        active = lookup_join(keyed, targets, ["target"], "inner").select(
            "node",
            when(has_next, col("far.next")).alias("next"),
            value.alias("value"),
            *visited_columns,
            col("next").alias(f"visited_{hop}"),
        )
        visited_columns.append(f"visited_{hop}")
    return active.withColumn("visited", array_compact(array(*visited_columns))).drop(
        *visited_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` of the undirected edges (`a`, `b`), where a != b.

    Each pass relabels every node with the minimum-hash node in its neighborhood. This contracts
    each component by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A two-hop neighborhood resolves any star in one pass.
    """
    edges = materialize(edges)
    labels = None
    for seed in count():
        new_labels = materialize(_min_hash_neighbor(edges, seed))
        labels = (
            new_labels
            if labels is None
            else _relabel_nodes(labels, "component", new_labels)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", new_labels), "b", new_labels
        ).where("a != b")
        undirected = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, counts = materialize_with_metrics(undirected, edges=F.count("*"))
        if not counts["edges"]:
            return labels


def _min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum-hash node within two hops of each `node` as its `component`."""
    endpoint = explode(array("a", "b"))
    neighbors = edges.withColumn("node", endpoint).select(
        "node", endpoint.alias("neighbour")
    )
    sort_key = struct(xxhash64(lit(seed), "neighbour"), col("neighbour").alias("name"))
    one_hop_min = (
        neighbors.groupBy("node").agg(F.min(sort_key)).toDF("neighbour", "lowest")
    )
    two_hop = lookup_join(neighbors, one_hop_min, ["neighbour"])
    return two_hop.groupBy("node").agg(F.min("lowest")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_name"), [column])
    return joined.withColumn(column, coalesce("_name", column)).drop("_name")
