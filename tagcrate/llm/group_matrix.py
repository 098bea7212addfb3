"""Set similarity search using a token-group matrix.

Similar sets are partitioned into groups of bounded size. The matrix records which tokens occur in
each group and is stored by column, as each group's token union. A query's overlap with the union is
an upper bound on its overlap with any member, so queries below the threshold can skip the group
(Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021).

Each row of `nodes` has a unique `node` ID, a `weight` (the number of documents it represents), the
set's `size`, the tokens `shared` with other sets (in a global order, rarest first), and an `anchor`
(a bucketing key that similar sets are likely to share). Anchors affect performance only, not
results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tagcrate.llm.cliques import clique_links, mark_cliques
from tagcrate.llm.shuffles import with_group_aggregates
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize

# Sets are compared as dense binary vectors, in blocks of this many tokens.
_TOKENS_PER_BLOCK = 4_096

# Groups are capped at roughly `group_rows` members, or `group_rows` times this many tokens.
_TOKENS_PER_ROW = 256


def max_missing_tokens(percent: int) -> Column:
    """Return how many of a set's `size` tokens can be missing from a similar set."""
    return floor(col("size") * (100 - percent) / 100)


def prefix_length(percent: int) -> Column:
    """Return how many of the rarest `shared` tokens the prefix filter needs to find all matches.

    Tokens unique to the set count against its missing-token allowance. The result is zero or
    negative when the set has too many unique tokens to match any other.
    """
    return max_missing_tokens(percent) + 1 - (col("size") - size("shared"))


def link_nodes(nodes: DataFrame, percent: int, group_rows: int) -> DataFrame:
    """Return rows (`node`, `partner`, `links`) linking nodes with Jaccard similarity >= `percent`.

    Matching pairs are reduced within each task and never shuffled. The output has the same
    connected components, and a node's `links` sum to the total weight of the nodes similar to it.
    """
    nodes = mark_cliques(nodes, percent, group_rows)
    groups = materialize(_partition_nodes(nodes, percent, group_rows))
    queries = groups.selectExpr(
        "anchor AS query_anchor", "part AS query_part", "members AS queries"
    )
    targets = groups.select("anchor", "part", "members", "token_union")

    def explode_part_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    query_group = struct("query_anchor", "query_part")
    group = struct("anchor", "part")
    group_pairs = (
        _find_candidate_anchor_pairs(groups, percent)
        .withColumn("query_part", explode_part_ids("query_parts"))
        .join(queries.hint("merge"), ["query_anchor", "query_part"])
        .withColumn("part", explode_part_ids("parts"))
        .where((query_group < group) | (query_group == group) & (size("queries") > 1))
        .join(targets.hint("merge"), ["anchor", "part"])
        .select(
            "queries", "members", "token_union", (query_group == group).alias("is_own")
        )
    )
    compare = partial(_compare_batches, percent=percent)
    links = group_pairs.mapInArrow(compare, "node binary, partner binary, links long")
    return links.union(clique_links(nodes))


def _partition_nodes(nodes: DataFrame, percent: int, group_rows: int) -> DataFrame:
    """Split the nodes of each `anchor` into `parts` bounded groups and return one row per group."""
    load = F.sum(greatest(size("shared"), lit(_TOKENS_PER_ROW)))
    with_part_counts = with_group_aggregates(
        nodes, ["anchor"], "node", parts=ceil(load / (group_rows * _TOKENS_PER_ROW))
    )
    prefix = F.slice("shared", 1, prefix_length(percent).cast("int"))
    part = pmod(xxhash64("node"), col("parts")).alias("part")
    grouped = with_part_counts.groupBy("anchor", "parts", part).agg(
        collect_list(struct("node", "weight", "size", "shared")).alias("members"),
        array_distinct(flatten(collect_list(prefix))).alias("leading"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        bool_and("in_clique").alias("in_clique"),
    )
    token_union = sort_array(array_distinct(flatten("members.shared")))
    return grouped.withColumn("token_union", token_union)


def _find_candidate_anchor_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the distinct anchor pairs that pass the prefix and size filters.

    The join uses only prefix tokens, aggregated across all parts of an anchor. Tokens from a widely
    quoted passage are too frequent to appear in a prefix.
    """
    prefix_index = (
        groups.withColumn("token", explode("leading"))
        .groupBy("token", "anchor", "parts", "in_clique")
        .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
    )
    query_prefixes = prefix_index.toDF(
        "token", *(f"query_{name}" for name in prefix_index.columns[1:])
    )
    return (
        lookup_join(query_prefixes, prefix_index, ["token"], "inner")
        .where("query_anchor < anchor OR query_anchor = anchor AND NOT in_clique")
        .where(100 * col("query_largest") >= percent * col("smallest"))
        .where(100 * col("largest") >= percent * col("query_smallest"))
        .select("query_anchor", "query_parts", "anchor", "parts")
        .distinct()
    )


def _compare_batches(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link_batches = []
        for queries, members, token_union, is_same_group in zip(*batch.columns):
            query_sets = queries.values
            member_sets = members.values
            adjacency = similar_pairs(
                query_sets, member_sets, token_union.values.to_numpy(), percent
            )
            if is_same_group.as_py():
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                link_batches.append(_spanning_links(query_sets, member_sets, adjacency))
        if link_batches:
            yield pa.concat_batches(link_batches)


def similar_pairs(
    queries: pa.StructArray,
    members: pa.StructArray,
    token_union: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a boolean query-by-member match matrix. The group's `token_union` must be sorted."""
    query_sizes = queries.field("size").to_numpy()
    member_sizes = members.field("size").to_numpy()
    adjacency = np.zeros((len(queries), len(members)), bool)
    rows, cols = _incidence_indices(queries, token_union)
    is_candidate = (
        100 * np.bincount(rows, minlength=len(queries)) >= percent * query_sizes
    )
    if not is_candidate.any():
        return adjacency

    tokens = token_union[
        np.bincount(cols[is_candidate[rows]], minlength=len(token_union)) > 0
    ]
    blocks = zip(
        _iter_incidence_blocks(queries.filter(is_candidate), tokens),
        _iter_incidence_blocks(members, tokens),
    )
    overlaps = sum(
        (query_block @ member_block.T).astype(np.int64)
        for query_block, member_block in blocks
    )
    union_sizes = query_sizes[is_candidate, None] + member_sizes - overlaps
    adjacency[is_candidate] = 100 * overlaps >= percent * union_sizes
    return adjacency


def _incidence_indices(
    sets: pa.StructArray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero (row, column) indices of the `sets` by sorted `tokens` incidence matrix."""
    shared = sets.field("shared")
    set_tokens = shared.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sets)), shared.value_lengths().to_numpy())
    cols = np.searchsorted(tokens, set_tokens).clip(max=len(tokens) - 1)
    is_match = tokens[cols] == set_tokens
    return rows[is_match], cols[is_match]


def _iter_incidence_blocks(
    sets: pa.StructArray, tokens: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-token incidence matrix in dense column blocks."""
    rows, cols = _incidence_indices(sets, tokens)
    for start in range(0, len(tokens), _TOKENS_PER_BLOCK):
        block = np.zeros(
            (len(sets), min(_TOKENS_PER_BLOCK, len(tokens) - start)), np.float32
        )
        in_block = (cols >= start) & (cols < start + _TOKENS_PER_BLOCK)
        block[rows[in_block], cols[in_block] - start] = 1
        yield block


def _spanning_links(
    queries: pa.StructArray, members: pa.StructArray, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Return one row per matched query or member, with its component's first query as `partner`."""
    has_member = adjacency.any(axis=1)
    has_query = adjacency.any(axis=0)
    weighted_degrees = (
        (adjacency @ members.field("weight").to_numpy())[has_member],
        (queries.field("weight").to_numpy() @ adjacency)[has_query],
    )
    adjacency = adjacency[has_member][:, has_query]
    query_labels = np.arange(len(adjacency))
    while True:
        member_labels = np.where(adjacency, query_labels[:, None], len(adjacency)).min(
            axis=0
        )
        new_labels = np.where(adjacency, member_labels, len(adjacency)).min(axis=1)
        if (new_labels == query_labels).all():
            break
        query_labels = new_labels[new_labels]
    nodes = pa.concat_arrays(
        [
            queries.field("node").filter(has_member),
            members.field("node").filter(has_query),
        ]
    )
    partners = nodes.take(np.concatenate([query_labels, member_labels]))
    return pa.record_batch(
        {"node": nodes, "partner": partners, "links": np.concatenate(weighted_degrees)}
    )
