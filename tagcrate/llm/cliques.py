"""Detect cliques in large buckets of similar sets without pairwise comparisons.

If two sets contain a and b tokens of a third set of size c, their intersection has at least
a + b - c tokens. Using the bucket's majority-vote consensus as the third set, the members close to
it form a *clique*. This avoids quadratic work for a page copied many times with small edits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from tagcrate.llm.shuffles import with_group_aggregates
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize


def mark_cliques(
    nodes: DataFrame, percent: int, bucket_size_threshold: int
) -> DataFrame:
    """Add `in_clique` to `group_matrix` nodes and assign each clique its own `anchor`.

    Only anchors shared by more than `bucket_size_threshold` nodes are checked for cliques.
    """
    bucket_sizes = nodes.groupBy("anchor").agg(count("*").alias("crowd"))
    large_buckets = materialize(
        bucket_sizes.where(col("crowd") > bucket_size_threshold)
    )
    if large_buckets.isEmpty():
        return nodes.withColumn("in_clique", lit(False))

    token_counts = (
        lookup_join(
            nodes.select("anchor", "shared"), large_buckets, ["anchor"], "inner"
        )
        .withColumn("token", explode("shared"))
        .groupBy("anchor", "crowd", "token")
        .count()
    )
    # A consensus set is at most twice the average set size in its bucket.
    majority_tokens = token_counts.where("2 * count > crowd").groupBy("anchor")
    consensus_sets = materialize(
        majority_tokens.agg(collect_list("token").alias("consensus"))
    )
    flagged = lookup_join(nodes, consensus_sets, ["anchor"]).withColumn(
        "in_clique", _is_clique_member(percent)
    )
    anchor = when(col("in_clique"), xxhash64("anchor")).otherwise(col("anchor"))
    return materialize(flagged.withColumn("anchor", anchor).drop("consensus"))


def clique_links(nodes: DataFrame) -> DataFrame:
    """Return each clique's links, using its smallest `node` as every member's `partner`."""
    members = nodes.where("in_clique").select("anchor", "node", "weight")
    aggregates = {"partner": F.min("node"), "everyone": F.sum("weight")}
    return with_group_aggregates(members, ["anchor"], "node", **aggregates).selectExpr(
        "node", "partner", "everyone - weight AS links"
    )


def _is_clique_member(percent: int) -> Column:
    """Check whether a set must be similar to any set with the same size and consensus overlap.

    Any two sets that pass this check are also similar to each other.
    """
    consensus_overlap = array_size(array_intersect("shared", "consensus")).cast(
        "bigint"
    )
    min_overlap = 2 * consensus_overlap - array_size("consensus")
    return coalesce(
        100 * min_overlap >= percent * (2 * col("size") - min_overlap), lit(False)
    )
