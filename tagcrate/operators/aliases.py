"""Detect alternative spellings of the same artist name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    length,
    lit,
    md5,
    overlay,
    sequence,
    unhex,
    when,
)

from tagcrate.functions.text import lower_trim, spelling_key
from tagcrate.plans.graphs import connected_components
from tagcrate.plans.groups import top_by
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import (
    materialize,
    materialize_with_metrics,
    repartition_for_compute,
)

# Each name is exploded into one lookup row per character.
_NAMES_PER_TASK = 100_000


def spelling_variants(flat_df: DataFrame) -> DataFrame:
    """Find artists differing only in case, spacing or Unicode form, with a `preferred` spelling."""
    spellings = _row_counts(flat_df, col("artist"), "artist")
    keyed = materialize(spellings.withColumn("group", spelling_key("artist")))
    return _with_preferred(keyed.where("group != ''"), "artist", "spellings")


def typo_clusters(flat_df: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster artist names transitively at edit distance 1, with a `preferred` name per cluster.

    Case and surrounding spaces are ignored. Names shorter than `min_length` are excluded because
    they are too often one edit apart by chance.
    """
    names = _row_counts(flat_df, lower_trim("artist"), "artist_key")
    names = names.where(length("artist_key") >= min_length)
    nodes = names.withColumn("node", _md5_digest(col("artist_key")))
    names, metrics = materialize_with_metrics(nodes, names=count("*"))
    edges = _build_typo_edges(
        repartition_for_compute(names, "node", metrics["names"] // _NAMES_PER_TASK)
    )
    clusters = connected_components(edges).withColumnRenamed("component", "group")
    return _with_preferred(names.join(clusters, "node"), "artist_key", "cluster_size")


def _row_counts(flat_df: DataFrame, name_expr: Column, alias: str) -> DataFrame:
    with_artist = flat_df.where(col("artist").isNotNull())
    return with_artist.groupBy(name_expr.alias(alias)).agg(
        count("*").alias("row_count")
    )


def _with_preferred(names: DataFrame, name_col: str, size_col: str) -> DataFrame:
    """Keep each `group` with at least two names, adding its most frequent name and its size."""
    groups = names.groupBy("group").agg(
        top_by(name_col, "row_count").alias("preferred"), count("*").alias(size_col)
    )
    variants = lookup_join(names, groups.where(col(size_col) > 1), ["group"], "inner")
    return variants.select(name_col, "preferred", "row_count", size_col)


def _md5_digest(text: Column) -> Column:
    return unhex(md5(text))


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance 1 without enumerating every pair.

    Each name is emitted unchanged at position 0, plus one deletion variant per character position.
    Among names that share a variant, an unchanged name is one insertion away from all the others,
    and names with a deletion at the same position differ by one substitution. Each name is linked
    to just one of these neighbours, which gives the same connected components.
    """
    key = col("artist_key")
    position = col("position")
    positions = explode(sequence(lit(0), length(key))).alias("position")
    variant = when(position == 0, key).otherwise(overlay(key, lit(""), position, 1))
    variants = names.select("node", "artist_key", positions).select(
        "node", "position", _md5_digest(variant).alias("remainder")
    )

    # Names in a partition add one character to the same string, so the alphabet bounds its size.
    window = Window.partitionBy("remainder").orderBy("position", "node")
    base_node = when(first(position).over(window) == 0, col("remainder"))
    substitution_node = when(
        lag(position).over(window) == position, lag("node").over(window)
    )
    edges = variants.select("node", coalesce(base_node, substitution_node)).toDF(
        "a", "b"
    )
    return edges.where("a != b")
