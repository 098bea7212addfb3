"""Compare two collections, or two scrapes of the same collection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tagcrate.functions.paths import root_of
from tagcrate.functions.tags import has_album
from tagcrate.functions.text import empty_to_null
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.staging import materialize
from tagcrate.schema import ALBUM_KEY, FLAT_COLUMNS, TEXT_TAGS


def compare_titles(flat_df: DataFrame, nested_songs: DataFrame) -> DataFrame:
    """Count each album's titles found in both inputs, only the flat one or only the nested one."""
    titles = _flag_presence(flat_df, nested_songs, [*ALBUM_KEY, "title"])
    in_flat = col("in_left")
    in_nested = col("in_right")
    return (
        titles.where(has_album() & col("title").isNotNull())
        .groupBy(*ALBUM_KEY)
        .agg(
            count_if(in_flat & in_nested).alias("in_both"),
            count_if(~in_nested).alias("only_flat"),
            count_if(~in_flat).alias("only_nested"),
        )
    )


def compare_scrapes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the files that are `added`, `missing` or `changed` in a newer scrape.

    Only roots present in the newer scrape are compared. Empty strings are treated as null, since
    scrape files cannot distinguish the two.
    """
    new = new.where(col("filename").isNotNull())
    root = root_of("filename").alias("root")
    roots = materialize(new.select(root).distinct())
    old_in_scope = salted_lookup_join(
        old.select("*", root), roots, ["root"], "left_semi"
    )
    normalized_tags = {tag: empty_to_null(tag) for tag in TEXT_TAGS}
    versions = _flag_presence(
        old_in_scope.withColumns(normalized_tags),
        new.withColumns(normalized_tags),
        FLAT_COLUMNS,
    )
    files = versions.groupBy("filename").agg(
        count_if("in_left").alias("old_versions"),
        count_if("in_right").alias("new_versions"),
        bool_or(col("in_left") != col("in_right")).alias("differs"),
    )
    status = (
        when(col("old_versions") == 0, "added")
        .when(col("new_versions") == 0, "missing")
        .otherwise("changed")
    )
    return files.where("differs").select(
        "filename", status.alias("status"), "old_versions", "new_versions"
    )


def _flag_presence(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of both inputs over `columns`, flagged `in_left` and `in_right`."""
    combined = left.select(*columns, lit(True).alias("is_left")).union(
        right.select(*columns, lit(False))
    )
    return combined.groupBy(*columns).agg(
        bool_or("is_left").alias("in_left"), bool_or(~col("is_left")).alias("in_right")
    )
