"""Run all tag repairs and generate the edits to write back to the files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    xxhash64,
)

from tagcrate.functions.paths import folder_of
from tagcrate.operators.aliases import spelling_variants
from tagcrate.operators.repair import fill_from_album, fill_from_filename, needs_filling
from tagcrate.operators.validation import TAG_RULES
from tagcrate.plans.groups import hot_group_predicate
from tagcrate.plans.joins import reusable_lookup_join, salted_lookup_join
from tagcrate.plans.staging import materialize
from tagcrate.schema import FLAT_COLUMNS, TAG_COLUMNS

_REPAIRED_TAGS = ("artist", "genre", "year", "title", "track")
_OLD_TAGS = tuple(f"old_{tag}" for tag in _REPAIRED_TAGS)


def mark_conflicts(flat_df: DataFrame) -> DataFrame:
    """Deduplicate rows and set `is_conflict` for files that still have more than one."""
    with_folder = flat_df.withColumn("folder", xxhash64(folder_of("filename")))
    is_hot = hot_group_predicate(with_folder, ["folder"])
    if is_hot is None:
        return _mark_conflicts_by_folder(with_folder)
    regular = with_folder.where(~is_hot)
    skewed = with_folder.where(is_hot).drop("folder")
    return _mark_conflicts_by_folder(regular).unionByName(
        _mark_conflicts_skew_safe(skewed)
    )


def _mark_conflicts_by_folder(df: DataFrame) -> DataFrame:
    """Deduplicate and flag conflicts in a single shuffle.

    Partitioning by folder co-locates albums, so later counts benefit from map-side aggregation.
    """
    file_window = Window.partitionBy("folder", "filename")
    ordered_window = file_window.orderBy(*TAG_COLUMNS)
    is_duplicate = row_number().over(ordered_window) > rank().over(ordered_window)
    deduped = (
        df.repartition("folder")
        .withColumn("is_copy", is_duplicate)
        .where("NOT is_copy")
    )
    return deduped.select(
        *FLAT_COLUMNS, (count("filename").over(file_window) > 1).alias("is_conflict")
    )


def _mark_conflicts_skew_safe(flat_df: DataFrame) -> DataFrame:
    """Deduplicate and flag conflicts in more passes, so no task gets a whole folder or file."""
    deduped = materialize(flat_df.distinct())
    conflicts = deduped.groupBy("filename").count().where(col("count") > 1)
    joined = salted_lookup_join(deduped, materialize(conflicts), ["filename"])
    return joined.select(*FLAT_COLUMNS, isnotnull("count").alias("is_conflict"))


def repair_all(flat_df: DataFrame) -> DataFrame:
    """Normalize artist spellings, then fill missing tags from the album, then from the filename.

    Spellings are normalized first so that all songs of an album are grouped together. Adds the
    original tag values (`old_artist` etc.) and `was_faulty`. Only faulty rows can have changed or
    violate a built-in rule. They are materialized separately, so selecting them scans no others.
    """
    corrections = (
        spelling_variants(flat_df)
        .where("artist != preferred")
        .select("artist", "preferred")
    )
    joined = reusable_lookup_join(
        flat_df.select(*FLAT_COLUMNS), materialize(corrections), ["artist"]
    )
    with_old_tags = joined.withColumns(dict(zip(_OLD_TAGS, map(col, _REPAIRED_TAGS))))
    normalized = with_old_tags.withColumn("artist", coalesce("preferred", "artist"))

    is_faulty = isnotnull("preferred") | needs_filling() | TAG_RULES.any_broken()
    filled = fill_from_filename(
        fill_from_album(normalized, *_OLD_TAGS, only=is_faulty), *_OLD_TAGS
    )
    faulty = materialize(filled).withColumn("was_faulty", lit(True))
    valid = (
        normalized.where(~is_faulty)
        .drop("preferred")
        .withColumn("was_faulty", lit(False))
    )
    return faulty.unionByName(valid)


def tag_edits(repaired: DataFrame) -> DataFrame:
    """List each `filename` and `tag` changed by `repair_all`, with old and new string values."""

    def to_string_array(tags: tuple[str, ...]) -> Column:
        return array(*(col(tag).cast("string") for tag in tags))

    files = repaired.where(isnotnull("filename")).select(
        "filename",
        lit(list(_REPAIRED_TAGS)).alias("tag"),
        to_string_array(_OLD_TAGS).alias("old_value"),
        to_string_array(_REPAIRED_TAGS).alias("new_value"),
    )
    unpivoted = files.select(
        "filename", inline(arrays_zip("tag", "old_value", "new_value"))
    )
    return unpivoted.where("old_value IS DISTINCT FROM new_value")
