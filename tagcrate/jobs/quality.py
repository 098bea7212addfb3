"""Data quality jobs that detect and repair invalid tags.

The built-in rules are defined in `tagcrate.operators.validation.TAG_RULES`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tagcrate.operators import (
    aliases,
    cleanup,
    compilations,
    duplicates,
    repair,
    rule_tables,
    similarity,
    validation,
)
from tagcrate.plans.staging import materialize, new_staging_path, write_table
from tagcrate.schema import FLAT_COLUMNS
from tagcrate.sources.tables import read_table


def validate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file that violates one of the eight built-in rules.

    Returns one row per violated rule for each row of `flat_tags`: `rule`, `filename` and the
    invalid numeric `value`, if any. The result includes all violations, sorted by rule and filename.
    """
    return validation.list_violations(read_table(spark, data_dir, "flat_tags"))


def validate_by_rule_table(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Validate the collection against a user-defined rule table.

    Writes `rule_id`, `filename` and the checked `value` to `output` for each violation of
    `check_rules` in `flat_tags`. Returns each `rule_id` with its number of `violations` and their
    `first_filename`. `usable` is false for rules with an unknown kind or an incompatible column.
    """
    return rule_tables.check_rule_table(
        read_table(spark, data_dir, "flat_tags"),
        read_table(spark, data_dir, "check_rules"),
        output or new_staging_path(spark, "violations"),
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Split the collection into valid and quarantined rows.

    Writes each row of `flat_tags` to the `destination=clean` or `destination=quarantine` partition
    under `output`. Returns the `row_count` per combination of `violations`, with its `destination`.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    written = validation.quarantine_invalid(
        flat, output or new_staging_path(spark, "checked-rows")
    )
    return written.groupBy("violations", "destination").agg(
        count("*").alias("row_count")
    )


def cleanup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank folders by violation count to prioritise cleanup.

    Tag editors open one folder at a time. Returns each `folder` of `flat_tags` that has violations,
    with its counts of `files`, `failing_files` and `violations`, and a 1-based `priority`. A file
    with multiple rows is counted once.
    """
    return validation.cleanup_worklist(read_table(spark, data_dir, "flat_tags"))


def validation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the logged edits affect each rule's violation count.

    Compares `flat_tags` before and after applying `tag_changes`. Returns each `rule` with file
    counts by violation status: `remaining`, `repaired`, `gone` (the file was removed) and
    `introduced`.
    """
    return validation.validation_progress(
        read_table(spark, data_dir, "flat_tags"),
        read_table(spark, data_dir, "tag_changes"),
    )


def album_numbering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums with missing or duplicate track numbers.

    A gap suggests a missing file; a duplicate suggests a second copy or disc. Returns the `artist`
    and `album` from `flat_tags`, the `highest` valid track number, the numbers `missing` below it
    and those `repeated` across different files.
    """
    return repair.find_track_number_issues(read_table(spark, data_dir, "flat_tags"))


def folder_tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with conflicting artist, album, genre or year tags.

    These conflicts split an album into several groups in reports. Returns each `folder` and `tag`
    with its number of `variants`, the `top_value` with its `top_rows`, and the `other_rows`. Rows
    of `flat_tags` are deduplicated before counting.
    """
    return repair.find_folder_conflicts(
        read_table(spark, data_dir, "flat_tags").distinct()
    )


def fill_tags_from_album(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Impute missing genres and missing or invalid years from each song's album.

    Writes all of `flat_tags` to `output`, imputing the album's most frequent value. Returns each
    row's `filename`, `genre` and `year`, and the flags `genre_changed` and `year_changed`.
    """
    filled = repair.fill_from_album(read_table(spark, data_dir, "flat_tags"))
    written = write_table(filled, output or new_staging_path(spark, "filled-tags"))
    return written.select("filename", "genre", "year", "genre_changed", "year_changed")


def tags_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing titles and track numbers from filenames like `03 - Title.mp3`.

    Returns each `filename` of `flat_tags` that has no title, or is on an album but has no track
    number. `suggested_title` and `suggested_track` are null if not needed or not in the filename.
    """
    return repair.tags_from_filename(read_table(spark, data_dir, "flat_tags"))


def repair_garbled_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover on-disk paths from incorrectly decoded filenames (mojibake).

    A scrape records `café` as `cafÃ©`. Returns each non-ASCII `filename` of `flat_tags` with its
    `repaired` path, which is null if the original bytes are not valid UTF-8.
    """
    return repair.recover_filenames(read_table(spark, data_dir, "flat_tags"))


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalise artist names that differ only in case, whitespace or Unicode form.

    Returns each such `artist` of `flat_tags` with the `preferred` (most frequent) spelling, the
    variant's own `row_count` and the number of `spellings`.
    """
    return aliases.spelling_variants(read_table(spark, data_dir, "flat_tags"))


def artist_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist names that are likely typos of each other.

    Names of at least eight characters in `flat_tags` are grouped transitively at edit distance 1.
    Returns each clustered name in lower case as `artist_key`, with its own `row_count`, the
    cluster's most frequent name as `preferred`, and the `cluster_size`.
    """
    return aliases.typo_clusters(read_table(spark, data_dir, "flat_tags"))


def duplicate_songs(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Find duplicate songs: files with the same artist and title and a similar length.

    Files in `flat_tags` are grouped while consecutive lengths differ by at most two seconds. Writes
    each group's filenames to `output` for review before deletion. Returns one row per group:
    `artist_key`, `title_key`, `min_length`, `max_length`, `files` and `first_filename`.
    """
    files = duplicates.duplicate_files(read_table(spark, data_dir, "flat_tags"))
    written = write_table(files, output or new_staging_path(spark, "duplicate-files"))
    return duplicates.duplicate_groups(written)


def similar_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate albums, such as reissues and misfiled copies.

    Compares albums of `flat_tags` with at least five titles. Returns every pair with at least 70%
    title overlap: `artist_a`, `album_a`, `artist_b`, `album_b`, the number of `shared` titles and
    the overlap ratio as `similarity`.
    """
    return similarity.similar_albums(read_table(spark, data_dir, "flat_tags"))


def similar_album_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each album with its reissues and copies.

    Groups are the connected components of the `similar_albums` pairs in `flat_tags`. Returns each
    grouped `artist` and `album` with its number of `titles`, and the group's `first_artist`,
    `first_album`, `group_size` and distinct title count as `group_titles`.
    """
    return similarity.album_groups(read_table(spark, data_dir, "flat_tags"))


def identify_compilation_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest who really plays each song filed under `Various Artists`.

    Looks in `flat_tags` for the same title within two seconds of its length. Returns each such
    song's `filename`, `title` and `length` with the number of artists who are `candidates`, and the
    `length_gap` and `suggested_artist` of the nearest; null if there is none.
    """
    return compilations.suggest_performers(read_table(spark, data_dir, "flat_tags"))


def plan_tag_edits(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Apply all repairs and list the tag edits required for each file.

    Writes four tables under `output`: `conflicts` (files with conflicting rows in `flat_tags`),
    `repaired` (all other files), `violations` (those remaining after repair) and `edits`. Returns
    the edits: `filename`, `tag`, `old_value` and `new_value`.
    """
    output = output or new_staging_path(spark, "cleanup")
    flagged = materialize(
        cleanup.mark_conflicts(read_table(spark, data_dir, "flat_tags"))
    )
    flagged.where("is_conflict").drop("is_conflict").write.parquet(
        f"{output}/conflicts"
    )
    conflict_free = flagged.where("NOT is_conflict").drop("is_conflict")
    repaired = cleanup.repair_all(conflict_free)
    repaired.select(*FLAT_COLUMNS).write.parquet(f"{output}/repaired")
    originally_invalid = repaired.where("was_faulty")
    validation.list_violations(originally_invalid).write.parquet(f"{output}/violations")
    return write_table(cleanup.tag_edits(originally_invalid), f"{output}/edits")
