"""Jobs that process folder trees and raw tag reads.

Audio files are identified by a case-insensitive `.mp3`, `.flac` or `.m4a` extension.
"""

from pyspark.sql import DataFrame, SparkSession

from tagcrate.operators import folders, scraping
from tagcrate.plans.staging import new_staging_path
from tagcrate.schema import FLAT_TEXT_SCHEMA
from tagcrate.sources.delimited import COMMA, read_delimited, write_delimited
from tagcrate.sources.tables import read_table


def walk_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audio files under all roots, with their full paths.

    Traverses `dir_entries` to any depth, excluding entries unreachable from a root. Returns
    `entry_id`, `path`, the lower-case `extension`, `size_bytes` and `modified_at`.
    """
    return folders.walk_audio_files(read_table(spark, data_dir, "dir_entries"))


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and sizes per folder to help decide what to scrape.

    Returns the `entry_id` and `depth` of each folder of `dir_entries` reachable from a root, with
    `files`, `audio_files`, `total_bytes` and the `newest` modification time across its subtree.
    """
    return folders.folder_rollup(read_table(spark, data_dir, "dir_entries"))


def flag_non_ascii_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag file and folder names that a scrape will decode incorrectly.

    A scrape decodes each byte of a path as one character. Returns the `entry_id` and `entry_name`
    of each non-ASCII name in `dir_entries`, with the resulting `recorded_name`.
    """
    return folders.non_ascii_names(read_table(spark, data_dir, "dir_entries"))


def clean_raw_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw tag frames into typed columns.

    Returns `read_id`, `entry_id` and the seven tags for each row of `tag_reads` that has frames.
    Track `03/12` becomes 3, the date `1999-05-04` becomes 1999 and unparseable numbers become null.
    Falls back to the measured length if the file declares none.
    """
    return scraping.clean_tags(read_table(spark, data_dir, "tag_reads"))


def scrape_to_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Export the scraped tags of all roots as CSV files.

    Joins the audio files of `dir_entries` to their `tag_reads`, skipping reads without tags or
    without any length. Numeric fields are truncated but kept as strings to avoid data loss before
    loading. Returns the flat columns as read back from `output`.
    """
    output = output or new_staging_path(spark, "scrape")
    entries = read_table(spark, data_dir, "dir_entries")
    scraped_tags = scraping.scrape(entries, read_table(spark, data_dir, "tag_reads"))
    write_delimited(scraped_tags, output, COMMA)
    return read_delimited(spark, output, COMMA, FLAT_TEXT_SCHEMA)


def scrape_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each audio file was scraped, was skipped or needs to be reread.

    Returns the `entry_id` in `dir_entries`, its number of `reads` in `tag_reads`, the
    `last_read_id` and an `outcome`: `unread`, `stale` (modified since the last read), `no_tags`,
    `no_length` or `scraped`.
    """
    return scraping.scrape_outcomes(
        read_table(spark, data_dir, "dir_entries"),
        read_table(spark, data_dir, "tag_reads"),
    )


def album_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each disc for completeness against its declared track total.

    The flat table drops the total (the 12 in `03/12`), so this uses each file's latest row in
    `tag_reads`. Returns `artist`, `album` and `disc`, the `declared` total, the count of distinct
    track numbers `present`, and whether the disc is `complete`.
    """
    return scraping.disc_completeness(read_table(spark, data_dir, "tag_reads"))
