"""Streaming jobs that process all available input and return the resulting table.

Checkpoints and tables are stored in `output`. Rerunning a job with the same folder reads only new
files. Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagcrate.operators.reports import collection_stats
from tagcrate.plans.staging import new_staging_path
from tagcrate.sources import delimited
from tagcrate.sources.stored import write_once
from tagcrate.sources.tables import read_table, stream_table
from tagcrate.streaming.collection import AlbumTotals, CurrentTags, NewAlbums
from tagcrate.streaming.scanners import MoveClassifier, RuleAlerts, ScanSessions
from tagcrate.streaming.scrapes import ScrapeLoader, ScrapeProgress


def stream_load_scrapes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Ingest each incoming scrape file into a typed table exactly once.

    The first run restores the files of `tsv_lines` to the stream's source folder. Returns each
    loaded `scrape_file` with its `collection_stats` counts and `total_ms`.
    """
    output = output or new_staging_path(spark, "scrape-loader")
    archive = read_table(spark, data_dir, "tsv_lines")
    source_dir = write_once(
        spark, delimited.scrape_files_writer(archive), f"{output}/inbox"
    )
    raw_stream = delimited.stream_scrape_lines(spark, source_dir)
    lines = delimited.with_scrape_names(raw_stream, delimited.scrape_names(archive))
    records = ScrapeLoader(spark, output).catch_up(lines)
    return collection_stats(records, ["scrape_file"], total_ms=col("length"))


def stream_scrape_progress(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Monitor a scrape's hourly read counts, including reads missing tags or a length.

    Returns each UTC `hour_start` of `tag_reads` with its total `reads`, broken down into `no_tags`,
    `tagged_length`, `measured_length` and `no_length`.
    """
    job = ScrapeProgress(spark, output or new_staging_path(spark, "scrape-progress"))
    return job.catch_up(stream_table(spark, data_dir, "tag_reads"))


def stream_validate_changes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Emit an alert for each built-in rule that a newly scanned file violates.

    Returns `change_id`, `rule`, `filename` and `scanned_at`. Redelivered rows of `tag_changes` do
    not produce duplicate alerts.
    """
    job = RuleAlerts(spark, output or new_staging_path(spark, "rule-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))


def stream_current_tags(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain the current tags of every changed file that still exists.

    Returns the flat columns, `change_id` and `scanned_at` of each file's latest row in
    `tag_changes`. Late-arriving changes never overwrite newer ones or restore a removed file.
    """
    job = CurrentTags(spark, output or new_staging_path(spark, "current-tags"))
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))


def stream_album_totals(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain per-album totals as files are added, retagged and removed.

    Applies `tag_changes` on top of the `flat_tags` snapshot. Returns `artist`, `album`, `songs` and
    `total_ms` for every album with at least one remaining song.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    job = AlbumTotals(spark, output or new_staging_path(spark, "album-totals"), flat)
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))


def stream_new_albums(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Detect new albums scanned since the last full scrape.

    Returns each `artist` and `album` that is in `tag_changes` but not in `flat_tags`, with its
    `first_seen` timestamp, its number of `files` and a `new_artist` flag.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    job = NewAlbums(spark, output or new_staging_path(spark, "new-albums"), flat)
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))


def stream_scan_sessions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Sessionise each scanner's changes to measure its activity and latency.

    An inactivity gap of over 30 minutes in `tag_changes` ends a session. Returns `scanner_id`,
    `started_at`, `ended_at`, and counts of `changes`, `removals` and `late_changes` (those that
    took over an hour to reach the log).
    """
    job = ScanSessions(spark, output or new_staging_path(spark, "scan-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))


def stream_confirm_moves(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Classify each file that appears under a new name as a move or a copy.

    A move requires a removal of the old filename in `tag_changes` within ten minutes. Returns
    `change_id`, `moved_from`, `filename`, the lowest matching `removal_id` and the `verdict`, which
    is updated from `copy` to `move` if a matching removal arrives late.
    """
    job = MoveClassifier(spark, output or new_staging_path(spark, "move-verdicts"))
    return job.catch_up(stream_table(spark, data_dir, "tag_changes"))
