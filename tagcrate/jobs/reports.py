"""Reporting and profiling jobs for the collection."""

from pyspark.sql import DataFrame, SparkSession

from tagcrate.operators import profiling, reports, running_times, star
from tagcrate.plans.ordering import number_rows, write_in_order
from tagcrate.plans.staging import new_staging_path, write_table
from tagcrate.schema import FLAT_COLUMNS
from tagcrate.sources.tables import read_table

LISTING_SORT_COLUMNS = (
    "artist",
    "album",
    "year",
    "track",
    "title",
    "filename",
    "genre",
    "length",
)


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, artists and albums in the collection.

    Returns one row, even if `flat_tags` is empty: `raw_records` and exact distinct counts of
    `artists` and `albums`. Albums with the same title by different artists are counted separately.
    """
    return reports.collection_stats(read_table(spark, data_dir, "flat_tags"))


def star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five artists, albums, genres and songs after normalisation.

    Useful for inspecting `flat_tags` before building the star schema. Returns `dataset`,
    `position`, `id` and `name`, numbered by name with nulls first. Songs use the filename as the id.
    """
    return reports.star_preview(
        star.star_schema(read_table(spark, data_dir, "flat_tags"))
    )


def album_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files per album, in descending order.

    Box sets and catch-all albums rank highest. Returns `ARTIST`, `ALBUM` and `count`. Every row of
    `flat_tags` is counted: each artist's singles form one group, and all rows without an artist
    form another.
    """
    return reports.album_track_counts(read_table(spark, data_dir, "flat_tags"))


def album_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of file counts per album.

    Many very small albums suggest missing files or inconsistent tags. Returns `trackCount` and
    `numberOfAlbums` over the groups of `album_track_counts`, most frequent size first.
    """
    return reports.album_size_histogram(read_table(spark, data_dir, "flat_tags"))


def album_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each album's songs with their length and cumulative running time.

    Returns the album songs of `flat_tags` that have a track number, ordered by `ALBUM_ID` and
    track. Each row has the `title`, `fmtTrack` (the track number over the sum of the album's track
    numbers), and `fmtLength` and `fmtRunningTime` in minutes and seconds. Songs with the same track
    number get the same running time.
    """
    songs = star.normalize(read_table(spark, data_dir, "flat_tags"))
    return running_times.album_running_times(songs)


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each artist's releases, active years, total duration and main genre.

    Returns one row per `artist` of `flat_tags`: `songs`, `albums`, `singles`, `first_year` and
    `last_year` (valid years only), `total_ms` and `main_genre`.
    """
    return reports.artist_summary(read_table(spark, data_dir, "flat_tags"))


def genre_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collection statistics by genre and decade.

    Shows how each genre of `flat_tags` is distributed over time. Returns the `collection_stats`
    counts per `genre` and `decade` (null for invalid years), the songs' `mean_length`, and the
    fraction of the genre's rows in that decade as `genre_share`.
    """
    return reports.genre_decade_stats(read_table(spark, data_dir, "flat_tags"))


def longest_albums_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five albums per genre by total duration.

    An album's total for a genre includes only its songs in `flat_tags` that have that genre and a
    length. Returns `genre`, `position`, `artist`, `album`, `songs`, `total_ms` and `totalTime`.
    """
    return reports.longest_albums(read_table(spark, data_dir, "flat_tags"))


def export_sorted_listing(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export the collection as a globally sorted listing with row numbers.

    Assigns each row of `flat_tags` a 1-based `position`, ordered by artist, album, year, track and
    then the remaining columns. Parquet filenames in `output` follow the row order, so readers can
    paginate without sorting. Returns the written rows.
    """
    listing = number_rows(
        read_table(spark, data_dir, "flat_tags"), "position", *LISTING_SORT_COLUMNS
    )
    output = output or new_staging_path(spark, "listing")
    return write_in_order(listing.select("position", *FLAT_COLUMNS), "position", output)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, blank and distinct counts, minimum and maximum.

    Useful for exploring an unfamiliar `flat_tags`. Returns `column_name`, `null_rows`, `blank_rows`,
    `distinct_values`, `smallest` and `largest`. For string columns, the last two are lengths.
    """
    return profiling.column_profile(read_table(spark, data_dir, "flat_tags"))


def approx_collection_stats(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Estimate distinct artists, albums and files per root from compact stored sketches.

    Writes one summary per root of `flat_tags` to `output`. Summaries are mergeable, so a new disk
    can be added without rescanning the others. Returns the exact `raw_records` and the estimated
    `artists`, `albums` and `files` per `root`, plus a grand total row with a null root.
    The estimates have a standard error below 1%.
    """
    summaries = profiling.root_summaries(read_table(spark, data_dir, "flat_tags"))
    written = write_table(
        summaries, output or new_staging_path(spark, "root-summaries")
    )
    return profiling.estimate_stats(written)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate song length percentiles per genre, as a basis for range rules.

    For each `genre` of `flat_tags` and each `percent` of 1, 25, 50, 75 and 99, returns the number
    of `songs` with a length and an observed `length` with a rank error of at most 0.05 percentage
    points.
    """
    return profiling.length_quantiles(read_table(spark, data_dir, "flat_tags"))


def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 0.1% of rows, such as placeholders.

    These values are also hot keys in other jobs. Scans the four text tags of `flat_tags` and
    returns `tag`, `value` and its count as `estimated_rows`.
    """
    return profiling.frequent_values(read_table(spark, data_dir, "flat_tags"))
