"""Convert between flat rows and nested documents (artist > album entries > songs).

A nested row must fit in memory, and Spark limits a row to 2 GB. Nesting therefore fails fast on an
oversized artist or album entry and names it in the error. JSON exports are written without building
such rows; see `tagcrate.sources.documents`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    octet_length,
    sort_array,
    struct,
)

from tagcrate.functions.durations import time_text, sum_lengths
from tagcrate.functions.tags import album_if_has_artist, has_album
from tagcrate.plans.joins import lookup_join
from tagcrate.schema import ENTRY_KEY, FLAT_COLUMNS, MAX_ROW_BYTES, SONG_FIELDS

# Fixed overhead per song in a nested row, excluding string data.
_SONG_BYTES = 56


def prepare_for_export(flat: DataFrame) -> DataFrame:
    """Select the flat columns for export, setting `album` to null for songs without an artist."""
    return flat.withColumn("album", album_if_has_artist()).select(*FLAT_COLUMNS)


def nest_albums(songs: DataFrame) -> DataFrame:
    """Return one row per (artist, album, year), with its `songs` in track order."""
    _check_group_sizes(songs, ENTRY_KEY)
    return _entries(songs)


def nest_artists(songs: DataFrame) -> DataFrame:
    """Return one document per artist, with albums and songs sorted.

    An artist's album entries are built in parallel across tasks.
    """
    _check_group_sizes(songs, ["artist"])
    albums = sort_array(collect_list(struct("album", "year", "songs")))
    return _entries(songs).groupBy("artist").agg(albums.alias("albums"))


def _entries(songs: DataFrame) -> DataFrame:
    sorted_songs = sort_array(collect_list(struct(*SONG_FIELDS)))
    return songs.groupBy(*ENTRY_KEY).agg(sorted_songs.alias("songs"))


def _check_group_sizes(songs: DataFrame, keys: Sequence[str]) -> None:
    size = F.sum(
        _SONG_BYTES + octet_length(concat_ws("", "title", "filename", "genre"))
    )
    group_sizes = songs.groupBy(*keys).agg(size.alias("bytes"))
    for group in group_sizes.where(col("bytes") > MAX_ROW_BYTES).take(1):
        raise ValueError(f"too many songs for one nested row: {group.asDict()}")


def album_entries(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per album entry, with `extra_cols`, `artist`, `album`, `year` and `songs`."""
    return documents.select(*extra_cols, "artist", inline("albums"))


def flatten(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode documents into one flat row per song.

    Null and empty arrays produce no rows; a null song produces a row with null song fields.
    """
    songs = album_entries(documents, *extra_cols).select("*", inline("songs"))
    available_cols = songs.columns
    return songs.select(
        *extra_cols, *(name for name in FLAT_COLUMNS if name in available_cols)
    )


def flatten_with_sizes(documents: DataFrame) -> DataFrame:
    """Like `flatten`, but add each song's parent array sizes as `doc_albums` and `entry_songs`."""
    with_album_count = documents.withColumn(
        "doc_albums", F.size("albums").cast("bigint")
    )
    entries = album_entries(with_album_count, "doc_albums")
    entries = entries.withColumn("entry_songs", F.size("songs").cast("bigint"))
    return entries.select("*", inline("songs")).select(
        *FLAT_COLUMNS, "doc_albums", "entry_songs"
    )


def entry_totals(documents: DataFrame) -> DataFrame:
    """Sum `songs` and `total_ms` per non-empty (artist, album, year) without exploding songs."""
    entries = album_entries(documents).where(F.size("songs") > 0)
    return entries.groupBy(*ENTRY_KEY).agg(
        F.sum(F.size("songs")).alias("songs"),
        F.sum(sum_lengths("songs.length")).alias("total_ms"),
    )


def artist_totals(documents: DataFrame) -> DataFrame:
    """Return the album entry count, song count and `total_ms` for each artist."""
    return (
        entry_totals(documents)
        .groupBy("artist")
        .agg(
            count("*").alias("albums"),
            F.sum("songs").alias("songs"),
            F.sum("total_ms").alias("total_ms"),
        )
    )


def album_times(songs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the song count, total duration and any `extra_aggs` per named album and year."""
    aggs = count("*").alias("nbrTracks"), time_text(F.sum("length")).alias("totalTime")
    return songs.where(has_album()).groupBy(*ENTRY_KEY).agg(*aggs, *extra_aggs)


def track_numbers(documents: DataFrame) -> DataFrame:
    """Return each entry's track numbers as stored, whether they are sorted, and its duration."""
    non_null_tracks = array_compact("songs.track")
    return (
        album_entries(documents)
        .where(F.size("songs") > 0)
        .select(
            *ENTRY_KEY,
            col("songs.track").alias("track_numbers"),
            (non_null_tracks == sort_array(non_null_tracks)).alias("in_order"),
            sum_lengths("songs.length").alias("total_ms"),
        )
    )


def dropped_songs(documents: DataFrame, merged: DataFrame) -> DataFrame:
    """Return `entry_totals` for `merged`, with the count of songs `dropped` from `documents`."""
    counts_before = entry_totals(documents).select(
        *ENTRY_KEY, col("songs").alias("before")
    )
    return lookup_join(
        entry_totals(merged), counts_before, ENTRY_KEY, null_safe=True
    ).select(
        *ENTRY_KEY, "songs", (col("before") - col("songs")).alias("dropped"), "total_ms"
    )
